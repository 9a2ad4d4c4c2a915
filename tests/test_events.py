"""Click-stream reports against DuckDB SQL, plus bound checks for the approximate ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meridian.plans import events
from meridian.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, duck, rows_of

CASES = [
    (events.daily_active_users, events.DAILY_ACTIVE_USERS_SQL),
    (events.top_pages_daily, events.TOP_PAGES_DAILY_SQL),
    (events.purchase_revenue_by_currency, events.PURCHASE_REVENUE_BY_CURRENCY_SQL),
    (events.error_codes_hourly, events.ERROR_CODES_HOURLY_SQL),
    (events.error_spike_hours, events.ERROR_SPIKE_HOURS_SQL),
    (events.events_by_region, events.EVENTS_BY_REGION_SQL),
    (events.signup_weekly_retention, events.SIGNUP_WEEKLY_RETENTION_SQL),
    (events.purchase_last_click, events.PURCHASE_LAST_CLICK_SQL),
    (events.referrer_attribution, events.REFERRER_ATTRIBUTION_SQL),
    (events.parse_event_props, events.PARSE_EVENT_PROPS_SQL),
    (events.hourly_event_counts, events.HOURLY_EVENT_COUNTS_SQL),
    (events.sliding_event_counts, events.SLIDING_EVENT_COUNTS_SQL),
    (events.user_sessions, events.USER_SESSIONS_SQL),
    (events.late_arrival_report, events.LATE_ARRIVAL_REPORT_SQL),
    (events.daily_funnel, events.DAILY_FUNNEL_SQL),
    (events.props_schema_drift, events.PROPS_SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_approx_daily_active_users_within_bound(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in rows_of(events.approx_daily_active_users(spark, sf001))}
    exact = duck(sf001).execute(
        "SELECT (event_ts AT TIME ZONE 'UTC')::DATE, lower(trim(event_type)), count(DISTINCT user_id) "
        "FROM app_events WHERE user_id IS NOT NULL GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for d, t, n in exact:
        assert abs(got[(d, t)] - n) <= 0.05 * n


def test_heavy_hitter_pages_within_bound(spark, sf001):
    got = dict(rows_of(events.heavy_hitter_pages(spark, sf001)))
    sql = events.TOP_PAGES_DAILY_SQL.split("p AS")[0].rstrip().rstrip(",")
    exact = dict(duck(sf001).execute(
        sql + " SELECT page, count(*) FROM v WHERE page IS NOT NULL GROUP BY page").fetchall())
    n = sum(exact.values())
    for page, true in exact.items():
        if true >= 0.001 * n:
            assert page in got
        if true < 0.0005 * n:
            assert page not in got
    for page, est in got.items():
        assert exact[page] - 0.0005 * n <= est <= exact[page] + 0.0005 * n


def test_sliding_windows_count_a_user_once(spark, tmp_path):
    """Made-up events: user 1 in neighbouring, equal and far quarters, user 2 once, and one without a user."""
    at = lambda minutes: dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    seen = [(1, 0), (1, 14), (1, 15), (1, 50), (1, 200), (2, 16), (None, 16)]
    rows = [(i, at(m), at(m), user, "view", None, None) for i, (user, m) in enumerate(seen)]
    spark.createDataFrame(rows, SCHEMAS["app_events"]).write.parquet(f"{tmp_path}/app_events.parquet")
    df = events.sliding_event_counts(spark, str(tmp_path))
    want = {}
    for start in range(-45, 201, 15):
        if inside := [user for user, m in seen if start <= m < start + 60]:
            want[at(start)] = (len(inside), len(set(inside) - {None}))
    got = {at(r["minute"]): (r["n_events"], r["n_users"]) for r in df.withColumn("minute", (F.unix_seconds("window_start") - int(at(0).timestamp())) / 60).collect()}
    assert got == want
    assert "distinct" not in df._jdf.queryExecution().optimizedPlan().toString().lower()  # users are added up
