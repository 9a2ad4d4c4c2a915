"""Summaries against the events they stand for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.plans import summaries
from meridian.plans.events import _EV, _jobj
from tests.conftest import assert_matches_sql, duck, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audiences_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = duck(tables).execute(f"""
        WITH {_EV}, v AS (SELECT DISTINCT date_trunc('month', event_ts AT TIME ZONE 'UTC')::DATE AS month, {_jobj('ref')} AS ref, user_id
                          FROM ev WHERE etype = 'view' AND user_id IS NOT NULL),
             n AS (SELECT month, ref, count(*) AS n FROM v WHERE ref IS NOT NULL GROUP BY 1, 2)
        SELECT a.month, a.ref, b.ref, a.n, b.n, (SELECT count(*) FROM v x JOIN v y USING (month, user_id) WHERE month = a.month AND x.ref = a.ref AND y.ref = b.ref)
        FROM n a JOIN n b ON a.month = b.month AND a.ref < b.ref""").fetchall()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.audience_overlap(spark, tables).collect()}
    assert set(got) == {r[:3] for r in exact} and got
    for month, a, b, users_a, users_b, both in exact:
        either = users_a + users_b - both
        for estimate, value, bound in zip(got[month, a, b], (users_a, users_b, both, either), (users_a, users_b, either, either), strict=True):
            assert abs(estimate - value) <= 0.05 * bound


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_survive_archiving(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(summaries.archive_old_events(spark, tables), tables, summaries.ARCHIVE_OLD_EVENTS_SQL)


def test_archiving_resumes_and_repeats(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    summaries.write_event_store(spark, sf001, store)
    days = lambda: rows_of(summaries.read_daily_report(spark, store).drop("archived"))
    whole = days()
    events = spark.read.parquet(f"{store}/events").where("event_date < '2024-02-01'")
    # Stopped after the totals were written, before the cutoff moved.
    summaries.replace_partitions(spark, summaries.daily_totals(events), f"{store}/totals", ["day"], None)
    assert days() == whole
    for keep in (60, 30, 30):
        summaries.archive_events(spark, store, keep)
        assert days() == whole
    left = spark.read.parquet(f"{store}/events").agg(F.datediff(F.max("event_date"), F.min("event_date"))).first()[0]
    assert left == 30
