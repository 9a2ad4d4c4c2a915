"""Click-stream reports over ``app_events``.

Events are de-duplicated on ``event_id`` (redeliveries are identical rows) and their
type is compared trimmed and lower-cased. One user holds a large share of the rows, so
per-user work either aggregates first (partial aggregation spreads a hot key) or goes
through the bucketed operators in ``meridian.operators.ordered``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions import json_props as J
from meridian.functions.common import exact_double_sum, micros, norm_lower, utc_day, utc_hour, utc_week
from meridian.operators.ordered import asof_latest, sessionize, time_bucket, top_k
from meridian.plans.inputs import distinct_events
from meridian.session import materialize, new_work_dir
from meridian.sources.tables import read_table

# DuckDB spellings shared by the reference SQL below.
_PJ = "CASE WHEN json_valid(props) THEN props::JSON END AS pj"
_EV = f"ev AS (SELECT *, lower(trim(event_type)) AS etype, {_PJ} FROM (SELECT DISTINCT * FROM app_events))"
_DAY = "(event_ts AT TIME ZONE 'UTC')::DATE"
_HOUR = "(date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def _jobj(field: str) -> str:
    """DuckDB: string field of props when props is a JSON object and the field a string."""
    return (f"CASE WHEN json_type(pj) = 'OBJECT' "
            f"AND json_type(pj, '$.{field}') = 'VARCHAR' THEN json_extract_string(pj, '$.{field}') END")


# ---------------------------------------------------------------- daily_active_users


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct users per UTC day and over the trailing seven days."""
    ud = (read_table(spark, tables, "app_events").where(F.col("user_id").isNotNull())
          .select("user_id", utc_day("event_ts").alias("day")).distinct())
    dau = ud.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    # Each active (user, day) also counts for the six following days.
    spread = ud.select("user_id", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"))
    wau = spread.groupBy("day").agg(F.count_distinct("user_id").alias("wau"))
    return dau.join(wau, "day").select("day", "dau", "wau")


DAILY_ACTIVE_USERS_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, {_DAY} AS day FROM app_events WHERE user_id IS NOT NULL),
     d AS (SELECT day, count(*) AS dau FROM ud GROUP BY day)
SELECT d.day, d.dau::BIGINT AS dau, count(DISTINCT u.user_id)::BIGINT AS wau
FROM d JOIN ud u ON u.day BETWEEN d.day - 6 AND d.day GROUP BY d.day, d.dau
"""

# ---------------------------------------------------------------- approx_daily_active_users


def approx_daily_active_users(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per day and type from mergeable HyperLogLog sketches.

    Sketches are built per hour and unioned into days, so hourly sketches can be stored
    and re-merged into any coarser period with the same error (about 0.8% at lg_k=14).
    """
    ev = (read_table(spark, tables, "app_events").where(F.col("user_id").isNotNull())
          .select("user_id", F.lower(F.trim("event_type")).alias("event_type"), utc_hour("event_ts").alias("hour")))
    hourly = ev.groupBy("hour", "event_type").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    daily = hourly.groupBy(F.to_date("hour").alias("day"), "event_type").agg(F.hll_union_agg("sk").alias("sk"))
    return daily.select("day", "event_type", F.hll_sketch_estimate("sk").alias("approx_users"))

# ---------------------------------------------------------------- page views


def _views(spark: SparkSession, tables: str) -> DataFrame:
    page = J.object_string_field("props", "page").alias("page")
    ev = distinct_events(spark, tables, "event_ts", "user_id", page, where=F.col("etype") == "view")
    return ev.where(F.col("page").isNotNull())


def top_pages_daily(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of each UTC day (ties by page)."""
    per = (_views(spark, tables).groupBy(utc_day("event_ts").alias("day"), "page")
           .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")))
    ranked = top_k(per, ["day"], [F.col("views").desc(), F.col("page")], k)
    return ranked.select("day", F.col("rank").cast("int"), "page", "views", "viewers")


TOP_PAGES_DAILY_SQL = f"""
WITH {_EV}, v AS (SELECT {_DAY} AS day, {_jobj('page')} AS page, user_id FROM ev WHERE etype = 'view'),
     p AS (SELECT day, page, count(*) AS views, count(DISTINCT user_id) AS viewers FROM v
           WHERE page IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, page) AS rank FROM p)
SELECT day, rank::INTEGER AS rank, page, views::BIGINT AS views, viewers::BIGINT AS viewers FROM r WHERE rank <= 10
"""


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with ``k`` counters over an iterator of batches, and
    the number of rows under a null page.

    Each count underestimates the partition's true count by at most n / (k + 1).
    """
    def summarize(batches):
        summary, n = pd.Series(dtype="int64"), 0
        for batch in batches:
            n += len(batch)
            summary = summary.add(batch["page"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"page": [*summary.index, None], "est": [*summary, n]})
    return summarize


def heavy_hitter_pages(spark: SparkSession, tables: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Pages viewed at least ``support`` × N times, with counts off by at most ``error`` × N.

    Every partition keeps a Misra-Gries summary of 1 / ``error`` counters; summed
    across partitions, each page's estimate is below its true count by at most
    ``error`` × N. Pages estimated at ``support − error`` or more are reported.
    """
    views = _views(spark, tables).select("page")
    k = int(1 / error)
    summaries = views.mapInPandas(_misra_gries(k), "page STRING, est LONG")
    est = materialize(summaries.groupBy("page").agg(F.sum("est").alias("est_views")),
                      new_work_dir(spark, "heavy_hitter_pages"))
    n = est.where(F.col("page").isNull()).agg(F.sum("est_views")).first()[0] or 0
    return est.where(F.col("page").isNotNull() & (F.col("est_views") >= F.lit((support - error) * n)))

# ---------------------------------------------------------------- purchases and errors


def purchase_revenue_by_currency(spark: SparkSession, tables: str) -> DataFrame:
    """Daily purchase counts, gross amounts, refunds and item counts per currency."""
    v = J.parse("props")
    items = F.try_variant_get(v, "$.items", "array<variant>")
    qty = F.aggregate(items, F.lit(0).cast("long"),
                      lambda acc, x: acc + F.coalesce(F.try_variant_get(x, "$.qty", "bigint"), F.lit(0).cast("long")))
    ev = distinct_events(
        spark, tables, utc_day("event_ts").alias("day"), J.object_string_field("props", "currency").alias("currency"), "value",
        F.coalesce(F.when(J.is_object(v), qty), F.lit(0).cast("long")).alias("items"), where=F.col("etype") == "purchase")
    return ev.groupBy("day", "currency").agg(
        F.count(F.lit(1)).alias("n_purchases"), exact_double_sum(F.when(F.col("value") > 0, F.col("value"))).alias("gross"),
        F.coalesce(exact_double_sum(F.when(F.col("value") < 0, F.col("value"))), F.lit(0.0)).alias("refunds"),
        F.sum("items").alias("items"))


PURCHASE_REVENUE_BY_CURRENCY_SQL = f"""
WITH {_EV},
     p AS (SELECT {_DAY} AS day, {_jobj('currency')} AS currency, value,
                  CASE WHEN json_type(pj) = 'OBJECT' AND json_type(pj, '$.items') = 'ARRAY'
                       THEN (SELECT coalesce(sum(q), 0) FROM (SELECT unnest(json_extract(pj, '$.items[*].qty')::BIGINT[]) AS q))
                       ELSE 0 END AS items
           FROM ev WHERE etype = 'purchase')
SELECT day, currency, count(*)::BIGINT AS n_purchases, (sum(value::DECIMAL(38,10)) FILTER (WHERE value > 0))::DOUBLE AS gross,
       coalesce(sum(value::DECIMAL(38,10)) FILTER (WHERE value < 0), 0)::DOUBLE AS refunds, sum(items)::BIGINT AS items
FROM p GROUP BY 1, 2
"""


def error_codes_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Error events per code and UTC hour, with their share of all events of that hour."""
    error = F.coalesce(F.col("etype") == "error", F.lit(False))
    ev = distinct_events(spark, tables, utc_hour("event_ts").alias("hour"), error.alias("error"),
                         F.when(error, J.object_string_field("props", "code")).alias("code"))
    counts = ev.groupBy("hour", "error", "code").agg(F.count(F.lit(1)).alias("n_errors"))
    share = F.col("n_errors") / F.sum("n_errors").over(Window.partitionBy("hour"))
    return counts.withColumn("share", share).where("error").drop("error")


ERROR_CODES_HOURLY_SQL = f"""
WITH {_EV}, h AS (SELECT {_HOUR} AS hour, count(*) AS n FROM ev GROUP BY 1),
     e AS (SELECT {_HOUR} AS hour, {_jobj('code')} AS code, count(*) AS n_errors FROM ev WHERE etype = 'error' GROUP BY 1, 2)
SELECT e.hour, e.code, e.n_errors::BIGINT AS n_errors, (e.n_errors / h.n)::DOUBLE AS share FROM e JOIN h USING (hour)
"""


def error_spike_hours(spark: SparkSession, tables: str, window_hours: int = 24, z: float = 3.0,
                      min_errors: int = 5) -> DataFrame:
    """Hours whose error count exceeds the trailing ``window_hours`` mean by ``z`` standard
    deviations (population) and is at least ``min_errors``.

    Every hour between the first and last event hour counts, with zero where empty. The
    trailing statistics come from each hour sending its count to the next
    ``window_hours`` hours and summing per receiving hour, so no single task orders the
    whole series.
    """
    bounds = read_table(spark, tables, "app_events").agg(F.min(utc_hour("event_ts")).alias("lo"),
                                                         F.max(utc_hour("event_ts")).alias("hi"))
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"), "lo")
    errors = distinct_events(spark, tables, utc_hour("event_ts").alias("hour"), where=F.col("etype") == "error")
    errors = errors.groupBy("hour").agg(F.count(F.lit(1)).alias("n_errors"))
    series = hours.join(errors, "hour", "left").select(
        "hour", "lo", F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"))
    sent = series.select(
        F.explode(F.sequence(F.lit(1), F.lit(window_hours))).alias("k"), "hour", "n_errors").select(
        (F.col("hour") + F.make_dt_interval(hours=F.col("k"))).alias("hour"), F.col("n_errors").alias("c"))
    trail = sent.groupBy("hour").agg(F.count(F.lit(1)).alias("m"), F.sum("c").alias("s"),
                                     F.sum(F.col("c") * F.col("c")).alias("ss"))
    w = float(window_hours)
    j = series.join(trail, "hour").where(F.col("hour") >= F.col("lo") + F.make_dt_interval(hours=F.lit(window_hours)))
    mean = F.col("s") / F.lit(w)
    sd = F.sqrt((F.lit(window_hours) * F.col("ss") - F.col("s") * F.col("s")).cast("double")) / F.lit(w)
    out = j.select("hour", "n_errors", mean.alias("mean_24h"), sd.alias("sd_24h"))
    return out.where((F.col("n_errors") > F.col("mean_24h") + F.lit(z) * F.col("sd_24h"))
                     & (F.col("n_errors") >= min_errors))


ERROR_SPIKE_HOURS_SQL = f"""
WITH {_EV}, b AS (SELECT min({_HOUR}) AS lo, max({_HOUR}) AS hi FROM ev),
     hrs AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour, lo FROM b),
     e AS (SELECT {_HOUR} AS hour, count(*) AS n FROM ev WHERE etype = 'error' GROUP BY 1),
     s AS (SELECT hrs.hour, hrs.lo, coalesce(e.n, 0) AS n FROM hrs LEFT JOIN e USING (hour)),
     t AS (SELECT a.hour, a.lo, a.n, sum(p.n) AS s, sum(p.n * p.n) AS ss, count(*) AS m
           FROM s a JOIN s p ON p.hour >= a.hour - INTERVAL 24 HOUR AND p.hour < a.hour GROUP BY 1, 2, 3)
SELECT hour, n::BIGINT AS n_errors, (s / 24.0)::DOUBLE AS mean_24h, (sqrt((24 * ss - s * s)::DOUBLE) / 24.0)::DOUBLE AS sd_24h
FROM t WHERE hour >= lo + INTERVAL 24 HOUR AND n > s / 24.0 + 3 * sqrt((24 * ss - s * s)::DOUBLE) / 24.0 AND n >= 5
"""

# ---------------------------------------------------------------- events_by_region


def events_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Daily events, users and purchases per buyer region (null region for anonymous or
    unknown buyers). Events collapse to one row per (day, user) before the join, so the
    hot user reaches the join as one row per day."""
    ev = distinct_events(spark, tables, utc_day("event_ts").alias("day"), "user_id", "etype")
    per_user = ev.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("etype") == "purchase", 1)).alias("np"))
    buyers = read_table(spark, tables, "buyers").select(F.col("buyer_id").alias("user_id"), "territory_id")
    terr = read_table(spark, tables, "territories").select("territory_id", "region_name")
    j = per_user.join(buyers, "user_id", "left").join(terr, "territory_id", "left")
    return j.groupBy("day", "region_name").agg(
        F.sum("n").alias("n_events"), F.count("user_id").alias("n_users"), F.sum("np").alias("n_purchases"))


EVENTS_BY_REGION_SQL = f"""
WITH {_EV}
SELECT {_DAY} AS day, t.region_name, count(*)::BIGINT AS n_events, count(DISTINCT ev.user_id)::BIGINT AS n_users,
       count(*) FILTER (WHERE etype = 'purchase')::BIGINT AS n_purchases
FROM ev LEFT JOIN buyers b ON ev.user_id = b.buyer_id LEFT JOIN territories t ON b.territory_id = t.territory_id
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- signup_weekly_retention


def signup_weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each signup-week cohort active k weeks later (weeks start Monday UTC).
    Redelivered copies change neither the first signup nor the set of active weeks."""
    ev = read_table(spark, tables, "app_events").where(F.col("user_id").isNotNull())
    signup = (ev.where(norm_lower("event_type") == "signup").groupBy("user_id")
              .agg(utc_week_of(F.min("event_ts")).alias("signup_week")))
    active = ev.select("user_id", utc_week("event_ts").alias("week")).distinct()
    sizes = signup.groupBy("signup_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    k = (F.datediff("week", "signup_week") / 7).cast("int")
    counts = (active.join(signup, "user_id").where(F.col("week") >= F.col("signup_week"))
              .groupBy("signup_week", k.alias("k")).agg(F.count(F.lit(1)).alias("active")))
    return counts.join(sizes, "signup_week").select(
        "signup_week", "k", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share"))


def utc_week_of(col) -> F.Column:
    return F.to_date(F.date_trunc("week", col))


SIGNUP_WEEKLY_RETENTION_SQL = f"""
WITH {_EV}, u AS (SELECT * FROM ev WHERE user_id IS NOT NULL),
     s AS (SELECT user_id, date_trunc('week', min(event_ts) AT TIME ZONE 'UTC')::DATE AS signup_week
           FROM u WHERE etype = 'signup' GROUP BY user_id),
     a AS (SELECT DISTINCT user_id, date_trunc('week', event_ts AT TIME ZONE 'UTC')::DATE AS week FROM u),
     z AS (SELECT signup_week, count(*) AS cohort_size FROM s GROUP BY 1),
     c AS (SELECT s.signup_week, ((a.week - s.signup_week) // 7)::INTEGER AS k, count(*) AS active
           FROM a JOIN s USING (user_id) WHERE a.week >= s.signup_week GROUP BY 1, 2)
SELECT c.signup_week, c.k, z.cohort_size::BIGINT AS cohort_size, c.active::BIGINT AS active,
       (c.active / z.cohort_size)::DOUBLE AS share FROM c JOIN z USING (signup_week)
"""

# ---------------------------------------------------------------- as-of lookups


def _typed(spark: SparkSession, tables: str, etype: str, *columns: str | Column) -> DataFrame:
    return distinct_events(spark, tables, "user_id", "event_ts", *columns,
                           where=F.col("user_id").isNotNull() & (F.col("etype") == etype))


def purchase_last_click(spark: SparkSession, tables: str) -> DataFrame:
    """Each purchase with the same user's latest click at or before it (as-of join)."""
    purchases = _typed(spark, tables, "purchase").select(
        F.col("event_id").alias("purchase_id"), "user_id", F.col("event_ts").alias("purchase_ts"))
    clicks = _typed(spark, tables, "click", J.object_string_field("props", "page").alias("click_page")).select(
        "user_id", F.col("event_ts").alias("purchase_ts"), F.col("event_id").alias("click_id"),
        F.col("event_ts").alias("click_ts"), "click_page")
    j = asof_latest(purchases, clicks, by=["user_id"], on=["purchase_ts"], tiebreak=["click_id"],
                    payload=["click_id", "click_ts", "click_page"], bucket_seconds=86_400, match="c")
    gap = ((micros("purchase_ts") - micros(F.col("c.click_ts"))) / 1000).cast("long")
    return j.select("purchase_id", "user_id", "purchase_ts", "c.click_id", "c.click_ts", "c.click_page",
                    gap.alias("gap_ms"))


PURCHASE_LAST_CLICK_SQL = f"""
WITH {_EV}, p AS (SELECT event_id, user_id, event_ts FROM ev WHERE user_id IS NOT NULL AND etype = 'purchase'),
     c AS (SELECT event_id, user_id, event_ts, {_jobj('page')} AS page FROM ev WHERE user_id IS NOT NULL AND etype = 'click'),
     m AS (SELECT p.event_id AS purchase_id, p.user_id, p.event_ts AS purchase_ts, c.event_id AS click_id,
                  c.event_ts AS click_ts, c.page AS click_page,
                  row_number() OVER (PARTITION BY p.event_id ORDER BY c.event_ts DESC NULLS LAST, c.event_id DESC NULLS LAST) AS r
           FROM p LEFT JOIN c ON c.user_id = p.user_id AND c.event_ts <= p.event_ts)
SELECT purchase_id, user_id, purchase_ts, click_id, click_ts, click_page,
       ((epoch_us(purchase_ts) - epoch_us(click_ts)) // 1000)::BIGINT AS gap_ms FROM m WHERE r = 1
"""


def referrer_attribution(spark: SparkSession, tables: str, lookback_hours: int = 24) -> DataFrame:
    """Purchases and amounts per referrer of the user's latest view in the previous day."""
    purchases = _typed(spark, tables, "purchase", "value")
    views = _typed(spark, tables, "view", J.object_string_field("props", "ref").alias("ref")).select(
        "user_id", "event_ts", F.col("event_id").alias("view_id"), F.col("event_ts").alias("view_ts"), "ref")
    j = asof_latest(purchases, views, by=["user_id"], on=["event_ts"], tiebreak=["view_id"],
                    payload=["view_ts", "ref"], bucket_seconds=86_400, match="v")
    in_window = F.col("v.view_ts") >= F.col("event_ts") - F.make_dt_interval(hours=F.lit(lookback_hours))
    j = j.select(F.when(in_window, F.col("v.ref")).alias("ref"), "value")
    return j.groupBy("ref").agg(F.count(F.lit(1)).alias("n_purchases"), exact_double_sum("value").alias("amount"))


REFERRER_ATTRIBUTION_SQL = f"""
WITH {_EV}, p AS (SELECT event_id, user_id, event_ts, value FROM ev WHERE user_id IS NOT NULL AND etype = 'purchase'),
     v AS (SELECT event_id, user_id, event_ts, {_jobj('ref')} AS ref FROM ev WHERE user_id IS NOT NULL AND etype = 'view'),
     m AS (SELECT p.event_id, p.value, v.ref,
                  row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_ts DESC NULLS LAST, v.event_id DESC NULLS LAST) AS r
           FROM p LEFT JOIN v ON v.user_id = p.user_id AND v.event_ts <= p.event_ts
                              AND v.event_ts >= p.event_ts - INTERVAL 24 HOUR)
SELECT ref, count(*)::BIGINT AS n_purchases, sum(value::DECIMAL(38,10))::DOUBLE AS amount FROM m WHERE r = 1 GROUP BY ref
"""

# ---------------------------------------------------------------- parse_event_props


def parse_event_props(spark: SparkSession, tables: str) -> DataFrame:
    """Typed fields of each event's JSON properties, with a status for null, malformed
    and empty payloads. Fields are taken by exact key and only with the expected type."""
    ev = distinct_events(spark, tables, "props").withColumn("v", J.parse("props"))
    ok = J.is_object(F.col("v")) & (F.size(F.json_object_keys("props")) > 0)
    status = (F.when(F.col("props").isNull(), "null").when(~J.is_object(F.col("v")), "malformed")
              .when(~ok, "empty").otherwise("ok"))
    v = F.col("v")
    items = F.when(F.schema_of_variant(J.field(v, "$.items")).startswith("ARRAY"),
                   F.try_variant_get(v, "$.items", "array<variant>"))
    fields = {
        **{k: J.string_field(v, f"$.{k}") for k in ["page", "ref", "q", "target", "currency", "plan", "code"]},
        "dur_ms": J.integer_field(v, "$.dur_ms", "bigint"),
        "pos_x": J.integer_field(v, "$.pos.x", "int"),
        "pos_y": J.integer_field(v, "$.pos.y", "int"),
        "utm_source": J.string_field(v, "$.utm.source"),
        "n_items": F.size(items).cast("int"),
        "item_qty": F.aggregate(items, F.lit(None).cast("long"),
                                lambda acc, x: F.when(J.integer_field(x, "$.qty").isNull(), acc)
                                .otherwise(F.coalesce(acc, F.lit(0).cast("long")) + J.integer_field(x, "$.qty"))),
    }
    return ev.select("event_id", status.alias("props_status"),
                     *[F.when(ok, c).alias(n) for n, c in fields.items()])


def _dk(path: str, kind: str) -> str:
    return {"str": f"CASE WHEN json_type(pj, '{path}') = 'VARCHAR' THEN json_extract_string(pj, '{path}') END",
            "int": f"CASE WHEN json_type(pj, '{path}') IN ('BIGINT', 'UBIGINT') THEN json_extract(pj, '{path}')::BIGINT END",
            }[kind]


PARSE_EVENT_PROPS_SQL = f"""
WITH e AS (SELECT event_id, props, {_PJ} FROM (SELECT DISTINCT event_id, props FROM app_events)),
     s AS (SELECT event_id, pj,
                  CASE WHEN props IS NULL THEN 'null'
                       WHEN pj IS NULL OR json_type(pj) <> 'OBJECT' THEN 'malformed'
                       WHEN len(json_keys(pj)) = 0 THEN 'empty' ELSE 'ok' END AS props_status FROM e)
SELECT event_id, props_status,
       {', '.join(f"CASE WHEN props_status = 'ok' THEN {_dk('$.' + k, 'str')} END AS {k}"
                  for k in ['page', 'ref', 'q', 'target', 'currency', 'plan', 'code'])},
       CASE WHEN props_status = 'ok' THEN {_dk('$.dur_ms', 'int')} END AS dur_ms,
       CASE WHEN props_status = 'ok' THEN {_dk('$.pos.x', 'int')} END::INTEGER AS pos_x,
       CASE WHEN props_status = 'ok' THEN {_dk('$.pos.y', 'int')} END::INTEGER AS pos_y,
       CASE WHEN props_status = 'ok' THEN {_dk('$.utm.source', 'str')} END AS utm_source,
       CASE WHEN props_status = 'ok' AND json_type(pj, '$.items') = 'ARRAY'
            THEN json_array_length(pj, '$.items') END::INTEGER AS n_items,
       CASE WHEN props_status = 'ok' AND json_type(pj, '$.items') = 'ARRAY'
            THEN (SELECT sum(q) FROM (SELECT unnest(json_extract(pj, '$.items[*].qty')::BIGINT[]) AS q)) END::BIGINT AS item_qty
FROM s
"""

# ---------------------------------------------------------------- windows


def hourly_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Events, users and value per tumbling UTC hour and event type."""
    ev = distinct_events(spark, tables, "event_ts", "user_id", "value", "etype")
    return (ev.groupBy(F.window("event_ts", "1 hour").start.alias("window_start"), F.col("etype").alias("event_type"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"),
                 exact_double_sum("value").alias("value_sum")))


HOURLY_EVENT_COUNTS_SQL = f"""
WITH {_EV}
SELECT {_HOUR} AS window_start, etype AS event_type, count(*)::BIGINT AS n_events,
       count(DISTINCT user_id)::BIGINT AS n_users, sum(value::DECIMAL(38,10))::DOUBLE AS value_sum
FROM ev GROUP BY 1, 2
"""


def sliding_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Event counts per type in one-hour windows sliding every fifteen minutes.

    Each user's events are first counted by quarter hour. A quarter is in four windows; its user is new in those that
    the user's quarter before isn't in, so users are added up and not told apart again in each window."""
    ev = distinct_events(spark, tables, "event_ts", "user_id", "etype")
    quarters = ev.groupBy("etype", "user_id", time_bucket("event_ts", 900).alias("quarter")).agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("quarter").over(Window.partitionBy("etype", "user_id").orderBy("quarter"))
    windows = quarters.withColumn("before", before).select("*", F.explode(F.sequence(F.col("quarter") - 3, F.col("quarter"))).alias("first"))
    new = F.col("user_id").isNotNull() & F.coalesce(F.col("first") > F.col("before"), F.lit(True))
    counts = windows.groupBy("first", "etype").agg(F.sum("n").alias("n_events"), F.count(F.when(new, 1)).alias("n_users"))
    return counts.select(F.timestamp_seconds(F.col("first") * 900).alias("window_start"), F.col("etype").alias("event_type"), "n_events", "n_users")


SLIDING_EVENT_COUNTS_SQL = f"""
WITH {_EV}, w AS (SELECT (time_bucket(INTERVAL 15 MINUTE, event_ts AT TIME ZONE 'UTC') - INTERVAL 15 MINUTE * k) AT TIME ZONE 'UTC' AS window_start,
                         etype, user_id FROM ev, range(4) t(k))
SELECT window_start, etype AS event_type, count(*)::BIGINT AS n_events, count(DISTINCT user_id)::BIGINT AS n_users
FROM w GROUP BY 1, 2
"""


def user_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Per-user sessions split by more than ``gap_minutes`` of inactivity."""
    ev = distinct_events(spark, tables, "user_id", "event_ts", "etype", where=F.col("user_id").isNotNull())
    s = sessionize(ev, "user_id", "event_ts", gap_minutes * 60,
                   {"n_purchases": (F.col("etype") == "purchase").cast("long")}, bucket_seconds=3_600)
    dur = F.floor((micros("session_end") - micros("session_start")) / F.lit(1_000_000)).cast("long")
    return s.select("user_id", "session_start", "session_end", "n_events", "n_purchases", dur.alias("duration_s"))


USER_SESSIONS_SQL = f"""
WITH {_EV}, u AS (SELECT user_id, event_ts, etype FROM ev WHERE user_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                            OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
           FROM u WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
     s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE etype = 'purchase')::BIGINT AS n_purchases,
       ((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000)::BIGINT AS duration_s
FROM s GROUP BY user_id, sid
"""

# ---------------------------------------------------------------- late_arrival_report


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """How late events arrive (ingest − event time), per UTC day of event time."""
    lag = micros("ingest_ts") - micros("event_ts")
    ev = distinct_events(spark, tables, utc_day("event_ts").alias("day"), lag.alias("lag"))
    c = F.col("lag")
    return ev.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(c > 60_000_000, 1)).alias("n_late_1m"),
        F.count(F.when(c > 3_600_000_000, 1)).alias("n_late_1h"),
        F.count(F.when(c > 86_400_000_000, 1)).alias("n_late_1d"),
        F.floor(F.max(c) / F.lit(1_000_000)).cast("long").alias("max_lag_s"),
        F.count(F.when(c < 0, 1)).alias("n_future"))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, event_ts, ingest_ts FROM app_events),
     l AS (SELECT {_DAY} AS day, epoch_us(ingest_ts) - epoch_us(event_ts) AS lag FROM e)
SELECT day, count(*)::BIGINT AS n_events, count(*) FILTER (WHERE lag > 60000000)::BIGINT AS n_late_1m,
       count(*) FILTER (WHERE lag > 3600000000)::BIGINT AS n_late_1h,
       count(*) FILTER (WHERE lag > 86400000000)::BIGINT AS n_late_1d,
       floor(max(lag) / 1000000)::BIGINT AS max_lag_s, count(*) FILTER (WHERE lag < 0)::BIGINT AS n_future
FROM l GROUP BY day
"""

# ---------------------------------------------------------------- daily_funnel


def daily_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, users who viewed, then clicked at or after their first view, then bought
    at or after that click. Built from per-(user, day) minima, so it is all aggregation, and
    redelivered copies change nothing."""
    ev = read_table(spark, tables, "app_events").where(F.col("user_id").isNotNull()).select(
        "user_id", utc_day("event_ts").alias("day"), "event_ts", norm_lower("event_type").alias("etype"))
    first_view = ev.where(F.col("etype") == "view").groupBy("user_id", "day").agg(F.min("event_ts").alias("fv"))
    first_click = (ev.where(F.col("etype") == "click").join(first_view, ["user_id", "day"])
                   .where(F.col("event_ts") >= F.col("fv")).groupBy("user_id", "day").agg(F.min("event_ts").alias("fc")))
    buyers = (ev.where(F.col("etype") == "purchase").join(first_click, ["user_id", "day"])
              .where(F.col("event_ts") >= F.col("fc")).select("user_id", "day").distinct())
    days = ev.select("day").distinct()
    v = first_view.groupBy("day").agg(F.count(F.lit(1)).alias("viewers"))
    c = first_click.groupBy("day").agg(F.count(F.lit(1)).alias("clickers"))
    b = buyers.groupBy("day").agg(F.count(F.lit(1)).alias("buyers"))
    zero = F.lit(0).cast("long")
    return (days.join(v, "day", "left").join(c, "day", "left").join(b, "day", "left")
            .select("day", F.coalesce("viewers", zero).alias("viewers"), F.coalesce("clickers", zero).alias("clickers"),
                    F.coalesce("buyers", zero).alias("buyers")))


DAILY_FUNNEL_SQL = f"""
WITH {_EV}, u AS (SELECT user_id, {_DAY} AS day, event_ts, etype FROM ev WHERE user_id IS NOT NULL),
     v AS (SELECT user_id, day, min(event_ts) AS fv FROM u WHERE etype = 'view' GROUP BY 1, 2),
     c AS (SELECT u.user_id, u.day, min(u.event_ts) AS fc FROM u JOIN v USING (user_id, day)
           WHERE u.etype = 'click' AND u.event_ts >= v.fv GROUP BY 1, 2),
     b AS (SELECT DISTINCT u.user_id, u.day FROM u JOIN c USING (user_id, day) WHERE u.etype = 'purchase' AND u.event_ts >= c.fc),
     d AS (SELECT DISTINCT day FROM u)
SELECT d.day, (SELECT count(*) FROM v WHERE v.day = d.day)::BIGINT AS viewers,
       (SELECT count(*) FROM c WHERE c.day = d.day)::BIGINT AS clickers,
       (SELECT count(*) FROM b WHERE b.day = d.day)::BIGINT AS buyers FROM d
"""

# ---------------------------------------------------------------- props_schema_drift


def props_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level JSON keys and value types per event type, with first appearance."""
    ev = distinct_events(spark, tables, "etype", "event_ts", "props").withColumn("v", J.parse("props"))
    ev = ev.where(J.is_object(F.col("v")))
    kv = ev.select("etype", "event_ts",
                   F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("key", "val"))
    kv = kv.select(F.col("etype").alias("event_type"), "key", J.json_type_of(F.col("val")).alias("json_type"), "event_ts")
    return kv.groupBy("event_type", "key", "json_type").agg(F.count(F.lit(1)).alias("n_events"),
                                                          F.min("event_ts").alias("first_seen"))


PROPS_SCHEMA_DRIFT_SQL = f"""
WITH {_EV}, o AS (SELECT etype, event_ts, pj FROM ev WHERE json_type(pj) = 'OBJECT'),
     k AS (SELECT etype, event_ts, pj, unnest(json_keys(pj)) AS key FROM o),
     t AS (SELECT etype, key, event_ts, json_type(json_extract(pj, '$."' || key || '"')) AS jt FROM k)
SELECT etype AS event_type, key,
       CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean' WHEN jt = 'NULL' THEN 'null'
            WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*)::BIGINT AS n_events, min(event_ts) AS first_seen
FROM t GROUP BY 1, 2, 3
"""
