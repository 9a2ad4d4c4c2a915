"""What users do within their sessions: ways between pages, purchases, and sessions that overlap.

A session is a run of a user's events without a pause of more than thirty minutes. One user holds
a large share of all events, maybe in a single endless session, so events are numbered and looked
up in buckets of an hour (``meridian.operators.ordered``), never by sorting a whole user or session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import json_props as J
from meridian.functions.common import utc_hour
from meridian.operators.ordered import next_row, number_stretches, running_totals
from meridian.plans.events import _EV, _HOUR, ERROR_SPIKE_HOURS_SQL, USER_SESSIONS_SQL, _jobj, error_spike_hours, user_sessions
from meridian.plans.inputs import distinct_events
from meridian.session import materialize, new_work_dir

GAP_SECONDS = 1_800
ORDER = ["event_ts", "event_id"]

#: Events with the number of their session, for the reference SQL below.
_NUMBERED = f"""
{_EV}, g AS (SELECT *, coalesce(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000, true)::INT AS new
             FROM ev WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
     n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session FROM g)"""


def _in_sessions(spark: SparkSession, tables: str, *columns: str | Column) -> DataFrame:
    events = distinct_events(spark, tables, "user_id", "event_ts", *columns, where=F.col("user_id").isNotNull())
    return number_stretches(events, ["user_id"], ORDER, GAP_SECONDS, number="session")


# ---------------------------------------------------------------- page_flows


def page_moves(spark: SparkSession, tables: str) -> DataFrame:
    """user_id, from_page and to_page of each page view: the page viewed next in the session, or null."""
    page = F.when(F.col("etype") == "view", J.object_string_field("props", "page")).alias("page")
    views = _in_sessions(spark, tables, page).where("page IS NOT NULL")
    followed = next_row(views, ["user_id"], ORDER, ["page", "session"])
    return followed.select("user_id", F.col("page").alias("from_page"),
                           F.when(F.col("next.session") == F.col("session"), F.col("next.page")).alias("to_page"))


def page_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Where users go from each page: moves to each next page (null: none in the session), the users
    who made them, and their share of all moves from that page."""
    flows = page_moves(spark, tables).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("n_moves"), F.count_distinct("user_id").alias("n_users"))
    totals = flows.groupBy(F.col("from_page").alias("page")).agg(F.sum("n_moves").alias("n"))
    return flows.join(totals, F.col("from_page") == F.col("page")).select(
        "from_page", "to_page", "n_moves", "n_users", (F.col("n_moves") / F.col("n")).alias("share"))


PAGE_FLOWS_SQL = f"""
WITH {_NUMBERED}, v AS (SELECT *, {_jobj('page')} AS page FROM n WHERE etype = 'view'),
     m AS (SELECT user_id, page AS from_page, lead(page) OVER (PARTITION BY user_id, session ORDER BY event_ts, event_id) AS to_page
           FROM v WHERE page IS NOT NULL),
     f AS (SELECT from_page, to_page, count(*) AS n, count(DISTINCT user_id) AS u FROM m GROUP BY 1, 2)
SELECT from_page, to_page, n::BIGINT AS n_moves, u::BIGINT AS n_users, (n / sum(n) OVER (PARTITION BY from_page))::DOUBLE AS share FROM f
"""

# ---------------------------------------------------------------- page_importance


def page_importance(spark: SparkSession, tables: str, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """Views and score of each page, where a page is important if users come to it from important pages.

    Scores solve the weighted PageRank equations: a page passes ``damping`` of its score on, in proportion
    to the moves from it (to itself, too), pages without moves pass theirs to all alike, and the rest is
    dealt evenly. Scores are passed on until all changes of a turn add up to less than ``tolerance``. Events
    are reduced to one row for each pair of pages before the first turn."""
    work = new_work_dir(spark, "page_importance")
    flows = page_moves(spark, tables).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))
    flows = materialize(flows, f"{work}/flows")
    pages = materialize(flows.groupBy(F.col("from_page").alias("page")).agg(
        F.sum("n").alias("n_views"), F.sum(F.when(F.col("to_page").isNotNull(), F.col("n"))).alias("n_out")), f"{work}/pages")
    count = pages.count()
    edges = flows.where("to_page IS NOT NULL").join(pages, F.col("from_page") == F.col("page")).select(
        "from_page", "to_page", (F.col("n") / F.col("n_out")).alias("part"))
    edges = materialize(edges, f"{work}/edges")

    stuck = F.sum(F.when(F.col("n_out").isNull(), F.col("score")))
    scores = pages.withColumn("score", F.lit(1.0 / max(count, 1)))
    kept, change, turn = scores.agg(stuck).first()[0] or 0.0, 1.0 if count else 0.0, 0
    while change >= tolerance:
        received = (edges.join(scores.select("page", "score"), F.col("from_page") == F.col("page"))
                    .groupBy("to_page").agg(F.sum(F.col("part") * F.col("score")).alias("received")))
        score = F.lit((1 - damping + damping * kept) / count) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
        following = scores.select("page", "n_views", "n_out", F.col("score").alias("before")).join(received, F.col("page") == F.col("to_page"), "left")
        scores = materialize(following.select("page", "n_views", "n_out", "before", score.alias("score")), f"{work}/scores{turn}")
        kept, change = scores.agg(F.coalesce(stuck, F.lit(0.0)), F.sum(F.abs(F.col("score") - F.col("before")))).first()
        turn += 1
    return scores.select("page", "n_views", "score")


# ---------------------------------------------------------------- sessions_in_error_spikes


def sessions_in_error_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Each session with each error spike hour that it overlaps, and its own errors in that hour.

    Both sides meet in the hours they touch. Spike hours don't overlap, so a pair meets once."""
    error = F.coalesce(F.col("etype") == "error", F.lit(False))
    events = _in_sessions(spark, tables, error.alias("error")).withColumn("hour", utc_hour("event_ts"))
    hourly = events.groupBy("user_id", "session", "hour").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"),
                                                              F.count_if("error").alias("own_errors"))
    hourly = materialize(hourly, f"{new_work_dir(spark, 'sessions_in_error_spikes')}/hourly")
    sessions = hourly.groupBy("user_id", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"))
    spikes = error_spike_hours(spark, tables).select(F.col("hour").alias("spike"))
    touched = F.explode(F.sequence(utc_hour("session_start"), utc_hour("session_end"), F.expr("INTERVAL 1 HOUR"))).alias("hour")
    hit = sessions.select("*", touched).join(spikes, F.col("hour") == F.col("spike"))
    own = hourly.select("user_id", "session", "hour", "own_errors")
    return hit.join(own, ["user_id", "session", "hour"], "left").select(
        "user_id", "session_start", "session_end", "hour", F.coalesce("own_errors", F.lit(0)).alias("own_errors"))


SESSIONS_IN_ERROR_SPIKES_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}), k AS ({ERROR_SPIKE_HOURS_SQL}),
     e AS (SELECT user_id, event_ts FROM (SELECT DISTINCT * FROM app_events) WHERE lower(trim(event_type)) = 'error')
SELECT s.user_id, s.session_start, s.session_end, k.hour,
       (SELECT count(*) FROM e WHERE e.user_id = s.user_id AND e.event_ts BETWEEN s.session_start AND s.session_end
                                 AND e.event_ts >= k.hour AND e.event_ts < k.hour + INTERVAL 1 HOUR)::BIGINT AS own_errors
FROM s JOIN k ON s.session_start < k.hour + INTERVAL 1 HOUR AND s.session_end >= k.hour
"""

# ---------------------------------------------------------------- peak_open_sessions


def peak_open_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """The most sessions open at one instant of each hour, and the first instant with that many.

    Each session adds one where it starts and takes one away just after it ends; the running total is the
    number open. It is summed up within each minute and then over the minutes, so the one ordered pass
    sees a row for each minute of the period. Each hour's start counts as an instant, for sessions that
    began earlier."""
    sessions = user_sessions(spark, tables).select("session_start", "session_end")
    sessions = materialize(sessions, f"{new_work_dir(spark, 'peak_open_sessions')}/sessions")
    after = F.timestamp_micros(F.unix_micros("session_end") + 1)
    changes = sessions.select(F.explode(F.array(F.struct(F.col("session_start").alias("ts"), F.lit(1).alias("n")),
                                                F.struct(after.alias("ts"), F.lit(-1).alias("n")))).alias("c")).select("c.*")
    span = sessions.agg(F.min(utc_hour("session_start")).alias("lo"), F.max(utc_hour("session_end")).alias("hi")).where("lo IS NOT NULL")
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"), F.lit(0).alias("n"))
    changes = changes.unionByName(hours).groupBy("ts").agg(F.sum("n").alias("n"))
    totals = running_totals(changes, [], ["ts"], "n", bucket_seconds=60, total="open")
    top = F.struct("open", (-F.unix_micros("ts")).alias("early"))
    peaks = totals.where("open > 0").groupBy(utc_hour("ts").alias("hour")).agg(F.max(top).alias("top"))
    return peaks.select("hour", F.col("top.open").alias("peak_sessions"), F.timestamp_micros(-F.col("top.early")).alias("peak_ts"))


PEAK_OPEN_SESSIONS_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL}),
     h AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', session_start AT TIME ZONE 'UTC'), session_end AT TIME ZONE 'UTC', INTERVAL 1 HOUR))
                  AT TIME ZONE 'UTC' AS hour FROM s),
     t AS (SELECT session_start AS ts FROM s UNION SELECT hour FROM h),
     c AS (SELECT t.ts, count(*) AS n FROM t JOIN s ON s.session_start <= t.ts AND s.session_end >= t.ts GROUP BY 1),
     r AS (SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, n, ts FROM c)
SELECT hour, max(n)::BIGINT AS peak_sessions, arg_min(ts, (-n, ts)) AS peak_ts FROM r GROUP BY 1
"""

# ---------------------------------------------------------------- event_patterns


def event_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases that followed a view and then clicks, with no error or other purchase on the way.

    A purchase or error closes a stretch of its session. A purchase's own stretch matches if it holds a view
    and a later click."""
    events = distinct_events(spark, tables, "user_id", "event_ts", "etype", where=F.col("user_id").isNotNull())
    rows = number_stretches(events, ["user_id"], ORDER, GAP_SECONDS, closes=F.col("etype").isin("purchase", "error"))
    rows = materialize(rows.where(F.col("etype").isin("view", "click", "purchase")), f"{new_work_dir(spark, 'event_patterns')}/rows")
    place = F.struct(*ORDER)
    only = lambda kind: F.when(F.col("etype") == kind, place)
    ends = rows.groupBy("user_id", "stretch").agg(F.min(only("view")).alias("view"), F.max(only("purchase")).alias("purchase")).where(
        "view IS NOT NULL AND purchase IS NOT NULL")
    clicks = rows.where("etype = 'click'").join(ends, ["user_id", "stretch"]).where(place > F.col("view"))
    return clicks.groupBy("user_id", "purchase", "view").agg(F.count(F.lit(1)).alias("n_clicks")).select(
        F.col("purchase.event_id").alias("purchase_id"), "user_id", F.col("purchase.event_ts").alias("purchase_ts"),
        F.col("view.event_id").alias("view_id"), F.col("view.event_ts").alias("view_ts"), "n_clicks")


EVENT_PATTERNS_SQL = f"""
WITH {_NUMBERED},
     p AS (SELECT *, coalesce(sum((etype IN ('purchase', 'error'))::INT) OVER (PARTITION BY user_id, session ORDER BY event_ts, event_id
                                                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part FROM n),
     v AS (SELECT *, min(CASE WHEN etype = 'view' THEN (event_ts, event_id) END) OVER (PARTITION BY user_id, session, part) AS view FROM p),
     c AS (SELECT user_id, session, part, view, count(*) AS n FROM v WHERE etype = 'click' AND (event_ts, event_id) > view GROUP BY ALL)
SELECT v.event_id AS purchase_id, user_id, v.event_ts AS purchase_ts, c.view[2] AS view_id, c.view[1] AS view_ts, c.n::BIGINT AS n_clicks
FROM v JOIN c USING (user_id, session, part) WHERE v.etype = 'purchase'
"""
