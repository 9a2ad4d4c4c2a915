"""Small daily summaries that stand in for events: audiences of channels, and totals of archived days."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import json_props as J
from meridian.functions.common import exact_double_sum, norm_lower, utc_day
from meridian.plans.events import _EV
from meridian.plans.maintenance import replace_partitions, write_partitioned
from meridian.session import new_work_dir
from meridian.sources.tables import SCHEMAS, read_table

# ---------------------------------------------------------------- audience_overlap

#: A sketch keeps at most 2^15 hashes: exact up to that many users, and off by 0.6% (one sigma) beyond.
SKETCH_BITS = 15
AUDIENCE_SCHEMA = "day DATE, ref STRING, users BINARY"


def write_daily_audiences(spark: SparkSession, tables: str, path: str) -> None:
    """One theta sketch of the users that each referral channel brought on each day. Users who repeat an event
    count once, so redelivered copies needn't be dropped."""
    ref = F.when(norm_lower("event_type") == "view", J.object_string_field("props", "ref"))
    views = read_table(spark, tables, "app_events").where("user_id IS NOT NULL").select(utc_day("event_ts").alias("day"), ref.alias("ref"), "user_id")
    views.where("ref IS NOT NULL").groupBy("day", "ref").agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users")).write.parquet(path)


def overlaps(spark: SparkSession, path: str) -> DataFrame:
    """For each month, the estimated users of every two channels, apart and together, from the summaries at
    ``path`` alone. Any other span of days could be asked for in the same way."""
    daily = spark.read.schema(AUDIENCE_SCHEMA).parquet(path)
    monthly = daily.groupBy(F.trunc("day", "month").alias("month"), "ref").agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))
    a = monthly.select("month", F.col("ref").alias("ref_a"), F.col("users").alias("a"))
    b = monthly.select("month", F.col("ref").alias("ref_b"), F.col("users").alias("b"))
    size = F.theta_sketch_estimate
    return a.join(b, "month").where("ref_a < ref_b").select(
        "month", "ref_a", "ref_b", size("a").alias("users_a"), size("b").alias("users_b"),
        size(F.theta_intersection("a", "b")).alias("users_both"), size(F.theta_union("a", "b", SKETCH_BITS)).alias("users_either"))


def audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Users that every two referral channels share in each month, estimated from daily summaries."""
    path = f"{new_work_dir(spark, 'audience_overlap')}/daily"
    write_daily_audiences(spark, tables, path)
    return overlaps(spark, path)


# ---------------------------------------------------------------- archive_old_events

TOTALS_SCHEMA = "event_type STRING, n_events BIGINT, n_users BIGINT, value_sum DOUBLE, day DATE"
STORED_SCHEMA = SCHEMAS["app_events"] + ", event_date DATE"


def daily_totals(events: DataFrame) -> DataFrame:
    """event_type, n_events, n_users, value_sum of distinct events for each day (event_date)."""
    return events.groupBy(F.col("event_date").alias("day"), norm_lower("event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"), exact_double_sum("value").alias("value_sum"))


def write_event_store(spark: SparkSession, tables: str, store: str) -> None:
    """Events, each once, in a partition for each day, and empty tables of totals and of archived spans."""
    events = read_table(spark, tables, "app_events").dropDuplicates(["event_id"]).withColumn("event_date", utc_day("event_ts"))
    write_partitioned(events, f"{store}/events", "event_date")
    spark.createDataFrame([], TOTALS_SCHEMA).write.partitionBy("day").parquet(f"{store}/totals")
    spark.createDataFrame([], "cutoff DATE").write.parquet(f"{store}/archived")


def _stored(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Events, totals, and the first day that isn't archived (null: none is)."""
    cutoff = spark.read.schema("cutoff DATE").parquet(f"{store}/archived").agg(F.max("cutoff").alias("cutoff"))
    return (spark.read.schema(STORED_SCHEMA).parquet(f"{store}/events"), spark.read.schema(TOTALS_SCHEMA).parquet(f"{store}/totals"), cutoff)


def archive_events(spark: SparkSession, store: str, days: int = 30) -> None:
    """Replace events of days more than ``days`` before the latest by their daily totals.

    Totals are written first. Then one small file moves the cutoff, from which on readers take the totals of
    earlier days, and last the events go. Stopped anywhere and run again, it finds the same totals to write
    or only events left to remove. Days before the cutoff take no more events."""
    events, _, archived = _stored(spark, store)
    done = archived.first()["cutoff"]
    cutoff = events.agg(F.date_sub(F.max("event_date"), days).alias("cutoff")).first()["cutoff"]
    if cutoff is None:
        return
    old = events.where(F.col("event_date") < F.lit(cutoff))
    if done is None or cutoff > done:
        due = old if done is None else old.where(F.col("event_date") >= F.lit(done))
        replace_partitions(spark, daily_totals(due), f"{store}/totals", ["day"], None)
        spark.createDataFrame([(cutoff,)], "cutoff DATE").coalesce(1).write.mode("append").parquet(f"{store}/archived")
    nothing = spark.createDataFrame([], SCHEMAS["app_events"])
    days_left = [row["event_date"] for row in old.select("event_date").distinct().collect()]  # the days since the last run
    with ThreadPoolExecutor(8) as several:
        list(several.map(lambda day: nothing.write.mode("overwrite").parquet(f"{store}/events/event_date={day}"), days_left))


def read_daily_report(spark: SparkSession, store: str) -> DataFrame:
    """Totals of each day and event type, archived or not."""
    events, totals, archived = _stored(spark, store)
    cutoff = F.broadcast(archived)  # one row
    before = lambda day: F.coalesce(F.col(day) < F.col("cutoff"), F.lit(False))
    kept = totals.join(cutoff, before("day")).withColumn("archived", F.lit(True))
    live = daily_totals(events.join(cutoff, ~before("event_date"))).withColumn("archived", F.lit(False))
    return kept.unionByName(live, allowMissingColumns=True).select("day", "event_type", "n_events", "n_users", "value_sum", "archived")


def archive_old_events(spark: SparkSession, tables: str) -> DataFrame:
    """Store all events, archive those older than thirty days, and report each day's totals from what is left."""
    store = new_work_dir(spark, "archive_old_events")
    write_event_store(spark, tables, store)
    archive_events(spark, store)
    return read_daily_report(spark, store)


ARCHIVE_OLD_EVENTS_SQL = f"""
WITH {_EV}, d AS (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS day FROM ev), c AS (SELECT max(day) - 30 AS cutoff FROM d)
SELECT day, etype AS event_type, count(*)::BIGINT AS n_events, count(DISTINCT user_id)::BIGINT AS n_users,
       sum(value::DECIMAL(38,10))::DOUBLE AS value_sum, day < any_value(cutoff) AS archived
FROM d, c GROUP BY 1, 2
"""
