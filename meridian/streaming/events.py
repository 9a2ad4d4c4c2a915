"""Structured Streaming jobs over an event feed that arrives as Parquet files.

Sources are file streams with the declared schema, read in arrival order
(``maxFilesPerTrigger``). File sinks are exactly-once through their metadata log, and
every query keeps its progress in a checkpoint folder, so a stopped job restarted on
the same checkpoint continues where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import json_props as J
from meridian.functions.common import exact_double_sum, micros, norm_lower, utc_day
from meridian.operators.ordered import count_before, earlier_max
from meridian.plans.maintenance import add_version, current_version, replace_partitions
from meridian.session import ensure_settings
from meridian.sources.tables import SCHEMAS

EVENT_TYPES = ["view", "click", "purchase", "signup", "error"]
INGESTED_SCHEMA = ("event_id BIGINT, event_ts TIMESTAMP, ingest_ts TIMESTAMP, user_id BIGINT, event_type STRING, "
                   "value DOUBLE, props STRING, props_ok BOOLEAN, event_date DATE")
INGEST_COLUMNS = ["event_id", "event_ts", "ingest_ts", "user_id", "event_type", "value", "props", "event_date", "props_ok"]


def event_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    ensure_settings(spark)
    return (spark.readStream.schema(SCHEMAS["app_events"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def append_new(spark: SparkSession, batch: DataFrame, path: str, schema: str) -> list:
    """Append the events that the table at ``path`` does not hold yet, by event_id, and return the
    event dates of the batch. Copies share their event_ts, so only those dates are looked up,
    however late a copy or a repeated batch comes. Rows are dealt by date first, so that a date gets few
    files from a batch, not one from each task; all later batches of that date open them."""
    dates = [r[0] for r in batch.select("event_date").distinct().collect()]
    if dates:
        stored = spark.read.schema(schema).parquet(path).where(F.col("event_date").isin(dates))
        new = batch.join(stored.select("event_id"), "event_id", "left_anti")
        new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path)
    return dates


def ingest_events(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Process every file that has arrived in ``source_dir``: normalize event types, append events
    not seen before to the table ``out_dir``/events, and those of unknown type to
    ``out_dir``/quarantine, both partitioned by event_date. Delayed events are kept however late
    they are. A batch that is repeated after a restart adds only what is missing."""
    add_version(spark, f"{out_dir}/events", 0, "first")
    clean, quarantine = current_version(spark, f"{out_dir}/events")[1], f"{out_dir}/quarantine"
    for path in (clean, quarantine):
        ensure_table(spark, path, INGESTED_SCHEMA, "event_date")
    good = F.coalesce(F.col("event_type").isin(EVENT_TYPES), F.lit(False))

    def merge(batch: DataFrame, batch_id: int) -> None:
        b = batch.dropDuplicates(["event_id"]).withColumns({
            "event_type": norm_lower("event_type"), "event_date": utc_day("event_ts"),
            "props_ok": J.is_object(J.parse("props"))}).persist()
        append_new(spark, b.where(good), clean, INGESTED_SCHEMA)
        append_new(spark, b.where(~good), quarantine, INGESTED_SCHEMA)
        b.unpersist()

    _run(event_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint_dir))


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    path = current_version(spark, f"{out_dir}/events")[1]
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).select(*INGEST_COLUMNS)


ON_TIME_SCHEMA = "event_id BIGINT, event_ts TIMESTAMP, event_type STRING, batch BIGINT"
LATEST_SCHEMA = "batch BIGINT, latest BIGINT"


def keep_on_time(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1, delay: str = "1 hour") -> None:
    """Append to the table ``out_dir``/events each event, once, that is at most ``delay`` behind the latest
    event that arrived before it (by ingest_ts, then event_id).

    A watermark only moves between batches, so it lets pass what is late within its own batch. Here each
    row is compared with all rows before it, and what is kept doesn't depend on how the feed is cut
    into batches. ``out_dir``/latest has the latest event time of each batch in microseconds. A copy of an
    event has its event_ts, so only stored events that could still be on time are looked up. A batch
    that is repeated after a restart adds only what is missing."""
    events, latest = f"{out_dir}/events", f"{out_dir}/latest"
    ensure_table(spark, events, ON_TIME_SCHEMA, "batch")
    spark.createDataFrame([], LATEST_SCHEMA).write.mode("append").parquet(latest)
    margin = F.expr(f"INTERVAL {delay}")

    def keep(batch: DataFrame, number: int) -> None:
        rows = batch.select("event_id", "event_ts", "ingest_ts", norm_lower("event_type").alias("event_type")).where("event_ts IS NOT NULL").persist()
        before = spark.read.schema(LATEST_SCHEMA).parquet(latest).where(F.col("batch") < number).agg(F.max("latest")).first()[0]
        known = F.timestamp_micros(F.lit(before).cast("long"))
        seen = earlier_max(rows, ["ingest_ts", "event_id"], "event_ts", name="seen")
        on_time = seen.where(F.coalesce(F.col("event_ts") >= F.greatest("seen", known) - margin, F.lit(True)))
        stored = spark.read.schema(ON_TIME_SCHEMA).parquet(events)
        if before is not None:
            stored = stored.where(F.col("event_ts") >= known - margin)
        new = on_time.dropDuplicates(["event_id"]).join(stored.select("event_id"), "event_id", "left_anti")
        new.select("event_id", "event_ts", "event_type", F.lit(number).cast("long").alias("batch")).write.mode("append").partitionBy("batch").parquet(events)
        rows.agg(F.lit(number).cast("long").alias("batch"), F.max(F.unix_micros("event_ts")).alias("latest")).write.mode("append").parquet(latest)
        rows.unpersist()

    _run(event_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(keep)
         .option("checkpointLocation", checkpoint_dir))


def window_counts_watermark(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            files_per_batch: int = 1, window: str = "10 minutes", delay: str = "1 hour") -> None:
    """Distinct events per tumbling ``window`` of event time and type, appended to ``out_dir``/counts once the
    watermark (latest event time minus ``delay``) passes the window's end.

    Exactly the events that are on time count (see ``keep_on_time``). They are read from their own table in
    one go, as its files aren't in order of arrival; the state holds only the open windows' counts."""
    keep_on_time(spark, source_dir, f"{out_dir}/on_time", f"{checkpoint_dir}/on_time", files_per_batch, delay)
    ev = spark.readStream.schema(ON_TIME_SCHEMA).parquet(f"{out_dir}/on_time/events").withWatermark("event_ts", delay)
    counts = ev.groupBy(F.window("event_ts", window), "event_type").agg(F.count(F.lit(1)).alias("n_events"))
    out = counts.select(F.col("window.start").alias("window_start"), "event_type", "n_events")
    _run(out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint_dir}/counts")
         .option("path", f"{out_dir}/counts"))


def user_sessions_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, gap: str = "30 minutes", delay: str = "1 hour") -> None:
    """Per-user sessions (``gap`` of inactivity) over distinct events with non-null
    user, emitted in append mode when the watermark closes them."""
    ev = event_stream(spark, source_dir, files_per_batch).withWatermark("event_ts", delay)
    ev = (ev.dropDuplicatesWithinWatermark(["event_id"]).where(F.col("user_id").isNotNull())
          .withColumn("etype", norm_lower("event_type")))
    s = ev.groupBy("user_id", F.session_window("event_ts", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(F.col("etype") == "purchase", 1)).alias("n_purchases"),
        F.max("event_ts").alias("session_end"))
    out = s.select("user_id", F.col("s.start").alias("session_start"), "session_end", "n_events", "n_purchases",
                   F.floor((micros("session_end") - micros(F.col("s.start"))) / F.lit(1_000_000)).cast("long")
                   .alias("duration_s"))
    _run(out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
         .option("path", out_dir))


def _user_events(spark: SparkSession, source_dir: str, files_per_batch: int, delay: str) -> DataFrame:
    """event_id, event_ts, user_id and etype of events with a user, each once."""
    ev = event_stream(spark, source_dir, files_per_batch).where(F.col("user_id").isNotNull())
    ev = ev.select("event_id", "event_ts", "user_id", norm_lower("event_type").alias("etype"))
    return ev.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["event_id"])


def abandoned_visits(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 1, patience: str = "30 minutes", delay: str = "1 hour") -> None:
    """Append to ``out_dir`` each click that no other click or purchase of its user follows within
    ``patience`` (that long after it still counts), once the watermark has passed that time.

    Clicks and purchases no further apart form a session window, which stays open while a later one may
    join it. Only its last event can be an abandoned click."""
    ev = _user_events(spark, source_dir, files_per_batch, delay).where(F.col("etype").isin("click", "purchase"))
    runs = ev.groupBy("user_id", F.session_window("event_ts", f"{patience} 1 microsecond")).agg(F.max(F.struct("event_ts", "event_id", "etype")).alias("last"))
    out = runs.where("last.etype = 'click'").select(F.col("last.event_id").alias("click_id"), "user_id", F.col("last.event_ts").alias("click_ts"))
    _run(out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
         .option("path", out_dir))


VIEWS_SCHEMA = "purchase_id BIGINT, user_id BIGINT, purchase_ts TIMESTAMP, n_views BIGINT"
WAITING_SCHEMA = "event_id BIGINT, event_ts TIMESTAMP, user_id BIGINT, etype STRING, batch BIGINT"


def views_before_purchases(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1, span: str = "1 hour", delay: str = "1 hour") -> None:
    """Append to ``out_dir`` each purchase with the number of its user's views in the ``span`` up to it, both
    ends included, once the latest event is ``delay`` and ``span`` ahead of it.

    Until then a purchase waits for views that arrive late; one that arrives later itself is left out. Each batch keeps the events that later ones still need in
    ``checkpoint_dir``/waiting, so it reads only those of the batch before it. Views are counted along each
    user's time, never paired with purchases, as a busy user has many of both. A batch that is repeated after a
    restart adds only what is missing."""
    waiting, latest = f"{checkpoint_dir}/waiting", f"{checkpoint_dir}/latest"
    ensure_table(spark, waiting, WAITING_SCHEMA, "batch")
    for path, schema in ((latest, LATEST_SCHEMA), (out_dir, VIEWS_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    late, length = F.expr(f"INTERVAL {delay}"), F.expr(f"INTERVAL {span}")

    def count(batch: DataFrame, number: int) -> None:
        rows = batch.where("user_id IS NOT NULL").select("event_id", "event_ts", "user_id", norm_lower("event_type").alias("etype"))
        rows.agg(F.lit(number).cast("long").alias("batch"), F.max(F.unix_micros("event_ts")).alias("latest")).write.mode("append").parquet(latest)
        tops = spark.read.schema(LATEST_SCHEMA).parquet(latest).where(F.col("batch") <= number)
        before, now = tops.agg(F.max(F.when(F.col("batch") < number, F.col("latest"))), F.max("latest")).first()
        # Purchases between these times are due now.
        before, now = (F.timestamp_micros(F.lit(x).cast("long")) - late - length for x in (before, now))
        kept = spark.read.schema(WAITING_SCHEMA).parquet(waiting).where(F.col("batch") == number - 1).drop("batch")
        events = rows.where(F.col("etype").isin("view", "purchase")).unionByName(kept)
        (events.where(F.col("event_ts") >= now - length).withColumn("batch", F.lit(number).cast("long"))
         .write.mode("append").partitionBy("batch").parquet(waiting))

        due = (F.col("event_ts") < now) & F.coalesce(F.col("event_ts") >= before, F.lit(True))
        counts = count_before(events.distinct(), ["user_id"], "event_ts", (F.col("etype") == "purchase") & due, F.col("etype") == "view", span, name="n_views")
        counts = counts.select(F.col("event_id").alias("purchase_id"), "user_id", F.col("event_ts").alias("purchase_ts"), "n_views")
        stored = spark.read.schema(VIEWS_SCHEMA).parquet(out_dir).where(F.coalesce(F.col("purchase_ts") >= before, F.lit(True)))
        counts.join(stored.select("purchase_id"), "purchase_id", "left_anti").write.mode("append").parquet(out_dir)

    _run(event_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(count)
         .option("checkpointLocation", f"{checkpoint_dir}/stream"))


def hourly_counts(events: DataFrame) -> DataFrame:
    """window_start, event_type, n_events, n_users, value_sum of distinct events."""
    return (events.groupBy(F.date_trunc("hour", "event_ts").alias("window_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"),
                 exact_double_sum("value").alias("value_sum")))


RAW_SCHEMA = SCHEMAS["app_events"] + ", event_date DATE"
HOURLY_SCHEMA = "window_start TIMESTAMP, event_type STRING, n_events BIGINT, n_users BIGINT, value_sum DOUBLE, hour_key STRING"


def ensure_table(spark: SparkSession, path: str, schema: str, partition: str) -> None:
    """Create an empty partitioned table at ``path`` unless it exists (appending nothing)."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(path)


def hourly_backfill(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1) -> None:
    """Keep an hourly count table right as late events arrive.

    Each batch appends its events that are not yet stored (by event_id, looked up only
    in the event dates the batch touches) to a raw store partitioned by event_date,
    then recomputes just the touched hours from the store and replaces those hour
    partitions of ``store_dir``/hourly. Replaying a batch after a restart finds its
    events already stored and recomputes the same hours, so nothing is counted twice."""
    raw_path, hourly_path = f"{store_dir}/raw", f"{store_dir}/hourly"
    ensure_table(spark, raw_path, RAW_SCHEMA, "event_date")

    def merge(batch: DataFrame, batch_id: int) -> None:
        b = batch.dropDuplicates(["event_id"]).withColumns({
            "event_type": norm_lower("event_type"), "event_date": utc_day("event_ts")}).persist()
        dates = append_new(spark, b, raw_path, RAW_SCHEMA)
        if not dates:
            b.unpersist()
            return
        hours = b.select(F.date_trunc("hour", "event_ts").alias("window_start")).distinct()
        stored = spark.read.schema(RAW_SCHEMA).parquet(raw_path).where(F.col("event_date").isin(dates))
        touched = stored.join(hours, F.date_trunc("hour", stored["event_ts"]) == hours["window_start"], "left_semi")
        fresh = hourly_counts(touched).withColumn("hour_key", F.date_format("window_start", "yyyyMMddHH"))
        replace_partitions(spark, fresh, hourly_path, ["hour_key"], None)
        b.unpersist()

    _run(event_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint_dir))


def read_hourly(spark: SparkSession, store_dir: str) -> DataFrame:
    return (spark.read.schema(HOURLY_SCHEMA).parquet(f"{store_dir}/hourly")
            .select("window_start", "event_type", "n_events", "n_users", "value_sum"))
