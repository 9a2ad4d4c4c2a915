"""Structured Streaming jobs over order files: keyed upsert and incremental daily totals.

Both merge each micro-batch into a Parquet table with ``foreachBatch``. A merge only
rewrites the partitions its keys fall in, and re-running a batch after a restart
produces the same table, which makes the at-least-once ``foreachBatch`` effectively
exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.common import exact_sum, utc_day
from meridian.plans.maintenance import replace_partitions
from meridian.session import ensure_settings
from meridian.sources.tables import SCHEMAS

ORDER_COLUMNS = ["order_id", "buyer_id", "order_status", "total_price", "order_ts", "priority"]
UPSERT_SCHEMA = SCHEMAS["shop_orders"] + ", bucket INT"
TOTALS_SCHEMA = "day DATE, n_orders BIGINT, value DECIMAL(38,2), last_batch BIGINT, month STRING"


def order_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    ensure_settings(spark)
    return (spark.readStream.schema(SCHEMAS["shop_orders"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def ensure_table(spark: SparkSession, path: str, schema: str, partition: str) -> None:
    """Create an empty partitioned table at ``path`` unless it exists (appending nothing)."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(partition).parquet(path)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def upsert_orders(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  buckets: int = 16, files_per_batch: int = 1) -> None:
    """Upsert every arriving order into the table at ``table_dir`` keyed by order_id.

    The table is partitioned by ``pmod(hash(order_id), buckets)``; a batch rewrites only
    the buckets its keys hash to, replacing existing keys and inserting new ones."""
    path = f"{table_dir}/orders"
    ensure_table(spark, path, UPSERT_SCHEMA, "bucket")

    def merge(batch: DataFrame, batch_id: int) -> None:
        b = (batch.dropDuplicates(["order_id"]).withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets))
                                                          .cast("int")).persist())
        touched = [r[0] for r in b.select("bucket").distinct().collect()]
        if touched:
            cur = _table(spark, path, UPSERT_SCHEMA).where(F.col("bucket").isin(touched))
            kept = cur.join(b.select("order_id"), "order_id", "left_anti")
            merged = kept.select(*ORDER_COLUMNS, "bucket").unionByName(b.select(*ORDER_COLUMNS, "bucket"))
            replace_partitions(spark, merged, path, ["bucket"], f"{table_dir}/staging/{batch_id}")
        b.unpersist()

    _run(order_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint_dir))


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(UPSERT_SCHEMA).parquet(f"{table_dir}/orders").select(*ORDER_COLUMNS)


def daily_totals_incremental(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1) -> None:
    """Maintain daily order counts and value as order files arrive.

    The ids already counted are remembered in the stream's de-duplication state, so a
    copy arriving in a later batch is not counted again. Each batch's per-day deltas are
    merged into the totals table (partitioned by month): only touched months are
    rewritten, adding the delta to the stored totals. A replayed batch is recognized by
    its batch id in the table and skipped."""
    path = f"{table_dir}/daily"
    ensure_table(spark, path, TOTALS_SCHEMA, "month")
    ev = order_stream(spark, source_dir, files_per_batch).dropDuplicates(["order_id"])
    deltas_stream = ev.select("order_id", utc_day("order_ts").alias("day"), "total_price")

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("day").agg(F.count(F.lit(1)).alias("n_orders"),
                                         exact_sum(F.col("total_price"), 38, 2).alias("value"))
        delta = delta.withColumn("month", F.date_format("day", "yyyy-MM")).persist()
        months = [r[0] for r in delta.select("month").distinct().collect()]
        cur = _table(spark, path, TOTALS_SCHEMA).where(F.col("month").isin(months))
        # A month already carrying this batch id was merged before a restart; skip it.
        done = [r[0] for r in cur.where(F.col("last_batch") >= batch_id).select("month").distinct().collect()]
        todo = [m for m in months if m not in done]
        if todo:
            d = delta.where(F.col("month").isin(todo)).withColumn("last_batch", F.lit(batch_id).cast("long"))
            both = cur.where(F.col("month").isin(todo)).unionByName(d.select(*cur.columns))
            merged = both.groupBy("day", "month").agg(F.sum("n_orders").alias("n_orders"),
                                                      F.sum("value").cast("decimal(38,2)").alias("value"))
            merged = merged.withColumn("last_batch", F.lit(batch_id).cast("long"))
            replace_partitions(spark, merged.select("day", "n_orders", "value", "last_batch", "month"), path,
                               ["month"], f"{table_dir}/staging/{batch_id}")
        delta.unpersist()

    _run(deltas_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir))


def read_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{table_dir}/daily").select("day", "n_orders", "value")
