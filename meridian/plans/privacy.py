"""Buyers' data under privacy rules: complete copies for those who ask, and tables without names for analysts."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from meridian.plans.inputs import distinct_orders
from meridian.session import new_work_dir
from meridian.sources.tables import read_table

# ---------------------------------------------------------------- export_user_data

EXPORT_SCHEMA = "buyer_id BIGINT, table_name STRING, record_key STRING, record_ts TIMESTAMP, record STRING"
#: Spark's default format cuts a timestamp to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def as_json(df: DataFrame) -> Column:
    """A row as a JSON object from which each value can be read back exactly. Decimals are strings, as many
    readers would turn numbers into floating point; timestamps have microseconds."""
    values = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name) for f in df.schema]
    return F.to_json(F.struct(*values), JSON_OPTIONS)


def export_user_data(spark: SparkSession, tables: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write all that is held about each buyer_id in ``requests`` as JSON lines, a folder for each buyer, and
    return the written records.

    Records are the buyer's own row, orders, the orders' lines and events, each once, as ``record``. Every
    table is read once for all requests, and only rows of these buyers are shuffled."""
    out = f"{out_dir or new_work_dir(spark, 'export_user_data')}/buyers"
    asked = requests.select(F.col("buyer_id").alias("asked")).distinct()

    def records(name: str, rows: DataFrame, keys: list[str], ts: str) -> DataFrame:
        own = rows.drop("asked")
        text = F.concat_ws("-", *(F.col(k).cast("string") for k in keys))
        return rows.select(F.col("asked").alias("buyer_id"), F.lit(name).alias("table_name"), text.alias("record_key"),
                           F.col(ts).alias("record_ts"), as_json(own).alias("record")).dropDuplicates(["buyer_id", "record_key"])

    buyers = read_table(spark, tables, "buyers").join(asked, F.col("buyer_id") == F.col("asked"))
    orders = read_table(spark, tables, "shop_orders").join(asked, F.col("buyer_id") == F.col("asked"))
    owners = orders.select(F.col("order_id").alias("of"), "asked").distinct()
    lines = read_table(spark, tables, "order_lines").join(owners, F.col("order_id") == F.col("of")).drop("of")
    events = read_table(spark, tables, "app_events").join(asked, F.col("user_id") == F.col("asked"))
    every = (records("buyers", buyers, ["buyer_id"], "created_ts").unionByName(records("shop_orders", orders, ["order_id"], "order_ts"))
             .unionByName(records("order_lines", lines, ["order_id", "line_no"], "ship_ts"))
             .unionByName(records("app_events", events, ["event_id"], "event_ts")))
    every.write.partitionBy("buyer_id").options(**JSON_OPTIONS).json(out)
    return spark.read.schema(EXPORT_SCHEMA).options(**JSON_OPTIONS).json(out).select("buyer_id", "table_name", "record_key", "record_ts", "record")


# ---------------------------------------------------------------- pseudonymize_buyers


def pseudonym(id_col: str, secret: str) -> Column:
    """A key that is the same for equal ids (null for null) and that nobody can work out without ``secret``,
    not even by trying all ids."""
    inner = F.sha2(F.concat(F.lit(secret), F.col(id_col).cast("string")).cast("binary"), 256)
    return F.sha2(F.concat(F.lit(secret), inner).cast("binary"), 256)


def publish_pseudonymized(spark: SparkSession, tables: str, out_dir: str, secret: str) -> None:
    """Write buyers, shop_orders and app_events to ``out_dir`` with buyer_key in place of buyer_id and user_id,
    without names and redelivered copies. The secret isn't written; keep it only to add to the same copies later."""
    read_table(spark, tables, "buyers").withColumn("buyer_key", pseudonym("buyer_id", secret)).drop("buyer_id", "buyer_name").write.parquet(f"{out_dir}/buyers")
    distinct_orders(spark, tables).withColumn("buyer_key", pseudonym("buyer_id", secret)).drop("buyer_id").write.parquet(f"{out_dir}/shop_orders")
    events = read_table(spark, tables, "app_events").dropDuplicates(["event_id"])
    events.withColumn("buyer_key", pseudonym("user_id", secret)).drop("user_id").write.parquet(f"{out_dir}/app_events")


def pseudonymize_buyers(spark: SparkSession, tables: str, out_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Publish the three tables under pseudonyms, by a new secret unless one is given, and join them again:
    each order with its buyer's territory, segment and number of events."""
    out = out_dir or new_work_dir(spark, "pseudonymize_buyers")
    publish_pseudonymized(spark, tables, out, secret or secrets.token_hex(32))
    orders, buyers, events = (spark.read.parquet(f"{out}/{name}") for name in ("shop_orders", "buyers", "app_events"))
    active = events.where("buyer_key IS NOT NULL").groupBy("buyer_key").agg(F.count(F.lit(1)).alias("n"))
    known = active.join(buyers.select("buyer_key", "territory_id", "segment"), "buyer_key", "full")
    return orders.join(known, "buyer_key", "left").select("order_id", "buyer_key", "territory_id", "segment", F.coalesce("n", F.lit(0)).alias("buyer_events"))
