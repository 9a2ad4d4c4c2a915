"""Cleaned views of the raw tables that many jobs start from.

Raw feeds carry redelivered copies: identical rows that share the key. Copies are
dropped on the key; for order lines the rows are first hash-partitioned on
``order_id`` so that the de-duplication, per-order aggregates and the join with orders
all reuse that one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.common import norm_lower, utc_ts
from meridian.sources.tables import read_table


def distinct_orders(spark: SparkSession, tables: str, where=None) -> DataFrame:
    """Orders once per order_id; ``where`` filters the raw rows first, so it reaches the
    Parquet scan (copies are identical, so filtering before de-duplication is exact)."""
    raw = read_table(spark, tables, "shop_orders")
    if where is not None:
        raw = raw.where(where)
    return raw.dropDuplicates(["order_id"])


def distinct_lines(spark: SparkSession, tables: str) -> DataFrame:
    lines = read_table(spark, tables, "order_lines")
    return lines.repartition("order_id").dropDuplicates(["order_id", "line_no"])


def distinct_events(spark: SparkSession, tables: str, *columns: str | Column, where: Column | None = None) -> DataFrame:
    """Events once per event_id: event_id and ``columns`` (all, if none are given).

    ``columns`` and ``where`` may use ``etype``, the event_type trimmed and lower-cased. Copies
    are identical rows, so both apply before the shuffle that drops them."""
    ev = read_table(spark, tables, "app_events").withColumn("etype", norm_lower("event_type"))
    if where is not None:
        ev = ev.where(where)
    return ev.select("event_id", *(columns or [c for c in ev.columns if c != "event_id"])).distinct()


def buyer_regions(spark: SparkSession, tables: str) -> DataFrame:
    """buyer_id → territory_id, region_name for buyers whose territory exists."""
    buyers = read_table(spark, tables, "buyers").select("buyer_id", "territory_id")
    terr = read_table(spark, tables, "territories").select("territory_id", "region_name")
    return buyers.join(terr, "territory_id")


def distinct_turns(spark: SparkSession, tables: str) -> DataFrame:
    turns = read_table(spark, tables, "chat_turns").dropDuplicates(["conv_id", "turn"])
    return turns.withColumn("role", norm_lower("role"))


def in_year(col: str, year: int):
    """Instant within a UTC calendar year, as a range predicate that reaches the scan."""
    return (F.col(col) >= utc_ts(year)) & (F.col(col) < utc_ts(year + 1))
