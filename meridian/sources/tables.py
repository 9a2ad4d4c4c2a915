"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps types stable across
files, lets Parquet prune columns and push filters, and fails fast on drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.session import ensure_settings

SCHEMAS: dict[str, str] = {
    "territories": "territory_id INT, territory_name STRING, region_name STRING",
    "buyers": ("buyer_id BIGINT, buyer_name STRING, territory_id INT, segment STRING, "
               "balance DECIMAL(12,2), created_ts TIMESTAMP"),
    "products": ("product_id BIGINT, product_name STRING, brand STRING, category STRING, "
                 "size INT, list_price DECIMAL(12,2)"),
    "shop_orders": ("order_id BIGINT, buyer_id BIGINT, order_status STRING, total_price DECIMAL(14,2), "
                    "order_ts TIMESTAMP, priority STRING"),
    "order_lines": ("order_id BIGINT, line_no INT, product_id BIGINT, quantity INT, "
                    "extended_price DECIMAL(14,2), discount DECIMAL(4,2), tax DECIMAL(4,2), "
                    "return_flag STRING, line_status STRING, ship_ts TIMESTAMP"),
    "app_events": ("event_id BIGINT, event_ts TIMESTAMP, ingest_ts TIMESTAMP, user_id BIGINT, "
                   "event_type STRING, value DOUBLE, props STRING"),
    "web_docs": "doc_id BIGINT, source STRING, lang STRING, fetched_ts TIMESTAMP, body STRING",
    "doc_labels": "doc_id BIGINT, quality INT, toxic INT",
    "eval_passages": "item_id BIGINT, body STRING",
    "web_pages": "page_id BIGINT, url STRING, html STRING, fetched_ts TIMESTAMP",
    "chat_turns": "conv_id BIGINT, turn INT, role STRING, body STRING, sent_ts TIMESTAMP",
    "vectors": "vec_id BIGINT, kind STRING, label INT, embedding ARRAY<FLOAT>",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    ensure_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin when the scan yields fewer partitions than the session's
    parallelism (for example one large row group), so that heavy per-row work such as
    tokenizing or parsing runs on every core. Inputs that already arrive in enough
    partitions are returned unchanged, without a shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
