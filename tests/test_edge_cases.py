"""Cut-off pages, bad links, text after JSON, and erasure of a day's only visitor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from meridian.operators.graph import connected_components
from meridian.plans.classify import toxicity_classifier
from meridian.plans.maintenance import erase_buyers


def test_long_chain_is_one_component(spark):
    chain = spark.range(400).select((F.col("id") * 7919 % 401).alias("src"), ((F.col("id") + 1) * 7919 % 401).alias("dst"))
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_erasure_empties_a_partition_with_one_buyer(spark, tmp_path):
    store, day = str(tmp_path / "store"), dt.date(2024, 1, 1)
    spark.createDataFrame([(1, "a"), (2, "b")], "buyer_id long, buyer_name string").write.parquet(f"{store}/buyers")
    spark.createDataFrame([(5, 1, "2024-01")], "order_id long, buyer_id long, order_month string").write.partitionBy("order_month").parquet(f"{store}/shop_orders")
    from meridian.plans.maintenance import STORE_LAYOUT
    column = STORE_LAYOUT["app_events"][0]
    events = spark.createDataFrame([(1, 1, day), (2, 1, day), (3, 2, dt.date(2024, 1, 2))], f"event_id long, user_id long, {column} date")
    events.write.partitionBy(column).parquet(f"{store}/app_events")
    first, second = (dict(x[1:] for x in erase_buyers(spark, store, [1], str(tmp_path / "staging"), run)) for run in (1, 2))
    assert first["app_events"] == 2 and second == {"buyers": 0, "shop_orders": 0, "app_events": 0}
    assert [r["event_id"] for r in spark.read.parquet(f"{store}/app_events").collect()] == [3]


def test_toxicity_with_few_toxic_documents(spark, sf001):
    tables = sf001.replace("sf0.01", "sf0.001")
    assert toxicity_classifier(spark, tables).count() == spark.read.parquet(f"{tables}/web_docs.parquet").count()
