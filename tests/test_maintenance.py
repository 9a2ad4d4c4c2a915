"""Maintenance jobs: loads, quarantine, export round trip, quality report, history merge."""

import datetime as dt
import os

import pytest

from meridian.plans import maintenance as M
from tests.conftest import assert_matches_sql, duck, rows_of


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_orders(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    out = str(tmp_path)
    first = rows_of(M.load_orders(spark, tables, out))
    assert_matches_sql(M.load_orders(spark, tables, out), tables, M.LOAD_ORDERS_SQL)
    assert rows_of(spark.read.parquet(os.path.join(out, "orders")).select(
        "order_id", "buyer_id", "order_status", "priority", "total_price", "order_ts", "order_month")) == first
    q = rows_of(spark.read.parquet(os.path.join(out, "orders_quarantine")).select("order_id", "reason"))
    n_raw = duck(tables).execute("SELECT count(DISTINCT order_id) FROM shop_orders").fetchone()[0]
    assert len(q) + len(first) == n_raw and len({r[0] for r in q}) == len(q)
    assert {r[1] for r in q} <= {"null_buyer", "unknown_buyer", "bad_status"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_order_lines(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    assert_matches_sql(M.load_order_lines(spark, tables, str(tmp_path)), tables, M.LOAD_ORDER_LINES_SQL)
    q = spark.read.parquet(os.path.join(tmp_path, "lines_quarantine"))
    assert q.groupBy("order_id", "line_no").count().where("count > 1").count() == 0


def test_export_round_trip(spark, sf001, tmp_path):
    rows = {r[0]: r[1:] for r in rows_of(M.export_orders_formats(spark, sf001, str(tmp_path)))}
    n = duck(sf001).execute(f"SELECT count(*) FROM ({M.LOAD_ORDERS_SQL})").fetchone()[0]
    months = duck(sf001).execute(f"SELECT count(DISTINCT order_month) FROM ({M.LOAD_ORDERS_SQL})").fetchone()[0]
    assert rows == {f: (n, months, True) for f in ["parquet", "csv", "json"]}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_table_quality_report(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches_sql(M.table_quality_report(spark, tables), tables, M.TABLE_QUALITY_REPORT_SQL)


def test_merge_snapshot_cases(spark):
    hist = M.empty_history(spark)
    t1 = dt.datetime(2002, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2002, 1, 2, tzinfo=dt.timezone.utc)
    s1 = spark.createDataFrame([(1, 5.0, "Retail"), (2, None, None), (3, 1.0, "x")], "buyer_id long, balance double, segment string")
    s1 = s1.selectExpr("buyer_id", "CAST(balance AS DECIMAL(12,2)) AS balance", "segment")
    h1 = M.merge_snapshot(hist, s1, t1).checkpoint()
    s2 = s1.where("buyer_id <> 3").selectExpr("buyer_id", "CASE WHEN buyer_id = 1 THEN balance + 1 ELSE balance END AS balance",
                                             "segment")
    h2 = M.merge_snapshot(h1, s2, t2).checkpoint()
    h3 = M.merge_snapshot(h2, s2, t2)
    assert rows_of(h3) == rows_of(h2)
    got = {(r[0], r[4] is None) for r in rows_of(h2)}
    assert got == {(1, False), (1, True), (2, True), (3, False)}


def test_compare_partitions_tells_changed_added_and_lost_ones(spark):
    stats = lambda rows: M.partition_stats(spark.createDataFrame(rows, "event_date string, event_id long"))
    before = stats([("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)])
    after = stats([("a", 2), ("a", 1), ("b", 9), ("d", 4), (None, 5)])
    got = {r[0]: (r[1], r[3]) for r in M.compare_partitions(before, after).collect()}
    assert got == {"a": (2, True), "b": (1, False), "c": (0, False), "d": (1, False), None: (1, True)}


def test_quality_report_holds_single_values(spark, sf001):
    """Counting all columns at once would copy each row for every column."""
    plan = M.table_quality_report(spark, sf001, ["app_events"])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan
