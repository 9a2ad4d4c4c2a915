"""Recommendations, demand and returning buyers: what the jobs promise, and how good they are on held-back orders."""

from __future__ import annotations

import os

import numpy as np
import pytest

from meridian.plans import forecasts
from tests.conftest import data_root, duck, rows_of


@pytest.fixture(scope="module")
def larger() -> str:
    return os.path.join(data_root(), "sf0.1")


BOUGHT = """
WITH o AS (SELECT DISTINCT order_id, buyer_id, order_ts FROM shop_orders WHERE buyer_id IS NOT NULL),
     b AS (SELECT DISTINCT buyer_id, order_id, order_ts, product_id FROM (SELECT DISTINCT * FROM order_lines) JOIN o USING (order_id) JOIN products USING (product_id))
SELECT buyer_id, order_id, product_id, (order_ts, order_id) = max((order_ts, order_id)) OVER (PARTITION BY buyer_id) AS latest FROM b
"""


@pytest.mark.parametrize("which", ["odd", "larger"])
def test_recommendations(spark, request, which):
    tables = request.getfixturevalue(which)
    bought = duck(tables).execute(BOUGHT).fetchall()
    owned: dict[int, set[int]] = {}
    for buyer, _, product, latest in bought:
        if not latest:
            owned.setdefault(buyer, set()).add(product)
    buyers_of: dict[int, int] = {}
    for products in owned.values():
        for p in products:
            buyers_of[p] = buyers_of.get(p, 0) + 1
    got: dict[int, list[int]] = {}
    for r in sorted(forecasts.recommend_products(spark, tables).collect()):
        got.setdefault(r["buyer_id"], []).append(r["product_id"])
        assert r["rank"] == len(got[r["buyer_id"]])
    expected = {b: min(10, len(buyers_of) - len(p)) for b, p in owned.items()}
    assert {b: len(set(p)) for b, p in got.items()} == {b: n for b, n in expected.items() if n}
    assert all(not owned[b] & set(p) and set(p) <= set(buyers_of) for b, p in got.items())

    popular = sorted(buyers_of, key=lambda p: (-buyers_of[p], p))
    held_out = {(b, p) for b, _, p, latest in bought if latest and b in owned and p not in owned[b]}
    if len(held_out) >= 1000:
        plain = {b: [p for p in popular if p not in owned[b]][:10] for b in owned}
        hits = lambda lists: sum(p in lists.get(b, ()) for b, p in held_out)
        print("hits", hits(got), hits(plain))
        assert hits(got) >= 0.7 * hits(plain)


def test_recommends_what_is_bought_together(spark):
    """Made up for the test: buyers of 1 also buy 2, whatever else is popular."""
    rows = [(b, 10 * b + o, p) for b in range(40) for o, p in ((0, 1), (0, 2), (1, 7), (1, 8))] + [(b, 10 * b, p) for b in range(100, 160) for p in (7, 8, 9)] + [(500, 5000, 1)]
    got = forecasts.recommend(spark.createDataFrame(rows, "buyer_id long, order_id long, product_id long"), k=2)
    assert [r["product_id"] for r in got.where("buyer_id = 500").orderBy("rank").collect()][0] == 2


@pytest.mark.parametrize("which", ["odd", "larger"])
def test_demand(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    con.execute("""CREATE TABLE u AS SELECT category, date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS month, sum(quantity)::BIGINT AS units
                   FROM (SELECT DISTINCT * FROM order_lines) JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id) JOIN products USING (product_id) GROUP BY 1, 2""")
    units = {(c, m): n for c, m, n in con.execute("SELECT * FROM u").fetchall()}
    months = [r[0] for r in con.execute("SELECT unnest(generate_series((SELECT min(month) FROM u), (SELECT max(month) + INTERVAL 6 MONTH FROM u), INTERVAL 1 MONTH))::DATE").fetchall()]
    got = {(r["category"], r["month"]): r for r in forecasts.forecast_category_demand(spark, tables).collect()}
    categories = {c for c, _ in units}
    assert set(got) == {(c, m) for c in categories for m in months[-12:]}
    assert all(np.isfinite(r["forecast_units"]) for r in got.values())
    assert all(r["actual_units"] == (units.get(key, 0) if key[1] in months[-12:-6] else None) for key, r in got.items())
    error = plain = 0.0
    for c in categories:
        mean = np.mean([units.get((c, m), 0) for m in months[-24:-12]])
        for m in months[-12:-6]:
            error += abs(got[c, m]["forecast_units"] - units.get((c, m), 0))
            plain += abs(mean - units.get((c, m), 0))
    print("error", error, plain)
    assert error <= 1.2 * plain or which == "odd"


def test_demand_follows_seasons(spark):
    """Made up for the test: December sells three times as much as other months."""
    rows = [("a", f"{y}-{m:02}-01", 300 if m == 12 else 100) for y in range(2010, 2020) for m in range(1, 13)]
    units = spark.createDataFrame(rows, "category string, month string, units long").selectExpr("category", "date(month) AS month", "units")
    got = {r["month"].month: r["forecast_units"] for r in forecasts.seasonal_forecast(units, 12).collect()}
    assert got[12] > 1.8 * max(v for m, v in got.items() if m != 12)


@pytest.mark.parametrize("which", ["odd", "larger"])
def test_returning_buyers(spark, request, which):
    tables = request.getfixturevalue(which)
    known = {r[0]: r[1:] for r in duck(tables).execute("""
        WITH o AS (SELECT DISTINCT order_id, buyer_id, order_ts FROM shop_orders WHERE buyer_id IS NOT NULL), e AS (SELECT max(order_ts) - INTERVAL 180 DAY AS t FROM o)
        SELECT buyer_id, count(*) FILTER (WHERE order_ts < t), bool_or(order_ts >= t) FROM o, e GROUP BY 1""").fetchall()}
    got = {r["buyer_id"]: r for r in forecasts.predict_repeat_buyers(spark, tables).collect()}
    assert set(got) == set(known) and all(0 <= r["chance"] <= 1 for r in got.values())
    assert all((r["tested_chance"] is None) == (known[b][0] == 0) and r["ordered_again"] == (known[b][1] if known[b][0] else None) for b, r in got.items())
    tested = [(r["tested_chance"], known[b][0], known[b][1]) for b, r in got.items() if known[b][0]]
    if len(tested) >= 1000:
        def order(i: int) -> float:
            yes, no = (np.array([t[i] for t in tested if t[2] == again], float) for again in (True, False))
            return ((yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2)
        print("order", order(0), order(1))
        assert order(0) >= 0.97 * order(1)
        assert abs(np.mean([t[0] for t in tested]) - np.mean([t[2] for t in tested])) < 0.1


def test_recommend_deals_buyers_to_small_tasks(spark, monkeypatch):
    rows = [(b, 100 * b + o, (b + o) % 7) for b in range(20) for o in range(3)]
    bought = spark.createDataFrame(rows, "buyer_id LONG, order_id LONG, product_id LONG")
    want = rows_of(forecasts.recommend(bought))
    monkeypatch.setattr(forecasts, "TASK_ROWS", 100)
    got = forecasts.recommend(bought)
    assert got.rdd.getNumPartitions() == 60 * 52 // 100 and rows_of(got) == want
