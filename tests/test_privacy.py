"""Exports read back exactly and hold nobody else's rows; pseudonyms join but tell nothing."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from meridian.plans.privacy import export_user_data, pseudonymize_buyers
from tests.conftest import duck

OWNED = {"buyers": "SELECT buyer_id AS b, buyer_id::VARCHAR AS key, created_ts AS ts, * FROM buyers",
         "shop_orders": "SELECT buyer_id AS b, order_id::VARCHAR AS key, order_ts AS ts, * FROM (SELECT DISTINCT * FROM shop_orders)",
         "order_lines": """SELECT o.buyer_id AS b, l.order_id || '-' || line_no AS key, ship_ts AS ts, l.* FROM (SELECT DISTINCT * FROM order_lines) l
                           JOIN (SELECT DISTINCT order_id, buyer_id FROM shop_orders) o USING (order_id)""",
         "app_events": "SELECT user_id AS b, event_id::VARCHAR AS key, event_ts AS ts, * FROM (SELECT DISTINCT * FROM app_events)"}


def read_back(text: str | float | None, like: object) -> object:
    if isinstance(like, Decimal):
        return Decimal(text)
    return dt.datetime.fromisoformat(text) if isinstance(like, dt.datetime) else text


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exports_are_complete_and_exact(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    ids = [r[0] for r in con.execute("SELECT buyer_id FROM buyers ORDER BY buyer_id LIMIT 4").fetchall()]
    requests = spark.createDataFrame([(i,) for i in [*ids, ids[0], None, -1]], "buyer_id long")
    got = {(r["buyer_id"], r["table_name"], r["record_key"]): r for r in export_user_data(spark, tables, requests, str(tmp_path)).collect()}
    expected = 0
    for name, sql in OWNED.items():
        rows = con.execute(f"SELECT * FROM ({sql}) WHERE b IN ({','.join(map(str, ids))})")
        columns = [d[0] for d in rows.description]
        for buyer, key, ts, *values in rows.fetchall():
            row = got[buyer, name, key]
            record = json.loads(row["record"])
            assert {c: read_back(record.get(c), v) for c, v in zip(columns[3:], values, strict=True)} == dict(zip(columns[3:], values, strict=True))
            assert (row["record_ts"] is None) == (ts is None) and (ts is None or row["record_ts"].timestamp() == ts.timestamp())
            expected += 1
    assert len(got) == expected > 0
    folders = {p.name for p in (tmp_path / "buyers").iterdir() if p.is_dir()}
    assert folders == {f"buyer_id={b}" for b, _, _ in got}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pseudonyms(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    secret = "made up for the test"
    got = {r["order_id"]: tuple(r)[1:] for r in pseudonymize_buyers(spark, tables, str(tmp_path), secret).collect()}
    expected = duck(tables).execute("""
        SELECT o.order_id, o.buyer_id, b.territory_id, b.segment, (SELECT count(DISTINCT event_id) FROM app_events e WHERE e.user_id = o.buyer_id)
        FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN buyers b USING (buyer_id)""").fetchall()
    assert len(got) == len(expected)
    keys = {}
    for order, buyer, *rest in expected:
        assert got[order][1:] == tuple(rest)
        assert keys.setdefault(buyer, got[order][0]) == got[order][0] and (buyer is None) == (got[order][0] is None)
    assert len(set(keys.values())) == len(keys)
    copies = [spark.read.parquet(str(tmp_path / name)) for name in ("buyers", "shop_orders", "app_events")]
    assert all(not {"buyer_id", "user_id", "buyer_name"} & set(c.columns) for c in copies)
    assert all(secret.encode() not in p.read_bytes() for p in tmp_path.rglob("*.parquet"))
    other = {r["order_id"]: r["buyer_key"] for r in pseudonymize_buyers(spark, tables).collect()}
    assert all(other[o] != got[o][0] for o in got if got[o][0])
