"""Jobs on sessions against their SQL, also on odd rows, and the operators behind them on a hot key."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators.ordered import next_row, number_stretches
from meridian.plans import journeys
from tests.conftest import assert_matches_sql, rows_of, sql_rows

CASES = [(journeys.page_flows, journeys.PAGE_FLOWS_SQL), (journeys.sessions_in_error_spikes, journeys.SESSIONS_IN_ERROR_SPIKES_SQL),
         (journeys.peak_open_sessions, journeys.PEAK_OPEN_SESSIONS_SQL), (journeys.event_patterns, journeys.EVENT_PATTERNS_SQL)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_stretches_and_next_rows_across_buckets(spark):
    """Events made up for the test; user 1 has nearly half of them."""
    rng = random.Random(4)
    rows = [(i, 1 if rng.random() < 0.4 else rng.randint(2, 6), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.choice([rng.randint(0, 90_000), 3600, 7200])),
             rng.random() < 0.1) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, user long, ts timestamp, last boolean")
    got = next_row(number_stretches(df, ["user"], ["ts", "id"], 1800, F.col("last"), bucket_seconds=900), ["user"], ["ts", "id"], ["id"], bucket_seconds=900)
    expected = []
    for user in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == user), key=lambda r: (r[2], r[0]))
        number = 0
        for i, row in enumerate(own):
            number += i == 0 or own[i - 1][3] or row[2] - own[i - 1][2] > dt.timedelta(seconds=1800)
            expected.append((row[0], number, own[i + 1][0] if i + 1 < len(own) else None))
    assert rows_of(got.select("id", "stretch", "next.id")) == sorted(expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_importance_solves_its_equations(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["page"]: r for r in journeys.page_importance(spark, tables).collect()}
    _, flows = sql_rows(tables, journeys.PAGE_FLOWS_SQL)
    pages = sorted({f[0] for f in flows})
    moves = np.zeros((len(pages), len(pages)))
    for from_page, to_page, n, *_ in flows:
        if to_page is not None:
            moves[pages.index(from_page), pages.index(to_page)] = n
    out = moves.sum(axis=1, keepdims=True)
    passed = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(pages))
    score = np.linalg.solve(np.eye(len(pages)) - 0.85 * passed.T, np.full(len(pages), 0.15 / len(pages)))
    assert list(got) and np.allclose([got[p]["score"] for p in pages], score, rtol=1e-6, atol=0)
    views = {p: sum(f[2] for f in flows if f[0] == p) for p in pages}
    assert {p: r["n_views"] for p, r in got.items()} == views
