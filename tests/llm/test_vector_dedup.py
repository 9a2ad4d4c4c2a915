"""Links of vectors against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from meridian.llm import vector_dedup


def by_hand(rows: dict, threshold: float) -> dict:
    unit = {i: (np.array(v, float) / np.linalg.norm(v), label) for i, (v, label) in rows.items()
            if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = {i: {j for j, b in unit.items() if j != i and a[1] == b[1] and len(a[0]) == len(b[0]) and a[0] @ b[0] >= threshold} for i, a in unit.items()}
    root = {i: i for i in rows}
    for _ in rows:
        for i, others in near.items():
            root[i] = min([root[i], *(root[j] for j in others)])
    return {i: (len(near.get(i, ())), root[i], root[i] == i) for i in rows}


def test_more_vectors_meet_no_more_strangers_and_lose_no_more_links():
    few = vector_dedup.tables_and_projections(1000, 0.93)
    assert few == vector_dedup.tables_and_projections(100_000, 0.93) == (24, 20)
    strangers = {}
    for n in (10**5, 10**6, 10**8):
        tables, projections = vector_dedup.tables_and_projections(n, 0.93)
        strangers[n] = n * tables * vector_dedup.same_step(0) ** projections
        assert (1 - vector_dedup.same_step(0.93) ** projections) ** tables <= 0.045
    assert strangers[10**8] < 10 * strangers[10**5]  # for a thousand times the vectors
    assert vector_dedup.tables_and_projections(10, 1.0)[0] == 1


def test_chance_of_equal_steps_is_as_measured():
    rng = np.random.default_rng(5)
    a = rng.normal(size=(4000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.normal(size=a.shape)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    same = vector_dedup.bucket_keys(a, 40, 1) == vector_dedup.bucket_keys(b, 40, 1)
    assert same.mean() == pytest.approx(vector_dedup.same_step(0.93), abs=0.02)


@pytest.mark.parametrize("block", [1024, 7])
def test_matches_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 32))
    rows = {i: ((centres[i % 6] + rng.normal(size=32) * (0.12 if i < 60 else 2)).tolist(), i % 2) for i in range(120)}
    rows |= {200 + i: (rows[1][0], 1) for i in range(5)}
    rows |= {300: (None, 1), 301: ([0.0] * 32, 1), 302: ([None] * 32, 1), 303: ([float("inf")] * 32, 1), 304: (rows[1][0], None), 305: ([1.0, 2.0], 1), 306: ([1.0, 2.0], 1), 307: ([], 1)}
    data = [(i, v, label, "x") for i, (v, label) in rows.items()]
    df = spark.createDataFrame([*data, data[0], data[1]], "vec_id long, embedding array<double>, label int, node string").repartition(3)
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert got == by_hand(rows, 0.93)
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0
