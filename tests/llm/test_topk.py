"""Nearest vectors against a full comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from meridian.llm import topk


def by_hand(rows: list[tuple], every: int, k: int) -> set:
    usable = {i: np.floor(np.array(v, float) * 1024).astype(int) for i, v, *_ in rows
              if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for i, q in usable.items():
        if i % every == 0:
            scores = sorted((-int(q @ v), j) for j, v in usable.items() if j != i and len(v) == len(q))[:k]
            out |= {(i, r, j, -s) for r, (s, j) in enumerate(scores, 1)}
    return out


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATES", 90)
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 40)) / 6 * rng.choice([1.0, 1.0, 5.0], size=(300, 1))
    vectors[50:60] = vectors[50]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1010, [None] * 40, "x"), (1020, [float("nan")] * 40, "x"), (1030, [float("inf")] + [0.0] * 39, "x"),
             (1040, [0.5, 0.1], "x"), (1041, [0.5, 0.2], "x"), (1050, [], "x"), (None, [0.1] * 40, "x"), rows[10], rows[50]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(3)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v, _ in rows]
    assert {tuple(r) for r in topk.nearest(df, F.col("vec_id") % 10 == 0, 5).collect()} == by_hand(rows, 10, 5)
    assert topk.nearest(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
