"""The quality model on held-out documents, and its parts against plain definitions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from meridian.llm.quality import fit_quality, fourier, isotonic, learned_from, quality_score, statistics


def made_up_documents(n: int) -> list[tuple]:
    """Plain sentences, and junk that repeats words or holds many marks, made up for the test."""
    rng = random.Random(9)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abcdeéiou") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(20, 200))]
        if i % 4 == 0:
            words = [w + "#$%" for w in words] if i % 8 else [w for w in words[:9] for _ in range(12)]
        rows.append((i, " ".join(words) + ".", int(i % 4 != 0)))
    return rows


def test_separates_held_out_documents(spark):
    df = spark.createDataFrame(made_up_documents(1500), "doc_id long, text string, quality int").repartition(3)
    model = fit_quality(df.select("doc_id", "text"), df.where(learned_from("doc_id")).select("doc_id", "quality"))
    held_out = df.where(~learned_from("doc_id")).select("quality", quality_score(model, "text").alias("score")).collect()
    good, bad = ([r["score"] for r in held_out if r["quality"] == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.98
    assert sum(s >= 0.3 for s in good) >= 0.97 * len(good) and sum(s < 0.3 for s in bad) >= 0.9 * len(bad)


def test_odd_rows_and_labels(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "text"), (4, "x" * 3_000_000), (5, "a b c")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (99, 0), (5, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0), labels.where("doc_id = 5")):
        scores = [r["s"] for r in df.select(quality_score(fit_quality(df, given), "text").alias("s")).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert df.limit(0).select(quality_score(fit_quality(df.limit(0), labels), "text")).count() == 0


def test_isotonic_steps_rise():
    rng = np.random.default_rng(0)
    raw = rng.normal(size=3000)
    x, y = isotonic(raw, (rng.random(3000) < 1 / (1 + np.exp(-2 * raw))).astype(float))
    assert (np.diff(x) > 0).all() and (np.diff(y) >= 0).all()
    assert abs(np.interp(1.0, x, y) - 0.88) < 0.08


def test_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 15))
    z = fourier(x)[:, :-1]
    squares = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    assert np.abs(z @ z.T - np.exp(-squares / (2 * 4 * 15))).mean() < 0.06


def test_statistics_of_a_text():
    stats = statistics(pa.array(["Ab ab 12", None, "x | y"]))
    assert np.isfinite(stats).all() and stats[0][0] == 3 / 8 and stats[0][2] == 2 / 8 and stats[2][-1] == 1 / 5
