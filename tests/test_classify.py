"""Learned document classifiers: out-of-fold quality bars on held-out labels."""

import json
import os

import numpy as np
import pytest

from meridian.plans import classify
from tests.conftest import duck, rows_of


def _auc(y, p):
    y, p = np.asarray(y), np.asarray(p)
    pos, neg = p[y == 1], p[y == 0]
    return np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])


@pytest.mark.parametrize("label,job", [("toxic", classify.toxicity_classifier), ("quality", classify.quality_classifier)])
def test_classifier_quality_bar(spark, sf001, tmp_path, label, job):
    got = {r[0]: (r[1], r[2]) for r in rows_of(job(spark, sf001, str(tmp_path)))}
    n_docs = duck(sf001).execute("SELECT count(*) FROM web_docs").fetchone()[0]
    assert len(got) == n_docs
    assert all(0 <= p <= 1 and pred == (p >= 0.5) for p, pred in got.values())
    labels = duck(sf001).execute(f"SELECT doc_id, {label} FROM doc_labels WHERE {label} IS NOT NULL").fetchall()
    y = [v for _, v in labels]
    assert os.path.isdir(os.path.join(tmp_path, "model"))
    metrics = [json.loads(line) for f in os.listdir(os.path.join(tmp_path, "metrics")) if f.endswith(".json")
               for line in open(os.path.join(tmp_path, "metrics", f))]
    assert metrics and metrics[0]["label"] == label
    if min(sum(y), len(y) - sum(y)) >= 20:
        p = [got[d][0] for d, _ in labels]
        assert _auc(y, p) >= 0.85
        if label == "quality":
            assert np.mean([(pp >= 0.5) == (v == 1) for pp, v in zip(p, y)]) >= 0.96
