"""Vector jobs: DuckDB SQL for exact results, numpy references and stated bounds otherwise."""

import numpy as np
import pytest

from meridian.plans import vectors
from tests.conftest import assert_matches_sql, duck, rows_of

CASES = [
    (vectors.vector_topk_cosine, vectors.VECTOR_TOPK_COSINE_SQL),
    (vectors.knn_label_predict, vectors.KNN_LABEL_PREDICT_SQL),
    (vectors.vector_similarity_join, vectors.VECTOR_SIMILARITY_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validate_vectors(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    assert_matches_sql(vectors.validate_vectors(spark, tables, str(tmp_path)), tables, vectors.VALIDATE_VECTORS_SQL)


def test_validate_vectors_inline(spark, tmp_path, monkeypatch):
    rows = [(1, " Doc", 1, [1.0] + [0.0] * 63), (2, "doc", None, [0.0] * 64), (3, "doc", 2, [2.0] + [0.0] * 63),
            (4, "query", None, [1.0] * 63), (5, "doc", 3, None), (6, "doc", 4, [None] + [0.0] * 63)]
    df = spark.createDataFrame(rows, "vec_id long, kind string, label int, embedding array<float>")
    monkeypatch.setattr(vectors, "read_table", lambda s, t, n: df)
    got = {r[0]: (r[1], r[2], r[3]) for r in rows_of(vectors.validate_vectors(spark, "unused", str(tmp_path)))}
    assert got[1][:2] == ("doc", "ok") and got[2][1] == "zero" and got[3][1:] == ("non_unit", 2.0)
    assert got[4][1] == "wrong_dim" and got[5][1] == "null" and got[6][1] == "wrong_dim"


def _usable(tables):
    rows = duck(tables).execute("SELECT vec_id, lower(trim(kind)), label, embedding FROM vectors").fetchall()
    out = []
    for vid, kind, label, e in rows:
        if e is None or len(e) != 64 or any(x is None for x in e):
            continue
        a = np.array(e, dtype="float64")
        if not a.any():
            continue
        out.append((vid, kind, label, a))
    return out


def test_approx_topk_recall(spark, request):
    tables = request.getfixturevalue("sf001")
    exact = rows_of(vectors.vector_topk_cosine(spark, tables))
    approx = rows_of(vectors.approx_vector_topk(spark, tables))
    ex = {}
    for q, _, d, _c in exact:
        ex.setdefault(q, set()).add(d)
    ap = {}
    for q, _, d, c in approx:
        ap.setdefault(q, set()).add(d)
    assert np.mean([len(ex[q] & ap.get(q, set())) / len(ex[q]) for q in ex]) >= 0.9
    u = {v: a / np.linalg.norm(a) for v, _, _, a in _usable(tables)}
    for q, _, d, c in approx:
        assert abs(float(u[q] @ u[d]) - c) < 1e-9


def test_label_centroids_numpy(spark, sf001):
    got = {r[0]: r for r in rows_of(vectors.label_centroids(spark, sf001))}
    by = {}
    for _, _, label, a in _usable(sf001):
        if label is not None:
            by.setdefault(label, []).append(a / np.linalg.norm(a))
    assert set(got) == set(by)
    for label, us in by.items():
        m = np.mean(us, axis=0)
        c = m / np.linalg.norm(m)
        assert got[label][1] == len(us)
        assert np.allclose(got[label][2], c, atol=1e-9)
        assert abs(got[label][3] - np.mean([u @ c for u in us])) < 1e-9


def test_kmeans_laws(spark, sf001, tmp_path):
    got = dict(rows_of(vectors.kmeans_vectors(spark, sf001, out_dir=str(tmp_path))))
    docs = {v: a / np.linalg.norm(a) for v, k, _, a in _usable(sf001) if k == "doc"}
    assert set(got) == set(docs) and set(got.values()) == set(range(10))
    ids = sorted(docs)
    x = np.stack([docs[i] for i in ids])
    lab = np.array([got[i] for i in ids])
    centers = np.stack([x[lab == c].mean(axis=0) for c in range(10)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(ids)), lab] <= d.min(axis=1) + 1e-6)
    cost = d[np.arange(len(ids)), lab].sum()
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(10):
        c = [x[rng.integers(len(x))]]
        for _ in range(9):
            dd = np.min(((x[:, None, :] - np.stack(c)[None]) ** 2).sum(-1), axis=1)
            c.append(x[rng.choice(len(x), p=dd / dd.sum())])
        c = np.stack(c)
        for _ in range(100):
            a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            c = np.stack([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(10)])
        best = min(best, ((x - c[a]) ** 2).sum())
    assert cost <= 1.05 * best


def test_vector_label_classifier_accuracy(spark, sf001, tmp_path):
    got = {r[0]: r[1:] for r in rows_of(vectors.vector_label_classifier(spark, sf001, str(tmp_path)))}
    usable = _usable(sf001)
    assert set(got) == {v for v, *_ in usable}
    held = [(v, label) for v, _, label, _ in usable if label is not None and v % 5 == 0]
    assert np.mean([got[v][0] == label for v, label in held]) >= 0.9
    assert all(0 <= p <= 1 for _, p in got.values())


def test_principal_variance_numpy(spark, sf001):
    got = rows_of(vectors.vector_principal_variance(spark, sf001))
    x = np.stack([a for *_, a in _usable(sf001)])
    cov = np.cov(x, rowvar=False)
    ev = np.sort(np.linalg.eigvalsh(cov))[::-1][:5]
    for (comp, e, r), want in zip(sorted(got), ev):
        assert abs(e - want) <= 1e-9 + 1e-6 * want
        assert abs(r - want / np.trace(cov)) <= 1e-6
