"""Operators against brute-force Python versions, with small buckets and chunks so that
the cross-bucket and multi-chunk paths run, a hot key, ties and odd rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import vectors
from meridian.operators.graph import connected_components
from meridian.operators.ordered import asof_latest, count_before, running_totals, sessionize
from meridian.operators.vectors import cosine_search, similar_pairs
from tests.conftest import rows_of

T0 = dt.datetime(2024, 1, 1)


def _events(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # User 1 is the hot key.
        user = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)
        ts = T0 + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 20_000), 3600, 3600, 7200]))
        rows.append((i, user, ts, rnd.choice(["a", "b"])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("inclusive", [True, False])
def test_asof_latest_brute_force(spark, seed, inclusive):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "id long, user long, ts timestamp, kind string")
    left = df.where("kind = 'a'").select("id", "user", "ts")
    right = df.where("kind = 'b'").select(F.col("id").alias("rid"), "user", "ts", F.col("ts").alias("rts"))
    on = ["ts"] if inclusive else ["ts", "rid"]
    if not inclusive:
        left = left.withColumn("rid", F.col("id"))
    for bucket in (None, 600):
        got = {r[0]: r[-1] for r in rows_of(
            asof_latest(left, right, ["user"], on, ["rid"], tiebreak=["rid"] if inclusive else [],
                        inclusive=inclusive, bucket_seconds=bucket, match="m").select("id", "m.rid"))}
        for i, u, ts, k in rows:
            if k != "a":
                continue
            cands = [(t2, j) for j, u2, t2, k2 in rows if k2 == "b" and u2 == u
                     and (t2 <= ts if inclusive else (t2, j) < (ts, i))]
            assert got[i] == (max(cands)[1] if cands else None), (bucket, i)


@pytest.mark.parametrize("seed", [3, 4])
def test_sessionize_brute_force(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "id long, user long, ts timestamp, kind string")
    got = rows_of(sessionize(df, "user", "ts", 1800, {"n_a": (F.col("kind") == "a").cast("long")}, bucket_seconds=900))
    by_user = {}
    for u in {r[1] for r in rows}:
        evs = sorted((r[2], r[3]) for r in rows if r[1] == u)
        sessions, cur = [], [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() > 1800:
                sessions.append(cur)
                cur = [e]
            else:
                cur.append(e)
        sessions.append(cur)
        by_user[u] = sessions
    expected = sorted((u, s[0][0], s[-1][0], len(s), sum(k == "a" for _, k in s)) for u, ss in by_user.items() for s in ss)
    assert sorted(got) == expected


def test_running_totals_brute_force(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3]), T0 + dt.timedelta(hours=rnd.randint(0, 500)), rnd.randint(-5, 50))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp, v long")
    got = {r[0]: (r[-2], r[-1]) for r in rows_of(running_totals(df, ["k"], ["ts", "id"], "v", bucket_seconds=86_400)
                                                 .select("id", "seq", "running_total"))}
    for i, k, ts, v in rows:
        prior = [r for r in rows if r[1] == k and (r[2], r[0]) <= (ts, i)]
        assert got[i] == (len(prior), sum(r[3] for r in prior))


def test_connected_components_union_find(spark):
    rnd = random.Random(6)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(50)] + [(100, 101), (101, 102), (7, 7)]
    got = dict(rows_of(connected_components(spark.createDataFrame(edges, "src long, dst long"))))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges if e[0] != e[1] for x in e}
    assert got == {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def unit(m):
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def test_cosine_search_brute_force(spark):
    rng = np.random.default_rng(7)
    docs = rng.normal(size=(60, 8))
    # Doc 5 points the same way as doc 4: a tie.
    docs[5] = docs[4] * 3
    queries = rng.normal(size=(7, 8))
    qd = spark.createDataFrame([(100 + i, [float(x) for x in u]) for i, u in enumerate(unit(queries))], "id long, u array<double>")
    dd = spark.createDataFrame([(i, [float(x) for x in u]) for i, u in enumerate(unit(docs))], "id long, u array<double>")
    got = rows_of(cosine_search(qd, dd.repartition(3), k=5, chunk=3).select("query_id", "rank", "doc_id"))
    s = unit(queries) @ unit(docs).T
    want = []
    for qi in range(len(queries)):
        order = sorted(range(len(docs)), key=lambda d: (-round(s[qi, d], 12), d))[:5]
        want += [(100 + qi, r + 1, d) for r, d in enumerate(order)]
    assert sorted(got) == sorted(want)
    pairs = rows_of(cosine_search(dd, dd, min_cos=0.5, skip_self=True, chunk=16).select("query_id", "doc_id"))
    sd = unit(docs) @ unit(docs).T
    assert sorted(pairs) == sorted((a, b) for a in range(60) for b in range(60) if a != b and sd[a, b] >= 0.5)


def test_similar_pairs_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    u = unit(np.concatenate([base + rng.normal(size=(12, 8)) * s for s in (0, 0.02, 0.1, 0.2, 0.4)]))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(u)], "id long, u array<double>")
    s = u @ u.T
    want = sorted((a, b) for a in range(60) for b in range(a + 1, 60) if s[a, b] >= 0.9)
    assert len(want) > 12
    for pivots, chunk in [(1, 7), (9, 4), (60, 100)]:
        assert rows_of(similar_pairs(df, 0.9, pivots=pivots, chunk=chunk).select("query_id", "doc_id")) == want


def test_count_before_takes_both_ends_of_the_span(spark):
    hour = 3_600_000_000
    at = [0, 1, hour - 1, hour, hour, hour + 1, 2 * hour, 2 * hour + 1, 5 * hour]
    rows = [(i, key, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=t), i % 3 == 0 or key == "b")
            for key in "ab" for i, t in enumerate(at, 100 * ord(key))]
    df = spark.createDataFrame(rows, "id INT, key STRING, ts TIMESTAMP, asks BOOLEAN")
    got = count_before(df, ["key"], "ts", F.col("asks"), ~F.col("asks") | (F.col("key") == "b"), "1 hour", name="n")
    span = dt.timedelta(hours=1)
    want = [(i, sum(k == key and (k == "b" or not other) and ts - span <= t <= ts for _, k, t, other in rows)) for i, key, ts, asks in rows if asks]
    assert rows_of(got.select("id", "n")) == want


def test_similar_pairs_copies_vectors_outside_python(spark, monkeypatch):
    plans = []
    keep = vectors.materialize
    monkeypatch.setattr(vectors, "materialize", lambda df, path: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df, path))
    df = spark.createDataFrame([(i, [1.0, i / 10]) for i in range(4)], "id long, u array<double>").select("id", vectors.unit_double("u").alias("u"))
    assert similar_pairs(df, 0.99).count() > 0
    assert "Generate explode(cells" in plans[0]
