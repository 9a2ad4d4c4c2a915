"""Removal of repeated strings, against a count of every window in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from meridian.llm.suffix_dedup import _find_runs, remove_repeats, suffix_ranks
from meridian.session import materialize

SCHEMA = "doc_id long, text string, name long, spans string"


def removed_by_hand(docs: list[tuple], length: int, keep_first: bool) -> dict:
    """doc_id: the bytes that stay and the number of removed ranges."""
    places: dict[bytes, list] = {}
    data = {i: (t or "").encode() for i, t, *_ in docs}
    for i in sorted(data):
        for p in range(len(data[i]) - length + 1):
            places.setdefault(data[i][p:p + length], []).append((i, p))
    out = {}
    for i, text in data.items():
        gone = [False] * len(text)
        for found in places.values():
            for j, p in found[1 if keep_first else 0:] if len(found) > 1 else []:
                if j == i:
                    gone[p:p + length] = [True] * length
        out[i] = (bytes(b for b, g in zip(text, gone) if not g), sum(g and not before for g, before in zip(gone, [False, *gone])))
    return out


def made_up_corpus(seed: int) -> list[tuple]:
    """Documents with copies, shared passages, periodic text and odd rows, made up for the test."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(rng.randint(20, 90)) for _ in range(4)]
    docs = [text(rng.randint(0, 60)) + rng.choice(passages) + text(rng.randint(0, 40)) + rng.choice(passages) for _ in range(40)]
    docs += [docs[0]] * 5 + ["", None, "ab" * 70, "a" * 90, "x" + "a" * 50, "short", text(31), text(30), passages[0]]
    return [(i, t, i, "kept out") for i, t in enumerate(docs)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("sorted_runs", [20_000, 3])
def test_matches_count_of_every_window(spark, keep_first, sorted_runs):
    docs = made_up_corpus(7)
    df = spark.createDataFrame(docs, SCHEMA).repartition(5)
    got = {r["doc_id"]: r for r in remove_repeats(df, length=30, keep_first=keep_first, sorted_runs=sorted_runs).collect()}
    for i, (rest, spans) in removed_by_hand(docs, 30, keep_first).items():
        r = got[i]
        assert (r["kept_sha256"], r["n_spans"]) == (hashlib.sha256(rest).hexdigest(), spans), docs[i]
        assert r["n_bytes"] - r["n_removed"] == len(rest)
    assert len(got) == len(docs)


@pytest.mark.parametrize("keep_first", [True, False])
def test_text_with_a_short_period_is_few_runs(spark, keep_first):
    """Made-up texts that repeat a sentence, a letter or two passages by turns."""
    passages = made_up_corpus(3)[0][1] + "|", made_up_corpus(4)[0][1] + "|"
    texts = ["Start. " + "Is one. " * 300, "Is one. " * 200 + "End.", "a" * 2000, "b" + "a" * 500, "".join(passages) * 6, passages[1] * 2, "c" * 31]
    batch = pa.RecordBatch.from_pydict({"_id": list(range(len(texts))), "_copy": [0] * len(texts), "_text": texts})
    rows = [r for b in _find_runs(30, [batch]) for r in b.to_pylist()]
    assert max(sum(r["_id"] == i for r in rows) for i in range(4)) <= len("Start. Is one. ")  # no window twice
    docs = [(i, t, i, "kept out") for i, t in enumerate(texts)]
    got = {r["doc_id"]: (r["kept_sha256"], r["n_spans"])
           for r in remove_repeats(spark.createDataFrame(docs, SCHEMA), length=30, keep_first=keep_first).collect()}
    assert got == {i: (hashlib.sha256(rest).hexdigest(), n) for i, (rest, n) in removed_by_hand(docs, 30, keep_first).items()}


def test_texts_are_shuffled_once(spark, tmp_path):
    """Made-up documents in which some names are crowded, so that their bytes are needed in several places."""
    rows = made_up_corpus(7)
    docs = materialize(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/docs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        result = remove_repeats(docs, length=60, sorted_runs=2)
        got = {r["doc_id"]: r["kept_sha256"] for r in result.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
    steps = re.findall(r"MapInArrow|Exchange|Scan", plan)
    assert ("MapInArrow", "MapInArrow") not in zip(steps, steps[1:])  # each task needs one Python worker
    assert got == {i: hashlib.sha256(rest).hexdigest() for i, (rest, _) in removed_by_hand(rows, 60, True).items()}


def test_one_copy_stays_and_characters_stay_whole(spark):
    passage = "é" * 10 + "0123456789" * 3
    df = spark.createDataFrame([(2, "B " + passage), (1, "A " + passage), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["kept_text"] for r in remove_repeats(df, length=31).collect()}
    assert got == {1: "A " + passage, 2: "B", 3: None}


def test_repeated_rows_null_ids_and_empty_table(spark):
    row = (None, "0123456789" * 4 + "abc")
    df = spark.createDataFrame([row, row, (5, "")], "doc_id long, text string")
    got = sorted((r["n_bytes"], r["n_removed"]) for r in remove_repeats(df, length=40, keep_first=False).collect())
    assert got == [(0, 0), (43, 43), (43, 43)]
    assert remove_repeats(df.limit(0)).count() == 0


def test_suffix_ranks_order_by_prefix():
    data = np.frombuffer(b"banana-banana-bandana" * 3, np.uint8)
    ranks = suffix_ranks(data, 11)
    prefixes = [data[i:i + 11].tobytes().ljust(11, b"\0") for i in range(len(data))]
    assert [sorted(prefixes).index(p) for p in prefixes] == ranks.tolist()


def test_memory_of_a_task_is_bounded():
    """Made-up texts of 4 MB in one batch, and a name whose runs have 2 MB."""
    letters = np.random.default_rng(1).integers(97, 123, 4 << 20).astype(np.uint8).tobytes()
    texts = [letters[i:i + 4096].decode() for i in range(0, len(letters), 4096)]
    batch = pa.RecordBatch.from_pydict({"_id": list(range(len(texts))), "_copy": [0] * len(texts), "_text": texts})

    def peak(work) -> float:
        tracemalloc.start()
        try:
            work()
            return tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    assert peak(lambda: [None for _ in _find_runs(200, [batch])]) < 50
    assert peak(lambda: suffix_ranks(np.frombuffer(letters[:2 << 20], np.uint8), 200)) < 70
