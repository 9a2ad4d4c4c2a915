"""Signatures against exact similarities, and near-duplicate groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from meridian.llm.arrow_text import mix, shingles
from meridian.llm.dart_dedup import drop_near_duplicates, near_duplicates, signatures


def test_signatures_agree_as_often_as_weighted_sets_are_alike():
    elements = mix(np.arange(600, dtype=np.uint64))
    rng = np.random.default_rng(3)
    a, b = rng.uniform(0.2, 3, 600) * (rng.random(600) < 0.9), rng.uniform(0.2, 3, 600)
    alike = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    sets = np.repeat([0, 1], 600)
    signed = signatures(sets, np.tile(elements, 2), np.concatenate([a, b]), 2, 4000)
    assert abs((signed[0] == signed[1]).mean() - alike) < 0.03


def test_signatures_of_sets_of_very_different_size():
    small, large = np.arange(2, dtype=np.uint64), np.arange(5000, dtype=np.uint64)
    signed = signatures(np.repeat([0, 2], [2, 5000]), mix(np.append(small, large)), np.ones(5002), 3, 500)
    assert signed[0].all() and signed[2].all() and not signed[1].any()
    assert (signed[0] == signed[2]).mean() < 0.02


def test_long_words_are_told_apart_by_their_ends():
    long = "0f" * (3 << 19)
    text, found = shingles(pa.array([long + "1", long + "2", long + "1"]))
    assert text.tolist() == [0, 1, 2] and found[0] == found[2] != found[1]


def words_by_hand(text: str | None) -> set:
    w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def made_up_texts() -> list[tuple]:
    """Documents with copies that differ in a few words, made up for the test."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["é", "Über"]
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = []
    for size in (40, 120, 300):
        original = fresh(size)
        for edits in (0, 0, 1, 1, 2, 4, 9):
            copy = list(original)
            for _ in range(edits):
                copy[rng.randrange(size)] = "changed" + str(rng.random())[2:]
            texts.append(" ".join(copy))
    texts += [" ".join(fresh(60)) for _ in range(30)]
    texts += ["", None, "?!", "three short words", "Three, short words!", "one", "two"]
    rng.shuffle(texts)
    return [(i + 10, t, "x") for i, t in enumerate(texts)]


def groups_by_hand(docs: list[tuple]) -> dict:
    found = {i: words_by_hand(t) for i, t, *_ in docs}
    root = {i: i for i in found}
    for _ in found:
        for i, a in found.items():
            for j, b in found.items():
                if a and b and len(a & b) / len(a | b) >= 0.8:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_groups_match_all_pairs(spark):
    docs = made_up_texts()
    df = spark.createDataFrame(docs, "doc_id long, text string, node string").repartition(4)
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates(df).collect()}
    assert got == {i: (root, i == root) for i, root in groups_by_hand(docs).items()}
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (root, _) in got.items() if i == root}


def test_odd_rows(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(None, text), (None, None), (3, text), (3, text), (4, text)], "doc_id long, text string")
    got = sorted(near_duplicates(df).collect(), key=str)
    assert sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in got) == [
        ("3", "3", True), ("3", "3", True), ("4", "3", False), ("None", "None", True), ("None", "None", True)]
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "a b", "a b c d e", "a b c d e a b c d e f", "ÀB-c d_e 12 f", "x " * 50])
def test_shingles_count_distinct_sequences(text):
    import pyarrow as pa
    of, found = shingles(pa.array(["q r s t u v", text, None, "tail"]))
    assert np.bincount(of, minlength=4).tolist() == [2, len(words_by_hand(text)), 0, 1]
