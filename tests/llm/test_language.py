"""Cross-parsing against a plain search for phrases, and accuracy on held-out documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from meridian.llm.language import Phrases, identify_languages, learn_languages, letters, suffix_automaton
from meridian.llm.queries import document_languages, table


def phrases_by_hand(sample: str, text: str) -> int:
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_match_plain_search():
    rng = random.Random(3)
    for n in (0, 1, 5, 400):
        sample = "".join(rng.choice("abc ") for _ in range(n))
        texts = ["".join(rng.choice("abcx ") for _ in range(rng.randint(0, 60))) for _ in range(50)] + [sample[:60]]
        rows = np.array([[*map(ord, t), *[0] * (60 - len(t))] for t in texts])
        assert Phrases(sample).count(rows).tolist() == [phrases_by_hand(sample, t) for t in texts]


def test_automaton_reads_exactly_the_substrings():
    sample = "abracadabra"
    steps = suffix_automaton(sample)
    def reads(word: str) -> bool:
        state: int | None = 0
        for letter in word:
            state = steps[state].get(letter) if state is not None else None
        return state is not None
    words = ["".join(w) for n in range(1, 4) for w in itertools.product("abcdr", repeat=n)]
    assert all(reads(w) == (w in sample) for w in words)


def test_letters_of_texts():
    data, at = letters(pa.array(["Ab1, É", None, "--", "😀x"]))
    assert ["".join(map(chr, data[a:b])) for a, b in zip(at[:-1], at[1:])] == [" ab é", " ", " ", " x"]


def test_held_out_documents(spark, sf001):
    got = document_languages(spark, sf001)
    docs = table(spark, sf001, "documents").select("doc_id", "lang")
    rows = got.where("held_out").join(docs, "doc_id").collect()
    assert got.count() == docs.count() and len(rows) > 200
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    """Made up for the test: no letters, unknown letters, a very long text, repeated rows, clashing names."""
    texts = [None, "", "12 !?", "中文", "the cat and the dog " * 100_000, "der hund und die katze", "der hund und die katze"]
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    known = spark.createDataFrame([(1, "The dog and the cat", "en"), (2, "Der Hund und die Katze", "de"), (3, None, "fr"), (4, "le chat", None),
                                   (None, "le chat", "fr"), (2, "Der Hund und die Katze", "de")], "doc_id long, text string, lang string")
    samples = learn_languages(known)
    assert [language for language, _ in samples] == ["de", "en"]
    keep = {"doc_id": df["doc_id"], "text": df["text"]}
    got = {r["doc_id"]: r for r in identify_languages(df, samples, keep=keep).collect()}
    assert [got[i]["lang_pred"] for i in (0, 1, 2, 4, 5, 6)] == ["und", "und", "und", "en", "de", "de"]
    assert got[0]["score"] == 0 < got[5]["score"] <= 1
    assert {r["lang_pred"] for r in identify_languages(df, (), keep=keep).collect()} == {"und"}
    assert learn_languages(known.limit(0)) == () and identify_languages(df.limit(0), samples, keep=keep).count() == 0
