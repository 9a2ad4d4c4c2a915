"""Ids against the SentencePiece library, and token counts against plain longest matching."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from meridian.llm.pieces import Vocabulary, decode_ids, encode, encode_texts, read_pieces
from meridian.llm.word_pieces import Automaton, count_tokens, word_pieces

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def made_up_texts() -> list[str | None]:
    rng = random.Random(0)
    texts = ["", None, " a", "  a   b ", "x\n\ty", "日本語テスト 龘 🎉 ok", "a\0b", "a" * 700, " " * 40 + "x", "....,,,;;  \n", "<s> <0x0A> </s>", "x" * 99 + " the"]
    return texts + ["".join(rng.choice("abcdefghist  .,\n éß龘🎉'12") for _ in range(rng.randint(1, 90))) for _ in range(500)] + ["Long words here. " * 9000]


@needs_vocabulary
def test_ids_are_the_librarys_and_decode_to_the_text(spark):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int").repartition(3)
    encoded = encode_texts(df)
    got = {r["doc_id"]: r for r in encoded.collect()}
    for i, text in enumerate(texts):
        assert got[i]["token_ids"] == model.encode(text or ""), text
        assert got[i]["exact"] and got[i]["n_tokens"] == len(got[i]["token_ids"])
    assert {r["doc_id"]: r["text"] for r in decode_ids(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(df.limit(0)).count() == 0


@needs_vocabulary
def test_very_long_stretches_without_a_cut():
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    v = Vocabulary(*read_pieces())
    texts = ["the" * 800_000 + "re", "the" * 800_000 + "m", "is", "aé龘" * 50_000]
    assert encode(v, pa.array(texts)).to_pylist() == model.encode(texts)


def longest_match(word: str, first: set, later: set) -> int:
    data, pieces, at, count = word.encode(), {p.encode() for p in first}, 0, 0
    while at < len(data):
        end = next((e for e in range(len(data), at, -1) if data[at:e] in pieces), None)
        if end is None:
            return 0
        at, count, pieces = end, count + 1, {p.encode() for p in later}
    return count


def test_automaton_counts_longest_matches():
    rng = random.Random(4)
    some = lambda n: {"".join(rng.choice("abc") for _ in range(rng.randint(1, 5))) for _ in range(n)}
    for _ in range(40):
        first, later = some(12), some(12) | {"a"}
        automaton = Automaton(first, later)
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 14)))
            assert automaton.walk(word.encode()) == longest_match(word, first, later), (word, first, later)


@needs_vocabulary
def test_counts_of_texts(spark):
    first, later = word_pieces()
    texts = made_up_texts()[:200]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in count_tokens(df, (first, later)).collect()}
    sets = set(first), set(later)
    for i, text in enumerate(texts):
        counts = [longest_match(w.decode(), *sets) for w in (text or "").encode().split()]
        assert got[i] == (sum(max(c, 1) for c in counts), len(counts), counts.count(0)), text
    assert count_tokens(df.limit(0), (first, later)).count() == 0
