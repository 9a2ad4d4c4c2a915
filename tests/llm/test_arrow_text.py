"""Hashes of substrings: equal for equal strings anywhere, different for strings made to collide."""

from __future__ import annotations

import numpy as np

from meridian.llm.arrow_text import PART_BYTES, Hashes, span_hashes
from meridian.llm.dart_dedup import drop_near_duplicates

PRIME = (1 << 61) - 1


def test_equal_strings_have_equal_hashes():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 3, 2 * PART_BYTES).astype(np.uint8)
    data[-5000:] = data[100:5100]
    hashes = Hashes(data)
    for size in (1, 48, 5000):
        every = hashes.every(size)
        assert every[100] == every[len(data) - 5000]
    begin, end = np.array([100, 100, 0]), np.array([5100, 5099, 1])
    assert (hashes.at(begin, end) == Hashes(data[100:5100]).at(begin - begin, end - begin))[:2].all()
    strings = {data[i:i + 12].tobytes() for i in range(100_000)}
    assert len(np.unique(hashes.every(12)[:100_000])) == len(strings)


def test_doubled_patterns_differ():
    """Sums modulo a power of two give these two texts the same hash, whatever the base."""
    pattern = np.zeros(1, np.uint8)
    while len(pattern) < 4096:
        pattern = np.append(pattern, 1 - pattern)
    both = np.append(pattern, 1 - pattern) + np.uint8(97)
    for size in (1024, 2048, 4096):
        one, other = span_hashes(np.append(both[:size], both[4096:4096 + size]), np.array([0, size]), np.array([size, 2 * size]))
        assert one != other


def test_doubled_patterns_are_no_copies(spark):
    """The same two texts, made to collide, keep their own groups and documents."""
    pattern = "a"
    while len(pattern) < 2048:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, pattern), (2, pattern.translate(str.maketrans("ab", "ba"))), (3, pattern)], "doc_id long, text string")
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == {1, 2}
