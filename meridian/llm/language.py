"""Language identification by cross-parsing.

Labelled text of each language is indexed by a suffix automaton, which knows every string that
occurs in it. An unknown text is then parsed greedily into phrases, each the longest string found
in a language's text. The language that needs fewest phrases, weighed by what naming one of them
costs, is the likeliest source (Ziv and Merhav 1993).

A text is parsed in stretches, thousands of them abreast: one NumPy step moves all by a letter.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import slices
from meridian.operators.ordered import top_k

#: Labelled texts of each language that are learned from at most, and letters taken from each.
TEXTS, LETTERS = 200, 300
#: Letters that are parsed in one go, and how many such stretches are parsed abreast.
STRETCH, ABREAST = 256, 4096

_END, _OTHER = 0, 1


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row in lower case, with one blank for whatever stands between
    letters and one before each text, and the n + 1 offsets that part them."""
    lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
    sizes = np.array([len(t) + 1 for t in lowered], np.int64)
    data = np.frombuffer("".join(" " + t for t in lowered).encode("utf-32-le", "replace"), np.uint32)
    at = np.append(0, np.cumsum(sizes))
    inside = _is_letter()[data]
    kept = inside | np.append(False, inside[:-1])
    kept[at[:-1]] = True
    return np.where(inside, data, 32)[kept], np.append(0, np.cumsum(kept))[at]


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """For each state, the state that each next letter leads to. From state 0, exactly the strings that
    occur in ``text`` can be read (Blumer et al. 1985)."""
    step: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        state = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in step[at]:
            step[at][letter] = state
            at = link[at]
        if at >= 0:
            known = step[at][letter]
            if length[known] == length[at] + 1:
                link[state] = known
            else:
                copy = len(step)
                step.append(dict(step[known]))
                length.append(length[at] + 1)
                link.append(link[known])
                link[known] = link[state] = copy
                while at >= 0 and step[at].get(letter) == known:
                    step[at][letter] = copy
                    at = link[at]
        last = state
    return step


class Phrases:
    """Counts the phrases that texts need when they are copied from ``sample``."""

    def __init__(self, sample: str):
        steps = suffix_automaton(sample)
        alphabet = sorted(set(sample))
        self._symbols = np.full(0x110000, _OTHER, np.uint8 if len(alphabet) < 254 else np.uint16)
        for i, letter in enumerate(alphabet):
            self._symbols[ord(letter)] = i + 2
        self._lost = len(steps)  # the state before a text and after a letter that no sample has
        self._next = np.full((len(steps) + 1, len(alphabet) + 2), -1, np.int32)
        for state, step in enumerate(steps):
            for letter, to in step.items():
                self._next[state, self._symbols[ord(letter)]] = to
        self._next[:, _END] = self._lost
        self._first = np.where(self._next[0] < 0, self._lost, self._next[0]).astype(np.int32)
        #: Bits to name a place in the sample; a short sample counts as if each letter had been given once.
        self.cost = np.log2(len(sample) + 256)

    def count(self, stretches: np.ndarray) -> np.ndarray:
        """Phrases of each row of code points, which zeros fill up at the end."""
        symbols = self._symbols[stretches.T]
        symbols[stretches.T == 0] = _END
        state = np.full(len(stretches), self._lost, np.int32)
        phrases = np.zeros(len(stretches), np.int64)
        for column in symbols:
            state = self._next[state, column]
            ended = state < 0
            phrases += ended
            state = np.where(ended, self._first[column], state)
        return phrases


@functools.lru_cache(maxsize=1)
def _indexed(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, Phrases]]:
    """Built once in each Python worker."""
    return [(language, Phrases(sample)) for language, sample in samples]


def identify(samples: tuple[tuple[str, str], ...], texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text, and how sure that is."""
    data, at = letters(texts)
    sizes = np.diff(at)
    pieces = -(-sizes // STRETCH)
    of = np.repeat(np.arange(len(sizes)), pieces)
    begin = at[of] + (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    phrases = np.zeros((len(samples), len(sizes)))
    for first in range(0, len(of), ABREAST):
        text = of[first:first + ABREAST]
        place = begin[first:first + ABREAST, None] + np.arange(STRETCH)
        stretches = np.where(place < at[text + 1][:, None], data[np.minimum(place, len(data) - 1)], 0)
        for i, (_, known) in enumerate(_indexed(samples)):
            phrases[i] += np.bincount(text, known.count(stretches), minlength=len(sizes))
    bits = phrases * np.array([known.cost for _, known in _indexed(samples)])[:, None] if samples else phrases
    readable = np.bincount(np.repeat(np.arange(len(sizes)), sizes), data != 32, minlength=len(sizes)) > 0
    if not len(bits):
        return ["und"] * len(sizes), np.zeros(len(sizes))
    best = bits.argmin(axis=0)
    ranked = np.sort(np.append(bits, [sizes * 8.0], axis=0), axis=0)  # no better than spelling each letter out: not sure at all
    score = np.where(readable, 1 - ranked[0] / np.maximum(ranked[1], 1), 0.0)
    return [samples[b][0] if r else "und" for b, r in zip(best.tolist(), readable.tolist(), strict=True)], score


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most_texts: int = TEXTS,
                    most_letters: int = LETTERS) -> tuple[tuple[str, str], ...]:
    """A sample of each language in ``labelled``: up to ``most_texts`` texts picked by hash, and of each a
    stretch of up to ``most_letters`` letters from a place that the hash tells. Its size doesn't grow
    with the table. Rows with a null or blank text or a null language teach nothing."""
    known = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text"), F.xxhash64(F.col(id_col), F.lit("language")).alias("_hash"))
    # Four times as many as needed meet in a task. The counts have a row for each language.
    share = known.groupBy(F.col("_lang").alias("_lang2")).agg((F.lit(4.0 * most_texts) / F.count(F.lit(1))).alias("_share"))
    start = F.pmod("_hash", F.greatest(F.length("_text") - most_letters, F.lit(1))).cast("int") + 1
    part = F.col("_text").substr(start, F.lit(most_letters)).alias("_part")
    some = (known.join(F.broadcast(share), F.col("_lang") == F.col("_lang2"))
            .where((F.pmod("_hash", F.lit(1 << 20)) < F.col("_share") * (1 << 20)) & F.col("_id").isNotNull() & F.col("_text").rlike(r"\p{L}")))
    rows = top_k(some.select("_lang", "_hash", "_id", part).distinct(), ["_lang"], [F.col("_hash"), F.col("_id"), F.col("_part")], most_texts)
    rows = rows.orderBy("_lang", "rank").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["_lang"], []).append(row["_part"])
    plain = lambda parts: "".join(map(chr, letters(pa.array(parts, pa.string()))[0]))
    return tuple((language, plain(parts)) for language, parts in sorted(samples.items()))


def _identified(samples: tuple[tuple[str, str], ...], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        languages, score = identify(samples, batch.column("_text"))
        own = [name for name in batch.schema.names if name != "_text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(languages, pa.string()), pa.array(score)],
                                         names=[*own, "lang_pred", "score"])


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...], text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The columns of ``keep``, lang_pred and score (0 to 1, higher: surer) for each row of ``docs``.

    lang_pred is a language of ``samples``, the first by name if some tie, or ``und`` for a text that is
    null or has no letter."""
    rows = docs.select(F.col(text_col).alias("_text"), *(c.alias(name) for name, c in (keep or {}).items()))
    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "_text")
    return rows.mapInArrow(functools.partial(_identified, samples), own + "lang_pred string, score double")
