"""Token counts of texts under greedy longest-match word pieces.

An automaton counts the pieces of a word without building them (Song et al. 2021). Its
states are the beginnings of pieces. When a character doesn't continue a state, the longest
pieces that the state holds are taken off: how many, and the state for what is left, is
stored with it. So each character is read once.

Each different word of a slice of texts is counted once, all of them side by side, character
by character.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import PART_BYTES, Hashes, slices, text_bytes
from meridian.llm.pieces import read_pieces

#: Words longer than this many bytes are walked one by one.
SIDE_BY_SIDE = 64
WORD, REST = 0, 1  # the states at a word's start, and within it between two pieces
NONE = -1

_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


class Automaton:
    """Trie of the pieces, with for each state the pieces taken off when it fails, and where it goes on."""

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        """``first`` begin a word; ``later`` follow another piece."""
        children: list[dict[int, int]] = [{}, {}]
        whole = [False, False]
        for root, pieces in ((WORD, first), (REST, later)):
            for piece in pieces:
                state = root
                for byte in piece.encode():
                    if byte not in children[state]:
                        children[state][byte] = len(children)
                        children.append({})
                        whole.append(False)
                    state = children[state][byte]
                whole[state] = state > REST
        self.taken, self.onward = [0] * len(children), [NONE] * len(children)
        queue = [(WORD, b, s) for b, s in children[WORD].items()] + [(REST, b, s) for b, s in children[REST].items()]
        for parent, byte, state in queue:  # shorter beginnings first
            if whole[state]:
                self.taken[state], self.onward[state] = 1, REST
            else:
                count, back = self.taken[parent], self.onward[parent]
                while back != NONE and byte not in children[back]:
                    count, back = count + self.taken[back], self.onward[back]
                if back != NONE:
                    self.taken[state], self.onward[state] = count, children[back][byte]
            queue.extend((state, b, s) for b, s in children[state].items())
        self.children = children
        self.codes = np.array(sorted(s * 256 + b for s, c in enumerate(children) for b in c), np.int64)
        self.targets = np.array([children[c >> 8][c & 255] for c in self.codes.tolist()], np.int64)
        self.taken_array, self.onward_array = np.array(self.taken), np.array(self.onward)

    def walk(self, word: bytes, state: int = WORD, count: int = 0) -> int:
        """The number of pieces of ``word``; 0 if pieces can't make it up."""
        for byte in word:
            while byte not in self.children[state]:
                count, state = count + self.taken[state], self.onward[state]
                if state == NONE:
                    return 0
            state = self.children[state][byte]
        while state != REST:
            count, state = count + self.taken[state], self.onward[state]
            if state == NONE:
                return 0
        return count

    def _step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        code = state * 256 + byte
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.targets[at], NONE)

    def counts(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """``walk`` for each word data[begin:end]."""
        count, state = np.zeros(len(begin), np.int64), np.full(len(begin), WORD)
        long = end - begin > SIDE_BY_SIDE
        left = np.flatnonzero(~long)
        for depth in range(SIDE_BY_SIDE + 1):
            done = end[left] - begin[left] == depth
            ending, left = left[done], left[~done]
            while len(ending := ending[(state[ending] != REST) & (state[ending] != NONE)]):
                count[ending] += self.taken_array[state[ending]]
                state[ending] = self.onward_array[state[ending]]
            if not len(left):
                break
            byte, moving = data[begin[left] + depth], np.arange(len(left))
            while len(moving):
                word = left[moving]
                after = self._step(state[word], byte[moving])
                ok = after != NONE
                state[word[ok]] = after[ok]
                moving, word = moving[~ok], word[~ok]
                count[word] += self.taken_array[state[word]]
                state[word] = self.onward_array[state[word]]
                moving = moving[state[word] != NONE]
            left = left[state[left] != NONE]
        count[state == NONE] = 0
        for i in np.flatnonzero(long):
            count[i] = self.walk(data[begin[i]:end[i]].tobytes())
        return count


_automaton = functools.lru_cache(maxsize=2)(Automaton)  # lives as long as the Python worker


def _count(pieces: tuple, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(*pieces)
    for batch in slices(batches, "_text"):
        data, at = text_bytes(batch.column("_text"))
        blank = np.append(_BLANK[data], True)
        cut = np.zeros(len(blank), bool)
        cut[at] = True
        begin = np.flatnonzero(~blank & (cut | np.append(True, blank[:-1])))
        end = np.flatnonzero(~blank[:-1] & (cut[1:] | blank[1:])) + 1
        row = np.searchsorted(at, begin, side="right") - 1
        if len(data) <= 2 * PART_BYTES:  # more only for one very long text
            _, first, place = np.unique(Hashes(data).at(begin, end), return_index=True, return_inverse=True)
            counts = automaton.counts(data, begin[first], end[first])[place]
        else:
            counts = automaton.counts(data, begin, end)
        total = lambda values: pa.array(np.bincount(row, values, minlength=batch.num_rows).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("_id"), total(np.maximum(counts, 1)), total(counts * 0 + 1), total(counts == 0)],
                                         names=["_id", "n_tokens", "n_words", "n_unknown"])


def word_pieces(model_path: str | None = None) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The pieces of a SentencePiece vocabulary that begin a word, and those that don't."""
    pieces, scores, _ = read_pieces(model_path)
    plain = [p for p, s in zip(pieces, scores, strict=True) if s is not None and p.strip(" ")]
    return tuple(p[1:] for p in plain if p[0] == " "), tuple(p for p in plain if p[0] != " ")


def count_tokens(docs: DataFrame, pieces: tuple[tuple[str, ...], tuple[str, ...]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_tokens, n_words and n_unknown for every row of ``docs``.

    Words are what ASCII white space parts. Each is cut into the longest piece that begins it (of the
    first part of ``pieces``), then the longest that goes on (of the second), and so forth; a word
    that can't be made up this way is one unknown token. Null and empty texts have none."""
    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        functools.partial(_count, pieces), f"_id {kind}, n_tokens long, n_words long, n_unknown long")
    return out.withColumnRenamed("_id", id_col)
