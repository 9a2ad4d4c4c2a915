"""Arrow text columns as NumPy bytes, in slices of bounded size.

Spark hands a task batches of a fixed number of rows, whatever their length. Work that
needs many times a text's size in memory therefore goes over slices of a quarter of a megabyte.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of a slice. Hashing takes about a hundred times as much memory, which a worker keeps for its next task.
SLICE_BYTES = 1 << 18
#: The most bytes that are hashed at once (a longer text is hashed in parts).
PART_BYTES = 1 << 20

#: Hashes of strings are polynomials in this base modulo a prime, 2^61 - 1.
_BASE = 0x1E3779B97F4A7C15
_PRIME, _LOW31, _LOW30 = np.uint64((1 << 61) - 1), np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)


def _reduced(x: np.ndarray) -> np.ndarray:
    x = (x & _PRIME) + (x >> np.uint64(61))
    return np.where(x >= _PRIME, x - _PRIME, x)


def _joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """high * 2^31 + low modulo the prime, without leaving 64 bits."""
    return _reduced((high >> np.uint64(30)) + ((high & _LOW30) << np.uint64(31)) + low)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a_high, a_low, b_high, b_low = a >> np.uint64(31), a & _LOW31, b >> np.uint64(31), b & _LOW31
    return _joined(a_low * b_high + a_high * b_low, ((a_high * b_high) << np.uint64(1)) + a_low * b_low)


def _in_blocks(work: Callable[..., np.ndarray], *columns: np.ndarray) -> np.ndarray:
    """``work`` on a few thousand numbers at a time, whose intermediate results stay in the processor's cache."""
    size = 1 << 14
    return np.concatenate([np.zeros(0, np.uint64), *(work(*(c[i:i + size] for c in columns)) for i in range(0, len(columns[0]), size))])


def _span_values(begin: np.ndarray, end: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """The value of each span from the running sums at its edges, as if it stood first."""
    return _times(_reduced(end + _PRIME - begin), inverse)


@functools.cache
def _powers(base: int, count: int) -> np.ndarray:
    out = np.array([1], np.uint64)
    while len(out) < count:
        out = np.append(out, _times(out, np.uint64(pow(base, len(out), int(_PRIME)))))
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Numbers whose every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substring of ``data`` (at most 2 * PART_BYTES) from one running sum."""

    def __init__(self, data: np.ndarray):
        count = 2 * (SLICE_BYTES if len(data) < 2 * SLICE_BYTES else PART_BYTES)  # only long texts need the large table
        self._inverse = _powers(pow(_BASE, -1, int(_PRIME)), count)
        power = _powers(_BASE, count)[:len(data)]
        high = np.cumsum(_in_blocks(lambda d, p: (d.astype(np.uint64) + np.uint64(1)) * (p >> np.uint64(31)), data, power))
        low = np.cumsum(_in_blocks(lambda d, p: (d.astype(np.uint64) + np.uint64(1)) * (p & _LOW31), data, power))
        self._sums = np.append(np.uint64(0), _in_blocks(_joined, high, low))

    def every(self, width: int) -> np.ndarray:
        count = max(len(self._sums) - width, 0)
        return _in_blocks(lambda *span: mix(_span_values(*span)), self._sums[:count], self._sums[width:], self._inverse[:count])

    def at(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _in_blocks(lambda b, e: mix(_span_values(self._sums[b], self._sums[e], self._inverse[b]) + (e - b).astype(np.uint64)), begin, end)


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans of ``data`` that come in order and don't overlap, each over its whole length. Those
    of more than PART_BYTES are hashed in parts, counted from where the span begins."""
    out, done = np.zeros(len(begin), np.uint64), 0
    while done < len(begin):  # each turn hashes about PART_BYTES, and whole spans
        first = begin[done]
        upto = max(int(np.searchsorted(end, first + PART_BYTES, side="right")), done + 1)
        if end[done] - first > PART_BYTES:
            for part in range(first, end[done], PART_BYTES):
                size = np.array([min(PART_BYTES, end[done] - part)])
                out[done:upto] = mix(out[done:upto] + Hashes(data[part:part + size[0]]).at(size * 0, size))
        else:
            out[done:upto] = Hashes(data[first:end[upto - 1]]).at(begin[done:upto] - first, end[done:upto] - first)
        done = upto
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets that part them (null: empty)."""
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts hold about ``limit`` bytes (one text at least)."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows that come sorted by ``key`` (never null), in batches of about ``limit`` bytes that part no key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        begin = 0
        if held and len(keys):
            begin = int(np.searchsorted(keys, held[-1].column(key)[-1].as_py(), side="right"))
            held.append(batch.slice(0, begin))
        while begin < len(keys):  # here begins a key
            if sum(b.nbytes for b in held) >= limit:
                yield pa.concat_batches(held)
                held = []
            share = max(1, int(len(keys) * limit / max(batch.nbytes, 1)))
            end = int(np.searchsorted(keys, keys[min(begin + share, len(keys)) - 1], side="right"))
            held.append(batch.slice(begin, end - begin))
            begin = end
    if held:
        yield pa.concat_batches(held)


#: Bytes that belong to words: letters, digits and all beyond ASCII.
LETTER = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """text number and hash of each word (run of letters, digits and characters beyond ASCII) of
    the texts that ``at`` parts."""
    inside = np.append(LETTER[data], False)
    cut = np.zeros(len(inside), bool)
    cut[0] = True
    cut[at] = True
    begin = np.flatnonzero(inside & (cut | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside[:-1] & (cut[1:] | ~inside[1:])) + 1
    return np.searchsorted(at, begin, side="right") - 1, span_hashes(data, begin, end)


def shingles(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """text number and hash of each distinct sequence of ``width`` words of each text, in order of both.

    Words are compared in lower case. A text of fewer words has one sequence, of all its words;
    one without words has none."""
    of, words = word_hashes(*text_bytes(pc.utf8_lower(column.fill_null(""))))
    counts = np.bincount(of, minlength=len(column))
    first = np.cumsum(counts) - counts
    length = np.minimum(counts, width)
    starts = np.ones(len(words), bool)
    for i in range(1, width):  # the last words of a text start no sequence
        late = (counts >= i) & (counts - i > counts - length)
        starts[(first + counts - i)[late]] = False
    begin = np.flatnonzero(starts)
    whole = np.zeros(len(begin), np.uint64)
    for i in range(width):
        more = i < length[of[begin]]
        whole[more] = mix(whole[more] + words[begin[more] + i])
    text = of[begin]
    order = np.lexsort((whole, text))
    text, whole = text[order], whole[order]
    new = np.append(True, (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))[:len(text)]
    return text[new], whole[new]
