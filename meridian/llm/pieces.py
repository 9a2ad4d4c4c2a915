"""SentencePiece ids of texts, and texts of ids, by matching pieces in a suffix array.

Texts are cut where no piece of the vocabulary spans, and each different unit that results is
encoded once: the units are put one after the other, their suffixes are sorted, and a
binary search finds the range of suffixes that begin with each piece. That gives every
place of every piece, as edges from where it starts to where it ends. Taken in order of
position, they are relaxed: each end keeps the edge that the model's encoding of the unit up
to there ends with.

For a byte-pair model, which merges the best-ranked neighbours first, that edge is the one
whose piece stays apart from the piece before it when both are merged anew; there is exactly
one. The ids are those of the SentencePiece library.
"""

from __future__ import annotations

import array
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import slices, span_hashes, text_bytes
from meridian.llm.suffix_dedup import suffix_ranks

SPACE = "▁"  # how a vocabulary writes a space
#: Bytes of text that are encoded together, and encoded units that a worker remembers.
TOGETHER, REMEMBERED = 1 << 22, 1_000_000
#: Bytes of new units that are encoded at once; a longer unit is encoded in parts.
LEARNT_BYTES = 1 << 18
OTHER = -1  # stands for a character without a piece, which is written as its bytes


def read_pieces(path: str | None = None) -> tuple[tuple[str, ...], tuple[float, ...], int]:
    """The pieces of a byte-pair model with byte fallback, their scores (null for those that texts
    don't match), and the id of the byte 0. By default, the model in the folder TOKENIZER_DIR."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    plain = [not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
    return (tuple(model.id_to_piece(i).replace(SPACE, " ") for i in ids),
            tuple(model.get_score(i) if p else None for i, p in zip(ids, plain, strict=True)), model.piece_to_id("<0x00>"))


class Vocabulary:
    """Pieces with what encoding needs, and the units encoded so far."""

    def __init__(self, pieces: tuple[str, ...], scores: tuple[float, ...], zero: int):
        self.zero, self.pieces = zero, pieces
        self.ids = {p: i for i, (p, s) in enumerate(zip(pieces, scores, strict=True)) if s is not None}
        self.scores = {p: scores[i] for p, i in self.ids.items()}
        self.bytes = [p.encode() if s is not None else b"" for p, s in zip(pieces, scores, strict=True)]
        self.bytes[zero:zero + 256] = [bytes([i]) for i in range(256)]
        self.sizes = np.array([len(b) for b in self.bytes])
        known = sorted(self.ids.values())
        self.known = np.array(known)
        self.longest = max(len(self.bytes[i]) for i in known)
        counted = [bytes(x + 1 for x in self.bytes[i]) for i in known]  # bytes from 1, as in a suffix array
        self.lowest = np.array(counted, f"S{self.longest}")
        self.highest = np.array([c.ljust(self.longest, b"\xff") for c in counted])
        self.joined = np.zeros((256, 256), bool)  # byte pairs that some piece holds
        for i in known:
            data = np.frombuffer(self.bytes[i], np.uint8)
            self.joined[data[:-1], data[1:]] = True
        self.joined[:, (np.arange(256) & 0xC0) == 0x80] = True  # never within a character
        self.pairs: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.units, self.first, self.tokens = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def merge(self, text: str) -> list[str]:
        """The pieces (or characters) that merging the best-scored neighbours, leftmost first, leaves."""
        parts = list(text)
        while True:
            scored = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best = max((x for x in scored if x[0] is not None), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def apart(self, codes: np.ndarray) -> np.ndarray:
        """Whether the pieces a and b stay as they are side by side, for each a * len(pieces) + b."""
        different, place = np.unique(codes, return_inverse=True)
        out = np.zeros(len(different), bool)
        for i, code in enumerate(different.tolist()):
            if (known := self.pairs.get(code)) is None:
                a, b = (self.pieces[x] for x in divmod(code, len(self.pieces)))
                known = self.pairs[code] = self.merge(a + b) == [a, b]
            out[i] = known
        return out[place]


_vocabulary = functools.lru_cache(maxsize=2)(Vocabulary)  # lives as long as the Python worker


def _edges(v: Vocabulary, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """start and piece of every place of every piece in ``data``, whose bytes count from 1; 0 parts units."""
    order = np.argsort(suffix_ranks(data, v.longest), kind="stable")
    padded = np.append(data, np.zeros(v.longest, np.uint8))
    suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, v.longest)[order]).view(f"S{v.longest}").ravel()
    low, high = np.searchsorted(suffixes, v.lowest), np.searchsorted(suffixes, v.highest, side="right")
    count = high - low
    at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return order[at], np.repeat(v.known, count)


def _all_edges(v: Vocabulary, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """start, piece and size of every edge in the units of ``data`` (cut at ``at``)."""
    unit = np.repeat(np.arange(len(at) - 1), np.diff(at))
    spaced = np.zeros(len(data) + len(at) - 1, np.uint8)
    spaced[np.arange(len(data)) + unit] = data + 1
    start, piece = _edges(v, spaced)
    start -= np.repeat(np.arange(len(at) - 1), np.diff(at) + 1)[start]
    size = v.sizes[piece]
    # A character that is no piece gets an edge of its own.
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(heads, len(data)))
    single = np.zeros(len(data), bool)
    single[start[size == np.append(width, 0)[np.searchsorted(heads, start)]]] = True
    lost = ~single[heads]
    return np.append(start, heads[lost]), np.append(piece, np.full(lost.sum(), OTHER)), np.append(size, width[lost])


def _relax(v: Vocabulary, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each unit (a row of ``data``, cut at ``at``), one after the other, and how many."""
    unit = np.repeat(np.arange(len(at) - 1), np.diff(at))
    start, piece, size = _all_edges(v, data, at)
    reach = start + size - at[unit[start]]  # where an edge ends in its unit
    order = np.argsort(reach, kind="stable")
    start, piece, size, reach = start[order], piece[order], size[order], reach[order]
    last, back, count = np.full(len(data) + 1, OTHER), np.zeros(len(data) + 1, np.int64), np.zeros(len(data) + 1, np.int64)
    steps = np.flatnonzero(np.append(True, reach[1:] != reach[:-1])).tolist() + [len(reach)]
    opens = start == at[unit[start]]
    for begin, end in zip(steps[:-1], steps[1:], strict=True):
        s, p = start[begin:end], piece[begin:end]
        before = np.where(opens[begin:end], OTHER, last[s - 1])  # what ends just before
        fits = (before == OTHER) | (p == OTHER)
        fits[~fits] = v.apart(before[~fits] * len(v.pieces) + p[~fits])
        s, p, n = s[fits], p[fits], size[begin:end][fits]
        e = s + n - 1
        last[e], back[e] = p, s
        count[e] = np.where(opens[begin:end][fits], 0, count[s - 1]) + np.where(p == OTHER, n, 1)

    ends = at[1:] - 1
    totals = count[ends]
    first = np.cumsum(totals) - totals
    ids = np.zeros(totals.sum(), np.int32)
    spot, left = ends, np.arange(len(ends))
    while len(spot):
        place, plain = first[left] + count[spot] - 1, last[spot] != OTHER
        ids[place[plain]] = last[spot[plain]]
        for i in range(4):  # the bytes of a character without a piece, from its last
            more = ~plain & (spot - i >= back[spot])
            ids[place[more] - i] = v.zero + data[spot[more] - i].astype(np.int64)
        on = back[spot] > at[left]
        spot, left = back[spot[on]] - 1, left[on]
    return ids, totals


def _relax_long(v: Vocabulary, data: np.ndarray) -> np.ndarray:
    """The ids of one unit of any length. Only the edges that end in one part of it are held at a time."""
    last, back = array.array("i", [OTHER]) * len(data), array.array("q", [0]) * len(data)
    done = 0
    while done < len(data):
        upto = min(done + LEARNT_BYTES, len(data))
        while upto < len(data) and data[upto] & 0xC0 == 0x80:  # parts no character
            upto += 1
        first = max(done - v.longest, 0)
        start, piece, size = _all_edges(v, data[first:upto], np.array([0, upto - first]))
        end = start + size - 1
        order = np.argsort(end, kind="stable")
        order = order[end[order] >= done - first]
        for s, p, e in zip((start[order] + first).tolist(), piece[order].tolist(), (end[order] + first).tolist(), strict=True):
            before = last[s - 1] if s else OTHER
            if before != OTHER and p != OTHER:
                code = before * len(v.pieces) + p
                if not (v.pairs[code] if code in v.pairs else v.apart(np.array([code]))[0]):
                    continue
            last[e], back[e] = p, s
        done = upto
    ids, end = array.array("i"), len(data) - 1
    while end >= 0:
        if last[end] == OTHER:
            ids.extend(v.zero + int(x) for x in data[back[end]:end + 1][::-1])
        else:
            ids.append(last[end])
        end = back[end] - 1
    return np.array(ids, np.int32)[::-1]


def _learn(v: Vocabulary, units: np.ndarray, pieces: list[np.ndarray]) -> None:
    """Encode new units and remember them by their hashes."""
    sizes = np.array([len(p) for p in pieces])
    found, totals, begin = [], [], 0
    while begin < len(pieces):
        ends = np.cumsum(sizes[begin:])
        end = begin + max(1, int(np.searchsorted(ends, LEARNT_BYTES, side="right")))
        if sizes[begin] > LEARNT_BYTES:
            ids = _relax_long(v, pieces[begin])
            total = np.array([len(ids)])
        else:
            ids, total = _relax(v, np.concatenate(pieces[begin:end]), np.append(0, ends[:end - begin]))
        found.append(ids)
        totals.append(total)
        begin = end
    lengths = np.concatenate([np.diff(v.first), *totals])
    first, units = np.cumsum(lengths) - lengths, np.append(v.units, units)
    order = np.argsort(units)
    v.tokens = _ragged(np.concatenate([v.tokens, *found]), first[order], lengths[order])
    v.units, v.first = units[order], np.append(0, np.cumsum(lengths[order]))


def _ragged(values: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """values[first:first + length] for each row, one after the other."""
    return values[np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())]


def encode(v: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """The ids of each text; none for a null or empty one."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    data, at = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
    if len(v.units) > REMEMBERED:
        v.forget()
    cut = np.append(True, ~v.joined[data[:-1], data[1:]])[:len(data)]
    cut[at[at < len(data)]] = True
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(data))[:len(begin)]
    different, first, place = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
    new = ~np.isin(different, v.units, assume_unique=True)
    if new.any():
        _learn(v, different[new], [data[begin[i]:end[i]] for i in first[new]])
    known = np.searchsorted(v.units, different)[place]
    length = v.first[known + 1] - v.first[known]
    sizes = np.bincount(np.searchsorted(at, begin, side="right") - 1, length, minlength=len(texts)).astype(np.int64) if len(begin) else np.zeros(len(texts), np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(_ragged(v.tokens, v.first[known], length)))


def decode(v: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids. Bytes that form no characters become U+FFFD."""
    size, flat = v.sizes, ids.flatten().to_numpy()
    start = np.cumsum(size) - size
    data = _ragged(np.frombuffer(b"".join(v.bytes), np.uint8), start[flat], size[flat]).tobytes()
    ends = np.append(0, np.cumsum(size[flat]))[np.append(0, np.cumsum(ids.value_lengths().to_numpy()))]
    return pa.array([data[b + 1:e].decode(errors="replace") for b, e in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def _encode(model: tuple, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    v = _vocabulary(*model)
    for batch in slices(batches, "_text", TOGETHER):
        ids = encode(v, batch.column("_text"))
        same = pc.equal(decode(v, ids), batch.column("_text").fill_null(""))
        own = [n for n in batch.schema.names if n != "_text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in own), ids, same], names=[*own, "token_ids", "exact"])


def _decode(model: tuple, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    v = _vocabulary(*model)
    for batch in batches:
        own = [n for n in batch.schema.names if n != "_ids"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in own), decode(v, batch.column("_ids"))], names=[*own, "text"])


def encode_texts(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """id, token_ids, n_tokens, exact (decoding gives the text back) and the columns ``keep`` for every row
    of ``docs``. Null and empty texts have no ids. The one kind of text that doesn't come back holds U+2581, which
    the model can't tell from a space."""
    kind = docs.schema[id_col].dataType.simpleString()
    kept = "".join(f"{name} {docs.schema[name].dataType.simpleString()}, " for name in keep)
    out = docs.select(F.col(id_col).alias("_id"), *keep, F.col(text_col).alias("_text")).mapInArrow(
        functools.partial(_encode, read_pieces(model_path)), f"_id {kind}, {kept}token_ids array<int>, exact boolean")
    return out.select(F.col("_id").alias(id_col), "token_ids", F.size("token_ids").alias("n_tokens"), "exact", *keep)


def decode_ids(encoded: DataFrame, model_path: str | None = None, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """id and text for every row of ``encoded`` (null ids: an empty text)."""
    kind = encoded.schema[id_col].dataType.simpleString()
    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    out = encoded.select(F.col(id_col).alias("_id"), ids.alias("_ids")).mapInArrow(
        functools.partial(_decode, read_pieces(model_path)), f"_id {kind}, text string")
    return out.withColumnRenamed("_id", id_col)
