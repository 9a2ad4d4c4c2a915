"""Removal of long strings that recur anywhere in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts elsewhere. In
the order of all suffixes, equal beginnings stand together; with ties in order of
position, the longest previous factor of a suffix reaches ``length`` exactly when the
suffix before it shares its first ``length`` bytes (its previous smaller position), and
the longest next factor when the one after it does.

One suffix array of a whole corpus would not fit anywhere, so the suffixes are dealt out:

1. Each string of ``length`` bytes (a window) is named by the smallest hash of its
   substrings of ``SEED`` bytes. Equal windows have equal names, and neighbours mostly
   share theirs, so a document is a short list of runs of windows. Runs that are equal
   within a document are one entry, as a text with a short period has one for each period.
2. Runs whose name occurs once cannot recur and go no further. Runs that are equal as a
   whole are settled by counting.
3. The other runs (at the edges of repeated passages) meet by name, first copies only, and
   their suffixes are sorted. A name with very many different runs is split up further:
   its windows are told apart one by one and counted, so no task holds them all.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import PART_BYTES, Hashes, slices, text_bytes, whole_groups
from meridian.session import materialize, new_work_dir

SEED = 48
#: Different runs of one name that are sorted in one task; the windows of the rest are counted.
SORTED_RUNS = 20_000
#: Bytes of runs that are sorted at once.
SORTED_BYTES = 1 << 18


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima within blocks of that width."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _runs(data: np.ndarray, at: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """text number, start, number of windows, name and hash of every run of windows in the texts
    that ``at`` parts. A run's windows hold the same occurrence of their smallest hash (the
    leftmost, if it occurs twice), so no two windows of a run are equal."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(data)
    names = hashes.every(seed)
    place = np.uint64((1 << 24) - 1)
    spot = _window_minima((names & ~place) | np.arange(len(names), dtype=np.uint64), length - seed + 1) & place
    last = np.maximum(at[1:] - length + 1, at[:-1])  # past a text's last window
    cut = np.zeros(len(spot) + 1, bool)
    cut[0] = cut[-1] = True
    cut[1:-1] = spot[1:] != spot[:-1]
    for edge in (at, last):
        cut[edge[edge < len(spot)]] = True
    edges = np.flatnonzero(cut)
    begin, end = edges[:-1], edges[1:]
    text = np.searchsorted(at, begin, side="right") - 1
    inside = end <= last[text]
    begin, end, text = begin[inside], end[inside], text[inside]
    return text, begin - at[text], end - begin, names[spot[begin].astype(np.int64)], hashes.at(begin, end + length - 1)


def _later_places(text: np.ndarray, start: np.ndarray, end: np.ndarray, name: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first of equal runs in each text, how often it occurs there, and the ranges that its
    later places cover: where each run's ranges begin in their list, their begins and their ends."""
    order = np.lexsort((whole, name, text))  # equal runs stay in order of place
    changed = [column[order][1:] != column[order][:-1] for column in (text, name, whole)]
    first = np.append(True, np.logical_or.reduce(changed))[:len(order)]
    start, end = start[order], end[order]
    later = np.flatnonzero(~first)
    opens = first[later - 1] | (start[later] > end[later - 1])
    begins, ends = later[opens], later[np.append(opens[1:], True)[:len(later)]]
    places = np.append(np.flatnonzero(first), len(order))
    return order[first], np.diff(places), np.searchsorted(begins, places), start[begins], end[ends]


def _find_runs(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        data, at = text_bytes(batch.column("_text"))
        for skipped in range(0, max(len(data), 1), PART_BYTES):  # more than one part only for one very long text
            part = data[skipped:skipped + PART_BYTES + length - 1]
            ends = at if len(data) <= PART_BYTES else np.array([0, len(part)])
            text, start, n, name, whole = _runs(part, ends, length, min(SEED, length))
            start += skipped
            first, times, lists, begin, end = _later_places(text, start, start + n + (length - 1), name, whole)
            ranges = pa.StructArray.from_arrays([pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], ["begin", "end"])
            rows = pa.array(text[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(rows), batch.column("_copy").take(rows), pa.array(name[first].view(np.int64)),
                 pa.array(whole[first].view(np.int64)), pa.array(start[first].astype(np.int32)), pa.array(n[first].astype(np.int32)),
                 pa.array(times.astype(np.int32)), pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), ranges)],
                names=["_id", "_copy", "name", "whole", "start", "n", "times", "later"])


def _firsts(first: np.ndarray) -> np.ndarray:
    """For each place, the last one up to it that ``first`` marks."""
    return np.maximum.accumulate(np.where(first, np.arange(len(first), dtype=np.int32), np.int32(0)))


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A number for each position that orders the suffixes of ``data`` by their first
    ``length`` bytes (zeros follow the end); equal numbers mean equal bytes.

    The order by the first 8 bytes gives that by 16, as ties are parted by the rank 8 bytes
    further on, and so forth. A rank is the place of the first of equals, so suffixes that
    are already alone keep theirs and aren't sorted again."""
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys <<= np.uint64(8)
        keys |= padded[i:i + len(data)]
    order = np.argsort(keys, kind="stable").astype(np.int32)  # places fit in 32 bits, which halves the memory
    ranks, known = np.zeros(len(data) + length, np.int32), 8
    ranks[len(data):] = -1
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])[:len(order)]
    del keys
    ranks[order] = _firsts(first)
    while known < length:
        step = min(known, length - known)
        alone = first & np.append(first[1:], True)
        order = order[~alone]
        if not len(order):
            break
        old = ranks[order]
        following = ranks[order + step] + 1
        again = np.argsort(old * np.int64(len(data) + 1) + following, kind="stable").astype(np.int32)
        order, old, following = order[again], old[again], following[again]
        opens = np.append(True, old[1:] != old[:-1])
        first = opens | np.append(True, following[1:] != following[:-1])
        ranks[order] = old + _firsts(first) - _firsts(opens)
        known += step
    return ranks[:len(data)]


def _earlier_later(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts that ``at`` parts: does an earlier, and does a later, window equal
    the one that starts there?"""
    ranks = suffix_ranks(data, length)
    starts = np.ones(len(data), bool)
    for i in range(1, length):
        starts[at[1:] - i] = False
    where = np.flatnonzero(starts).astype(np.int32)
    order = where[np.argsort(ranks[where], kind="stable")]
    same = ranks[order[1:]] == ranks[order[:-1]]
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return earlier, later


def _cut_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with its bytes for each entry of a document's ``runs``."""
    for batch in slices(batches, "_text"):
        data, at = text_bytes(batch.column("_text"))
        runs = batch.column("runs")
        rows, runs = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False)), runs.flatten()
        name, start, size = (runs.field(i) for i in range(3))
        begin = at[rows] + start.to_numpy()
        pieces = [data[b:e].tobytes() for b, e in zip(begin, begin + size.to_numpy(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [name, batch.column("_id").take(pa.array(rows)), batch.column("_copy").take(pa.array(rows)), start,
             pa.array(pieces, pa.binary())], names=["name", "_id", "_copy", "start", "piece"])


def _sort_suffixes(length: int, keep_first: bool, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "name", SORTED_BYTES):
        pieces = table.column("piece").to_pylist()
        at = np.append(0, np.cumsum([len(p) for p in pieces]))
        earlier, later = _earlier_later(np.frombuffer(b"".join(pieces), np.uint8), at, length)
        found = np.concatenate([[False], earlier if keep_first else earlier | later, [False]])
        edges = np.flatnonzero(found[1:] != found[:-1])  # a run's last bytes start no window, so spans end within it
        begin, end = edges[::2], edges[1::2] + length - 1
        rows = np.searchsorted(at, begin, side="right") - 1
        moved = table.column("start").to_numpy()[rows] - at[rows]
        yield pa.RecordBatch.from_arrays(
            [table.column("_id").take(pa.array(rows)), table.column("_copy").take(pa.array(rows)),
             pa.array((begin + moved).astype(np.int32)), pa.array((end + moved).astype(np.int32))],
            names=["_id", "_copy", "begin", "end"])


def _cut_windows(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of each entry of a document's ``runs``."""
    for batch in _cut_runs(batches):
        for part in range(0, batch.num_rows, 1000):
            yield _windows(length, batch.slice(part, 1000))


def _windows(length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    pieces = batch.column("piece").to_pylist()
    at = np.append(0, np.cumsum([len(p) for p in pieces]))
    row, start, _, _, whole = _runs(np.frombuffer(b"".join(pieces), np.uint8), at, length, length)
    rows = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [batch.column("_id").take(rows), batch.column("_copy").take(rows), batch.column("name").take(rows),
         pa.array(whole.view(np.int64)), pa.array((start + batch.column("start").to_numpy()[row]).astype(np.int32)),
         pa.array(np.ones(len(row), np.int32)), pa.array(np.ones(len(row), np.int32))],
        names=["_id", "_copy", "name", "whole", "start", "n", "times"])


def _settled(runs: DataFrame, copies: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of the runs (windows) that occur again as a whole, each at its first place in a document."""
    many = copies.where("places > 1")
    repeated = runs.join(many.select("name", "whole"), ["name", "whole"], "left_semi")
    if keep_first:
        first = many.select(F.col("name").alias("_name"), F.col("whole").alias("_whole"), "first")
        repeated = repeated.join(first, (F.col("name") == F.col("_name")) & (F.col("whole") == F.col("_whole"))
                                 & (F.struct("_id", "_copy", "start") == F.col("first")), "left_anti")
    return repeated.select("_id", "_copy", F.col("start").alias("begin"), (F.col("start") + F.col("n") + (length - 1)).alias("end"))


def _copies(runs: DataFrame) -> DataFrame:
    return runs.groupBy("name", "whole").agg(F.sum("times").alias("places"), F.first("n").alias("n"),
                                             F.min(F.struct("_id", "_copy", "start")).alias("first"))


def _with_runs(docs: DataFrame, copies: DataFrame, names: DataFrame, length: int) -> DataFrame:
    """Documents with ``runs``, the places of those runs that have one of ``names`` and their first copy there."""
    run = F.struct("name", F.col("first.start").alias("start"), (F.col("n") + (length - 1)).alias("size"))
    wanted = (copies.join(names.select("name"), "name").groupBy(F.col("first._id").alias("_id"), F.col("first._copy").alias("_copy"))
              .agg(F.collect_list(run).alias("runs")))
    return join_documents(docs, wanted, "inner")


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True, sorted_runs: int = SORTED_RUNS) -> DataFrame:
    """_id, _copy, spans: the byte ranges (begin, end; they may overlap) of each document of ``docs``
    (_id, _copy, _text) that lie in a string of ``length`` bytes which starts elsewhere too; with
    ``keep_first``, only where it starts earlier, in order of (_id, _copy, place)."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "suffix_dedup")
    kind = docs.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, _copy long, name long, whole long, start int, n int, times int"
    runs = docs.select("_id", "_copy", "_text").mapInArrow(functools.partial(_find_runs, length),
                                                           f"{schema}, later array<struct<begin int, end int>>")
    again = runs.groupBy("name").agg(F.sum("times").alias("places")).where("places > 1").select("name")
    again = materialize(again, f"{work}/names")  # so that a very frequent name can be split in the join
    runs = materialize(runs.join(again, "name"), f"{work}/runs")
    copies = materialize(_copies(runs), f"{work}/copies")
    kinds = materialize(copies.groupBy("name").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), f"{work}/kinds")

    # Whichever copy stays, a run's later places in a document go.
    spans = _settled(runs, copies, length, keep_first).unionByName(runs.where("times > 1").select("_id", "_copy", F.inline("later")))
    # All that follows is one plan, in which the documents, by far the largest part, are shuffled once.
    crowded = kinds.where(F.col("kinds") > sorted_runs)
    if not crowded.isEmpty():
        # Cut and taken apart by one function, as a second one in line would need a second Python worker for each task.
        windows = _with_runs(docs, copies, crowded, length).mapInArrow(functools.partial(_cut_windows, length), schema)
        spans = spans.unionByName(_settled(windows, _copies(windows), length, keep_first))
    pieces = _with_runs(docs, copies, kinds.where(F.col("kinds") <= sorted_runs), length).mapInArrow(
        _cut_runs, f"name long, _id {kind}, _copy long, start int, piece binary")
    dealt = pieces.repartition("name").sortWithinPartitions("name", "_id", "_copy", "start")
    spans = spans.unionByName(dealt.mapInArrow(functools.partial(_sort_suffixes, length, keep_first),
                                               f"_id {kind}, _copy long, begin int, end int"))
    return spans.groupBy("_id", "_copy").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def join_documents(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Documents with the columns of ``other`` for the same _id (null included) and _copy."""
    o = other.select(F.col("_id").alias("_id2"), F.col("_copy").alias("_copy2"), *[c for c in other.columns if c not in ("_id", "_copy")])
    return docs.join(o, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_copy") == F.col("_copy2")), how).drop("_id2", "_copy2")


def _merged(spans: list[dict], size: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The removed ranges, each as long as possible, and the ranges that stay."""
    removed: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if removed and begin <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(end, removed[-1][1])
        else:
            removed.append((begin, end))
    edges = [0, *(x for span in removed for x in span), size]
    return removed, list(zip(edges[::2], edges[1::2], strict=True))


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        out: dict[str, list] = {name: [] for name in ("kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256")}
        for text, spans in zip(batch.column("_text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = (text or "").encode()
            removed, kept = _merged(spans or [], len(data))
            rest = b"".join(data[b:e] for b, e in kept)
            # a range may end within a character; what is left of it goes too
            out["kept_text"].append("".join(data[b:e].decode(errors="ignore") for b, e in kept) if removed else text)
            out["n_bytes"].append(len(data))
            out["n_removed"].append(len(data) - len(rest))
            out["n_spans"].append(len(removed))
            out["kept_sha256"].append(hashlib.sha256(rest).hexdigest())
        own = [name for name in batch.schema.names if name not in ("_text", "spans")]
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *(pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True))],
                                         names=[*own, *out])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   keep_first: bool = True, sorted_runs: int = SORTED_RUNS, whole_rows: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, kept_text, n_bytes, n_removed, n_spans (ranges removed) and
    kept_sha256 (of the bytes that stay).

    Removed are all bytes in a string of ``length`` bytes that also starts elsewhere, in the same
    document or another; with ``keep_first``, only those in a string that starts earlier, so one
    copy stays (in the document with the smallest id). Strings are judged on the input. Null texts
    count as empty and stay null. Rows that repeat an id and its text are copies of each other:
    all lose what they share, or, with ``keep_first``, are treated alike. With ``whole_rows``, the
    column row has the other columns of ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_copy"), F.col(text_col).alias("_text"),
                         *([F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("row")] if whole_rows else []))
    spans = repeated_spans(source, length, keep_first, sorted_runs)
    own = ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in source.columns if c not in ("_copy", "_text"))
    done = join_documents(source, spans, "left").drop("_copy").mapInArrow(
        _apply, f"{own}, kept_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return done.withColumnRenamed("_id", id_col)
