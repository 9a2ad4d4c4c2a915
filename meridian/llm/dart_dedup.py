"""Near-duplicate documents by DartMinHash signatures and a banded join.

A signature stands for a set of word sequences with weights. Darts fall on each element at
random times, at a rate equal to its weight; where and when is fixed by the element's hash,
so sets that share an element share its darts. Each dart names one of ``COORDINATES``
coordinates, which keeps its earliest dart. Two sets agree in a coordinate with a chance
equal to their weighted Jaccard similarity, and a set costs about as many darts as there
are coordinates (times a logarithm), however large it is. (Christiani 2020.)

Documents whose signatures agree in a whole band are candidates. They aren't paired with each
other: each is compared with the band's leader, the one that shares most bands with others,
so a group of thousands of copies costs thousands of comparisons. Only where documents
of a band are still apart afterwards are they compared across the parts, within a task that
leaves the links and no other pair.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import mix, shingles, slices, whole_groups
from meridian.operators.graph import connected_components
from meridian.session import materialize, new_work_dir

BANDS, ROWS = 24, 5
COORDINATES = BANDS * ROWS
#: Members of a crowded band that are compared in one task with each other, or with as many others.
BLOCK = 512


def _darts(elements: np.ndarray, weights: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """element number, time and hash of every dart that falls on an element before its ``until``.

    The weight axis is cut into cells of 1, on each of which darts fall at rate 1; those beyond an
    element's weight in its last cell miss it."""
    cells = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), cells)
    cell = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed, room = mix(elements[owner] + cell.astype(np.uint64)), weights[owner] - cell
    clock, thrown, found = np.zeros(len(owner)), 0, []
    while len(owner):
        many = min(max(1, thrown), 64)  # few darts fall on an element of a long text, many on one of a short text
        hashes = mix(seed[:, None] + mix(np.arange(thrown + 1, thrown + many + 1, dtype=np.uint64)))
        times = clock[:, None] + np.cumsum(-np.log((hashes >> np.uint64(11)).astype(float) / 2**53 + 2**-54), axis=1)
        hits = times <= until[owner][:, None]
        again = mix(hashes[hits])
        row = np.nonzero(hits)[0]
        on = (again >> np.uint64(32)).astype(float) / 2**32 < room[row]
        found.append((owner[row][on], times[hits][on], again[on]))
        more = hits[:, -1]
        owner, seed, room, clock, thrown = owner[more], seed[more], room[more], times[more, -1], thrown + many
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.uint64))


def signatures(sets: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, coordinates: int = COORDINATES) -> np.ndarray:
    """A row of ``coordinates`` hashes for each of ``n`` sets, given as (set number, element hash,
    weight) in order of set. Sets without weight get zeros."""
    total = np.bincount(sets, weights, minlength=n)
    out = np.zeros((n, coordinates), np.uint64)
    open_sets = total > 0
    until = np.divide(coordinates * (np.log(coordinates) + 2), total, out=np.zeros(n), where=open_sets)
    while open_sets.any():
        own = open_sets[sets]
        element, time, dart = _darts(elements[own], weights[own], until[sets[own]])
        order = np.argsort(-time, kind="stable")  # the earliest is written last
        element, dart = element[order], dart[order]
        row = sets[own][element]
        earliest = np.zeros((n, coordinates), np.uint64)
        earliest[row, (dart % np.uint64(coordinates)).astype(np.int64)] = dart
        full = open_sets & earliest.all(axis=1)
        out[full] = earliest[full]
        open_sets &= ~full
        until *= 2  # a coordinate without a dart waits for later ones
    return out


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        text, found = shingles(batch.column("_text"))
        n = batch.num_rows
        signed = signatures(text, found, np.ones(len(text)), n)
        bands = np.zeros((n, BANDS), np.uint64)
        for i in range(ROWS):
            bands = mix(bands + signed[:, i::ROWS])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        size = np.bincount(text, minlength=n)
        first = np.append(np.cumsum(size) - size, len(found))
        same = [np.add.reduceat(np.append(mix(found + np.uint64(k)), np.uint64(0)), first[:-1]) for k in (1, 2)]
        keys = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("_id"), *(pa.array(x.view(np.int64)) for x in same), pa.array(size), keys],
                                         names=["_id", "same1", "same2", "size", "bands"])


def _links_across(threshold: float, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of one band but different components that are at least ``threshold`` alike."""
    for batch in whole_groups(batches, "work", 1 << 22):
        work, across = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("work", "across"))
        block, part = (batch.column(c).to_numpy() for c in ("block", "part"))
        of, found = shingles(batch.column("_text"))
        found = np.unique(found, return_inverse=True)[1]
        size = np.bincount(of, minlength=batch.num_rows)
        first = np.append(0, np.cumsum(size))
        held = np.zeros(len(found) + 1, bool)
        edges = np.append(np.flatnonzero(np.append(True, work[1:] != work[:-1])), len(work))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            parts, counts = np.unique(part[begin:end], return_counts=True)
            mine, at = found[first[begin]:first[end]], first[begin:end + 1] - first[begin]
            for row in begin + np.flatnonzero(part[begin:end] != parts[counts.argmax()]):  # the largest part is linked already
                own = found[first[row]:first[row + 1]]
                held[own] = True
                shared = np.diff(np.append(0, np.cumsum(held[mine]))[at])
                held[own] = False
                near = (shared >= threshold * (size[row] + size[begin:end] - shared)) & (part[begin:end] != part[row])
                if across[row]:
                    near &= block[begin:end] != block[row]
                b.append(begin + np.flatnonzero(near))
                a.append(np.full(len(b[-1]), row))
        yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(np.concatenate(x))) for x in (a, b)], names=["a", "b"])


def _similarity(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices([batch], "text_a"):
            (of_a, a), (of_b, b) = shingles(part.column("text_a")), shingles(part.column("text_b"))
            both = np.rec.fromarrays([np.append(of_a, of_b), np.append(a, b)])
            order = np.lexsort((both.f1, both.f0))
            row, found = both.f0[order], both.f1[order]
            shared = np.bincount(row[1:][(row[1:] == row[:-1]) & (found[1:] == found[:-1])], minlength=part.num_rows)
            union = np.bincount(row, minlength=part.num_rows) - shared
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(shared / np.maximum(union, 1))],
                                             names=["a", "b", "similarity"])


def _links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``threshold`` alike."""
    kind = pairs.schema["a"].dataType.simpleString()
    side = lambda x: texts.select(F.col("node").alias(x), F.col("_text").alias(f"text_{x}"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .mapInArrow(_similarity, f"a {kind}, b {kind}, similarity double").where(F.col("similarity") >= threshold).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: id, component_id (the smallest id of its near-duplicate group,
    its own if it has none like it) and kept (it is that smallest).

    Documents are linked when the sets of their five-word sequences have a Jaccard similarity of at
    least ``threshold``, computed exactly; groups are the connected components. Rows that
    repeat an id count as one document. Documents without words and rows without id stand alone."""
    work = new_work_dir(docs.sparkSession, "near_duplicates")
    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    sketch = materialize(source.mapInArrow(_sketch, f"_id {kind}, same1 long, same2 long, size long, bands array<long>"), f"{work}/sketch")
    able = sketch.where("size > 0 AND _id IS NOT NULL")

    # Equal sets are one node from here on, named by their smallest id.
    nodes = able.groupBy("same1", "same2").agg(F.min("_id").alias("node"))
    named = able.select("_id", "same1", "same2").join(nodes, ["same1", "same2"]).select("_id", "node")
    own = able.join(nodes.select("node").distinct(), F.col("_id") == F.col("node"), "left_semi")
    keys = own.select(F.col("_id").alias("node"), F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keys = materialize(keys.join(shared, "band"), f"{work}/keys")
    met = keys.groupBy("node").agg(F.sum("members").alias("met"))
    texts = materialize(source.join(met.select(F.col("node").alias("_id")), "_id", "left_semi")
                        .select(F.col("_id").alias("node"), "_text").dropDuplicates(["node"]), f"{work}/texts")

    leaders = keys.join(met, "node").groupBy("band").agg(F.max_by("node", F.struct("met", "node")).alias("a"))
    pairs = materialize(keys.join(leaders, "band").select("a", F.col("node").alias("b")).where("a != b").distinct(), f"{work}/pairs")
    links = materialize(_links(pairs, texts, threshold), f"{work}/links")

    # Members of a band that are still in different groups.
    groups = materialize(connected_components(links, "a", "b"), f"{work}/groups")
    placed = keys.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("band").agg((F.min("component") != F.max("component")).alias("apart")).where("apart").select("band")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = (placed.join(apart, "band").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("node", "block", F.xxhash64("component").alias("part"), (F.col("block") != F.col("other")).alias("across"),
                      F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("work")))
    more = materialize(placed.join(texts, "node").repartition("work").sortWithinPartitions("work").mapInArrow(
        functools.partial(_links_across, threshold), f"a {kind}, b {kind}"), f"{work}/more")

    components = connected_components(links.unionByName(more), "a", "b").withColumnRenamed("component", "component_id")
    placed = named.distinct().join(components, "node", "left").select("_id", F.coalesce("component_id", "node").alias("component_id"))
    return (sketch.select("_id").join(placed, "_id", "left")
            .select(F.col("_id").alias(id_col), F.coalesce("component_id", "_id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without all but one document of each near-duplicate group, and without
    all but one row of each id. Rows without id stay."""
    found = near_duplicates(docs, id_col, text_col, threshold)
    dropped = found.where("NOT kept").select(id_col).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(dropped, id_col, "left_anti").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns)
