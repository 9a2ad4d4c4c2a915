"""Near-duplicate vectors: Euclidean p-stable hashing, then exact cosines.

A unit vector's projection on a random direction, cut into steps of ``STEP``, is equal for
two vectors more often the nearer they are (Datar et al. 2004). Several of them make a
bucket, and vectors that share a bucket in any of several tables are compared. Both numbers
grow with the logarithm and a small power of the vectors, so that a vector meets about as
many strangers among many as among few, and a pair at the threshold is missed with the same
chance (``MISSED``). With 100,000 vectors and a cosine of 0.93, there are 24 tables of 20
projections; a pair at 0.96 then shares a bucket with a chance of 0.997.

Comparisons are matrix products within a bucket. They leave a count and one link for each
vector, never the pairs. A crowded bucket is cut into blocks, and each pair of blocks is a
piece of work of its own.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import mix, whole_groups
from meridian.operators.graph import connected_components
from meridian.session import materialize, new_work_dir

STEP = 3.0
#: Projections of a bucket for up to ``FEW`` vectors, and the chance of missing a pair at the threshold.
PROJECTIONS, FEW, MISSED = 20, 100_000, 0.045
#: Vectors of a block.
BLOCK = 1024


def same_step(cosine: float) -> float:
    """The chance that two unit vectors with this ``cosine`` have equal steps in a projection."""
    x = STEP / max(math.sqrt(max(2 - 2 * cosine, 0)), 1e-9)
    return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))


def tables_and_projections(n_vectors: int, threshold: float) -> tuple[int, int]:
    """How many tables, of how many projections each, ``n_vectors`` need."""
    projections = PROJECTIONS + math.ceil(math.log(max(n_vectors / FEW, 1)) / -math.log(same_step(0)))
    shared = min(same_step(threshold) ** projections, 1 - 1e-9)
    return math.ceil(math.log(MISSED) / math.log1p(-shared)), projections


@functools.cache
def _directions(size: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    return rng.normal(size=(size, number)), rng.uniform(0, STEP, number)


def bucket_keys(unit: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """A row of ``tables`` bucket numbers for each row of ``unit``."""
    directions, shift = _directions(unit.shape[1], tables * projections)
    steps = np.floor((unit @ directions + shift) / STEP).astype(np.int64).view(np.uint64).reshape(len(unit), tables, projections)
    keys = np.zeros((len(unit), tables), np.uint64)
    for i in range(projections):
        keys = mix(keys + steps[:, :, i])
    return keys.view(np.int64)


def _hash(tables: int, projections: int, frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, part in frame.groupby(frame["vector"].map(len)):
            vectors = np.stack(part["vector"].to_numpy()).astype(float)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            yield part.drop(columns="vector").assign(unit=list(unit), keys=list(bucket_keys(unit, tables, projections)))


def _linked(threshold: float, table: int, group: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of one group: the other vectors linked to it that no earlier table has
    brought together with it, and the first member of its links' component."""
    unit, keys = group["unit"], group["keys"]
    near = (unit @ unit.T >= threshold) & (group["label"][:, None] == group["label"])
    np.fill_diagonal(near, False)
    if group["across"][0]:  # links within a block are another group's work
        near &= group["block"][:, None] != group["block"]
    new = near.copy()
    for earlier in range(table):
        new &= keys[:, earlier, None] != keys[:, earlier]
    root, before = np.arange(len(unit)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(near, root, len(unit)).min(axis=1))
    return new @ group["copies"], root


def _compare(threshold: float, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, "work", 1 << 22):
        n = batch.num_rows
        columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("work", "node", "label", "copies", "block", "across", "table")}
        flat = {c: (batch.column(c).flatten().to_numpy(), np.append(0, np.cumsum(batch.column(c).value_lengths().to_numpy()))) for c in ("unit", "keys")}
        edges = np.append(np.flatnonzero(np.append(True, columns["work"][1:] != columns["work"][:-1])), n)
        nodes, tos, links = [], [], []
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            rows = slice(begin, end)
            group = {c: v[rows] for c, v in columns.items()}
            group |= {c: v[at[begin]:at[end]].reshape(end - begin, -1) for c, (v, at) in flat.items()}
            count, root = _linked(threshold, int(group["table"][0]), group)
            some = (count > 0) | (root != np.arange(end - begin))
            nodes.append(group["node"][some])
            tos.append(group["node"][root[some]])
            links.append(count[some])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (nodes, tos, links)], names=["node", "to", "links"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """One row per id: id, n_links (other vectors with a cosine of at least ``threshold`` and the same
    label), component_id (the smallest id that links lead to, its own included) and kept (it is that).

    No link found is below the threshold; which are found is a matter of chance, see above. Vectors
    without label, null, zero, or with null or non-finite components link with nothing, nor do
    vectors of different size. Rows that repeat an id count once (if they differ, the smallest)."""
    work = new_work_dir(vectors.sparkSession, "near_duplicate_vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    single = rows.groupBy("id").agg(F.min(F.when(F.col("label").isNotNull() & finite, F.struct("label", "vector"))).alias("v")).select("id", "v.*")
    # Equal vectors are one node from here on, named by their smallest id.
    usable = single.where("id IS NOT NULL AND label IS NOT NULL")
    equal = usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    named = materialize(usable.join(equal, ["label", "vector"]).select("id", "node", "copies"), f"{work}/named")
    nodes = materialize(equal.withColumn("label", F.xxhash64("label")).select("node", "label", "copies", "vector").mapInPandas(
        functools.partial(_hash, *tables_and_projections(named.count(), threshold)), "node long, label long, copies long, unit array<double>, keys array<long>"), f"{work}/nodes")

    # One row for each bucket a vector shares with others, and for each block of it.
    in_table = nodes.select("node", F.posexplode("keys").alias("table", "key"), "label", F.size("unit").alias("size"))
    bucket = ["table", "key", "label", "size"]
    crowded = in_table.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    met = (in_table.join(crowded, bucket).withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("work", F.xxhash64(*bucket, F.least("block", "other"), F.greatest("block", "other"))))
    work_rows = met.select("node", "table", "block", (F.col("block") != F.col("other")).alias("across"), "work").join(nodes, "node")
    found = materialize(work_rows.repartition("work").sortWithinPartitions("work", "block").mapInArrow(
        functools.partial(_compare, threshold), "node long, to long, links long"), f"{work}/found")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("node != to"), "node", "to")
    placed = (named.join(links, "node", "left").join(components, "node", "left")
              .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    return (single.select("id").join(placed, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
