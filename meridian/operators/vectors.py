"""Exact cosine search between two sets of vectors, block by block.

Both sides are dealt into blocks of about ``chunk`` vectors, and each pair of blocks meets in
a task of its own. There one matrix product scores them, and only what survives leaves: the
best ``k`` of each query in that block, or the pairs above a threshold. Nothing passes through
Spark's driver, and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.ordered import top_k
from meridian.session import materialize, new_work_dir

RESULT_SCHEMA = "query_id BIGINT, doc_id BIGINT, cosine DOUBLE"
#: Queries scored at once within a task.
SLICE = 256


def unit_double(col: str | Column) -> Column:
    """Vector scaled to unit length, as ARRAY<DOUBLE> (null for a zero or null vector)."""
    c = F.col(col) if isinstance(col, str) else col
    norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    return F.when(norm > 0, F.transform(c, lambda x: x.cast("double") / norm))


def _scorer(k: int | None, min_cos: float | None, skip_self: bool):
    def score(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, "int64"), "doc_id": np.zeros(0, "int64"), "cosine": np.zeros(0)})]
        if len(queries) and len(candidates):
            q, d = np.stack(queries["qu"]), np.stack(candidates["du"]).T
            ids_q, ids_d = queries["query_id"].to_numpy(), candidates["doc_id"].to_numpy()
            for at in range(0, len(q), SLICE):
                # Rounded, so that equal vectors tie wherever they stand in a block.
                s = np.round(q[at:at + SLICE] @ d, 12)
                if skip_self:
                    s[ids_q[at:at + SLICE, None] == ids_d] = -np.inf
                if min_cos is not None:
                    keep = s >= min_cos
                else:  # scores at or above each query's k-th best in this block
                    n = min(k, len(ids_d))
                    keep = (s >= -np.partition(-s, n - 1, axis=1)[:, n - 1:n]) & (s > -np.inf)
                r, c = np.nonzero(keep)
                part = pd.DataFrame({"query_id": ids_q[at + r], "doc_id": ids_d[c], "cosine": s[r, c]})
                found.append(part if k is None else _best(part, k))
        return pd.concat(found)
    return score


def _best(df: pd.DataFrame, k: int) -> pd.DataFrame:
    df = df.sort_values(["query_id", "cosine", "doc_id"], ascending=[True, False, True])
    return df.groupby("query_id", sort=False).head(k)


def cosine_search(queries: DataFrame, candidates: DataFrame, *, k: int | None = None, min_cos: float | None = None,
                  skip_self: bool = False, chunk: int = 8192, cell: str | None = None) -> DataFrame:
    """query_id, doc_id, cosine for the top ``k`` candidates per query (ties by smaller
    doc_id), or for every pair with cosine ≥ ``min_cos``.

    Both inputs have columns ``id`` and ``u`` (unit ARRAY<DOUBLE>). The result is exact. With
    ``cell``, an integer column of both, only rows of the same cell are compared.
    """
    own = F.col(cell) if cell else F.lit(0)
    q = queries.select(F.col("id").alias("query_id"), F.col("u").alias("qu"), own.alias("cell"))
    d = candidates.select(F.col("id").alias("doc_id"), F.col("u").alias("du"), own.alias("cell"))

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / chunk).alias(name))

    # One row for each cell, so always small enough to broadcast.
    sizes = F.broadcast(blocks(q, "nq").join(blocks(d, "nd"), "cell"))

    def dealt(df: DataFrame, key: str, n_own: str, own_block: str, n_other: str, other_block: str) -> DataFrame:
        return df.join(sizes, "cell").select(
            *df.columns, F.pmod(F.xxhash64(key), n_own).alias(own_block),
            F.explode(F.sequence(F.lit(1).cast("long"), n_other)).alias(other_block)).withColumn(other_block, F.col(other_block) - 1)

    left = dealt(q, "query_id", "nq", "i", "nd", "j").groupBy("cell", "i", "j")
    right = dealt(d, "doc_id", "nd", "j", "nq", "i").groupBy("cell", "i", "j")
    found = left.cogroup(right).applyInPandas(_scorer(k, min_cos, skip_self), RESULT_SCHEMA)
    return found if k is None else top_k(found, ["query_id"], [F.col("cosine").desc(), F.col("doc_id")], k)


def similar_pairs(vectors: DataFrame, min_cos: float, *, pivots: int = 64, chunk: int = 8192) -> DataFrame:
    """query_id < doc_id and cosine of all pairs of ``vectors`` (id, u) with cosine ≥ ``min_cos``.

    Each vector lives with the nearest of a few ``pivots`` (a sample) and visits every pivot that is
    farther by at most twice the angle of ``min_cos``. By the triangle inequality, it then meets
    every vector within that angle at that one's home, and most other pairs never meet."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).select("u").collect()
    centers = np.array([r["u"] for r in sample])
    reach = 2 * np.arccos(min_cos) + 1e-6

    def visits(batches):
        for b in batches:
            if len(b):
                angle = np.arccos(np.clip(np.stack(b["u"]) @ centers.T, -1, 1))
                near = angle <= angle.min(axis=1, keepdims=True) + reach
                yield b.assign(nearest=angle.argmin(axis=1), cells=[np.flatnonzero(x) for x in near])

    # Only Spark copies a vector for each visit, row by row; Python holds each once.
    seen = vectors.select("id", "u").mapInPandas(visits, "id BIGINT, u ARRAY<DOUBLE>, nearest INT, cells ARRAY<INT>")
    met = materialize(seen.select("id", "u", F.explode("cells").alias("cell"), "nearest").select("id", "u", "cell", (F.col("cell") == F.col("nearest")).alias("home")),
                      new_work_dir(vectors.sparkSession, "similar_pairs"))
    return cosine_search(met.where("home"), met, min_cos=min_cos, chunk=chunk, cell="cell").where("query_id < doc_id")
