"""Exact nearest vectors by inner product: branch and bound over columns.

Both sides are dealt into blocks, and each pair of blocks is searched in a task of its own,
so neither side has to fit anywhere as a whole. Within a task the candidates lie dimension
by dimension. Scores grow block of dimensions by block; what the dimensions still to come can
add is at most the product of both vectors' remaining lengths (Cauchy-Schwarz). Candidates
whose bound falls below the k-th best score known so far leave, and the rest move together.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of candidates and of queries; dimensions that are added at a time.
CANDIDATES, QUERIES, DIMENSIONS = 16_384, 1_024, 16


def _rest(vectors: np.ndarray) -> np.ndarray:
    """The length of each vector (column) from each block of dimensions on."""
    squares = np.add.reduceat(vectors * vectors, np.arange(0, len(vectors), DIMENSIONS), axis=0)
    return np.sqrt(np.append(squares[::-1].cumsum(axis=0)[::-1], np.zeros((1, vectors.shape[1])), axis=0))


def best(query: np.ndarray, own: int, columns: np.ndarray, ids: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """ids and scores of the ``k`` vectors (``columns``, a row per dimension) with the highest inner
    product with ``query``, ties to the smaller id; never of the id ``own``. Whole numbers below
    2^53 keep every sum exact."""
    left, ahead = np.flatnonzero(ids != own), _rest(query[:, None])[:, 0]
    scores = np.zeros(len(left))
    for block, begin in enumerate(range(0, len(query), DIMENSIONS)):
        part = slice(begin, begin + DIMENSIONS)
        scores += query[part] @ (columns[part] if len(left) == columns.shape[1] else columns[part][:, left])
        if len(left) > 4 * k and begin + DIMENSIONS < len(query):
            slack = ahead[block + 1] * rest[block + 1, left] * (1 + 1e-9) + 1e-6
            floor = np.partition(scores - slack, -k)[-k]  # at least k candidates end no lower
            stay = scores + slack >= floor
            left, scores = left[stay], scores[stay]
    order = np.lexsort((ids[left], -scores))[:k]
    return ids[left][order], scores[order]


def _search(k: int, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    found = []
    if len(queries) and len(candidates):
        candidates = candidates.assign(key=candidates["vector"].map(lambda v: v.tobytes())).drop_duplicates(["id", "key"])
        columns, ids = np.stack(candidates["vector"].to_numpy()).T.astype(float, order="C"), candidates["id"].to_numpy()
        rest = _rest(columns)
        for own, vector in zip(queries["id"], queries["vector"], strict=True):
            near, scores = best(np.asarray(vector, float), own, columns, ids, rest, k)
            found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": scores.astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def whole_vector(vector: str, scale: int = 1024) -> Column:
    """Each component x as floor(scale * x); null for a vector that is null or holds a component that
    is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` vectors with the highest inner product for
    each row that ``is_query`` selects, among all rows with another id; ties go to the smaller id.

    Components count as floor(1024 * x), so scores are whole and exact. Vectors that are null or
    hold null or non-finite components take no part, nor do rows without id; only vectors of equal
    size are compared. A repeated row counts once."""
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), whole_vector(vector_col).alias("vector"), is_query.alias("query"))
              .where("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0").withColumn("size", F.size("vector")))
    n_candidates, n_queries = usable.agg(F.count(F.lit(1)), F.count(F.when(F.col("query"), 1))).first()
    blocks, query_blocks = max(1, math.ceil(n_candidates / CANDIDATES)), max(1, math.ceil(n_queries / QUERIES))
    spots = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spot = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = usable.select("size", spot(blocks).alias("block"), spots(query_blocks).alias("query_block"), "id", "vector")
    queries = (usable.where("query").select("id", "vector", "size").distinct()
               .select("size", spots(blocks).alias("block"), spot(query_blocks).alias("query_block"), "id", "vector"))
    by = ["size", "block", "query_block"]
    found = (queries.groupBy(*by).cogroup(candidates.groupBy(*by))
             .applyInPandas(functools.partial(_search, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
