"""Connected components of an edge list by contraction.

Each round every node points to its smallest neighbour (or to itself, if that is smaller),
pointers jump one step further, and the edges are rewritten between the nodes pointed
to. Edges within one node go, so the list shrinks quickly, and the work ends when none is
left, however long the chains are. Each round's tables are written to the session's
shared folder, so a lost executor never repeats earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import materialize, new_work_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """node, component (smallest node id in its component) for every node on an edge."""
    work = new_work_dir(edges.sparkSession, "components")
    ordered = lambda df, a, b: df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    loops = edges.where(F.col(src) == F.col(dst)).select(F.col(src).alias("node")).distinct()
    pairs = materialize(ordered(edges, src, dst).where("a < b").distinct(), f"{work}/edges0")
    labels, turn = None, 0
    while not pairs.isEmpty():
        turn += 1
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
        further = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
        points = materialize(near.join(further, "to").select("node", F.col("next").alias("to")), f"{work}/points{turn}")
        if labels is None:
            labels = points
        else:
            moved = labels.join(points.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left")
            labels = materialize(moved.select("node", F.coalesce("next", "to").alias("to")), f"{work}/labels{turn}")
        ends = (pairs.join(points.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                .join(points.select(F.col("node").alias("b"), F.col("to").alias("y")), "b"))
        pairs = materialize(ordered(ends, "x", "y").where("a < b").distinct(), f"{work}/edges{turn}")
    if labels is None:
        return loops.select("node", F.col("node").alias("component"))
    alone = loops.join(labels, "node", "left_anti").select("node", F.col("node").alias("to"))
    return labels.unionByName(alone).select("node", F.col("to").alias("component"))
