"""A Merkle manifest of a dataset: hashes that prove each row, and one root that proves all.

Every row has a hash (its leaf). The leaves of a group stand in order; each run of ``arity``
neighbours is hashed into a parent, and so on until one node is left, the group's subroot. The
subroots form a tree of their own, whose top is the root. A row is proved by the hashes of its
siblings on the way up: with them, anyone can compute the root from the row alone.

A node finds its siblings by equijoins of its level with itself, one for each shift along the run:
the sibling's index follows from the node's own (for pairs, index XOR 1). Nodes in slot zero then
emit the parents. Indices come from a range sort, so a group of any size is spread over all tasks;
above the leaves, each level has a third of the rows of the one below.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import materialize, new_work_dir

ARITY = 3


def hash_of(*parts: str | Column) -> Column:
    """Lowercase hex SHA-256 of texts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_hash(columns: Iterable[str | Column]) -> Column:
    """The hash of a row. Each value goes in as its length in bytes, a colon and its text (null: a
    dash), so no two different rows read the same."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return hash_of(*(framed(F.col(c) if isinstance(c, str) else c) for c in columns))


def in_order(rows: DataFrame, keys: list[str], path: str) -> DataFrame:
    """``rows``, written to ``path`` in order of ``keys`` over all files, with ``_place``: a number that
    rises along that order, by one within a partition (its bits above the 33rd)."""
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())  # equal rows can be dealt to several tasks
    dealt = tied.repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie").drop("_tie")
    return materialize(dealt.withColumn("_place", F.monotonically_increasing_id()), path)


def _indexed(rows: DataFrame) -> DataFrame:
    """Rows with _node, their index within _tree from 0 in order of _place, and _nodes, its size."""
    part = F.shiftright("_place", 33)
    blocks = rows.groupBy(F.col("_tree").alias("_of"), part.alias("_part")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    tree = Window.partitionBy("_of")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).withColumn("_nodes", F.sum("_size").over(tree))
    joined = rows.join(blocks, (F.col("_tree") == F.col("_of")) & (part == F.col("_part")))
    return joined.withColumn("_node", F.col("_place") - F.col("_first") + F.col("_before")).drop("_place", "_of", "_part", "_first", "_size", "_before")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the hashes that stand before (_left) and after them (_right) in their run."""
    slot = F.col("_node") % arity
    shifted = lambda shift: (slot + shift) % arity
    found = nodes
    for shift in range(1, arity):
        other = nodes.select(F.col("_tree").alias("_of"), F.col("_node").alias("_at"), F.col("_hash").alias(f"_sibling{shift}"))
        found = found.join(other, (F.col("_tree") == F.col("_of")) & (F.col("_node") - slot + shifted(shift) == F.col("_at")), "left").drop("_of", "_at")
    def in_slots(chosen) -> Column:
        return F.concat_ws("", *(F.when(chosen(place) & (shifted(shift) == place), F.col(f"_sibling{shift}"))
                                 for place in range(arity) for shift in range(1, arity)))
    return found.select(*nodes.columns, in_slots(lambda place: slot > place).alias("_left"), in_slots(lambda place: slot < place).alias("_right"))


def _climb(leaves: DataFrame, keys: list[str], arity: int, work: str) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (_tree, _hash, more) with _path, and the top (_hash) of each _tree."""
    nodes = _indexed(in_order(leaves, ["_tree", *keys], f"{work}/order"))
    levels = [materialize(_with_siblings(nodes, arity), f"{work}/0")]
    most = levels[0].agg(F.max("_nodes")).first()[0] or 1
    while most > 1:
        parents = levels[-1].where((F.col("_node") % arity == 0) & (F.col("_nodes") > 1)).select(
            "_tree", hash_of("_left", "_hash", "_right").alias("_hash"), F.ceil(F.col("_nodes") / arity).alias("_nodes"),
            F.floor(F.col("_node") / arity).alias("_node"))
        levels.append(materialize(_with_siblings(parents, arity), f"{work}/{len(levels)}"))
        most = -(-most // arity)

    tops = levels[0].where("_nodes = 1").select("_tree", "_hash")
    paths = None
    for i, level in reversed(list(enumerate(levels))):
        if i:
            tops = tops.unionByName(level.where("_nodes = 1").select("_tree", "_hash"))
        path = F.when(F.col("_nodes") > 1, F.array(F.struct(F.col("_left").alias("left"), F.col("_right").alias("right")))).otherwise(F.array())
        if paths is not None:
            above = paths.select(F.col("_tree").alias("_of"), F.col("_node").alias("_at"), F.col("_path").alias("_above"))
            level = level.join(above, (F.col("_tree") == F.col("_of")) & (F.floor(F.col("_node") / arity) == F.col("_at")), "left")
            path = F.concat(path, F.coalesce("_above", F.array()))
        paths = level.withColumn("_path", path)
    return paths.select(*leaves.columns, "_path"), tops


def dataset_manifest(rows: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id", arity: int = ARITY,
                     keep: dict[str, Column] | None = None) -> DataFrame:
    """``order``, leaf, subroot, root and path for each row, with the columns that ``keep`` names.

    The leaf covers ``columns``. Groups stand in order of their UTF-8 bytes, null first, and rows within
    a group by ``order``, null first; rows that tie there stand in order of their leaf. path lists the
    siblings at each level from the leaf up: left and right, the hashes before and after the node. A
    table without rows has an empty manifest."""
    work = new_work_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))  # never null, in the same order
    leaves = materialize(rows.select(tree.alias("_tree"), F.col(order).alias("_id"), row_hash(columns).alias("_hash"),
                                     *(c.alias(name) for name, c in (keep or {}).items())), f"{work}/leaves")
    proved, subroots = _climb(leaves, ["_id", "_hash"], arity, f"{work}/rows")
    groups, roots = _climb(subroots.select(F.lit("").alias("_tree"), F.col("_tree").alias("_group"), "_hash"), ["_group"], arity, f"{work}/groups")
    groups = groups.join(roots.select(F.col("_tree").alias("_of"), F.col("_hash").alias("root")), F.col("_tree") == F.col("_of"))
    groups = groups.select("_group", F.col("_hash").alias("subroot"), "root", F.col("_path").alias("_above"))
    return proved.join(groups, F.col("_tree") == F.col("_group")).select(
        F.col("_id").alias(order), F.col("_hash").alias("leaf"), "subroot", "root", F.concat("_path", "_above").alias("path"), *(keep or {}))


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, level: hash_of(level["left"], node, level["right"]))


def siblings_hash(path: str | Column) -> Column:
    """One hash of all siblings on a path, from the leaf up."""
    return hash_of(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))
