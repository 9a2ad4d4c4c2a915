"""The manifest against a plain recursive definition."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meridian.llm.manifest import dataset_manifest, folded, row_hash, siblings_hash

COLUMNS = ["doc_id", "source", "text"]


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def top(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for each node its siblings from below."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
    root, above = top([H(*run) for run in runs], arity)
    return root, [run[:i] + run[i + 1:] + above[k] for k, run in enumerate(runs) for i in range(len(run))]


def by_hand(rows: list[tuple], arity: int) -> list[tuple]:
    groups: dict[str | None, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: top([leaf(r) for r in groups[g]], arity) for g in names}
    root, above = top([trees[g][0] for g in names], arity)
    return sorted((str(r[0]), leaf(r), trees[g][0], root, H(*trees[g][1][i], *above[k]))
                  for k, g in enumerate(names) for i, r in enumerate(groups[g]))


def made_up_rows(n: int) -> list[tuple]:
    """Made up for the test: one source has half of all rows; nulls, odd letters, repeated rows and ids."""
    rng = random.Random(n)
    rows = [(rng.randrange(10**6), "hot" if i % 2 else rng.choice([None, "", "é", "z", "=", "a:1"]), rng.choice([None, "", "a\nb", "ü" * i])) for i in range(n)]
    return rows + [(None, "hot", "x"), (None, None, None)] + rows[:3] + [(r[0], r[1], "other") for r in rows[:3]] + [(5, "alone", "t")]


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_matches_recursive_definition(spark, arity):
    rows = made_up_rows(0 if arity == 4 else 70)
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("_hash", F.lit(1)).repartition(5)
    got = dataset_manifest(df, COLUMNS, arity=arity).withColumn("proof", siblings_hash("path"))
    assert got.where(folded("leaf", "path") != F.col("root")).count() == 0
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got.collect()) == by_hand(rows, arity)


def test_changed_rows_fail(spark):
    df = spark.createDataFrame(made_up_rows(40), "doc_id long, source string, text string")
    received = row_hash(["doc_id", "source", F.translate("text", "\n", "")])
    got = dataset_manifest(df, COLUMNS, keep={"received": received, "changed": F.coalesce(F.contains("text", F.lit("\n")), F.lit(False))})
    rows = got.select("changed", (folded("received", "path") == F.col("root")).alias("verified")).collect()
    assert {r["changed"] for r in rows} == {True, False}
    assert all(r["verified"] != r["changed"] for r in rows)


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, "a", "t")], "doc_id long, source string, text string")
    row = dataset_manifest(df, COLUMNS).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf((1, "a", "t")) and row["path"] == []
    assert dataset_manifest(df.limit(0), COLUMNS).count() == 0
