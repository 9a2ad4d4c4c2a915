"""Raking against the same steps in plain Python, and shares of drawn documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.llm import mixing
from meridian.llm.mixing import MARGINS, mix_documents, rake


@pytest.mark.parametrize("sent_cells", [mixing.SENT_CELLS, 0])
def test_rake_meets_all_targets(spark, monkeypatch, sent_cells):
    monkeypatch.setattr(mixing, "SENT_CELLS", sent_cells)  # 0: cells are shuffled, however few
    cells = [(s, g, t, 1 + (i * 37) % 50) for i, (s, g, t) in enumerate((s, g, t) for s in "abc" for g in "xy" for t in "12")]
    df = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    shares = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"x": 0.6, "y": 0.4}, "topic": {"1": 0.25, "2": 0.75}}
    targets = {m: spark.createDataFrame(list(v.items()), f"{m} string, share double") for m, v in shares.items()}
    got = rake(df, targets)
    for margin in MARGINS:
        assert {r[0]: r[1] for r in got.groupBy(margin).agg(F.sum("scaled")).collect()} == pytest.approx(shares[margin], abs=1e-5)
    by_hand = {c[:3]: float(c[3]) for c in cells}
    for _ in range(200):
        for i, margin in enumerate(MARGINS):
            sums = {v: sum(x for k, x in by_hand.items() if k[i] == v) for v in shares[margin]}
            by_hand = {k: x * shares[margin][k[i]] / sums[k[i]] for k, x in by_hand.items()}
    assert {tuple(r)[:3]: r["scaled"] for r in got.collect()} == pytest.approx(by_hand, abs=1e-5)


def test_drawn_documents_have_target_shares(spark):
    docs = (spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").otherwise("small").alias("source"),
                                       F.when(F.col("id") % 3 == 0, F.lit(None).cast("string")).otherwise("en").alias("lang"),
                                       F.when(F.col("id") % 4 == 0, "the software of a").otherwise("one two three four").alias("text"), F.lit(1).alias("tokens")))
    mixed = mix_documents(docs)
    assert mixed.columns[:5] == docs.columns
    target = {"big": 0.7**0.8 / (0.7**0.8 + 0.3**0.8)}
    weighted = mixed.groupBy("source").agg((F.sum(F.col("_weight") * F.col("_tokens")) / 160_000).alias("share"))
    assert {r["source"]: r["share"] for r in weighted.collect()}["big"] == pytest.approx(target["big"], abs=1e-4)
    drawn = mixed.where("_drawn")
    n = drawn.count()
    assert drawn.where("source = 'big'").count() / n == pytest.approx(target["big"], abs=0.02)
    assert mixed.agg(F.max("_chance")).first()[0] == pytest.approx(1)


def test_a_tiny_cell_costs_other_cells_nothing(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").otherwise("small").alias("source"),
                                      F.lit("en").alias("lang"), F.lit("one two three four").alias("text"))
    tiny = spark.createDataFrame([(-1, "rare", "xx", "one two")], docs.schema)
    before, mixed = mix_documents(docs), mix_documents(docs.unionByName(tiny))
    kept = mixed.where("_drawn AND doc_id >= 0").count()
    assert kept > 0.9 * 20_000 and kept == pytest.approx(before.where("_drawn").count(), rel=0.02)
    rare = mixed.where("doc_id = -1").first()
    assert rare["_chance"] == 1 and rare["_weight"] - 1 < rare["_copies"] < rare["_weight"] + 1
    # Copies hold as many tokens as all documents, in the target shares.
    sums = {r["source"]: (r["copies"], r["target"]) for r in mixed.groupBy("source").agg(
        F.sum(F.col("_copies") * F.col("_tokens")).alias("copies"), F.sum(F.col("_weight") * F.col("_tokens")).alias("target")).collect()}
    assert sum(copies for copies, _ in sums.values()) == pytest.approx(80_002, rel=0.01)
    assert all(copies == pytest.approx(target, rel=0.02, abs=2) for copies, target in sums.values())  # one copy of the rare text has 2
    half = mix_documents(docs, share=0.5).agg(F.sum(F.col("_copies") * F.col("_tokens"))).first()[0]
    assert half == pytest.approx(40_000, rel=0.02)


def test_targets_that_no_scaling_meets_end(spark):
    cells = spark.createDataFrame([("a", "x", "1", 5), ("b", "y", "1", 5), ("c", "y", "1", 0)], "source string, lang string, topic string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.3), ("b", 0.7)], "source string, share double"),
               "lang": spark.createDataFrame([("x", 0.6), ("y", 0.4)], "lang string, share double")}
    got = {r["source"]: r["scaled"] for r in rake(cells, targets).collect()}
    assert got == pytest.approx({"a": 0.6, "b": 0.4, "c": 0.0})  # the last margin holds


def test_own_topics(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("en").alias("lang"),
                                   F.lit("one two").alias("text"), F.when(F.col("id") % 4 > 0, "cooking").alias("subject"))
    got = {r["_topic"]: r["_weight"] for r in mix_documents(docs, topic_of=F.col("subject")).select("_topic", "_weight").distinct().collect()}
    many, few = 0.75**0.8, 0.25**0.8
    assert got == pytest.approx({"cooking": many / (many + few) / 0.75, "": few / (many + few) / 0.25}, abs=1e-3)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, None, None, None), (1, "", "a", "en"), (2, "word", None, "en"), (2, "word", None, "en"), (3, "w " * 50_000, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = mix_documents(df).collect()
    assert len(got) == 6
    assert {r["_drawn"] for r in got if r["doc_id"] == 1} <= {True, False}
    assert mix_documents(df.limit(0)).count() == 0


def test_columns_with_clashing_names(spark):
    names = ["_weight", "_source", "_Topic", "topic", "tokens", "draw", "weight", "c0", "_copies"]
    rows = [(i, "one two three", "ab"[i % 2], "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    plain = {r["doc_id"]: r for r in mix_documents(docs).collect()}
    mixed = mix_documents(docs.select("*", *[F.lit("own").alias(n) for n in names]))
    assert mixed.columns == [*docs.columns, "_source", "topic", "tokens", "draw", "weight", "c0", "_topic", "_tokens", "_weight", "_chance", "_drawn", "_copies"]
    for r in mixed.collect():
        assert {r[n] for n in names[1:2] + names[3:8]} == {"own"}
        assert all(r[n] == plain[r["doc_id"]][n] for n in ("_topic", "_tokens", "_weight", "_copies"))
