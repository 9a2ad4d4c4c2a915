"""The whole-corpus curation job: each stage is one of the corpus jobs, applied in order,
with the kept and dropped documents of every stage recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.plans import text
from meridian.session import new_work_dir
from meridian.sources.tables import read_table

STAGES = ["exact_dedup", "near_dedup", "strip_lines", "quality", "contamination", "redact"]


def curate_web_docs(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Dedupe exactly and by near-duplicate cluster, strip boilerplate lines, keep
    documents passing the quality rules, drop contaminated ones and redact the rest.

    Writes the curated corpus partitioned by lang, per-stage kept and dropped counts
    and the dropped doc ids with their stage under ``out_dir``; returns the corpus."""
    out = out_dir or new_work_dir(spark, "curate_web_docs")
    docs = read_table(spark, tables, "web_docs").select(
        "doc_id", "source", F.substring_index(F.lower(F.trim("lang")), "-", 1).alias("lang"), "body")
    cur = docs.join(text.docs_exact_dedup(spark, tables).select(F.col("keep_id").alias("doc_id")), "doc_id", "left_semi")
    steps = [("exact_dedup", docs, cur)]
    clusters = text.near_duplicate_clusters(spark, tables)
    followers = clusters.where(F.col("doc_id") != F.col("cluster_id")).select("doc_id")
    nxt = cur.join(followers, "doc_id", "left_anti")
    steps.append(("near_dedup", cur, nxt))
    cur = nxt
    cleaned = text.strip_repeated_lines(spark, tables).select("doc_id", "body_clean")
    nxt = cur.join(cleaned, "doc_id").select("doc_id", "source", "lang", F.col("body_clean").alias("body"))
    steps.append(("strip_lines", cur, nxt))
    cur = nxt
    nxt = text.quality_signals(cur).where("passes").select("doc_id", "source", "lang", "body")
    steps.append(("quality", cur, nxt))
    cur = nxt.checkpoint()
    steps[-1] = ("quality", steps[-1][1], cur)
    contaminated = text.eval_contamination(spark, tables).select("doc_id").distinct()
    nxt = cur.join(contaminated, "doc_id", "left_anti")
    steps.append(("contamination", cur, nxt))
    cur = nxt
    body, *_ = text.redact("body")
    nxt = cur.select("doc_id", "source", "lang", body.alias("body"))
    steps.append(("redact", cur, nxt))
    final = nxt
    final.write.mode("overwrite").partitionBy("lang").parquet(f"{out}/corpus")
    dropped = None
    for stage, before, after in steps:
        d = before.select("doc_id").join(after.select("doc_id"), "doc_id", "left_anti").withColumn("stage", F.lit(stage))
        dropped = d if dropped is None else dropped.unionByName(d)
    dropped.write.mode("overwrite").parquet(f"{out}/dropped")
    dr = spark.read.parquet(f"{out}/dropped")
    n_in = docs.count()
    per_stage = {r[0]: r[1] for r in dr.groupBy("stage").count().collect()}
    rows, kept = [], n_in
    for stage in STAGES:
        d = per_stage.get(stage, 0)
        kept -= d
        rows.append((stage, kept, d))
    spark.createDataFrame(rows, "stage STRING, kept BIGINT, dropped BIGINT").write.mode("overwrite").json(f"{out}/stage_counts")
    return spark.read.schema("doc_id BIGINT, source STRING, body STRING, lang STRING").parquet(f"{out}/corpus").select(
        "doc_id", "source", "lang", "body")
