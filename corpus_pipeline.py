"""From raw documents to token ids, in stages that each write a table and read it back.

Junk goes first, as it is cheap to tell and would cost the later stages most. Then near copies
go, then passages that later documents repeat. What is left is drawn towards an even mix of
sources, languages and topics, and encoded. A document that the mix holds more than once is
encoded once, with the number of its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.dart_dedup import drop_near_duplicates
from meridian.llm.mixing import mix_documents
from meridian.llm.pieces import encode_texts
from meridian.llm.quality import fit_quality, learned_from, quality_score
from meridian.llm.queries import GOOD, table
from meridian.llm.suffix_dedup import remove_repeats
from meridian.session import materialize, new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likely good, as ``labels`` marks it."""
    model = fit_quality(docs, table(spark, sf_dir, "labels").where(learned_from("doc_id")))
    return docs.where(quality_score(model, "text") >= GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that an earlier document (or place) has. Those of
    which nothing but blanks is left go."""
    cut = remove_repeats(docs, length=200, keep_first=True, whole_rows=True).where("n_removed = 0 OR kept_text RLIKE r'\\S'")
    rows = cut.select("row.*", F.col("kept_text").alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with as many tokens and more even shares of sources, languages and topics, where each
    document counts ``copies`` times."""
    return mix_documents(docs).where("_drawn").select(*docs.columns, F.col("_copies").alias("copies"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and how often it counts."""
    return encode_texts(docs, keep=("copies",))


STAGES = [("quality", keep_good), ("near copies", drop_near_copies), ("repeated strings", cut_repeats), ("mix", draw_mix), ("token ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's table, from all documents in ``sf_dir``."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{i}")
    return docs
