"""The jobs of this package over the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.dart_dedup import near_duplicates
from meridian.llm.language import identify_languages, learn_languages
from meridian.llm.licenses import scan_licenses
from meridian.llm.mixing import mix_documents
from meridian.llm.pieces import encode_texts
from meridian.llm.quality import fit_quality, learned_from, quality_score
from meridian.llm.suffix_dedup import remove_repeats
from meridian.llm.topk import nearest
from meridian.llm.url_filter import judge_urls, labelled_urls
from meridian.llm.vector_dedup import near_duplicate_vectors
from meridian.llm.word_pieces import count_tokens, word_pieces
from meridian.sources.tables import table_path

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: The least chance of a good label with which a document stays.
GOOD = 0.3


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors with the highest inner product for each vector whose id is divisible by 100."""
    return nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of each document (five-word sequences at least 0.8 alike)."""
    return near_duplicates(table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of each document, learned from the labels of four fifths of them."""
    docs = table(spark, tables, "documents")
    model = fit_quality(docs, table(spark, tables, "labels").where(learned_from("doc_id")))
    scored = docs.select("doc_id", (~learned_from("doc_id")).alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD, 1).otherwise(0))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's weight in a more even mix of sources, languages and topics, and how often it is drawn."""
    mixed = mix_documents(table(spark, tables, "documents"))
    return mixed.select("doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"),
                        F.col("_weight").alias("weight"), F.col("_chance").alias("chance"), F.col("_drawn").alias("drawn"), F.col("_copies").alias("copies"))


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links between vectors of a label with a cosine of at least 0.93, and the groups they form."""
    return near_duplicate_vectors(table(spark, tables, "embeddings"), threshold=0.93)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return scan_licenses(table(spark, tables, "documents"))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of each document without every 200-byte string that starts more than once."""
    return remove_repeats(table(spark, tables, "documents"), length=200, keep_first=False).drop("kept_text")


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they give its text back."""
    return encode_texts(table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to allow or block each page's URL."""
    return judge_urls(table(spark, tables, "pages"), URL_RULES, labelled_urls(spark))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of word pieces of each document."""
    return count_tokens(table(spark, tables, "documents"), word_pieces())


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document by its text alone, learned from three quarters of the documents."""
    docs = table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = learn_languages(docs.where(~held_out))
    return identify_languages(docs, samples, keep={"doc_id": F.col("doc_id"), "held_out": held_out})
