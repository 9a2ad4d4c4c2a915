"""Full-text search: a stored word index of the documents, and BM25 ranking that reads little of it.

The index has a row for each word of each document, and for each word the most that it can add to
any document's score. A search first scores the documents with a passage's rarest words. Its tenth
best score so far is a bar: words that together can't reach it are left out when candidates are
gathered (Turtle and Flood 1995), so the long lists of common words are only read for documents
that rarer words have brought up. The result is that of scoring every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.text import WORD_PATTERN, words
from meridian.operators.ordered import top_k
from meridian.session import materialize, new_work_dir
from meridian.sources.tables import read_table, spread

K1, B = 1.2, 0.75
#: Scores are compared after rounding to this many decimals.
DECIMALS = 6
#: Words found in documents that a task adds up.
TASK_ROWS = 2_000_000


def _gain(tf: Column, length: Column, mean_length: Column, idf: Column) -> Column:
    return idf * tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * length / mean_length))


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "body") -> None:
    """Index the words of ``docs`` in the new folder ``path``: postings (word, doc_id, gain: what the word adds
    to the document's score) and words (word, n_docs, most: its highest gain). Postings are sorted by word,
    so a search skips most row groups."""
    spark = docs.sparkSession
    tokens = spread(docs).select(F.col(id_col).alias("doc_id"), words(text_col).alias("tokens")).where(F.size("tokens") > 0)
    counted = tokens.select("doc_id", F.size("tokens").alias("length"), F.explode("tokens").alias("word"))
    counted = materialize(counted.groupBy("doc_id", "length", "word").agg(F.count(F.lit(1)).alias("tf")), f"{path}/counts")
    # Each document's words add up to its length.
    size = counted.agg(F.sum("tf").alias("total"), F.count_distinct("doc_id").alias("n")).select("n", (F.col("total") / F.col("n")).alias("mean_length"))
    frequency = counted.groupBy(F.col("word").alias("term")).agg(F.count(F.lit(1)).alias("n_docs"))
    idf = F.log(F.lit(1.0) + (F.col("n") - F.col("n_docs") + F.lit(0.5)) / (F.col("n_docs") + F.lit(0.5)))
    scored = counted.join(frequency, F.col("word") == F.col("term")).join(F.broadcast(size), F.lit(True))
    postings = scored.select("word", "doc_id", "n_docs", _gain(F.col("tf"), F.col("length"), F.col("mean_length"), idf).alias("gain"))
    postings.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id").write.parquet(f"{path}/postings")
    stored = spark.read.schema(postings.schema).parquet(f"{path}/postings")
    stored.groupBy("word").agg(F.first("n_docs").alias("n_docs"), F.max("gain").alias("most")).write.parquet(f"{path}/words")


def search(queries: DataFrame, index: str, k: int = 10, id_col: str = "item_id", text_col: str = "body") -> DataFrame:
    """id, rank, doc_id and score of the ``k`` best documents for each query text, by the index at ``index``.

    Ties go to the smaller doc_id. A query has fewer rows if fewer documents share a word with it, and none
    if it is null or blank."""
    spark = queries.sparkSession
    work = new_work_dir(spark, "search")
    postings = spark.read.schema("word STRING, doc_id BIGINT, n_docs BIGINT, gain DOUBLE").parquet(f"{index}/postings").drop("n_docs")
    known = spark.read.schema("word STRING, n_docs BIGINT, most DOUBLE").parquet(f"{index}/words")
    asked = queries.select(F.col(id_col).alias("_id"), F.explode(F.array_distinct(words(text_col))).alias("word")).distinct()
    terms = materialize(asked.join(known, "word"), f"{work}/terms")
    # As many tasks as keep each one's share of the words found small.
    tasks = max(spark.sparkContext.defaultParallelism, (terms.agg(F.sum("n_docs")).first()[0] or 0) // TASK_ROWS)

    def scored(some: DataFrame, name: str) -> DataFrame:
        """The full score of each document that has one of a query's words in ``some``. The lists of other words are only
        kept for these documents. They are brought together by document, so that a pair of query and document
        takes shape where it is scored, and only the best ones travel."""
        chosen = terms.join(some.select("_id", "word", F.lit(True).alias("chosen")), ["_id", "word"], "left").select("_id", "word", "chosen")
        chosen = materialize(chosen, f"{work}/{name}")  # of known size, as it is what should be sent to the lists
        found = postings.join(chosen.where("chosen").select("word").distinct(), "word", "left_semi").select("doc_id").distinct()
        lists = postings.join(terms.select("word").distinct(), "word", "left_semi").join(found, "doc_id", "left_semi").repartition(tasks, "doc_id")
        # In a fixed order, so that equal documents have equal sums.
        total = F.aggregate(F.array_sort(F.collect_list("gain")), F.lit(0.0), lambda a, b: a + b)
        pairs = lists.join(chosen, "word").groupBy("_id", "doc_id").agg(F.round(total, DECIMALS).alias("score"), F.bool_or("chosen").alias("chosen"))
        return pairs.where("chosen").drop("chosen")

    # The rarest words that together have k documents, or all words.
    rare = Window.partitionBy("_id").orderBy("n_docs", "word")
    before = F.coalesce(F.sum("n_docs").over(rare.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = terms.withColumn("before", before).where(F.col("before") < 2 * k)
    seen = top_k(scored(first, "first"), ["_id"], [F.col("score").desc(), F.col("doc_id")], k)
    bar = materialize(seen.where(F.col("rank") == k).select(F.col("_id").alias("_of"), F.col("score").alias("bar")), f"{work}/bars")

    # From the word that can add least: as long as these can't reach the bar together, none of them is needed.
    least = Window.partitionBy("_id").orderBy("most", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = terms.withColumn("together", F.sum("most").over(least)).join(bar, F.col("_id") == F.col("_of"), "left")
    needed = summed.where(F.col("bar").isNull() | (F.col("together") >= F.col("bar") - F.lit(2 * 10.0**-DECIMALS)))
    best = top_k(scored(needed, "needed"), ["_id"], [F.col("score").desc(), F.col("doc_id")], k)
    return best.select(F.col("_id").alias(id_col), "rank", "doc_id", "score")


def search_docs(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that best match each evaluation passage, from a new index of all documents."""
    index = new_work_dir(spark, "word_index")
    write_index(read_table(spark, tables, "web_docs"), index)
    return search(read_table(spark, tables, "eval_passages"), index)


SEARCH_DOCS_SQL = f"""
WITH t AS (SELECT doc_id, lower(unnest(regexp_extract_all(body, '{WORD_PATTERN}'))) AS word FROM web_docs),
     c AS (SELECT doc_id, word, count(*) AS tf FROM t GROUP BY 1, 2), l AS (SELECT doc_id, count(*) AS length FROM t GROUP BY 1),
     s AS (SELECT count(*) AS n, avg(length) AS mean FROM l), d AS (SELECT word, count(*) AS df FROM c GROUP BY 1),
     q AS (SELECT DISTINCT item_id, lower(unnest(regexp_extract_all(body, '{WORD_PATTERN}'))) AS word FROM eval_passages),
     r AS (SELECT item_id, doc_id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
           FROM q JOIN c USING (word) JOIN l USING (doc_id) JOIN d USING (word), s GROUP BY 1, 2),
     k AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM r)
SELECT item_id, rank::INT AS rank, doc_id, score FROM k WHERE rank <= 10
"""
