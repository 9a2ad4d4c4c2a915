"""Corpus jobs over ``web_docs``: de-duplication, boilerplate removal, quality signals,
redaction, contamination checks and term statistics.

Bodies are processed whole. Work per document stays in Spark's higher-order array
functions; work across documents (shared lines, shingles, n-grams, words) is an
explode followed by an aggregation or join on the exploded key, where partial
aggregation absorbs very common keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.common import lang_code
from meridian.functions.text import WORD_PATTERN, lines, ngrams, strip_ws, words
from meridian.operators.graph import connected_components
from meridian.operators.ordered import top_k
from meridian.operators.similarity import exact_jaccard, lsh_candidates
from meridian.session import materialize, new_work_dir
from meridian.sources.tables import read_table, spread

_W = WORD_PATTERN
# DuckDB: lower-cased words of body b.
_WORDS = f"list_transform(regexp_extract_all(coalesce(b, ''), '{_W}'), lambda x: lower(x))"


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "web_docs"))


# ---------------------------------------------------------------- docs_exact_dedup


def docs_exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of byte-identical non-blank bodies: kept (smallest) id, size, other ids.

    Bodies are grouped by a SHA-256 digest plus their length, so the shuffle carries
    digests instead of whole texts."""
    d = _docs(spark, tables).where(F.col("body").isNotNull() & (strip_ws("body") != ""))
    keyed = d.select("doc_id", F.sha2("body", 256).alias("h"), F.octet_length("body").alias("len"))
    g = keyed.groupBy("h", "len").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n_docs"),
                                      F.collect_list("doc_id").alias("ids"))
    return g.select("keep_id", "n_docs",
                    F.array_sort(F.array_remove("ids", F.col("keep_id"))).alias("dup_ids"))


DOCS_EXACT_DEDUP_SQL = """
WITH d AS (SELECT doc_id, body FROM web_docs WHERE body IS NOT NULL AND regexp_replace(body, '^\\s+|\\s+$', '', 'g') <> '')
SELECT min(doc_id) AS keep_id, count(*)::BIGINT AS n_docs,
       list_sort(list_filter(list(doc_id), lambda x: x <> min(doc_id))) AS dup_ids
FROM d GROUP BY body
"""

# ---------------------------------------------------------------- near duplicates


def _shingle_groups(docs: DataFrame, n: int = 5) -> DataFrame:
    """doc_id, shingles (sorted distinct word n-grams), set_key for documents with ≥ n words."""
    d = docs.select("doc_id", words("body").alias("w")).where(F.size("w") >= n)
    d = d.select("doc_id", F.array_sort(ngrams(F.col("w"), n)).alias("shingles"))
    return d.withColumn("set_key", F.sha2(F.array_join("shingles", "\u0001"), 256))


def _near_duplicate_edges(spark: SparkSession, tables: str, threshold: float, bands: int, rows: int):
    """(members, rep_pairs): members maps doc_id → rep_id of its identical shingle set;
    rep_pairs are representative pairs with Jaccard ≥ threshold.

    Documents with identical shingle sets collapse to one representative before LSH,
    so a large group of copies is hashed and compared once."""
    # Of all documents only two short columns are shuffled, so a third of them may be copies of one
    # text. Shingles are built again for the representatives alone.
    docs = _docs(spark, tables)
    work = new_work_dir(spark, "near_duplicates")
    keys = materialize(_shingle_groups(docs).select("doc_id", "set_key"), f"{work}/keys")
    first = keys.groupBy("set_key").agg(F.min("doc_id").alias("rep_id"))
    members = keys.join(first, "set_key").select("doc_id", "rep_id")
    chosen = docs.join(first.select(F.col("rep_id").alias("doc_id")), "doc_id", "left_semi")
    # Tokenizing takes far longer than reading, so these few bytes are not for one task.
    chosen = chosen.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    reps = materialize(_shingle_groups(chosen), f"{work}/reps").select(F.col("doc_id").alias("rep_id"), "shingles")
    cand = lsh_candidates(reps, "rep_id", "shingles", bands=bands, rows=rows)
    pairs = exact_jaccard(cand, reps, "rep_id", "shingles").where(F.col("jaccard") >= threshold)
    return members, pairs


def near_duplicate_pairs(spark: SparkSession, tables: str, threshold: float = 0.8,
                         bands: int = 20, rows: int = 5) -> DataFrame:
    """Document pairs whose word 5-gram sets have Jaccard similarity ≥ ``threshold``.

    Candidates come from MinHash LSH (100 hashes in 20 bands of 5: a pair at 0.8 is
    missed with probability below 0.001); every reported Jaccard is exact."""
    members, rep_pairs = _near_duplicate_edges(spark, tables, threshold, bands, rows)
    ma = members.select(F.col("rep_id").alias("id_a"), F.col("doc_id").alias("x"))
    mb = members.select(F.col("rep_id").alias("id_b"), F.col("doc_id").alias("y"))
    across = rep_pairs.join(ma, "id_a").join(mb, "id_b").select("x", "y", "jaccard")
    same = (members.alias("p").join(members.alias("q"), "rep_id")
            .where(F.col("p.doc_id") < F.col("q.doc_id"))
            .select(F.col("p.doc_id").alias("x"), F.col("q.doc_id").alias("y"), F.lit(1.0).alias("jaccard")))
    allp = across.unionByName(same)
    return allp.select(F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"), "jaccard")


NEAR_DUPLICATE_PAIRS_SQL = f"""
WITH d AS (SELECT doc_id, {_WORDS.replace('b,', 'body,')} AS w FROM web_docs),
     s AS (SELECT doc_id, list_distinct(list_transform(range(1, len(w) - 3), lambda i: array_to_string(w[i:i + 4], ' '))) AS sh
           FROM d WHERE len(w) >= 5),
     n AS (SELECT doc_id, len(sh) AS n FROM s),
     e AS (SELECT doc_id, unnest(sh) AS g FROM s),
     p AS (SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS shared FROM e a JOIN e b ON a.g = b.g AND a.doc_id < b.doc_id
           GROUP BY 1, 2)
SELECT doc_a, doc_b, (shared / (na.n + nb.n - shared))::DOUBLE AS jaccard
FROM p JOIN n na ON na.doc_id = doc_a JOIN n nb ON nb.doc_id = doc_b
WHERE shared / (na.n + nb.n - shared) >= 0.8
"""


def near_duplicate_clusters(spark: SparkSession, tables: str, threshold: float = 0.8) -> DataFrame:
    """Connected components of the near-duplicate graph, named by their smallest id.

    Copies of one shingle set are linked to their representative (a star, not all
    pairs); representatives are linked by their LSH-confirmed pairs."""
    members, rep_pairs = _near_duplicate_edges(spark, tables, threshold, 20, 5)
    star = members.where(F.col("doc_id") != F.col("rep_id")).select(F.col("rep_id").alias("src"), F.col("doc_id").alias("dst"))
    edges = star.unionByName(rep_pairs.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster_id"),
                                                 "cluster_size")

# ---------------------------------------------------------------- strip_repeated_lines


def strip_repeated_lines(spark: SparkSession, tables: str, min_docs: int = 3) -> DataFrame:
    """Bodies without lines whose trimmed text occurs in at least ``min_docs`` documents."""
    d = _docs(spark, tables).where(F.col("body").isNotNull())
    ls = d.select("doc_id", F.posexplode(lines("body")).alias("pos", "line")).withColumn("key", strip_ws("line"))
    common = (ls.where(F.col("key") != "").select("key", "doc_id").distinct().groupBy("key")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).select("key", F.lit(True).alias("_c")))
    marked = ls.join(common, "key", "left")
    kept = F.collect_list(F.when(F.col("_c").isNull(), F.struct("pos", "line")))
    out = marked.groupBy("doc_id").agg(kept.alias("kept"), F.count("_c").cast("int").alias("n_removed"))
    return out.select("doc_id", F.array_join(F.transform(F.array_sort("kept"), lambda x: x["line"]), "\n").alias("body_clean"),
                      "n_removed")


STRIP_REPEATED_LINES_SQL = """
WITH d AS (SELECT doc_id, string_split(body, chr(10)) AS ls FROM web_docs WHERE body IS NOT NULL),
     l AS (SELECT doc_id, unnest(ls) AS line, unnest(range(1, len(ls) + 1)) AS pos FROM d),
     k AS (SELECT doc_id, pos, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS key FROM l),
     c AS (SELECT key FROM k WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE c.key IS NULL), '') AS body_clean,
       count(c.key)::INTEGER AS n_removed
FROM k LEFT JOIN c USING (key) GROUP BY doc_id
"""

# ---------------------------------------------------------------- quality signals


def quality_signals(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds n_chars, n_words, n_lines, mean_word_len, alpha_frac, dup_line_frac, passes."""
    df = df.withColumn("_w", words(F.coalesce(F.col(body), F.lit("")))).withColumn("_ls", lines(F.coalesce(F.col(body), F.lit(""))))
    b = F.coalesce(F.col(body), F.lit(""))
    w = F.col("_w")
    ls = F.col("_ls")
    non_ws = F.length(F.regexp_replace(b, r"\s", ""))
    letters = F.length(F.regexp_replace(b, r"[^\p{L}]", ""))
    n_words = F.size(w)
    mean_len = F.when(n_words > 0, F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)) / n_words)
    dup = (F.size(ls) - F.size(F.array_distinct(F.transform(ls, lambda x: strip_ws(x))))) / F.size(ls)
    out = df.withColumns({
        "n_chars": F.length(b).cast("int"), "n_words": n_words.cast("int"), "n_lines": F.size(ls).cast("int"),
        "mean_word_len": mean_len.cast("double"),
        "alpha_frac": F.when(non_ws > 0, letters / non_ws).cast("double"),
        "dup_line_frac": dup.cast("double")})
    passes = ((F.col("n_words") >= 20) & (F.col("alpha_frac") >= 0.7) & (F.col("dup_line_frac") <= 0.3)
              & F.col("mean_word_len").between(3, 12))
    return out.withColumn("passes", F.coalesce(passes, F.lit(False))).drop("_w", "_ls")


def doc_quality_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-document size, word, letter and repetition signals with a pass/fail verdict."""
    return quality_signals(_docs(spark, tables)).select(
        "doc_id", "n_chars", "n_words", "n_lines", "mean_word_len", "alpha_frac", "dup_line_frac", "passes")


_SIGNALS_SQL = f"""
d AS (SELECT doc_id, coalesce(body, '') AS b FROM web_docs),
w AS (SELECT doc_id, b, {_WORDS} AS ws, string_split(b, chr(10)) AS ls FROM d),
q AS (SELECT doc_id, length(b)::INTEGER AS n_chars, len(ws)::INTEGER AS n_words, len(ls)::INTEGER AS n_lines,
             CASE WHEN len(ws) > 0 THEN list_sum(list_transform(ws, lambda x: length(x))) / len(ws) END::DOUBLE AS mean_word_len,
             CASE WHEN length(regexp_replace(b, '\\s', '', 'g')) > 0
                  THEN length(regexp_replace(b, '[^\\p{{L}}]', '', 'g')) / length(regexp_replace(b, '\\s', '', 'g')) END::DOUBLE AS alpha_frac,
             ((len(ls) - len(list_distinct(list_transform(ls, lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))))) / len(ls))::DOUBLE AS dup_line_frac
      FROM w),
s AS (SELECT *, coalesce(n_words >= 20 AND alpha_frac >= 0.7 AND dup_line_frac <= 0.3
                         AND mean_word_len BETWEEN 3 AND 12, false) AS passes FROM q)
"""

DOC_QUALITY_SIGNALS_SQL = f"WITH {_SIGNALS_SQL} SELECT * FROM s"


def quality_filter_eval(spark: SparkSession, tables: str) -> DataFrame:
    """Confusion counts, precision and recall of the rule verdict against human labels."""
    s = doc_quality_signals(spark, tables).select("doc_id", "passes")
    j = s.join(read_table(spark, tables, "doc_labels").select("doc_id", "quality"), "doc_id")
    p, q = F.col("passes"), F.col("quality") == 1
    agg = j.agg(F.count(F.lit(1)).alias("n_labeled"), F.count(F.when(p & q, 1)).alias("tp"),
                F.count(F.when(p & ~q, 1)).alias("fp"), F.count(F.when(~p & q, 1)).alias("fn"),
                F.count(F.when(~p & ~q, 1)).alias("tn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select("*", F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
                      F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"))


QUALITY_FILTER_EVAL_SQL = f"""
WITH {_SIGNALS_SQL}, j AS (SELECT s.passes AS p, l.quality = 1 AS q FROM s JOIN doc_labels l USING (doc_id)),
c AS (SELECT count(*)::BIGINT AS n_labeled, count(*) FILTER (WHERE p AND q)::BIGINT AS tp,
             count(*) FILTER (WHERE p AND NOT q)::BIGINT AS fp, count(*) FILTER (WHERE NOT p AND q)::BIGINT AS fn,
             count(*) FILTER (WHERE NOT p AND NOT q)::BIGINT AS tn FROM j)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END::DOUBLE AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END::DOUBLE AS recall FROM c
"""

# ---------------------------------------------------------------- redact_personal_data

# Patterns of the three kinds of personal data and secrets, applied in this order.
SECRET_PATTERN = r"tk_[A-Za-z0-9]{32}"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
# '+', a 1-3 digit country code, then space-separated digit groups; the lookahead
# requires at least 8 digits after the '+'.
PHONE_PATTERN = r"\+(?=(?:\d| \d){8})\d{1,3}(?: \d+)+"


def redact(col: str = "body"):
    """(redacted text, n_secrets, n_emails, n_phones) column expressions."""
    b0 = F.col(col)
    b1 = F.regexp_replace(b0, SECRET_PATTERN, "<SECRET>")
    b2 = F.regexp_replace(b1, EMAIL_PATTERN, "<EMAIL>")
    b3 = F.regexp_replace(b2, PHONE_PATTERN, "<PHONE>")
    return (b3, _count(b0, SECRET_PATTERN), _count(b1, EMAIL_PATTERN), _count(b2, PHONE_PATTERN))


def _count(c, pattern: str):
    return F.regexp_count(c, F.lit(pattern)).cast("int")


def redact_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Bodies with secrets, e-mail addresses and phone numbers replaced, with counts."""
    body, ns, ne, np_ = redact("body")
    return _docs(spark, tables).where(F.col("body").isNotNull()).select(
        "doc_id", body.alias("body_redacted"), ns.alias("n_secrets"), ne.alias("n_emails"), np_.alias("n_phones"))

# ---------------------------------------------------------------- eval_contamination


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for ``df`` only when it has at most ``max_rows`` rows; beyond that
    the join stays a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def eval_contamination(spark: SparkSession, tables: str, n: int = 13, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """(document, passage) pairs sharing distinct word ``n``-grams, with the share of the
    passage's n-grams found in the document."""
    p = read_table(spark, tables, "eval_passages").select("item_id", words("body").alias("w"))
    p = p.select("item_id", ngrams(F.col("w"), n).alias("g"))
    pg = p.select("item_id", F.size("g").alias("n_item"), F.explode("g").alias("gram"))
    pg = broadcast_if_small(pg, max_broadcast_rows)
    d = _docs(spark, tables).select("doc_id", words("body").alias("w"))
    d = d.select("doc_id", F.explode(ngrams(F.col("w"), n)).alias("gram"))
    j = d.join(pg, "gram").groupBy("doc_id", "item_id", "n_item").agg(F.count(F.lit(1)).alias("n_shared"))
    return j.select("doc_id", "item_id", F.col("n_shared").cast("int"), (F.col("n_shared") / F.col("n_item")).alias("frac"))


EVAL_CONTAMINATION_SQL = f"""
WITH pw AS (SELECT item_id, {_WORDS.replace('b,', 'body,')} AS w FROM eval_passages),
     pg AS (SELECT item_id, list_distinct(list_transform(range(1, len(w) - 11), lambda i: array_to_string(w[i:i + 12], ' '))) AS g
            FROM pw WHERE len(w) >= 13),
     pe AS (SELECT item_id, len(g) AS n_item, unnest(g) AS gram FROM pg),
     dw AS (SELECT doc_id, {_WORDS.replace('b,', 'body,')} AS w FROM web_docs),
     dg AS (SELECT doc_id, unnest(list_distinct(list_transform(range(1, len(w) - 11), lambda i: array_to_string(w[i:i + 12], ' ')))) AS gram
            FROM dw WHERE len(w) >= 13)
SELECT doc_id, item_id, count(*)::INTEGER AS n_shared, (count(*) / any_value(n_item))::DOUBLE AS frac
FROM dg JOIN pe USING (gram) GROUP BY doc_id, item_id
"""

# ---------------------------------------------------------------- word statistics


def word_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences and document counts of every word per normalized language."""
    d = _docs(spark, tables).select("doc_id", lang_code("lang").alias("lang"), F.explode(words("body")).alias("word"))
    per_doc = d.groupBy("lang", "word", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("lang", "word").agg(F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df"))


_LANG_SQL = "coalesce(split_part(lower(trim(lang)), '-', 1), 'unknown')"

WORD_FREQUENCIES_SQL = f"""
WITH d AS (SELECT doc_id, {_LANG_SQL} AS lang, unnest({_WORDS.replace('b,', 'body,')}) AS word FROM web_docs)
SELECT lang, word, count(*)::BIGINT AS tf, count(DISTINCT doc_id)::BIGINT AS df FROM d GROUP BY 1, 2
"""


def tfidf_top_terms(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` words of each document with the highest tf × ln(N / df)."""
    tf = (_docs(spark, tables).select("doc_id", F.explode(words("body")).alias("word"))
          .groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tf.select("doc_id").distinct().count()
    scored = tf.join(df, "word").select("doc_id", "word", (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score"))
    ranked = top_k(scored, ["doc_id"], [F.col("score").desc(), F.col("word")], k)
    return ranked.select("doc_id", F.col("rank").cast("int"), "word", "score")


TFIDF_TOP_TERMS_SQL = f"""
WITH t AS (SELECT doc_id, word, count(*) AS tf FROM
             (SELECT doc_id, unnest({_WORDS.replace('b,', 'body,')}) AS word FROM web_docs) GROUP BY 1, 2),
     f AS (SELECT word, count(*) AS df FROM t GROUP BY word),
     n AS (SELECT count(DISTINCT doc_id)::DOUBLE AS n FROM t),
     s AS (SELECT doc_id, word, tf * ln(n.n / df) AS score FROM t JOIN f USING (word), n),
     r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank FROM s)
SELECT doc_id, rank::INTEGER AS rank, word, score::DOUBLE AS score FROM r WHERE rank <= 5
"""


def docs_by_source_lang(spark: SparkSession, tables: str) -> DataFrame:
    """Document counts, sizes and missing or blank bodies per source and language."""
    d = _docs(spark, tables).withColumn("lang", lang_code("lang"))
    blank = F.col("body").isNotNull() & (strip_ws("body") == "")
    return d.groupBy("source", "lang").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count(F.when(F.col("body").isNull(), 1)).alias("n_null_body"),
        F.count(F.when(blank, 1)).alias("n_blank"),
        F.sum(F.coalesce(F.length("body"), F.lit(0))).cast("long").alias("total_chars"),
        F.min("fetched_ts").alias("first_fetch"), F.max("fetched_ts").alias("last_fetch"))


DOCS_BY_SOURCE_LANG_SQL = f"""
SELECT source, {_LANG_SQL} AS lang, count(*)::BIGINT AS n_docs, count(*) FILTER (WHERE body IS NULL)::BIGINT AS n_null_body,
       count(*) FILTER (WHERE body IS NOT NULL AND regexp_replace(body, '^\\s+|\\s+$', '', 'g') = '')::BIGINT AS n_blank,
       sum(coalesce(length(body), 0))::BIGINT AS total_chars, min(fetched_ts) AS first_fetch, max(fetched_ts) AS last_fetch
FROM web_docs GROUP BY 1, 2
"""

