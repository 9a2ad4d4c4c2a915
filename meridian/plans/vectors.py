"""Embedding jobs over ``vectors``: validation, exact and approximate cosine search,
label centroids, k-nearest-neighbour labels, k-means, similarity join, a classifier
and principal variance.

Vector arithmetic stays in Spark (higher-order array functions, Spark ML) except the
blocked cosine scoring, which runs as numpy matrix products inside Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.common import norm_lower
from meridian.operators.ordered import top_k
from meridian.operators.vectors import cosine_search, similar_pairs, unit_double
from meridian.session import new_work_dir
from meridian.sources.tables import read_table, spread

DIM = 64
USABLE = ("ok", "non_unit")


def vector_status(df: DataFrame, dim: int = DIM, tol: float = 1e-3) -> DataFrame:
    """Adds status, norm and unit (ARRAY<FLOAT>) to a frame with an ``embedding`` column."""
    e = F.col("embedding")
    sq = F.aggregate(e, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    norm = F.sqrt(sq)
    status = (F.when(e.isNull(), "null")
              .when((F.size(e) != dim) | F.exists(e, lambda x: x.isNull()), "wrong_dim")
              .when(F.forall(e, lambda x: x == 0), "zero")
              .when(F.abs(norm - 1) > tol, "non_unit").otherwise("ok"))
    d = df.withColumn("status", status)
    d = d.withColumn("norm", F.when(~F.col("status").isin("null", "wrong_dim"), norm))
    unit = F.transform(e, lambda x: (x.cast("double") / F.col("norm")).cast("float"))
    return d.withColumn("unit", F.when(F.col("status").isin(*USABLE), unit))


def validate_vectors(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Status, norm and unit-length copy of every vector. Unusable vectors (null,
    wrong dimension, zero) go to ``out_dir``/quarantine, unit copies of the rest to
    ``out_dir``/normalized; the returned frame is both, read back."""
    out = out_dir or new_work_dir(spark, "validate_vectors")
    v = read_table(spark, tables, "vectors").withColumn("kind", norm_lower("kind"))
    s = vector_status(v).select("vec_id", "kind", "status", "norm", "unit").checkpoint()
    s.where(F.col("status").isin(*USABLE)).write.mode("overwrite").parquet(f"{out}/normalized")
    s.where(~F.col("status").isin(*USABLE)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/normalized").unionByName(spark.read.parquet(f"{out}/quarantine"))


VALIDATE_VECTORS_SQL = """
WITH v AS (SELECT vec_id, lower(trim(kind)) AS kind, embedding,
                  sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS n FROM vectors),
     s AS (SELECT *, CASE WHEN embedding IS NULL THEN 'null'
                          WHEN len(embedding) <> 64 OR list_count(embedding) <> len(embedding) THEN 'wrong_dim'
                          WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero'
                          WHEN abs(n - 1) > 1e-3 THEN 'non_unit' ELSE 'ok' END AS status FROM v)
SELECT vec_id, kind, status, CASE WHEN status NOT IN ('null', 'wrong_dim') THEN n END AS norm,
       CASE WHEN status IN ('ok', 'non_unit') THEN list_transform(embedding, lambda x: (x::DOUBLE / n)::FLOAT) END AS unit
FROM s
"""


def usable_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """vec_id, kind, label, embedding and ``u`` (unit ARRAY<DOUBLE>) of usable vectors."""
    v = spread(read_table(spark, tables, "vectors")).withColumn("kind", norm_lower("kind"))
    s = vector_status(v).where(F.col("status").isin(*USABLE))
    return s.select("vec_id", "kind", "label", "embedding", unit_double("embedding").alias("u"))


def _side(df: DataFrame) -> DataFrame:
    return df.select(F.col("vec_id").alias("id"), "u")


# ---------------------------------------------------------------- top-k search


def vector_topk_cosine(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Exact ten most similar document vectors of every query vector."""
    v = usable_vectors(spark, tables)
    r = cosine_search(_side(v.where(F.col("kind") == "query")), _side(v.where(F.col("kind") == "doc")), k=k)
    return r.select("query_id", F.col("rank").cast("int"), "doc_id", "cosine")


_USABLE_SQL = """
u AS (SELECT vec_id, lower(trim(kind)) AS kind, label, embedding,
             sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS n
      FROM vectors WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
                     AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))),
c AS (SELECT q.vec_id AS query_id, d.vec_id AS doc_id,
             list_dot_product(list_transform(q.embedding, lambda x: x::DOUBLE), list_transform(d.embedding, lambda x: x::DOUBLE)) / (q.n * d.n) AS cosine
      FROM u q JOIN u d ON q.kind = 'query' AND d.kind = 'doc')
"""

VECTOR_TOPK_COSINE_SQL = f"""
WITH {_USABLE_SQL},
     r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, doc_id) AS rank FROM c)
SELECT query_id, rank::INTEGER AS rank, doc_id, cosine FROM r WHERE rank <= 10
"""


def approx_vector_topk(spark: SparkSession, tables: str, k: int = 10, n_lists: int | None = None,
                       n_probe: int | None = None, seed: int = 7, per_list: int = 256) -> DataFrame:
    """Approximate top ``k`` documents per query with an inverted-file index.

    Documents are clustered into ``n_lists`` lists by k-means; each query is compared
    (exactly) only with documents of its ``n_probe`` nearest lists, an equi-join on
    list id instead of a scan of all documents. By default the lists searched grow with the
    square root of their number, so that recall holds as the lists get more and smaller. The lists'
    centres are learned from about ``per_list`` documents a list; every document is then put in a list."""
    v = usable_vectors(spark, tables)
    docs = v.where(F.col("kind") == "doc").select("vec_id", "u", array_to_vector("u").alias("features"))
    n_docs = docs.count()
    lists = n_lists or max(2, int(round(n_docs ** 0.5 / 2)))
    n_probe = n_probe or max(4, math.ceil(2 * lists ** 0.5))
    learned = docs.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1, lists * per_list / max(n_docs, 1)) * (1 << 30)))
    model = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="features").fit(learned)
    assigned = model.transform(docs).select(F.col("vec_id").alias("doc_id"), F.col("u").alias("du"),
                                            F.col("prediction").alias("list_id"))
    centers = np.array(model.clusterCenters())

    def nearest_lists(batches):
        for b in batches:
            if len(b):
                q = np.stack(b["qu"])
                order = np.argsort((centers ** 2).sum(axis=1) - 2 * q @ centers.T, axis=1)[:, :n_probe]
                yield b.iloc[np.repeat(np.arange(len(b)), order.shape[1])].assign(list_id=order.ravel())

    queries = v.where(F.col("kind") == "query").select(F.col("vec_id").alias("query_id"), F.col("u").alias("qu"))
    probes = queries.mapInPandas(nearest_lists, "query_id BIGINT, qu ARRAY<DOUBLE>, list_id INT")
    cand = probes.join(assigned, "list_id")
    cos = F.aggregate(F.zip_with("qu", "du", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = cand.select("query_id", "doc_id", cos.alias("cosine"))
    r = top_k(scored, ["query_id"], [F.col("cosine").desc(), F.col("doc_id")], k)
    return r.select("query_id", F.col("rank").cast("int"), "doc_id", "cosine")

# ---------------------------------------------------------------- labels


def label_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Per label: member count, normalized mean direction and mean cosine to it."""
    v = usable_vectors(spark, tables).where(F.col("label").isNotNull())
    g = v.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                               vector_to_array(Summarizer.mean(array_to_vector("u"))).alias("m"))
    mnorm = F.sqrt(F.aggregate("m", F.lit(0.0), lambda a, x: a + x * x))
    # Mean cosine to the centroid m/|m| equals (mean of u)·m/|m| = |m|.
    return g.select("label", "n", F.transform("m", lambda x: x / mnorm).alias("centroid"), mnorm.alias("mean_cos"))


def knn_label_predict(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Majority label of the ``k`` most similar labeled vectors, for unlabeled vectors;
    a tie goes to the label whose best neighbour ranks highest."""
    v = usable_vectors(spark, tables)
    labeled = v.where(F.col("label").isNotNull())
    nn = cosine_search(_side(v.where(F.col("label").isNull())), _side(labeled), k=k)
    nn = nn.join(labeled.select(F.col("vec_id").alias("doc_id"), "label"), "doc_id")
    votes = nn.groupBy("query_id", "label").agg(F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best"))
    win = top_k(votes, ["query_id"], [F.col("votes").desc(), F.col("best")], 1, rank="_r")
    return win.select(F.col("query_id").alias("vec_id"), F.col("label").alias("predicted"),
                      F.col("votes").cast("int"))


KNN_LABEL_PREDICT_SQL = f"""
WITH {_USABLE_SQL.split('c AS')[0].rstrip().rstrip(',')},
     c AS (SELECT q.vec_id AS query_id, d.vec_id AS doc_id, d.label,
                  list_dot_product(list_transform(q.embedding, lambda x: x::DOUBLE), list_transform(d.embedding, lambda x: x::DOUBLE)) / (q.n * d.n) AS cosine
           FROM u q JOIN u d ON q.label IS NULL AND d.label IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, doc_id) AS rank FROM c),
     v AS (SELECT query_id, label, count(*) AS votes, min(rank) AS best FROM r WHERE rank <= 10 GROUP BY 1, 2),
     w AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, best) AS p FROM v)
SELECT query_id AS vec_id, label AS predicted, votes::INTEGER AS votes FROM w WHERE p = 1
"""

# ---------------------------------------------------------------- clustering


def kmeans_vectors(spark: SparkSession, tables: str, k: int = 10, seeds: tuple[int, ...] = tuple(range(1, 11)),
                   random_starts: int = 5, out_dir: str | None = None) -> DataFrame:
    """Cluster usable document vectors (unit length) into ``k`` groups with Spark ML
    k-means: one run per seed with k-means|| seeding (10 steps) and ``random_starts``
    runs with random seeding, each iterated to convergence; the lowest-cost run wins.
    Writes the centers with their sizes to ``out_dir``/centers."""
    out = out_dir or new_work_dir(spark, "kmeans_vectors")
    docs = (usable_vectors(spark, tables).where(F.col("kind") == "doc")
            .select("vec_id", array_to_vector("u").alias("features")).checkpoint())
    runs = [("k-means||", s) for s in seeds] + [("random", 1000 + s) for s in range(random_starts)]
    best = None
    for mode, s in runs:
        m = KMeans(k=k, seed=s, maxIter=200, tol=0.0, initMode=mode, initSteps=10, featuresCol="features").fit(docs)
        if best is None or m.summary.trainingCost < best.summary.trainingCost:
            best = m
    assigned = best.transform(docs).select("vec_id", F.col("prediction").cast("int").alias("cluster"), "features")
    centers = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                              vector_to_array(Summarizer.mean(F.col("features"))).alias("center"))
    centers.write.mode("overwrite").parquet(f"{out}/centers")
    return assigned.select("vec_id", "cluster")


def vector_similarity_join(spark: SparkSession, tables: str, min_cos: float = 0.95) -> DataFrame:
    """All pairs of usable document vectors with cosine ≥ ``min_cos`` (exact)."""
    docs = _side(usable_vectors(spark, tables).where(F.col("kind") == "doc"))
    return similar_pairs(docs, min_cos).select(
        F.col("query_id").alias("vec_a"), F.col("doc_id").alias("vec_b"), "cosine")


VECTOR_SIMILARITY_JOIN_SQL = f"""
WITH {_USABLE_SQL.split('c AS')[0].rstrip().rstrip(',')},
     c AS (SELECT a.vec_id AS vec_a, b.vec_id AS vec_b,
                  list_dot_product(list_transform(a.embedding, lambda x: x::DOUBLE), list_transform(b.embedding, lambda x: x::DOUBLE)) / (a.n * b.n) AS cosine
           FROM u a JOIN u b ON a.kind = 'doc' AND b.kind = 'doc' AND a.vec_id < b.vec_id)
SELECT * FROM c WHERE cosine >= 0.95
"""

# ---------------------------------------------------------------- learned labels


def vector_label_classifier(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Multinomial logistic regression from unit vectors to labels. Labeled vectors with
    vec_id mod 5 = 0 are held out; the model trained on the rest scores every usable
    vector. Saves the model and the held-out accuracy under ``out_dir``."""
    out = out_dir or new_work_dir(spark, "vector_label_classifier")
    v = usable_vectors(spark, tables).select("vec_id", "label", array_to_vector("u").alias("features")).checkpoint()
    held = (F.col("vec_id") % 5) == 0
    train = v.where(F.col("label").isNotNull() & ~held)
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=200, regParam=1e-4,
                               family="multinomial").fit(train.withColumn("label", F.col("label").cast("double")))
    model.write().overwrite().save(f"{out}/model")
    scored = model.transform(v).select("vec_id", "label", F.col("prediction").cast("int").alias("predicted"),
                                       F.array_max(vector_to_array("probability")).alias("p_max"))
    acc = (scored.where(F.col("label").isNotNull() & held)
           .agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
                F.count(F.lit(1)).alias("n_held_out")))
    acc.write.mode("overwrite").json(f"{out}/metrics")
    return scored.select("vec_id", "predicted", "p_max")


def vector_principal_variance(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Leading ``k`` eigenvalues of the sample covariance of usable embeddings (as
    stored), with their share of the total variance (the trace)."""
    v = usable_vectors(spark, tables).select(array_to_vector(F.col("embedding").cast("array<double>")).alias("x"))
    model = PCA(k=k, inputCol="x").fit(v)
    trace = float(np.sum(v.agg(Summarizer.variance(F.col("x")).alias("var")).first()["var"].toArray()))
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    rows = [(i + 1, r * trace, r) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "component INT, eigenvalue DOUBLE, ratio DOUBLE")
