"""Document classifiers learned from labels with Spark ML.

Features are hashed tf-idf of the words plus the rule-based quality signals; the model
is a logistic regression. Labeled documents are split into five folds by doc_id mod 5:
each fold is scored by a model trained on the other four (out-of-fold), and unlabeled
documents by a model trained on all labeled ones, which is saved.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.text import WORD_PATTERN
from meridian.plans.text import quality_signals
from meridian.session import new_work_dir
from meridian.sources.tables import read_table

SIGNALS = ["n_chars", "n_words", "n_lines", "mean_word_len", "alpha_frac", "dup_line_frac", "passes"]


def document_features(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, text (null body as empty) and numeric quality signals of every document."""
    d = read_table(spark, tables, "web_docs").select("doc_id", F.coalesce("body", F.lit("")).alias("text"))
    s = quality_signals(d, "text")
    return s.select("doc_id", "text", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SIGNALS])


def _pipeline(label: str, num_features: int) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["tfidf", *SIGNALS], outputCol="features"),
        LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01, elasticNetParam=0.0),
    ])


def train_and_score(spark: SparkSession, tables: str, label: str, out_dir: str, folds: int = 5,
                    num_features: int = 1 << 14) -> DataFrame:
    """doc_id, p (probability of label 1) for every document; writes the model trained
    on all labels and the out-of-fold metrics under ``out_dir``. Where the labels to learn from
    are all alike, their share is the probability; the AUC is null if all labels are."""
    feats = document_features(spark, tables).checkpoint()
    labels = read_table(spark, tables, "doc_labels").where(F.col(label).isNotNull()).select(
        "doc_id", F.col(label).cast("double").alias("y"))
    labeled = feats.join(labels, "doc_id").withColumn("fold", (F.col("doc_id") % folds).cast("int")).checkpoint()
    prob = vector_to_array(F.col("probability"))[1]
    scored = []
    for f in range(folds):
        training, held_out = labeled.where(F.col("fold") != f), labeled.where(F.col("fold") == f)
        share = training.agg(F.avg("y")).first()[0]
        if share in (None, 0.0, 1.0):  # one class only: nothing to tell apart
            scored.append(held_out.select("doc_id", "y", F.lit(share or 0.0).alias("p")))
        else:
            model = _pipeline("y", num_features).fit(training)
            scored.append(model.transform(held_out).select("doc_id", "y", prob.alias("p")))
    oof = scored[0]
    for s in scored[1:]:
        oof = oof.unionByName(s)
    oof = oof.checkpoint()
    acc = oof.agg(F.avg(((F.col("p") >= 0.5).cast("double") == F.col("y")).cast("double"))).first()[0]
    n_pos, n = oof.agg(F.coalesce(F.sum("y"), F.lit(0.0)), F.count(F.lit(1))).first()
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="p").evaluate(oof) if 0 < n_pos < n else None
    spark.createDataFrame([(label, auc, acc, int(n), int(n_pos))],
                          "label STRING, roc_auc DOUBLE, accuracy DOUBLE, n_labeled BIGINT, n_positive BIGINT").write.mode(
        "overwrite").json(f"{out_dir}/metrics")
    rest = feats.join(labels.select("doc_id"), "doc_id", "left_anti")
    if auc is None:  # no model can be learned; every document has the labels' share
        return oof.select("doc_id", "p").unionByName(rest.select("doc_id", F.lit(n_pos / n if n else 0.0).alias("p")))
    full = _pipeline("y", num_features).fit(labeled)
    full.write().overwrite().save(f"{out_dir}/model")
    unlabeled = full.transform(rest).select("doc_id", prob.alias("p"))
    return oof.select("doc_id", "p").unionByName(unlabeled)


def toxicity_classifier(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """p_toxic and toxic_pred for every document."""
    out = out_dir or new_work_dir(spark, "toxicity_classifier")
    s = train_and_score(spark, tables, "toxic", out)
    return s.select("doc_id", F.col("p").alias("p_toxic"), (F.col("p") >= 0.5).alias("toxic_pred"))


def quality_classifier(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """p_quality and quality_pred for every document."""
    out = out_dir or new_work_dir(spark, "quality_classifier")
    s = train_and_score(spark, tables, "quality", out)
    return s.select("doc_id", F.col("p").alias("p_quality"), (F.col("p") >= 0.5).alias("quality_pred"))
