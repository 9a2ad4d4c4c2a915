"""Market-basket analysis over ``order_lines``.

A basket is the set of distinct products of one order_id. Pairs and triples are
generated only inside a basket (at most seven lines, so at most 21 pairs and 35
triples per basket) and only from items that can still reach the threshold
(Apriori pruning), then counted with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.tables import read_table


def baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (order_id, product_id), hash-partitioned on order_id so that the
    de-duplication and the pair self-joins on order_id share one shuffle."""
    lines = read_table(spark, tables, "order_lines").select("order_id", "product_id")
    return lines.repartition("order_id").dropDuplicates(["order_id", "product_id"])


def _pairs(b: DataFrame) -> DataFrame:
    x = b.select("order_id", F.col("product_id").alias("a"))
    y = b.select("order_id", F.col("product_id").alias("b"))
    return x.join(y, "order_id").where(F.col("a") < F.col("b"))


def product_pair_counts(spark: SparkSession, tables: str, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets."""
    b = baskets(spark, tables)
    frequent = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    b = b.join(frequent.select("product_id"), "product_id", "left_semi")
    counts = _pairs(b).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_orders"))
    return counts.where(F.col("n_orders") >= min_orders).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "n_orders")


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*)::BIGINT AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def frequent_itemsets(spark: SparkSession, tables: str, min_support: float = 0.0005) -> DataFrame:
    """All product sets of size 1 to 3 contained in at least ``min_support`` of the baskets."""
    b = baskets(spark, tables)
    n = b.select("order_id").distinct().count()

    def keep(counts: DataFrame) -> DataFrame:
        return counts.where(F.col("n_baskets") / F.lit(float(n)) >= F.lit(min_support))

    l1 = keep(b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_baskets")))
    b1 = b.join(l1.select("product_id"), "product_id", "left_semi")
    l2 = keep(_pairs(b1).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_baskets")))
    pairs = _pairs(b1).join(l2.select("a", "b"), ["a", "b"], "left_semi")
    z = b1.select("order_id", F.col("product_id").alias("c"))
    triples = pairs.join(z, "order_id").where(F.col("b") < F.col("c"))
    bc = l2.select(F.col("a").alias("b"), F.col("b").alias("c"))
    ac = l2.select(F.col("a"), F.col("b").alias("c"))
    triples = triples.join(bc, ["b", "c"], "left_semi").join(ac, ["a", "c"], "left_semi")
    l3 = keep(triples.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("n_baskets")))
    out = (l1.select(F.array("product_id").alias("items"), "n_baskets")
           .unionByName(l2.select(F.array("a", "b").alias("items"), "n_baskets"))
           .unionByName(l3.select(F.array("a", "b", "c").alias("items"), "n_baskets")))
    return out.select("items", F.size("items").cast("int").alias("size"), "n_baskets",
                      (F.col("n_baskets") / F.lit(float(n))).alias("support"))


FREQUENT_ITEMSETS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id AS p FROM order_lines),
     n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM b),
     s1 AS (SELECT [p] AS items, count(*) AS c FROM b GROUP BY p),
     s2 AS (SELECT [x.p, y.p] AS items, count(*) AS c FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p GROUP BY x.p, y.p),
     s3 AS (SELECT [x.p, y.p, z.p] AS items, count(*) AS c FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p
            JOIN b z ON z.order_id = x.order_id AND y.p < z.p GROUP BY x.p, y.p, z.p),
     a AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, len(items)::INTEGER AS size, c::BIGINT AS n_baskets, (c / n.n)::DOUBLE AS support
FROM a, n WHERE c / n.n >= 0.0005
"""


def association_rules(spark: SparkSession, tables: str, min_orders: int = 2) -> DataFrame:
    """Rules "bought a → also bought b" for product pairs seen together in at least
    ``min_orders`` baskets, in both directions: support = baskets with both / all
    baskets, confidence = baskets with both / baskets with a, lift = confidence /
    share of baskets with b."""
    b = baskets(spark, tables)
    n = float(b.select("order_id").distinct().count())
    items = b.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n_item"))
    pairs = product_pair_counts(spark, tables, min_orders)
    both = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "n_orders").unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "n_orders"))
    ia = items.select(F.col("product_id").alias("antecedent"), F.col("n_item").alias("na"))
    ib = items.select(F.col("product_id").alias("consequent"), F.col("n_item").alias("nb"))
    j = both.join(ia, "antecedent").join(ib, "consequent")
    nab = F.col("n_orders").cast("double")
    return j.select("antecedent", "consequent", F.col("n_orders").alias("n_baskets"),
                    (nab / F.lit(n)).alias("support"), (nab / F.col("na")).alias("confidence"),
                    (nab * F.lit(n) / (F.col("na") * F.col("nb"))).alias("lift"))


ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM b),
     i AS (SELECT product_id, count(*)::DOUBLE AS c FROM b GROUP BY product_id),
     p AS (SELECT x.product_id AS a, y.product_id AS c2, count(*) AS nab FROM b x JOIN b y
           ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.a AS antecedent, p.c2 AS consequent, p.nab::BIGINT AS n_baskets, p.nab::DOUBLE / n.n AS support,
       p.nab::DOUBLE / ia.c AS confidence, p.nab::DOUBLE * n.n / (ia.c * ib.c) AS lift
FROM p, n, i ia, i ib WHERE ia.product_id = p.a AND ib.product_id = p.c2
"""
