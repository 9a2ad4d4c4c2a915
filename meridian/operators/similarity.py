"""Set similarity at scale: MinHash signatures with banded locality-sensitive hashing
(Broder 1997; Indyk and Motwani 1998), followed by exact Jaccard on the candidates.

Signatures are computed per row with Spark's higher-order array functions and the
JVM xxhash64, so nothing leaves the JVM. Only rows sharing a whole band (``rows``
consecutive MinHash values) are compared; with ``bands`` bands a pair of similarity s
becomes a candidate with probability 1 − (1 − s^rows)^bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(df: DataFrame, id_col: str, items_col: str, num_hashes: int) -> DataFrame:
    """id, ``_sig``: the ``num_hashes`` minima of seeded 64-bit hashes over each row's
    (non-empty) item array.

    Items are exploded and the minima taken by one aggregation with a column per seed,
    which runs in generated code and combines partially before any shuffle."""
    items = df.select(id_col, F.explode(items_col).alias("_item"))
    mins = [F.min(F.xxhash64(F.lit(i), F.col("_item"))).alias(f"_h{i}") for i in range(num_hashes)]
    agg = items.groupBy(id_col).agg(*mins)
    return agg.select(id_col, F.array(*[F.col(f"_h{i}") for i in range(num_hashes)]).alias("_sig"))


def lsh_candidates(df: DataFrame, id_col: str, items_col: str, bands: int = 20, rows: int = 5) -> DataFrame:
    """Distinct candidate pairs (id_a < id_b) that agree on at least one band."""
    sig = minhash_signatures(df, id_col, items_col, bands * rows)
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda b: F.xxhash64(b, F.slice("_sig", b * rows + 1, rows)))
    keyed = sig.select(id_col, F.posexplode(band_keys).alias("band", "key"))
    a = keyed.select(F.col(id_col).alias("id_a"), "band", "key")
    b = keyed.select(F.col(id_col).alias("id_b"), "band", "key")
    return a.join(b, ["band", "key"]).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()


def exact_jaccard(pairs: DataFrame, sets: DataFrame, id_col: str, items_col: str) -> DataFrame:
    """id_a, id_b, jaccard of their (distinct) item arrays."""
    sa = sets.select(F.col(id_col).alias("id_a"), F.col(items_col).alias("_sa"))
    sb = sets.select(F.col(id_col).alias("id_b"), F.col(items_col).alias("_sb"))
    j = pairs.join(sa, "id_a").join(sb, "id_b")
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size("_sa") + F.size("_sb") - inter
    return j.select("id_a", "id_b", (inter / union).alias("jaccard"))
