"""Allow or block URLs: listed rules first, a learned judgement for the rest.

The model is a logistic regression on hashed character n-grams of host and path. It is
trained from a small table of labelled URLs, which fits on one machine by its bound. The one
that comes with the package, ``labelled_urls.txt``, has invented addresses of both kinds under
many domains: reading matter, and gambling, pornography, fake shops, phishing and the like.
"""

from __future__ import annotations

import functools
import importlib.resources
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.arrow_text import PART_BYTES, Hashes, slices, text_bytes

BUCKETS = 1 << 15
SIZES = (3, 4, 5)
#: The most labelled URLs that a model is trained from.
LABELLED = 20_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def labelled_urls(spark: SparkSession) -> DataFrame:
    """url and verdict (allow or block) of the addresses that come with the package."""
    lines = importlib.resources.files("meridian.llm").joinpath("labelled_urls.txt").read_text("utf-8").splitlines()
    return spark.createDataFrame([tuple(reversed(line.split(" ", 1))) for line in lines], "url string, verdict string")


def url_host(url: Column) -> Column:
    """What stands after the first :// up to the next /, ? or #, in lower case (A-Z); else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules`` (host/path) that fits: its host is the URL's or a parent domain of it,
    and the URL's path starts with its path."""
    def fits(rule: str) -> Column:
        domain, _, rest = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """URL number and bucket of each character n-gram (UTF-8 bytes) of ``^host``, a line end, ``path$``."""
    import pyarrow.compute as pc
    data, at = text_bytes(pc.binary_join_element_wise("^", hosts, "\n", paths, "$", ""))
    rows, buckets = [], []
    of = np.repeat(np.arange(len(hosts)), np.diff(at))
    for first in range(0, len(data), PART_BYTES):  # where n-grams start; the last ones reach into the next part
        end = first + PART_BYTES + max(SIZES) - 1
        hashes, near = Hashes(data[first:end]), of[first:end]
        for size in (s for s in SIZES if s <= len(near)):
            begin = near[:len(near) - size + 1][:PART_BYTES]
            whole = begin == near[size - 1:][:PART_BYTES]
            rows.append(begin[whole])
            buckets.append((hashes.every(size)[:PART_BYTES][whole] % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *buckets])


def _margins(weights: np.ndarray, row: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
    """The mean weight of each URL's n-grams, times their number's square root, plus the constant."""
    count = np.maximum(np.bincount(row, minlength=n), 1)
    return np.bincount(row, weights[bucket], minlength=n) / np.sqrt(count) + weights[-1]


def fit(hosts: list[str], paths: list[str], blocked: list[bool], turns: int = 200, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant), by gradient steps of adapted length."""
    row, bucket = features(pa.array(hosts, pa.string()), pa.array(paths, pa.string()))
    n, y = len(hosts), np.array(blocked, float)
    share = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=n), 1))[row]
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(turns if n else 0):
        off = 1 / (1 + np.exp(-_margins(weights, row, bucket, n))) - y
        slope = np.append(np.bincount(bucket, share * off[row], minlength=BUCKETS), off.sum()) / n + decay * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def _score(weights: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices([batch], "path"):
            row, bucket = features(part.column("host"), part.column("path"))
            chance = 1 / (1 + np.exp(-_margins(weights, row, bucket, part.num_rows)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance)], names=[*part.schema.names, "score"])


def judge_urls(urls: DataFrame, rules: dict[str, str], labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
               most_labelled: int = LABELLED) -> DataFrame:
    """id, host, path, rule, verdict (allow or block) and score (the model's chance that a URL is to be
    blocked) for every row of ``urls``.

    ``rules`` maps host/path to a verdict; the longest that fits decides, else the model does.
    ``labelled`` (url, verdict) trains it. At most ``most_labelled`` different ones are used, picked by
    hash. URLs that are null or have no ://
    have empty host and path; without any labelled URL the model allows all."""
    def parts(df: DataFrame, *more: str) -> DataFrame:
        return df.select(*more, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    decided = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), rule) if rules else F.lit(None).cast("string")
    sample = (parts(labelled, "verdict").where("verdict IS NOT NULL AND host IS NOT NULL").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
              .orderBy(F.xxhash64("host", "path"), "host", "path").limit(most_labelled).collect())
    weights = fit([r["host"] for r in sample], [r["path"] for r in sample], [r["verdict"] == "block" for r in sample])

    kind = urls.schema[id_col].dataType.simpleString()
    scored = parts(urls, F.col(id_col).alias("_id")).mapInArrow(functools.partial(_score, weights), f"_id {kind}, host string, path string, score double")
    return scored.select(F.col("_id").alias(id_col), "host", "path", rule.alias("rule"),
                         F.coalesce(decided, F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"), "score")
