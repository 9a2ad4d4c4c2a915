"""Document quality, learned from labels.

A text is reduced to ``statistics``: lengths, shares of kinds of characters, repeated words.
Random Fourier features (Rahimi and Recht 2007) turn these into inputs whose products
approximate a Gaussian kernel, so a linear model acts as a kernel machine. Its ridge weights
solve normal equations that each partition sums over its own rows. An isotonic fit on other
labelled rows then turns raw values into chances.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import LETTER, slices, text_bytes, word_hashes
from meridian.session import materialize, new_work_dir

#: Random features; the ridge penalty per row; labelled documents that are learned from at most.
FEATURES, PENALTY, LABELLED = 256, 1e-4, 200_000
#: The kernel's width, in standard deviations of all statistics together.
WIDTH = 2.0

_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:!?'\"()-", bytes(range(128, 256)))


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text (null: empty)."""
    data, at = text_bytes(texts)
    size = np.diff(at)
    per_byte = lambda flags: np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at]) / np.maximum(size, 1)
    kinds = [per_byte(np.isin(np.arange(256), list(k))[data]) for k in _KINDS]
    text, word = word_hashes(data, at)
    n = np.bincount(text, minlength=len(size))
    per_word = lambda rows: np.bincount(rows, minlength=len(size)) / np.maximum(n, 1)
    repeated = per_word(text[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])])
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[:len(text)]
    kind = np.cumsum(new) - 1
    often = np.bincount(kind)
    frequent = np.zeros(len(size))
    np.maximum.at(frequent, text[new], often)
    blank = np.isin(np.arange(256), list(b" \t\n"))[data]
    lone = np.zeros(len(data), bool)  # marks that stand alone between blanks
    lone[1:-1] = blank[:-2] & blank[2:] & ~blank[1:-1] & ~LETTER[data[1:-1]]
    return np.stack([*kinds, 1 - sum(kinds), np.log1p(size), np.log1p(n), np.log1p(size / np.maximum(n, 1)), repeated,
                     per_word(text[new]), frequent / np.maximum(n, 1), per_byte(lone)], axis=1)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Raw values and the chances they stand for; between them, chances lie on a line.
    raw: np.ndarray
    chance: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(fourier((stats - self.mean) / self.spread) @ self.weights, self.raw, self.chance)


def fourier(x: np.ndarray) -> np.ndarray:
    """Random features of standardized rows (the same for every call), and a constant."""
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(x.shape[1], FEATURES)) / (WIDTH * np.sqrt(x.shape[1]))
    return np.append(np.cos(x @ directions + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES), np.ones((len(x), 1)), axis=1)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps nearest to the labels in order of ``raw``: each step's mean value and mean label,
    with one half of a label of either kind added."""
    steps: list[list[float]] = []  # rows, labels, sum of values
    for value, y in sorted(zip(raw.tolist(), label.tolist(), strict=True)):
        steps.append([1.0, y, value])
        while len(steps) > 1 and steps[-2][1] * steps[-1][0] >= steps[-1][1] * steps[-2][0]:
            steps[-2:] = [[a + b for a, b in zip(*steps[-2:], strict=True)]]
    n, y, total = np.array(steps).T
    return total / n, np.maximum.accumulate((y + 0.5) / (n + 1))


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        stats = statistics(batch.column("_text"))
        rows = pa.ListArray.from_arrays(pa.array(np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1]), pa.array(stats.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("_id"), rows], names=["_id", "stats"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(mean: np.ndarray, spread: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a partition: its part of the normal equations."""
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        x = fourier((_matrix(batch) - mean) / spread)
        total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
    yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["total"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                most_labelled: int = LABELLED) -> QualityModel:
    """Learn from the documents that ``labels`` (id, label 0 or 1) names, of which about
    ``most_labelled`` are picked by hash if there are more. A fifth of them only calibrates. Null
    labels are ignored; an id with different labels has each. With no label at all, every document
    scores one half."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    stats = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(_statistics, f"_id {kind}, stats array<double>")
    given = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).where("label IS NOT NULL AND _id IS NOT NULL").distinct()
    share = min(1.0, most_labelled / max(given.count(), 1))
    picked = given.where(F.pmod(F.xxhash64("_id", F.lit("pick")), F.lit(1 << 20)) < share * (1 << 20))
    # About as many rows for any corpus, so a few partitions hold them.
    known = stats.join(picked, "_id").select("stats", "label", (F.pmod(F.xxhash64("_id", F.lit("calibrate")), F.lit(5)) == 0).alias("calibrates"))
    known = materialize(known.repartition(max(1, min(16, spark.sparkContext.defaultParallelism))), f"{new_work_dir(spark, 'quality')}/known")

    size = statistics(pa.array([""])).shape[1]
    moments = known.select(*[f(F.col("stats")[i]).alias(f"{name}{i}") for i in range(size) for name, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(size)])
    spread = np.array([moments[f"s{i}"] or 1.0 for i in range(size)])
    parts = known.where("NOT calibrates").mapInArrow(functools.partial(_sums, mean, spread), "total array<double>").collect()
    total = np.sum([np.array(p["total"]) for p in parts], axis=0).reshape(FEATURES + 1, FEATURES + 2) if parts else np.zeros((FEATURES + 1, FEATURES + 2))
    penalty = np.eye(FEATURES + 1) * (PENALTY * max(total[-1, -2], 1) + 1e-6)
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    rows = known.where("calibrates").toPandas()
    if not len(rows):
        return QualityModel(mean, spread, weights, np.zeros(1), np.full(1, 0.5))
    raw = fourier((np.stack(rows["stats"].to_numpy()) - mean) / spread) @ weights
    return QualityModel(mean, spread, weights, *isotonic(raw, rows["label"].to_numpy()))


def quality_score(model: QualityModel, text: str | Column) -> Column:
    """The chance that a text (null: empty) would be labelled 1."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], names=["t"])], "t")
        return pa.array(np.concatenate([np.zeros(0), *(model.score(statistics(p.column("t"))) for p in parts)]))
    return score(text)


def learned_from(id_col: str) -> Column:
    """Four fifths of all documents, by checksum of their id; the others test what is learned."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) != 0
