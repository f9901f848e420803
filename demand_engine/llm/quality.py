"""Quality classifier on document statistics with a Gaussian kernel.

Random Fourier features approximate the kernel, so a ridge regression on them
needs only sums over rows: each task sums the normal equations of its rows and
Spark adds the sums. Isotonic regression turns the ridge score into the
probability of a good document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from demand_engine.llm import texts
from demand_engine.llm.texts import fold, read_table

FEATURES = 384
BANDWIDTH = 3.0
RIDGE = 1e-1
#: Most labelled documents that training uses, chosen by a hash of their ids.
MOST_LABELLED = 40_000
SUMMING_TASKS = 16
#: Texts whose features are held at once while they are scored.
SCORED_ROWS = 500

# Byte classes: lower case, upper case, digit, sentence mark, other symbol, space, line end, non-ASCII.
_CLASS = np.full(256, 4, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[[33, 34, 39, 44, 45, 46, 58, 59, 63]] = 3
_CLASS[[32, 9, 11, 12, 13]], _CLASS[10], _CLASS[128:] = 5, 6, 7
_ENDS_SENTENCE = np.isin(np.arange(256), [33, 46, 63])


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: length, byte classes, word lengths, repetition of words and lines."""
    out = []
    for _, data, offsets in texts.chunks(column):
        n = len(offsets) - 1
        size = np.diff(offsets)
        row = np.repeat(np.arange(n), size)
        kinds = np.bincount(row * 8 + _CLASS[data], minlength=8 * n).reshape(n, 8)
        start, end, of = texts.words(data, offsets)
        hashes = texts.word_hashes(data, start, end)
        count = np.bincount(of, minlength=n)
        length = end - start
        per_word = lambda x: np.bincount(of, x, n) / np.maximum(count, 1)
        pair = np.unique(np.stack([of.astype(np.uint64), hashes >> np.uint64(1)], 1).view("u8,u8").ravel())
        distinct = np.bincount(pair["f0"].astype(np.int64), minlength=n)
        line_of = np.cumsum(data == 10) if len(data) else np.zeros(0, np.int64)
        # A line is the sum of its word hashes; equal lines of a text have equal sums.
        lines = np.zeros(n, np.int64)
        repeated = np.zeros(n, np.int64)
        if len(start):
            new = np.flatnonzero(np.r_[True, (line_of[start][1:] != line_of[start][:-1]) | (of[1:] != of[:-1])])
            total = np.add.reduceat(hashes, new)
            lines = np.bincount(of[new], minlength=n)
            once = np.unique(np.stack([of[new].astype(np.uint64), total], 1).view("u8,u8").ravel())
            repeated = lines - np.bincount(once["f0"].astype(np.int64), minlength=n)
        same = np.r_[False, (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])] if len(start) else np.zeros(0, bool)
        share = kinds / np.maximum(size, 1)[:, None]
        out.append(np.column_stack([
            np.log1p(size), share, np.log1p(count), per_word(length), np.sqrt(per_word(length.astype(float) ** 2)),
            distinct / np.maximum(count, 1) ** 0.9, np.log1p(lines), repeated / np.maximum(lines, 1), per_word(same),
            per_word(_ENDS_SENTENCE[data[end - 1]]), per_word(_CLASS[data[end - 1]] == 4),
            per_word(length == 1), per_word(_CLASS[data[start]] == 1)]))
    return np.concatenate(out) if out else np.zeros((0, 20))


@dataclass
class QualityModel:
    """Scaling, random directions, ridge weights and the calibration's corner points."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        pieces = [self.features(x[i:i + SCORED_ROWS]) @ self.weights for i in range(0, len(x), SCORED_ROWS)]
        return np.concatenate([np.zeros(0), *pieces])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.scores, self.probabilities)


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit to rows of text and label (0 or 1); other labels are left out.

    Of more than MOST_LABELLED rows the caller should pass a sample. Without
    any row every score is one half.
    """
    spark = labelled.sparkSession
    rng = np.random.default_rng(seed)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([pa.array(list(text_statistics(b["text"])), pa.list_(pa.float64())),
                                   b["label"].cast(pa.float64()), b["part"]], ["x", "label", "part"])

    rows = (labelled.where("label in (0, 1)").select("text", "label", F.crc32(F.coalesce("text", F.lit(""))
                                                                             .cast("binary")).alias("part"))
            .mapInArrow(measured, "x array<double>, label double, part long"))
    rows = texts.settle(rows.repartition(SUMMING_TASKS, "part"))
    width = text_statistics(pa.array(["a"])).shape[1]
    moments = rows.agg(*[f(F.col("x")[i]) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    if moments[0] is None:
        flat = np.zeros(width)
        return QualityModel(flat, flat + 1, np.zeros((width, 1)), np.zeros(1), np.zeros(2), np.zeros(1), np.full(1, .5))
    model = QualityModel(np.array(moments[::2]), np.maximum(np.array(moments[1::2]), 1e-6),
                         rng.normal(0, 1 / BANDWIDTH, (width, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for b in batches:
            z = model.features(np.array(b["x"].to_pylist()).reshape(-1, width))
            total += z.T @ np.column_stack([z, b["label"].to_numpy()])
        yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    fitting = rows.where("part % 4 != 0") if rows.count() >= 400 else rows
    total = sum(np.frombuffer(r.total).reshape(FEATURES + 1, FEATURES + 2)
                for r in fitting.mapInArrow(sums, "total binary").toLocalIterator())
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = model.raw(np.array(b["x"].to_pylist()).reshape(-1, width))
            yield pa.record_batch([pa.array(raw), b["label"]], ["raw", "label"])

    steps = IsotonicRegression(featuresCol="raw").fit(rows.mapInArrow(scored, "raw double, label double"))
    model.scores, model.probabilities = np.array(steps.boundaries.toArray()), np.array(steps.predictions.toArray())
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to rows with a ``text``; null texts count as empty.

    All other columns pass through; a column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    schema = StructType([*docs.schema.fields, StructField("quality_score", DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = model.score(text_statistics(b["text"])) if b.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found)], [*b.schema.names, "quality_score"])

    return docs.mapInArrow(scored, schema)


def corpus_model(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to labelled documents outside the held-out fold, at most MOST_LABELLED of them."""
    chosen = (labels.where("quality in (0, 1)").where(fold(F.col("doc_id"), 5) != 0)
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id")).limit(MOST_LABELLED))
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Probability of good quality for every document, and the decision at ``threshold``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = corpus_model(spark, docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs.withColumn("held_out", fold(F.col("doc_id"), 5) == 0), model).select(
        "doc_id", "held_out", F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"))
