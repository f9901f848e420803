"""Toxicity classifier that treats all groups of people alike.

A logistic regression on the words of a text and on their beginnings. Labelled
texts that name a group of people are also read with the group exchanged for
another one ("women" for "men"), and training penalises every change of score
that the exchange causes. Groups that are often insulted thus do not become
signs of toxicity themselves, and neutral mentions of them stay clean.

Training is a sum over rows: each task returns its part of the gradient, and
only the weights and these sums pass through the driver, both of fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from demand_engine.llm import texts
from demand_engine.llm.texts import fold, read_table

#: Words that name groups of people; the members of a set may stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"), ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "locals"), ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einwanderer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados", "extranjeros"),
)
#: About how many labelled documents training uses, chosen by a hash of their ids.
MOST_LABELLED = 40_000
BINS = 1 << 18
#: Word beginnings, in bytes, that count as features beside the whole word.
BEGINNINGS = (4, 5, 6, 8)
#: Features that get a weight: those whose share differs most between the classes, by so many standard deviations or more.
KEPT_FEATURES = 8192
LEAST_CONTRAST = 5.0
RIDGE = 0.1
FAIRNESS = 10.0
STEPS = 30
SUMMING_TASKS = 16

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32


def found_bins(column: pa.Array, wanted: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, row, bin) of the distinct features of each text whose bin is ``wanted``."""
    for first, data, offsets in texts.chunks(column):
        letters = _LETTERS[data]
        start, end, row = texts.words(letters, offsets)
        starts, ends, rows, kind = [start], [end], [row], [np.zeros(len(start), np.uint64)]
        for n in BEGINNINGS:
            longer = np.flatnonzero(end - start >= n)
            starts.append(start[longer])
            ends.append(start[longer] + n)
            rows.append(row[longer])
            kind.append(np.full(len(longer), n, np.uint64))
        hashes = texts.mix(texts.word_hashes(letters, np.concatenate(starts), np.concatenate(ends)) + np.concatenate(kind))
        bins = (hashes >> np.uint64(46)).astype(np.int64)
        hit = np.flatnonzero(wanted[bins])
        both = np.unique(np.concatenate(rows)[hit] * BINS + bins[hit])
        yield first, len(offsets) - 1, both // BINS, both % BINS


def _rows_of_bins(column: pa.Array) -> pa.Array:
    """The distinct bins of each text, packed."""
    everything, out = np.ones(BINS, bool), []
    for _, n, row, bins in found_bins(column, everything):
        ends = np.searchsorted(row, np.arange(n + 1))
        out += [bins[a:b].astype(np.uint32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return pa.array(out, pa.binary())


def exchange(groups: tuple[tuple[str, ...], ...]) -> Callable[[str], str]:
    """Function that puts the next member of its set in place of each group word."""
    following = {a: b for members in groups for a, b in zip(members, members[1:] + members[:1])}
    if not following:
        return lambda text: text
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, sorted(following))) + r")\b", re.IGNORECASE)
    return lambda text: pattern.sub(lambda m: following.get(m[0].lower(), m[0]), text)


@dataclass
class ToxicityModel:
    """One weight for each bin, zero for those without influence, and the constant term."""

    weights: np.ndarray
    constant: float

    def score(self, column: pa.Array) -> np.ndarray:
        total, used = np.full(len(column), self.constant), self.weights != 0
        for first, n, row, bins in found_bins(column, used):
            total[first:first + n] += np.bincount(row, self.weights[bins], n)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def minimise(slope: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int) -> np.ndarray:
    """Least point of a smooth convex function by the limited-memory BFGS method; ``slope`` gives value and gradient."""
    value, gradient = slope(x)
    changes: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.linalg.norm(gradient) <= 1e-4 * max(1.0, np.linalg.norm(x)):
            break
        way, parts = -gradient, []
        for dx, dg in reversed(changes):
            parts.append((dx @ way) / (dx @ dg))
            way = way - parts[-1] * dg
        if changes:
            dx, dg = changes[-1]
            way = way * (dx @ dg) / (dg @ dg)
        else:
            way = way / max(1.0, np.linalg.norm(gradient))
        for (dx, dg), part in zip(changes, reversed(parts)):
            way = way + (part - (dg @ way) / (dx @ dg)) * dx
        length = 1.0
        while True:
            new_value, new_gradient = slope(x + length * way)
            if new_value <= value + 1e-4 * length * (gradient @ way) or length < 1e-3:
                break
            length /= 4
        dx, dg = length * way, new_gradient - gradient
        if dx @ dg > 1e-10:
            changes = [*changes[-7:], (dx, dg)]
        x, value, gradient = x + dx, new_value, new_gradient
    return x


def _packed_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of packed 32-bit numbers."""
    packed = [np.frombuffer(v, np.uint32) for v in column.to_pylist()]
    return np.repeat(np.arange(len(packed)), [len(p) for p in packed]), np.concatenate([np.zeros(0, np.uint32), *packed])


def fit_toxicity(labelled: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                 fairness: float = FAIRNESS) -> ToxicityModel:
    """Fit to rows of ``text`` and ``label`` (0 or 1); other labels are left out, null texts are empty.

    ``fairness`` weighs the penalty on score changes under an exchange of group
    words. Of very many rows the caller should pass a sample. If a class is
    missing every score is the share of label 1, one half without any row.
    """
    swap = exchange(groups)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in texts.slices(batches):
            bins = _rows_of_bins(b["text"])
            before = [t or "" for t in b["text"].to_pylist()]
            after = [swap(t) for t in before]
            other = [i for i, (s, t) in enumerate(zip(before, after)) if s != t]
            swapped = dict(zip(other, _rows_of_bins(pa.array([after[i] for i in other], pa.string())).to_pylist()))
            yield pa.record_batch([b["label"].cast(pa.int32()), bins,
                                   pa.array([swapped.get(i) for i in range(b.num_rows)], pa.binary())],
                                  ["label", "bins", "swapped"])

    rows = texts.settle(labelled.where("label in (0, 1)").select("text", "label")
                        .mapInArrow(featured, "label int, bins binary, swapped binary").repartition(SUMMING_TASKS))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * BINS + 2)
        for b in batches:
            label = b["label"].to_numpy()
            row, bins = _packed_rows(b["bins"])
            total[:-2] += np.bincount(label[row] * np.int64(BINS) + bins, minlength=2 * BINS)
            total[-2:] += np.bincount(label, minlength=2)
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    total = sum((np.frombuffer(r.total) for r in rows.mapInArrow(counted, "total binary").toLocalIterator()),
                np.zeros(2 * BINS + 2))
    clean, toxic = total[-2:]
    if not clean or not toxic:
        return ToxicityModel(np.zeros(BINS), 0.0 if clean == toxic else (-500.0 if clean else 500.0))
    held = total[:-2].reshape(2, BINS)
    share = held.sum(0) / (clean + toxic)
    # Distance between the classes' shares in standard deviations.
    contrast = np.abs(held[1] / toxic - held[0] / clean) / np.sqrt(np.maximum(share * (1 - share), 1e-12)
                                                                   * (1 / clean + 1 / toxic))
    contrast[contrast < LEAST_CONTRAST] = 0
    kept = np.sort(np.argsort(-contrast, kind="stable")[:KEPT_FEATURES])
    kept = kept[contrast[kept] > 0]
    place = np.full(BINS, -1, np.int64)
    place[kept] = np.arange(len(kept))
    width = len(kept)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pick = lambda v: None if v is None else (p := place[np.frombuffer(v, np.uint32)])[p >= 0].astype(np.uint32).tobytes()
        for b in batches:
            yield pa.record_batch([b["label"], *(pa.array([pick(v) for v in b[c].to_pylist()], pa.binary())
                                                 for c in ("bins", "swapped"))], ["label", "bins", "swapped"])

    rows = texts.settle(rows.mapInArrow(chosen, "label int, bins binary, swapped binary"))

    def slope(x: np.ndarray) -> tuple[float, np.ndarray]:
        w, constant = x[:-1], x[-1]

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(width + 2)
            for b in batches:
                label, n = b["label"].to_numpy(), b.num_rows
                row, at = _packed_rows(b["bins"])
                z = constant + np.bincount(row, w[at], n)
                miss = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - label
                out[:-2] += np.bincount(at, miss[row], width)
                out[-2] += miss.sum()
                out[-1] += (np.logaddexp(0, z) - label * z).sum()
                both = b.filter(b["swapped"].is_valid())
                if both.num_rows:
                    (r1, a1), (r2, a2) = _packed_rows(both["bins"]), _packed_rows(both["swapped"])
                    change = np.bincount(r1, w[a1], both.num_rows) - np.bincount(r2, w[a2], both.num_rows)
                    out[:-2] += 2 * fairness * (np.bincount(a1, change[r1], width) - np.bincount(a2, change[r2], width))
                    out[-1] += fairness * (change ** 2).sum()
            yield pa.record_batch([pa.array([out.tobytes()], pa.binary())], ["total"])

        total = sum(np.frombuffer(r.total) for r in rows.mapInArrow(summed, "total binary").collect())
        return total[-1] + RIDGE / 2 * (w @ w), total[:-1] + RIDGE * np.r_[w, 0]

    x = minimise(slope, np.r_[np.zeros(width), np.log(toxic / clean)], STEPS)
    weights = np.zeros(BINS)
    weights[kept] = x[:-1]
    return ToxicityModel(weights, float(x[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) to rows with a ``text``; null texts count as empty.

    All other columns pass through; a column of that name is replaced.
    """
    docs = docs.drop("toxicity_score")
    schema = StructType([*docs.schema.fields, StructField("toxicity_score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(shared.value.score(b["text"]))],
                                             [*b.schema.names, "toxicity_score"])

    return docs.mapInArrow(scored, schema)


def corpus_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to labelled documents outside the held-out fold, about MOST_LABELLED of them."""
    usable = (labels.where("toxic in (0, 1)").where(fold(F.col("doc_id"), 3) != 1)
              .groupBy("doc_id").agg(F.max("toxic").alias("label")))
    rate = min(1.0, MOST_LABELLED / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(rate * (1 << 20)))
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Probability of toxicity for every document, and the decision at ``threshold``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = corpus_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs.withColumn("held_out", fold(F.col("doc_id"), 3) == 1), model).select(
        "doc_id", "held_out", F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= threshold).cast("int").alias("predicted"))
