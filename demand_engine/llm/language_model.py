"""Katz backoff language model over word pairs, trained and applied in one exchange.

A word that followed its predecessor in training has its Good-Turing discounted
share of the predecessor's continuations. The mass that the discount frees goes to
all other words in proportion to their own probability, with a weight that makes
the sum over all words exactly one. Texts start after a fixed mark and end with an
end token.

Word counts and pair counts live in partitions by hash. Tasks send each partition
the tokens that it can judge, as packed arrays, and get back one sum per document,
so neither text nor probabilities travel. All pairs of a first word meet in one
partition; those of a frequent first word are spread over all partitions, which then
get its sums from a count made before.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm import texts
from demand_engine.llm.texts import fold, pack, read_table, settle, unpack

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: Counts up to this one are discounted.
MOST_DISCOUNTED = 5
#: Words whose counts every task holds; those of rarer words are sent to the partitions that meet them.
MOST_WORDS = 500_000
#: First words with more pairs than this part of a partition's fair share are spread over all partitions.
SPREAD_ABOVE = 0.25

# Kinds of rows that a partition gets.
_TEXTS, _RARE, _TRAINING, _HELD_OUT, _WORDS, _COUNTS = range(6)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word hash, row) of every token, an end token after each text."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for first, data, offsets in texts.chunks(column):
        start, end, row = texts.words(data, offsets)
        count = np.bincount(row, minlength=len(offsets) - 1) + 1
        h = np.full(count.sum(), END)
        h[np.arange(len(row)) + row] = texts.word_hashes(data, start, end)
        found.append((h, first + np.repeat(np.arange(len(count)), count)))
    return tuple(np.concatenate(c) for c in zip(*found))


def contexts(h: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The token before each one, START at the beginning of a text."""
    context = np.r_[START, h[:-1]][:len(h)]
    context[np.r_[True, row[1:] != row[:-1]][:len(h)]] = START
    return context


def discounts(times: np.ndarray) -> np.ndarray:
    """Factor on each count 0 .. MOST_DISCOUNTED + 1 by Good-Turing, from the number of items seen 1, 2, ... times.

    Where the numbers are too few or uneven for a factor between 0 and 1, half a
    count is taken off instead.
    """
    r = np.arange(1, MOST_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        high = (MOST_DISCOUNTED + 1) * times[MOST_DISCOUNTED] / times[0]
        d = ((r + 1) * times[1:] / times[:-1] / r - high) / (1 - high)
    d = np.where((d > 0) & (d < 1), d, 1 - 0.5 / r)
    return np.r_[0.0, d, 1.0]


def _times(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)[1:MOST_DISCOUNTED + 2]


def pair_scores(context: np.ndarray, word: np.ndarray, training: np.ndarray, own: np.ndarray,
                factors: np.ndarray, spread: np.ndarray | None = None) -> np.ndarray:
    """log10 P(word | context) of every token, learnt from those marked as training.

    ``own`` is each word's own probability and ``factors`` the discounts of pair counts.
    All tokens of a context must be given together, but for those in ``spread`` (see
    ``spread_contexts``), of which all tokens of a pair are enough.
    """
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    new_context = np.r_[True, context[1:] != context[:-1]][:len(order)]
    first = np.flatnonzero(new_context | np.r_[True, word[1:] != word[:-1]][:len(order)])
    count = np.add.reduceat(training[order].astype(np.int64), first)
    own = own[order][first]
    starts = np.flatnonzero(new_context[first])
    of = np.cumsum(new_context[first]) - 1
    whole = lambda values, name: np.add.reduceat(values, starts)[of]
    if spread is not None and len(spread):
        at = np.minimum(np.searchsorted(spread["context"], context[first]), len(spread) - 1)
        elsewhere = spread["context"][at] == context[first]
        whole = lambda values, name: np.where(elsewhere, spread[name][at], np.add.reduceat(values, starts)[of])
    total = whole(count, "total")
    share = factors[np.minimum(count, MOST_DISCOUNTED + 1)] * count / np.maximum(total, 1)
    used = whole(share, "used")
    free = np.maximum(1 - used, 0.5 / (total + 1))  # something is always left for other words
    covered = whole(np.where(count > 0, own, 0), "covered")
    seen = share * (1 - free) / np.where(used > 0, used, 1)
    unseen = own * np.where(total > 0, free / np.maximum(1 - covered, 1e-12), 1)
    out = np.empty(len(order))
    out[order] = np.repeat(np.log10(np.where(count > 0, seen, unseen)), np.diff(np.r_[first, len(order)]))
    return out


def _by_bucket(place: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(buckets + 1))
    for i in np.flatnonzero(np.diff(ends)):
        yield int(i), order[ends[i]:ends[i + 1]]


def _place(h: np.ndarray, buckets: int) -> np.ndarray:
    return ((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def word_table(docs: DataFrame, buckets: int) -> DataFrame:
    """Training counts of all words by partition: (bucket, keys, counts, and sums over them)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in texts.slices(batches):
            keys, counts = np.unique(tokens(b["text"])[0], return_counts=True)
            rows = [(i, pack(keys[at]), pack(counts[at])) for i, at in _by_bucket(_place(keys, buckets), buckets)]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(3)],
                                  ["bucket", "keys", "counts"])

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([unpack(k, np.uint64) for k in rows["keys"]])
        keys, back = np.unique(keys, return_inverse=True)
        counts = np.bincount(back, np.concatenate([unpack(k, np.int64) for k in rows["counts"]])).astype(np.int64)
        return pd.DataFrame({"bucket": [rows.bucket[0]], "keys": [pack(keys)], "counts": [zlib.compress(pack(counts), 1)],
                             "n": [counts.sum()], "times": [_times(counts).tolist()],
                             "at_least": [[int((counts >= 1 << i).sum()) for i in range(48)]]})

    return docs.select("text").mapInArrow(counted, "bucket int, keys binary, counts binary").groupBy("bucket").applyInPandas(
        summed, "bucket int, keys binary, counts binary, n long, times array<long>, at_least array<long>")


def pair_discounts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Discounts of pair counts by Good-Turing, over the pairs of all training texts.

    Each task counts its pairs before they are sent, and a pair goes to the partition of its own hash, so a
    frequent first word is spread over all of them. Counts that are not discounted need not be exact.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in texts.slices(batches):
            h, row = tokens(b["text"])
            keys, counts = np.unique(texts.mix(texts.mix(contexts(h, row)) + h), return_counts=True)
            counts = np.minimum(counts, MOST_DISCOUNTED + 1).astype(np.uint8)
            # The partition tells the highest bits; the five lowest bytes tell its pairs apart.
            rows = [(i, pack(keys[at])[:5 * len(at)], pack(counts[at])) for i, at in _by_bucket(_place(keys, buckets), buckets)]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(3)],
                                  ["bucket", "keys", "counts"])

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([unpack(k + bytes(len(k) // 5 * 3), np.uint64) for k in rows["keys"]])
        counts = np.concatenate([unpack(c, np.uint8) for c in rows["counts"]])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return pd.DataFrame({"times": [_times(np.add.reduceat(counts[order].astype(np.int64), first)).tolist()]})

    times = docs.select("text").mapInArrow(counted, "bucket int, keys binary, counts binary").groupBy("bucket").applyInPandas(
        summed, "times array<long>").agg(*[F.sum(F.col("times")[i]) for i in range(MOST_DISCOUNTED + 1)]).first()
    return discounts(np.array([x or 0 for x in times]))


def spread_contexts(docs: DataFrame, vocabulary: DataFrame, frequent: np.ndarray, totals: np.ndarray,
                    own_share: Callable[[np.ndarray], np.ndarray], factors: np.ndarray, buckets: int) -> np.ndarray:
    """What scores need to know of frequent contexts as a whole, by context.

    ``total`` training tokens follow it, ``used`` is their share after discounts and
    ``covered`` the sum of the own probabilities of all words among them. Pairs are counted in each task
    and summed in the partition of their second word, which knows how frequent that word is.
    """
    out = np.zeros(len(frequent), [("context", np.uint64), ("total", float), ("used", float), ("covered", float)])
    out["context"], out["total"], out["used"] = frequent, totals, 1.0
    if not len(out):
        return out

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in texts.slices(batches):
            h, row = tokens(b["text"])
            context = contexts(h, row)
            number = np.minimum(np.searchsorted(frequent, context), len(frequent) - 1)
            chosen = np.flatnonzero(frequent[number] == context)
            word, number = h[chosen], number[chosen].astype(np.int32)
            order = np.lexsort((word, number))
            word, number = word[order], number[order]
            new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (number[1:] != number[:-1])][:len(word)])
            count = np.diff(np.r_[new, len(word)]).astype(np.int32)
            word, number = word[new], number[new]
            rows = [(i, pack(word[at]), pack(number[at]), pack(count[at])) for i, at in _by_bucket(_place(word, buckets), buckets)]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(4)],
                                  ["bucket", "word", "context", "count"])

    def summed(pairs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(pairs):
            return pd.DataFrame({"context": [], "removed": [], "covered": []})
        word, context, count = (np.concatenate([unpack(x, t) for x in pairs[n]]) for n, t in
                                (("word", np.uint64), ("context", np.int32), ("count", np.int32)))
        order = np.lexsort((word, context))
        word, context = word[order], context[order]
        new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (context[1:] != context[:-1])])
        count, word, context = np.add.reduceat(count[order].astype(np.int64), new), word[new], context[new]
        keys, counts = unpack(known["keys"][0], np.uint64), unpack(zlib.decompress(known["counts"][0]), np.int64)
        own = own_share(counts[np.searchsorted(keys, word)])
        removed = (1 - factors[np.minimum(count, MOST_DISCOUNTED + 1)]) * count
        found = np.unique(context)
        return pd.DataFrame({"context": found, "removed": np.bincount(context, removed)[found],
                             "covered": np.bincount(context, own)[found]})

    pairs = docs.select("text").mapInArrow(counted, "bucket int, word binary, context binary, count binary")
    sums = (pairs.groupBy("bucket").cogroup(vocabulary.select("bucket", "keys", "counts").groupBy("bucket"))
            .applyInPandas(summed, "context int, removed double, covered double")
            .groupBy("context").agg(F.sum("removed").alias("removed"), F.sum("covered").alias("covered")).toPandas())
    at = sums.context.to_numpy(np.int64)
    out["used"][at] = 1 - sums.removed.to_numpy() / out["total"][at]
    out["covered"][at] = sums.covered.to_numpy()
    return out


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    ``docs`` has doc_id (a whole number) and text. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability by smoothed word counts) and score (by the model) for each row.
    Null texts count as empty: they have the end token only.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    vocabulary = settle(word_table(docs.where(~F.col("held_out")), buckets))
    pair_factors = pair_discounts(docs.where(~F.col("held_out")), buckets)
    sums = vocabulary.agg(F.sum("n"), *[F.sum(F.col("times")[i]) for i in range(MOST_DISCOUNTED + 1)],
                          *[F.sum(F.col("at_least")[i]) for i in range(48)]).first()
    total, times, at_least = sums[0] or 0, np.array([x or 0 for x in sums[1:MOST_DISCOUNTED + 2]]), sums[MOST_DISCOUNTED + 2:]
    distinct = at_least[0] or 0
    least = next(1 << i for i in range(48) if (at_least[i] or 0) <= MOST_WORDS)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for keys, counts in zip(b["keys"].to_pylist(), b["counts"].to_pylist()):
                keys, counts = unpack(keys, np.int64), unpack(zlib.decompress(counts), np.int64)
                yield pa.record_batch([pa.array(keys[counts >= least]), pa.array(counts[counts >= least])], ["k", "c"])

    table = vocabulary.select("keys", "counts").mapInArrow(frequent, "k long, c long").toPandas()
    keys, counts = table.k.to_numpy(np.int64).view(np.uint64), table.c.to_numpy(np.int64)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    factors, r = discounts(times), np.arange(1, MOST_DISCOUNTED + 1)
    used = (total - (r * (1 - factors[r]) * times[:-1]).sum()) / max(total, 1)
    free = max(1 - used, 0.5 / (total + 1))

    def own_share(c: np.ndarray) -> np.ndarray:
        """A word's own probability by its training count; all unknown words together have what is free."""
        share = factors[np.minimum(c, MOST_DISCOUNTED + 1)] * c / max(total, 1)
        return np.where(c > 0, share * (1 - free) / (used or 1), free)

    # Every word but the end token is followed by one token, and so is every start.
    often = np.flatnonzero(counts > SPREAD_ABOVE * total / buckets)
    first_words = np.where(keys[often] == END, START, keys[often])
    often, first_words = often[np.argsort(first_words)], np.sort(first_words)
    spread = spread_contexts(docs.where(~F.col("held_out")), vocabulary, first_words, counts[often], own_share, pair_factors,
                             buckets)

    def pair_place(context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Partition that judges a pair: that of its context, or of the pair itself where the context is spread."""
        if len(first_words):
            at = np.minimum(np.searchsorted(first_words, context), len(first_words) - 1)
            context = np.where(first_words[at] == context, texts.mix(texts.mix(context) + word), context)
        return _place(context, buckets)

    # Pairs carry 32 bits of a word's hash; its partition and context are known besides.
    short = (keys >> np.uint64(32)).astype(np.uint32)
    model = spark.sparkContext.broadcast((keys, counts, short, own_share(counts)))
    base = lambda c: np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rarer words by their partition, with the partitions of the contexts that they follow."""
        keys = model.value[0]
        for b in texts.slices(batches):
            h, row = tokens(b["text"])
            rare = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, h), len(keys) - 1)] != h) if len(keys) else np.arange(len(h))
            word, to = h[rare], pair_place(contexts(h, row)[rare], h[rare])
            order = np.lexsort((to, word))
            word, to = word[order], to[order]
            new = np.r_[True, (word[1:] != word[:-1]) | (to[1:] != to[:-1])][:len(word)]
            word, to = word[new], to[new]
            rows = [(i, pack(word[at]), pack(to[at])) for i, at in _by_bucket(_place(word, buckets), buckets)]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(3)],
                                  ["bucket", "word", "to"])

    def answered(questions: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(questions) and len(known):
            keys, counts = unpack(known["keys"][0], np.uint64), unpack(zlib.decompress(known["counts"][0]), np.int64)
            word = np.concatenate([unpack(x, np.uint64) for x in questions["word"]])
            to = np.concatenate([unpack(x, np.int32) for x in questions["to"]])
            at = np.minimum(np.searchsorted(keys, word), len(keys) - 1)
            real = keys[at] == word
            pairs = np.unique(np.stack([to[real], at[real]], 1), axis=0)
            for i, rows in _by_bucket(pairs[:, 0], buckets):
                at = pairs[rows, 1]
                out.append((i, _COUNTS, 0, 0, pack((keys[at] >> np.uint64(32)).astype(np.uint32)), pack(counts[at]), b"", b""))
        return pd.DataFrame(out, columns=["bucket", "kind", "block", "n", "a", "b", "c", "d"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, _, _ = model.value
        for number, b in enumerate(texts.slices(batches)):
            block, n = TaskContext.get().partitionId() << 32 | number, b.num_rows
            h, row = tokens(b["text"])
            out = np.asarray(b["held_out"].to_pylist(), bool)
            at = np.minimum(np.searchsorted(keys, h), max(len(keys) - 1, 0))
            known = keys[at] == h if len(keys) else np.zeros(len(h), bool)
            rows = [(block % buckets, _TEXTS, block, n, pack(b["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)),
                     pack(np.bincount(row, minlength=n)), pack(np.bincount(row[known], minlength=n)),
                     pack(np.bincount(row[known], base(counts[at[known]]) if known.any() else None, n).astype(float)))]
            rare, rare_row = h[~known], row[~known].astype(np.int32)
            for i, at in _by_bucket(_place(rare, buckets), buckets):
                at = at[np.argsort(rare[at])]
                rows.append((i, _RARE, block, n, pack(rare[at]), pack(rare_row[at]), b"", b""))
            context = contexts(h, row)
            place = pair_place(context, h)
            # A partition needs all tokens of its pairs, those to learn from and those to judge.
            for kind, chosen in ((_TRAINING, np.flatnonzero(~out[row])), (_HELD_OUT, np.flatnonzero(out[row]))):
                for i, at in _by_bucket(place[chosen], buckets):
                    at = chosen[at]
                    at = at[np.lexsort((h[at], context[at]))]
                    new = np.flatnonzero(np.r_[True, context[at][1:] != context[at][:-1]])
                    rows.append((i, kind, block, n, pack(context[at][new]), pack(np.diff(np.r_[new, len(at)]).astype(np.int32)),
                                 pack((h[at] >> np.uint64(32)).astype(np.uint32)), pack(row[at].astype(np.int32))))
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                [pa.int32(), pa.int32(), pa.int64(), pa.int32()] + [pa.binary()] * 4)],
                ["bucket", "kind", "block", "n", "a", "b", "c", "d"])

    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        out, kinds = [], {k: part for k, part in rows.groupby("kind")}
        for r in kinds.get(_TEXTS, rows[:0]).itertuples():
            out.append((r.block, r.a, r.b, r.c, r.d, None))
        if _RARE in kinds:
            known = kinds.get(_WORDS)
            keys = unpack(known.a.iloc[0], np.uint64) if known is not None else np.zeros(1, np.uint64)
            counts = unpack(zlib.decompress(known.b.iloc[0]), np.int64) if known is not None else np.zeros(1, np.int64)
            for r in kinds[_RARE].itertuples():
                h, row = unpack(r.a, np.uint64), unpack(r.b, np.int32)
                at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
                c = np.where(keys[at] == h, counts[at], 0)
                out.append((r.block, None, None, pack(np.bincount(row[c > 0], minlength=r.n)),
                            pack(np.bincount(row, base(c), r.n)), None))
        pairs = [r for k in (_TRAINING, _HELD_OUT) for r in kinds.get(k, rows[:0]).itertuples()]
        if pairs:
            context = np.concatenate([np.repeat(unpack(r.a, np.uint64), unpack(r.b, np.int32)) for r in pairs])
            words = [unpack(r.c, np.uint32) for r in pairs]
            ends = np.cumsum([len(w) for w in words])
            training = np.repeat([r.kind == _TRAINING for r in pairs], [len(w) for w in words])
            words = np.concatenate(words)
            _, _, short, own = model.value
            at = np.minimum(np.searchsorted(short, words), max(len(short) - 1, 0))
            p = np.where(short[at] == words, own[at], free) if len(short) else np.full(len(words), free)
            if _COUNTS in kinds:
                rarer = np.concatenate([unpack(x, np.uint32) for x in kinds[_COUNTS].a])
                order = np.argsort(rarer)
                rarer, share = rarer[order], own_share(np.concatenate([unpack(x, np.int64) for x in kinds[_COUNTS].b])[order])
                rest = np.flatnonzero(p == free)
                at = np.minimum(np.searchsorted(rarer, words[rest]), len(rarer) - 1)
                p[rest] = np.where(rarer[at] == words[rest], share[at], free)
            scores = pair_scores(context, words, training, p, pair_factors, spread)
            for r, part in zip(pairs, np.split(scores, ends[:-1])):
                out.append((r.block, None, None, None, None,
                            pack(np.bincount(unpack(r.d, np.int32), part, r.n).astype(np.float32))))
        return pd.DataFrame(out, columns=["block", "doc_id", "n_tokens", "n_known", "base", "score"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total_of = lambda name, kind: reduce(np.add, [unpack(x, kind).astype(np.float64 if kind != np.int64 else kind)
                                                      for x in sorted(rows[name].dropna())])
        return pd.DataFrame({"doc_id": total_of("doc_id", np.int64), "n_tokens": total_of("n_tokens", np.int64),
                             "n_known": total_of("n_known", np.int64), "base_score": total_of("base", np.float64),
                             "score": total_of("score", np.float32)})

    known = vocabulary.select("bucket", F.lit(_WORDS).alias("kind"), F.lit(0).cast("long").alias("block"),
                              F.lit(0).alias("n"), "keys", "counts", F.lit(b"").alias("c"), F.lit(b"").alias("d"))
    rows = "bucket int, kind int, block long, n int, a binary, b binary, c binary, d binary"
    if least > 1:
        questions = docs.select("text").mapInArrow(asked, "bucket int, word binary, to binary")
        known = known.union(questions.groupBy("bucket").cogroup(vocabulary.select("bucket", "keys", "counts").groupBy("bucket"))
                            .applyInPandas(answered, rows))
    parts = (docs.mapInArrow(sent, rows).union(known).groupBy("bucket")
             .applyInPandas(judged, "block long, doc_id binary, n_tokens binary, n_known binary, base binary, score binary"))
    return parts.groupBy("block").applyInPandas(
        added, "doc_id long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline score of every document; a fifth of them is held out from training."""
    held_out = fold(F.col("doc_id"), 5) == 1
    return score_texts(read_table(spark, data_dir, "documents"), held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
