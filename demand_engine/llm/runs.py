"""Periodic runs: stretches of a text that repeat one word sequence over and over.

A run of period q is a pair of equal word sequences, q words apart, that can be
lengthened on neither side. Such maximal pairs are read off the tree of common
prefixes: suffixes are sorted, and neighbours are merged from the longest common
prefix down. Positions that meet at one node have exactly that prefix in common,
so no pair can grow to the right; those with different words on their left can't
grow to the left either. Every set of positions stays in order and knows its
left words, and the copies of a run lie next to each other there.

A pair is a run if its distance is short enough for its length; nothing has to
be extended or compared afterwards. Nodes with prefixes too short for any run
are never visited, and texts without a long repeat are never sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from demand_engine.llm import texts
from demand_engine.llm.texts import mix

_FACTOR = np.uint64(0x8CB92BA72F3D8DD7)
RUNS_TYPE = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def repeating_texts(hashes: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Rows in which some sequence of at least n / 2 words (a power of two) occurs twice."""
    gram, width = mix(hashes + row.astype(np.uint64) * _FACTOR), 1
    while 2 * width <= n:
        gram = mix(gram[:max(len(gram) - width, 0)] * _FACTOR + gram[width:])
        width *= 2
    order = np.argsort(gram)
    same = order[1:][gram[order[1:]] == gram[order[:-1]]]
    return np.unique(row[same])


def sorted_suffixes(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and how many words each has in common with the one before.

    Suffixes end with their text. Words are in the order of their hashes.
    """
    n = len(hashes)
    _, rank = np.unique(mix(hashes + row.astype(np.uint64) * _FACTOR), return_inverse=True)
    # A rank is the number of positions with a smaller prefix; equal prefixes have equal ranks.
    size = np.bincount(rank)
    rank = (np.cumsum(size) - size)[rank].astype(np.int32)
    levels, width, open_ = [rank], 1, np.flatnonzero(size[np.unique(rank, return_inverse=True)[1]] > 1)
    last = np.searchsorted(row, row, "right")
    while len(open_):
        after = open_ + width
        following = np.where(after < last[open_], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((following, rank[open_]))
        place, old, new = open_[order], rank[open_][order], following[order]
        start_old = np.r_[True, old[1:] != old[:-1]]
        start_new = start_old | np.r_[True, new[1:] != new[:-1]]
        at = np.arange(len(place))
        group = np.flatnonzero(start_new)
        shift = np.repeat(group, np.diff(np.r_[group, len(place)])) - np.maximum.accumulate(np.where(start_old, at, 0))
        rank = rank.copy()
        rank[place] = old + shift
        open_ = np.sort(place[np.repeat(np.diff(np.r_[group, len(place)]) > 1, np.diff(np.r_[group, len(place)]))])
        levels.append(rank)
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((a < n) & (b < n))
        equal = inside[levels[level][a[inside]] == levels[level][b[inside]]]
        a[equal] += 1 << level
        b[equal] += 1 << level
        common[1:][equal] += 1 << level
    return order, common


def maximal_pairs(order: list[int], common: list[int], left: list[int], length: int, copies: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, distance) of the maximal pairs that form a run, for suffixes of one branch of the tree.

    Each run comes with its smallest period, and perhaps with multiples of it.
    """
    sets: list[list[int]] = []
    bounds: list[int] = []
    for place, shared in [*zip(order, common), (None, -1)]:
        while bounds and bounds[-1] > shared:
            prefix, few, many = bounds.pop(), sets.pop(), sets.pop()
            if len(few) > len(many):
                few, many = many, few
            widest = prefix // (copies - 1)
            for x in few:
                i = bisect(many, x)
                for y in many[max(i - 1, 0):i + 1]:
                    distance = abs(x - y)
                    if distance <= widest and prefix + distance >= length and left[x] != left[y]:
                        yield min(x, y), prefix + distance, distance
            for x in few:
                insort(many, x)
            sets.append(many)
        if sets and shared >= 0:
            bounds.append(shared)
        sets.append([place])


def find_runs(hashes: np.ndarray, row: np.ndarray, length: int, copies: int) -> np.ndarray:
    """Rows of (text, start, length, period), in this order, of the runs in texts given by word hashes."""
    shortest = -(-length * (copies - 1) // copies)
    chosen = np.flatnonzero(np.isin(row, repeating_texts(hashes, row, shortest)))
    if not len(chosen):
        return np.zeros((0, 4), np.int64)
    hashes, row = hashes[chosen], row[chosen]
    order, common = sorted_suffixes(hashes, row)
    first = np.searchsorted(row, row)
    left = np.r_[np.uint64(0), hashes[:-1]]
    left = np.unique(left, return_inverse=True)[1]
    left[first == np.arange(len(row))] = -1
    left = left.tolist()
    # Branches: neighbours in the order that share enough words.
    starts = np.flatnonzero((common < shortest) & np.r_[common[1:] >= shortest, False])
    ends = np.flatnonzero((common >= shortest) & np.r_[common[1:] < shortest, True]) + 1
    least: dict[tuple[int, int], int] = {}
    for a, b in zip(starts, ends):
        for start, size, period in maximal_pairs(order[a:b].tolist(), [0, *common[a + 1:b].tolist()], left, length, copies):
            least[start, size] = min(period, least.get((start, size), period))
    out = np.array([(s, n, p) for (s, n), p in least.items()], np.int64).reshape(-1, 3)
    out = np.column_stack([row[out[:, 0]], out[:, 0] - first[out[:, 0]], out[:, 1:]])
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def collapsed_texts(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray,
                    runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that a run repeats."""
    first = np.searchsorted(row, runs[:, 0]) + runs[:, 1]
    change = np.zeros(len(start) + 1, np.int64)
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    start, end, row = start[kept], end[kept], row[kept]
    later = np.r_[False, row[1:] == row[:-1]][:len(row)]
    data = data.copy()
    data[start[later] - 1] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start - later] += 1
    edge[end] -= 1
    mask = np.cumsum(edge, dtype=np.int8)[:-1].astype(bool)
    held = np.concatenate([np.zeros(1, np.int64), np.cumsum(mask)])[offsets]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(held.astype(np.int32)), pa.py_buffer(data[mask]))


def collapse_runs(docs: DataFrame, length: int = 24, copies: int = 3) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to rows with a ``text``.

    A run is a stretch of at least ``length`` words and at least ``copies``
    (two or more) times its smallest period, in which words one period apart
    are equal, and which no neighbouring word lengthens. Runs are sorted by
    start and period. ``collapsed_text`` holds the words, joined by one space,
    that no run contains after its first period. Null texts count as empty:
    no runs and no words. All other columns pass through; columns of these two
    names are replaced.
    """
    docs = docs.drop("runs", "collapsed_text")
    schema = StructType([*docs.schema.fields, StructField("runs", RUNS_TYPE),
                         StructField("collapsed_text", StringType())])

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in texts.slices(batches):
            found, short = [np.zeros((0, 4), np.int64)], [pa.array([], pa.string())]
            for at, data, offsets in texts.chunks(b["text"]):
                start, end, row = texts.words(data, offsets)
                runs = find_runs(texts.word_hashes(data, start, end, lower=False), row, length, copies)
                short.append(collapsed_texts(data, offsets, start, end, row, runs))
                found.append(runs + [at, 0, 0, 0])
            found = np.concatenate(found)
            ends = np.searchsorted(found[:, 0], np.arange(b.num_rows + 1)).astype(np.int32)
            parts = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(pa.array(ends), parts),
                                              pa.concat_arrays(short)], [*b.schema.names, "runs", "collapsed_text"])

    return docs.mapInArrow(collapsed, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document with its number of runs, its most repeated run, and digests of all runs and of the rest.

    The most repeated run has the greatest length divided by period; ties go to
    the smallest start, then period. ``docs`` has doc_id and text.
    """
    best = F.expr("""array_sort(runs, (a, b) -> case
        when a.length * b.period <> b.length * a.period then if(a.length * b.period > b.length * a.period, -1, 1)
        when a.start <> b.start then if(a.start < b.start, -1, 1)
        else cast(a.period - b.period as int) end)""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", F.get(best, F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
