"""Benchmark decontamination by the q-gram lemma and banded alignment.

If a text holds a benchmark item of m characters with at most e edits, the two
share at least m + 1 - q (e + 1) q-grams, and their diagonals (position in the
text less position in the item) lie within e of each other. Shared q-grams are
counted in diagonal bands that overlap by half; a band with enough of them is a
region worth aligning. Alignment within the band then decides. Items too short for
that are looked for as they are, from the start of a word to the end of one.

Both sides are compared in lower case with every run of other characters than
letters and digits as one space. The benchmark is indexed in blocks of bounded
size, each sent to the executors once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm import texts
from demand_engine.llm.texts import read_table

Q = 10
EDIT_RATE = 0.08
#: Shorter items (in normalised characters) must match exactly, as whole words.
SHORTEST_ITEM = 32
#: Shared q-grams that are counted at a time.
MOST_SHARED = 4 << 20
BLOCK_BYTES = 16 << 20

_NORMAL = np.array([c if chr(c).isalnum() or c >= 128 else 32 for c in texts.LOWER], np.uint8)
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised bytes of several texts and their new offsets."""
    plain = _NORMAL[data]
    space = plain == 32
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    keep = ~space
    keep[1:] |= ~space[:-1] & ~first[1:-1]
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def _grams(plain: np.ndarray) -> np.ndarray:
    """A 64-bit code for the Q bytes at every position."""
    if len(plain) < Q:
        return np.zeros(0, np.uint64)
    four = plain[:-3] | plain[1:-2].astype(np.uint64) << 8 | plain[2:-1].astype(np.uint64) << 16 \
        | plain[3:].astype(np.uint64) << 24
    eight = four[:-4] | four[4:] << np.uint64(32)
    code = (eight[:len(plain) - Q + 1] ^ eight[Q - 8:] * _FACTOR) * _FACTOR
    return code ^ code >> np.uint64(31)


@dataclass
class ItemIndex:
    """The q-grams of a block of benchmark items, sorted, with their places."""

    ids: list[int]
    items: list[bytes]
    budget: np.ndarray
    codes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    near: np.ndarray
    short: dict[int, dict[bytes, list[int]]]

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> ItemIndex:
        plain = [normalise(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0].tobytes().strip()
                 for _, t in rows]
        kept = [i for i, p in enumerate(plain) if len(p) >= SHORTEST_ITEM]
        short: dict[int, dict[bytes, list[int]]] = {}
        for i, p in enumerate(plain):
            if 0 < len(p) < SHORTEST_ITEM:
                short.setdefault(p.count(b" ") + 1, {}).setdefault(p, []).append(rows[i][0])
        items = [plain[i] for i in kept]
        size = np.array([len(p) for p in items], np.int64)
        grams = [_grams(np.frombuffer(p, np.uint8)) for p in items] or [np.zeros(0, np.uint64)]
        codes = np.concatenate(grams)
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams][:len(items)])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(codes, kind="stable")
        near = np.zeros(1 << 22, bool)
        near[codes >> np.uint64(42)] = True
        # The budget leaves at least one q-gram that any match must share.
        return cls([rows[i][0] for i in kept], items, np.minimum((EDIT_RATE * size).astype(np.int64), (size - Q) // Q),
                   codes[order], item[order], place[order], near, short)


def edits_within(item: bytes, region: bytes) -> int:
    """Fewest edits that turn ``item`` into a part of ``region``, aligned within a band.

    The region has one byte more per diagonal than the item: on the first diagonal the
    item begins at the region's start, on the last one it ends at the region's end.
    """
    if item in region:
        return 0
    text, steps = np.frombuffer(region, np.uint8), np.arange(len(region) - len(item) + 1)
    row = np.zeros(len(steps), np.int64)
    for i, c in enumerate(item):
        new = row + (text[i:i + len(steps)] != c)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``keys`` and the sum of ``times`` of each."""
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
    return keys[new], np.add.reduceat(times[order], new)


def short_matches(plain: np.ndarray, offsets: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, int]]:
    """(row, item id) of the short items in normalised texts; the same pair may come more than once."""
    start, end, row = texts.words(plain, offsets)
    for n, items in index.short.items():
        last = np.arange(n - 1, len(start))
        last = last[row[last] == row[last - n + 1]]
        first = start[last - n + 1]
        known = [np.frombuffer(p, np.uint8) for p in items]
        ends = np.cumsum([len(p) for p in known])
        hashes = texts.word_hashes(np.concatenate(known), ends - [len(p) for p in known], ends, lower=False)
        found = np.isin(texts.word_hashes(plain, first, end[last], lower=False), hashes)
        for s, e, r in zip(first[found], end[last][found], row[last][found]):
            for item in items.get(plain[s:e].tobytes(), ()):
                yield int(r), item


def matches(column: pa.Array, index: ItemIndex) -> list[tuple[int, int, int]]:
    """(row, item id, edits) of every item that a text holds within its edit budget."""
    found: dict[tuple[int, int], int] = {}
    short: set[tuple[int, int]] = set()
    budget = index.budget
    size = np.array([len(p) for p in index.items], np.int64)
    least = np.maximum(size + 1 - Q * (budget + 1), 1)
    for first, data, offsets in texts.chunks(column):
        plain, offsets = normalise(data, offsets)
        if index.short:
            short.update((first + r, item) for r, item in short_matches(plain, offsets, index))
        codes = _grams(plain)
        at = np.flatnonzero(index.near[codes >> np.uint64(42)])
        low, high = (np.searchsorted(index.codes, codes[at], side) for side in ("left", "right"))
        times = high - low
        at, low, times = at[times > 0], low[times > 0], times[times > 0]
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + Q <= offsets[row + 1]
        at, low, times, row = at[inside], low[inside], times[inside], row[inside]
        if not len(at):
            continue
        parts = []
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(times) // MOST_SHARED)) + 1):
            n = times[some]
            entry = np.repeat(low[some] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            item = index.item[entry]
            band = (np.repeat(at[some], n) - index.place[entry] + size.max()) // (budget[item] + 1)
            parts.append(_counted(np.stack([np.tile(np.repeat(row[some], n), 2), np.tile(item, 2),
                                            np.concatenate([band, band - 1])], 1), np.ones(2 * len(item), np.int64)))
        keys, count = parts[0] if len(parts) == 1 else _counted(*map(np.concatenate, zip(*parts)))
        for r, i, b in keys[count >= least[keys[:, 1]]].tolist():
            if found.get((first + r, i)) == 0:
                continue
            # A match stays within the budget of the band's diagonals; bytes outside the text match nothing.
            start = b * (budget[i] + 1) - size.max() - budget[i]
            end = start + 2 * (budget[i] + 1) + 2 * budget[i] + size[i]
            inner = plain[max(offsets[r], start):min(offsets[r + 1], end)].tobytes()
            region = inner.rjust(min(offsets[r + 1], end) - start, b"\0").ljust(end - start, b"\0")
            edits = edits_within(index.items[i], region)
            if edits <= min(budget[i], found.get((first + r, i), budget[i])):
                found[first + r, i] = edits
    return sorted([(r, index.ids[i], e) for (r, i), e in found.items()] + [(r, item, 0) for r, item in short])


def item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of the benchmark's items (item_id, text), each over at most about BLOCK_BYTES of text."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).orderBy("item_id", "text").collect()
        yield ItemIndex.of([(r.item_id, r.text) for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, edits) of documents and the benchmark items that they hold.

    Null and empty texts hold nothing, and items without letters or digits are in no
    text. A document repeated in the table is reported each time.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, edits int"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = matches(b["text"], shared.value)
                yield pa.record_batch([b["doc_id"].take(pa.array([r[0] for r in rows], pa.int64())),
                                       pa.array([r[1] for r in rows], pa.int64()),
                                       pa.array([r[2] for r in rows], pa.int32())], ["doc_id", "item_id", "edits"])

        part = docs.mapInArrow(found, schema)
        result = result.union(part)
    return result


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for block in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keep = np.ones(b.num_rows, bool)
                keep[[r[0] for r in matches(b["text"], shared.value)]] = False
                yield b.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
