"""Near-duplicate join: documents whose word n-gram sets have a high Jaccard similarity.

The join is exact and runs in two steps.

*Tiles.* Two sets with similarity t or more differ in at most (1/t - 1) times the
smaller size. Sizes are cut into bands, and in each band the hash space into
more slices than there can be differences, so similar sets agree in a whole slice.
Sets that agree in a slice get into one tile; most sets agree with no other.
Sets with the same smallest hashes share a tile from the start and stand for one
another there, so a large group of near copies brings few links, not one per set and slice.

*Comparison.* Inside a tile, pairs of fitting size are compared by bitmaps: the
bits in which two parity bitmaps differ bound the overlap from above. What is
left is decided by intersecting the sorted arrays. Pairs that are connected
already need no comparison.

Equal sets count as one node throughout, large tiles are cut into blocks that
meet pairwise, and components are found on the links between nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm import texts
from demand_engine.llm.components import connected_components, local_stars
from demand_engine.llm.texts import pack, read_table, settle, unpack

BITS = 4096
#: Slice keys that are looked at together. Within them, sets that agree in several slices are linked only once.
BUCKET_KEYS = 1_000_000
#: Shingles that one side of a comparison task holds.
BLOCK_SHINGLES = 4_000_000
_FACTOR = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes) of the word n-grams of every text with words.

    A text of fewer than ``n`` words has one shingle, the whole sequence.
    """
    for first, data, offsets in texts.chunks(column):
        start, end, row = texts.words(data, offsets)
        h = texts.word_hashes(data, start, end)
        bounds = np.searchsorted(row, np.arange(len(offsets)))
        grams = h[:max(len(h) - n + 1, 0)].copy()
        for i in range(1, n):
            grams = texts.mix(grams * _FACTOR + h[i:len(h) - n + 1 + i])
        for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b - a >= n:
                yield first + r, np.unique(grams[a:b - n + 1])
            elif b > a:
                whole = h[a:a + 1] + np.uint64(b - a)
                for i in range(a + 1, b):
                    whole = texts.mix(whole * _FACTOR + h[i:i + 1])
                yield first + r, whole


def set_hash(shingles: np.ndarray) -> int:
    return int(texts.mix(texts.mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))
               .view(np.int64)[0])


def anchor(shingles: np.ndarray) -> int:
    """Names the set's smallest hashes, which most near copies have in common."""
    return set_hash(shingles[:4])


def slice_keys(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """Keys of the set's slices in its own size band and the one below.

    Sets of the given similarity have a key in common: they differ in fewer slices
    than each one keeps. Only the fullest slices are kept, as texts that merely
    share a passage may agree in a slice of one or two shingles.
    """
    size, out = len(shingles), []
    differences = lambda n: int(n * (1 / threshold - 1) + 1e-9)
    own = int(np.log(size) / -np.log(threshold) + 1e-9) if threshold < 1 else 0
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mix(shingles))])
    for band in {own, max(own - 1, 0)} if threshold < 1 else {0}:
        most = differences(threshold ** -(band + 1) + 1) if threshold < 1 else 0
        slices = int(1.3 * (most + 1)) + 2 if most else 1
        ends = np.searchsorted((shingles >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32), np.arange(slices + 1))
        held = np.diff(ends)
        filled = np.flatnonzero(held >= np.sort(held)[::-1][min(most, differences(size))])
        place = texts.mix((filled + (band << 32) + 1).astype(np.uint64))
        out.append(texts.mix(sums[ends[filled + 1]] - sums[ends[filled]] + place))
    return np.concatenate(out)


def similar_pairs(sets: list[np.ndarray], side: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that connect all sets of the given similarity; ``side`` 0 and 1 are only compared with each other,
    2 with all."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    bitmap = np.zeros((len(sets), BITS // 64), np.uint64)
    for i, s in enumerate(sets):
        odd = np.bincount((s >> np.uint64(20) & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
        bitmap[i] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    size, side, bitmap = size[order], side[order], bitmap[order]
    group, links = np.arange(len(sets)), []
    # overlap >= t * union  <=>  overlap >= t / (1 + t) * (a + b)
    share = threshold / (1 + threshold)
    for i in range(1, len(sets)):
        low = np.searchsorted(size, threshold * size[i] - 1e-6)
        differ = np.bitwise_count(bitmap[low:i] ^ bitmap[i]).sum(1, dtype=np.int64)
        total = size[low:i] + size[i]
        fit = low + np.flatnonzero(((total - differ) / 2 >= share * total - 1e-6) & (group[low:i] != group[i])
                                   & ((side[low:i] != side[i]) | (side[i] == 2)))
        for j in fit[::-1]:
            if group[i] == group[j]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            both = len(np.intersect1d(a, b, assume_unique=True))
            if both >= threshold * (len(a) + len(b) - both) - 1e-9:
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
    return links


def jaccard_groups(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of near duplicates: (doc_id, n_shingles, component_id), a row for each row of ``docs``.

    ``docs`` has doc_id (a whole number) and text. Words are lower-cased A-Z.
    component_id is the smallest doc_id that links reach, the document's own if
    there are none. Null texts and texts without words have no shingles and no
    links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size, node, near = np.zeros((3, b.num_rows), np.int64)
            for row, s in shingle_sets(b["text"], n):
                size[row], node[row], near[row] = len(s), set_hash(s), anchor(s)
            yield pa.record_batch([b["doc_id"], *map(pa.array, (size, node, near))], ["doc_id", "n_shingles", "node", "anchor"])

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = {set_hash(s): (anchor(s), slice_keys(s, threshold)) for _, s in shingle_sets(b["text"], n)}
            keys = np.concatenate([np.zeros(0, np.uint64), *(k for _, k in sets.values())])
            anchors = np.repeat(np.array([a for a, _ in sets.values()], np.int64), [len(k) for _, k in sets.values()])
            bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.lexsort((keys, anchors, bucket))
            keys, anchors, bucket = keys[order], anchors[order], bucket[order]
            once = np.r_[True, (keys[1:] != keys[:-1]) | (anchors[1:] != anchors[:-1])][:len(keys)]
            keys, anchors, bucket = keys[once], anchors[once], bucket[once]
            # An anchor is written once for all its keys in a bucket.
            run = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (bucket[1:] != bucket[:-1])][:len(keys)])
            held = np.diff(np.r_[run, len(keys)]).astype(np.uint32)
            ends = np.searchsorted(bucket, np.arange(buckets + 1))
            runs = np.searchsorted(run, ends)
            full = np.flatnonzero(np.diff(ends))
            yield pa.record_batch([pa.array(full.astype(np.int32)),
                                   pa.array([pack(keys[ends[i]:ends[i + 1]]) for i in full], pa.binary()),
                                   pa.array([pack(anchors[run[runs[i]:runs[i + 1]]]) for i in full], pa.binary()),
                                   pa.array([pack(held[runs[i]:runs[i + 1]]) for i in full], pa.binary())],
                                  ["bucket", "keys", "anchors", "held"])

    def agreeing(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([unpack(k, np.uint64) for k in rows["keys"]])
        anchors = np.concatenate([np.repeat(unpack(k, np.int64), unpack(h, np.uint32))
                                  for k, h in zip(rows["anchors"], rows["held"])])
        order = np.lexsort((anchors, keys))
        keys, anchors = keys[order], anchors[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        least = np.repeat(anchors[first], np.diff(np.r_[first, len(keys)]))
        return pd.DataFrame(dict(zip("ab", local_stars(anchors, least))))

    sets = settle(docs.mapInArrow(measured, "doc_id long, n_shingles long, node long, anchor long"))
    keys = sets.where("n_shingles > 0").agg(F.sum(2 + 2 * (1 / threshold - 1) * F.col("n_shingles"))).first()[0] or 0
    buckets = max(1, math.ceil(keys / BUCKET_KEYS))
    tiles = connected_components(docs.select("text").mapInArrow(sliced, "bucket int, keys binary, anchors binary, held binary")
                                 .groupBy("bucket").applyInPandas(agreeing, "a long, b long"))
    known = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least_id"),
                                                             F.first("n_shingles").alias("n_shingles"),
                                                             F.first("anchor").alias("anchor"))
    placed = known.join(tiles.withColumnRenamed("node", "anchor"), "anchor", "left").select(
        "node", "least_id", "n_shingles", F.coalesce("component", "anchor").alias("tile"))
    members = settle(placed.join(placed.groupBy("tile").count().where("count > 1").select("tile"), "tile"))
    linked = connected_components(_compare(docs, members, n, threshold))
    known = known.drop("anchor")
    least = linked.join(known, "node").groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = known.join(linked, "node", "left").join(least, "component", "left").select(
        "node", F.coalesce("component_id", "least_id").alias("component_id"))
    return sets.join(found.withColumn("some", F.lit(True)), (sets.node == found.node) & (sets.n_shingles > 0), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _compare(docs: DataFrame, members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links (a, b) between the nodes of each tile; one document per node brings the shingles."""
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    shared = max(1, total // BLOCK_SHINGLES * 4)
    tiles = members.groupBy("tile").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(tiles, "tile").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    chosen = members.select(F.col("least_id").alias("doc_id"), "node", "tile", "block", "blocks")
    chosen = docs.join(chosen, "doc_id").select("node", "tile", "block", "blocks", "text")

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, sets = [], []
            nodes = b["node"].to_pylist()
            for row, s in shingle_sets(b["text"], n):
                if set_hash(s) == nodes[row]:  # a repeated id may have another text
                    rows.append(row)
                    sets.append(pack(s))
            kept = b.take(pa.array(rows, pa.int64())).drop_columns("text")
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.binary())], [*kept.schema.names, "shingles"])

    # Small tiles share tasks; the blocks of a large one meet pairwise.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = (chosen.mapInArrow(gathered, "node long, tile long, block long, blocks long, shingles binary")
            .withColumn("other", other)
            .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("tile"), F.lit(shared)))
                        .otherwise(F.xxhash64("tile", F.least("block", "other"), F.greatest("block", "other")))))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, tile in rows.drop_duplicates(["tile", "node"]).groupby("tile"):
            nodes, block = tile.node.to_numpy(), tile.block.to_numpy()
            side = np.full(len(tile), 2) if (block == block[0]).all() else (block != block.min()).astype(int)
            sets = [unpack(s, np.uint64) for s in tile.shingles]
            out += [(nodes[i], nodes[j]) for i, j in similar_pairs(sets, side, threshold)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return rows.groupBy("task").applyInPandas(compared, "a long, b long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), n=3, threshold=0.9)
