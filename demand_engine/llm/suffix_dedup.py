"""Removal of long repeated byte strings by a distributed suffix sort.

A string of ``length`` bytes counts as repeated if it starts anywhere else in the
corpus; every byte that a repeated string covers goes, in all places.

Only sampled suffixes are sorted. Every start has a sampling point, the smallest
hashed 8-gram of the next bytes, which equal strings have at the same distance.
A start's string is repeated exactly if another sampling point has the same bytes
from the start to the string's end.

1. Fingerprints of the bytes after each sampling point show which points can have
   a partner; points whose whole surroundings are equal are settled with them.
2. The suffixes of the rest are sorted in each task, exchanged by key range as
   front-coded runs, and merged by a tournament that never compares a known
   prefix again. The shared prefix lengths of neighbours bound the starts that can
   be repeated; those are compared through the bytes before the points.
3. Each document loses the covered bytes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from demand_engine.llm import texts
from demand_engine.llm.merging import decode_run, encode_run, merge_runs
from demand_engine.llm.texts import pack, read_table, settle, unpack

LENGTH = 400
SPLIT_BYTES = 24
_GRAM = 8

# What a sampling point's starts are: repeated for certain, to be decided, or only there to compare with.
REPEATED, OPEN, WITNESS = 0, 1, 2
POINTS = "doc long, low int, high int, point int, state int"


def _reach(length: int) -> int:
    """Starts look for their sampling point in so many positions; a power of two."""
    return 1 << ((length - _GRAM) * 2 // 3).bit_length() - 1


def sampling_points(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, last start, point) for each run of starts with one sampling point."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    reach = _reach(length)
    code = data[:-7].astype(np.uint64)
    for i in range(1, _GRAM):
        code |= data[i:len(data) - 7 + i].astype(np.uint64) << np.uint64(8 * i)
    least = (texts.mix(code) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(code), dtype=np.uint64)
    step = 1
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    last = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    count = last - offsets[:-1]
    row = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    point = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (point[1:] != point[:-1]) | (row[1:] != row[:-1])][:len(row)])
    return row[new], start[new], start[np.r_[new[1:], len(row)] - 1] if len(row) else start, point[new]


def _states(keys: np.ndarray, wholes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State of each sorted point by its fingerprints (-1: it needs nothing more), and which ones serve as witness.

    ``known`` points are repeated already. Of equal points one is enough to compare others with.
    """
    new_key = np.r_[True, keys[1:] != keys[:-1]]
    new_whole = new_key | np.r_[True, wholes[1:] != wholes[:-1]]
    size = lambda new: np.diff(np.r_[np.flatnonzero(new), len(new)])
    kinds = np.add.reduceat(new_whole.astype(np.int64), np.flatnonzero(new_key))
    mixed = np.repeat(kinds > 1, size(new_key))
    repeated = np.repeat(size(new_whole) > 1, size(new_whole)) | known
    return np.where(repeated, REPEATED, np.where(mixed, OPEN, -1)), new_whole & mixed & repeated


def find_points(docs: DataFrame, length: int) -> DataFrame:
    """Sampling points that have a partner, with their state; ``docs`` has doc (a key) and text."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["key", "whole", "doc", "low", "high", "point", "known"]

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            ids = b["doc"].to_numpy()
            for first, data, offsets in texts.chunks(b["text"]):
                row, low, high, point = sampling_points(data, offsets, length)
                h = texts.word_hashes(data, np.r_[point, low], np.r_[point + length - _reach(length) + 1, high + length],
                                      lower=False)
                shape = texts.mix(((point - low) << 20 | (high - low)).astype(np.uint64))
                base = offsets[row]
                found.append((h[:len(point)], h[len(point):] ^ shape, ids[first + row], (low - base).astype(np.int32),
                              (high - base).astype(np.int32), (point - base).astype(np.int32)))
            if not found:
                continue
            columns = [np.concatenate(c) for c in zip(*found)]
            # Equal points of this batch are settled here; one goes on for the others to meet.
            order = np.lexsort((columns[1], columns[0]))
            columns = [c[order] for c in columns]
            new = np.r_[True, (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1])][:len(order)]
            size = np.diff(np.r_[np.flatnonzero(new), len(new)])
            columns.append((np.repeat(size, size) > 1).astype(np.int8))
            place = (columns[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            settled = ~new
            for part, where in ((0, place), (1, (columns[2].view(np.uint64) % np.uint64(buckets)))):
                chosen = np.flatnonzero(settled == bool(part))
                chosen = chosen[np.argsort(where[chosen], kind="stable")]
                ends = np.searchsorted(where[chosen], np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(ends))
                rows = [[pack(np.ascontiguousarray(c[chosen[ends[i]:ends[i + 1]]])) for i in full] for c in columns]
                yield pa.record_batch([pa.array(full.astype(np.int32)), pa.array(np.full(len(full), part, np.int32)),
                                       *[pa.array(r, pa.binary()) for r in rows]], ["bucket", "settled", *names])

    types = (np.uint64, np.uint64, np.int64, np.int32, np.int32, np.int32, np.int8)

    def matched(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for settled, part in rows.groupby("settled"):
            key, whole, doc, low, high, point, known = (np.concatenate([unpack(x, t) for x in part[n]])
                                                        for n, t in zip(names, types))
            frame = pd.DataFrame({"doc": doc, "low": low, "high": high, "point": point})
            if settled:
                out.append(frame.assign(state=REPEATED))
                continue
            order = np.lexsort((whole, key))
            frame = frame.iloc[order]
            state, witness = _states(key[order], whole[order], known[order] > 0)
            out += [frame.assign(state=state)[state >= 0], frame.assign(state=WITNESS)[witness]]
        return pd.concat(out)

    packed = "bucket int, settled int, " + ", ".join(f"{n} binary" for n in names)
    return docs.mapInArrow(fingerprinted, packed).groupBy("bucket").applyInPandas(matched, POINTS)


def _splitters(docs: DataFrame, parts: int) -> list[bytes]:
    """Short strings that cut the sorted suffixes into about equal ranges."""
    place = F.pmod(F.xxhash64("doc", F.lit(1)), F.greatest(F.length("text"), F.lit(1))).cast("int") + 1
    sample = (docs.where("length(text) > 0").select(F.xxhash64("doc").alias("h"), F.substr("text", place, F.lit(SPLIT_BYTES))
                                                    .alias("s")).orderBy("h").limit(64 * parts).collect())
    strings = sorted(r.s.encode()[:SPLIT_BYTES] for r in sample)
    return sorted({strings[len(strings) * i // parts] for i in range(1, parts)}) if strings else []


def decide_open(docs: DataFrame, points: DataFrame, length: int) -> DataFrame:
    """(doc, low, high): the repeated starts of the open points."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = _splitters(docs, parts)
    wanted = points.where(F.col("state") != REPEATED).groupBy("doc").agg(
        F.collect_list(F.struct("low", "high", "point", "state")).alias("points"))
    names = ["shared", "size", "rests", "lefts", "doc", "low", "high", "point", "state"]

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for doc, text, own in zip(b["doc"].to_pylist(), b["text"].cast(pa.binary()), b["points"].to_pylist()):
                raw = text.as_py()
                for p in own:
                    found.append((raw[p["point"]:p["high"] + length], raw[p["low"]:p["point"]], doc, *p.values()))
            found.sort(key=lambda x: x[0])
            ends = [0, *(bisect_right(found, c, key=lambda x: x[0][:SPLIT_BYTES]) for c in cuts), len(found)]
            rows = []
            for part, (i, j) in enumerate(zip(ends, ends[1:])):
                if i < j:
                    suffixes, lefts, *numbers = zip(*found[i:j])
                    shared, rests = encode_run(suffixes)
                    rows.append((part, np.array(shared, np.int32).tobytes(), np.array([len(r) for r in rests], np.int32)
                                 .tobytes(), b"".join(rests), b"".join(lefts), pack(np.array(numbers[0], np.int64)),
                                 *[pack(np.array(n, np.int32)) for n in numbers[1:]]))
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32())
                                   for i in range(len(names) + 1)], ["part", *names])

    def read(run) -> Iterator[tuple[bytes, int]]:
        ends = np.cumsum(np.frombuffer(run.size, np.int32)).tolist()
        return decode_run(np.frombuffer(run.shared, np.int32).tolist(),
                          (run.rests[i:j] for i, j in zip([0, *ends], ends)))

    def repeated(group: list[tuple]) -> Iterator[tuple[int, int, int]]:
        """Repeated starts of the open points among (bytes before, suffix, longest shared prefix, doc, low, ...)."""
        data = np.frombuffer(b"".join(left + suffix for left, suffix, *_ in group), np.uint8)
        shared, doc, low, high, point, state = (np.array(c) for c in list(zip(*group))[2:])
        begin = np.concatenate([[0], np.cumsum(high - low + length)[:-1]])
        # A start can only be repeated if its string ends within the shared prefix.
        last = np.minimum(high, point + shared - length)
        count = np.maximum(last - low + 1, 0)
        member = np.repeat(np.arange(len(group)), count)
        step = np.arange(len(member)) - np.repeat(np.cumsum(count) - count, count)
        at = begin[member] + step
        strings = texts.word_hashes(data, at, at + length, lower=False)
        _, back, times = np.unique(strings, return_inverse=True, return_counts=True)
        hit = np.flatnonzero((times[back] > 1) & (state[member] == OPEN))
        start = low[member[hit]] + step[hit]
        cut = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(member[hit]) != 0)][:len(hit)])
        for i, j in zip(cut, np.r_[cut[1:], len(hit)]):
            yield int(doc[member[hit[i]]]), int(start[i]), int(start[j - 1])

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        runs = list(rows.itertuples())
        numbers = [tuple(unpack(r.doc, np.int64).tolist() if n == "doc" else unpack(getattr(r, n), np.int32).tolist()
                         for n in names[4:]) for r in runs]
        next_one, left_at = [0] * len(runs), [0] * len(runs)
        out, group, waiting, size = [], [], [], 0
        least = length - _reach(length) + 1

        def close():
            nonlocal size
            if len(group) > 1:
                waiting.extend(group)
                size += sum(len(g[0]) + len(g[1]) for g in group)
            group.clear()
            if size > texts.CHUNK_BYTES:
                out.extend(repeated(waiting))
                waiting.clear()
                size = 0

        for r, suffix, shared in merge_runs([read(r) for r in runs]):
            i = next_one[r]
            next_one[r] += 1
            doc, low, high, point, state = (c[i] for c in numbers[r])
            left = runs[r].lefts[left_at[r]:left_at[r] + point - low]
            left_at[r] += point - low
            if shared < least:
                close()
                shared = 0
            elif shared > group[-1][2]:
                group[-1] = (*group[-1][:2], shared, *group[-1][3:])
            group.append((left, suffix, shared, doc, low, high, point, state))
        close()
        if waiting:
            out.extend(repeated(waiting))
        return pd.DataFrame(out, columns=["doc", "low", "high"])

    packed = "part int, " + ", ".join(f"{n} binary" for n in names)
    return (docs.join(wanted, "doc").select("doc", "text", "points").mapInArrow(sorted_runs, packed)
            .groupBy("part").applyInPandas(merged, "doc long, low int, high int"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take every repeated string of ``length`` bytes out of the texts.

    Adds n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 (of the
    remaining bytes) and kept_text; a character that lost some of its bytes is
    left out of kept_text. Null texts count as empty. Equal rows are copies of
    each other. Other columns pass through, columns of these names are replaced.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")
    docs = docs.drop(*added)
    keyed = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    corpus = keyed.where("text is not null").select(F.col("_doc").alias("doc"), "text")
    points = settle(find_points(corpus, length))
    repeats = points.where(F.col("state") == REPEATED).select("doc", "low", "high").union(
        decide_open(corpus, points, length))
    repeats = repeats.groupBy(F.col("doc").alias("_doc")).agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("_repeats"))
    schema = StructType([*docs.schema.fields, *[StructField(n, LongType()) for n in added[:3]],
                         *[StructField(n, StringType()) for n in added[3:]]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, spans in zip(b["text"].cast(pa.binary()), b["_repeats"]):
                raw, kept, at, removed, runs = text.as_py() or b"", [], 0, 0, 0
                for s in spans.as_py() or ():
                    start, end = s["low"], s["high"] + length
                    if start > at or not runs:
                        kept.append(raw[at:start])
                        runs += 1
                        at = start
                    removed += max(end - at, 0)
                    at = max(at, end)
                kept = b"".join([*kept, raw[at:]])
                rows.append((len(raw), removed, runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            columns = [pa.array([r[i] for r in rows], pa.int64() if i < 3 else pa.string()) for i in range(5)]
            yield pa.RecordBatch.from_arrays([*b.drop_columns(["_doc", "_repeats"]).columns, *columns], schema.names)

    return (keyed.join(repeats, "_doc", "left").select(*docs.columns, "_doc", "_repeats").mapInArrow(cut, schema))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
