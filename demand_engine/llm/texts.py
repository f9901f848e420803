"""Vectorised text handling shared by the corpus operators.

Arrow hands each task its texts as one UTF-8 buffer with offsets. The helpers
here find and hash words over such a buffer with numpy, a few MB at a time, so
no Python object is made per word. Words are runs of bytes other than space
and the control characters 9 to 13; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.session import checkpoint_root

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Texts are handled in pieces of this size; the arrays made of a piece take up to 100 times as much memory.
CHUNK_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    The copy survives lost executors. Spark removes it with the last reference
    when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fold(doc_id: Column, parts: int) -> Column:
    """Stable fold of a document: crc32 of its id's text modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of row ranges of about ``most`` bytes; a longer text comes alone.

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def slices(batches: Iterator[pa.RecordBatch], most: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``most`` bytes of ``text``, so that arrays per word stay small."""
    for b in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(b["text"]), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < b.num_rows:
            last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + most, "right")))
            yield b.slice(first, last - first)
            first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word; words never cross a text's end."""
    gap = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data) + 1, bool)
    before[1:] = gap
    after = np.ones(len(data) + 1, bool)
    after[:-1] = gap
    start = np.flatnonzero(~after & (before | edge))
    end = np.flatnonzero(~before & (after | edge))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        p = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        p[0] = 1
        _powers[base] = np.multiply.accumulate(p)
    return _powers[base][:n]


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hash of the bytes from each start to its end, by default with A-Z lower-cased."""
    data = LOWER[data] if lower else data
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start])


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, grouped by significance so that equal high bytes compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(raw: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(dtype).ravel()
