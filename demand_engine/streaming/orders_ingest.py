"""Landed weekly order files as a stream, merged into the curated history.

Each micro-batch is split into usable and quarantined rows and written under
``<root>/landed/batch=<id>`` and ``<root>/quarantine/batch=<id>``; a replayed
batch overwrites its own folders. The curated table is the merge of every
landed batch: per series and week the record with the latest ``loaded_at``
(ties to the larger ``row_id``), so late records and revisions replace older
ones whatever order the files arrive in, and re-landed copies change nothing.

While the stream runs, every ``FAN_IN`` batches are merged into one piece, every
``FAN_IN`` such pieces into a larger one, and so on. A read then merges fewer than
``FAN_IN`` pieces of each size, whatever the number of batches, and each record is
rewritten once per size. ``compact`` writes the whole merge as a new snapshot that
records the last batch it holds; readers add the pieces with later batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.history import current_history, nan_to_null_all, split_usable
from ..sources import snapshots
from ..sources.tables import SCHEMAS

#: Pieces of one size that are merged into one of the next.
FAN_IN = 8


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    usable, bad = split_usable(nan_to_null_all(batch))
    usable.write.mode("overwrite").parquet(f"{root}/landed/batch={batch_id}")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
    merge_pieces(batch.sparkSession, root, batch_id)


def merge_pieces(spark: SparkSession, root: str, batch_id: int) -> None:
    """Merge the pieces that ``batch_id`` completes. A replayed batch finds its merged pieces and leaves them."""
    size = FAN_IN
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        target = f"{root}/merged/size={size}/first={first}"
        if not snapshots.finished(spark, target):
            parts = [path for path, lo, hi in pieces(spark, root) if first <= lo and hi <= batch_id + 1]
            staged = f"{target}-{uuid.uuid4().hex}.tmp"
            current_history(_read(spark, parts)).write.parquet(staged)
            snapshots.publish(spark, staged, target)
        size *= FAN_IN


def pieces(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """(path, first batch, end) of the fewest pieces that hold every landed batch, oldest first."""
    found = [(f"{root}/landed/batch={i}", i, i + 1) for i in snapshots.numbered(spark, f"{root}/landed", "batch=")]
    for size in snapshots.numbered(spark, f"{root}/merged", "size=", finished_only=False):
        folder = f"{root}/merged/size={size}"
        found += [(f"{folder}/first={i}", i, i + size) for i in snapshots.numbered(spark, folder, "first=")]
    chosen, end = [], 0
    for path, lo, hi in sorted(found, key=lambda p: (p[1], -p[2])):
        if hi > end:
            chosen.append((path, lo, hi))
            end = hi
    return chosen


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(SCHEMAS["weekly_orders"]).parquet(*paths) if paths else spark.createDataFrame(
        [], SCHEMAS["weekly_orders"])


def start(spark: SparkSession, source_dir: str, root: str, checkpoint: str, file_format: str = "parquet",
          available_now: bool = True, files_per_trigger: int = 1,
          processing_time: str = "5 minutes") -> StreamingQuery:
    """Start ingesting order files from ``source_dir`` with the declared schema."""
    stream = (spark.readStream.schema(SCHEMAS["weekly_orders"])
              .option("maxFilesPerTrigger", files_per_trigger).format(file_format).load(source_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(df, bid, root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _compacted(spark: SparkSession, root: str):
    """The newest compacted snapshot and the last batch id it holds, or ``(None, -1)``."""
    path = snapshots.latest_version_path(spark, f"{root}/curated")
    if path is None:
        return None, -1
    snap = spark.read.schema(SCHEMAS["weekly_orders"]).parquet(path)
    upto = int(spark.read.json(f"{path}/_upto").first()["batch"])
    return snap, upto


def curated(spark: SparkSession, root: str) -> DataFrame:
    """The current record per series and week over everything landed so far."""
    snap, upto = _compacted(spark, root)
    newer = _read(spark, [path for path, _, end in pieces(spark, root) if end > upto + 1])
    return current_history(newer if snap is None else snap.unionByName(newer))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")


def compact(spark: SparkSession, root: str) -> str:
    """Write the curated history as a new snapshot under ``<root>/curated``, noting
    the last landed batch it includes."""
    upto = max((end for _, _, end in pieces(spark, root)), default=0) - 1
    merged = curated(spark, root).select(*SCHEMAS["weekly_orders"].fieldNames())
    stamp = snapshots.new_version_path(f"{root}/curated")
    merged.write.parquet(stamp + ".tmp")
    spark.createDataFrame([(int(upto),)], "batch long").coalesce(1).write.json(f"{stamp}.tmp/_upto")
    snapshots.publish(spark, stamp + ".tmp", stamp)
    return stamp
