"""Curated history stored by series, so that jobs over each series' weeks need no shuffle.

Rows are bucketed on the series key and sorted by week. Every job that groups or
windows by series then reads its buckets in place. Each write is a new version;
readers take the newest finished one, registered as a table in their session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import SERIES_KEYS
from . import snapshots

BUCKETS = 200


def _name(path: str) -> str:
    return "series_" + path.rsplit("v=", 1)[1].replace("-", "_").lower()


def write_series_table(history: DataFrame, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Store ``history`` (one row per series and week) as a new version and return it as stored.

    Choose ``buckets`` so that one of them fits a task: at least the table's size over 200 MB."""
    path = snapshots.new_version_path(f"{root.rstrip('/')}/buckets={buckets}")
    (history.repartition(buckets, *SERIES_KEYS).write.bucketBy(buckets, *SERIES_KEYS).sortBy(*SERIES_KEYS, "week")
     .option("path", path).saveAsTable(_name(path)))
    return history.sparkSession.table(_name(path))


def read_series_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame | None:
    """The newest stored version with that many buckets, or None."""
    path = snapshots.latest_version_path(spark, f"{root.rstrip('/')}/buckets={buckets}")
    if path is None:
        return None
    if not spark.catalog.tableExists(_name(path)):
        columns = ", ".join(f"`{c}` {t}" for c, t in spark.read.parquet(path).dtypes)
        keys = ", ".join(SERIES_KEYS)
        spark.sql(f"CREATE TABLE {_name(path)} ({columns}) USING parquet CLUSTERED BY ({keys}) "
                  f"SORTED BY ({keys}, week) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(_name(path))
