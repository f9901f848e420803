"""The relational alert store: users, rules and the notification outbox.

Two backends share one interface. ``JdbcAlertStore`` reads and appends
through Spark's JDBC source (partitioned reads on the id column when bounds
are given); ``ParquetAlertStore`` keeps each table as Parquet under a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import SCHEMAS, conform, table_path

STORE_TABLES = ("subscribers", "alert_rules", "notifications")
ID_COLUMNS = {"subscribers": "user_id", "alert_rules": "rule_id", "notifications": "notification_id"}


class AlertStore:
    writable: bool = True

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def append(self, name: str, rows: DataFrame) -> None:
        raise NotImplementedError


class ParquetAlertStore(AlertStore):
    def __init__(self, spark: SparkSession, root: str, writable: bool = True):
        self.spark, self.root, self.writable = spark, root.rstrip("/"), writable

    def read(self, name: str) -> DataFrame:
        return conform(self.spark.read.parquet(table_path(self.root, name)), SCHEMAS[name])

    def append(self, name: str, rows: DataFrame) -> None:
        if not self.writable:
            raise PermissionError(f"{self.root} is read-only")
        rows.write.mode("append").parquet(table_path(self.root, name))


class JdbcAlertStore(AlertStore):
    """JDBC-backed store. ``table_names`` maps our names to the database's tables;
    ``partitions`` and ``bounds`` spread large reads over executors by id range."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 table_names: dict[str, str] | None = None, partitions: int = 1,
                 bounds: dict[str, tuple[int, int]] | None = None):
        self.spark, self.url, self.properties = spark, url, dict(properties)
        self.table_names = table_names or {n: n for n in STORE_TABLES}
        self.partitions, self.bounds = partitions, bounds or {}

    def read(self, name: str) -> DataFrame:
        table = self.table_names[name]
        if self.partitions > 1 and name in self.bounds:
            lo, hi = self.bounds[name]
            df = self.spark.read.jdbc(self.url, table, column=ID_COLUMNS[name], lowerBound=lo,
                                      upperBound=hi, numPartitions=self.partitions,
                                      properties=self.properties)
        else:
            df = self.spark.read.jdbc(self.url, table, properties=self.properties)
        return conform(df, SCHEMAS[name])

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.jdbc(self.url, self.table_names[name], mode="append", properties=self.properties)
