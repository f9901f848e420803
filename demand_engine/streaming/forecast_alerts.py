"""Forecast snapshot files as a stream: evaluate each new run and fill the outbox.

Every micro-batch archives its rows under ``<root>/snapshots/run_id=<run>/batch=<id>``,
re-reads the current rules and owners, and evaluates the runs the batch touched
on all of their rows seen so far (reading only those runs' folders).

A run may arrive in pieces, so its alerts can change. The outbox is a table of
versions keyed by (rule, run): a batch writes the rows that are new or have other
values under ``<root>/outbox/batch=<id>``, and a withdrawal mark for each pair that
no longer fires. Readers take the newest version of each pair. Messages that have
been sent are left as they are. The result is the same however a run is cut into
files and in whatever order they come.

Writes are keyed by batch id and overwritten on replay, and outbox ids are hashes
of (rule, run), so a restart from the checkpoint or a re-delivered file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import alerts as al
from ..sources.tables import SCHEMAS, read_table

OUTBOX_COLUMNS = ["notification_id", "rule_id", "run_id", "user_id", "name", "email", "message",
                  "is_sent", "sent_at"]
OUTBOX_TYPE = ("notification_id bigint, rule_id bigint, run_id bigint, user_id bigint, name string, email string, "
               "message string, is_sent boolean, sent_at timestamp")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_outbox(spark: SparkSession, root: str, before: int | None = None, runs: list[int] | None = None) -> DataFrame:
    """The newest version of each outbox row that has not been withdrawn.

    Optionally as of the batches ``before`` one, and of some ``runs`` only, whose folders alone are read."""
    path = f"{root}/outbox"
    if not _exists(spark, path):
        return spark.createDataFrame([], OUTBOX_TYPE)
    versions = spark.read.schema(f"{OUTBOX_TYPE}, withdrawn boolean, batch bigint").parquet(path)
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    if runs is not None:
        versions = versions.where(F.col("run_id").isin(runs))
    newest = versions.groupBy("notification_id").agg(
        F.max_by(F.struct(*[c for c in versions.columns if c != "batch"]), "batch").alias("_"))
    return newest.select("_.*").where("not withdrawn").drop("withdrawn")


def changed_rows(now: DataFrame, held: DataFrame) -> DataFrame:
    """The versions to write so that an outbox that holds ``held`` comes to hold ``now``."""
    values = ["user_id", "name", "email", "message"]
    row = lambda df, name: df.select("notification_id", F.struct(*OUTBOX_COLUMNS).alias(name))
    both = row(now, "now").join(row(held, "held"), "notification_id", "full")
    same = F.struct(*[f"now.{c}" for c in values]).eqNullSafe(F.struct(*[f"held.{c}" for c in values]))
    return both.where(F.col("now").isNull() | F.col("held").isNull() | ~same).select(
        F.coalesce("now", "held").alias("_"), F.col("now").isNull().alias("withdrawn")).select("_.*", "withdrawn")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, tables_dir: str) -> None:
    (batch.withColumn("batch", F.lit(batch_id))
     .write.partitionBy("run_id", "batch").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(f"{root}/snapshots"))
    # A run is a folder of the archive; by their names, only the folders of these runs are read.
    touched = [r.run_id for r in batch.where("run_id is not null").select("run_id").distinct().collect()]
    fields = SCHEMAS["forecast_snapshots"].fieldNames()
    runs = (spark.read.schema(batch.select(*fields, F.lit(0).cast("bigint").alias("batch")).schema)
            .parquet(f"{root}/snapshots").where(F.col("run_id").isin(touched)).select(*fields))
    rules = al.active_rules_with_owner(read_table(spark, tables_dir, "alert_rules"),
                                       read_table(spark, tables_dir, "subscribers"))
    fired = al.evaluate_rules(rules, al.run_series_values(runs))
    held = read_outbox(spark, root, batch_id, touched)
    # Sent messages stay as they are, and so do stored ones that another job has made.
    ours = held.select("notification_id", F.lit(True).alias("ours"))
    fixed = (read_table(spark, tables_dir, "notifications").join(ours, "notification_id", "left")
             .where("is_sent or ours is null").select("notification_id"))
    held = held.join(fixed, "notification_id", "left_anti")
    (changed_rows(al.new_outbox_rows(fired, fixed), held)
     .write.partitionBy("run_id").mode("overwrite").parquet(f"{root}/outbox/batch={batch_id}"))


def start(spark: SparkSession, source_dir: str, root: str, checkpoint: str, tables_dir: str,
          available_now: bool = True, files_per_trigger: int = 1,
          processing_time: str = "30 minutes") -> StreamingQuery:
    """Start the alert stream over forecast files landing in ``source_dir``.

    ``tables_dir`` holds the rule, user and outbox tables, re-read on every
    trigger. ``available_now`` drains the files present and stops; otherwise
    the stream polls every ``processing_time``.
    """
    stream = (spark.readStream.schema(SCHEMAS["forecast_snapshots"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(spark, df, bid, root, tables_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def outbox(spark: SparkSession, root: str) -> DataFrame:
    """Every outbox row that stands after all batches so far."""
    return read_outbox(spark, root)
