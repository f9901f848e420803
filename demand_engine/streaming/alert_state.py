"""Incremental alert state: the two highest forecast weeks of each series,
kept as rows stream in piecemeal and out of order.

State per series holds at most two (week, created_at, value) entries. A row
for a held week revises it when its ``created_at`` is later; a row for a
higher week displaces the lower held week; a row below both held weeks is
dropped. The final state therefore does not depend on arrival order. Each
changed state is emitted and the rules of the changed series are evaluated
in the same micro-batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators import alerts as al
from ..sources.tables import SCHEMAS, read_table

# The per-group functions run in Python workers; shipping this module by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = "w1 int, c1 bigint, v1 double, w2 int, c2 bigint, v2 double"
OUTPUT_SCHEMA = ("center_id bigint, meal_id bigint, last_week int, last double, prev_week int, "
                 "prev double, changed_at timestamp")


def _merge(held: list[tuple], rows: pd.DataFrame) -> list[tuple]:
    """The two highest weeks with their latest values; of equally late ones the first stays."""
    latest = {week: (created, value) for week, created, value in held}
    usable = rows[["week", "created_us", "predicted_orders"]]
    for week, created, value in zip(*(usable[c].tolist() for c in usable)):
        if not any(x is None or x != x for x in (week, created, value)) and (
                week not in latest or created > latest[week][0]):
            latest[week] = (created, value)
    return [(int(w), int(c), float(v)) for w, (c, v) in sorted(latest.items(), reverse=True)[:2]]


def update_state(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    held: list[tuple] = []
    if state.exists:
        w1, c1, v1, w2, c2, v2 = state.get
        held = [(w1, c1, v1)] + ([(w2, c2, v2)] if w2 is not None else [])
    before = list(held)
    for pdf in pdfs:
        held = _merge(held, pdf)
    if held and held != before:
        (w1, c1, v1) = held[0]
        (w2, c2, v2) = held[1] if len(held) > 1 else (None, None, None)
        state.update((w1, c1, v1, w2, c2, v2))
        yield pd.DataFrame({"center_id": [key[0]], "meal_id": [key[1]], "last_week": [w1], "last": [v1],
                            "prev_week": [w2], "prev": [v2], "changed_at": [pd.Timestamp.now(tz="UTC")]})


def state_updates(stream: DataFrame) -> DataFrame:
    """Apply the two-highest-weeks state per series; emits one row per changed state."""
    rows = stream.select("center_id", "meal_id", "week", F.unix_micros("created_at").alias("created_us"),
                         "predicted_orders")
    return rows.groupBy("center_id", "meal_id").applyInPandasWithState(
        update_state, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, tables_dir: str) -> None:
    path = f"{root}/states/batch={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    # The states are read back, so that they are computed once and the alerts fit them.
    states = spark.read.schema(OUTPUT_SCHEMA).parquet(path)
    rules = al.active_rules_with_owner(read_table(spark, tables_dir, "alert_rules"),
                                       read_table(spark, tables_dir, "subscribers"))
    al.evaluate_rules(rules, states.select("center_id", "meal_id", "last", "prev")).write.mode(
        "overwrite").parquet(f"{root}/alerts/batch={batch_id}")


def start(spark: SparkSession, source_dir: str, root: str, checkpoint: str, tables_dir: str,
          available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    stream = (spark.readStream.schema(SCHEMAS["forecast_snapshots"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))
    writer = (state_updates(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(spark, df, bid, root, tables_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def final_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest emitted state of every series."""
    states = spark.read.parquet(f"{root}/states")
    w = Window.partitionBy("center_id", "meal_id").orderBy(F.col("batch").desc())
    return states.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def final_alerts(spark: SparkSession, root: str, tables_dir: str) -> DataFrame:
    """Rules firing on the final state of every series."""
    rules = al.active_rules_with_owner(read_table(spark, tables_dir, "alert_rules"),
                                       read_table(spark, tables_dir, "subscribers"))
    return al.evaluate_rules(rules, final_state(spark, root).select("center_id", "meal_id", "last", "prev"))
