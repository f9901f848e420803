"""Physical plans stay on the JVM fast path: no cartesian products or nested-loop
joins, no row-at-a-time Python UDFs; results do not depend on partition counts."""

import inspect

import pytest

from demand_engine.plans import (  features,
                                 planning, profiling)
# Jobs whose per-group statistics run in pandas on the executors (Arrow batches, not per row).
PANDAS_GROUPS = {"residual_normality"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [planning.simple_inventory_plan, features.rolling_demand_stats,
                                 features.demand_ewma, profiling.describe_numeric])
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_copies_collapse_before_the_shuffle(spark, sf001):
    """The dedupe of landed rows aggregates map-side first, so a key delivered many
    times moves at most one row per input partition, and unread columns are pruned."""
    plan = plan_text(planning.center_stock_minimum_slice(spark, sf001))
    scan_side = plan[plan.rindex("Exchange hashpartitioning(center_id"):]
    assert "partial_max_by" in scan_side
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "source_file" not in read_schema and "promotion_type" not in read_schema


def test_hot_key_with_many_copies(spark):
    """One (series, week) delivered 20,000 times alongside ordinary rows still reduces
    to a single current record."""
    from pyspark.sql import functions as F

    from demand_engine.operators.history import current_history
    from demand_engine.sources.tables import SCHEMAS
    hot = spark.range(20000).select(
        F.lit(1).cast("bigint").alias("row_id"), F.lit(3).alias("week"), F.lit(7).cast("bigint").alias("center_id"),
        F.lit(9).cast("bigint").alias("meal_id"), F.lit(1.0).alias("checkout_price"), F.lit(1.0).alias("base_price"),
        F.lit(0).alias("emailer_for_promotion"), F.lit(0).alias("homepage_featured"), F.lit(0).alias("is_holiday"),
        F.lit(None).cast("string").alias("promotion_type"), F.lit(5.0).alias("num_orders"),
        F.lit(1.0).alias("avg_temperature"), F.lit(0.0).alias("precipitation"),
        F.lit("2020-01-20 00:00:00").cast("timestamp").alias("loaded_at"), F.lit("f").alias("source_file"))
    revision = hot.limit(1).withColumn("row_id", F.lit(2).cast("bigint")).withColumn(
        "loaded_at", F.lit("2020-02-01 00:00:00").cast("timestamp")).withColumn("num_orders", F.lit(6.0))
    other = hot.limit(1).withColumn("week", F.lit(4))
    rows = current_history(hot.unionByName(revision).unionByName(other).select(*SCHEMAS["weekly_orders"].fieldNames()))
    got = sorted((r.week, r.row_id, r.num_orders) for r in rows.collect())
    assert got == [(3, 2, 6.0), (4, 1, 5.0)]
