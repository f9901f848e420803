"""Report tables for every series at once, and the relational alert store sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import alerts as al
from ..operators import calendars as cl
from ..operators import inventory as inv
from ..sources.alert_store import AlertStore, ParquetAlertStore
from .common import forecast, history, shape, tables

K = ["center_id", "meal_id"]
PREVIEW_ROWS = 10
REPORT_COLUMNS = ("center_id bigint, meal_id bigint, section string, position int, item string, "
                  "value double")


def _long(df: DataFrame, section: str, position: F.Column | int, items: dict[str, F.Column]) -> DataFrame:
    pos = F.lit(position) if isinstance(position, int) else position
    return df.select(*K, F.explode(F.array(*[
        F.struct(F.lit(section).alias("section"), pos.alias("position"), F.lit(k).alias("item"),
                 v.cast("double").alias("value")) for k, v in items.items()])).alias("_r")).select(*K, "_r.*")


def report_tables(spark: SparkSession, data_dir: str,
                  factor_date: dt.date = dt.date(2022, 10, 12)) -> DataFrame:
    """The planning report's tables for every series, as one long table of
    (series, section, position, item, value).

    Sections: coverage of the history, a forecast sample (first 10 weeks),
    plan summary, cost shares, the first 10 plan rows, and the demand factors
    of the series' center on ``factor_date``.
    """
    t = tables(spark, data_dir)
    hist = history(spark, data_dir, "num_orders").where(F.col("week").between(1, 145))
    fc = forecast(spark, data_dir)
    plan = inv.simple_plan(fc)
    first = Window.partitionBy(*K).orderBy("week")

    coverage = hist.groupBy(*K).agg(
        F.count("*").alias("rows"), F.count("num_orders").alias("weeks_with_orders"),
        F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    coverage = _long(coverage, "coverage", 1, {c: F.col(c) for c in
                                               ["rows", "weeks_with_orders", "first_week", "last_week"]})

    sample = fc.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= PREVIEW_ROWS)
    sample = _long(sample, "forecast_sample", F.col("_rn").cast("int"),
                   {"week": F.col("week"), "forecast": F.col("forecast")})

    summary = inv.simple_plan_summary(plan, K)
    summary = _long(summary, "plan_summary", 1, {c: F.col(c) for c in
                                                 ["total_units", "total_cost", "weeks", "cost_per_week",
                                                  "service_level"]})

    shares = inv.cost_shares(plan, K).withColumn(
        "_pos", F.when(F.col("cost_type") == "storage", 1).when(F.col("cost_type") == "transport", 2)
        .otherwise(3))
    shares = shares.select(*K, F.lit("cost_shares").alias("section"), F.col("_pos").cast("int").alias("position"),
                           F.col("cost_type").alias("item"), F.col("share_pct").alias("value"))

    rows = plan.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= PREVIEW_ROWS)
    rows = _long(rows, "plan_rows", F.col("_rn").cast("int"),
                 {c: F.col(c) for c in ["week", "forecast", "final_inventory", "total_cost"]})

    # The date is generated, not a literal, so the holiday and weather lookups stay equi-joins.
    centers = t.centers.select("center_id", "country", "city",
                               F.explode(F.sequence(F.lit(factor_date), F.lit(factor_date))).alias("date"))
    factors = cl.combined_factors(centers, t.holidays, t.weather_daily, F.trim(F.col("city")))
    series = fc.select(*K).distinct().join(factors, "center_id", "inner")
    factor_rows = _long(series, "factor_breakdown", 1,
                        {"holiday": F.col("holiday_factor"), "weather": F.col("weather_factor"),
                         "weekday": F.col("weekday_factor"), "combined": F.col("combined_factor")})

    out = coverage
    for part in (sample, summary, shares, rows, factor_rows):
        out = out.unionByName(part)
    return shape(out, REPORT_COLUMNS)


def alert_store_sync(spark: SparkSession, data_dir: str, store: AlertStore | None = None) -> DataFrame:
    """Read users, rules and outbox from the alert store, work out the rows to append
    (new users from subscription requests, new outbox rows for fired alerts), append
    them when the store is writable, and report per table what was read and appended.

    Without a store the tables of ``data_dir`` are used read-only and nothing is written.
    """
    t = tables(spark, data_dir)
    store = store or ParquetAlertStore(spark, data_dir, writable=False)
    users, rules, outbox = store.read("subscribers"), store.read("alert_rules"), store.read("notifications")
    new_users = al.register_users(users, t.rule_requests).join(users.select("user_id"), "user_id", "left_anti")
    fired = al.evaluate_rules(al.active_rules_with_owner(rules, users), al.latest_run_values(t.forecast_snapshots))
    new_outbox = al.new_outbox_rows(fired, outbox).select(
        "notification_id", "user_id", "rule_id", "message", "is_sent",
        F.current_timestamp().alias("created_at"), "sent_at")
    appended = {"subscribers": new_users, "notifications": new_outbox}
    # Counted before the append, after which the store holds the new rows already.
    counts = [(name, df.count(), appended[name].count() if name in appended else 0)
              for name, df in (("subscribers", users), ("alert_rules", rules), ("notifications", outbox))]
    if store.writable:
        for name, rows in appended.items():
            store.append(name, rows)
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_appended bigint")
