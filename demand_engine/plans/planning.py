"""Inventory planning jobs: from the latest forecast (or a moving-average
stand-in) to plans, costs, shortages and advice per center."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..operators import inventory as inv
from ..operators.history import moving_average_prediction
from .common import forecast, history, shape, tables
from .ingest import merged_history

BY_CENTER = ["center_id"]

SIMPLE_PLAN_COLUMNS = (
    "center_id bigint, meal_id bigint, week int, forecast double, base_inventory double, "
    "lead_time_demand double, required_inventory double, spoilage_adjustment double, "
    "final_inventory bigint, storage_cost double, transport_cost double, shortage_cost double, "
    "total_cost double")

DAILY_STOCK_COLUMNS = (
    "center_id bigint, meal_id bigint, week int, day int, day_of_year int, "
    "required_inventory bigint, inventory_level double, daily_demand double, "
    "daily_spoilage double, inventory_cost double, stockout boolean, shortage_units double, "
    "shortage_cost double")


def simple_plan_frame(spark: SparkSession, data_dir: str,
                      params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    return inv.simple_plan(forecast(spark, data_dir), params)


def daily_stock_frame(spark: SparkSession, data_dir: str,
                      params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    req = inv.detailed_requirements(forecast(spark, data_dir), params)
    return inv.daily_stock(req, params)


def detailed_costs_frame(spark: SparkSession, data_dir: str,
                         params: inv.PlanParams = inv.PlanParams()):
    stock = daily_stock_frame(spark, data_dir, params)
    return stock, inv.detailed_costs(stock, BY_CENTER, params)


def simple_inventory_plan(spark: SparkSession, data_dir: str,
                          params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Dashboard plan per series and horizon week, priced."""
    return shape(simple_plan_frame(spark, data_dir, params), SIMPLE_PLAN_COLUMNS)


def simple_plan_summary(spark: SparkSession, data_dir: str,
                        params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Units, cost, cost per week and service level of the dashboard plan per center."""
    out = inv.simple_plan_summary(simple_plan_frame(spark, data_dir, params), BY_CENTER)
    return shape(out, "center_id bigint, total_units bigint, total_cost double, weeks bigint, "
                      "cost_per_week double, service_level double")


def cost_shares(spark: SparkSession, data_dir: str,
                params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Storage, transport and shortage cost of the dashboard plan and their shares per center."""
    out = inv.cost_shares(simple_plan_frame(spark, data_dir, params), BY_CENTER)
    return shape(out, "center_id bigint, cost_type string, total double, share_pct double")


def moving_average_stand_in(spark: SparkSession, data_dir: str, min_week: int) -> DataFrame:
    """Forecast for the last history weeks: mean of the four preceding non-null orders."""
    hist = history(spark, data_dir, "num_orders").where(F.col("num_orders").isNotNull())
    w = Window.partitionBy("center_id", "meal_id").orderBy("week")
    return (hist.withColumn("forecast", F.avg("num_orders").over(w.rowsBetween(-4, -1)))
            .where(F.col("forecast").isNotNull() & (F.col("week") > min_week))
            .select("center_id", "meal_id", "week", "forecast"))


def center_stock_minimum_slice(spark: SparkSession, data_dir: str, last_weeks: int = 10,
                               params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Units each center must stock over the last history weeks, and the cost.

    A moving-average forecast of the last ``last_weeks`` history weeks feeds
    the dashboard plan, summed per center.
    """
    fc = moving_average_stand_in(spark, data_dir, 145 - last_weeks)
    plan = inv.simple_plan(fc, params)
    out = plan.groupBy("center_id").agg(
        F.count("*").alias("plan_rows"),
        F.sum("final_inventory").alias("total_units"),
        F.sum("total_cost").alias("total_cost"))
    return shape(out, "center_id bigint, plan_rows bigint, total_units bigint, total_cost double")


def simple_plan_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard plan (lead time 1) on a moving-average forecast, checked against actual orders."""
    params = inv.PlanParams(lead_periods=1)
    rows = moving_average_prediction(history(spark, data_dir, "num_orders")).withColumn("forecast", F.col("predicted"))
    plan = inv.simple_plan(rows, params)
    out = inv.plan_against_actuals(plan, "num_orders", params)
    return shape(out, "center_id bigint, meal_id bigint, week int, num_orders double, forecast double, "
                      "final_inventory bigint, shortage_units double, shortage_cost double, "
                      "covered boolean")


def detailed_daily_stock(spark: SparkSession, data_dir: str,
                         params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Library plan: required inventory per series-week and its seven-day stock timeline."""
    return shape(daily_stock_frame(spark, data_dir, params), DAILY_STOCK_COLUMNS)


def detailed_plan_costs(spark: SparkSession, data_dir: str,
                        params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Storage, transport, shortage and spoilage cost, service level, waste and mean stock per center."""
    _, costs = detailed_costs_frame(spark, data_dir, params)
    return shape(costs, "center_id bigint, storage_cost double, transport_cost double, "
                        "shortage_cost double, spoilage_cost double, total_cost double, "
                        "service_level double, waste double, mean_level double")


def inventory_advice(spark: SparkSession, data_dir: str,
                     params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Ordered recommendation codes of the library plan per center."""
    stock, costs = detailed_costs_frame(spark, data_dir, params)
    out = inv.inventory_advice(stock, costs, BY_CENTER, params)
    return shape(out, "center_id bigint, position int, code string, value double")


def daily_spoilage_and_stockouts(spark: SparkSession, data_dir: str,
                                 params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Spoilage per meal and stockout share per weekday, ranked worst first per center."""
    out = inv.worst_items(daily_stock_frame(spark, data_dir, params), BY_CENTER)
    return shape(out, "center_id bigint, kind string, item bigint, value double, rank int")


def latest_forecast_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast to plan with: latest usable run per series and week, negatives as 0."""
    return shape(forecast(spark, data_dir),
                 "center_id bigint, meal_id bigint, week int, forecast double, run_id bigint, "
                 "created_at timestamp")


def weekly_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total forecast per horizon week and mean forecast per series."""
    fc = forecast(spark, data_dir)
    weeks = fc.groupBy("week").agg(F.sum("forecast").alias("value")).select(
        F.lit("week").alias("kind"), F.col("week").cast("bigint").alias("key_a"),
        F.lit(None).cast("bigint").alias("key_b"), "value")
    series = fc.groupBy("center_id", "meal_id").agg(F.avg("forecast").alias("value")).select(
        F.lit("series").alias("kind"), F.col("center_id").alias("key_a"),
        F.col("meal_id").alias("key_b"), "value")
    return shape(weeks.unionByName(series), "kind string, key_a bigint, key_b bigint, value double")


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual weekly orders and forecasts of each series on one week axis, tagged by kind."""
    actual = (history(spark, data_dir, "num_orders")
              .where(F.col("num_orders").isNotNull() & F.col("week").between(1, 145))
              .select("center_id", "meal_id", "week", F.lit("actual").alias("kind"),
                      F.col("num_orders").alias("value")))
    fc = forecast(spark, data_dir).select("center_id", "meal_id", "week",
                                          F.lit("forecast").alias("kind"),
                                          F.col("forecast").alias("value"))
    return shape(actual.unionByName(fc),
                 "center_id bigint, meal_id bigint, week int, kind string, value double")


def yearly_forecast_plans(spark: SparkSession, data_dir: str, base_year: int | None = None,
                          params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Units and cost per center of the dashboard plan for the forecast file of ``base_year``, or of each year.

    Years are planned apart; a year without a file gives no rows."""
    rows = tables(spark, data_dir).yearly_forecasts
    if base_year is not None:
        rows = rows.where(F.col("base_year") == base_year)
    series = ["base_year", "center_id", "meal_id"]
    value = F.coalesce(*[nan_to_null(c) for c in ("predicted_orders", "prediction", "predicted_demand")])
    yearly = (rows.where(value.isNotNull()).groupBy(*series, "week")
              .agg(F.max(F.greatest(value, F.lit(0.0))).alias("forecast")))
    out = inv.simple_plan_summary(inv.simple_plan(yearly, params, keys=series), ["base_year", "center_id"])
    return shape(out, "base_year int, center_id bigint, weeks bigint, total_units bigint, total_cost double, "
                      "cost_per_week double")


def stock_policy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buffer (5 to 30 percent) and lead time (1 to 7 weeks) that would have served each
    center's actual orders at the lowest cost, beside the cost of the default setting."""
    actuals = merged_history(spark, data_dir).where("num_orders is not null").select(
        "center_id", "meal_id", "week", F.col("num_orders").alias("actual"))
    costs = inv.policy_costs(forecast(spark, data_dir), actuals, BY_CENTER, list(range(5, 31, 5)), list(range(1, 8)))
    default = F.filter("policies", lambda s: (s["buffer_pct"] == 10) & (s["lead_periods"] == 3))[0]
    out = costs.select("center_id", "plan_rows", F.array_min("policies").alias("best"), default["cost"].alias("default_cost"))
    return shape(out.select("*", "best.*").withColumnRenamed("cost", "total_cost"),
                 "center_id bigint, buffer_pct int, lead_periods int, plan_rows bigint, total_cost double, "
                 "default_cost double")
