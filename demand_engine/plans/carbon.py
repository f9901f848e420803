"""Carbon accounting jobs over the detailed and simple inventory plans, per center."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import carbon as co
from ..operators import inventory as inv
from .common import shape
from .planning import BY_CENTER, daily_stock_frame, simple_plan_frame

REPORT_COLUMNS = ("center_id bigint, transport_t double, storage_t double, packaging_t double, "
                  "waste_t double, total_t double, per_unit double, intensity double, "
                  "waste_rate double, score double")


def _detailed(spark, data_dir, params, cp):
    costs = inv.detailed_costs(daily_stock_frame(spark, data_dir, params), BY_CENTER, params)
    return co.detailed_report(costs, BY_CENTER, cp)


def carbon_report_detailed(spark: SparkSession, data_dir: str,
                           params: inv.PlanParams = inv.PlanParams(),
                           cp: co.CarbonParams = co.CarbonParams()) -> DataFrame:
    """Footprint of the detailed plan per center, in tonnes, with intensity and score."""
    return shape(_detailed(spark, data_dir, params, cp), REPORT_COLUMNS)


def carbon_options(spark: SparkSession, data_dir: str, setup: DataFrame | None = None,
                   params: inv.PlanParams = inv.PlanParams()) -> DataFrame:
    """Each center's footprint under every transport mode and packaging, and the tonnes saved against its present ones.

    ``setup`` may hold one row per center with its present distance_km, transport, renewable and packaging."""
    costs = inv.detailed_costs(daily_stock_frame(spark, data_dir, params), BY_CENTER, params)
    return shape(co.option_reports(costs, "center_id", setup),
                 "center_id bigint, transport string, packaging string, total_t double, saved_t double, score double")


def carbon_report_simple(spark: SparkSession, data_dir: str,
                         params: inv.PlanParams = inv.PlanParams(),
                         cp: co.CarbonParams = co.CarbonParams()) -> DataFrame:
    """Footprint of the simple plan per center, in tonnes, with intensity and score."""
    plan = simple_plan_frame(spark, data_dir, params)
    return shape(co.simple_report(plan, BY_CENTER, cp), REPORT_COLUMNS)


def emissions_timeline(spark: SparkSession, data_dir: str,
                       params: inv.PlanParams = inv.PlanParams(),
                       cp: co.CarbonParams = co.CarbonParams()) -> DataFrame:
    """Daily kilograms of CO2e per center with running total and risk index."""
    out = co.emissions_timeline(daily_stock_frame(spark, data_dir, params), BY_CENTER, cp)
    return shape(out, "center_id bigint, day_of_year int, week int, day int, inventory_level double, "
                      "daily_demand double, daily_spoilage double, storage_kg double, "
                      "transport_kg double, packaging_kg double, waste_kg double, total_kg double, "
                      "cumulative_kg double, risk_index double")


def carbon_advice_detailed(spark: SparkSession, data_dir: str,
                           params: inv.PlanParams = inv.PlanParams(),
                           cp: co.CarbonParams = co.CarbonParams()) -> DataFrame:
    """Ordered carbon recommendations per center for the detailed plan."""
    report = _detailed(spark, data_dir, params, cp)
    out = co.carbon_advice(report, BY_CENTER, cp, rounded_compare=True, closing_rules=True)
    return shape(out, "center_id bigint, position int, code string")


def carbon_advice_simple(spark: SparkSession, data_dir: str,
                         params: inv.PlanParams = inv.PlanParams(),
                         cp: co.CarbonParams = co.CarbonParams()) -> DataFrame:
    """Ordered carbon recommendations per center for the simple plan."""
    report = co.simple_report(simple_plan_frame(spark, data_dir, params), BY_CENTER, cp)
    out = co.carbon_advice(report, BY_CENTER, cp, rounded_compare=False, closing_rules=False)
    return shape(out, "center_id bigint, position int, code string")


def industry_benchmark_gap(spark: SparkSession, data_dir: str,
                           params: inv.PlanParams = inv.PlanParams(),
                           cp: co.CarbonParams = co.CarbonParams()) -> DataFrame:
    """Distance of intensity, waste rate, renewable share and service level from benchmarks."""
    metrics = (_detailed(spark, data_dir, params, cp)
               .select("center_id", "intensity", "waste_rate", "service_level")
               .withColumn("renewable", F.lit(float(cp.renewable))))
    return shape(co.benchmark_gap(metrics, BY_CENTER),
                 "center_id bigint, metric string, value double, benchmark double, gap_pct double")
