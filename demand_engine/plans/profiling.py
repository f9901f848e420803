"""Profiling jobs over the order history, as landed or as curated."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import profiling as pr
from ..operators.history import nan_to_null_all
from ..operators.ranking import global_positions
from .common import history, shape, tables

CORRELATION_COLUMNS = ["checkout_price", "base_price", "emailer_for_promotion", "homepage_featured",
                       "is_holiday", "num_orders", "avg_temperature", "precipitation"]


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, last week and distinct weeks, centers, meals and series of the landed history."""
    wo = tables(spark, data_dir).weekly_orders
    series = F.count_distinct(F.when(F.col("center_id").isNotNull() & F.col("meal_id").isNotNull(),
                                     F.struct("center_id", "meal_id")))
    out = wo.agg(F.count("*").alias("rows"), F.lit(len(wo.columns)).alias("columns"),
                 F.max("week").alias("last_week"), F.count_distinct("week").alias("distinct_weeks"),
                 F.count_distinct("center_id").alias("distinct_centers"),
                 F.count_distinct("meal_id").alias("distinct_meals"),
                 series.alias("series"), F.min("center_id").alias("min_center"),
                 F.min("meal_id").alias("min_meal"))
    return shape(out, "rows bigint, columns int, last_week int, distinct_weeks bigint, "
                      "distinct_centers bigint, distinct_meals bigint, series bigint, "
                      "min_center bigint, min_meal bigint")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric landed column (NaN as null)."""
    wo = nan_to_null_all(tables(spark, data_dir).weekly_orders)
    out = pr.describe(wo, pr.numeric_columns(wo))
    return shape(out, "column_name string, count bigint, mean double, std double, min double, "
                      "q25 double, q50 double, q75 double, max double")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per landed column, listing only columns that have any."""
    return shape(pr.null_counts(tables(spark, data_dir).weekly_orders),
                 "column_name string, nulls bigint")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric history columns, ranked against orders."""
    out = pr.correlation_matrix(history(spark, data_dir, *CORRELATION_COLUMNS), CORRELATION_COLUMNS, "num_orders")
    return shape(out, "x string, y string, r double, target_rank int")


def _history_values(spark, data_dir, max_week=145):
    return (history(spark, data_dir, "num_orders")
            .where(F.col("num_orders").isNotNull() & F.col("week").between(1, max_week)))


def series_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 52) -> DataFrame:
    """Autocorrelation of weekly orders per series at lags 1..52 with significance bands."""
    vals = _history_values(spark, data_dir).select("center_id", "meal_id", "week",
                                                   F.col("num_orders").alias("x"))
    return shape(pr.autocorrelation(vals, max_lag),
                 "center_id bigint, meal_id bigint, lag int, r double, band95 double, band99 double")


def series_history_eligibility(spark: SparkSession, data_dir: str, length: int = 12) -> DataFrame:
    """Whether each series has enough history rows to train, score and autocorrelate."""
    h = history(spark, data_dir, "num_orders")
    usable = F.col("num_orders").isNotNull() & (F.col("week") <= 145)
    out = (h.groupBy("center_id", "meal_id").agg(F.count_if(usable).alias("n"))
           .withColumn("trainable", F.col("n") >= length + 1)
           .withColumn("scorable", F.col("n") >= length)
           .withColumn("autocorrelation", F.col("n") >= 11))
    return shape(out, "center_id bigint, meal_id bigint, n bigint, trainable boolean, "
                      "scorable boolean, autocorrelation boolean")


def approx_demand_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate order quartiles and 95th percentile per meal from mergeable sketches.

    ``accuracy`` 1000 bounds the rank error at 0.1% of each meal's count.
    """
    q = F.percentile_approx("num_orders", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = (_history_values(spark, data_dir).groupBy("meal_id")
           .agg(F.count("*").alias("n"), q.alias("_q"))
           .select("meal_id", "n", *[F.col("_q")[i].alias(n)
                                     for i, n in enumerate(["q25", "q50", "q75", "q95"])]))
    return shape(out, "meal_id bigint, n bigint, q25 double, q50 double, q75 double, q95 double")


def approx_series_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct partners and weeks per center and per meal (HyperLogLog++)."""
    h = history(spark, data_dir, "week")
    # Dealt by center first: a task then holds the sketches of its own centers only, not of all.
    centers = h.repartition("center_id").groupBy("center_id").agg(
        F.approx_count_distinct("meal_id", rsd).alias("approx_series"),
        F.approx_count_distinct("week", rsd).alias("approx_weeks")).select(
        F.lit("center").alias("kind"), F.col("center_id").alias("id"), "approx_series", "approx_weeks")
    meals = h.groupBy("meal_id").agg(
        F.approx_count_distinct("center_id", rsd).alias("approx_series"),
        F.approx_count_distinct("week", rsd).alias("approx_weeks")).select(
        F.lit("meal").alias("kind"), F.col("meal_id").alias("id"), "approx_series", "approx_weeks")
    return shape(centers.unionByName(meals), "kind string, id bigint, approx_series bigint, "
                                             "approx_weeks bigint")


def selection_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every center and every meal with landed orders, numbered by id, with its name and how many of the others it has."""
    t = tables(spark, data_dir)
    pairs = t.weekly_orders.where("center_id is not null and meal_id is not null").select("center_id", "meal_id").distinct()

    def listed(kind: str, names: DataFrame) -> DataFrame:
        name = F.regexp_replace(f"{kind}_name", r"^\s+|\s+$", "")
        found = pairs.groupBy(F.col(f"{kind}_id").alias("id")).agg(F.count("*").alias("partners"))
        names = names.select(F.col(f"{kind}_id").alias("id"), F.when(name != "", name).alias("name"))
        return global_positions(found, [F.col("id").asc()], "position").join(names, "id", "left").withColumn("kind", F.lit(kind))

    return shape(listed("center", t.centers).unionByName(listed("meal", t.meals)),
                 "kind string, position int, id bigint, name string, partners bigint")


def meal_popularity(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Meals ranked by mean weekly orders scaled by a yearly trend factor."""
    trend = 1.0 + 0.15 * math.sin(math.pi * (year - 2020) / 15)
    meals = tables(spark, data_dir).meals.select("meal_id", F.trim("meal_name").alias("meal_name"))
    per = (_history_values(spark, data_dir).groupBy("meal_id").agg(F.avg("num_orders").alias("mean_orders"))
           .withColumn("score", F.col("mean_orders") * F.lit(trend)))
    # One row per meal after aggregation, so a global ranking window is small.
    w = Window.orderBy(F.col("score").desc(), F.col("meal_id").asc())
    out = per.withColumn("rank", F.row_number().over(w)).join(meals, "meal_id", "left")
    return shape(out, "meal_id bigint, meal_name string, mean_orders double, score double, rank int")


def group_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each center's and meal's mean and sample deviation of orders on every history row."""
    h = history(spark, data_dir, "num_orders")
    vals = h.where(F.col("num_orders").isNotNull() & F.col("week").between(1, 145))
    c = vals.groupBy("center_id").agg(F.avg("num_orders").alias("center_mean"),
                                      F.stddev_samp("num_orders").alias("center_std"))
    m = vals.groupBy("meal_id").agg(F.avg("num_orders").alias("meal_mean"),
                                    F.stddev_samp("num_orders").alias("meal_std"))
    out = h.select("center_id", "meal_id", "week").join(c, "center_id", "left").join(m, "meal_id", "left")
    return shape(out, "center_id bigint, meal_id bigint, week int, center_mean double, "
                      "center_std double, meal_mean double, meal_std double")


def series_price_demand_view(spark: SparkSession, data_dir: str, center_id: int | None = None,
                             meal_id: int | None = None) -> DataFrame:
    """Weekly orders and checkout price of one center (and optionally one meal).

    Without a center the smallest center id in the history is used.
    """
    h = history(spark, data_dir, "checkout_price", "num_orders").where(F.col("week").between(1, 145))
    center = F.lit(center_id) if center_id is not None else h.select(F.min("center_id")).scalar()
    out = h.where(F.col("center_id") == center)
    if meal_id is not None:
        out = out.where(F.col("meal_id") == meal_id)
    return shape(out, "center_id bigint, meal_id bigint, week int, checkout_price double, "
                      "num_orders double")


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of each meal under each promotion against the usual orders of the same series.

    Usual is a series' mean without promotion; series never seen without one are left out."""
    name = F.lower(F.regexp_replace("promotion_type", r"^\s+|\s+$", ""))
    rows = (history(spark, data_dir, "num_orders", "promotion_type").where(F.col("num_orders").isNotNull() & F.col("week").between(1, 145))
            .select("center_id", "meal_id", "num_orders", F.when(name != "", name).alias("promotion")))
    # Sums per series and promotion are small; the usual mean then joins them by a window on the series.
    sums = rows.groupBy("center_id", "meal_id", "promotion").agg(F.count("*").alias("n"), F.sum("num_orders").alias("orders"))
    usual = F.max(F.when(F.col("promotion").isNull(), F.col("orders") / F.col("n"))).over(
        Window.partitionBy("center_id", "meal_id"))
    out = (sums.withColumn("usual", usual).where("promotion is not null and usual is not null")
           .groupBy("meal_id", "promotion").agg(F.sum("n").alias("n"), F.sum("orders").alias("orders"),
                                                F.sum(F.col("n") * F.col("usual")).alias("expected"))
           .withColumn("uplift", F.when(F.col("expected") > 0, F.col("orders") / F.col("expected"))))
    return shape(out, "meal_id bigint, promotion string, n bigint, orders double, expected double, uplift double")
