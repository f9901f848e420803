"""Feature-building and cleaning jobs over the curated order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as ft
from ..operators.history import nan_to_null_all
from ..operators.ranking import exact_quantiles
from ..sources import snapshots
from ..sources.tables import Tables
from .common import history, shape, tables

K = ["center_id", "meal_id"]
IMPUTE_COLUMNS = ["checkout_price", "base_price", "num_orders", "avg_temperature", "precipitation"]


def rolling_demand_stats(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Lags 1, 2, 4 and trailing 4- and 8-row means and deviations of orders per series-week.

    On ``stored`` history (see ``sources.series_table``) nothing is shuffled."""
    h = history(spark, data_dir, "num_orders") if stored is None else stored
    out = ft.lags(h, "num_orders", [1, 2, 4], "lag_{k}_demand")
    out = ft.week_quarter(ft.rolling_stats(out, "num_orders", [4, 8]))
    return shape(out, "center_id bigint, meal_id bigint, week int, lag_1_demand double, "
                      "lag_2_demand double, lag_4_demand double, rolling_mean_4 double, "
                      "rolling_mean_8 double, rolling_std_4 double, rolling_std_8 double, "
                      "week_of_year int, quarter int")


def demand_ewma(spark: SparkSession, data_dir: str, span: float = 4.0) -> DataFrame:
    """Adjusted exponentially weighted mean of orders per series (span 4), current row included."""
    out = ft.add_ewma(history(spark, data_dir, "num_orders"), "num_orders", "ewma", span)
    return shape(out, "center_id bigint, meal_id bigint, week int, ewma double")


FEATURE_COLUMNS = (
    "center_id bigint, meal_id bigint, week int, num_orders double, checkout_price double, "
    "base_price double, discount double, emailer_for_promotion int, homepage_featured int, "
    "is_holiday int, week_sin double, week_cos double, lag_1 double, lag_2 double, lag_3 double, "
    "ewma double, center_type string, category string, cuisine string, country string")


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    h = history(spark, data_dir, *ft.SEQUENCE_FEATURES).where(F.col("week").between(1, 155))
    out = ft.add_ewma(ft.lags(h, "num_orders", [1, 2, 3]), "num_orders", "ewma")
    out = ft.fill_with_side_median(out, ["lag_1", "lag_2", "lag_3", "ewma"])
    out = (ft.cyclical_week(out)
           .withColumn("discount", F.col("base_price") - F.col("checkout_price"))
           .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(0))))
    return shape(with_categories(out, t), FEATURE_COLUMNS)


def with_categories(rows: DataFrame, t: Tables) -> DataFrame:
    """Add the categories of each row's center and meal; a country that is not known is ``Unknown``."""
    return (rows.join(t.centers.select("center_id", "center_type", "country"), "center_id", "left")
            .join(t.meals.select("meal_id", "category", "cuisine"), "meal_id", "left")
            .withColumn("country", F.coalesce("country", F.lit("Unknown"))))


def features_known_before(orders: DataFrame, t: Tables, until: int) -> DataFrame:
    """Model features of the weeks up to ``until``, made only from orders of earlier weeks.

    Unlike in the batch features, the weighted mean ends with the row before. Lags that
    reach back too far take its value. Rows without orders, or without any before, drop out.
    """
    rows = ft.add_ewma(ft.lags(orders.where(F.col("week") <= until), "num_orders", [1, 2, 3]), "num_orders")
    rows = rows.withColumn("ewma", F.lag("ewma").over(ft.series_window())).where("ewma is not null and num_orders is not null")
    rows = ft.cyclical_week(rows).withColumns({
        "discount": F.col("base_price") - F.col("checkout_price"),
        **{f"lag_{k}": F.coalesce(f"lag_{k}", "ewma") for k in (1, 2, 3)}})
    return shape(with_categories(rows, t), FEATURE_COLUMNS)


def demand_features_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row model features: prices, promotion flags, calendar waves, lags and EWMA."""
    return feature_frame(spark, data_dir)


def one_hot_fixed_vocabulary(spark: SparkSession, data_dir: str,
                             vocabulary: dict[str, list[str]] | None = None) -> DataFrame:
    """0/1 indicators of center type, category, cuisine and country over a fixed vocabulary."""
    t = tables(spark, data_dir)
    rows = (history(spark, data_dir, "week").select("center_id", "meal_id", "week")
            .join(t.centers.select("center_id", "center_type", "country"), "center_id", "left")
            .join(t.meals.select("meal_id", "category", "cuisine"), "meal_id", "left"))
    out = ft.one_hot_long(rows, ["center_id", "meal_id", "week"], vocabulary)
    return shape(out, "center_id bigint, meal_id bigint, week int, field string, value string, "
                      "indicator int")


def standardize_features(spark: SparkSession, data_dir: str, train_until: int = 116) -> DataFrame:
    """Z-scores of numeric features with statistics fitted on training weeks only."""
    h = history(spark, data_dir, *IMPUTE_COLUMNS)
    out = ft.standardize(h, IMPUTE_COLUMNS, F.col("week") <= train_until)
    return shape(out, "center_id bigint, meal_id bigint, week int, checkout_price_z double, "
                      "base_price_z double, num_orders_z double, avg_temperature_z double, "
                      "precipitation_z double")


def _medians(df: DataFrame, cols: list[str]) -> dict[str, F.Column]:
    """Exact median of each column as a scalar subquery over one small result."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]))
        .alias("_e")).select("_e.*")
    meds = exact_quantiles(long, "column_name", "v", [0.5], ["median"])
    return {c: meds.where(F.col("column_name") == c).select("median").scalar() for c in cols}


def impute_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing numeric values filled with the column's overall median."""
    h = history(spark, data_dir, *IMPUTE_COLUMNS)
    meds = _medians(h, IMPUTE_COLUMNS)
    out = h.withColumns({c: F.coalesce(F.col(c), meds[c]) for c in IMPUTE_COLUMNS})
    return shape(out, "center_id bigint, meal_id bigint, week int, checkout_price double, "
                      "base_price double, num_orders double, avg_temperature double, "
                      "precipitation double")


def impute_promotion_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing promotion types filled with the most frequent one, then one indicator per value.

    The vocabulary is the sorted set of stored values, a categorical column's
    distinct values. It and the most frequent value come from one count per value.
    """
    h = history(spark, data_dir, "promotion_type")
    counts = h.where("promotion_type is not null").groupBy("promotion_type").agg(F.count("*").alias("n"))
    mode = counts.orderBy(F.desc("n"), "promotion_type").limit(1).select("promotion_type").scalar()
    vocab = counts.select(F.array_sort(F.collect_list("promotion_type"))).scalar()
    filled = F.coalesce(F.col("promotion_type"), mode)
    out = (h.select("center_id", "meal_id", "week", filled.alias("_filled"),
                    F.explode(vocab).alias("promo_value"))
           .withColumn("indicator", (F.col("_filled") == F.col("promo_value")).cast("int")))
    return shape(out, "center_id bigint, meal_id bigint, week int, promo_value string, indicator int")


def clean_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload cleaning: median-fill weeks, drop rows without center or meal, median-fill
    orders over the surviving rows, and truncate the week to a whole number."""
    wo = nan_to_null_all(tables(spark, data_dir).weekly_orders)
    week_median = _medians(wo, ["week"])["week"]
    kept = (wo.withColumn("_week", F.coalesce(F.col("week").cast("double"), week_median))
            .where(F.col("center_id").isNotNull())
            .where(F.col("meal_id").isNotNull()))
    orders_median = _medians(kept, ["num_orders"])["num_orders"]
    out = (kept.withColumn("num_orders", F.coalesce(F.col("num_orders"), orders_median))
           .withColumn("week", F.col("_week").cast("int")))
    return shape(out, "row_id bigint, week int, center_id bigint, meal_id bigint, num_orders double, "
                      "loaded_at timestamp")


def time_validation_split(spark: SparkSession, data_dir: str, cutoff: int = 145,
                          val_share: float = 0.2) -> DataFrame:
    """Train / validation / horizon label of every history row, split by week."""
    h = history(spark, data_dir, "week")
    last = h.where(F.col("week") <= cutoff).select(F.max("week")).scalar()
    t = F.floor(last - F.lit(val_share) * last)
    split = (F.when(F.col("week") <= t, "train").when(F.col("week") <= cutoff, "validation")
             .otherwise("horizon"))
    return shape(h.withColumn("split", split), "center_id bigint, meal_id bigint, week int, split string")


def training_sequences(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """Samples of the previous ``length`` feature rows, labelled with the next week's orders."""
    out = ft.training_sequences(history(spark, data_dir, *ft.SEQUENCE_FEATURES), length)
    return shape(out, "center_id bigint, meal_id bigint, target_week int, "
                      "features array<array<double>>, label double")


def latest_sequence(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """The last ``length`` history rows of every series, oldest first, for scoring."""
    out = ft.latest_sequence(history(spark, data_dir, *ft.SEQUENCE_FEATURES), length)
    return shape(out, "center_id bigint, meal_id bigint, weeks array<int>, "
                      "features array<array<double>>")


def scaled_sequences(spark: SparkSession, data_dir: str, length: int = 12, fit_until: int = 116,
                     scale_root: str | None = None) -> DataFrame:
    """All input of the sequence model, on one scale fitted on the training windows.

    Kinds: ``train``, ``validation`` (targets after ``fit_until``) and ``score`` (each series'
    last rows, no label). With ``scale_root`` the scale is saved for ``scaled_latest_sequence``."""
    h = history(spark, data_dir, *ft.SEQUENCE_FEATURES)
    scale = ft.sequence_scale(h, length, fit_until)
    if scale_root:
        scale = spark.read.parquet(snapshots.write_snapshot(scale, scale_root))
    kind = F.when(F.col("target_week") <= fit_until, "train").otherwise("validation")
    latest = ft.latest_sequence(h, length).select(
        "center_id", "meal_id", F.lit(146).alias("target_week"), "features", F.lit(None).cast("double").alias("label"),
        F.lit("score").alias("kind"))
    samples = ft.training_sequences(h, length).withColumn("kind", kind).unionByName(latest)
    return shape(ft.scale_sequences(samples, scale), "center_id bigint, meal_id bigint, kind string, target_week int, "
                                                     "features array<array<double>>, label double")


def scaled_latest_sequence(spark: SparkSession, data_dir: str, scale_root: str, length: int = 12) -> DataFrame:
    """The last rows of every series on the scale saved with the model's training input."""
    scale = snapshots.read_latest(spark, scale_root)
    if scale is None:
        raise ValueError(f"no saved scale under {scale_root}")
    return shape(ft.scale_sequences(ft.latest_sequence(history(spark, data_dir, *ft.SEQUENCE_FEATURES), length), scale),
                 "center_id bigint, meal_id bigint, weeks array<int>, features array<array<double>>")


def random_sequence_split(spark: SparkSession, data_dir: str, seed: int = 42,
                          test_share: float = 0.2) -> DataFrame:
    """Seeded 80/20 train/test membership of every training sequence, by key alone."""
    seqs = ft.training_sequences(history(spark, data_dir, *ft.SEQUENCE_FEATURES))
    out = seqs.withColumn("split", ft.seeded_split(["center_id", "meal_id", "target_week"], seed,
                                                   test_share))
    return shape(out, "center_id bigint, meal_id bigint, target_week int, split string")
