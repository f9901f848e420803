"""Evaluation jobs: accuracy of a forecast against actual orders.

The forecast under test is the moving-average baseline (mean of the four
latest earlier orders of the series), the baseline every trained
model must beat; any other prediction column plugs into the same operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..operators import evaluation as ev
from ..operators.history import moving_average_prediction
from ..operators.normality import normality_by_group
from ..sources import snapshots
from .common import history, shape, tables
from .ingest import merged_history


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_average_prediction(history(spark, data_dir, "num_orders"))


def forecast_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per center: RMSLE, RMSE, MAE, validation MAPE and shares within 10% and 20%."""
    out = ev.validation_report(baseline_predictions(spark, data_dir), ["center_id"])
    return shape(out, "center_id bigint, n bigint, rmsle double, rmse double, mae double, "
                      "val_mape double, within_10 double, within_20 double")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the moving-average and last-value predictions side by side."""
    out = ev.compare_models(baseline_predictions(spark, data_dir),
                            {"moving_average": "predicted", "last_value": "last_value"})
    return shape(out, "model string, n bigint, mae double, rmse double, mape double, wmape double, "
                      "r2 double, bias double")


def evaluation_run_log(spark: SparkSession, data_dir: str,
                       run_at: dt.datetime = dt.datetime(2022, 10, 12)) -> DataFrame:
    """Per-center accuracy metrics stamped with the evaluation time, as appended to the history."""
    out = (ev.accuracy_metrics(baseline_predictions(spark, data_dir), ["center_id"])
           .withColumn("run_at", F.lit(run_at).cast("timestamp")))
    return shape(out, "center_id bigint, run_at timestamp, n bigint, mae double, rmse double, "
                      "mape double, wmape double, r2 double, bias double, tracking double")


def append_evaluation_history(metrics: DataFrame, path: str) -> None:
    """Append one evaluation's rows to the evaluation history table."""
    metrics.write.mode("append").parquet(path)


def evaluation_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Accuracy of every forecast run per center against the orders that came in later.

    With ``path``, rows of runs and centers that the evaluation history there does not
    hold yet are appended to it."""
    runs, value = tables(spark, data_dir).forecast_snapshots, nan_to_null("predicted_orders")
    key = ["center_id", "meal_id", "week"]
    predicted = (runs.where(value.isNotNull()).groupBy("run_id", *key)
                 .agg(F.max(F.greatest(value, F.lit(0.0))).alias("predicted")))
    actual = merged_history(spark, data_dir).where("num_orders is not null").select(
        *key, F.col("num_orders").alias("actual"))
    out = ev.accuracy_metrics(predicted.join(actual, key), ["run_id", "center_id"]).join(
        runs.groupBy("run_id").agg(F.max("created_at").alias("run_at")), "run_id")
    out = shape(out, "center_id bigint, run_id bigint, run_at timestamp, n bigint, mae double, rmse double, "
                     "mape double, wmape double, r2 double, bias double, tracking double")
    if path:
        snapshots.append_new(out, path, "run_id", "center_id")
    return out


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: residual mean and deviation, Durbin-Watson and prediction/error correlation."""
    out = ev.residual_diagnostics(baseline_predictions(spark, data_dir), ["center_id", "meal_id"])
    return shape(out, "center_id bigint, meal_id bigint, n bigint, mean_e double, std_e double, "
                      "durbin_watson double, corr_p_abs_e double")


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: Shapiro-Wilk W and p-value of the forecast residuals (3..5000 values)."""
    res = baseline_predictions(spark, data_dir).withColumn("e", F.col("actual") - F.col("predicted"))
    return shape(normality_by_group(res, ["center_id", "meal_id"], "e"),
                 "center_id bigint, meal_id bigint, n bigint, w double, p_value double")
