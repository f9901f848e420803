"""Turning landed order and forecast records into one current value per key.

Order files land with copies, late records and revisions. The curated history
keeps, per series and week, the usable record with the latest ``loaded_at``
(ties to the larger ``row_id``). Forecast files from several runs are reduced
to the value of the latest run per series and week.

Both reductions are aggregations keyed by (series, week) that keep the row
with the greatest ordering (``max_by``). Partial aggregation collapses copies
and revisions inside each input partition before the shuffle, so even a key
delivered millions of times moves at most one row per input partition. The
per-series windows that follow shuffle the reduced rows once more by the
series key; a series then holds at most one row per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import SERIES_KEYS
from ..functions.numeric import nan_to_null

K = list(SERIES_KEYS)
WEEK_RANGE = (1, 155)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    cols = [nan_to_null(c).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    return df.select(*cols)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per ``keys`` (ties: any of the tied rows).

    An aggregation, not a window: partial aggregation keeps one candidate per
    key and input partition before anything is shuffled. The row is picked whole,
    by one comparison, and shuffled with its ``order`` once. Name the ``columns``
    to keep beside the keys, and the others are not even read.
    """
    kept = [c for c in df.columns if c not in keys and (columns is None or c in columns)]
    if not kept:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*kept), F.struct(*order)).alias("_row"))
    return best.select(*[c if c in keys else F.col("_row")[c].alias(c) for c in df.columns if c in keys or c in kept])


def current_history(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current record per (center_id, meal_id, week) among rows with non-null keys.

    NaN counts as null in every double column; the row with the latest
    ``loaded_at`` wins, ties to the larger ``row_id``. With ``columns``, only
    these are read and kept beside the key.
    """
    keyed = orders.where(
        F.col("week").isNotNull() & F.col("center_id").isNotNull() & F.col("meal_id").isNotNull())
    cols = [nan_to_null(c).alias(c) if t == "double" else F.col(c) for c, t in orders.dtypes]
    return latest_per_key(keyed.select(*cols), [*K, "week"], ["loaded_at", "row_id"], columns)


def split_usable(orders: DataFrame, week_range: tuple[int, int] = WEEK_RANGE):
    """Split landed rows into usable rows and quarantined rows with a ``reason``."""
    lo, hi = week_range
    reason = (F.when(F.col("week").isNull(), F.lit("missing_week"))
              .when(F.col("center_id").isNull(), F.lit("missing_center"))
              .when(F.col("meal_id").isNull(), F.lit("missing_meal"))
              .when((F.col("week") < lo) | (F.col("week") > hi), F.lit("week_out_of_range")))
    tagged = orders.withColumn("reason", reason)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def curate_orders(orders: DataFrame, week_range: tuple[int, int] = WEEK_RANGE) -> DataFrame:
    """Curated history: usable rows only, NaN as null, one current record per series and week.

    Exact copies collapse because they share ``row_id`` and ``loaded_at``.
    All landed columns (and any extra ones) are kept as landed.
    """
    usable, _ = split_usable(nan_to_null_all(orders), week_range)
    return current_history(usable)


def latest_forecast(snapshots: DataFrame, value: str = "predicted_orders") -> DataFrame:
    """One forecast per (center_id, meal_id, week): the latest run with a usable value.

    Null and NaN predictions are skipped; negative predictions become 0.
    Returns the key, ``forecast``, and the ``run_id`` / ``created_at`` chosen.
    """
    usable = snapshots.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    rows = usable.select(*K, "week", F.greatest(F.col(value), F.lit(0.0)).alias("forecast"),
                         "run_id", "created_at")
    return latest_per_key(rows, [*K, "week"], ["created_at", "run_id"])


def moving_average_prediction(history: DataFrame, window: int = 4, max_week: int = 145) -> DataFrame:
    """Stand-in prediction: mean of the up to ``window`` latest non-null orders before each row.

    Keeps history rows (weeks 1..max_week) with non-null orders; rows with no
    earlier value are dropped. Adds ``actual`` and ``predicted`` and the
    previous current row's orders (null when that row has none) as ``last_value``.
    """
    w = Window.partitionBy(*K).orderBy("week")
    rows = (history.withColumn("last_value", F.lag("num_orders", 1).over(w))
            .where(F.col("num_orders").isNotNull() & F.col("week").between(1, max_week)))
    return (rows
            .withColumns({"predicted": F.avg("num_orders").over(w.rowsBetween(-window, -1)),
                          "actual": F.col("num_orders")})
            .where(F.col("predicted").isNotNull()))


FORECAST_VALUE_COLUMNS = ("forecasted_demand", "predicted_orders", "prediction", "predicted_demand")


def normalize_forecast(df: DataFrame, value: str | None = None) -> DataFrame:
    """Name the forecast value ``forecasted_demand``.

    The value column is ``value`` when given, else the first present of
    ``forecasted_demand``, ``predicted_orders``, ``prediction`` and
    ``predicted_demand``; a frame with none of them is rejected rather than
    guessing from column order.
    """
    col = value or next((c for c in FORECAST_VALUE_COLUMNS if c in df.columns), None)
    if col is None:
        raise ValueError(f"no forecast value column among {FORECAST_VALUE_COLUMNS}: {df.columns}")
    keep = [c for c in df.columns if c not in FORECAST_VALUE_COLUMNS or c == col]
    return df.select(*keep).withColumnRenamed(col, "forecasted_demand")
