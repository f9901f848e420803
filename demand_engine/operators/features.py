"""Model features over the series panel.

Every window partitions by the series key and orders by ``week``; frames
count rows, not weeks, so gaps in a series are stepped over. Windows sharing
one partitioning and ordering run in one sort after one shuffle. A series
holds at most one row per week, so per-series arrays and frames (sequences,
rolling windows) stay bounded by the length of the calendar, not by data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import SERIES_KEYS
from ..functions.ids import key_id

K = list(SERIES_KEYS)
SEQUENCE_FEATURES = ["checkout_price", "base_price", "emailer_for_promotion",
                     "homepage_featured", "is_holiday", "num_orders"]

# Fixed one-hot vocabulary: field and its known values, in encoding order.
DEFAULT_VOCABULARY = {
    "center_type": ["TYPE_A", "TYPE_B", "TYPE_C"],
    "category": ["Main", "Soup", "Salad", "Dessert", "Drink", "Side"],
    "cuisine": ["Levantine", "Nordic", "Fusion", "Coastal", "Highland", "Street"],
    "country": ["Norvania", "Estmark", "Suldara", "Kerivo", "Tamsel"],
}


def series_window() -> Window:
    return Window.partitionBy(*K).orderBy("week")


def lags(df: DataFrame, value: str, ks: list[int], name: str = "lag_{k}") -> DataFrame:
    w = series_window()
    return df.withColumns({name.format(k=k): F.lag(value, k).over(w) for k in ks})


def rolling_stats(df: DataFrame, value: str, sizes: list[int]) -> DataFrame:
    """Trailing mean and sample deviation over the last ``n`` rows, current row included."""
    cols = {}
    for n in sizes:
        frame = series_window().rowsBetween(1 - n, 0)
        cols[f"rolling_mean_{n}"] = F.avg(value).over(frame)
        cols[f"rolling_std_{n}"] = F.stddev_samp(value).over(frame)
    return df.withColumns(cols)


def add_ewma(df: DataFrame, value: str, out: str = "ewma", span: float = 4.0) -> DataFrame:
    """Add the adjusted exponentially weighted mean of ``value`` over all
    earlier-or-equal rows of each series, in week order.

    ``Σ (1-α)^i x[t-i] / Σ (1-α)^i`` with ``α = 2 / (span + 1)``; a null value
    adds nothing but still ages the weights, so across a run of nulls the mean
    stays at its value on the last non-null row. Null until the first value.

    The sums are running window sums with weights ``(1-α)^-k`` counted from
    the start of a segment of rows. Segments are as long as the weights stay
    finite, and each one starts from the closing sums of those before it.
    """
    decay = max(1.0 - 2.0 / (span + 1.0), 1e-12)
    seg_len = max(1, int(300 / -math.log(decay)))
    series = Window.partitionBy(*K).orderBy("week")
    rows = df.withColumn("_r", F.row_number().over(series) - 1).withColumns(
        {"_seg": F.floor(F.col("_r") / seg_len), "_k": F.pmod(F.col("_r"), F.lit(seg_len))})
    x, weight = F.col(value), F.pow(F.lit(1.0 / decay), F.col("_k"))
    running = Window.partitionBy(*K, "_seg").orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "_num": F.sum(weight * F.coalesce(x, F.lit(0.0))).over(running),
        "_den": F.sum(F.when(x.isNotNull(), weight).otherwise(F.lit(0.0))).over(running)})
    closing = F.when(F.col("_k") == seg_len - 1, F.struct((F.col("_num") * decay ** (seg_len - 1)).alias("n"),
                                                          (F.col("_den") * decay ** (seg_len - 1)).alias("d")))
    rows = rows.withColumn("_closed", F.collect_list(closing).over(series.rowsBetween(Window.unboundedPreceding, -1)))
    carry = lambda part: F.aggregate("_closed", F.lit(0.0), lambda total, c: total * decay ** seg_len + c[part]) * decay
    at_values = rows.withColumn("_e", F.when(x.isNotNull(), (F.col("_num") + carry("n")) / (F.col("_den") + carry("d"))))
    carried = F.last("_e", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, 0))
    return at_values.withColumn(out, carried).drop("_r", "_seg", "_k", "_num", "_den", "_closed", "_e")


def cyclical_week(df: DataFrame, period: int = 52) -> DataFrame:
    angle = F.lit(2 * math.pi) * F.col("week") / period
    return df.withColumns({"week_sin": F.sin(angle), "week_cos": F.cos(angle)})


def week_quarter(df: DataFrame) -> DataFrame:
    woy = F.pmod(F.col("week"), F.lit(52))
    return df.withColumns({"week_of_year": woy.cast("int"),
                           "quarter": (F.floor(woy / 13) + 1).cast("int")})


def fill_with_side_median(df: DataFrame, cols: list[str], cutoff: int = 145) -> DataFrame:
    """Null values take the median of the column over the series' rows on the same
    side of ``cutoff`` (history or horizon), else 0."""
    w = Window.partitionBy(*K, (F.col("week") > cutoff).alias("_side"))
    return df.withColumns({c: F.coalesce(F.col(c), F.median(c).over(w), F.lit(0.0)) for c in cols})


def one_hot_long(df: DataFrame, keys: list[str], vocabulary: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per input row and vocabulary entry; indicator 1 on an exact match, else 0."""
    vocab = vocabulary or DEFAULT_VOCABULARY
    entries = [F.struct(F.lit(field).alias("field"), F.lit(v).alias("value"),
                        F.coalesce((F.col(field) == v).cast("int"), F.lit(0)).alias("indicator"))
               for field, values in vocab.items() for v in values]
    return (df.select(*keys, F.explode(F.array(*entries)).alias("_e"))
            .select(*keys, "_e.field", "_e.value", "_e.indicator"))


def one_hot_wide(df: DataFrame, vocabulary: dict[str, list[str]] | None = None) -> DataFrame:
    """The same encoding as columns ``<field>_<value>`` for model input."""
    vocab = vocabulary or DEFAULT_VOCABULARY
    return df.withColumns({f"{field}_{v}": F.coalesce((F.col(field) == v).cast("int"), F.lit(0))
                           for field, values in vocab.items() for v in values})


def feature_vector(cols: list[str]) -> Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def training_sequences(history: DataFrame, length: int = 4, max_week: int = 145,
                       features: list[str] | None = None) -> DataFrame:
    """One sample per row with non-null orders and at least ``length`` earlier rows:
    the previous rows' feature vectors, oldest first, labelled with its orders."""
    feats = features or SEQUENCE_FEATURES
    frame = series_window().rowsBetween(-length, -1)
    return (history
            .withColumn("_vec", feature_vector(feats))
            .withColumn("features", F.collect_list("_vec").over(frame))
            .where(F.col("num_orders").isNotNull() & F.col("week").between(1, max_week)
                   & (F.size("features") == length))
            .select(*K, F.col("week").alias("target_week"), "features",
                    F.col("num_orders").alias("label")))


def latest_sequence(history: DataFrame, length: int = 4, max_week: int = 145,
                    features: list[str] | None = None) -> DataFrame:
    """The last ``length`` history rows of each series with that many, oldest first."""
    feats = features or SEQUENCE_FEATURES
    w = Window.partitionBy(*K).orderBy(F.col("week").desc())
    last = (history.where(F.col("week").between(1, max_week))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= length)
            .withColumn("_vec", feature_vector(feats)))
    seq = (last.groupBy(*K)
           .agg(F.sort_array(F.collect_list(F.struct("week", "_vec"))).alias("_rows"))
           .where(F.size("_rows") == length))
    return seq.select(*K, F.transform("_rows", lambda r: r["week"]).alias("weeks"),
                      F.transform("_rows", lambda r: r["_vec"]).alias("features"))


def sequence_scale(history: DataFrame, length: int = 4, fit_until: int = 116,
                   features: list[str] | None = None) -> DataFrame:
    """Mean and deviation of each feature over all vectors of the training samples up to ``fit_until``.

    A history row counts once for every sample that holds it. That number comes from
    one window, so the samples themselves are never built or exploded. One row per
    feature: (position, feature, mean, deviation); a constant feature has deviation 1.
    Without samples there are no rows.
    """
    feats, w = features or SEQUENCE_FEATURES, series_window()
    sample = (F.col("num_orders").isNotNull() & F.col("week").between(1, fit_until)
              & (F.count(F.lit(1)).over(w.rowsBetween(-length, -1)) == length))
    held = (history.withColumn("_sample", sample.cast("int"))
            .withColumn("_times", F.sum("_sample").over(w.rowsBetween(1, length))).where("_times > 0")
            .select("_times", feature_vector(feats).alias("_vec")))
    # Sums of squares are taken around the mean: large orders would drown small deviations otherwise.
    mean = lambda x: F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.sum(F.col("_times") * x) / F.sum("_times"))
    means = held.select(F.array(*[mean(F.get("_vec", F.lit(i))) for i in range(len(feats))])).scalar()
    gaps = held.withColumn("_means", means).withColumn("_gap", F.zip_with("_vec", "_means", lambda x, m: x - m))
    spread = [F.sqrt(F.sum(F.col("_times") * F.pow(F.get("_gap", F.lit(i)), F.lit(2))) / F.sum("_times"))
              for i in range(len(feats))]
    return (gaps.groupBy("_means").agg(F.array(*spread).alias("_spread"))
            .select(F.posexplode(F.arrays_zip(F.array(*map(F.lit, feats)).alias("feature"), "_means", "_spread")))
            .select(F.col("pos").alias("position"), F.col("col.feature").alias("feature"), F.col("col._means").alias("mean"),
                    F.when(F.col("col._spread") == 0, 1.0).otherwise(F.col("col._spread")).alias("deviation")))


def scale_sequences(samples: DataFrame, scale: DataFrame) -> DataFrame:
    """Samples with every vector of ``features`` on the given scale; none if the scale has no rows."""
    rows = scale.select(F.array_sort(F.collect_list(F.struct("position", "mean", "deviation")))).scalar()
    scaled = F.transform("features", lambda v: F.zip_with(v, F.col("_scale"), lambda x, s: (x - s["mean"]) / s["deviation"]))
    return (samples.withColumn("_scale", rows).where(F.size("_scale") > 0)
            .withColumn("features", scaled).drop("_scale"))


def seeded_split(keys: list[str], seed: int = 42, test_share: float = 0.2) -> Column:
    """'test' with probability ``test_share`` from a hash of the seed and the key alone."""
    bucket = F.pmod(key_id(f"split-{seed}", *keys), F.lit(1_000_000))
    return F.when(bucket < int(round(test_share * 1_000_000)), F.lit("test")).otherwise(F.lit("train"))


def standardize(df: DataFrame, cols: list[str], fit_rows: Column, suffix: str = "_z") -> DataFrame:
    """Z-scores with means and population deviations fitted on ``fit_rows`` only.

    All statistics come from one aggregation of the fitted rows, a scalar
    subquery that is inlined into the projection; a zero deviation scales by 1.
    """
    stats = df.where(fit_rows).select(F.struct(*[
        F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(c) for c in cols])).scalar()
    scale = lambda c: F.when(stats[c]["std"] == 0, F.lit(1.0)).otherwise(stats[c]["std"])
    return df.withColumns({c + suffix: (F.col(c) - stats[c]["mean"]) / scale(c) for c in cols})
