"""Profiling of the order history: overviews, descriptive statistics, missing
values, correlations, autocorrelation and approximate sketches.

Summaries are single aggregations with partial (map-side) aggregation, so
they scale with the number of input partitions. Exact quantiles come from a
distributed sort; ``approx_*`` variants use mergeable sketches for dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import SERIES_KEYS
from ..functions.numeric import safe_corr
from .ranking import exact_quantiles

K = list(SERIES_KEYS)


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in ("int", "bigint", "double", "float", "smallint")]


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column, as rows.

    Moments come from one partial aggregation; the exact quartiles from a
    distributed sort of each column's values (see ``ranking.exact_quantiles``).
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]))
        .alias("_e")).select("_e.*")
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"))
    quartiles = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return (stats.join(quartiles.drop("n"), "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts in floating columns), only columns with any."""
    def missing(c, t):
        cond = F.col(c).isNull()
        if t in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond).alias(c)
    counts = df.agg(*[missing(c, t) for c, t in df.dtypes])
    long = counts.unpivot([], [c for c in df.columns], "column_name", "nulls")
    return long.where(F.col("nulls") > 0)


def correlation_matrix(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Pearson r for every ordered pair over pairwise non-null rows, and the rank
    of each column by its correlation with ``target``.

    Each row becomes one (pair id, x, y) row per unordered pair and one grouped
    aggregate keyed by the small integer pair id computes every correlation;
    partial aggregation leaves one row per pair and input partition to
    shuffle. The result is mirrored into ordered pairs.
    """
    pairs = [(x, y) for i, x in enumerate(cols) for y in cols[i:]]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(x).cast("double").alias("vx"), F.col(y).cast("double").alias("vy"))
        for i, (x, y) in enumerate(pairs)])).alias("_p")).select("_p.*")
    xs = F.array(*[F.lit(x) for x, _ in pairs])
    ys = F.array(*[F.lit(y) for _, y in pairs])
    half = (long.groupBy("pair").agg(safe_corr(F.col("vy"), F.col("vx")).alias("r"))
            .select(F.element_at(xs, F.col("pair") + 1).alias("x"),
                    F.element_at(ys, F.col("pair") + 1).alias("y"), "r"))
    mirrored = half.where(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "r")
    full = half.unionByName(mirrored)
    w = Window.partitionBy("y").orderBy(F.col("r").desc_nulls_last(), F.col("x").asc())
    return full.withColumn("target_rank", F.when(F.col("y") == target, F.row_number().over(w)))


def autocorrelation(series_values: DataFrame, max_lag: int = 52, min_n: int = 11) -> DataFrame:
    """Autocorrelation per series at lags 1..min(max_lag, n-1) with the whole-series mean.

    ``series_values`` holds ``week`` and ``x`` per series; values are taken in
    week order and neighbours are by position. Each series is reduced to one
    array (bounded by its number of weeks) and the lags are computed with
    higher-order functions.
    """
    per = (series_values.groupBy(*K)
           .agg(F.sort_array(F.collect_list(F.struct("week", "x"))).alias("_rows"))
           .withColumn("_x", F.transform("_rows", lambda r: r["x"]))
           .withColumn("n", F.size("_x"))
           .where(F.col("n") >= min_n)
           .withColumn("_m", F.aggregate("_x", F.lit(0.0), lambda a, v: a + v) / F.col("n"))
           .withColumn("_d", F.transform("_x", lambda v: v - F.col("_m")))
           .withColumn("_den", F.aggregate("_d", F.lit(0.0), lambda a, v: a + v * v)))
    # All lags are computed beside the series' one array; only the results are exploded.
    products = F.transform(F.sequence(F.lit(1), F.least(F.lit(max_lag), F.col("n") - 1)), lambda lag: F.aggregate(
        F.sequence(F.lit(1), F.col("n") - lag), F.lit(0.0),
        lambda a, t: a + F.element_at("_d", t) * F.element_at("_d", t + lag)))
    lagged = (per.select(*K, "n", "_den", F.posexplode(products).alias("_pos", "_num"))
              .withColumn("lag", F.col("_pos") + 1))
    sqrt_n = F.sqrt(F.col("n").cast("double"))
    return lagged.select(*K, "lag",
                         F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("r"),
                         (F.lit(1.96) / sqrt_n).alias("band95"),
                         (F.lit(2.576) / sqrt_n).alias("band99"))
