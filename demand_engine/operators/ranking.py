"""Global positions and exact quantiles without funnelling rows into one task.

A total order over a large table is computed as a range-partitioned sort.
Each row then carries its partition and its index inside the partition
(``monotonically_increasing_id``); the sorted rows are checkpointed so that
every later pass sees the same partitioning, and a table of per-partition
counts (one row per partition, a bound set by configuration, not by data)
turns the local index into a global position.

Exact interpolated quantiles use the same offsets over distinct values and
their counts: the values covering positions ``floor(p(n-1))`` and
``ceil(p(n-1))`` of each group are interpolated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_PARTITION_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in the total order ``order``.

    ``order`` must be a total order (add a unique tie-breaker) for the
    positions to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _PARTITION_BITS)
    counts = sorted_rows.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    local = F.col("_mid") - F.shiftleft(pid, _PARTITION_BITS)
    return (sorted_rows.join(F.broadcast(offsets.select("_pid", "_offset")), pid == F.col("_pid"))
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_mid", "_pid", "_offset"))


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """Linear-interpolated quantiles of ``value`` per ``group``: position ``p(n-1)``
    of the group's sorted non-null values, interpolated between its neighbours.

    Values are first counted per (group, value) with partial aggregation, so
    only distinct values are sorted: a flag column sorts two rows, a week
    column a calendar's worth. Each distinct value covers a range of
    positions; the values at the wanted positions are found by joining each
    group's wanted positions on the group and keeping the ranges that hold
    them. Returns one row per group with ``n`` and one column per probability.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
              .agg(F.count("*").alias("_c")))
    checkpoint_root(counts.sparkSession)
    ordered = (counts.orderBy("_g", "_v")
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _PARTITION_BITS)
    totals = ordered.groupBy(pid.alias("_pid")).agg(F.sum("_c").alias("_t"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    ranged = (ordered.withColumn("_pid", pid)
              .join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
              .withColumn("_end", F.col("_offset") + F.sum("_c").over(within))
              .withColumn("_start", F.col("_end") - F.col("_c") + 1))
    stats = ranged.groupBy("_g").agg(F.min("_start").alias("_first"), F.sum("_c").alias("n"))
    wanted = stats.select("_g", "_first", "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("n") - 1)).alias("k")) for i, p in enumerate(probs)
    ])).alias("_q")).select(
        "_g", "n", F.col("_q.i").alias("_i"),
        (F.col("_q.k") - F.floor("_q.k")).alias("_frac"),
        (F.col("_first") + F.floor("_q.k")).alias("_lo"),
        (F.col("_first") + F.ceil("_q.k")).alias("_hi"))
    targets = wanted.groupBy("_g").agg(F.array_distinct(F.flatten(F.collect_list(F.array("_lo", "_hi"))))
                                       .alias("_targets"))
    # One row per group, and groups are column names: small whatever the number of values.
    found = (ranged.join(F.broadcast(targets), "_g")
             .select("_g", "_v", F.explode(F.filter("_targets", lambda t: (t >= F.col("_start")) & (t <= F.col("_end"))))
                     .alias("_t")))
    lo = found.select("_g", F.col("_t").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = found.select("_g", F.col("_t").alias("_hi"), F.col("_v").alias("_vhi"))
    picked = (wanted.join(lo, ["_g", "_lo"]).join(hi, ["_g", "_hi"])
              .withColumn("_q", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))))
    return picked.groupBy(F.col("_g").alias(group), "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(nm) for i, nm in enumerate(names)])
