"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue in a stable pseudo-random order. A document's virtual
finish time is the number of words its source has served up to and including
it, divided by the source's target; repeats of a source queue up behind its
first pass. The mix takes documents by finish time until the total budget is
used up, so at any cut every source has had its share.

Running totals are kept in two levels: totals of small slices of a queue, then
positions inside a slice. A source that holds most rows is spread over all its
slices. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from demand_engine.llm.texts import read_table, settle, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLICES = 4096


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Target words per source: (source, source_size, target).

    ``sizes`` holds (source, size) rows. Sources in code-point order, null
    last, take ``weights`` in turn and share the total size. A target stops at
    ``most`` times its source's size; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_n") % len(weights) + 1)
    # Sources fill up in order of cap / weight. Those whose cap is reached before the
    # common level (words per unit of weight) take their cap, the rest take weight * level.
    fill = W.orderBy("_full", "_n")
    before = fill.rowsBetween(W.unboundedPreceding, -1)
    after = fill.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy()
    return (totals.withColumn("_n", (F.row_number().over(order) - 1).cast("int"))
            .withColumn("_weight", weight)
            .withColumn("_full", most * F.col("source_size") / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(everything)
                                   - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                        / F.sum("_weight").over(after))
            .withColumn("_level", F.min_by("_level", F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_n")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(F.col("_weight") * F.col("_level"), most * F.col("source_size").cast("double"))
                    .alias("target")))


def fair_mix(docs: DataFrame, weights=WEIGHTS, most: int = MAX_REPEATS, sizes: DataFrame | None = None) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, source and size (words, not null). Every row comes
    back with source_size, target and ``copies`` (0 to ``most``). Rows with
    equal ids are separate documents; columns that already have one of the new
    names are replaced. Sources without words get no target and
    no copies; a null source is a source of its own. An empty table gives an
    empty result.

    The queues are read several times. Where ``docs`` is wide or costly to
    compute, give its doc_id, source and size once more as a stored table,
    ``sizes``; ``docs`` itself is then read and shuffled once.
    """
    docs = docs.drop("source_size", "target", "copies")
    numbers = _queued(docs if sizes is None else sizes)
    slices = numbers.groupBy("source", "_queue", "_slice").agg(F.sum("size").alias("_words"))
    slices = slices.withColumn("_before", F.sum("_words").over(W.partitionBy("source").orderBy("_slice")) - F.col("_words"))
    targets = source_targets(numbers.select("source", "size"), weights, most)
    places = (slices.join(targets, slices.source.eqNullSafe(targets.source))
              .select("_queue", "_slice", "_before", "source_size", "target"))
    finish = lambda n: F.when(F.col("target") > 0, (n * F.col("source_size") + F.col("_served")) / F.col("target"))
    cut = _cut(_served(numbers, places).select(
        "_key", "size", F.explode(F.array(*[finish(F.lit(n)) for n in range(most)])).alias("_at")), most)
    taken = [F.when(F.struct(finish(F.lit(n)), F.col("_key")) <= F.struct(F.lit(cut[0]), F.lit(cut[1]).cast("long")), 1)
             .otherwise(0) if cut else F.lit(0) for n in range(most)]
    return (_served(_queued(docs), places).withColumn("copies", sum(taken[1:], taken[0]))
            .drop("_key", "_queue", "_slice", "_served", "_before"))


def _queued(docs: DataFrame) -> DataFrame:
    """Each document's place in the order of its source's queue, and the slice that it falls in."""
    return docs.withColumns({"_key": F.xxhash64("doc_id", F.lit("mix")), "_queue": F.struct("source")}).withColumn(
        "_slice", F.pmod(F.shiftright("_key", 32), F.lit(SLICES)))


def _served(queue: DataFrame, places: DataFrame) -> DataFrame:
    """Words that the queue has served up to and including each document.

    Window and join share one shuffle: a struct that holds a null equals another one.
    """
    inside = W.partitionBy("_queue", "_slice").orderBy("_key", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    return (queue.withColumn("_served", F.sum("size").over(inside)).join(places, ["_queue", "_slice"])
            .withColumn("_served", F.col("_served") + F.col("_before")))


def _cut(times: DataFrame, passes: int) -> tuple[float, int] | None:
    """Finish time and key of the last document within the budget, the size of one of the queued passes.

    The times are range-partitioned into narrow bands. Band totals find the band
    in which the budget ends; only that band is then summed row by row.
    """
    times = times.where("_at is not null").withColumn("_band", F.floor(F.col("_at") * SLICES))
    bands = times.groupBy("_band").agg(F.sum("size").alias("_words"))
    budget = F.sum("_words").over(W.partitionBy()) / passes
    last = (bands.select("_band", "_words", budget.alias("_budget"),
                         F.sum("_words").over(W.orderBy("_band")).alias("_sum"))
            .where("_sum >= _budget").orderBy("_band").limit(1).first())
    if last is None:
        return None
    running = F.sum("size").over(W.orderBy("_at", "_key").rowsBetween(W.unboundedPreceding, 0))
    rest = last._budget - (last._sum - last._words)
    row = (times.where(F.col("_band") == last._band).select("_at", "_key", running.alias("_sum"))
           .where(F.col("_sum") <= rest).orderBy(F.desc("_at"), F.desc("_key")).limit(1).first())
    return (row._at, row._key) if row else (last._band / SLICES, -(1 << 63))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return fair_mix(settle(docs)).select("doc_id", "size", "source_size", "target",
                                 (F.col("copies") * F.col("size")).alias("taken"))
