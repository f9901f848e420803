"""Inventory plans from a forecast, in two variants.

* The **simple** plan (dashboard): per series and week, stock ``f(1+b)`` or
  the trailing lead-time cover, plus spoilage; priced per row.
* The **detailed** plan (library): a look-ahead lead-time cover and a
  transport-efficiency allowance give ``required_inventory``; each week then
  expands into a seven-day stock timeline with spoilage and stockouts.

Lead time counts forecast rows (weeks), not days. All windows partition by
the series key, so a plan costs one shuffle however many series there are;
the daily timeline is a per-row array expansion with no state across weeks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import SERIES_KEYS
from ..functions.numeric import round_scaled

K = list(SERIES_KEYS)
DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class PlanParams:
    buffer: float = 0.1
    lead_periods: int = 3
    spoilage: float = 0.05
    transport_efficiency: float = 0.9
    storage_cost: float = 0.5
    transport_cost: float = 2.0
    shortage_cost: float = 10.0


def _w(order: str = "week", keys: list[str] = K) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


# ---------------------------------------------------------------- simple plan

def simple_plan(forecast: DataFrame, p: PlanParams = PlanParams(), f: str = "forecast",
                keys: list[str] = K) -> DataFrame:
    """Dashboard plan per forecast row (see module doc); ``keys`` name one forecast's series."""
    grow = F.lit(1.0 + p.buffer)
    fc = F.col(f)
    out = forecast.withColumns({
        "base_inventory": fc * grow,
        "lead_time_demand": F.avg(fc).over(_w(keys=keys).rowsBetween(1 - p.lead_periods, 0))})
    req = F.col("required_inventory")
    out = out.withColumn("required_inventory",
                         F.greatest(F.col("base_inventory"), F.col("lead_time_demand") * p.lead_periods * grow))
    out = out.withColumns({"spoilage_adjustment": req * p.spoilage,
                           "final_inventory": F.ceil(req + req * p.spoilage).cast("bigint")})
    return price_simple_plan(out, p, f)


def price_simple_plan(plan: DataFrame, p: PlanParams = PlanParams(), f: str = "forecast") -> DataFrame:
    final = F.col("final_inventory")
    storage = final * p.storage_cost * DAYS_PER_WEEK
    transport = final * p.transport_cost
    shortage = F.greatest(F.lit(0.0), F.col(f) - final) * p.shortage_cost
    return plan.withColumns({"storage_cost": storage, "transport_cost": transport,
                             "shortage_cost": shortage, "total_cost": storage + transport + shortage})


def simple_plan_summary(plan: DataFrame, by: list[str] | None = None, f: str = "forecast") -> DataFrame:
    """Units, cost, cost per distinct week and service level per group."""
    by = list(by or [])
    shortage = F.greatest(F.lit(0.0), F.col(f) - F.col("final_inventory"))
    agg = plan.groupBy(*by).agg(
        F.sum("final_inventory").cast("bigint").alias("total_units"),
        F.sum("total_cost").alias("total_cost"),
        F.count_distinct("week").alias("weeks"),
        F.sum(shortage).alias("_short"),
        F.sum(f).alias("_demand"))
    return (agg
            .withColumn("cost_per_week", F.try_divide(F.col("total_cost"), F.col("weeks")))
            .withColumn("service_level",
                        F.when(F.col("_demand") > 0, F.lit(1.0) - F.col("_short") / F.col("_demand"))
                        .otherwise(F.lit(1.0)))
            .drop("_short", "_demand"))


def cost_shares(plan: DataFrame, by: list[str]) -> DataFrame:
    """One row per group and cost type with its total and percent share of the group's cost."""
    totals = plan.groupBy(*by).agg(
        F.sum("storage_cost").alias("storage"),
        F.sum("transport_cost").alias("transport"),
        F.sum("shortage_cost").alias("shortage"))
    long = totals.unpivot(by, ["storage", "transport", "shortage"], "cost_type", "total")
    group_total = F.sum("total").over(Window.partitionBy(*by))
    return long.withColumn(
        "share_pct", F.when(group_total != 0, F.lit(100.0) * F.col("total") / group_total))


def plan_against_actuals(plan: DataFrame, actual: str = "num_orders",
                         p: PlanParams = PlanParams()) -> DataFrame:
    """Shortage of a plan when real demand exceeds its ``final_inventory``."""
    short = F.greatest(F.lit(0.0), F.col(actual) - F.col("final_inventory"))
    return (plan.withColumn("shortage_units", short)
            .withColumn("shortage_cost", F.lit(p.shortage_cost) * F.col("shortage_units"))
            .withColumn("covered", F.col("shortage_units") == 0))


def policy_costs(forecast: DataFrame, actuals: DataFrame, by: list[str], buffers: list[int], leads: list[int],
                 p: PlanParams = PlanParams()) -> DataFrame:
    """What each pair of buffer (percent) and lead time would have cost per group against actual orders.

    ``actuals`` holds ``actual`` per series and week; forecast rows without one count
    for lead times but cost nothing. Returns ``plan_rows`` and ``policies``, an array of
    (cents, buffer_pct, lead_periods, cost). All settings share one window pass and one
    aggregation.
    """
    fc = F.col("forecast")
    leading = {f"_lead_{n}": F.avg(fc).over(_w().rowsBetween(1 - n, 0)) for n in leads}
    rows = forecast.withColumns(leading).join(actuals, [*K, "week"])

    def cost(buffer: int, lead: int) -> Column:
        grow = F.lit(1.0 + buffer / 100)
        required = F.greatest(fc * grow, F.col(f"_lead_{lead}") * lead * grow)
        final = F.ceil(required + required * p.spoilage)
        return (final * (p.storage_cost * DAYS_PER_WEEK + p.transport_cost)
                + F.greatest(F.lit(0.0), F.col("actual") - final) * p.shortage_cost)

    settings = [(b, n) for b in buffers for n in leads]
    sums = rows.groupBy(*by).agg(F.count("*").alias("plan_rows"),
                                 *[F.sum(cost(b, n)).alias(f"_{b}_{n}") for b, n in settings])
    return sums.select(*by, "plan_rows", F.array(*[
        F.struct(F.round(F.col(f"_{b}_{n}") * 100).cast("bigint").alias("cents"), F.lit(b).alias("buffer_pct"),
                 F.lit(n).alias("lead_periods"), F.col(f"_{b}_{n}").alias("cost")) for b, n in settings])
        .alias("policies"))


# -------------------------------------------------------------- detailed plan

def detailed_requirements(forecast: DataFrame, p: PlanParams = PlanParams(),
                          f: str = "forecast") -> DataFrame:
    """``required_inventory`` per forecast row, with a one-row look-ahead lead-time cover."""
    fc = F.col(f)
    grow = F.lit(1.0 + p.buffer)
    nxt = F.coalesce(F.lead(fc, 1).over(_w()), fc)
    ltd = F.sum("_next").over(_w().rowsBetween(1 - p.lead_periods, 0)) / F.lit(float(p.lead_periods))
    r = F.greatest(fc * grow, F.col("_ltd") * p.lead_periods * grow)
    u = r + r * p.spoilage
    required = F.ceil(u + u * F.lit(1.0 / p.transport_efficiency - 1.0)).cast("bigint")
    return (forecast.withColumn("_next", nxt).withColumn("_ltd", ltd)
            .withColumn("required_inventory", required).drop("_next", "_ltd"))


def _stock_levels(required: Column, demand: Column, spoil_rate: float) -> Column:
    """Seven opening stock levels of a week: start at ``required``, then
    ``max(0, level - demand - level * spoil_rate)`` each day."""
    start = F.array(required.cast("double"))
    return F.aggregate(
        F.sequence(F.lit(2), F.lit(DAYS_PER_WEEK)), start,
        lambda acc, _: F.concat(acc, F.array(F.greatest(
            F.lit(0.0),
            F.element_at(acc, -1) - demand - F.element_at(acc, -1) * F.lit(spoil_rate)))))


def daily_stock(requirements: DataFrame, p: PlanParams = PlanParams(), f: str = "forecast") -> DataFrame:
    """Seven rows per requirement row: the week's stock timeline with spoilage and shortage."""
    d = F.col(f) / DAYS_PER_WEEK
    spoil_rate = p.spoilage / DAYS_PER_WEEK
    level = F.col("inventory_level")
    day = (F.col("_pos") + 1).cast("int")
    shortage = F.greatest(F.lit(0.0), F.col("daily_demand") - level)
    return (requirements
            .select("*", d.alias("daily_demand"),
                    F.posexplode(_stock_levels(F.col("required_inventory"), d, spoil_rate))
                    .alias("_pos", "inventory_level"))
            .withColumns({
                "day": day,
                "day_of_year": ((F.col("week") - 1) * DAYS_PER_WEEK + day).cast("int"),
                "daily_spoilage": level * F.lit(spoil_rate),
                "inventory_cost": level * p.storage_cost,
                "stockout": level < F.col("daily_demand"),
                "shortage_units": shortage,
                "shortage_cost": shortage * p.shortage_cost})
            .drop("_pos"))


def detailed_costs(stock: DataFrame, by: list[str], p: PlanParams = PlanParams(),
                   f: str = "forecast") -> DataFrame:
    """Costs, service level, waste and mean stock of the detailed plan per group.

    Parts are rounded to 2 places NumPy-style; ``total_cost`` is the unrounded sum.
    """
    day1 = F.col("day") == 1
    unit_cost = p.storage_cost * DAYS_PER_WEEK + p.transport_cost
    agg = stock.groupBy(*by).agg(
        F.sum("inventory_cost").alias("_storage"),
        F.sum(F.when(day1, F.col("required_inventory"))).alias("_units"),
        F.sum("shortage_cost").alias("_shortage"),
        F.sum("daily_spoilage").alias("_spoil_units"),
        F.sum("shortage_units").alias("_short_units"),
        F.sum("daily_demand").alias("_demand"),
        F.sum(F.when(day1, F.col(f))).alias("_forecast"),
        F.sum("inventory_level").alias("total_level"),
        F.avg("inventory_level").alias("mean_level"))
    transport = F.coalesce(F.col("_units"), F.lit(0)).cast("double") * p.transport_cost
    spoil_cost = F.col("_spoil_units") * unit_cost
    service = F.when(F.col("_demand") == 0, F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0),
                                       F.lit(1.0) - F.col("_short_units") / F.col("_demand"))))
    return agg.select(
        *by,
        round_scaled("_storage", 2).alias("storage_cost"),
        round_scaled(transport, 2).alias("transport_cost"),
        round_scaled("_shortage", 2).alias("shortage_cost"),
        round_scaled(spoil_cost, 2).alias("spoilage_cost"),
        (F.col("_storage") + transport + F.col("_shortage") + spoil_cost).alias("total_cost"),
        service.alias("service_level"),
        (F.coalesce(F.col("_units"), F.lit(0)).cast("double") * p.spoilage).alias("waste"),
        "mean_level", "total_level",
        F.col("_units").alias("total_units"),
        F.col("_forecast").alias("total_forecast"))


def worst_items(stock: DataFrame, by: list[str]) -> DataFrame:
    """Spoilage per meal and stockout share per weekday, ranked worst first per group."""
    meals = (stock.groupBy(*by, "meal_id").agg(F.sum("daily_spoilage").alias("value"))
             .select(*by, F.lit("meal").alias("kind"), F.col("meal_id").cast("bigint").alias("item"),
                     "value"))
    days = (stock.groupBy(*by, "day").agg(F.avg(F.col("stockout").cast("double")).alias("value"))
            .select(*by, F.lit("day").alias("kind"), F.col("day").cast("bigint").alias("item"),
                    "value"))
    w = Window.partitionBy(*by, "kind").orderBy(F.col("value").desc(), F.col("item").asc())
    return meals.unionByName(days).withColumn("rank", F.row_number().over(w))


def inventory_advice(stock: DataFrame, costs: DataFrame, by: list[str],
                     p: PlanParams = PlanParams()) -> DataFrame:
    """Ordered recommendation codes per group, each with the value that triggered it.

    worst_meal always; worst_day when its stockout share exceeds 0.1;
    raise_buffer below 95% service, or cut_buffer above 99% when the buffer
    exceeds 0.05; the dominant cost (1 storage .. 4 spoilage, ties to the first);
    rotate_stock when waste exceeds 100 units.
    """
    ranked = worst_items(stock, by).where("rank = 1")
    worst = ranked.groupBy(*by).agg(
        F.max(F.when(F.col("kind") == "meal", F.col("item"))).alias("_worst_meal"),
        F.max(F.when(F.col("kind") == "day", F.col("item"))).alias("_worst_day"),
        F.max(F.when(F.col("kind") == "day", F.col("value"))).alias("_worst_day_rate"))
    labels = ["storage_cost", "transport_cost", "shortage_cost", "spoilage_cost"]
    # Largest value wins; the earlier label wins ties (larger negated position).
    dominant = F.array_max(F.array(*[
        F.struct(F.col(c).alias("v"), F.lit(-i).alias("neg_pos"), F.lit(i + 1).alias("code"))
        for i, c in enumerate(labels)]))["code"]
    sl = F.col("service_level")
    buffer_item = (F.when(sl < 0.95, F.struct(F.lit("raise_buffer").alias("code"), sl.alias("value")))
                   .when((sl > 0.99) & F.lit(p.buffer > 0.05),
                         F.struct(F.lit("cut_buffer").alias("code"), sl.alias("value"))))

    def item(code: str, value: Column) -> Column:
        return F.struct(F.lit(code).alias("code"), value.cast("double").alias("value"))

    items = F.array_compact(F.array(
        item("worst_meal", F.col("_worst_meal")),
        F.when(F.col("_worst_day_rate") > 0.1, item("worst_day", F.col("_worst_day"))),
        buffer_item,
        item("dominant_cost", dominant),
        F.when(F.col("waste") > 100, item("rotate_stock", F.col("waste")))))
    return (costs.join(worst, by, "left")
            .select(*by, F.posexplode(items).alias("_pos", "_item"))
            .select(*by, (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_item.code").alias("code"), F.col("_item.value").alias("value")))
