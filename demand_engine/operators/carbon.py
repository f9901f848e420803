"""Carbon footprint of an inventory plan, in two variants, plus advice and benchmarks.

Emission factors are in kg CO2e. Transport mode, packaging, distance and renewable
share are given once for all groups (``CarbonParams``) or per group as columns
(``CarbonColumns``); unknown names act as Truck and Plastic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even_exact, round_scaled

# Transport emission factor, kg CO2e per unit-km, by mode.
TRANSPORT_FACTORS = {"Truck": 0.1, "Rail": 0.03, "Ship": 0.02, "Air": 2.0}
# Packaging emission factor, kg CO2e per unit, by material.
PACKAGING_FACTORS = {"Plastic": 0.5, "Paper": 0.25, "Biodegradable": 0.15, "Reusable": 0.1}
# Sustainability score points by transport mode and by packaging material.
TRANSPORT_POINTS = {"Truck": 5, "Rail": 10, "Ship": 7, "Air": 1}
PACKAGING_POINTS = {"Plastic": 3, "Paper": 8, "Biodegradable": 12, "Reusable": 15}
# Storage emissions per unit-day from grid and from renewable power; waste per unit.
STORAGE_GRID, STORAGE_RENEWABLE, WASTE_FACTOR = 0.5, 0.2, 2.5
# Fixed distance per unit in the daily timeline, km; dollars per unit for intensity.
TIMELINE_KM, DOLLARS_PER_UNIT = 50, 10
# Industry benchmarks: lower is better for the first two, higher for the last two.
BENCHMARKS = {"intensity": 0.8, "waste_rate": 0.15, "renewable": 0.2, "service_level": 0.95}
LOWER_IS_BETTER = ("intensity", "waste_rate")


@dataclass(frozen=True)
class CarbonParams:
    distance_km: float = 250.0
    transport: str = "Truck"
    renewable: float = 0.3
    packaging: str = "Plastic"

    @property
    def transport_factor(self) -> float:
        return TRANSPORT_FACTORS.get(self.transport, TRANSPORT_FACTORS["Truck"])

    @property
    def packaging_factor(self) -> float:
        return PACKAGING_FACTORS.get(self.packaging, PACKAGING_FACTORS["Plastic"])

    @property
    def storage_factor(self) -> float:
        return (1 - self.renewable) * STORAGE_GRID + self.renewable * STORAGE_RENEWABLE

    @property
    def points(self) -> float:
        return (TRANSPORT_POINTS.get(self.transport, TRANSPORT_POINTS["Truck"])
                + PACKAGING_POINTS.get(self.packaging, PACKAGING_POINTS["Plastic"]))


def _looked_up(values: dict[str, float], name: Column, default: str) -> Column:
    known = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.coalesce(F.try_element_at(known, name), F.lit(values[default]))


class CarbonColumns:
    """``CarbonParams`` for each row, from its columns distance_km, transport, renewable and packaging."""

    distance_km = property(lambda self: F.col("distance_km"))
    renewable = property(lambda self: F.col("renewable"))
    transport_factor = property(lambda self: _looked_up(TRANSPORT_FACTORS, F.col("transport"), "Truck"))
    packaging_factor = property(lambda self: _looked_up(PACKAGING_FACTORS, F.col("packaging"), "Plastic"))
    storage_factor = property(lambda self: (1 - self.renewable) * STORAGE_GRID + self.renewable * STORAGE_RENEWABLE)
    points = property(lambda self: _looked_up(TRANSPORT_POINTS, F.col("transport"), "Truck")
                      + _looked_up(PACKAGING_POINTS, F.col("packaging"), "Plastic"))


def _positive_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _score(intensity: Column, waste_rate: Column, cp: CarbonParams | CarbonColumns) -> Column:
    return (F.greatest(F.lit(0.0), F.lit(30.0) * (F.lit(1.0) - intensity / 1.5))
            + F.greatest(F.lit(0.0), F.lit(25.0) * (F.lit(1.0) - waste_rate / 0.3))
            + F.lit(20.0 * cp.renewable) + F.lit(1.0 * cp.points))


def detailed_report(costs: DataFrame, by: list[str], cp: CarbonParams | CarbonColumns = CarbonParams()) -> DataFrame:
    """Footprint in tonnes of the detailed plan, from its costs per group.

    With ``CarbonColumns`` the columns that it reads belong to ``by``."""
    units = F.coalesce(F.col("total_units"), F.lit(0)).cast("double")
    transport = units * cp.distance_km * cp.transport_factor / 1000
    storage = F.col("total_level") * cp.storage_factor / 1000
    packaging = units * cp.packaging_factor / 1000
    waste = F.col("waste") * WASTE_FACTOR / 1000
    df = costs.select(
        *by, "service_level", units.alias("_U"), F.col("waste"), transport.alias("_transport"), storage.alias("_storage"),
        packaging.alias("_packaging"), waste.alias("_waste"),
        (transport + storage + packaging + waste).alias("_total"),
        F.coalesce(F.col("total_forecast"), F.lit(0.0)).alias("_D"))
    df = df.withColumns({
        "per_unit": _positive_ratio(F.col("_total") * 1000, F.col("_D")),
        "intensity": _positive_ratio(F.col("_total") * 1000, F.col("_D") * DOLLARS_PER_UNIT),
        "waste_rate": _positive_ratio(F.col("waste"), F.col("_U"))})
    return df.select(
        *by,
        round_scaled("_transport", 2).alias("transport_t"),
        round_scaled("_storage", 2).alias("storage_t"),
        round_scaled("_packaging", 2).alias("packaging_t"),
        round_scaled("_waste", 2).alias("waste_t"),
        F.col("_total").alias("total_t"),
        "per_unit", "intensity", "waste_rate", "service_level",
        round_half_even_exact(_score(F.col("intensity"), F.col("waste_rate"), cp), 1).alias("score"))


def option_reports(costs: DataFrame, key: str, setup: DataFrame | None = None) -> DataFrame:
    """Footprint and score of each group under every transport mode and packaging, with what the pair saves.

    ``costs`` has one row per ``key``. ``setup`` may give each group its present distance_km,
    transport, renewable and packaging; what is missing or unknown is as in ``CarbonParams``.
    """
    usual = CarbonParams()
    if setup is None:
        setup = costs.select(key).limit(0).selectExpr(key, "null distance_km", "null transport", "null renewable", "null packaging")
    now = setup.select(key, *[F.col(c).alias(f"_{c}") for c in ("distance_km", "transport", "renewable", "packaging")])
    named = lambda c, known, default: F.when(F.col(c).isin(*known), F.col(c)).otherwise(F.lit(default))
    pairs = F.array(*[F.struct(F.lit(t).alias("transport"), F.lit(p).alias("packaging"))
                      for t in TRANSPORT_FACTORS for p in PACKAGING_FACTORS])
    options = costs.join(now, key, "left").withColumns({
        "distance_km": F.coalesce(F.col("_distance_km").cast("double"), F.lit(usual.distance_km)),
        "renewable": F.coalesce(F.col("_renewable").cast("double"), F.lit(usual.renewable)),
        "present": F.struct(named("_transport", TRANSPORT_FACTORS, usual.transport).alias("transport"),
                            named("_packaging", PACKAGING_FACTORS, usual.packaging).alias("packaging")),
        "_pair": F.explode(pairs)}).select("*", "_pair.*")
    by = [key, "transport", "packaging", "distance_km", "renewable", "present"]
    report = detailed_report(options, by, CarbonColumns())
    is_present = F.struct("transport", "packaging") == F.col("present")
    present_total = F.max(F.when(is_present, F.col("total_t"))).over(Window.partitionBy(key))
    return report.withColumn("saved_t", present_total - F.col("total_t"))


def simple_report(plan: DataFrame, by: list[str], cp: CarbonParams = CarbonParams(),
                  f: str = "forecast") -> DataFrame:
    """Footprint in tonnes of the simple plan; storage assumes 3.5 days on hand."""
    agg = plan.groupBy(*by).agg(F.sum("final_inventory").cast("double").alias("_U"),
                                F.sum("spoilage_adjustment").alias("_spoil"),
                                F.sum(f).alias("_D"))
    u = F.col("_U")
    transport = u * cp.distance_km * cp.transport_factor / 1000
    storage = u * 3.5 * cp.storage_factor / 1000
    packaging = u * cp.packaging_factor / 1000
    waste = F.when(u > 0, F.col("_spoil") * WASTE_FACTOR / 1000).otherwise(F.lit(0.0))
    total = transport + storage + packaging + waste
    df = agg.select(*by, "_U", "_spoil", "_D", transport.alias("transport_t"), storage.alias("storage_t"),
                    packaging.alias("packaging_t"), waste.alias("waste_t"), total.alias("total_t"))
    df = df.withColumns({
        "per_unit": _positive_ratio(F.col("total_t") * 1000, F.col("_D")),
        "intensity": _positive_ratio(F.col("total_t") * 1000, F.col("_D") * DOLLARS_PER_UNIT),
        "waste_rate": _positive_ratio(F.col("_spoil"), u)})
    return df.select(*by, "transport_t", "storage_t", "packaging_t", "waste_t", "total_t",
                     "per_unit", "intensity", "waste_rate",
                     _score(F.col("intensity"), F.col("waste_rate"), cp).alias("score"))


def emissions_timeline(stock: DataFrame, by: list[str], cp: CarbonParams = CarbonParams()) -> DataFrame:
    """Kilograms of CO2e per group and running day, with running total and risk index."""
    daily = stock.groupBy(*by, "day_of_year").agg(
        F.sum("inventory_level").alias("inventory_level"),
        F.sum("daily_demand").alias("daily_demand"),
        F.sum("daily_spoilage").alias("daily_spoilage"))
    w_run = Window.partitionBy(*by).orderBy("day_of_year").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*by)
    storage = F.col("inventory_level") * cp.storage_factor
    transport = F.col("daily_demand") * cp.transport_factor * TIMELINE_KM
    packaging = F.col("daily_demand") * cp.packaging_factor
    waste = F.col("daily_spoilage") * WASTE_FACTOR
    kg = daily.withColumns({
        "week": (F.floor((F.col("day_of_year") - 1) / 7) + 1).cast("int"),
        "day": (F.pmod(F.col("day_of_year") - 1, F.lit(7)) + 1).cast("int"),
        "storage_kg": storage, "transport_kg": transport, "packaging_kg": packaging, "waste_kg": waste,
        "total_kg": storage + transport + packaging + waste})
    peak = F.max("total_kg").over(w_all)
    return kg.withColumns({
        "cumulative_kg": F.sum("total_kg").over(w_run),
        "risk_index": F.when(peak > 0, F.lit(100.0) * F.col("total_kg") / peak).otherwise(F.lit(0.0))})


def carbon_advice(report: DataFrame, by: list[str], cp: CarbonParams = CarbonParams(),
                  rounded_compare: bool = True, closing_rules: bool = True) -> DataFrame:
    """Ordered recommendation codes per group, driven by the dominant emission source.

    The detailed variant compares sources after rounding to 2 places and adds
    the local-sourcing and seasonal-menu rules; the simple variant compares the
    unrounded values and stops after the renewable-share rule.
    """
    sources = ["transport_t", "storage_t", "packaging_t", "waste_t"]
    vals = [round_scaled(s, 2) if rounded_compare else F.col(s) for s in sources]
    dominant = F.array_max(F.array(*[
        F.struct(v.alias("v"), F.lit(-i).alias("neg_pos"), F.lit(i).alias("idx"))
        for i, v in enumerate(vals)]))["idx"]
    is_t, is_s, is_p, is_w = [dominant == i for i in range(4)]
    air_or_truck = cp.transport in ("Air", "Truck")
    plastic_or_paper = cp.packaging in ("Plastic", "Paper")

    def code(name: str, cond: Column) -> Column:
        return F.when(cond, F.lit(name))

    items = [
        code("switch_transport", is_t & F.lit(air_or_truck)),
        code("renewable_energy", is_s & F.lit(cp.renewable < 0.5)),
        code("storage_efficiency", is_s),
        code("switch_packaging", is_p & F.lit(plastic_or_paper)),
        code("reduce_waste", is_w),
        code("reduce_intensity", F.col("intensity") > 0.8),
        code("more_renewables", F.lit(cp.renewable < 0.3)),
    ]
    arr = F.array_compact(F.array(*items))
    if closing_rules:
        arr = F.concat(arr, F.array_compact(F.array(code("local_sourcing", ~is_t))))
        arr = F.when(F.size(arr) < 3, F.concat(arr, F.array(F.lit("seasonal_menus")))).otherwise(arr)
    return (report.select(*by, F.posexplode(arr).alias("_pos", "code"))
            .select(*by, (F.col("_pos") + 1).cast("int").alias("position"), "code"))


def benchmark_gap(metrics: DataFrame, by: list[str]) -> DataFrame:
    """Distance of each metric from its industry benchmark in percent; positive is better.

    ``metrics`` holds one column per benchmark name.
    """
    long = metrics.unpivot(by, list(BENCHMARKS), "metric", "value")
    bench = F.create_map(*[x for k, v in BENCHMARKS.items() for x in (F.lit(k), F.lit(v))])
    b = bench[F.col("metric")]
    lower = F.col("metric").isin(*LOWER_IS_BETTER)
    gap = F.when(lower, F.lit(100.0) * (b - F.col("value")) / b).otherwise(
        F.lit(100.0) * (F.col("value") - b) / b)
    return long.select(*by, "metric", F.col("value").cast("double").alias("value"),
                       b.alias("benchmark"), round_half_even_exact(gap, 1).alias("gap_pct"))
