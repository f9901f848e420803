"""Inventory plans on small hand-made forecasts with known answers."""

import pytest
from pyspark.sql import functions as F

from demand_engine.operators import carbon as co
from demand_engine.operators import inventory as inv

FORECAST = [70.0, 140.0, 35.0, 0.0]


@pytest.fixture()
def fc(spark):
    return spark.createDataFrame([(1, 10, 146 + i, f) for i, f in enumerate(FORECAST)],
                                 "center_id bigint, meal_id bigint, week int, forecast double")


def col(df, name, order="week"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


def test_simple_plan_lead_cover_and_final_inventory(fc):
    plan = inv.simple_plan(fc)
    assert col(plan, "lead_time_demand") == pytest.approx([70, 105, 81.666667, 58.333333])
    assert col(plan, "final_inventory") == [243, 364, 283, 203]


def test_simple_plan_costs_per_row(fc):
    plan = inv.simple_plan(fc)
    first = plan.orderBy("week").first()
    assert first.storage_cost == 243 * 0.5 * 7
    assert first.transport_cost == 243 * 2.0
    assert first.shortage_cost == 0.0
    assert first.total_cost == first.storage_cost + first.transport_cost


def test_detailed_requirements(fc):
    req = inv.detailed_requirements(fc)
    assert col(req, "required_inventory") == [180, 225, 225, 45]


def test_daily_stock_first_week(fc):
    stock = inv.daily_stock(inv.detailed_requirements(fc))
    week1 = stock.where("week = 146")
    assert col(week1, "inventory_level", "day") == pytest.approx(
        [180, 168.714286, 157.509184, 146.384118, 135.338517, 124.371814, 113.483443])
    assert col(week1, "day_of_year", "day") == [(146 - 1) * 7 + d for d in range(1, 8)]


def test_detailed_costs_and_kpis(fc):
    stock = inv.daily_stock(inv.detailed_requirements(fc))
    c = inv.detailed_costs(stock, ["center_id"]).first()
    assert c.storage_cost == pytest.approx(1949.32)
    assert c.transport_cost == 1350.0
    assert c.shortage_cost == 0.0
    assert c.spoilage_cost == pytest.approx(153.16)
    assert c.service_level == 1.0
    assert c.waste == pytest.approx(33.75)
    assert c.mean_level == pytest.approx(139.236948)


def test_stockout_branch(spark):
    req = spark.createDataFrame([(1, 10, 146, 70.0, 25)],
                                "center_id bigint, meal_id bigint, week int, forecast double, "
                                "required_inventory bigint")
    stock = inv.daily_stock(req, inv.PlanParams(spoilage=0.0))
    assert col(stock, "inventory_level", "day") == pytest.approx([25, 15, 5, 0, 0, 0, 0])
    assert stock.where("stockout").count() == 5
    assert stock.agg(F.sum("shortage_units")).first()[0] == pytest.approx(45)
    c = inv.detailed_costs(stock, ["center_id"], inv.PlanParams(spoilage=0.0)).first()
    assert c.service_level == pytest.approx(25 / 70)


def test_stock_never_negative_and_closed_form(spark):
    """The fold equals the closed form max(0, (r + d/s')(1-s')^(k-1) - d/s') for s' = s/7."""
    req = spark.createDataFrame([(1, 10, 146, 700.0, 300)],
                                "center_id bigint, meal_id bigint, week int, forecast double, "
                                "required_inventory bigint")
    stock = inv.daily_stock(req)
    levels = col(stock, "inventory_level", "day")
    s, d = 0.05 / 7, 100.0
    closed = [max(0.0, (300 + d / s) * (1 - s) ** k - d / s) for k in range(7)]
    assert min(levels) >= 0
    assert levels == pytest.approx(closed, abs=1e-9)


def test_carbon_detailed_tonnes(fc):
    stock = inv.daily_stock(inv.detailed_requirements(fc))
    costs = inv.detailed_costs(stock, ["center_id"])
    r = co.detailed_report(costs, ["center_id"]).first()
    assert r.transport_t == pytest.approx(16.88)
    assert r.storage_t == pytest.approx(1.6)
    assert r.packaging_t == pytest.approx(0.34)
    assert r.waste_t == pytest.approx(0.08)
    assert r.total_t == pytest.approx(16.875 + 1.598440 + 0.3375 + 0.084375, abs=1e-6)


def test_carbon_simple_tonnes(fc):
    r = co.simple_report(inv.simple_plan(fc), ["center_id"]).first()
    assert r.transport_t == pytest.approx(27.325)
    assert r.storage_t == pytest.approx(1.568455)
    assert r.packaging_t == pytest.approx(0.5465)
    assert r.waste_t == pytest.approx(0.1299375)


def test_advice_codes_cover_branches(spark):
    report = spark.createDataFrame(
        [(1, 5.0, 1.0, 1.0, 1.0, 2.0), (2, 1.0, 5.0, 1.0, 1.0, 0.1), (3, 1.0, 1.0, 5.0, 1.0, 0.1),
         (4, 1.0, 1.0, 1.0, 5.0, 0.1), (5, 1.0, 1.0, 1.0, 1.0, 0.1)],
        "center_id bigint, transport_t double, storage_t double, packaging_t double, waste_t double, "
        "intensity double")
    out = co.carbon_advice(report, ["center_id"])
    codes = {c: [r.code for r in out.where(f"center_id = {c}").orderBy("position").collect()]
             for c in range(1, 6)}
    assert codes[1] == ["switch_transport", "reduce_intensity", "seasonal_menus"]
    assert codes[2] == ["renewable_energy", "storage_efficiency", "local_sourcing"]
    assert codes[3] == ["switch_packaging", "local_sourcing", "seasonal_menus"]
    assert codes[4] == ["reduce_waste", "local_sourcing", "seasonal_menus"]
    # ties go to the first listed source
    assert codes[5][0] == "switch_transport"
    simple = co.carbon_advice(report, ["center_id"], rounded_compare=False, closing_rules=False)
    assert [r.code for r in simple.where("center_id = 1").orderBy("position").collect()] == [
        "switch_transport", "reduce_intensity"]
