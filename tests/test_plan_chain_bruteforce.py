"""The detailed plan, its costs, advice, carbon reports and emissions timeline,
recomputed row by row in plain Python from the latest forecast."""

import math

import numpy as np
import pandas as pd
import pytest

from demand_engine.plans import carbon, planning


@pytest.fixture(scope="module")
def forecast(data_root):
    fs = pd.read_parquet(f"{data_root}/sf0.01/forecast_snapshots.parquet")
    fs = fs[fs.predicted_orders.notna()]
    fs = fs.sort_values(["created_at", "run_id"], ascending=False).drop_duplicates(["center_id", "meal_id", "week"])
    fs["f"] = fs.predicted_orders.clip(lower=0)
    return fs.sort_values(["center_id", "meal_id", "week"])[["center_id", "meal_id", "week", "f"]]


@pytest.fixture(scope="module")
def stock(forecast):
    rows = []
    for (c, m), g in forecast.groupby(["center_id", "meal_id"]):
        f = g.f.tolist()
        nxt = f[1:] + f[-1:]
        for i, (week, fi) in enumerate(zip(g.week, f)):
            ltd = sum(nxt[max(0, i - 2):i + 1]) / 3
            r = max(fi * 1.1, ltd * 3 * 1.1)
            u = r + r * 0.05
            req = math.ceil(u + u * (1 / 0.9 - 1))
            level, d = float(req), fi / 7
            for day in range(1, 8):
                spoil = level * (0.05 / 7)
                rows.append((c, m, week, day, (week - 1) * 7 + day, req, level, d, spoil, fi))
                level = max(0.0, level - d - spoil)
    return pd.DataFrame(rows, columns=["center_id", "meal_id", "week", "day", "doy", "req", "level", "d", "spoil", "f"])


def close(a, b, tol=1e-9):
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-9)


def test_daily_stock(spark, data_root, stock):
    got = planning.detailed_daily_stock(spark, f"{data_root}/sf0.01").toPandas()
    got = got.sort_values(["center_id", "meal_id", "week", "day"]).reset_index(drop=True)
    exp = stock.sort_values(["center_id", "meal_id", "week", "day"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got.required_inventory.values == exp.req.values).all()
    assert np.allclose(got.inventory_level, exp.level, rtol=1e-12, atol=1e-9)
    assert (got.stockout.values == (exp.level < exp.d).values).all()
    assert np.allclose(got.shortage_cost, 10 * np.maximum(0, exp.d - exp.level), rtol=1e-12, atol=1e-9)


def test_costs_advice_and_carbon(spark, data_root, stock):
    d = f"{data_root}/sf0.01"
    costs = {r.center_id: r for r in planning.detailed_plan_costs(spark, d).collect()}
    advice = {}
    for r in planning.inventory_advice(spark, d).collect():
        advice.setdefault(r.center_id, []).append((r.position, r.code, r.value))
    report = {r.center_id: r for r in carbon.carbon_report_detailed(spark, d).collect()}
    for c, g in stock.groupby("center_id"):
        day1 = g[g.day == 1]
        storage, transport = (g.level * 0.5).sum(), day1.req.sum() * 2.0
        shortage = (np.maximum(0, g.d - g.level) * 10).sum()
        spoilage = g.spoil.sum() * 5.5
        demand = g.d.sum()
        service = 1.0 if demand == 0 else max(0, min(1, 1 - np.maximum(0, g.d - g.level).sum() / demand))
        waste = day1.req.sum() * 0.05
        r = costs[c]
        assert close(r.storage_cost, round(storage, 2)) and close(r.transport_cost, round(transport, 2))
        assert close(r.spoilage_cost, round(spoilage, 2)) and close(r.service_level, service)
        assert close(r.total_cost, storage + transport + shortage + spoilage, 1e-12)
        assert close(r.waste, waste) and close(r.mean_level, g.level.mean(), 1e-12)
        spoil_meal = g.groupby("meal_id").spoil.sum()
        worst_meal = min(m for m, v in spoil_meal.items() if v == spoil_meal.max())
        day_rate = g.assign(s=(g.level < g.d).astype(float)).groupby("day").s.mean()
        worst_day = min(dd for dd, v in day_rate.items() if v == day_rate.max())
        parts = [round(storage, 2), round(transport, 2), round(shortage, 2), round(spoilage, 2)]
        expected = [("worst_meal", float(worst_meal))]
        if day_rate.max() > 0.1:
            expected.append(("worst_day", float(worst_day)))
        if service < 0.95:
            expected.append(("raise_buffer", service))
        elif service > 0.99:
            expected.append(("cut_buffer", service))
        expected.append(("dominant_cost", float(parts.index(max(parts)) + 1)))
        if waste > 100:
            expected.append(("rotate_stock", waste))
        got = [(code, value) for _, code, value in sorted(advice[c])]
        assert [x[0] for x in got] == [x[0] for x in expected]
        assert all(close(a[1], b[1]) for a, b in zip(got, expected))
        units, level_sum, total_f = day1.req.sum(), g.level.sum(), day1.f.sum()
        tr, st, pk, ws = units * 250 * 0.1 / 1000, level_sum * 0.41 / 1000, units * 0.5 / 1000, waste * 2.5 / 1000
        rep = report[c]
        assert close(rep.transport_t, round(tr, 2)) and close(rep.storage_t, round(st, 2))
        assert close(rep.total_t, tr + st + pk + ws, 1e-12)
        intensity = (tr + st + pk + ws) * 1000 / (10 * total_f) if total_f > 0 else 0.0
        assert close(rep.intensity, intensity, 1e-12)


def test_emissions_timeline(spark, data_root, stock):
    got = carbon.emissions_timeline(spark, f"{data_root}/sf0.01").toPandas()
    daily = stock.groupby(["center_id", "doy"]).agg(level=("level", "sum"), d=("d", "sum"), spoil=("spoil", "sum"))
    daily = daily.reset_index().sort_values(["center_id", "doy"])
    daily["total"] = daily.level * 0.41 + daily.d * 0.1 * 50 + daily.d * 0.5 + daily.spoil * 2.5
    daily["cum"] = daily.groupby("center_id").total.cumsum()
    daily["risk"] = 100 * daily.total / daily.groupby("center_id").total.transform("max")
    got = got.sort_values(["center_id", "day_of_year"]).reset_index(drop=True)
    assert len(got) == len(daily)
    assert np.allclose(got.total_kg, daily.total, rtol=1e-10)
    assert np.allclose(got.cumulative_kg, daily.cum, rtol=1e-10)
    assert np.allclose(got.risk_index, daily.risk, rtol=1e-10)
    assert ((got.day_of_year - 1) // 7 + 1 == got.week).all() and ((got.day_of_year - 1) % 7 + 1 == got.day).all()


def _advice(parts, intensity, closing):
    """Carbon advice rules over (transport, storage, packaging, waste) with Truck, 0.3, Plastic."""
    dominant = parts.index(max(parts))
    items = []
    if dominant == 0:
        items.append("switch_transport")
    if dominant == 1:
        items += ["renewable_energy", "storage_efficiency"]
    if dominant == 2:
        items.append("switch_packaging")
    if dominant == 3:
        items.append("reduce_waste")
    if intensity > 0.8:
        items.append("reduce_intensity")
    if closing:
        if dominant != 0:
            items.append("local_sourcing")
        if len(items) < 3:
            items.append("seasonal_menus")
    return items


def test_simple_carbon_report_gap_and_advice(spark, data_root, forecast, stock):
    d = f"{data_root}/sf0.01"
    rows = []
    for (c, m), g in forecast.groupby(["center_id", "meal_id"]):
        f = g.f.tolist()
        for i, fi in enumerate(f):
            ltd = sum(f[max(0, i - 2):i + 1]) / len(f[max(0, i - 2):i + 1])
            r = max(fi * 1.1, ltd * 3 * 1.1)
            rows.append((c, r * 0.05, math.ceil(r + r * 0.05), fi))
    plan = pd.DataFrame(rows, columns=["center_id", "spoil", "final", "f"])
    simple = {r.center_id: r for r in carbon.carbon_report_simple(spark, d).collect()}
    simple_advice = {}
    for r in carbon.carbon_advice_simple(spark, d).collect():
        simple_advice.setdefault(r.center_id, []).append((r.position, r.code))
    for c, g in plan.groupby("center_id"):
        u, sp, dem = float(g.final.sum()), g.spoil.sum(), g.f.sum()
        parts = [u * 250 * 0.1 / 1000, u * 3.5 * 0.41 / 1000, u * 0.5 / 1000, sp * 2.5 / 1000 if u > 0 else 0.0]
        total = sum(parts)
        intensity = total * 1000 / (10 * dem) if dem > 0 else 0.0
        waste_rate = sp / u if u > 0 else 0.0
        score = max(0, 30 * (1 - intensity / 1.5)) + max(0, 25 * (1 - waste_rate / 0.3)) + 6 + 3 + 5
        r = simple[c]
        assert close(r.total_t, total, 1e-12) and close(r.intensity, intensity, 1e-12)
        assert close(r.score, score, 1e-12) and close(r.waste_rate, waste_rate, 1e-12)
        assert [code for _, code in sorted(simple_advice[c])] == _advice(parts, intensity, closing=False)
    detailed = {r.center_id: r for r in carbon.carbon_report_detailed(spark, d).collect()}
    advice = {}
    for r in carbon.carbon_advice_detailed(spark, d).collect():
        advice.setdefault(r.center_id, []).append((r.position, r.code))
    gaps = {(r.center_id, r.metric): r for r in carbon.industry_benchmark_gap(spark, d).collect()}
    service = {r.center_id: r.service_level for r in planning.detailed_plan_costs(spark, d).collect()}
    for c, rep in detailed.items():
        parts = [rep.transport_t, rep.storage_t, rep.packaging_t, rep.waste_t]
        assert [code for _, code in sorted(advice[c])] == _advice(parts, rep.intensity, closing=True)
        for metric, value, bench, lower in (("intensity", rep.intensity, 0.8, True),
                                            ("waste_rate", rep.waste_rate, 0.15, True),
                                            ("renewable", 0.3, 0.2, False),
                                            ("service_level", service[c], 0.95, False)):
            gap = 100 * ((bench - value) if lower else (value - bench)) / bench
            assert close(gaps[(c, metric)].value, value, 1e-12)
            assert gaps[(c, metric)].gap_pct == round(gap, 1)


def test_spoilage_and_stockout_ranking(spark, data_root, stock):
    got = {(r.center_id, r.kind, r.item): r for r in
           planning.daily_spoilage_and_stockouts(spark, f"{data_root}/sf0.01").collect()}
    for c, g in stock.groupby("center_id"):
        for kind, series in (("meal", g.groupby("meal_id").spoil.sum()),
                             ("day", g.assign(s=(g.level < g.d).astype(float)).groupby("day").s.mean())):
            ranked = sorted(series.items(), key=lambda kv: (-kv[1], kv[0]))
            for rank, (item, value) in enumerate(ranked, start=1):
                r = got[(c, kind, item)]
                assert r.rank == rank and close(r.value, value, 1e-12)
