"""Lists to pick from, carbon options, and holidays of events without countries. Small tables are made up here."""

import pytest

from demand_engine.operators import carbon
from demand_engine.plans import carbon as carbon_jobs
from demand_engine.plans import profiling
from demand_engine.sources.tables import read_table


def test_selection_lists_match_plain_counting(spark, sf001):
    orders = {(r.center_id, r.meal_id) for r in read_table(spark, sf001, "weekly_orders").select("center_id", "meal_id").collect()
              if r.center_id is not None and r.meal_id is not None}
    want = []
    for kind, at in (("center", 0), ("meal", 1)):
        names = {r[f"{kind}_id"]: (r[f"{kind}_name"] or "").strip() or None for r in read_table(spark, sf001, f"{kind}s").collect()}
        ids = sorted({pair[at] for pair in orders})
        want += [(kind, i, x, names.get(x), sum(pair[at] == x for pair in orders)) for i, x in enumerate(ids, 1)]
    assert sorted(map(tuple, profiling.selection_lists(spark, sf001).collect())) == sorted(want)


def test_carbon_options_agree_with_the_report(spark, sf001):
    rows = carbon_jobs.carbon_options(spark, sf001).collect()
    report = {r.center_id: r for r in carbon_jobs.carbon_report_detailed(spark, sf001).collect()}
    assert len(rows) == 16 * len(report)
    usual = [r for r in rows if (r.transport, r.packaging) == ("Truck", "Plastic")]
    assert {r.center_id: (r.total_t, r.score, r.saved_t) for r in usual} == {c: (r.total_t, r.score, 0.0) for c, r in report.items()}
    other = carbon_jobs.carbon_report_detailed(spark, sf001, cp=carbon.CarbonParams(transport="Rail", packaging="Paper")).collect()
    got = {r.center_id: r for r in rows if (r.transport, r.packaging) == ("Rail", "Paper")}
    for r in other:
        assert (got[r.center_id].total_t, got[r.center_id].score) == pytest.approx((r.total_t, r.score))
        assert got[r.center_id].saved_t == pytest.approx(report[r.center_id].total_t - r.total_t)


def test_carbon_options_use_each_center_s_own_setup(spark):
    costs = spark.createDataFrame([(c, 0.9, 100, 5.0, 40.0, 90.0) for c in (1, 2, 3)],
                                  "center_id long, service_level double, total_units long, waste double, total_level double, total_forecast double")
    setup = spark.createDataFrame([(1, 10.0, "Air", None, "Paper"), (2, None, "Cart", 1.0, None)],
                                  "center_id long, distance_km double, transport string, renewable double, packaging string")
    got = {(r.center_id, r.transport, r.packaging): r for r in carbon.option_reports(costs, "center_id", setup).collect()}

    def total(km, transport, renewable, packaging):
        return (100 * km * transport + 40 * ((1 - renewable) * 0.5 + renewable * 0.2) + 100 * packaging + 5 * 2.5) / 1000

    assert got[1, "Rail", "Reusable"].total_t == pytest.approx(total(10, 0.03, 0.3, 0.1))
    assert got[1, "Rail", "Reusable"].saved_t == pytest.approx(total(10, 2.0, 0.3, 0.25) - total(10, 0.03, 0.3, 0.1))
    assert got[2, "Truck", "Plastic"].total_t == pytest.approx(total(250, 0.1, 1.0, 0.5)) and got[2, "Truck", "Plastic"].saved_t == 0
    assert got[3, "Air", "Plastic"].saved_t == pytest.approx(total(250, 0.1, 0.3, 0.5) - total(250, 2.0, 0.3, 0.5))
