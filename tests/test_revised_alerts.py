"""The alert stream gives the batch result however a forecast run is cut into files. Small tables are made up here."""

import datetime as dt
import itertools

import pytest

from demand_engine.operators import alerts as al
from demand_engine.sources.tables import SCHEMAS, read_table
from demand_engine.streaming import forecast_alerts

T0 = dt.datetime(2022, 10, 12, 6, 0)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("alerts"))
    user = (1, "Ann", "ann@example.com", T0)
    rules = [(1, 1, 1, 1, "above", 100.0, True, T0), (2, 1, 1, 1, "below", 100.0, True, T0),
             (3, 1, 1, 1, "change_rate", 30.0, True, T0), (4, 1, 1, 2, "above", 1.0, True, T0)]
    tables = {"subscribers": [user], "alert_rules": rules, "notifications": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def row(run, meal, week, value):
    return run, T0, T0, 1, meal, week, value, "trees", "f"


# The alert of week 150 in the first piece is withdrawn or changed by week 151 in another one.
PIECES = [[row(1, 1, 150, 500.0), row(2, 1, 150, 7.0)], [row(1, 1, 151, 5.0), row(1, 2, 151, 9.0)],
          [row(1, 1, 149, 400.0), row(1, 1, 150, 500.0)]]


@pytest.mark.parametrize("order", itertools.permutations(range(3)))
def test_pieces_in_any_order_equal_the_batch_result(spark, data_dir, tmp_path, order):
    out = str(tmp_path / "out")
    for batch, i in enumerate([*order, order[0]]):  # one piece comes twice
        piece = spark.createDataFrame(PIECES[i], SCHEMAS["forecast_snapshots"])
        for _ in range(2):  # a batch may be replayed
            forecast_alerts.process_batch(spark, piece, batch, out, data_dir)
    rules = al.active_rules_with_owner(read_table(spark, data_dir, "alert_rules"), read_table(spark, data_dir, "subscribers"))
    complete = spark.createDataFrame(sum(PIECES, []), SCHEMAS["forecast_snapshots"])
    want = al.outbox_rows(al.evaluate_rules(rules, al.run_series_values(complete)))
    columns = ["notification_id", "rule_id", "run_id", "message"]
    got = forecast_alerts.outbox(spark, out).select(*columns).collect()
    assert sorted(got) == sorted(want.select(*columns).collect())
    assert sorted((r.rule_id, r.run_id) for r in got) == [(2, 1), (2, 2), (3, 1), (4, 1)]


def test_sent_messages_are_not_withdrawn(spark, data_dir, tmp_path):
    out, changed = str(tmp_path / "out"), str(tmp_path / "tables")
    first, second = (spark.createDataFrame(p, SCHEMAS["forecast_snapshots"]) for p in PIECES[:2])
    forecast_alerts.process_batch(spark, first, 0, out, data_dir)
    sent = [r for r in forecast_alerts.outbox(spark, out).collect() if (r.rule_id, r.run_id) == (1, 1)]
    for name in ("subscribers", "alert_rules"):
        read_table(spark, data_dir, name).write.parquet(f"{changed}/{name}.parquet")
    stored = [(r.notification_id, r.user_id, r.rule_id, r.message, True, T0, T0) for r in sent]
    spark.createDataFrame(stored, SCHEMAS["notifications"]).write.parquet(f"{changed}/notifications.parquet")
    forecast_alerts.process_batch(spark, second, 1, out, changed)
    assert sent[0] in forecast_alerts.outbox(spark, out).collect()


def test_only_the_folders_of_the_wanted_runs_are_read(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    for batch, run in enumerate((1, 2)):
        piece = spark.createDataFrame([row(run, 1, 150, 500.0)], SCHEMAS["forecast_snapshots"])
        forecast_alerts.process_batch(spark, piece, batch, out, data_dir)
    held = forecast_alerts.read_outbox(spark, out, runs=[2])
    assert {r.run_id for r in held.collect()} == {2}
    assert "(run_id" in held._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
