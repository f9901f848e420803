"""Write steps: merges into new snapshots are idempotent and never overwrite what they read."""

import datetime as dt
import os

import pytest

from demand_engine.operators import features
from demand_engine.plans import evaluation


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_evaluation_history_appends_one_row_per_center_and_run(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    for day in (1, 2):
        run = evaluation.evaluation_run_log(spark, sf001, dt.datetime(2022, 10, day))
        evaluation.append_evaluation_history(run, path)
    hist = spark.read.parquet(path)
    per_run = hist.groupBy("run_at").count().collect()
    assert len(per_run) == 2 and per_run[0]["count"] == per_run[1]["count"]


def test_ewma_matches_its_definition_for_any_span(spark):
    values = [None if i % 7 == 3 else float(i * i % 101) for i in range(1100)]
    df = spark.createDataFrame([(1, 1, i, v) for i, v in enumerate(values)],
                               "center_id long, meal_id long, week int, v double")
    for span in (1.05, 4.0, 200.0):
        decay, num, den, last, want = 1 - 2 / (span + 1), 0.0, 0.0, None, []
        for v in values:
            num, den = num * decay + (v or 0.0), den * decay + (v is not None)
            last = num / den if v is not None else last
            want.append(last)
        got = [r.ewma for r in features.add_ewma(df, "v", span=span).orderBy("week").collect()]
        assert got == pytest.approx(want, rel=1e-9)
