"""History stored by series, and the scale of the sequence model's input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_engine.plans import features
from demand_engine.plans.common import history
from demand_engine.sources import series_table


def test_windows_on_stored_history_need_no_shuffle(spark, sf001, tmp_path):
    root = str(tmp_path / "history")
    assert series_table.read_series_table(spark, root, 4) is None
    series_table.write_series_table(history(spark, sf001).where("week < 9"), root, 4)
    stored = series_table.write_series_table(history(spark, sf001), root, 4)
    got = features.rolling_demand_stats(spark, sf001, stored)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    want = features.rolling_demand_stats(spark, sf001)
    assert want.count() == got.count() and got.exceptAll(want).isEmpty()
    name = stored.inputFiles()[0].split("/")[-2]
    for table in spark.catalog.listTables():
        if name.rsplit("-", 1)[1] in table.name:
            spark.sql(f"DROP TABLE {table.name}")  # as in a new session, which knows no tables yet
    again = series_table.read_series_table(spark, root, 4)
    got = features.rolling_demand_stats(spark, sf001, again)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString() and got.count() == want.count()


@pytest.mark.parametrize("length", [4, 12])
def test_training_windows_have_mean_zero_and_deviation_one(spark, sf001, length):
    got = features.scaled_sequences(spark, sf001, length).toPandas()
    assert set(got.kind) == {"train", "validation", "score"} and got.label.isna().equals(got.kind == "score")
    raw = features.training_sequences(spark, sf001, length).where("target_week <= 116").toPandas()
    flat = np.array([v for f in raw.features for v in f])
    std = flat.std(0)
    raw["want"] = [(np.array([*f]) - flat.mean(0)) / np.where(std == 0, 1, std) for f in raw.features]
    both = raw.merge(got, on=["center_id", "meal_id", "target_week"], suffixes=("_raw", ""))
    assert len(both) == len(raw) == (got.kind == "train").sum()
    assert np.allclose(np.array([[*f] for f in both.features]), np.stack(both.want), atol=1e-9)
    latest = features.latest_sequence(spark, sf001, length)
    assert (got.kind == "score").sum() == latest.count()


def test_scoring_uses_the_saved_scale(spark, sf001, tmp_path):
    root = str(tmp_path / "scale")
    with pytest.raises(ValueError):
        features.scaled_latest_sequence(spark, sf001, root)
    want = features.scaled_sequences(spark, sf001, scale_root=root).where("kind = 'score'").select("center_id", "meal_id", "features")
    got = features.scaled_latest_sequence(spark, sf001, root).select(*want.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
    assert features.scaled_sequences(spark, sf001, fit_until=0).isEmpty()  # nothing to fit the scale on


def test_constant_and_missing_features(spark):
    rows = [(1, 1, w, 2.5, None, 0, 0, 0, float(w)) for w in range(1, 9)]
    table = spark.createDataFrame(rows, "center_id long, meal_id long, week int, checkout_price double, base_price double, "
                                        "emailer_for_promotion int, homepage_featured int, is_holiday int, num_orders double")
    scale = {r.feature: (r["mean"], r.deviation) for r in features.ft.sequence_scale(table, 4).collect()}
    held = [o for t in range(5, 9) for o in range(t - 4, t)]
    assert scale["checkout_price"] == (2.5, 1.0) and scale["base_price"] == (0.0, 1.0)
    assert scale["num_orders"] == pytest.approx((np.mean(held), np.std(held)))
    assert features.ft.sequence_scale(table.where(F.col("week") < 5), 4).isEmpty()
