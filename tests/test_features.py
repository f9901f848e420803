"""Window features against worked values and an independent pandas computation."""

import math

import numpy as np
import pandas as pd
import pytest

from demand_engine.operators import features as ft

ORDERS = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0]


@pytest.fixture()
def series(spark):
    return spark.createDataFrame([(1, 10, w + 1, x) for w, x in enumerate(ORDERS)],
                                 "center_id bigint, meal_id bigint, week int, num_orders double")


def ordered(df, name):
    return [r[name] for r in df.orderBy("week").collect()]


def test_rolling_mean_and_std(series):
    out = ft.rolling_stats(series, "num_orders", [4])
    assert ordered(out, "rolling_mean_4") == pytest.approx([10, 15, 20, 25, 35, 45])
    std = ordered(out, "rolling_std_4")
    assert std[0] is None
    assert std[1:] == pytest.approx([7.071068, 10, 12.909944, 12.909944, 12.909944])


def test_ewma_worked_values(series):
    out = ft.add_ewma(series, "num_orders")
    assert ordered(out, "ewma") == pytest.approx([10, 16.25, 23.265306, 30.955882, 39.215822, 47.936359])


def test_ewma_matches_pandas_with_gaps_and_nulls(spark):
    rng = np.random.default_rng(7)
    weeks = sorted(rng.choice(np.arange(1, 150), 60, replace=False).tolist())
    values = [None if i % 7 == 3 else float(v) for i, v in enumerate(rng.gamma(2.0, 50.0, 60))]
    df = spark.createDataFrame([(1, 2, int(w), v) for w, v in zip(weeks, values)],
                               "center_id bigint, meal_id bigint, week int, num_orders double")
    got = ordered(ft.add_ewma(df, "num_orders"), "ewma")
    expected = pd.Series(values, dtype=float).ewm(span=4, adjust=True, ignore_na=False).mean().tolist()
    for g, e in zip(got, expected):
        assert (g is None and math.isnan(e)) or g == pytest.approx(e, rel=1e-12)


def test_lags_count_rows_not_weeks(spark):
    df = spark.createDataFrame([(1, 1, w, float(w)) for w in (1, 2, 5, 9)],
                               "center_id bigint, meal_id bigint, week int, num_orders double")
    out = ft.lags(df, "num_orders", [1, 2])
    assert ordered(out, "lag_1") == [None, 1.0, 2.0, 5.0]
    assert ordered(out, "lag_2") == [None, None, 1.0, 2.0]


def test_week_quarter_boundaries(spark):
    df = spark.createDataFrame([(13,), (51,), (52,)], "week int")
    got = [(r.week_of_year, r.quarter) for r in ft.week_quarter(df).orderBy("week").collect()]
    assert got == [(13, 2), (51, 4), (0, 1)]


def test_training_sequences_previous_rows_oldest_first(spark):
    rows = [(1, 1, w, 1.0, 2.0, 0, 1, None, float(w * 10)) for w in range(1, 7)]
    df = spark.createDataFrame(rows, "center_id bigint, meal_id bigint, week int, checkout_price double, "
                                     "base_price double, emailer_for_promotion int, homepage_featured int, "
                                     "is_holiday int, num_orders double")
    seqs = ft.training_sequences(df, 4).orderBy("target_week").collect()
    assert [s.target_week for s in seqs] == [5, 6]
    assert [v[-1] for v in seqs[0].features] == [10.0, 20.0, 30.0, 40.0]
    assert seqs[0].features[0] == [1.0, 2.0, 0.0, 1.0, 0.0, 10.0]
    assert seqs[0].label == 50.0


def test_one_hot_unseen_and_null_are_zero(spark):
    df = spark.createDataFrame([(1, "TYPE_A", None, "Unknownia", "Main")],
                               "id bigint, center_type string, cuisine string, country string, category string")
    out = {(r.field, r.value): r.indicator for r in ft.one_hot_long(df, ["id"]).collect()}
    assert len(out) == 20
    assert out[("center_type", "TYPE_A")] == 1 and out[("category", "Main")] == 1
    assert sum(out.values()) == 2


def test_seeded_split_share_and_stability(spark):
    keys = spark.range(20000).selectExpr("id as center_id", "id % 7 as meal_id", "cast(id % 155 as int) as target_week")
    a = keys.withColumn("split", ft.seeded_split(["center_id", "meal_id", "target_week"]))
    share = a.where("split = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01
    b = keys.repartition(13).withColumn("split", ft.seeded_split(["center_id", "meal_id", "target_week"]))
    assert a.exceptAll(b).count() == 0


def test_standardize_population_std_on_fit_rows(spark):
    df = spark.createDataFrame([(w, float(w)) for w in range(1, 11)], "week int, x double")
    out = ft.standardize(df, ["x"], df.week <= 4).orderBy("week").collect()
    mean, std = 2.5, np.std([1, 2, 3, 4])
    assert out[0].x_z == pytest.approx((1 - mean) / std)
    assert out[9].x_z == pytest.approx((10 - mean) / std)


def test_ewma_long_series_across_segments(spark):
    """Series longer than a segment, with a long run of nulls, still match pandas."""
    rng = np.random.default_rng(11)
    n = 2600
    values = [None if 1500 <= i < 1750 or i % 9 == 4 else float(v) for i, v in enumerate(rng.gamma(2.0, 30.0, n))]
    df = spark.createDataFrame([(1, 2, i + 1, v) for i, v in enumerate(values)],
                               "center_id bigint, meal_id bigint, week int, num_orders double")
    got = ordered(ft.add_ewma(df, "num_orders"), "ewma")
    expected = pd.Series(values, dtype=float).ewm(span=4, adjust=True, ignore_na=False).mean().tolist()
    assert len(got) == n
    for g, e in zip(got, expected):
        assert (g is None and math.isnan(e)) or g == pytest.approx(e, rel=1e-10)
