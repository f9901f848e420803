"""Forecast inputs: value column normalisation and year selection; date text handling."""

import datetime as dt

import pytest

from demand_engine.functions.calendar import long_date, parse_date
from demand_engine.operators.history import normalize_forecast


def test_normalize_forecast_picks_known_names(spark):
    df = spark.createDataFrame([(1, 146, 10.0, 99.0)], "center_id long, week int, prediction double, total_cost double")
    out = normalize_forecast(df)
    assert out.columns == ["center_id", "week", "forecasted_demand", "total_cost"]
    with pytest.raises(ValueError):
        normalize_forecast(df.drop("prediction"))


def test_long_date_and_parsing(spark):
    df = spark.createDataFrame([("2025-04-27",), (" 2025-4-7 ",), ("27/04/2025",), ("2023-02-30",), (None,)], "t string")
    rows = df.select(parse_date("t").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2025, 4, 27), dt.date(2025, 4, 7), None, None, None]
    assert df.limit(1).select(long_date(parse_date("t"))).first()[0] == "Sunday, April 27, 2025"
