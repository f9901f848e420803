"""Holiday precedence, weather and weekday factors, and calendar arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demand_engine.functions import calendar as cal
from demand_engine.functions.numeric import round_half_even_exact

HOLIDAY_SCHEMA = ("holiday_id bigint, layer string, country string, year int, month int, day int, "
                  "name string, factor double, countries array<string>, list_position int")


@pytest.fixture()
def holidays(spark):
    return spark.createDataFrame([
        (1, "global", None, None, 1, 1, "New Year", 1.5, None, 1),
        (2, "country", "Aland", None, 1, 1, "Aland Day", 1.3, None, 2),
        (3, "event", None, 2025, 1, 1, "Big Match", 1.8, ["Aland"], 3),
        (4, "country", "Aland", 2024, 3, 3, "Once", 1.2, None, 4),
        (5, "country", "Aland", None, 3, 3, "Every Year", 1.4, None, 5),
        (6, "event", None, 2025, 6, 6, "Festival", 1.7, ["global", "Other"], 6),
        (7, "event", None, 2025, 6, 6, "Second Festival", 1.9, ["global"], 7),
    ], HOLIDAY_SCHEMA)


def test_calendar_arithmetic(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 27),), (dt.date(2019, 12, 31),)], "d date")
    out = df.select(cal.running_week("d").alias("w"), cal.weekday_factor("d").alias("f")).collect()
    assert [r.w for r in out] == [278, 0]
    assert out[0].f == 1.2
    wk = spark.createDataFrame([(146,)], "week int").select(
        cal.week_start("week").alias("s"), cal.week_end("week").alias("e"),
        cal.first_monday_on_or_after(F.lit(dt.date(2022, 10, 12))).alias("m")).first()
    assert (wk.s, wk.e, wk.m) == (dt.date(2022, 10, 12), dt.date(2022, 10, 18), dt.date(2022, 10, 17))


def test_python_style_rounding(spark):
    df = spark.createDataFrame([(2.675,), (1.15 * 1.1,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_even_exact("x", 2)).collect()] == [
        round(2.675, 2), round(1.15 * 1.1, 2), round(0.125, 2)]
