"""Steps that must not grow faster than the tables: what is computed once, summed first or dealt out."""

import re

import pytest

from demand_engine.operators import features as ft
from demand_engine.operators.history import latest_per_key
from demand_engine.plans import  profiling

from .test_plans import plan_text


def test_the_latest_row_is_picked_whole(spark):
    rows = spark.createDataFrame([(1, 1, "a", None), (1, 2, None, 5), (2, 1, "c", 6)], "k int, at int, s string, n int")
    latest = latest_per_key(rows, ["k"], ["at"])
    assert plan_text(latest).count("partial_max_by") == 1
    assert sorted(latest.collect()) == [(1, 2, None, 5), (2, 1, "c", 6)]
    assert sorted(latest_per_key(rows, ["k"], ["at"], ["n"]).collect()) == [(1, 5), (2, 6)]
    assert sorted(latest_per_key(rows, ["k"], ["at"], ["k"]).collect()) == [(1,), (2,)]


def test_center_sketches_are_dealt_by_center(spark, sf001):
    assert "hashpartitioning(center_id" in plan_text(profiling.approx_series_counts(spark, sf001)).split("REPARTITION_BY_COL")[0].splitlines()[-1]
