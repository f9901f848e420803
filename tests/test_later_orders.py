"""Jobs on later deliveries, yearly forecasts and tables of date requests."""

import pytest

from demand_engine.plans import evaluation, planning


def test_yearly_plans_do_not_depend_on_other_years(spark, sf001):
    every = planning.yearly_forecast_plans(spark, sf001)
    one = planning.yearly_forecast_plans(spark, sf001, 2024)
    assert one.count() and one.exceptAll(every.where("base_year = 2024")).isEmpty()
    assert planning.yearly_forecast_plans(spark, sf001, 1999).isEmpty()


def test_runs_are_added_to_the_evaluation_history_once(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    rows = evaluation.evaluation_history(spark, sf001, path).count()
    evaluation.evaluation_history(spark, sf001, path)
    assert spark.read.parquet(path).count() == rows > 0
