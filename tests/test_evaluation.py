"""Accuracy metrics and residual diagnostics on a worked case."""

import numpy as np
import pytest
from demand_engine.operators.normality import shapiro_wilk

ACTUAL = [100.0, 200.0, 0.0, 50.0, 150.0]
PREDICTED = [110.0, 190.0, 5.0, 40.0, 150.0]


@pytest.fixture()
def pairs(spark):
    return spark.createDataFrame([(1, 1, i + 1, a, p) for i, (a, p) in enumerate(zip(ACTUAL, PREDICTED))],
                                 "center_id bigint, meal_id bigint, week int, actual double, predicted double")


def test_shapiro_wilk_known_sample_and_calibration():
    w, p = shapiro_wilk(np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236.0]))
    assert w == pytest.approx(0.78881, abs=1e-4)
    assert p == pytest.approx(0.006704, abs=1e-4)
    rng = np.random.default_rng(3)
    ps = np.array([shapiro_wilk(rng.normal(size=30))[1] for _ in range(1000)])
    assert abs((ps < 0.05).mean() - 0.05) < 0.02
    assert np.isnan(shapiro_wilk(np.array([1.0, 2.0]))[0])
