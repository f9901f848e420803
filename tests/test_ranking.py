"""Global positions and exact quantiles from the distributed sort."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from demand_engine.operators.ranking import exact_quantiles, global_positions


def test_global_positions_are_contiguous_and_ordered(spark):
    rng = np.random.default_rng(5)
    vals = rng.integers(0, 1000, 5000).tolist()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long").repartition(17)
    out = global_positions(df, [F.col("v"), F.col("id")], "pos").collect()
    ordered = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, 5001))
    assert [(r.v, r.id) for r in ordered] == sorted((v, i) for i, v in enumerate(vals))


def test_exact_quantiles_match_numpy_on_awkward_groups(spark):
    rng = np.random.default_rng(9)
    groups = {
        "single": [3.5],
        "constant": [2.0] * 7,
        "ties": rng.integers(0, 4, 400).astype(float).tolist(),
        "spread": rng.normal(100, 30, 1001).tolist(),
        "with_nulls": [1.0, None, 5.0, None, 2.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "g", "v", probs).collect()}
    for g, vs in groups.items():
        clean = np.array([v for v in vs if v is not None])
        assert got[g].n == len(clean)
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(clean, p), rel=1e-12, abs=1e-12)
