"""Jobs checked against plain Python/pandas computations over the same tables."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from demand_engine.plans import features, profiling

from .conftest import scale_dir


def load(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def current_history(data_dir):
    wo = load(data_dir, "weekly_orders").dropna(subset=["week", "center_id", "meal_id"])
    wo = wo.sort_values(["loaded_at", "row_id"], ascending=False)
    wo = wo.drop_duplicates(["center_id", "meal_id", "week"], keep="first")
    return wo.sort_values(["center_id", "meal_id", "week"]).reset_index(drop=True)


def by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_demand_ewma_matches_pandas(spark, data_root, scale):
    d = scale_dir(data_root, scale)
    h = current_history(d)
    h["expected"] = (h.groupby(["center_id", "meal_id"])["num_orders"]
                     .transform(lambda s: s.ewm(span=4, adjust=True, ignore_na=False).mean()))
    got = by_key(features.demand_ewma(spark, d), ["center_id", "meal_id", "week"])
    assert len(got) == len(h)
    for r in h.itertuples():
        assert close(got[(r.center_id, r.meal_id, r.week)].ewma, r.expected, 1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_describe_and_null_counts_match_pandas(spark, data_root, scale):
    d = scale_dir(data_root, scale)
    wo = load(d, "weekly_orders")
    got = by_key(profiling.describe_numeric(spark, d), ["column_name"])
    numeric = [c for c in wo.columns if pd.api.types.is_numeric_dtype(wo[c]) and c != "loaded_at"]
    assert set(k[0] for k in got) == set(numeric)
    for c in numeric:
        s = wo[c].astype("float64").dropna()
        r = got[(c,)]
        assert r["count"] == len(s)
        if len(s):
            assert close(r.mean, s.mean(), 1e-9) and close(r["min"], s.min()) and close(r["max"], s.max())
            for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                assert close(r[name], s.quantile(q), 1e-9)
        if len(s) >= 2:
            assert close(r.std, s.std(ddof=1), 1e-9)
    nulls = {k[0]: r.nulls for k, r in by_key(profiling.null_counts(spark, d), ["column_name"]).items()}
    expected = {c: int(wo[c].isna().sum()) for c in wo.columns if wo[c].isna().sum() > 0}
    assert nulls == expected


def test_correlation_matrix_matches_pandas(spark, data_root):
    d = f"{data_root}/sf0.01"
    cols = profiling.CORRELATION_COLUMNS
    h = current_history(d)[cols].astype("float64")
    exp = h.corr(min_periods=2)
    got = by_key(profiling.correlation_matrix(spark, d), ["x", "y"])
    assert len(got) == len(cols) ** 2
    for x in cols:
        for y in cols:
            assert close(got[(x, y)].r, exp.loc[x, y], 1e-9)
    ranks = sorted((r.target_rank, r.x) for r in got.values() if r.y == "num_orders")
    order = exp["num_orders"].sort_values(ascending=False, na_position="last")
    assert [x for _, x in ranks][:3] == list(order.index)[:3]


def test_autocorrelation_matches_numpy(spark, data_root):
    d = f"{data_root}/sf0.01"
    h = current_history(d)
    h = h[h.num_orders.notna() & h.week.between(1, 145)]
    got = by_key(profiling.series_autocorrelation(spark, d), ["center_id", "meal_id", "lag"])
    count = 0
    for (c, m), g in h.groupby(["center_id", "meal_id"]):
        x = g.sort_values("week").num_orders.to_numpy()
        n = len(x)
        if n < 11:
            assert not any(k[:2] == (c, m) for k in got)
            continue
        dev = x - x.mean()
        den = float(np.sum(dev * dev))
        for lag in range(1, min(52, n - 1) + 1):
            r = got[(c, m, lag)]
            assert close(r.r, float(np.sum(dev[:-lag] * dev[lag:])) / den if den else None, 1e-9)
            assert close(r.band95, 1.96 / math.sqrt(n))
            count += 1
    assert count == len(got)


def test_approximate_quantiles_and_counts_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    h = current_history(d)
    v = h[h.num_orders.notna() & h.week.between(1, 145)]
    got = by_key(profiling.approx_demand_quantiles(spark, d), ["meal_id"])
    for meal, g in v.groupby("meal_id"):
        xs = np.sort(g.num_orders.to_numpy())
        n = len(xs)
        r = got[(meal,)]
        assert r.n == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= r[name] <= xs[hi - 1] and r[name] in set(xs)
    counts = by_key(profiling.approx_series_counts(spark, d), ["kind", "id"])
    for kind, key, partner in (("center", "center_id", "meal_id"), ("meal", "meal_id", "center_id")):
        for k, g in h.groupby(key):
            r = counts[(kind, k)]
            for got_n, exact in ((r.approx_series, g[partner].nunique()), (r.approx_weeks, g.week.nunique())):
                assert abs(got_n - exact) <= max(1, 0.05 * exact)


def layered(hol, date, country):
    md = hol[(hol.month == date.month) & (hol.day == date.day)].sort_values("list_position")
    for _, e in md[md.layer == "event"].iterrows():
        cs = list(e.countries) if e.countries is not None else []
        if e.year == date.year and ((country is not None and country in cs) or (cs and cs[0] == "global")):
            return e["name"], e.factor, "event"
    for _, e in md[md.layer == "country"].iterrows():
        if country is not None and e.country == country and (pd.isna(e.year) or e.year == date.year):
            return e["name"], e.factor, "country"
    for _, e in md[md.layer == "global"].iterrows():
        return e["name"], e.factor, "global"
    return "No Holiday", 1.0, "none"


def test_latest_sequence_matches_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    h = current_history(d)
    h = h[h.week.between(1, 145)]
    cols = ["checkout_price", "base_price", "emailer_for_promotion", "homepage_featured", "is_holiday", "num_orders"]
    got = by_key(features.latest_sequence(spark, d), ["center_id", "meal_id"])
    n = 0
    for (c, m), g in h.groupby(["center_id", "meal_id"]):
        g = g.sort_values("week")
        if len(g) < 4:
            assert (c, m) not in got
            continue
        last = g.tail(4)
        r = got[(c, m)]
        assert r.weeks == last.week.tolist()
        assert r.features == [[0.0 if pd.isna(v) else float(v) for v in row] for row in last[cols].itertuples(index=False)]
        n += 1
    assert n == len(got)
