"""Shapiro-Wilk normality test per group, after Royston (1995), algorithm AS R94.

Spark SQL has no normal quantile or distribution function, so the test runs
as a pandas function on each group's values with ``applyInPandas``. Each
group is one series' residuals, bounded by the length of its history.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The per-group functions run in Python workers; shipping this module by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Polynomial coefficients of AS R94 (Royston 1995), lowest order first.
C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
C6 = [-0.4803, -0.082676, 0.0030302]
G = [-2.273, 0.459]
SMALL_P = 1e-19


def _poly(c: list[float], x: float) -> float:
    out = 0.0
    for coef in reversed(c):
        out = out * x + coef
    return out


def _norm_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _norm_ppf(p: float) -> float:
    """Inverse standard normal CDF: rational start (Acklam) refined by Newton steps."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p <= 1 - lo:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / \
            (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    else:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / \
            ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    for _ in range(2):
        err = 0.5 * math.erfc(-x / math.sqrt(2.0)) - p
        x -= err * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x


def shapiro_wilk(values: np.ndarray) -> tuple[float, float]:
    """W statistic and p-value for ``3 <= n <= 5000`` values; ``(nan, nan)`` otherwise."""
    x = np.sort(np.asarray(values, dtype=float))
    n = x.size
    if n < 3 or n > 5000:
        return float("nan"), float("nan")
    if x[-1] - x[0] == 0:
        return 1.0, 1.0
    nn2 = n // 2
    if n == 3:
        a = np.array([math.sqrt(0.5)])
    else:
        an25 = n + 0.25
        m = np.array([_norm_ppf((i - 0.375) / an25) for i in range(1, nn2 + 1)])
        summ2 = 2.0 * float(np.sum(m * m))
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        a1 = _poly(C1, rsn) - m[0] / ssumm2
        a = -m / 1.0
        if n > 5:
            a2 = -m[1] / ssumm2 + _poly(C2, rsn)
            fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
            a = -m / fac
            a[0], a[1] = a1, a2
        else:
            fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
            a = -m / fac
            a[0] = a1
    diffs = x[::-1][:nn2] - x[:nn2]
    ss = float(np.sum((x - x.mean()) ** 2))
    w = min(1.0, float(np.dot(a, diffs)) ** 2 / ss)
    if n == 3:
        p = (6.0 / math.pi) * (math.asin(math.sqrt(w)) - math.pi / 3.0)
        return w, max(0.0, min(1.0, p))
    y = math.log(1.0 - w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(G, float(n))
        if y >= gamma:
            return w, SMALL_P
        y = -math.log(gamma - y)
        mu = _poly(C3, float(n))
        sigma = math.exp(_poly(C4, float(n)))
    else:
        xx = math.log(n)
        mu = _poly(C5, xx)
        sigma = math.exp(_poly(C6, xx))
    if y == -math.inf:
        return w, 1.0
    return w, _norm_sf((y - mu) / sigma)


def normality_by_group(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``n``, ``w`` and ``p_value`` of the Shapiro-Wilk test for each group of ``keys``."""
    key_fields = ", ".join(f"{k} {dict(df.dtypes)[k]}" for k in keys)
    schema = f"{key_fields}, n bigint, w double, p_value double"

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf[value].dropna().to_numpy(dtype=float)
        w, p = shapiro_wilk(vals)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row.update(n=[len(vals)], w=[None if math.isnan(w) else w], p_value=[None if math.isnan(p) else p])
        return pd.DataFrame(row)

    return df.select(*keys, value).groupBy(*keys).applyInPandas(test, schema)
