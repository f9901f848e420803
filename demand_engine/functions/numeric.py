"""Numeric column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; nulls and ordinary values pass through."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even_exact(c: str | Column, places: int) -> Column:
    """Round like Python's ``round(x, n)`` on a float.

    Python rounds the exact binary value half to even, so 2.675 gives 2.67.
    ``format_number`` with a fixed pattern uses the same rule; the string is
    cast back to a double.
    """
    c = col_(c)
    pattern = "0" if places == 0 else "0." + "0" * places
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.call_function("format_number", c, F.lit(pattern)).cast("double"))


def round_scaled(c: str | Column, places: int) -> Column:
    """Round like NumPy: scale by 10^n, round half to even, scale back."""
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def safe_div(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """``num / den``, or ``default`` (null by default) when ``den`` is 0 or null."""
    res = F.try_divide(num, den)
    if default is None:
        return F.when(den == 0, F.lit(None).cast("double")).otherwise(res)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return F.when(den.isNull() | (den == 0), dflt).otherwise(res)


def safe_corr(y: Column, x: Column) -> Column:
    """Pearson correlation aggregate over pairwise non-null rows; null when either side is constant."""
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def clip_at_zero(c: str | Column) -> Column:
    """Floor at 0, keeping nulls null."""
    c = col_(c)
    return F.when(c.isNull(), c).otherwise(F.greatest(c, F.lit(0.0)))
