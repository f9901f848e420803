"""Run a job's DuckDB statement over the same Parquet tables and compare rows."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["weekly_orders", "forecast_snapshots", "centers", "meals", "holidays", "weather_daily",
          "subscribers", "alert_rules", "rule_requests", "notifications", "delivery_receipts",
          "date_requests", "order_updates"]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    if isinstance(v, (list, tuple, dict)):
        return False
    return v is None or bool(pd.isna(v))


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = _norm(spark_df.toPandas())
    exp = _norm(expected)
    exp.columns = [c.lower() for c in exp.columns]
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    floats = [c for c, t in spark_df.dtypes if t in ("double", "float")]
    keys = [c for c in got.columns if c not in floats]
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        for i, (g, e) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            g_missing = _missing(g)
            e_missing = _missing(e)
            if g_missing or e_missing:
                assert g_missing and e_missing, (c, i, g, e)
            elif c in floats or isinstance(g, float) or isinstance(e, float):
                assert math.isclose(float(g), float(e), rel_tol=rel, abs_tol=abs_tol), (c, i, g, e)
            elif isinstance(g, (dt.date, pd.Timestamp)) or isinstance(e, (dt.date, pd.Timestamp)):
                assert pd.Timestamp(g) == pd.Timestamp(e), (c, i, g, e)
            else:
                assert g == e, (c, i, g, e)
