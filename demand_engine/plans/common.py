"""Shared pieces of the query jobs: output shaping and the standard inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import current_history, latest_forecast
from ..sources.tables import Tables


def shape(df: DataFrame, columns: str) -> DataFrame:
    """Select ``"name type, name type, ..."`` in that order, casting each column."""
    out = []
    for part in _split_top_level(columns):
        name, typ = part.strip().split(" ", 1)
        out.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*out)


def _split_top_level(spec: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in spec:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p for p in parts if p.strip()]


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current order history of a data folder (one record per series and week).

    Name the ``columns`` a job needs beside the key, and only these are read and shuffled."""
    return current_history(tables(spark, data_dir).weekly_orders, [*columns] or None)


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable forecast per series and week of a data folder."""
    return latest_forecast(tables(spark, data_dir).forecast_snapshots)
