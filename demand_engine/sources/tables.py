"""Declared schemas of the input tables and a reader that conforms to them.

Tables are Parquet files named ``<table>.parquet`` under one folder. Reading
goes through ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan; declared columns are cast to their declared types and
any extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "meals": _schema(("meal_id", L), ("meal_name", S), ("category", S), ("cuisine", S),
                     ("list_price", D)),
    "centers": _schema(("center_id", L), ("center_name", S), ("city", S), ("country", S),
                       ("center_type", S), ("op_area", D), ("opened_on", DT)),
    "weekly_orders": _schema(
        ("row_id", L), ("week", I), ("center_id", L), ("meal_id", L), ("checkout_price", D),
        ("base_price", D), ("emailer_for_promotion", I), ("homepage_featured", I),
        ("is_holiday", I), ("promotion_type", S), ("num_orders", D), ("avg_temperature", D),
        ("precipitation", D), ("loaded_at", TS), ("source_file", S)),
    "forecast_snapshots": _schema(
        ("run_id", L), ("created_at", TS), ("arrived_at", TS), ("center_id", L), ("meal_id", L),
        ("week", I), ("predicted_orders", D), ("model_name", S), ("snapshot_file", S)),
    "weather_daily": _schema(("city", S), ("obs_date", DT), ("temperature", D),
                             ("precipitation", D)),
    "holidays": _schema(("holiday_id", L), ("layer", S), ("country", S), ("year", I),
                        ("month", I), ("day", I), ("name", S), ("factor", D),
                        ("countries", T.ArrayType(S)), ("list_position", I)),
    "subscribers": _schema(("user_id", L), ("name", S), ("email", S), ("created_at", TS)),
    "alert_rules": _schema(("rule_id", L), ("user_id", L), ("center_id", L), ("meal_id", L),
                           ("threshold_type", S), ("threshold_value", D), ("is_active", B),
                           ("created_at", TS)),
    "rule_requests": _schema(("request_id", L), ("requested_at", TS), ("action", S),
                             ("name", S), ("email", S), ("user_id", L), ("rule_id", L),
                             ("center_id", L), ("meal_id", L), ("threshold_type", S),
                             ("threshold_value", S)),
    "notifications": _schema(("notification_id", L), ("user_id", L), ("rule_id", L),
                             ("message", S), ("is_sent", B), ("created_at", TS),
                             ("sent_at", TS)),
    "delivery_receipts": _schema(("receipt_id", L), ("notification_id", L), ("status", S),
                                 ("received_at", TS), ("detail", S)),
    "date_requests": _schema(("request_id", L), ("requested_at", TS), ("date_text", S),
                             ("city", S), ("model_year", S)),
}

# A later delivery of order files has the columns of the first.
SCHEMAS["order_updates"] = SCHEMAS["weekly_orders"]
SCHEMAS["yearly_forecasts"] = _schema(("base_year", I), ("center_id", L), ("meal_id", L), ("week", I),
                                      ("predicted_orders", D), ("prediction", D), ("predicted_demand", D))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns to their types; keep undeclared columns as they are."""
    declared = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in declared if n not in df.columns]
    if missing:
        raise ValueError(f"missing declared columns: {missing}")
    cols = [F.col(c).cast(declared[c]).alias(c) if c in declared and df.schema[c].dataType != declared[c]
            else F.col(c) for c in df.columns]
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema.

    Declaring the schema skips footer inference and fixes column order and
    types; columns not declared are not read.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_table_with_extras(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table keeping undeclared columns, with declared columns cast to their types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).weekly_orders``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
