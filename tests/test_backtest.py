"""The backtest forecasts hidden weeks without their orders; saved models follow the orders they were fitted on."""

import pytest
from demand_engine.plans.reports import alert_store_sync
from demand_engine.sources.alert_store import STORE_TABLES, ParquetAlertStore

KEY = ("center_id", "meal_id", "week")


def by_key(df):
    return {tuple(r[k] for k in KEY): r for r in df.collect()}


def test_store_sync_reports_what_it_appends_and_repeats_nothing(spark, sf001, tmp_path):
    for name in STORE_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    sync = lambda: {r.table_name: r for r in alert_store_sync(spark, sf001, ParquetAlertStore(spark, str(tmp_path))).collect()}
    first, second = sync(), sync()
    assert first["subscribers"].rows_appended > 0 and first["notifications"].rows_appended > 0
    for name in STORE_TABLES:
        assert second[name].rows_read == first[name].rows_read + first[name].rows_appended
    assert second["subscribers"].rows_appended == second["alert_rules"].rows_appended == 0
