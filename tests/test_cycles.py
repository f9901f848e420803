"""The alert round and the weekly cycle: results, replay, and resuming after a stop. Small tables are made up here."""

import math
import os

import pytest

from demand_engine.operators import alerts as al

OUTBOX = ["notification_id", "user_id", "rule_id", "run_id", "is_sent", "sent_at"]


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_rows_without_a_run_hold_back_no_alert(spark):
    columns = "notification_id long, user_id long, rule_id long, message string, is_sent boolean, created_at timestamp, sent_at timestamp"
    outbox = spark.createDataFrame([(1, 1, 7, None, None, None, None), (1, 1, 7, None, None, None, None)], columns)
    receipts = spark.createDataFrame([], "notification_id long, status string, received_at timestamp")
    fired = spark.createDataFrame([(7, 3, 1, 5, 5, "above", 1.0, 2.0, None, None, None)],
                                  "rule_id long, run_id long, user_id long, center_id long, meal_id long, threshold_type string, "
                                  "threshold_value double, last double, prev double, rate double, direction string")
    once = al.next_outbox(outbox, receipts, fired)
    assert sorted((r.rule_id, r.run_id, r.added) for r in once.where("run_id is not null").collect()) == [(7, 3, True)]
    twice = al.next_outbox(once, receipts, fired)
    assert twice.count() == 3 and twice.where("added or newly_sent").count() == 0
