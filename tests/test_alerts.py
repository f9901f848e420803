"""Threshold alerts, outbox idempotency and the user and rule merges."""

import datetime as dt

import pytest

from demand_engine.operators import alerts as al

T0 = dt.datetime(2022, 10, 12, 6, 0)
SNAP = ("run_id bigint, created_at timestamp, arrived_at timestamp, center_id bigint, meal_id bigint, "
        "week int, predicted_orders double, model_name string, snapshot_file string")
RULES = ("rule_id bigint, user_id bigint, center_id bigint, meal_id bigint, threshold_type string, "
         "threshold_value double, is_active boolean, created_at timestamp")
USERS = "user_id bigint, name string, email string, created_at timestamp"


def snaps(spark, series_values, run=1):
    rows = [(run, T0, T0, c, m, w, v, "trees", "f") for (c, m), vals in series_values.items()
            for w, v in vals]
    return spark.createDataFrame(rows, SNAP)


def fired(spark, rules, snapshots):
    users = spark.createDataFrame([(1, "Ann", "ann@example.com", T0)], USERS)
    r = spark.createDataFrame(rules, RULES)
    return al.evaluate_rules(al.active_rules_with_owner(r, users), al.latest_run_values(snapshots))


def test_level_alert_compares_last_value_strictly(spark):
    s = snaps(spark, {(1, 1): [(150, 100.0), (151, 125.0)]})
    rules = [(1, 1, 1, 1, "above", 125.0, True, T0), (2, 1, 1, 1, "above", 124.0, True, T0),
             (3, 1, 1, 1, "below", 126.0, True, T0), (4, 1, 1, 1, "above", 1.0, False, T0)]
    assert sorted(r.rule_id for r in fired(spark, rules, s).collect()) == [2, 3]


def test_change_rate_alerts(spark):
    s = snaps(spark, {(1, 1): [(150, 100.0), (151, 125.0)], (1, 2): [(150, 0.0), (151, 125.0)],
                      (1, 3): [(151, 125.0)]})
    rules = [(1, 1, 1, 1, "change_rate", 20.0, True, T0), (2, 1, 1, 2, "change_rate", 20.0, True, T0),
             (3, 1, 1, 3, "change_rate", 20.0, True, T0), (4, 1, 9, 9, "above", 0.0, True, T0)]
    out = fired(spark, rules, s).collect()
    assert [(r.rule_id, r.rate, r.direction) for r in out] == [(1, pytest.approx(25.0), "increase")]


def test_latest_run_chosen_before_dropping_bad_values(spark):
    old = snaps(spark, {(1, 1): [(150, 500.0), (151, 500.0)]}, run=1)
    new = spark.createDataFrame([(2, T0 + dt.timedelta(days=2), T0, 1, 1, 151, float("nan"), "t", "g")], SNAP)
    rules = [(1, 1, 1, 1, "above", 10.0, True, T0)]
    assert fired(spark, rules, old.unionByName(new)).count() == 0


def test_outbox_replay_adds_nothing(spark):
    s = snaps(spark, {(1, 1): [(150, 100.0), (151, 125.0)]})
    alerts = fired(spark, [(1, 1, 1, 1, "above", 1.0, True, T0)], s)
    empty = spark.createDataFrame([], "notification_id bigint")
    first = al.new_outbox_rows(alerts, empty)
    assert first.count() == 1
    again = al.new_outbox_rows(alerts, first.select("notification_id"))
    assert again.count() == 0
    assert "125.00" in first.first().message


def test_mark_sent_is_idempotent_and_never_unsets(spark):
    outbox = spark.createDataFrame(
        [(1, 1, 1, "m", False, T0, None), (2, 1, 1, "m", True, T0, T0), (3, 1, 1, "m", False, T0, None)],
        "notification_id bigint, user_id bigint, rule_id bigint, message string, is_sent boolean, "
        "created_at timestamp, sent_at timestamp")
    receipts = spark.createDataFrame(
        [(1, 1, " Delivered ", T0 + dt.timedelta(hours=2), None), (2, 1, "delivered", T0 + dt.timedelta(hours=1), None),
         (3, 2, "bounced", T0, "x"), (4, 99, "delivered", T0, None)],
        "receipt_id bigint, notification_id bigint, status string, received_at timestamp, detail string")
    once = al.mark_sent(outbox, receipts)
    got = {r.notification_id: (r.is_sent, r.sent_at, r.newly_sent) for r in once.collect()}
    assert got[1] == (True, T0 + dt.timedelta(hours=1), True)
    assert got[2] == (True, T0, False)
    assert got[3] == (False, None, False)
    twice = al.mark_sent(once.drop("newly_sent"), receipts)
    assert twice.where("newly_sent").count() == 0
    assert twice.drop("newly_sent").exceptAll(once.drop("newly_sent")).count() == 0


def test_register_users_and_rule_upserts_are_idempotent(spark):
    users = spark.createDataFrame([(1, "Ann", "ann@example.com", T0)], USERS)
    req_schema = ("request_id bigint, requested_at timestamp, action string, name string, email string, "
                  "user_id bigint, rule_id bigint, center_id bigint, meal_id bigint, threshold_type string, "
                  "threshold_value string")
    # Made-up subscription form submissions for the test.
    reqs = spark.createDataFrame([
        (1, T0, " Add", " Bob ", " bob@example.com ", None, None, 5, 6, "Above", " 12.5"),
        (1, T0, " Add", " Bob ", " bob@example.com ", None, None, 5, 6, "Above", " 12.5"),
        (2, T0 + dt.timedelta(1), "add", "Ann B", "ann@example.com", None, None, 5, 6, "below", "3"),
        (3, T0 + dt.timedelta(2), "add", "Ann", "ann@example.com", None, None, 5, 6, "between", "3"),
        (4, T0 + dt.timedelta(3), "add", "Ann", "ann@example.com", None, None, 5, 7, "above", "12,5"),
        (5, T0 + dt.timedelta(4), "REMOVE", None, None, 2, 10, None, None, None, None),
        (6, T0 + dt.timedelta(5), "remove", None, None, 1, 10, None, None, None, None),
    ], req_schema)
    rules = spark.createDataFrame([(10, 1, 5, 6, "below", 1.0, False, T0)], RULES)
    reg = al.register_users(users, reqs)
    assert reg.count() == 2
    assert reg.where("email = 'ann@example.com'").first().name == "Ann"
    again = al.register_users(reg, reqs)
    assert again.exceptAll(reg).count() == 0 and reg.exceptAll(again).count() == 0
    snap, rejected = al.upsert_rules(rules, reqs, reg)
    by_id = {r.rule_id: r for r in snap.collect()}
    assert by_id[10].threshold_value == 3.0 and by_id[10].is_active is False
    new = [r for r in by_id.values() if r.rule_id != 10]
    assert len(new) == 1 and new[0].threshold_type == "above" and new[0].threshold_value == 12.5
    assert sorted(r.reason for r in rejected.collect()) == ["bad_type", "bad_value", "no_matching_rule"]
    snap2, _ = al.upsert_rules(snap, reqs, reg)
    assert snap2.exceptAll(snap).count() == 0 and snap.exceptAll(snap2).count() == 0


def test_render_emails_escapes_and_drops_unusable(spark):
    pending = spark.createDataFrame(
        [(1, 1, "A<b>", " a@example.com ", "x < y & z", T0, 1), (2, 1, "B", "no-at-sign", "m", T0, 2),
         (3, 1, "C", "c@example.com", "", T0, 3)],
        "notification_id bigint, user_id bigint, name string, email string, message string, "
        "created_at timestamp, position bigint")
    out = al.render_emails(pending).collect()
    assert [r.notification_id for r in out] == [1]
    assert out[0].to_address == "a@example.com"
    assert "x &lt; y &amp; z" in out[0].html_body and "A&lt;b&gt;" in out[0].html_body
    assert "<p>" not in out[0].text_body and "<br>" not in out[0].text_body


def test_contact_failures(spark):
    users = spark.createDataFrame([(1, " ", "ok@example.com", T0), (2, "Bo", None, T0), (3, "Cy", "c@x", T0),
                                   (4, "Di", "d@example.com", T0)], USERS)
    got = sorted((r.user_id, r.reason) for r in al.contact_failures(users).collect())
    assert got == [(1, "name"), (2, "email"), (3, "email")]
