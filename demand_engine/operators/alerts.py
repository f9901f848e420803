"""Threshold alerts on forecasts, and the user, rule and outbox tables behind them.

Mutations are bulk merges of a change table into a snapshot, written to a new
location: no row-at-a-time transactions. New ids are hashes of natural keys,
so replaying the same changes or the same forecast run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import SERIES_KEYS
from ..functions.ids import key_id
from .ranking import global_positions

K = list(SERIES_KEYS)
RULE_TYPES = ("above", "below", "change_rate")
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def fmt2(c: Column) -> Column:
    """Two decimals, rounded like Python's ``f'{x:.2f}'``."""
    return F.call_function("format_number", c, F.lit("0.00"))


# ------------------------------------------------------------------- lookups

def active_rules_with_owner(rules: DataFrame, users: DataFrame) -> DataFrame:
    """Active rules with their owner's name and email; rules of unknown users drop out."""
    owners = users.select("user_id", "name", "email")
    return rules.where(F.col("is_active")).join(owners, "user_id", "inner")


def user_rules(emails: DataFrame, users: DataFrame, rules: DataFrame) -> DataFrame:
    """Active rules of every user whose email equals one of ``emails`` exactly."""
    u = users.select("user_id", "email")
    matched = emails.select("email").distinct().join(u, "email", "inner")
    return matched.join(rules.where(F.col("is_active")), "user_id", "inner")


# -------------------------------------------------------------------- alerts

def latest_run_values(snapshots: DataFrame) -> DataFrame:
    """Per series, the last and previous week's value of the most recent run covering it.

    The run is chosen before null and NaN values are dropped, so a run that
    covers a series with unusable values leaves that series without alerts.
    Copies of a row collapse first (partial aggregation before the shuffle);
    the rest are windows on the series key, whose rows are bounded by runs
    times weeks.
    """
    rows = (snapshots.select("run_id", "created_at", *K, "week", "predicted_orders")
            .dropDuplicates(["run_id", *K, "week"]))
    latest = F.max(F.struct("created_at", "run_id")).over(Window.partitionBy(*K))
    run_rows = (rows.withColumn("_run", latest)
                .where((F.col("created_at") == F.col("_run.created_at"))
                       & (F.col("run_id") == F.col("_run.run_id")))
                .where(F.col("predicted_orders").isNotNull() & ~F.isnan("predicted_orders")))
    w = Window.partitionBy(*K).orderBy(F.col("week").desc())
    top = run_rows.withColumn("_rn", F.row_number().over(w)).where("_rn <= 2")
    return top.groupBy(*K).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("predicted_orders"))).alias("last"),
        F.max(F.when(F.col("_rn") == 2, F.col("predicted_orders"))).alias("prev"),
        F.max(F.when(F.col("_rn") == 1, F.col("run_id"))).alias("run_id"))


def evaluate_rules(rules: DataFrame, values: DataFrame) -> DataFrame:
    """Fire rules against per-series ``last`` / ``prev`` values.

    above / below compare ``last`` strictly with the threshold; change_rate
    needs ``prev`` and fires when the absolute percent change exceeds it (a
    zero ``prev`` gives a rate of 0).
    """
    rate, is_rate = change_rate("last", "prev"), F.col("threshold_type") == "change_rate"
    return (rules.join(values, K, "inner").where(rule_fires("last", "prev"))
            .withColumn("rate", F.when(is_rate, rate))
            .withColumn("direction", F.when(is_rate, F.when(rate > 0, "increase").otherwise("decrease"))))


def change_rate(last: str, prev: str) -> Column:
    """Percent change from ``prev`` to ``last``; 0 when ``prev`` is zero."""
    return F.when(F.col(prev) == 0, F.lit(0.0)).otherwise((F.col(last) - F.col(prev)) / F.col(prev) * 100)


def rule_fires(last: str, prev: str) -> Column:
    """Whether a rule fires on these two values; false where one that it needs is missing."""
    kind, limit = F.col("threshold_type"), F.col("threshold_value")
    rate = F.when(F.col(last).isNotNull() & F.col(prev).isNotNull(), F.abs(change_rate(last, prev)))
    return F.coalesce(F.when(kind == "above", F.col(last) > limit).when(kind == "below", F.col(last) < limit)
                      .when(kind == "change_rate", rate > limit), F.lit(False))


def review_rules(rules: DataFrame, snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """What each rule did on every forecast run, beside what the ``orders`` of the same weeks call for.

    One row per rule and run with a usable forecast of the rule's series. ``due`` and
    ``outcome`` stay null while an order value that the rule needs is unknown.
    """
    usable = snapshots.where(F.col("predicted_orders").isNotNull() & ~F.isnan("predicted_orders"))
    watched = usable.join(rules.select(*K).distinct(), K, "left_semi")
    newest = lambda w: F.max(F.struct("week", "predicted_orders")).over(w)
    before = Window.partitionBy("run_id", *K).orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    values = (watched.withColumn("_prev", newest(before)).groupBy("run_id", *K)
              .agg(F.max(F.struct("week", "predicted_orders", "_prev")).alias("_last"))
              .select("run_id", *K, F.col("_last.week").alias("week"), F.col("_last.predicted_orders").alias("last"),
                      F.col("_last._prev.week").alias("_prev_week"), F.col("_last._prev.predicted_orders").alias("prev")))
    known = lambda week, name: orders.select(*K, F.col("week").alias(week), F.col("num_orders").alias(name))
    rows = (values.join(known("week", "actual_last"), [*K, "week"], "left")
            .join(known("_prev_week", "actual_prev"), [*K, "_prev_week"], "left").join(rules, K, "inner"))
    enough = F.col("actual_last").isNotNull() & (
        (F.col("threshold_type") != "change_rate") | F.col("actual_prev").isNotNull())
    due, fired = F.col("due"), F.col("fired")
    return (rows.withColumns({"fired": rule_fires("last", "prev"),
                              "due": F.when(enough, rule_fires("actual_last", "actual_prev"))})
            .withColumn("outcome", F.when(fired & due, "hit").when(fired & ~due, "false_alarm")
                        .when(~fired & due, "missed").when(~fired & ~due, "quiet")))


def alert_message(alerts: DataFrame) -> Column:
    series = F.concat(F.lit("center "), F.col("center_id").cast("string"), F.lit(", meal "),
                      F.col("meal_id").cast("string"))
    level = F.concat(F.lit("Forecast for "), series, F.lit(" is "), fmt2(F.col("last")),
                     F.lit(", "), F.col("threshold_type"), F.lit(" your threshold of "),
                     fmt2(F.col("threshold_value")), F.lit("."))
    change = F.concat(F.lit("Forecast for "), series, F.lit(" changed by "), fmt2(F.col("rate")),
                      F.lit("% ("), F.col("direction"), F.lit(") from "), fmt2(F.col("prev")),
                      F.lit(" to "), fmt2(F.col("last")), F.lit(", beyond your threshold of "),
                      fmt2(F.col("threshold_value")), F.lit("%."))
    return F.when(F.col("threshold_type") == "change_rate", change).otherwise(level)


def notification_id(rule_id: str | Column = "rule_id", run_id: str | Column = "run_id") -> Column:
    return key_id("notification", rule_id, run_id)


def outbox_rows(alerts: DataFrame) -> DataFrame:
    """One unsent outbox row per fired (rule, run), with a deterministic id."""
    return (alerts
            .withColumn("notification_id", notification_id())
            .withColumn("message", alert_message(alerts))
            .withColumn("is_sent", F.lit(False))
            .withColumn("sent_at", F.lit(None).cast("timestamp")))


def new_outbox_rows(alerts: DataFrame, outbox: DataFrame) -> DataFrame:
    """The outbox rows of ``alerts`` whose id is not in ``outbox``."""
    return outbox_rows(alerts).join(outbox.select("notification_id"), "notification_id", "left_anti")


def next_outbox(outbox: DataFrame, receipts: DataFrame, alerts: DataFrame) -> DataFrame:
    """The outbox after one round: receipts marked, then a row added per fired (rule, run) it does not name.

    ``newly_sent`` and ``added`` tell what the round did to each row. Rows that
    name no run hold back no alert. A second round with the same receipts and
    alerts adds and marks nothing.
    """
    if "run_id" not in outbox.columns:
        outbox = outbox.withColumn("run_id", F.lit(None).cast("bigint"))
    kept = ["notification_id", "user_id", "rule_id", "run_id", "message", "is_sent", "created_at", "sent_at"]
    named = outbox.where("run_id is not null").select("rule_id", "run_id")
    new = (outbox_rows(alerts).join(named, ["rule_id", "run_id"], "left_anti")
           .withColumn("created_at", F.current_timestamp()).select(*kept))
    return mark_sent(outbox.select(*kept), receipts).withColumn("added", F.lit(False)).unionByName(
        new.withColumn("newly_sent", F.lit(False)).withColumn("added", F.lit(True)))


# -------------------------------------------------------------------- outbox

def pending_with_recipient(outbox: DataFrame, users: DataFrame) -> DataFrame:
    """Unsent outbox rows with their recipient."""
    return outbox.where(~F.col("is_sent")).join(users.select("user_id", "name", "email"), "user_id", "inner")


def oldest_first(pending: DataFrame) -> DataFrame:
    """Add the place of each outbox row, oldest first, as ``position`` from 1, by a distributed sort."""
    order = [F.col("sent_at").asc_nulls_first(), F.col("created_at").asc(), F.col("notification_id").asc()]
    return global_positions(pending, order, "position")


def mark_sent(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Flag outbox rows with a delivered receipt as sent; idempotent, never unsets a flag."""
    delivered = (receipts.where(F.lower(F.trim("status")) == "delivered")
                 .groupBy("notification_id").agg(F.min("received_at").alias("_delivered_at")))
    j = outbox.join(delivered, "notification_id", "left")
    has = F.col("_delivered_at").isNotNull()
    was = F.coalesce(F.col("is_sent"), F.lit(False))
    return (j.withColumn("newly_sent", has & ~was)
            .withColumn("sent_at", F.when(has & (~was | F.col("sent_at").isNull()), F.col("_delivered_at"))
                        .otherwise(F.col("sent_at")))
            .withColumn("is_sent", was | has)
            .drop("_delivered_at"))


def usable_email(email: Column) -> Column:
    e = F.trim(email)
    return email.isNotNull() & (e != "") & e.contains("@") & e.contains(".")


def html_escape(c: Column) -> Column:
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def render_emails(pending: DataFrame, subject_prefix: str = "Demand alert") -> DataFrame:
    """Deliverable emails: trimmed address, subject, escaped HTML body and a text body."""
    ok = usable_email(F.col("email")) & F.col("message").isNotNull() & (F.col("message") != "")
    name = html_escape(F.coalesce(F.trim("name"), F.lit("")))
    html = F.concat(F.lit("<p>Hello "), name, F.lit(",</p>\n<p>"), html_escape(F.col("message")),
                    F.lit("</p>\n<p>Regards,<br>Demand planning alerts</p>"))
    text = F.replace(F.replace(F.replace(F.col("html_body"), F.lit("<br>"), F.lit("\n")),
                               F.lit("<p>"), F.lit("")), F.lit("</p>"), F.lit(""))
    return (pending.where(ok)
            .withColumn("to_address", F.trim("email"))
            .withColumn("subject", F.concat(F.lit(subject_prefix + " #"),
                                            F.col("notification_id").cast("string")))
            .withColumn("html_body", html)
            .withColumn("text_body", text))


# ----------------------------------------------------------- users and rules

def contact_failures(users: DataFrame) -> DataFrame:
    """One row per subscriber and failed check: empty name, or unusable email."""
    name_bad = F.col("name").isNull() | (F.trim("name") == "")
    email_bad = ~usable_email(F.col("email"))
    reasons = F.array_compact(F.array(F.when(name_bad, F.lit("name")), F.when(email_bad, F.lit("email"))))
    return users.select("user_id", F.explode(reasons).alias("reason"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Form submissions delivered twice share a request id; keep one, normalise the action."""
    return (requests.dropDuplicates(["request_id"])
            .withColumn("action", F.lower(F.trim("action"))))


def register_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Users plus one new row per email first seen in an ``add`` request.

    Emails match after trimming spaces at the ends, case-sensitively; the
    earliest request names the user; the id is a hash of the email alone.
    """
    adds = (distinct_requests(requests)
            .where((F.col("action") == "add") & F.col("email").isNotNull())
            .withColumn("_email", F.trim("email")))
    known = users.where(F.col("email").isNotNull()).select(F.trim("email").alias("_email")).distinct()
    first = (adds.join(known, "_email", "left_anti")
             .groupBy("_email")
             .agg(F.min_by(F.struct(F.trim("name").alias("name"), F.col("requested_at")),
                           F.struct("requested_at", "request_id")).alias("_first")))
    new = first.select(key_id("user", F.col("_email")).alias("user_id"), F.col("_first.name").alias("name"),
                       F.col("_email").alias("email"), F.col("_first.requested_at").alias("created_at"))
    return users.select("user_id", "name", "email", "created_at").unionByName(new)


def upsert_rules(rules: DataFrame, requests: DataFrame, users: DataFrame):
    """Apply subscription form changes in (requested_at, request_id) order.

    ``add`` updates every rule of the same (user, center, meal, type), active
    or not, or inserts one with an id hashed from that key; ``remove``
    deactivates a rule only when both rule id and owner match. Returns the new
    rule snapshot and the rejected requests with a reason.
    """
    req = distinct_requests(requests).withColumn("_ord", F.struct("requested_at", "request_id"))
    owners = users.where(F.col("email").isNotNull()).select(
        F.col("user_id").alias("_uid"), F.trim("email").alias("_email"))

    adds = req.where(F.col("action") == "add").withColumn("_email", F.trim("email"))
    adds = adds.join(owners, "_email", "left")
    ttype = F.lower(F.trim("threshold_type"))
    tval = F.trim("threshold_value")
    add_reason = (F.when(F.col("_uid").isNull(), F.lit("unknown_user"))
                  .when(F.col("center_id").isNull() | F.col("meal_id").isNull(), F.lit("missing_series"))
                  .when(~ttype.isin(*RULE_TYPES) | ttype.isNull(), F.lit("bad_type"))
                  .when(tval.isNull() | ~tval.rlike(DECIMAL_PATTERN), F.lit("bad_value")))
    adds = (adds.withColumn("reason", add_reason)
            .withColumn("_type", ttype)
            .withColumn("_value", F.when(tval.rlike(DECIMAL_PATTERN), tval.cast("double"))))
    good_adds = adds.where(F.col("reason").isNull()).select(
        F.col("_uid").alias("user_id"), "center_id", "meal_id", F.col("_type").alias("threshold_type"),
        "_value", "_ord", "requested_at")
    rule_key = ["user_id", "center_id", "meal_id", "threshold_type"]

    existing_keys = rules.select(*rule_key).distinct()
    inserted = (good_adds.join(existing_keys, rule_key, "left_anti")
                .groupBy(*rule_key).agg(F.min("_ord").alias("_first"))
                .select(key_id("rule", *rule_key).alias("rule_id"), *rule_key,
                        F.lit(None).cast("double").alias("threshold_value"),
                        F.lit(False).alias("is_active"),
                        F.col("_first.requested_at").alias("created_at"),
                        F.col("_first").alias("_born")))
    base = (rules.select("rule_id", *rule_key, "threshold_value", "is_active", "created_at")
            .withColumn("_born", F.lit(None).cast(inserted.schema["_born"].dataType))
            .unionByName(inserted))

    add_events = (base.select("rule_id", *rule_key, "_born").join(good_adds, rule_key, "inner")
                  .select("rule_id", "_ord", F.lit(True).alias("_active"), "_value"))
    removes = req.where(F.col("action") == "remove")
    rm = removes.join(base.select(F.col("rule_id").alias("_rid"), F.col("user_id").alias("_owner"), "_born"),
                      (F.col("rule_id") == F.col("_rid")) & (F.col("user_id") == F.col("_owner"))
                      & (F.col("_born").isNull() | (F.col("_born") < F.col("_ord"))), "left")
    rm_events = rm.where(F.col("_rid").isNotNull()).select(
        F.col("_rid").alias("rule_id"), "_ord", F.lit(False).alias("_active"),
        F.lit(None).cast("double").alias("_value"))
    events = add_events.unionByName(rm_events)
    final = events.groupBy("rule_id").agg(
        F.max_by("_active", "_ord").alias("_last_active"),
        F.max_by("_value", F.when(F.col("_active"), F.col("_ord"))).alias("_last_value"))
    snapshot = (base.join(final, "rule_id", "left")
                .withColumn("is_active", F.coalesce(F.col("_last_active"), F.col("is_active")))
                .withColumn("threshold_value", F.coalesce(F.col("_last_value"), F.col("threshold_value")))
                .drop("_last_active", "_last_value", "_born"))

    rejected_adds = adds.where(F.col("reason").isNotNull()).select("request_id", "action", "reason")
    rejected_removes = rm.where(F.col("_rid").isNull()).select(
        "request_id", "action", F.lit("no_matching_rule").alias("reason"))
    other = req.where(~F.col("action").isin("add", "remove") | F.col("action").isNull()).select(
        "request_id", "action", F.lit("unknown_action").alias("reason"))
    return snapshot, rejected_adds.unionByName(rejected_removes).unionByName(other)


def run_series_values(snapshots: DataFrame) -> DataFrame:
    """Per forecast run and series: ``last`` and ``prev`` values of its two highest weeks.

    Copies of a row count once; null and NaN values are dropped.
    """
    rows = (snapshots.where(F.col("predicted_orders").isNotNull() & ~F.isnan("predicted_orders"))
            .select("run_id", *K, "week", "predicted_orders").dropDuplicates(["run_id", *K, "week"]))
    w = Window.partitionBy("run_id", *K).orderBy(F.col("week").desc())
    top = rows.withColumn("_rn", F.row_number().over(w)).where("_rn <= 2")
    return top.groupBy("run_id", *K).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("predicted_orders"))).alias("last"),
        F.max(F.when(F.col("_rn") == 2, F.col("predicted_orders"))).alias("prev"))
