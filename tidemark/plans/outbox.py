"""Outbox rows, their delivery attempts, and audits of what the partner received.

Orders write notification rows to an outbox in the same transaction; a relay
sends them to the partner and logs every attempt.  Direct sends from inside
the order transaction are logged too (route ``direct``) and may belong to
transactions that rolled back.  From these logs the jobs rebuild each row's
delivery state, pick rows to re-publish, audit each idempotency key, check
the publishing contract and profile latency and retries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import local_day, millis_between, ts_literal, utc
from tidemark.functions.keys import dedup_key
from tidemark.operators.percentiles import approx_percentiles, rank_percentiles
from tidemark.sources.tables import read_table

# Which part of the payload, in order, makes each event type's idempotency key.
KEY_PARTS = {"OrderPlaced": ["orderId"], "OrderCancelled": ["orderId", "reason"]}

# Who may publish each event type, and the queue each type goes to.
PUBLISH_POLICY = {
    "OrderPlaced": {"publishers": ["order-api"], "queue": "order-placed"},
    "OrderCancelled": {"publishers": ["order-api", "job"], "queue": "order-cancelled"},
}

SWEEP_NOW = "2026-09-16T15:00:00Z"
SWEEP_MIN_AGE = dt.timedelta(minutes=5)
SWEEP_BATCH = 100
MAX_ATTEMPTS = 5
LATENCY_PERCENTS = {"p50": 50, "p95": 95, "p99": 99, "p999": 99.9}


def _status_between(lo: int, hi: int) -> Column:
    return F.coalesce(F.col("http_status").between(lo, hi), F.lit(False))


# ---------------------------------------------------------------------------
# Building blocks

def backlog_by_age(outbox: DataFrame, now: dt.datetime) -> DataFrame:
    """Per event type, rows still PENDING at ``now`` by age; types without any are listed with zeros."""
    pending, age = F.col("status") == "PENDING", F.unix_micros(ts_literal(now)) - F.unix_micros("created_at")
    bands = {"to_5m": 5, "to_1h": 60, "to_1d": 24 * 60, "over_1d": None}
    counts, low = [], None
    for name, minutes in bands.items():
        inside = pending if low is None else pending & (age > low)
        high = None if minutes is None else minutes * 60_000_000
        counts.append(F.count_if(inside if high is None else inside & (age <= high)).alias(name))
        low = high
    return outbox.groupBy("event_type").agg(F.count_if(pending).alias("pending"), *counts,
                                            F.min(F.when(pending, F.col("created_at"))).alias("oldest_at"))


def delivery_delays(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per local day and event type, the time from an outbox row's creation to its first receipt."""
    arrived = attempts.where(F.col("outbox_id").isNotNull()).groupBy("outbox_id").agg(F.min("received_at").alias("arrival"))
    rows = outbox.join(arrived, outbox["id"] == arrived["outbox_id"], "left") \
        .select(local_day("created_at").alias("local_day"), "event_type",
                millis_between("arrival", "created_at").alias("delay"))
    keys = ["local_day", "event_type"]
    delays = rank_percentiles(rows, keys, "delay", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}, count_col="arrived", max_col="worst_ms")
    total = rows.groupBy(*keys).agg(F.count("*").alias("messages"), F.count_if(F.col("delay").isNull()).alias("missing"))
    same = F.lit(True)
    for key in keys:
        same = same & total[key].eqNullSafe(delays[key])
    return total.join(delays, same).select(*(total[key] for key in keys), "messages", "missing", "p50_ms", "p95_ms", "p99_ms", "worst_ms")


def rebuilt_keys(outbox: DataFrame) -> DataFrame:
    """The idempotency key each row should carry, and whether it does."""
    built = None
    for event_type, fields in KEY_PARTS.items():
        parts = [F.get_json_object(F.col("payload"), f"$.{f}") for f in fields]
        key = dedup_key(F.col("event_type"), parts)
        built = (F.when(F.col("event_type") == event_type, key) if built is None
                 else built.when(F.col("event_type") == event_type, key))
    rows = outbox.withColumn("_k", built)
    error = F.when(~F.col("event_type").isin(*KEY_PARTS), F.lit("unknown_type")).otherwise(F.col("_k.error"))
    key = F.col("_k.key")
    return rows.select("id", "event_type", key.alias("key"), error.alias("error"),
                       F.when(key.isNotNull(), key == F.col("dedup_key")).alias("matches"))


def folded_states(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each outbox row's state from its attempts; the first terminal attempt decides."""
    terminal = (F.when(_status_between(200, 299), F.lit("COMPLETED"))
                 .when(_status_between(400, 499), F.lit("FAILED"))
                 .when(F.col("attempt") >= MAX_ATTEMPTS, F.lit("FAILED")))
    order = F.struct("attempt", "sent_at", "attempt_id")
    per = (attempts.where(F.col("outbox_id").isNotNull())
                   .withColumn("_terminal", terminal)
                   .groupBy("outbox_id")
                   .agg(F.count(F.lit(1)).alias("attempts"),
                        F.min_by(F.struct(F.col("_terminal").alias("state"), F.col("sent_at").alias("at")),
                                 F.when(F.col("_terminal").isNotNull(), order)).alias("_first")))
    joined = outbox.join(per, outbox["id"] == per["outbox_id"], "left")
    n = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    state = (F.when(F.col("_first.state").isNotNull(), F.col("_first.state"))
              .when(n > 0, F.lit("ENQUEUED")).otherwise(F.lit("PENDING")))
    return joined.select("id", state.alias("state"), n.alias("attempts"),
                         F.col("_first.at").alias("settled_at"), F.col("status").alias("stored_status"))


def sweep(outbox: DataFrame, now: dt.datetime | None, min_age: dt.timedelta = SWEEP_MIN_AGE,
          batch: int = SWEEP_BATCH) -> DataFrame:
    """The first ``batch`` PENDING rows by id, optionally only those older than ``min_age``."""
    rows = outbox.where(F.col("status") == "PENDING")
    if now is not None:
        rows = rows.where(F.col("created_at") < ts_literal(now - min_age))
    top = rows.orderBy("id").limit(batch)
    return top.select(F.row_number().over(Window.orderBy("id")).cast("int").alias("rank"),
                      "id", "event_type", "dedup_key", "created_at")


def key_outcomes(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    committed = outbox.select("dedup_key").distinct().withColumn("committed", F.lit(True))
    received = attempts.groupBy("dedup_key").agg(F.count("received_at").alias("receipts"))
    both = committed.join(received, "dedup_key", "full_outer")
    c = F.coalesce(F.col("committed"), F.lit(False))
    r = F.coalesce(F.col("receipts"), F.lit(0)).cast("long")
    outcome = (F.when(c & (r == 1), F.lit("delivered"))
                .when(c & (r > 1), F.lit("duplicated"))
                .when(c, F.lit("lost"))
                .when(r >= 1, F.lit("uncommitted")))
    return both.select("dedup_key", c.alias("committed"), r.alias("receipts"), outcome.alias("outcome")) \
               .where(F.col("outcome").isNotNull())


def check_policy(policy: dict) -> None:
    """Refuse a policy with a type nobody may publish, or two types sharing a queue."""
    closed = sorted(name for name, rule in policy.items() if not rule.get("publishers"))
    users = {}
    for name, rule in policy.items():
        users.setdefault(rule.get("queue"), []).append(name)
    shared = [f"{queue} ({', '.join(sorted(names))})" for queue, names in users.items() if len(names) > 1]
    faults = [f"event types that nobody may publish: {', '.join(closed)}"] * bool(closed) \
        + [f"queues shared by several event types: {'; '.join(shared)}"] * bool(shared)
    if faults:
        raise ValueError("; ".join(faults))


def contract_violations(outbox: DataFrame, policy: dict = PUBLISH_POLICY) -> DataFrame:
    check_policy(policy)
    publishers = F.create_map(*[x for t, rule in policy.items()
                                for x in (F.lit(t), F.array(*[F.lit(p) for p in rule["publishers"]]))])
    allowed = F.coalesce(F.array_contains(publishers[F.col("event_type")], F.col("source_app")), F.lit(False))
    reason = (F.when(~F.coalesce(F.col("event_type").isin(*policy), F.lit(False)), F.lit("unknown_type"))
               .when(~allowed, F.lit("not_publisher")))
    return outbox.select("id", "event_type", "source_app", reason.alias("reason")) \
                 .where(F.col("reason").isNotNull())


def retry_profile(attempts: DataFrame) -> DataFrame:
    """Per route: message outcomes, attempt counts and time-to-success percentiles."""
    ok = _status_between(200, 299)
    gave_up_attempt = _status_between(400, 499) | (F.col("attempt") >= MAX_ATTEMPTS)
    message = Window.partitionBy("route", "dedup_key")
    first_received = F.min(F.when(F.col("received_at").isNotNull(), F.col("sent_at"))).over(message)
    rows = attempts.withColumn("_ok", ok).withColumn("_wasted", F.col("sent_at") > first_received)
    per_message = rows.groupBy("route", "dedup_key").agg(
        F.bool_or("_ok").alias("_succeeded"),
        F.bool_or(gave_up_attempt).alias("_stopped"),
        F.count(F.lit(1)).alias("_requests"),
        F.count_if(~F.col("_ok")).alias("_failed"),
        F.count_if(F.coalesce(F.col("_wasted"), F.lit(False))).alias("_wasted"),
        F.min("sent_at").alias("_first_sent"),
        F.min_by(F.struct("sent_at", "latency_ms"),
                 F.when(F.col("_ok"), F.struct("sent_at", "attempt", "attempt_id"))).alias("_win"))
    per_message = per_message.withColumn(
        "_tts", F.when(F.col("_succeeded"),
                       millis_between(F.col("_win.sent_at"), F.col("_first_sent")) + F.col("_win.latency_ms")))
    counts = per_message.groupBy("route").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_succeeded")).alias("succeeded"),
        F.count_if(~F.col("_succeeded") & F.col("_stopped")).alias("gave_up"),
        F.count_if(~F.col("_succeeded") & ~F.col("_stopped")).alias("open"),
        F.sum("_requests").cast("long").alias("requests"),
        F.sum("_failed").cast("long").alias("failed"),
        F.sum("_wasted").cast("long").alias("wasted"))
    pct = rank_percentiles(per_message.select("route", "_tts"), ["route"], "_tts",
                           {"p50_ms": 50, "p99_ms": 99}, count_col="_n")
    return counts.join(pct, "route", "left").select(
        "route", "messages", "succeeded", "gave_up", "open", "requests", "failed", "wasted",
        F.coalesce("p50_ms", F.lit(0)).cast("long").alias("p50_ms"),
        F.coalesce("p99_ms", F.lit(0)).cast("long").alias("p99_ms"))


# ---------------------------------------------------------------------------
# Jobs

def outbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outbox")


def delivery_attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_attempts")


def dedup_key_build(spark: SparkSession, root: str) -> DataFrame:
    return rebuilt_keys(outbox(spark, root))


def outbox_state_fold(spark: SparkSession, root: str) -> DataFrame:
    return folded_states(outbox(spark, root), delivery_attempts(spark, root))


def outbox_sweep_stale(spark: SparkSession, root: str) -> DataFrame:
    return sweep(outbox(spark, root), utc(SWEEP_NOW))


def outbox_sweep_unaged(spark: SparkSession, root: str) -> DataFrame:
    return sweep(outbox(spark, root), None)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return key_outcomes(outbox(spark, root), delivery_attempts(spark, root))


def publish_contract_audit(spark: SparkSession, root: str) -> DataFrame:
    return contract_violations(outbox(spark, root))


def outbox_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return outbox(spark, root).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def latency_profile(spark: SparkSession, root: str) -> DataFrame:
    return rank_percentiles(delivery_attempts(spark, root), ["worker"], "latency_ms", LATENCY_PERCENTS,
                            count_col="n", max_col="worst") \
        .select("worker", "n", "p50", "p95", "p99", "p999", "worst")


def latency_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return approx_percentiles(delivery_attempts(spark, root), ["worker"], "latency_ms", LATENCY_PERCENTS,
                              count_col="n", max_col="worst") \
        .select("worker", "n", "p50", "p95", "p99", "p999", "worst")


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return retry_profile(delivery_attempts(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

OUTBOX_STATE_FOLD_SQL = """
WITH a AS (
  SELECT *, CASE WHEN http_status BETWEEN 200 AND 299 THEN 'COMPLETED'
                 WHEN http_status BETWEEN 400 AND 499 THEN 'FAILED'
                 WHEN attempt >= 5 THEN 'FAILED' END AS term
  FROM delivery_attempts WHERE outbox_id IS NOT NULL),
per AS (
  SELECT outbox_id, count(*) AS n,
         arg_min(term, (attempt, sent_at, attempt_id)) FILTER (WHERE term IS NOT NULL) AS st,
         arg_min(sent_at, (attempt, sent_at, attempt_id)) FILTER (WHERE term IS NOT NULL) AS settled
  FROM a GROUP BY outbox_id)
SELECT o.id, CASE WHEN st IS NOT NULL THEN st WHEN coalesce(n, 0) > 0 THEN 'ENQUEUED' ELSE 'PENDING' END AS state,
       coalesce(n, 0) AS attempts, settled AS settled_at, o.status AS stored_status
FROM outbox o LEFT JOIN per ON per.outbox_id = o.id
"""

OUTBOX_SWEEP_STALE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, event_type, dedup_key, created_at
FROM outbox WHERE status = 'PENDING' AND created_at < TIMESTAMPTZ '2026-09-16 14:55:00+00'
ORDER BY id LIMIT 100
"""

OUTBOX_SWEEP_UNAGED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, event_type, dedup_key, created_at
FROM outbox WHERE status = 'PENDING' ORDER BY id LIMIT 100
"""

DELIVERY_AUDIT_SQL = """
WITH keys AS (SELECT dedup_key FROM outbox UNION SELECT dedup_key FROM delivery_attempts),
k AS (
  SELECT dedup_key, dedup_key IN (SELECT dedup_key FROM outbox) AS committed,
         (SELECT count(*) FROM delivery_attempts d WHERE d.dedup_key = keys.dedup_key AND d.received_at IS NOT NULL) AS receipts
  FROM keys)
SELECT dedup_key, committed, receipts,
  CASE WHEN committed AND receipts = 1 THEN 'delivered' WHEN committed AND receipts > 1 THEN 'duplicated'
       WHEN committed THEN 'lost' WHEN receipts >= 1 THEN 'uncommitted' END AS outcome
FROM k WHERE committed OR receipts >= 1
"""

PUBLISH_CONTRACT_AUDIT_SQL = """
SELECT id, event_type, source_app, reason FROM (
  SELECT *, CASE WHEN event_type NOT IN ('OrderPlaced', 'OrderCancelled') THEN 'unknown_type'
                 WHEN event_type = 'OrderPlaced' AND source_app IS DISTINCT FROM 'order-api' THEN 'not_publisher'
                 WHEN event_type = 'OrderCancelled' AND coalesce(source_app NOT IN ('order-api', 'job'), true)
                   THEN 'not_publisher' END AS reason
  FROM outbox) WHERE reason IS NOT NULL
"""

OUTBOX_STATUS_COUNTS_SQL = "SELECT status, count(*) AS rows FROM outbox GROUP BY status"

_RANK = ("coalesce(list_sort(list({v}) FILTER (WHERE {v} IS NOT NULL))[least(count({v}) - 1, "
         "CAST(floor({num} * count({v}) / {den}) AS BIGINT)) + 1], 0)")

LATENCY_PROFILE_SQL = f"""
SELECT worker, count(latency_ms) AS n,
  {_RANK.format(v='latency_ms', num=50, den=100)} AS p50,
  {_RANK.format(v='latency_ms', num=95, den=100)} AS p95,
  {_RANK.format(v='latency_ms', num=99, den=100)} AS p99,
  {_RANK.format(v='latency_ms', num=999, den=1000)} AS p999,
  coalesce(max(latency_ms), 0) AS worst
FROM delivery_attempts GROUP BY worker
"""

RETRY_OUTCOMES_SQL = f"""
WITH a AS (
  SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok,
         sent_at > min(CASE WHEN received_at IS NOT NULL THEN sent_at END)
                   OVER (PARTITION BY route, dedup_key) AS wasted
  FROM delivery_attempts),
m AS (
  SELECT route, dedup_key, bool_or(ok) AS succeeded,
         bool_or(coalesce(http_status BETWEEN 400 AND 499, false) OR attempt >= 5) AS stopped,
         count(*) AS requests, count(*) FILTER (WHERE NOT ok) AS failed,
         count(*) FILTER (WHERE coalesce(wasted, false)) AS wasted,
         min(sent_at) AS first_sent,
         arg_min(sent_at, (sent_at, attempt, attempt_id)) FILTER (WHERE ok) AS win_sent,
         arg_min(latency_ms, (sent_at, attempt, attempt_id)) FILTER (WHERE ok) AS win_latency
  FROM a GROUP BY route, dedup_key),
t AS (
  SELECT *, CASE WHEN succeeded THEN CAST(trunc((epoch_us(win_sent) - epoch_us(first_sent)) / 1000) AS BIGINT)
                 + win_latency END AS tts FROM m)
SELECT route, count(*) AS messages, count(*) FILTER (WHERE succeeded) AS succeeded,
  count(*) FILTER (WHERE NOT succeeded AND stopped) AS gave_up,
  count(*) FILTER (WHERE NOT succeeded AND NOT stopped) AS open,
  sum(requests) AS requests, sum(failed) AS failed, sum(wasted) AS wasted,
  {_RANK.format(v='tts', num=50, den=100)} AS p50_ms,
  {_RANK.format(v='tts', num=99, den=100)} AS p99_ms
FROM t GROUP BY route
"""


def outbox_backlog_age(spark: SparkSession, root: str) -> DataFrame:
    """How old the messages are that still wait to be sent: a growing last band means a stuck relay."""
    return backlog_by_age(read_table(spark, root, "outbox"), utc(SWEEP_NOW))


def outbox_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long committed messages take to reach the partner, and how many never do."""
    return delivery_delays(read_table(spark, root, "outbox"), read_table(spark, root, "delivery_attempts"))


OUTBOX_BACKLOG_AGE_SQL = """
WITH o AS (SELECT *, epoch_us(TIMESTAMPTZ '2026-09-16 15:00:00+00') - epoch_us(created_at) AS age,
                  status = 'PENDING' AS p FROM outbox)
SELECT event_type, count(*) FILTER (p) AS pending, count(*) FILTER (p AND age <= 300000000) AS to_5m,
       count(*) FILTER (p AND age > 300000000 AND age <= 3600000000) AS to_1h,
       count(*) FILTER (p AND age > 3600000000 AND age <= 86400000000) AS to_1d,
       count(*) FILTER (p AND age > 86400000000) AS over_1d, min(created_at) FILTER (p) AS oldest_at
FROM o GROUP BY event_type
"""
