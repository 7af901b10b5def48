"""Screening, stamping and landing of events posted to the intake gateway.

Each ``gateway_intake`` row is one event of one request.  Server posts come
from inside the trust boundary and are accepted as they are.  Client posts are
screened in a fixed order, the first failure giving the reason:

1. ``bot``: the user agent names a bot, crawler, spider or headless browser;
2. ``origin``: the origin is not exactly one of the allowed sites;
3. ``quota``: the device already had its quota of accepted events;
4. strict validation (``insert_id``, ``event_type``, ``source_app``,
   ``schema_version``, ``occurred_at``, ``future``, ``size``).

Accepted events get the server receipt time; bad rows are quarantined with a
reason and never fail the batch.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import local_day, utc_day, utc_hour
from tidemark.functions.text import (contains_any_word, is_blank, is_json_number, is_uuid_v4,
                                     json_number_as_int, parse_instant, utf16_length)
from tidemark.operators.dedupe import first_per_key
from tidemark.operators.quota import with_quota
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_if_exists, read_table
from tidemark.sources.warehouse import append_new

# Request screening: exact allowed origins, and words that mark automated agents.
ALLOWED_ORIGINS = ["https://example.com", "https://www.example.com"]
BOT_WORDS = ["bot", "crawler", "spider", "headless"]
DEVICE_QUOTA = 100
MINUTE_QUOTA = 5
MAX_EVENT_TYPE_UNITS = 64
MAX_EVENT_UNITS = 32_768
MAX_FUTURE_MICROS = 5 * 60 * 1_000_000
ARRIVAL_ORDER = ["request_at", "request_id", "seq"]


def intake(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gateway_intake")


def is_server() -> Column:
    return F.col("producer_type") == F.lit("server")


# ---------------------------------------------------------------------------
# Column rules

def traffic_reason() -> Column:
    """``bot``, else ``origin``, else null; a null user agent is not a bot."""
    return (F.when(contains_any_word(F.col("user_agent"), BOT_WORDS), F.lit("bot"))
             .when(~F.coalesce(F.col("origin").isin(*ALLOWED_ORIGINS), F.lit(False)), F.lit("origin")))


def _number_text(c: Column) -> Column:
    """JavaScript's text for a JSON number literal (``2.0`` is written ``2``)."""
    d = c.try_cast("double")
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e18))
    return F.when(whole, d.cast("long").cast("string")).otherwise(d.cast("string"))


def envelope_units() -> Column:
    """UTF-16 length of the event as compact JSON: eight envelope fields, the
    payload embedded as its own text."""
    head = F.to_json(F.struct(
        F.col("insert_id").alias("insertId"), F.col("event_type").alias("eventType"),
        F.col("source_app").alias("sourceApp"), F.col("producer_type").alias("producerType"),
        F.col("occurred_at").alias("occurredAt"), F.col("received_at").alias("receivedAt")),
        {"ignoreNullFields": "false"})
    body = F.concat(head.substr(F.lit(1), F.length(head) - F.lit(1)),
                    F.lit(',"schemaVersion":'), F.coalesce(_number_text(F.col("schema_version")), F.lit("null")),
                    F.lit(',"payload":'), F.coalesce(F.col("payload"), F.lit("null")), F.lit("}"))
    return utf16_length(body)


def strict_reason() -> Column:
    """First strict validation failure of a posted event, or null."""
    occurred = parse_instant(F.col("occurred_at"))
    ahead = F.unix_micros(occurred) - F.unix_micros(F.col("request_at"))
    return (F.when(~is_uuid_v4(F.col("insert_id")), F.lit("insert_id"))
             .when(is_blank(F.col("event_type"))
                   | (utf16_length(F.col("event_type")) > MAX_EVENT_TYPE_UNITS), F.lit("event_type"))
             .when(is_blank(F.col("source_app")), F.lit("source_app"))
             .when(~is_json_number(F.col("schema_version")), F.lit("schema_version"))
             .when(occurred.isNull(), F.lit("occurred_at"))
             .when(ahead > F.lit(MAX_FUTURE_MICROS), F.lit("future"))
             .when(envelope_units() > MAX_EVENT_UNITS, F.lit("size")))


def minimal_reason() -> Column:
    """Collector-side check: an id, a name and a numeric schema version."""
    return (F.when(is_blank(F.col("insert_id")), F.lit("event_id"))
             .when(is_blank(F.col("event_type")), F.lit("name"))
             .when(~is_json_number(F.col("schema_version")), F.lit("schema_version")))


# ---------------------------------------------------------------------------
# Building blocks

def clock_minute() -> Column:
    return F.floor(F.unix_micros("request_at") / F.lit(60_000_000))


def judge(rows: DataFrame, quota: int = DEVICE_QUOTA, per_minute: bool = False,
          used_before: DataFrame | None = None) -> DataFrame:
    """Every intake row, unchanged, with ``accepted`` and ``reason``.

    Only client rows that pass the request checks compete for quota, so they
    alone count as valid for it.  The quota holds for the whole input, or starts
    anew each clock minute.  ``used_before(device_id, used)`` tells what devices
    had used of it earlier, in one row or several.
    """
    checked = rows.withColumn("_traffic", F.when(~is_server(), traffic_reason())) \
                  .withColumn("_strict", F.when(~is_server(), strict_reason())) \
                  .withColumn("_holder", F.struct("device_id", clock_minute()) if per_minute else F.col("device_id"))
    candidate = ~is_server() & F.col("_traffic").isNull()
    if used_before is not None:
        used_before = used_before.select(F.col("device_id").alias("_holder"), F.col("used").alias("_used"))
    counted = with_quota(checked.withColumn("_valid", candidate & F.col("_strict").isNull()),
                         "_holder", ARRIVAL_ORDER, "_valid", quota, "_used", used_before)
    reason = (F.when(is_server(), F.lit(None).cast("string"))
               .when(F.col("_traffic").isNotNull(), F.col("_traffic"))
               .when(F.col("_used") >= quota, F.lit("quota"))
               .otherwise(F.col("_strict")))
    return counted.select(*rows.columns, reason.isNull().alias("accepted"), reason.alias("reason"))


def screen(rows: DataFrame, quota: int = DEVICE_QUOTA, per_minute: bool = False) -> DataFrame:
    """Judged intake rows with the server's ``event_time`` and ``received_at``."""
    event_time = F.when(is_server(), F.col("request_at")).otherwise(parse_instant(F.col("occurred_at")))
    return (judge(rows, quota, per_minute).withColumn("event_time", event_time)
                                          .withColumn("received_at", F.col("request_at")))


def quota_usage(rows: DataFrame, quota: int = MINUTE_QUOTA) -> DataFrame:
    """Per device and local day: client rows accepted and refused under a quota a minute.

    ``full_minutes`` counts the minutes that used up their quota, and
    ``first_request_id`` and ``first_refused_at`` tell the day's first row that
    was refused for it.  Rows without a device id count as one device.
    """
    refused = F.col("reason") == "quota"
    minutes = screen(rows, quota, per_minute=True).where(~is_server()).groupBy(
        "device_id", local_day("request_at").alias("local_day"), clock_minute().alias("_minute")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(refused).alias("refused"),
        F.min(F.when(refused, F.struct(*ARRIVAL_ORDER))).alias("_first"))
    return minutes.groupBy("device_id", "local_day").agg(
        F.sum("accepted").alias("accepted"), F.sum("refused").alias("refused"),
        F.count_if(F.col("accepted") == quota).alias("full_minutes"), F.min("_first").alias("_first")).select(
        "device_id", "local_day", "accepted", "refused", "full_minutes",
        F.col("_first.request_id").alias("first_request_id"), F.col("_first.request_at").alias("first_refused_at"))


def quota_outcomes(rows: DataFrame, quota: int = DEVICE_QUOTA) -> DataFrame:
    clients = rows.where(F.col("producer_type") == "client").withColumn("_strict", strict_reason())
    used = with_quota(clients.withColumn("_valid", F.col("_strict").isNull()), "device_id",
                      ARRIVAL_ORDER, "_valid", quota)
    reason = F.when(F.col("used") >= quota, F.lit("quota")).otherwise(F.col("_strict"))
    return used.select("request_id", "seq", "device_id", reason.isNull().alias("accepted"),
                       reason.alias("reason"), F.least(F.col("used"), F.lit(quota)).cast("long").alias("used"))


def stamp(rows: DataFrame) -> DataFrame:
    occurred = F.when(is_server(), F.col("request_at")).otherwise(parse_instant(F.col("occurred_at")))
    return rows.select("request_id", "seq", "producer_type", occurred.alias("occurred_at"),
                       F.col("request_at").alias("received_at"))


def lake_key() -> Column:
    """Dedupe key of landed intake: the insert id, or the row itself when it has none."""
    return F.when(F.col("insert_id").isNull(),
                  F.concat(F.lit("\u0001"), F.col("request_id").cast("string"), F.lit(":"),
                           F.col("seq").cast("string"))
                  ).otherwise(F.concat(F.lit("\u0000"), F.col("insert_id")))


LAKE_COLUMNS = ["request_id", "seq", "insert_id", "event_type", "source_app", "event_time",
                "received_at", "dt", "payload"]


def lake_rows(screened: DataFrame) -> DataFrame:
    accepted = screened.where(F.col("accepted")).withColumn("_key", lake_key())
    first = first_per_key(accepted, ["_key"], [F.col(c).asc() for c in ARRIVAL_ORDER])
    return first.withColumn("dt", local_day("received_at")).select(*LAKE_COLUMNS)


def land_intake(spark: SparkSession, screened: DataFrame, lake_path: str, quarantine_path: str) -> None:
    """Write rejected rows whole to quarantine, with their reason, and new accepted events to the lake by ``dt``.

    Events whose key is already in the lake are skipped, so running the job
    again on the same input writes nothing new.
    """
    (screened.where(~F.col("accepted")).drop("accepted")
             .write.mode("overwrite").parquet(quarantine_path))
    new = lake_rows(screened)
    landed = read_if_exists(spark, lake_path)
    if landed is not None:
        keys = landed.select(lake_key().alias("_key"))
        new = new.withColumn("_key", lake_key()).join(keys, "_key", "left_anti").drop("_key")
    new.write.mode("append").partitionBy("dt").parquet(lake_path)


def write_split(rows: DataFrame, accepted_col: str, accepted_path: str, rejected_path: str) -> None:
    """Accepted rows to one table, rejected rows (with their reason) to another.

    The rows are computed once and kept for both writes.
    """
    kept = rows.persist()
    try:
        kept.where(F.col(accepted_col)).write.mode("overwrite").parquet(accepted_path)
        kept.where(~F.col(accepted_col)).write.mode("overwrite").parquet(rejected_path)
    finally:
        kept.unpersist()


def collected_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", minimal_reason())


def warehouse_rows(accepted: DataFrame) -> DataFrame:
    first = first_per_key(accepted, ["insert_id"], [F.col(c).asc() for c in ARRIVAL_ORDER])
    return first.select(F.col("insert_id").alias("event_id"), F.col("event_type").alias("name"),
                        parse_instant(F.col("occurred_at")).alias("occurred_at"),
                        F.col("request_at").alias("received_at"),
                        json_number_as_int(F.col("schema_version")).alias("schema_version"),
                        "payload")


def collect_events(spark: SparkSession, rows: DataFrame, root: str, batch_id: str) -> int:
    """Collector job: validate, quarantine, land raw lines by UTC hour, load the warehouse.

    Raw lines of a batch go under ``raw/batch=<id>`` (a rerun of the batch replaces
    them); the warehouse only receives event ids it does not hold yet.  Returns
    the number of rows inserted into the warehouse.
    """
    base = root.rstrip("/")
    checked = collected_rows(rows)
    (checked.where(F.col("reason").isNotNull())
            .write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}"))
    accepted = checked.where(F.col("reason").isNull())
    raw = accepted.select(F.col("insert_id").alias("event_id"), F.col("event_type").alias("name"),
                          "occurred_at", F.col("request_at").alias("received_at"), "schema_version", "payload",
                          utc_day("request_at").alias("dt"), utc_hour("request_at").alias("hour"))
    (raw.write.mode("overwrite").partitionBy("dt", "hour")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("timeZone", "UTC")
        .json(f"{base}/raw/batch={batch_id}"))
    return append_new(spark, f"{base}/warehouse", warehouse_rows(accepted), "event_id")


# ---------------------------------------------------------------------------
# Jobs

def gateway_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Screen the intake; accepted events and quarantined rows land in separate tables."""
    base = scratch_dir(spark, "gateway_ingest")
    write_split(screen(intake(spark, root)), "accepted", f"{base}/events", f"{base}/quarantine")
    written = spark.read.parquet(f"{base}/events").unionByName(spark.read.parquet(f"{base}/quarantine"))
    return written.select("request_id", "seq", "insert_id", "accepted", "reason", "event_time", "received_at")


def strict_event_validation(spark: SparkSession, root: str) -> DataFrame:
    reason = strict_reason()
    return intake(spark, root).select("request_id", "seq", reason.isNull().alias("valid"), reason.alias("reason"))


def minimal_event_validation(spark: SparkSession, root: str) -> DataFrame:
    """Collector-side check; accepted and rejected rows are written to separate tables."""
    base = scratch_dir(spark, "minimal_event_validation")
    reason = minimal_reason()
    out = intake(spark, root).withColumns({"accepted": reason.isNull(), "reason": reason})
    write_split(out, "accepted", f"{base}/accepted", f"{base}/rejected")
    written = spark.read.parquet(f"{base}/accepted").unionByName(spark.read.parquet(f"{base}/rejected"))
    return written.select("request_id", "seq", F.col("insert_id").alias("event_id"), "accepted", "reason")


def traffic_filter(spark: SparkSession, root: str) -> DataFrame:
    rows = intake(spark, root).where(F.col("producer_type") == "client")
    return rows.select("request_id", "seq", traffic_reason().alias("reason"))


def device_quota(spark: SparkSession, root: str) -> DataFrame:
    return quota_outcomes(intake(spark, root))


def device_quota_usage(spark: SparkSession, root: str) -> DataFrame:
    """How close devices come to a quota a minute, to choose one that honest clients never notice."""
    return quota_usage(intake(spark, root))


def envelope_stamping(spark: SparkSession, root: str) -> DataFrame:
    return stamp(intake(spark, root))


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    screened = screen(intake(spark, root))
    return (screened.groupBy(local_day("request_at").alias("local_day"), "reason")
                    .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("requests")))


def intake_to_lake(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "intake_to_lake")
    screened = screen(intake(spark, root)).checkpoint(eager=True)
    land_intake(spark, screened, f"{base}/lake", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/lake").select(*LAKE_COLUMNS)


def collector_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "collector_ingest")
    collect_events(spark, intake(spark, root), base, "intake")
    return spark.read.parquet(f"{base}/warehouse")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

_UNITS = "(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
_OCCURRED = ("CASE WHEN regexp_full_match(occurred_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
             "(:[0-9]{2}(\\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN TRY_CAST(occurred_at AS TIMESTAMPTZ) END")
_JSON_NUMBER = "coalesce(regexp_full_match(schema_version, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)"
_ENVELOPE = ("length(json_object('insertId', insert_id, 'eventType', event_type, 'sourceApp', source_app, "
             "'producerType', producer_type, 'occurredAt', occurred_at, 'receivedAt', received_at)) - 1 "
             "+ length(',\"schemaVersion\":') + length(TRY_CAST(TRY_CAST(schema_version AS DOUBLE) AS BIGINT)::VARCHAR) "
             "+ length(',\"payload\":') + length(coalesce(payload, 'null')) + 1")

_STRICT_REASON = f"""
CASE
  WHEN NOT coalesce(regexp_full_match(insert_id, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-4[0-9a-fA-F]{{3}}-[89abAB][0-9a-fA-F]{{3}}-[0-9a-fA-F]{{12}}'), false) THEN 'insert_id'
  WHEN event_type IS NULL OR event_type = '' OR {_UNITS.format(c='event_type')} > 64 THEN 'event_type'
  WHEN source_app IS NULL OR source_app = '' THEN 'source_app'
  WHEN NOT {_JSON_NUMBER} THEN 'schema_version'
  WHEN ({_OCCURRED}) IS NULL THEN 'occurred_at'
  WHEN epoch_us({_OCCURRED}) - epoch_us(request_at) > 300000000 THEN 'future'
  WHEN {_ENVELOPE} > 32768 THEN 'size'
END
"""

_TRAFFIC_REASON = """
CASE
  WHEN coalesce(regexp_matches(user_agent, '(?i)(bot|crawler|spider|headless)'), false) THEN 'bot'
  WHEN NOT coalesce(origin IN ('https://example.com', 'https://www.example.com'), false) THEN 'origin'
END
"""

STRICT_EVENT_VALIDATION_SQL = f"""
SELECT request_id, seq, r IS NULL AS valid, r AS reason FROM (
  SELECT request_id, seq, {_STRICT_REASON} AS r FROM gateway_intake)
"""

MINIMAL_EVENT_VALIDATION_SQL = f"""
SELECT request_id, seq, insert_id AS event_id, r IS NULL AS accepted, r AS reason FROM (
  SELECT request_id, seq, insert_id,
    CASE WHEN insert_id IS NULL OR insert_id = '' THEN 'event_id'
         WHEN event_type IS NULL OR event_type = '' THEN 'name'
         WHEN NOT {_JSON_NUMBER} THEN 'schema_version' END AS r
  FROM gateway_intake)
"""

TRAFFIC_FILTER_SQL = f"""
SELECT request_id, seq, {_TRAFFIC_REASON} AS reason FROM gateway_intake WHERE producer_type = 'client'
"""

DEVICE_QUOTA_SQL = f"""
WITH c AS (SELECT *, {_STRICT_REASON} AS strict FROM gateway_intake WHERE producer_type = 'client'),
u AS (
  SELECT *, least(100, coalesce(sum(CASE WHEN strict IS NULL THEN 1 ELSE 0 END) OVER (
      PARTITION BY device_id ORDER BY request_at, request_id, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS used
  FROM c)
SELECT request_id, seq, device_id, r IS NULL AS accepted, r AS reason, used FROM (
  SELECT *, CASE WHEN used >= 100 THEN 'quota' ELSE strict END AS r FROM u)
"""

SCREENED_INTAKE_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN producer_type <> 'server' THEN {_TRAFFIC_REASON} END AS traffic,
            CASE WHEN producer_type <> 'server' THEN {_STRICT_REASON} END AS strict
  FROM gateway_intake),
q AS (
  SELECT request_id, seq, least(100, coalesce(sum(CASE WHEN strict IS NULL THEN 1 ELSE 0 END) OVER (
      PARTITION BY device_id ORDER BY request_at, request_id, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS used
  FROM c WHERE producer_type <> 'server' AND traffic IS NULL)
SELECT c.*, r AS reason, r IS NULL AS accepted,
  CASE WHEN producer_type = 'server' THEN request_at ELSE {_OCCURRED} END AS event_time,
  request_at AS received_at_ts
FROM c LEFT JOIN q USING (request_id, seq),
LATERAL (SELECT CASE WHEN producer_type = 'server' THEN NULL
                     WHEN traffic IS NOT NULL THEN traffic
                     WHEN used >= 100 THEN 'quota' ELSE strict END AS r)
"""

DEVICE_QUOTA_USAGE_SQL = f"""
WITH c AS (
  SELECT *, epoch_us(request_at) // 60000000 AS minute, {_TRAFFIC_REASON} AS traffic, {_STRICT_REASON} AS strict
  FROM gateway_intake WHERE producer_type <> 'server'),
u AS (
  SELECT *, coalesce(sum(CASE WHEN traffic IS NULL AND strict IS NULL THEN 1 ELSE 0 END) OVER (
      PARTITION BY device_id, minute ORDER BY request_at, request_id, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used FROM c),
r AS (
  SELECT *, CAST(make_timestamp(epoch_us(request_at) + 32400000000) AS DATE) AS local_day,
    traffic IS NULL AND used >= 5 AS refused, traffic IS NULL AND used < 5 AND strict IS NULL AS accepted FROM u)
SELECT device_id, local_day, count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE refused) AS refused,
  count(*) FILTER (WHERE accepted AND used = 4) AS full_minutes,
  arg_min(request_id, (request_at, request_id, seq)) FILTER (WHERE refused) AS first_request_id,
  min(request_at) FILTER (WHERE refused) AS first_refused_at
FROM r GROUP BY device_id, local_day
"""

GATEWAY_INGEST_SQL = f"""
SELECT request_id, seq, insert_id, accepted, reason, event_time, received_at_ts AS received_at
FROM ({SCREENED_INTAKE_SQL})
"""

ENVELOPE_STAMPING_SQL = f"""
SELECT request_id, seq, producer_type,
  CASE WHEN producer_type = 'server' THEN request_at ELSE {_OCCURRED} END AS occurred_at,
  request_at AS received_at
FROM gateway_intake
"""

REJECTION_REASON_COUNTS_SQL = f"""
SELECT CAST(make_timestamp(epoch_us(request_at) + 32400000000) AS DATE) AS local_day, reason,
       count(*) AS rows, count(DISTINCT request_id) AS requests
FROM ({SCREENED_INTAKE_SQL}) GROUP BY ALL
"""

INTAKE_TO_LAKE_SQL = f"""
SELECT request_id, seq, insert_id, event_type, source_app, event_time, received_at_ts AS received_at,
       CAST(make_timestamp(epoch_us(received_at_ts) + 32400000000) AS DATE) AS dt, payload
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY coalesce(insert_id, ''), CASE WHEN insert_id IS NULL THEN request_id END,
                   CASE WHEN insert_id IS NULL THEN seq END
      ORDER BY request_at, request_id, seq) AS rn
  FROM ({SCREENED_INTAKE_SQL}) WHERE accepted
) WHERE rn = 1
"""

COLLECTOR_INGEST_SQL = f"""
SELECT insert_id AS event_id, event_type AS name, {_OCCURRED} AS occurred_at, request_at AS received_at,
       CAST(TRY_CAST(schema_version AS DOUBLE) AS INTEGER) AS schema_version, payload
FROM (
  SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY request_at, request_id, seq) AS rn
  FROM gateway_intake
  WHERE insert_id IS NOT NULL AND insert_id <> '' AND event_type IS NOT NULL AND event_type <> ''
    AND {_JSON_NUMBER}
) WHERE rn = 1
"""
