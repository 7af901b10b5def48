"""Metrics and audits over landed product events (``lake_events``).

Landed events repeat: resends share an ``event_id`` with a later receive time
(and maybe a later folder day), and exact copies also occur.  Jobs that count
events read them "deduplicated": one row per ``event_id``, the earliest
received.  Audits of the lake itself count rows as stored.

``dt`` is the folder day, the local (UTC+9) day of receipt as filed, which can
disagree with the receive time near midnight.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import local_day, millis_between, utc_day
from tidemark.operators.bursts import peak_arrivals
from tidemark.operators.dedupe import earliest_events
from tidemark.operators.percentiles import rank_percentiles
from tidemark.session import scratch_dir
from tidemark.sources.generations import read_events
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import load_batch

FUNNEL_NAMES = ["item_view", "cart_add", "checkout_view", "purchase"]
KNOWN_NAMES = ["page_view", "item_view", "search", "cart_add", "checkout_view", "purchase", "banner_click"]
HISTORY_COLUMNS = ["event_id", "name", "user_id", "duration_ms", "amount", "items", "received_at", "dt"]
BURST_WIDTH_MICROS = 10_000


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_events")


def deduped_events(spark: SparkSession, root: str) -> DataFrame:
    return earliest_events(events(spark, root))


# ---------------------------------------------------------------------------
# Building blocks

def funnel_volume(deduped: DataFrame, names=FUNNEL_NAMES) -> DataFrame:
    kept = F.col("name").isin(*names)
    return deduped.groupBy("dt").agg(
        F.count_if(kept).alias("kept"),
        F.count_if(~kept).alias("skipped"),
        F.count(F.lit(1)).alias("total"))


def partition_days(rows: DataFrame) -> DataFrame:
    t = F.coalesce(F.col("received_at"), F.col("occurred_at"))
    return (rows.dropDuplicates(["event_id", "received_at"])
                .select("event_id", "received_at", utc_day(t).alias("utc_day"), local_day(t).alias("local_day")))


def summary_from(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt", "name").agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"))


def boundary_counts(rows: DataFrame) -> DataFrame:
    """Rows whose folder day is a neighbour of, but not equal to, their local receive day."""
    pairs = rows.select("dt", local_day("received_at").alias("local_day"))
    return (pairs.where((F.col("dt") != F.col("local_day"))
                        & (F.abs(F.datediff("dt", "local_day")) <= 1))
                 .groupBy("dt", "local_day").agg(F.count(F.lit(1)).alias("rows")))


def duplicate_counts(rows: DataFrame) -> DataFrame:
    per_day = rows.groupBy("dt").agg(F.count(F.lit(1)).alias("total"),
                                     F.count_distinct("event_id").alias("distinct_ids"))
    whole = rows.agg(F.lit(None).cast("date").alias("dt"), F.count(F.lit(1)).alias("total"),
                     F.count_distinct("event_id").alias("distinct_ids"))
    return (per_day.unionByName(whole)
                   .withColumn("duplicates", F.col("total") - F.col("distinct_ids")))


def item_metric(deduped: DataFrame) -> DataFrame:
    views = deduped.where(F.col("name") == "item_view")
    keys = F.json_object_keys("payload")
    has_item = F.coalesce(F.array_contains(keys, "itemId"), F.lit(False))
    items_len = F.coalesce(F.json_array_length(F.get_json_object("payload", "$.items")), F.lit(0))
    items = (F.when((F.col("schema_version") == 1) & has_item, F.lit(1))
              .when(F.col("schema_version") >= 2, items_len)
              .otherwise(F.lit(0)))
    return views.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_if(has_item).alias("with_item_id"),
                                   F.sum(items).cast("long").alias("items"))


def conversion(deduped: DataFrame, steps=FUNNEL_NAMES) -> DataFrame:
    """Per folder day: distinct users at each funnel step and each step's share of the previous one."""
    reached = deduped.where(F.col("user_id").isNotNull()).groupBy("dt", "user_id").agg(
        *[F.max(F.col("name") == step).alias(step) for step in steps])
    out = reached.groupBy("dt").agg(*[F.count_if(step).alias(step) for step in steps])
    for prev, step in zip(steps, steps[1:]):
        out = out.withColumn(f"{step}_rate",
                             F.when(F.col(prev) > 0, F.col(step).cast("double") / F.col(prev).cast("double")))
    return out


def spenders(deduped: DataFrame, k: int = 50) -> DataFrame:
    per_user = (deduped.where(F.col("user_id").isNotNull()).groupBy("user_id")
                       .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"),
                            F.count_distinct("session_id").alias("sessions"),
                            F.avg("duration_ms").alias("dwell")))
    order = [F.col("amount").desc_nulls_last(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "events", "amount", "sessions", "dwell")


def lag_profile(deduped: DataFrame) -> DataFrame:
    rows = deduped.select("device", local_day("received_at").alias("local_day"),
                          millis_between("received_at", "occurred_at").alias("lag_ms"))
    return rank_percentiles(rows, ["device", "local_day"], "lag_ms",
                            {"p50": 50, "p95": 95, "p99": 99}, count_col="n", max_col="max_ms",
                            count_where={"ahead": lambda v: v < 0}) \
        .select("device", "local_day", "n", "ahead", "p50", "p95", "p99", "max_ms")


def event_durations(spark: SparkSession, raw: str, strict: bool = False) -> DataFrame:
    """How long each event took, from raw files in which the field has either of its names.

    A ``strict`` read fails if some files lack the name that others have.
    """
    return earliest_events(read_events(spark, raw, strict)).select("event_id", "dt", "duration_ms")


def payload_amount(payload) -> F.Column:
    """Whole-number ``amount`` of a JSON payload: a JSON whole number, or a string of digits.

    The payload is parsed as a variant, whose type tells a quoted ``"42"`` from
    the number ``42``; other values (fractions, text, null, no field, bad JSON)
    give null.
    """
    v = F.try_parse_json(payload)
    kind = F.schema_of_variant(F.try_variant_get(v, "$.amount", "variant"))
    text = F.try_variant_get(v, "$.amount", "string")
    number = F.try_variant_get(v, "$.amount", "double")
    whole = F.coalesce(number == F.floor(number), F.lit(False))
    return (F.when((kind == "STRING") & F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False)), text.try_cast("long"))
             .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$.amount", "bigint"))
             .when((kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")) & whole, number.cast("long")))


def _is_whole(value) -> F.Column:
    """Whether a variant is a JSON number without a fraction."""
    number = F.try_variant_get(value, "$", "double")
    kind = F.schema_of_variant(value)
    return ~kind.isin("STRING", "BOOLEAN", "VOID") & F.coalesce(number == F.floor(number), F.lit(False))


def with_items(events: DataFrame) -> DataFrame:
    """``events`` with the payload's ``items``, and whether the payload is ``readable``.

    Old payloads name one item (``itemId``), new ones a list (``items``), which wins if
    both are there.  A JSON null counts as absent.  A payload is unreadable if it isn't
    a JSON object or names items by anything but whole numbers.
    """
    rows = events.withColumn("_v", F.try_parse_json("payload"))
    rows = rows.withColumn("_one", F.try_variant_get("_v", "$.itemId", "variant")) \
               .withColumn("_many", F.try_variant_get("_v", "$.items", "variant"))
    given = lambda c: F.col(c).isNotNull() & ~F.is_variant_null(c)
    rows = rows.withColumn("_list", F.try_variant_get("_many", "$", "array<variant>"))
    is_list = F.col("_list").isNotNull() & F.forall("_list", lambda v: F.coalesce(_is_whole(v), F.lit(False)))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    readable = is_object & (~given("_one") | _is_whole(F.col("_one"))) & (~given("_many") | is_list)
    number = lambda v: F.try_variant_get(v, "$", "bigint")
    items = F.when(given("_many"), F.transform("_list", number)).when(given("_one"), F.array(number(F.col("_one"))))
    return rows.withColumn("readable", F.col("payload").isNull() | F.coalesce(readable, F.lit(False))) \
               .withColumn("items", F.when(F.col("readable"), items)).drop("_v", "_one", "_many", "_list")


def rebuild_history(spark: SparkSession, raw: str, out: str) -> tuple[str, str]:
    """Build the warehouse table of events anew from the raw files of all schema generations.

    Each event is written once, as first received, in one schema; events with an
    unreadable payload go whole to a quarantine table instead.  Both tables are written
    to a new folder under ``out``, so a rerun writes the same tables again beside them
    and readers change over when they like.  Returns the paths of table and quarantine.
    """
    build = f"{out.rstrip('/')}/{uuid.uuid4().hex}"
    events, quarantine = f"{build}/events", f"{build}/quarantine"
    rows = with_items(earliest_events(read_events(spark, raw))).persist(StorageLevel.DISK_ONLY)
    try:
        rows.where("readable").select(*HISTORY_COLUMNS).write.partitionBy("dt").parquet(events)
        rows.where("NOT readable").drop("readable", "items").write.parquet(quarantine)
    finally:
        rows.unpersist()
    return events, quarantine


def retyped_amounts(deduped: DataFrame) -> DataFrame:
    amount = payload_amount(F.col("payload"))
    return (deduped.where(F.col("name") == "purchase").select("dt", amount.alias("_a"))
                   .groupBy("dt").agg(F.count(F.lit(1)).alias("purchases"),
                                      F.count("_a").alias("with_amount"),
                                      F.count_if(F.col("_a").isNull()).alias("unparsed"),
                                      F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("amount_sum")))


def _round_half_away(total, count):
    """``round(total / count)`` half away from zero, exact in integers."""
    mag = F.abs(total)
    q = ((F.lit(2) * mag + count) - F.pmod(F.lit(2) * mag + count, F.lit(2) * count)) / (F.lit(2) * count)
    return F.when(count > 0, F.signum(total).cast("long") * q.cast("long"))


def drift_profile(deduped: DataFrame) -> DataFrame:
    def reading(label: str, value) -> DataFrame:
        agg = deduped.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), F.count(value).alias("non_null"),
                                        F.sum(value).alias("total"))
        return agg.select("dt", F.lit(label).alias("reading"), "rows", "non_null",
                          _round_half_away(F.col("total"), F.col("non_null")).alias("mean"), "total")
    return reading("as_named", F.col("duration_ms")).unionByName(
        reading("with_alias", F.coalesce("duration_ms", "dwell_ms")))


# ---------------------------------------------------------------------------
# Jobs

def funnel_selection(spark: SparkSession, root: str) -> DataFrame:
    return funnel_volume(deduped_events(spark, root))


def partition_day_derive(spark: SparkSession, root: str) -> DataFrame:
    return partition_days(events(spark, root))


def folder_boundary_audit(spark: SparkSession, root: str) -> DataFrame:
    return boundary_counts(events(spark, root))


def event_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_counts(events(spark, root))


def schema_version_counts(spark: SparkSession, root: str) -> DataFrame:
    return deduped_events(spark, root).groupBy("schema_version").agg(F.count(F.lit(1)).alias("events"))


def payload_item_metric(spark: SparkSession, root: str) -> DataFrame:
    return item_metric(deduped_events(spark, root))


def funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return conversion(deduped_events(spark, root))


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return spenders(deduped_events(spark, root))


def peak_burst(spark: SparkSession, root: str) -> DataFrame:
    rows = events(spark, root).select(local_day("received_at").alias("local_day"), "received_at")
    return peak_arrivals(rows, ["local_day"], "received_at", BURST_WIDTH_MICROS)


def ingest_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return lag_profile(deduped_events(spark, root))


def retype_drift_read(spark: SparkSession, root: str) -> DataFrame:
    return retyped_amounts(deduped_events(spark, root))


def drift_audit(spark: SparkSession, root: str) -> DataFrame:
    return drift_profile(deduped_events(spark, root))


def daily_summary_build(spark: SparkSession, root: str) -> DataFrame:
    path = f"{scratch_dir(spark, 'daily_summary_build')}/summary"
    build_summary(events(spark, root), path)
    return spark.read.parquet(path)


def build_summary(rows: DataFrame, path: str) -> str:
    """Write the (dt, name) summary as Parquet, replacing any previous build."""
    summary_from(rows).write.mode("overwrite").parquet(path)
    return path


def day_summary(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """Events and amount per name of one day from a stored summary."""
    return spark.read.parquet(path).where(F.col("dt") == F.lit(day))


def summary_lookup(spark: SparkSession, path: str, day: dt.date, name: str) -> DataFrame:
    """Events and amount for one (day, name) from a stored summary."""
    return day_summary(spark, path, day).where(F.col("name") == F.lit(name))


def idempotent_event_load(spark: SparkSession, root: str) -> DataFrame:
    """Load each folder day as a batch, in date order, into an empty warehouse table."""
    base = scratch_dir(spark, "idempotent_event_load")
    path, days = f"{base}/warehouse", f"{base}/days"  # filed by day once, so that a batch reads only its own rows
    rows = events(spark, root).select("event_id", "name", "user_id", "received_at", "dt")
    rows.write.partitionBy("dt").parquet(days)
    load_event_batches(spark, spark.read.schema(rows.schema).parquet(days), path)
    return spark.read.parquet(path).select("event_id", "name", "user_id", "received_at", "batch_dt")


def load_event_batches(spark: SparkSession, rows: DataFrame, path: str) -> dict:
    """Load every folder day of ``rows`` in date order; return inserted counts per day."""
    days = [r[0] for r in rows.select("dt").distinct().orderBy("dt").collect()]
    inserted = {}
    for day in days:
        batch = rows.where(F.col("dt") == F.lit(day)).drop("dt")
        inserted[day] = load_batch(spark, path, batch, "event_id", [F.col("received_at").asc()],
                                   "batch_dt", day)
    return inserted


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

_LOCAL_DAY = "CAST(make_timestamp(epoch_us({col}) + 32400000000) AS DATE)"

DEDUPED_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM lake_events
) WHERE rn = 1
"""

FUNNEL_SELECTION_SQL = f"""
SELECT dt,
  count(*) FILTER (WHERE name IN ('item_view', 'cart_add', 'checkout_view', 'purchase')) AS kept,
  count(*) FILTER (WHERE name NOT IN ('item_view', 'cart_add', 'checkout_view', 'purchase')) AS skipped,
  count(*) AS total
FROM ({DEDUPED_EVENTS_SQL}) GROUP BY dt
"""

PARTITION_DAY_DERIVE_SQL = f"""
SELECT DISTINCT event_id, received_at,
  CAST(make_timestamp(epoch_us(coalesce(received_at, occurred_at))) AS DATE) AS utc_day,
  {_LOCAL_DAY.format(col='coalesce(received_at, occurred_at)')} AS local_day
FROM lake_events
"""


DAILY_SUMMARY_BUILD_SQL = """
SELECT dt, name, count(*) AS events, sum(amount) AS amount FROM lake_events GROUP BY dt, name
"""

FOLDER_BOUNDARY_AUDIT_SQL = f"""
SELECT dt, local_day, count(*) AS rows FROM (
  SELECT dt, {_LOCAL_DAY.format(col='received_at')} AS local_day FROM lake_events
) WHERE dt <> local_day AND abs(local_day - dt) <= 1 GROUP BY dt, local_day
"""

EVENT_DUPLICATE_AUDIT_SQL = """
SELECT dt, count(*) AS total, count(DISTINCT event_id) AS distinct_ids,
       count(*) - count(DISTINCT event_id) AS duplicates FROM lake_events GROUP BY dt
UNION ALL
SELECT NULL, count(*), count(DISTINCT event_id), count(*) - count(DISTINCT event_id) FROM lake_events
"""

SCHEMA_VERSION_COUNTS_SQL = f"""
SELECT schema_version, count(*) AS events FROM ({DEDUPED_EVENTS_SQL}) GROUP BY schema_version
"""

PAYLOAD_ITEM_METRIC_SQL = f"""
WITH v AS (
  SELECT dt, schema_version,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
         THEN list_contains(json_keys(payload), 'itemId') ELSE false END AS has_item,
    CASE WHEN json_valid(payload) AND json_type(payload, '$.items') = 'ARRAY'
         THEN json_array_length(payload, '$.items') ELSE 0 END AS n_items
  FROM ({DEDUPED_EVENTS_SQL}) WHERE name = 'item_view'
)
SELECT dt, count(*) AS rows, count(*) FILTER (WHERE has_item) AS with_item_id,
  sum(CASE WHEN schema_version = 1 AND has_item THEN 1
           WHEN schema_version >= 2 THEN n_items ELSE 0 END) AS items
FROM v GROUP BY dt
"""

FUNNEL_CONVERSION_SQL = f"""
SELECT dt, item_view, cart_add, checkout_view, purchase,
  CASE WHEN item_view > 0 THEN cart_add / item_view END AS cart_add_rate,
  CASE WHEN cart_add > 0 THEN checkout_view / cart_add END AS checkout_view_rate,
  CASE WHEN checkout_view > 0 THEN purchase / checkout_view END AS purchase_rate
FROM (
  SELECT dt,
    count(DISTINCT user_id) FILTER (WHERE name = 'item_view') AS item_view,
    count(DISTINCT user_id) FILTER (WHERE name = 'cart_add') AS cart_add,
    count(DISTINCT user_id) FILTER (WHERE name = 'checkout_view') AS checkout_view,
    count(DISTINCT user_id) FILTER (WHERE name = 'purchase') AS purchase
  FROM ({DEDUPED_EVENTS_SQL}) WHERE user_id IS NOT NULL GROUP BY dt
)
"""

TOP_SPENDERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, user_id) AS INTEGER) AS rank, * FROM (
  SELECT user_id, count(*) AS events, sum(amount) AS amount, count(DISTINCT session_id) AS sessions,
         avg(duration_ms) AS dwell
  FROM ({DEDUPED_EVENTS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
) ORDER BY amount DESC NULLS LAST, user_id LIMIT 50
"""

PEAK_BURST_SQL = f"""
WITH a AS (SELECT {_LOCAL_DAY.format(col='received_at')} AS local_day, epoch_us(received_at) AS t FROM lake_events),
c AS (
  SELECT local_day, t, count(*) OVER (PARTITION BY local_day ORDER BY t
         RANGE BETWEEN 9999 PRECEDING AND CURRENT ROW) AS cnt FROM a
)
SELECT local_day, count(*) AS arrivals, max(cnt) AS peak,
       make_timestamp(arg_max(t, (cnt, -t))) AS peak_at
FROM c GROUP BY local_day
"""

_RANK = "list_sort(list({v}))[least(count({v}) - 1, CAST(floor({num} * count({v}) / {den}) AS BIGINT)) + 1]"

INGEST_LAG_PROFILE_SQL = f"""
WITH l AS (
  SELECT device, {_LOCAL_DAY.format(col='received_at')} AS local_day,
         CAST(trunc((epoch_us(received_at) - epoch_us(occurred_at)) / 1000) AS BIGINT) AS lag_ms
  FROM ({DEDUPED_EVENTS_SQL})
)
SELECT device, local_day, count(lag_ms) AS n, count(*) FILTER (WHERE lag_ms < 0) AS ahead,
  {_RANK.format(v='lag_ms', num=50, den=100)} AS p50,
  {_RANK.format(v='lag_ms', num=95, den=100)} AS p95,
  {_RANK.format(v='lag_ms', num=99, den=100)} AS p99,
  max(lag_ms) AS max_ms
FROM l GROUP BY device, local_day
"""


RETYPE_DRIFT_READ_SQL = f"""
WITH p AS (
  SELECT dt,
    CASE WHEN NOT coalesce(json_valid(payload), false) THEN NULL
         WHEN json_type(payload, '$.amount') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(payload, '$.amount'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(payload, '$.amount') AS BIGINT)
         WHEN json_type(payload, '$.amount') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(payload, '$.amount') AS BIGINT)
         WHEN json_type(payload, '$.amount') = 'DOUBLE'
              AND CAST(json_extract_string(payload, '$.amount') AS DOUBLE)
                  = floor(CAST(json_extract_string(payload, '$.amount') AS DOUBLE))
           THEN CAST(CAST(json_extract_string(payload, '$.amount') AS DOUBLE) AS BIGINT)
    END AS a
  FROM ({DEDUPED_EVENTS_SQL}) WHERE name = 'purchase'
)
SELECT dt, count(*) AS purchases, count(a) AS with_amount, count(*) - count(a) AS unparsed,
       coalesce(sum(a), 0) AS amount_sum
FROM p GROUP BY dt
"""

DRIFT_AUDIT_SQL = f"""
WITH d AS ({DEDUPED_EVENTS_SQL}),
r AS (
  SELECT dt, 'as_named' AS reading, duration_ms AS v FROM d
  UNION ALL SELECT dt, 'with_alias', coalesce(duration_ms, dwell_ms) FROM d
)
SELECT dt, reading, count(*) AS rows, count(v) AS non_null,
  CAST(round(CAST(sum(v) AS DECIMAL(38, 6)) / count(v)) AS BIGINT) AS mean, sum(v) AS total
FROM r GROUP BY dt, reading
"""

IDEMPOTENT_EVENT_LOAD_SQL = """
SELECT event_id, name, user_id, received_at, dt AS batch_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY dt, received_at) AS rn FROM lake_events
) WHERE rn = 1
"""


def event_name_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored event names that reports don't know, what each probably meant, and the events missed through it."""
    likely = F.translate(F.btrim("name"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ -", "abcdefghijklmnopqrstuvwxyz__")
    return (events(spark, root).where(~F.col("name").isin(KNOWN_NAMES)).groupBy("name")
            .agg(F.count("*").alias("rows"), F.count_distinct("event_id").alias("events"), F.min("received_at").alias("first_seen"))
            .select("name", F.when(likely.isin(KNOWN_NAMES), likely).alias("meant"), "rows", "events", "first_seen"))


EVENT_NAME_AUDIT_SQL = """
WITH n AS (SELECT *, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ -', 'abcdefghijklmnopqrstuvwxyz__') AS m,
                  ['page_view', 'item_view', 'search', 'cart_add', 'checkout_view', 'purchase', 'banner_click'] AS known
           FROM lake_events)
SELECT name, any_value(CASE WHEN list_contains(known, m) THEN m END) AS meant, count(*) AS rows,
       count(DISTINCT event_id) AS events, min(received_at) AS first_seen
FROM n WHERE NOT list_contains(known, name) GROUP BY name
"""
