"""Jobs that write the event lake in other layouts and read it back.

Every job writes under a fresh folder of the shared work area, then answers
from what it wrote, so the answer checks the written files themselves.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import local_day, local_day_range, ts_literal
from tidemark.plans.events import build_summary, day_summary
from tidemark.session import scratch_dir
from tidemark.sources.footprint import files_by_prefix, footprint
from tidemark.sources.lake import LAYOUTS, append_hourly, read_layout, rewrite_days, write_layout
from tidemark.sources.tables import read_table

FILES_PER_DAY = 24
DAYS = [dt.date(2026, 9, day) for day in range(10, 17)]
FOOTPRINT_COLUMNS = ["name", "amount", "user_id"]


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_events")


def day_rows(df: DataFrame) -> DataFrame:
    return df.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


def convert_layouts(spark: SparkSession, rows: DataFrame, base: str) -> dict[str, str]:
    """Write ``rows`` in all four layouts under ``base``, JSON lines compressed; return each layout's path."""
    return {layout: write_layout(rows, f"{base}/{layout}", layout, packed=True) for layout in LAYOUTS}


def layout_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    counts = [day_rows(read_layout(spark, path, layout)).select(F.lit(layout).alias("layout"), "dt", "rows")
              for layout, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def scan_day_copy(spark: SparkSession, path: str) -> DataFrame:
    """Per day folder of a Parquet copy: rows, purchases, their amount and distinct buyers.

    Only ``name``, ``amount`` and ``user_id`` are read; ``dt`` comes from the folder.
    """
    rows = spark.read.parquet(path).select("dt", "name", "amount", "user_id")
    purchase = F.col("name") == "purchase"
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("amount"))).alias("amount"),
        F.count_distinct(F.when(purchase, F.col("user_id"))).alias("users"))


def scan_one_day(spark: SparkSession, path: str, day) -> DataFrame:
    """The same metrics for one day; partition pruning reads only that folder."""
    return scan_day_copy(spark, path).where(F.col("dt") == F.lit(day))


def local_day_rows(spark: SparkSession, path: str, day, form: str = "widened") -> DataFrame:
    """Rows of local ``day`` from a day-folder copy, read one of four ways.

    ``folder``: the day's folder; ``time``: receive time within the local day;
    ``both``: both tests; ``widened``: the neighbouring folders, then the time
    test.  The folder forms filter the partition column with constants, so only
    those folders are opened; ``time`` must open every folder.
    """
    start, end = local_day_range(day, day)
    in_time = (F.col("received_at") >= ts_literal(start)) & (F.col("received_at") < ts_literal(end))
    on_day = F.col("dt") == F.lit(day)
    near = F.col("dt").between(F.lit(day - dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=1)))
    rows = spark.read.parquet(path)
    test = {"folder": on_day, "time": in_time, "both": on_day & in_time, "widened": near & in_time}[form]
    return rows.where(test)


def local_day_counts(spark: SparkSession, path: str, days: list[dt.date]) -> DataFrame:
    """Rows of each local day in a day-folder copy, counted by folder, by time, by both and in the widened form.

    The widened form reads three folders for each day.
    """
    rows, local = spark.read.parquet(path).select("dt", "received_at"), local_day("received_at")
    one = F.count(F.lit(1))
    parts = [spark.createDataFrame([(day,) for day in days], "day date"),
             rows.groupBy(F.col("dt").alias("day")).agg(one.alias("by_folder")),
             rows.groupBy(local.alias("day")).agg(one.alias("by_time"), F.count_if(F.col("dt") == local).alias("by_both")),
             reduce(DataFrame.unionByName, [local_day_rows(spark, path, day).agg(F.lit(day).alias("day"), one.alias("widened"))
                                            for day in days])]
    out = reduce(lambda a, b: a.join(b, "day", "left"), parts)
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ["by_folder", "by_time", "by_both", "widened"]])


def day_report(spark: SparkSession, lake: str, summary: str, day: dt.date) -> DataFrame:
    """One local day per event name: exact counts by receive time beside the stored summary's answer.

    The exact side opens the day's folder and its neighbours, since events received near
    midnight may lie there.  The summary knows folder days only, so the two can differ.
    """
    exact = local_day_rows(spark, lake, day).groupBy("name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"), F.sum("amount").alias("amount"))
    stored = day_summary(spark, summary, day).select("name", F.col("events").alias("summary_events"))
    return exact.join(stored, "name", "full").select("name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "users")],
                                                     "amount", F.coalesce("summary_events", F.lit(0)).alias("summary_events"))


# ---------------------------------------------------------------------------
# Jobs

def local_day_event_count(spark: SparkSession, root: str, days: list[dt.date] = DAYS) -> DataFrame:
    return local_day_counts(spark, _day_copy(spark, root, "local_day_event_count"), days)


def local_day_report(spark: SparkSession, root: str, day: dt.date = DAYS[-1]) -> DataFrame:
    summary = build_summary(events(spark, root), f"{scratch_dir(spark, 'local_day_report')}/summary")
    return day_report(spark, _day_copy(spark, root, "local_day_report"), summary, day)


def _day_copy(spark: SparkSession, root: str, job: str) -> str:
    return write_layout(events(spark, root), f"{scratch_dir(spark, job)}/events", "parquet_by_day")


def lake_layout_conversion(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_dir(spark, "lake_layout_conversion")
    return layout_counts(spark, convert_layouts(spark, events(spark, root), base))


def day_file_compaction(spark: SparkSession, root: str, files_per_day: int = FILES_PER_DAY) -> DataFrame:
    path = f"{scratch_dir(spark, 'day_file_compaction')}/events"
    rewrite_days(events(spark, root), path, files_per_day)
    back = spark.read.parquet(path).withColumn("_file", F.col("_metadata.file_path"))
    return back.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_distinct("_file").cast("int").alias("files"))


def hourly_raw_sink(spark: SparkSession, root: str) -> DataFrame:
    path = f"{scratch_dir(spark, 'hourly_raw_sink')}/raw"
    append_hourly(events(spark, root), path)
    back = spark.read.json(path, schema="event_id string, dt date, hour int")
    return back.groupBy(F.col("dt").alias("utc_dt"), "hour").agg(F.count(F.lit(1)).alias("rows"))


def partitioned_scan_count(spark: SparkSession, root: str) -> DataFrame:
    return scan_day_copy(spark, _day_copy(spark, root, "partitioned_scan_count"))


def lake_footprint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per day folder of the JSON-lines and Parquet day layouts, and
    compressed bytes of the columns a day count reads (Parquet only)."""
    base = scratch_dir(spark, "lake_footprint_audit")
    rows = events(spark, root)
    json_path = write_layout(rows, f"{base}/json_by_day", "json_by_day")
    parquet_path = write_layout(rows, f"{base}/parquet_by_day", "parquet_by_day")
    text = files_by_prefix(spark, json_path, "*.json").select(
        F.lit("json_by_day").alias("layout"), "prefix", "files", "bytes",
        F.lit(None).cast("map<string,bigint>").alias("column_bytes"))
    columnar = footprint(spark, parquet_path, FOOTPRINT_COLUMNS).select(
        F.lit("parquet_by_day").alias("layout"), "prefix", "files", "bytes", "column_bytes")
    return text.unionByName(columnar)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

LAKE_LAYOUT_CONVERSION_SQL = """
SELECT layout, dt, count(*) AS rows
FROM lake_events CROSS JOIN (VALUES ('json_flat'), ('json_by_day'), ('parquet_flat'), ('parquet_by_day')) l(layout)
GROUP BY layout, dt
"""

LOCAL_DAY_EVENT_COUNT_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-09-10', DATE '2026-09-16', INTERVAL 1 DAY) t(d)),
ev AS (SELECT dt, CAST(make_timestamp(epoch_us(received_at) + 32400000000) AS DATE) AS ld FROM lake_events)
SELECT day,
  (SELECT count(*) FROM ev WHERE dt = day) AS by_folder,
  (SELECT count(*) FROM ev WHERE ld = day) AS by_time,
  (SELECT count(*) FROM ev WHERE dt = day AND ld = day) AS by_both,
  (SELECT count(*) FROM ev WHERE dt BETWEEN day - 1 AND day + 1 AND ld = day) AS widened
FROM days
"""

LOCAL_DAY_REPORT_SQL = """
WITH exact AS (
  SELECT name, count(*) AS events, count(DISTINCT user_id) AS users, sum(amount) AS amount FROM lake_events
  WHERE dt BETWEEN DATE '2026-09-15' AND DATE '2026-09-17'
    AND received_at >= TIMESTAMPTZ '2026-09-15 15:00:00+00' AND received_at < TIMESTAMPTZ '2026-09-16 15:00:00+00'
  GROUP BY name),
stored AS (SELECT name, count(*) AS summary_events FROM lake_events WHERE dt = DATE '2026-09-16' GROUP BY name)
SELECT name, coalesce(events, 0) AS events, coalesce(users, 0) AS users, amount, coalesce(summary_events, 0) AS summary_events
FROM exact FULL JOIN stored USING (name)
"""

HOURLY_RAW_SINK_SQL = """
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS utc_dt,
       CAST(hour(make_timestamp(epoch_us(received_at))) AS INTEGER) AS hour, count(*) AS rows
FROM lake_events GROUP BY ALL
"""

PARTITIONED_SCAN_COUNT_SQL = """
SELECT dt, count(*) AS rows, count(*) FILTER (WHERE name = 'purchase') AS purchases,
       sum(amount) FILTER (WHERE name = 'purchase') AS amount,
       count(DISTINCT user_id) FILTER (WHERE name = 'purchase') AS users
FROM lake_events GROUP BY dt
"""
