"""Writing and reading the event lake in its layouts.

Layouts: JSON lines or Parquet, flat or in ``dt=YYYY-MM-DD`` day folders.  Day
folders are written with dynamic partition overwrite, so rewriting a day
replaces only that day.  Timestamps are written as ISO-8601 with microseconds
so that JSON copies keep values unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LAYOUTS = ["json_flat", "json_by_day", "parquet_flat", "parquet_by_day"]
ROWS_PER_PACKED_FILE = 1_000_000

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("dwell_ms", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("schema_version", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("dt", T.DateType()),
])


def _writer(df: DataFrame, by_day: bool):
    w = df.write.option("partitionOverwriteMode", "dynamic")
    return w.partitionBy("dt") if by_day else w


def write_layout(df: DataFrame, path: str, layout: str, mode: str = "overwrite", packed: bool = False) -> str:
    """Write ``df`` at ``path`` in one of ``LAYOUTS``.

    ``packed`` compresses JSON lines with gzip, to a fraction of their size.  Such a file
    is read by one task, so it gets at most ``ROWS_PER_PACKED_FILE`` rows.
    """
    fmt, shape = layout.split("_", 1)
    by_day = shape == "by_day"
    writer = _writer(df, by_day).mode(mode)
    if fmt == "json":
        if packed:
            writer = writer.option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_PACKED_FILE)
        writer.option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC").json(path)
    else:
        writer.parquet(path)
    return path


def read_layout(spark: SparkSession, path: str, layout: str, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Read a layout back with an explicit schema; day folders supply ``dt``."""
    if layout.startswith("json"):
        return (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC")
                     .json(path))
    return spark.read.schema(schema).parquet(path)


def rewrite_days(df: DataFrame, path: str, files_per_day: int) -> str:
    """Rewrite the day folders present in ``df`` into at most ``files_per_day`` files each.

    Rows are spread over ``files_per_day`` slots per day by a hash of their
    content (deterministic, so a retried task writes the same rows), and each
    (day, slot) goes to exactly one task.  Other day folders are left as they are.
    """
    days = df.select("dt").distinct().count()
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_day))
    spread = df.withColumn("_slot", slot).repartition(max(1, days * files_per_day), "dt", "_slot").drop("_slot")
    _writer(spread, True).mode("overwrite").parquet(path)
    return path


def append_hourly(df: DataFrame, path: str, ts_col: str = "received_at") -> str:
    """Append JSON lines under ``dt=/hour=`` folders of each row's own UTC time.

    A column ``dt`` that the rows have themselves is stored as ``own_dt``.
    """
    from tidemark.functions.calendar import utc_day, utc_hour
    out = df.withColumnRenamed("dt", "own_dt").withColumn("dt", utc_day(ts_col)).withColumn("hour", utc_hour(ts_col))
    out.write.mode("append").partitionBy("dt", "hour").option("timestampFormat", TIMESTAMP_FORMAT) \
        .option("timeZone", "UTC").json(path)
    return path


def read_hourly(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``append_hourly`` stored, with the columns they had then."""
    stored = T.StructType([T.StructField("own_dt" if f.name == "dt" else f.name, f.dataType) for f in schema])
    rows = spark.read.schema(stored).option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC").json(path)
    return rows.drop("dt", "hour").withColumnRenamed("own_dt", "dt").select(schema.names)

