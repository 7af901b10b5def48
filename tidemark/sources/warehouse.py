"""Idempotent loading into a warehouse table keyed by an id.

The table is bucketed by its key.  A batch is shuffled to the same buckets and
compared with what they hold, so the table itself is read where it lies and never
shuffled, however large it grows.  Only keys that the table lacks are appended:
loading a batch again inserts nothing, and a load that was cut off is completed
by running it again, as long as one loader writes at a time.

The files are plain Parquet and can be read by path.  The number of buckets is
fixed when the table is made and noted beside the files, so that a session whose
catalog doesn't know the table finds the same buckets.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.dedupe import first_per_key
from tidemark.sources.tables import read_if_exists


def bucketed_table(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int | None = None) -> str:
    """The catalog name of the table at ``path``, which is made if there is none.

    A new table gets ``buckets`` buckets, by default as many as the session has
    shuffle partitions; an existing one keeps its number.
    """
    path = path.rstrip("/")
    name = f"warehouse_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        return name
    noted = read_if_exists(spark, f"{path}/_buckets")
    if noted is None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{path}/_buckets")
    else:
        buckets = noted.first()["buckets"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    return name


def new_rows(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The rows whose key a bucketed table lacks; rows without a key are new each time."""
    return rows.join(table.select(key).hint("merge"), key, "left_anti")


def append_new(spark: SparkSession, path: str, rows: DataFrame, key: str, buckets: int | None = None) -> int:
    """Append the rows, one per key, whose key the table at ``path`` lacks; return how many."""
    name = bucketed_table(spark, path, rows.schema, key, buckets)
    inserted = Observation()
    new_rows(rows, spark.table(name), key).select(*spark.table(name).columns) \
        .observe(inserted, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
    return inserted.get["rows"]


def load_batch(spark: SparkSession, path: str, batch: DataFrame, key: str, order: list[Column],
               batch_col: str, batch_value, buckets: int | None = None) -> int:
    """Append the first row of each new key of ``batch``, marked with the batch; return how many."""
    first = first_per_key(batch, [key], order).withColumn(batch_col, F.lit(batch_value))
    return append_new(spark, path, first, key, buckets)
