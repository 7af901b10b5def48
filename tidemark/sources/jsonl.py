"""JSON-lines scans with an explicit schema.

One object per line, from any number of paths or globs.  Blank lines produce
no row, fields missing from an object are null, and ISO-8601 times are parsed
as UTC instants.  No schema inference pass is made over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_jsonl(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Rows of every JSON-lines file matched by ``paths``, typed by ``schema``."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(list(paths))
