"""Loading order lines from headed CSV text.

Lines are split on commas without quoting.  The header line is dropped, lines
with fewer than seven fields are counted and dropped without failing the load, and fields beyond the seventh are ignored.  Values that do
not parse become null rather than failing the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ORDER_FIELDS = ["id", "user_id", "sku", "qty", "amount", "status", "created_at"]
ORDER_TYPES = ["bigint", "string", "string", "int", "bigint", "string", "timestamp"]
HEADER = ",".join(ORDER_FIELDS)


class CsvLoad(NamedTuple):
    """Loaded orders; ``counts.get["short_lines"]`` says how many lines were dropped once the orders were read."""

    orders: DataFrame
    counts: Observation


def load_csv_orders(spark: SparkSession, paths: list[str]) -> CsvLoad:
    """Typed order rows, and a count of the short lines that were dropped, made in the same pass."""
    lines = spark.read.text(list(paths)).where(F.col("value") != F.lit(HEADER))
    fields = lines.withColumn("_f", F.split(F.col("value"), ",", -1))
    counts = Observation()
    full = fields.observe(counts, F.count_if(F.size("_f") < len(ORDER_FIELDS)).alias("short_lines")) \
                 .where(F.size("_f") >= len(ORDER_FIELDS))
    typed = [F.get(F.col("_f"), i).try_cast(t).alias(name) if t != "string" else F.get(F.col("_f"), i).alias(name)
             for i, (name, t) in enumerate(zip(ORDER_FIELDS, ORDER_TYPES))]
    return CsvLoad(full.select(*typed), counts)
