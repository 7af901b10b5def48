"""Reading event files written by different schema generations.

Generations drift: a column is renamed (``duration_ms`` became ``dwell_ms``) or
retyped (``amount`` from number to text).  Spark's default by-name read fills
a renamed column with null for the new generation, silently.  Three reads are
offered:

* strict: compare every generation's schema first and refuse a mismatch;
* by name with aliases: merge the schemas and resolve each new name to the old
  one with ``coalesce``;
* retyped: read each generation on its own, ``try_cast`` the column to one
  type, and union by name.

Schemas come from file footers, so the checks read no data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """Generations of one table disagree on their columns."""


def generation_schemas(spark: SparkSession, paths: list[str]) -> dict[str, dict[str, str]]:
    return {p: {f.name: f.dataType.simpleString() for f in spark.read.parquet(p).schema.fields} for p in paths}


def read_strict(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All generations, only when they have the same columns and types."""
    schemas = generation_schemas(spark, paths)
    first_path, first = next(iter(schemas.items()))
    for path, schema in schemas.items():
        if schema != first:
            missing = sorted(set(first) - set(schema))
            extra = sorted(set(schema) - set(first))
            changed = sorted(c for c in set(first) & set(schema) if first[c] != schema[c])
            raise SchemaMismatch(f"{path} differs from {first_path}: missing {missing}, extra {extra}, "
                                 f"retyped {changed}")
    return spark.read.parquet(*paths)


def read_with_aliases(spark: SparkSession, paths: list[str], aliases: dict[str, list[str]]) -> DataFrame:
    """All generations by name; each column in ``aliases`` takes its later names' values when null."""
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    for name, later in aliases.items():
        present = [c for c in [name, *later] if c in df.columns]
        if present:
            df = df.withColumn(name, F.coalesce(*[F.col(c) for c in present]))
        df = df.drop(*[c for c in later if c in df.columns])
    return df


def read_retyped(spark: SparkSession, paths: list[str], column: str, to_type: str) -> DataFrame:
    """All generations with ``column`` cast to ``to_type``; unparseable values are null."""
    parts = []
    for path in paths:
        df = spark.read.parquet(path)
        if column in df.columns:
            df = df.withColumn(column, F.col(column).try_cast(to_type))
        parts.append(df)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
