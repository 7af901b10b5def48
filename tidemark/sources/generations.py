"""Raw event files of several schema generations, read back in one schema.

A file belongs to the generation whose columns and types are exactly its own,
whatever folder it lies in.  Schemas come from file footers, read inside tasks, so
matching reads no data.  A file that fits no generation stops the read: guessing
would fill columns with nulls in silence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_by_value
from tidemark.sources.drift import SchemaMismatch
from tidemark.sources.footprint import open_metadata, parquet_listing
from tidemark.sources.lake import EVENT_SCHEMA

ship_by_value(__name__)


def _event_generation(renamed: str, amount: T.DataType) -> T.StructType:
    """The landed event's columns without one name of the duration, and with amounts of a type."""
    return T.StructType([T.StructField(f.name, amount if f.name == "amount" else f.dataType)
                         for f in EVENT_SCHEMA if f.name != renamed])


#: Events first had a ``duration_ms`` and numeric amounts; later files have ``dwell_ms`` and amounts as text.
EVENT_GENERATIONS = {"duration": _event_generation("dwell_ms", T.LongType()),
                     "dwell": _event_generation("duration_ms", T.StringType())}


def _file_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark.sql.pandas.types import from_arrow_schema
    for batch in batches:
        schemas = [from_arrow_schema(open_metadata(path).schema.to_arrow_schema()) for path in batch["path"]]
        yield pd.DataFrame({"path": batch["path"], "fields": [_fields(schema) for schema in schemas]})


def _fields(schema: T.StructType) -> str:
    return ", ".join(sorted(f"{f.name} {f.dataType.simpleString()}" for f in schema))


def files_by_generation(spark: SparkSession, path: str, generations: dict[str, T.StructType]) -> dict[str, list[str]]:
    """The Parquet files under ``path`` by generation.  Only their names reach the driver, as in any Spark listing."""
    known = {_fields(schema): name for name, schema in generations.items()}
    files = parquet_listing(spark, path).select("path").mapInPandas(_file_schemas, "path string, fields string")
    found = {name: [] for name in generations}
    for row in files.collect():
        if row["fields"] not in known:
            raise SchemaMismatch(f"{row['path']} fits no known generation: {row['fields']}")
        found[known[row["fields"]]].append(row["path"])
    return found


def read_generations(spark: SparkSession, path: str, generations: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """The rows of each generation that has files, read with its own schema."""
    return {name: spark.read.schema(generations[name]).parquet(*files)
            for name, files in files_by_generation(spark, path, generations).items() if files}


def read_events(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """All raw events in one schema: ``duration_ms`` from either name, and ``amount`` as a number.

    A ``strict`` read refuses files of more than one generation instead.
    """
    found = read_generations(spark, path, EVENT_GENERATIONS)
    if strict and len(found) > 1:
        raise SchemaMismatch(f"{path} holds files of several generations: {sorted(found)}")
    parts = [rows.withColumn("amount", F.col("amount").cast("long")).withColumnRenamed("dwell_ms", "duration_ms")
             for rows in found.values()]
    if not parts:
        return spark.createDataFrame([], EVENT_GENERATIONS["duration"])
    return reduce(DataFrame.unionByName, parts)
