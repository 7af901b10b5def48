"""Storage footprint of a lake: files, bytes and compressed bytes per column.

The file listing comes from Spark's ``binaryFile`` source with the file
content pruned away, so only names and lengths are read.  Column sizes come
from Parquet footers, read inside tasks (``mapInPandas``) so that the footers of
many files are read in parallel and nothing but the small per-file result
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_by_value

ship_by_value(__name__)

COLUMN_BYTES_SCHEMA = "path string, column string, compressed_bytes long, uncompressed_bytes long"


def open_metadata(path: str):
    """The footer of a Parquet file that Spark's file listing named."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pq.read_metadata(local)
    uri = path.replace("s3a://", "s3://", 1)
    fs, inner = pafs.FileSystem.from_uri(uri)
    with fs.open_input_file(inner) as handle:
        return pq.read_metadata(handle)


def _footer_sizes(columns: list[str]):
    wanted = set(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                meta = open_metadata(path)
                sizes: dict[str, list[int]] = {}
                for rg in range(meta.num_row_groups):
                    group = meta.row_group(rg)
                    for ci in range(group.num_columns):
                        chunk = group.column(ci)
                        name = chunk.path_in_schema
                        if wanted and name not in wanted:
                            continue
                        acc = sizes.setdefault(name, [0, 0])
                        acc[0] += chunk.total_compressed_size
                        acc[1] += chunk.total_uncompressed_size
                out.extend((path, name, c, u) for name, (c, u) in sizes.items())
            yield pd.DataFrame(out, columns=["path", "column", "compressed_bytes", "uncompressed_bytes"])
    return run


def file_listing(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """Path and length of every file under ``path`` matching ``pattern``; contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                 .option("recursiveFileLookup", "true").load(path).select("path", "length"))


def parquet_listing(spark: SparkSession, path: str) -> DataFrame:
    return file_listing(spark, path, "*.parquet")


def column_bytes(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Compressed and uncompressed bytes of ``columns`` in every Parquet file under ``path``."""
    listing = parquet_listing(spark, path).select("path")
    return listing.mapInPandas(_footer_sizes(columns), COLUMN_BYTES_SCHEMA)


def files_by_prefix(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """Per day-folder prefix: files and bytes, from the listing only (any file format)."""
    prefix = F.regexp_extract("path", r"/(dt=[^/]+)/", 1)
    return file_listing(spark, path, pattern).groupBy(prefix.alias("prefix")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))


def footprint(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Per day-folder prefix of a Parquet lake: files, bytes, and compressed bytes of each chosen column."""
    prefix = F.regexp_extract("path", r"/(dt=[^/]+)/", 1)
    files = files_by_prefix(spark, path)
    per_col = (column_bytes(spark, path, columns)
               .groupBy(prefix.alias("prefix"), "column")
               .agg(F.sum("compressed_bytes").alias("compressed_bytes")))
    maps = per_col.groupBy("prefix").agg(
        F.map_from_entries(F.collect_list(F.struct("column", F.col("compressed_bytes").cast("long"))))
        .alias("column_bytes"))
    return files.join(maps, "prefix", "left")
