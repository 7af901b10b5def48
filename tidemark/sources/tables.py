"""Reading the input tables.

Each table is a Parquet dataset named ``<root>/<name>.parquet``.  Reads are
lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None when nothing has been written there yet.

    A missing path counts as "not there", and so does a folder without data files,
    which a first write leaves when it is cut off; any other failure is raised.
    """
    from pyspark.errors import AnalysisException
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Path does not exist" in str(err):
            return None
        raise
