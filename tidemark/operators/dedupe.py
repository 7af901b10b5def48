"""Keep one row per key.

``first_per_key`` ranks rows within each key and keeps the first.  Catalyst
turns the ``row_number() = 1`` filter into a ``WindowGroupLimit`` that already
runs before the shuffle, so repeated keys are thinned map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key in the given order (ties broken arbitrarily)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int,
                rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def earliest_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the earliest received copy.

    Copies with the same id and receive time are identical, so the choice among
    them does not matter.
    """
    return first_per_key(events, ["event_id"], [F.col("received_at").asc()])
