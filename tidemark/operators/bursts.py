"""Peak arrivals within a short sliding window.

For every arrival ``t`` the window is ``(t - width, t]``.  One global window
over time would put a whole day in one task, so time is cut into buckets of
``width``: every arrival sits in its own bucket as a target and is copied once
into the next bucket as a source.  A window over a target's bucket then sees
every arrival that can fall in its range, and each bucket is a small, separate
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import floor_div


def peak_arrivals(df: DataFrame, group_cols: list[str], ts_col: str, width_micros: int) -> DataFrame:
    """Per group: ``arrivals``, ``peak`` (most arrivals in any window) and ``peak_at``
    (the earliest arrival reaching the peak)."""
    t = F.unix_micros(F.col(ts_col))
    base = df.select(*group_cols, t.alias("_t")).where(F.col("_t").isNotNull())
    base = base.withColumn("_b", floor_div(F.col("_t"), width_micros))
    targets = base.withColumn("_target", F.lit(True))
    sources = base.withColumn("_b", F.col("_b") + 1).withColumn("_target", F.lit(False))
    frame = (Window.partitionBy(*group_cols, "_b").orderBy("_t")
             .rangeBetween(-(width_micros - 1), Window.currentRow))
    counted = (targets.unionByName(sources)
                      .withColumn("_cnt", F.count(F.lit(1)).over(frame))
                      .where(F.col("_target")))
    best = F.max_by(F.col("_t"), F.struct(F.col("_cnt"), (-F.col("_t")).alias("_neg")))
    return (counted.groupBy(*group_cols)
                   .agg(F.count(F.lit(1)).alias("arrivals"),
                        F.max("_cnt").cast("long").alias("peak"),
                        F.timestamp_micros(best).alias("peak_at")))
