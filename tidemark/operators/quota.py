"""A per-key quota over the whole input: each key may have ``limit`` accepted rows.

Only valid rows count toward the quota, and a row arriving after its key's
quota is used up is refused whatever its validity.  So a row's ``used`` value
(accepted rows of its key before it) is the number of its key's first
``limit`` valid rows that precede it.

Those first ``limit`` valid rows per key are found with a top-k window that
Catalyst limits before the shuffle, so each key contributes at most ``limit``
rows to the exchange however hot it is.  Each row is then joined to its key's
short sorted list of order keys; the join lets adaptive execution split a hot
key's rows across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedupe import top_per_key


def with_quota(df: DataFrame, key_col: str, order_cols: list[str], valid_col: str, limit: int,
               used_col: str = "used", used_before: DataFrame | None = None) -> DataFrame:
    """Add ``used_col``: how many accepted rows the key had before this row.

    ``used_before`` holds the key and ``used_col`` of earlier inputs; several rows
    of a key are added up.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    firsts = top_per_key(df.where(F.col(valid_col)), [key_col], [F.col(c).asc() for c in order_cols],
                         limit, rank_col="_qrank")
    firsts = firsts.select(F.col(key_col).alias("_qkey"), order.alias("_qorder"), F.lit(0).cast("long").alias("_qbefore"))
    if used_before is not None:
        firsts = firsts.unionByName(used_before.select(
            F.col(key_col).alias("_qkey"), F.col(used_col).cast("long").alias("_qbefore")), allowMissingColumns=True)
    lists = firsts.groupBy("_qkey").agg(F.array_sort(F.collect_list("_qorder")).alias("_qfirst"),
                                        F.sum("_qbefore").alias("_qbefore"))
    joined = df.join(lists, F.col(key_col).eqNullSafe(F.col("_qkey")), "left")
    used = F.size(F.filter(F.col("_qfirst"), lambda k: k < order)) + F.col("_qbefore")
    used = F.least(F.coalesce(used, F.lit(0)), F.lit(limit))
    return joined.withColumn(used_col, used.cast("long")).drop("_qkey", "_qfirst", "_qbefore")
