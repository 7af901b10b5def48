"""Counting ordered pairs per group without emitting pairs.

``count_descending_pairs`` counts, per group, the pairs ``(a, b)`` with
``a.order < b.order`` and ``a.value > b.value`` (inversions).  A self-join would
emit every pair of a group, which is quadratic in the busiest group.  Instead
the rows of each group are numbered by ``order`` and split level by level in
the manner of a merge sort: at level ``L`` a pair is counted when its two rows
fall in the two halves of the same block of size ``2^(L+1)``.  For each block,
values are counted per half (a partial aggregate), and a running sum over the
block's values in descending order tells each right-half value how many
left-half values exceed it.  Every pair is counted at exactly one level.

Rows are copied once per level their group reaches and all levels are counted
together, so the total work is ``O(sum n log n)``; a window partition holds
the distinct values of one block, never the group's pairs.  Small groups find
their blocks from a rank within the group; large groups from the bits of the
order value, so no task sorts a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import BROADCAST_ROW_LIMIT


SMALL_GROUP_ROWS = 1 << 16


def _rank_blocks(rows: DataFrame) -> DataFrame:
    """Level, block and half of each row of a bounded group, from its rank by order.

    Equal orders rank by ascending value, so two rows with the same order never
    count.  A group of ``n`` rows needs ``ceil(log2 n)`` levels.
    """
    by_group = Window.partitionBy("_g")
    ranked = (rows.withColumn("_r", F.row_number().over(by_group.orderBy("_o", "_v")) - 1)
                  .withColumn("_n", F.count(F.lit(1)).over(by_group))
                  .where(F.col("_n") > 1))
    levels = F.ceil(F.log2(F.col("_n"))).cast("int")
    copies = ranked.withColumn("_lvl", F.explode(F.sequence(F.lit(0), levels - 1)))
    return copies.select("_g", "_lvl", F.expr("shiftright(_r, _lvl + 1)").alias("_blk"),
                         (F.expr("shiftright(_r, _lvl)") % 2).alias("_half"), "_v")


def _bit_blocks(rows: DataFrame, span: DataFrame) -> DataFrame:
    """Level, block and half of each row of a large group, from the bits of its order.

    A pair is counted at the highest bit where the two (non-negative) orders
    differ, so no numbering, and no per-group sort, is needed.  Rows with equal
    orders share every bit and never pair.
    """
    keyed = rows.join(span, "_g")
    levels = F.greatest(F.lit(1), F.ceil(F.log2(F.col("_hi") - F.col("_lo") + 1)).cast("int"))
    base = F.col("_o") - F.col("_lo")
    copies = keyed.withColumn("_off", base).withColumn("_lvl", F.explode(F.sequence(F.lit(0), levels - 1)))
    return copies.select("_g", "_lvl", F.expr("shiftright(_off, _lvl + 1)").alias("_blk"),
                         (F.expr("shiftright(_off, _lvl)") % 2).alias("_half"), "_v")


def count_descending_pairs(df: DataFrame, group_col: str, order_col: str, value_col: str,
                           out_col: str = "pairs", small_group_rows: int = SMALL_GROUP_ROWS,
                           value_range: int = 4096) -> DataFrame:
    """Per group with at least one pair: the number of inversions, as ``out_col``.

    ``order_col`` must be a whole number.  Groups of at most ``small_group_rows``
    rows are numbered by order within the group; larger groups (at most
    ``rows / small_group_rows`` of them, so their list is small and is
    broadcast) use the bits of the order itself, so no single task ever sorts
    a large group.  All levels are then counted together; values are split
    into ranges ``value_range`` wide so that no window holds all of a block's
    values.
    """
    rows = (df.select(F.col(group_col).alias("_g"), F.col(order_col).cast("long").alias("_o"),
                      F.col(value_col).alias("_v"))
              .where(F.col("_g").isNotNull() & F.col("_o").isNotNull() & F.col("_v").isNotNull()))
    large = (rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_size"), F.min("_o").alias("_lo"),
                                    F.max("_o").alias("_hi"))
                 .where(F.col("_size") > small_group_rows).select("_g", "_lo", "_hi"))
    how_many = large.limit(BROADCAST_ROW_LIMIT + 1).count()
    if how_many == 0:
        blocks = _rank_blocks(rows)
    else:
        if how_many <= BROADCAST_ROW_LIMIT:
            large = F.broadcast(large)
        blocks = _rank_blocks(rows.join(large, "_g", "left_anti")).unionByName(_bit_blocks(rows, large))
    hist = blocks.groupBy("_g", "_lvl", "_blk", "_v").agg(
        F.count_if(F.col("_half") == 0).alias("_left"),
        F.count_if(F.col("_half") == 1).alias("_right"))
    # Left-half values above each value: those in higher value ranges (a window over
    # the block's ranges) plus those higher within its own range (a window over one
    # range's values), so no window holds all of a block's values.
    block = ["_g", "_lvl", "_blk"]
    hist = hist.withColumn("_vr", F.floor(F.col("_v") / F.lit(value_range)).cast("long"))
    ranges = hist.groupBy(*block, "_vr").agg(F.sum("_left").alias("_rl"))
    higher = Window.partitionBy(*block).orderBy(F.col("_vr").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_above", F.coalesce(F.sum("_rl").over(higher), F.lit(0))).drop("_rl")
    inside = Window.partitionBy(*block, "_vr").orderBy(F.col("_v").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    counted = (hist.withColumn("_inside", F.coalesce(F.sum("_left").over(inside), F.lit(0)))
                   .join(ranges, [*block, "_vr"])
                   .withColumn("_greater", F.col("_above") + F.col("_inside")))
    pairs = counted.groupBy("_g").agg(F.sum(F.col("_right") * F.col("_greater")).cast("long").alias(out_col))
    return pairs.where(F.col(out_col) > 0).withColumnRenamed("_g", group_col)
