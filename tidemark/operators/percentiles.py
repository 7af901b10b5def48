"""Exact rank percentiles and their sketch-based approximation.

The rank rule: with ``n`` values sorted ascending, percentile ``p`` is the value
at 0-based position ``min(n - 1, floor(p / 100 * n))``; a group without values
gives 0.  That is one rank above the usual discrete percentile when
``p / 100 * n`` is whole, so Spark's ``percentile`` functions are not used for
the exact form.

Instead of sorting raw rows per group, values are first counted per
``(group, value)`` (a partial aggregate that shrinks before the shuffle).
Running counts over coarse value ranges find the range that holds each wanted
position, and running counts over that range's values find the value.  No
step sorts a group's rows, and no window holds more than one group's ranges
or one range's values, so a hot group stays cheap.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _fraction(p) -> Fraction:
    return Fraction(str(p)) / 100


def _rank_position(n, p) -> "F.Column":
    """``min(n - 1, floor(p/100 * n))`` in exact integer arithmetic."""
    f = _fraction(p)
    scaled = n * F.lit(f.numerator)
    floor = ((scaled - F.pmod(scaled, F.lit(f.denominator))) / F.lit(f.denominator)).cast("long")
    return F.least(n - F.lit(1), floor)


COARSE_WIDTH = 4096


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal (a null group is a group)."""
    renamed = right.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        term = left[k].eqNullSafe(renamed[f"_r{i}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r{i}" for i in range(len(keys))])


def rank_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                     percents: dict[str, float], count_col: str = "n",
                     max_col: str | None = None, count_where: dict | None = None,
                     coarse_width: int = COARSE_WIDTH) -> DataFrame:
    """One row per group: ``count_col``, each named percentile and optionally the max.

    Null values are skipped; groups whose values are all null report 0.
    ``count_where`` maps output names to predicates on the value column; each
    reports how many values satisfy it.

    Two levels keep every window small: counts per coarse range of values
    (``coarse_width`` wide) locate the range holding each wanted rank, and only
    those ranges are then ranked value by value.  A window never holds more
    than one group's coarse ranges or one range's distinct values.
    """
    keys = list(group_cols)
    value = F.col(value_col).cast("long")
    fine = (df.select(*keys, value.alias("_v"))
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    fine = fine.withColumn("_c", F.when(F.col("_v").isNull(), F.lit(0)).otherwise(F.col("_c"))) \
               .withColumn("_b", F.floor(F.col("_v") / F.lit(coarse_width)).cast("long"))
    extra = {name: F.sum(F.when(predicate(F.col("_v")), F.col("_c"))).alias(name)
             for name, predicate in (count_where or {}).items()}
    coarse = fine.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"), F.max("_v").alias("_bmax"), *extra.values())
    whole = Window.partitionBy(*keys)
    running = whole.orderBy(F.col("_b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = (coarse.withColumn("_bend", F.sum("_bc").over(running))
                    .withColumn("_bstart", F.col("_bend") - F.col("_bc"))
                    .withColumn("_n", F.sum("_bc").over(whole)))
    totals = coarse.groupBy(*keys).agg(F.first("_n").alias("_n"), F.max("_bmax").alias("_max"),
                                       *[F.sum(name).alias(name) for name in extra])
    targets = F.array(*[F.struct(F.lit(name).alias("name"), _rank_position(F.col("_n"), p).alias("pos"))
                        for name, p in percents.items()])
    wanted = (coarse.where(F.col("_bc") > 0)
                    .select(*keys, "_b", "_bstart", "_bend", F.explode(targets).alias("_t"))
                    .where((F.col("_bstart") <= F.col("_t.pos")) & (F.col("_t.pos") < F.col("_bend")))
                    .select(*keys, "_b", "_bstart", F.col("_t.name").alias("_name"), F.col("_t.pos").alias("_pos")))
    cell = Window.partitionBy(*keys, "_b", "_name").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (_join_on(fine.where(F.col("_c") > 0), wanted, [*keys, "_b"])
              .withColumn("_end", F.col("_bstart") + F.sum("_c").over(cell))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    picked = (ranked.where((F.col("_start") <= F.col("_pos")) & (F.col("_pos") < F.col("_end")))
                    .groupBy(*keys).pivot("_name", list(percents)).agg(F.first("_v")))
    out = _join_on(totals, picked, keys, "left")
    cols = [*keys, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_col)]
    cols += [F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in percents]
    if max_col:
        cols.append(F.coalesce(F.col("_max"), F.lit(0)).cast("long").alias(max_col))
    cols += [F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in extra]
    return out.select(*cols)


def approx_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                       percents: dict[str, float], accuracy: int = 10_000,
                       count_col: str = "n", max_col: str | None = None) -> DataFrame:
    """Sketch-based percentiles with rank error at most ``n / accuracy``.

    ``percentile_approx`` returns position ``ceil(q * n) - 1``; asking for
    ``q`` a hair above ``p / 100`` makes that ``floor(p / 100 * n)``, the rank
    rule, whenever the sketch is exact (small groups).  The aggregate is
    partial, so no group is ever gathered in one place.
    """
    value = F.col(value_col)
    aggs = [F.count(value).alias(count_col)]
    for name, p in percents.items():
        q = min(float(_fraction(p)) + 1e-12, 1.0)
        aggs.append(F.coalesce(F.percentile_approx(value, q, accuracy), F.lit(0)).cast("long").alias(name))
    if max_col:
        aggs.append(F.coalesce(F.max(value), F.lit(0)).cast("long").alias(max_col))
    return df.groupBy(*group_cols).agg(*aggs)
