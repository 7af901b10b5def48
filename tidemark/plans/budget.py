"""Promotion budgets and price-floor eligibility.

Budget promotions have a spend budget consumed by the discounts of their
non-refunded payments.  Payments are aggregated per benefit before the join,
so a benefit carrying most payments is combined map-side and the join sees one
row per benefit; every budget promotion appears even without payments.

Eligibility promotions are price floors: a product qualifies when its price is
at least the floor.  The backfill finds qualifying (condition, product) pairs
not yet assigned, for all conditions at once.  Each run writes its pairs to a
folder of its own; runs at the same time may find the same pairs, and reading the
assignments drops the repeats.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import local_day, local_day_range, ts_literal
from tidemark.operators.joins import join_at_least
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_if_exists, read_table

PERIOD_FIRST = dt.date(2026, 3, 1)
PERIOD_LAST = dt.date(2026, 3, 31)
ASSIGNMENT_SCHEMA = "condition_id bigint, product_id bigint"


def consumption(promotions: DataFrame, payments: DataFrame) -> DataFrame:
    budgets = promotions.where(F.col("kind") == "budget").select("promo_id", "name", "budget")
    spent = (payments.where(F.col("refunded") == 0).groupBy("benefit_id")
                     .agg(F.sum("discount").alias("_spent")))
    joined = budgets.join(spent, budgets["promo_id"] == spent["benefit_id"], "left")
    return joined.select("promo_id", "name", "budget",
                         F.coalesce(F.col("_spent"), F.lit(0)).cast("long").alias("consumed"))


def payments_between(payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Payments paid within local days ``first``..``last`` (half-open in time)."""
    start, end = local_day_range(first, last)
    return payments.where((F.col("paid_at") >= ts_literal(start)) & (F.col("paid_at") < ts_literal(end)))


def eligible_pairs(promotions: DataFrame, prices: DataFrame) -> DataFrame:
    conditions = promotions.where(F.col("kind") == "eligibility").select(
        F.col("promo_id").alias("condition_id"), "min_price")
    products = prices.select("product_id", "price")
    pairs = join_at_least(products, "price", conditions, "min_price")
    return pairs.select("condition_id", "product_id", "price", "min_price")


def unassigned_pairs(promotions: DataFrame, prices: DataFrame, assigned: DataFrame) -> DataFrame:
    taken = assigned.select("condition_id", "product_id").distinct()
    return eligible_pairs(promotions, prices).join(taken, ["condition_id", "product_id"], "left_anti")


def backfill(spark: SparkSession, promotions: DataFrame, prices: DataFrame, assigned: DataFrame,
             table_root: str) -> int:
    """Append unassigned eligible pairs to the assignment table at ``table_root``.

    What earlier runs added counts as assigned together with ``assigned``, so a second
    run right after adds nothing.  Returns the number of pairs written.
    """
    taken = assigned.select("condition_id", "product_id").unionByName(read_assignments(spark, table_root))
    run = f"{table_root.rstrip('/')}/run={uuid.uuid4().hex}"
    unassigned_pairs(promotions, prices, taken).select("condition_id", "product_id").write.parquet(run)
    return spark.read.schema(ASSIGNMENT_SCHEMA).parquet(run).count()


def read_assignments(spark: SparkSession, table_root: str) -> DataFrame:
    """The pairs that backfill runs added, each once however many runs found it."""
    if read_if_exists(spark, table_root) is None:
        return spark.createDataFrame([], ASSIGNMENT_SCHEMA)
    return spark.read.schema(ASSIGNMENT_SCHEMA).parquet(table_root).select("condition_id", "product_id").distinct()


def overruns(promotions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per budget promotion: consumption, what remains, and the first local day on
    which running consumption went over the budget (null if it never did).

    Payments are first summed per (benefit, local day), so the running sum is a
    window over days, not over a hot benefit's payments.
    """
    budgets = promotions.where(F.col("kind") == "budget").select("promo_id", "name", "budget")
    daily = (payments.where(F.col("refunded") == 0)
                     .groupBy(F.col("benefit_id").alias("promo_id"), local_day("paid_at").alias("day"))
                     .agg(F.sum("discount").alias("_spent")))
    running = Window.partitionBy("promo_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily.join(budgets.select("promo_id", "budget"), "promo_id") \
                 .withColumn("_total", F.sum("_spent").over(running))
    per = daily.groupBy("promo_id").agg(
        F.sum("_spent").cast("long").alias("_consumed"),
        F.min(F.when(F.col("_total") > F.col("budget"), F.col("day"))).alias("exhausted_on"))
    consumed = F.coalesce(F.col("_consumed"), F.lit(0)).cast("long")
    return (budgets.join(per, "promo_id", "left")
                   .select("promo_id", "name", "budget", consumed.alias("consumed"),
                           (F.col("budget") - consumed).alias("remaining"),
                           F.coalesce(consumed > F.col("budget"), F.lit(False)).alias("over_budget"),
                           "exhausted_on"))


def duplicate_assignments(assigned: DataFrame) -> DataFrame:
    per = assigned.groupBy("condition_id").agg(F.count(F.lit(1)).alias("rows"),
                                               F.count_distinct("product_id").alias("distinct_pairs"))
    total = per.agg(F.lit(None).cast("long").alias("condition_id"),
                    F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.sum("distinct_pairs"), F.lit(0)).cast("long").alias("distinct_pairs"))
    return per.unionByName(total).withColumn("duplicates", F.col("rows") - F.col("distinct_pairs"))


# ---------------------------------------------------------------------------
# Jobs

def budget_consumption(spark: SparkSession, root: str) -> DataFrame:
    return consumption(read_table(spark, root, "promotions"), read_table(spark, root, "payments"))


def budget_consumption_period(spark: SparkSession, root: str, first: dt.date = PERIOD_FIRST,
                              last: dt.date = PERIOD_LAST) -> DataFrame:
    return consumption(read_table(spark, root, "promotions"),
                       payments_between(read_table(spark, root, "payments"), first, last))


def eligibility_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Pairs found by one backfill run, read back from the assignment table."""
    promotions = read_table(spark, root, "promotions")
    prices = read_table(spark, root, "catalog_prices")
    assigned = read_table(spark, root, "promo_assignments")
    table_root = scratch_dir(spark, "eligibility_backfill")
    backfill(spark, promotions, prices, assigned, table_root)
    added = read_assignments(spark, table_root)
    return eligible_pairs(promotions, prices).join(added, ["condition_id", "product_id"], "left_semi")


def budget_overrun(spark: SparkSession, root: str) -> DataFrame:
    return overruns(read_table(spark, root, "promotions"), read_table(spark, root, "payments"))


def assignment_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_assignments(read_table(spark, root, "promo_assignments"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables.

BUDGET_CONSUMPTION_SQL = """
SELECT p.promo_id, p.name, p.budget,
  (SELECT coalesce(sum(discount), 0) FROM payments y WHERE y.benefit_id = p.promo_id AND y.refunded = 0) AS consumed
FROM promotions p WHERE p.kind = 'budget'
"""

BUDGET_CONSUMPTION_PERIOD_SQL = """
SELECT p.promo_id, p.name, p.budget,
  (SELECT coalesce(sum(discount), 0) FROM payments y
   WHERE y.benefit_id = p.promo_id AND y.refunded = 0
     AND y.paid_at >= TIMESTAMPTZ '2026-02-28 15:00:00+00' AND y.paid_at < TIMESTAMPTZ '2026-03-31 15:00:00+00'
  ) AS consumed
FROM promotions p WHERE p.kind = 'budget'
"""

ELIGIBILITY_BACKFILL_SQL = """
SELECT c.promo_id AS condition_id, x.product_id, x.price, c.min_price
FROM promotions c JOIN catalog_prices x ON x.price IS NOT NULL AND x.price >= c.min_price
WHERE c.kind = 'eligibility'
  AND NOT EXISTS (SELECT 1 FROM promo_assignments a
                  WHERE a.condition_id = c.promo_id AND a.product_id = x.product_id)
"""

BUDGET_OVERRUN_SQL = """
WITH b AS (SELECT promo_id, name, budget FROM promotions WHERE kind = 'budget'),
d AS (
  SELECT benefit_id AS promo_id, CAST(make_timestamp(epoch_us(paid_at) + 32400000000) AS DATE) AS day,
         sum(discount) AS spent
  FROM payments WHERE refunded = 0 GROUP BY ALL),
r AS (SELECT d.*, b.budget, sum(spent) OVER (PARTITION BY d.promo_id ORDER BY day) AS total
      FROM d JOIN b USING (promo_id)),
p AS (SELECT promo_id, sum(spent) AS consumed, min(CASE WHEN total > budget THEN day END) AS exhausted_on
      FROM r GROUP BY promo_id)
SELECT b.promo_id, b.name, b.budget, coalesce(consumed, 0) AS consumed, b.budget - coalesce(consumed, 0) AS remaining,
       coalesce(coalesce(consumed, 0) > b.budget, false) AS over_budget, exhausted_on
FROM b LEFT JOIN p USING (promo_id)
"""

ASSIGNMENT_DUPLICATE_AUDIT_SQL = """
WITH per AS (
  SELECT condition_id, count(*) AS rows, count(DISTINCT product_id) AS distinct_pairs
  FROM promo_assignments GROUP BY condition_id)
SELECT condition_id, rows, distinct_pairs, rows - distinct_pairs AS duplicates FROM per
UNION ALL
SELECT NULL, coalesce(sum(rows), 0), coalesce(sum(distinct_pairs), 0),
       coalesce(sum(rows), 0) - coalesce(sum(distinct_pairs), 0) FROM per
"""
