"""Reconciling the event lake with a downstream analytics tool.

The lake is the truth.  Both sides are counted per folder day and funnel name;
the signed gap shows rows the tool lacks (positive) or holds extra
(negative), and only positive gaps add to the total missing.  Resending a
day's events to the tool is safe only when the tool merges on the event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedupe import earliest_events

FUNNEL_NAMES = ["item_view", "cart_add", "checkout_view", "purchase"]


def funnel_rows(events: DataFrame, names=FUNNEL_NAMES) -> DataFrame:
    """Funnel events of the lake, one per event id (earliest received)."""
    return earliest_events(events).where(F.col("name").isin(*names))


def reconcile_counts(lake: DataFrame, tool: DataFrame) -> DataFrame:
    """Per (dt, name) on the lake side: in_lake, in_tool, gap and missing."""
    in_lake = lake.groupBy("dt", "name").agg(F.count(F.lit(1)).alias("in_lake"))
    in_tool = tool.groupBy("dt", "name").agg(F.count(F.lit(1)).alias("in_tool"))
    joined = in_lake.join(in_tool, ["dt", "name"], "left")
    tool_n = F.coalesce(F.col("in_tool"), F.lit(0)).cast("long")
    gap = F.col("in_lake") - tool_n
    return joined.select("dt", "name", "in_lake", tool_n.alias("in_tool"), gap.alias("gap"),
                         F.greatest(gap, F.lit(0)).alias("missing"))


def total_missing(reconciled: DataFrame) -> DataFrame:
    return reconciled.agg(F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("total_missing"))


def merge_resend(stored: DataFrame, resend: DataFrame, keyed: bool, key: str = "event_id") -> DataFrame:
    """The tool's rows after a resend: keyed merges add only unseen ids, unkeyed appends all."""
    added = resend.join(stored.select(key).distinct(), key, "left_anti") if keyed else resend
    return stored.unionByName(added)


def resend_effect(stored: DataFrame, resend: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per mode (keyed, unkeyed): rows after the merge and rows added.

    The stored rows and what each mode would add are counted in one
    aggregation; nothing is materialised twice.
    """
    keyed_added = resend.join(stored.select(key).distinct(), key, "left_anti")
    tagged = (stored.select(F.lit("stored").alias("_t"))
              .unionByName(keyed_added.select(F.lit("keyed").alias("_t")))
              .unionByName(resend.select(F.lit("unkeyed").alias("_t"))))
    counts = tagged.agg(*[F.count_if(F.col("_t") == t).alias(t) for t in ("stored", "keyed", "unkeyed")])
    modes = F.array(*[F.struct(F.lit(m).alias("mode"), (F.col("stored") + F.col(m)).alias("rows"),
                               F.col(m).alias("added")) for m in ("keyed", "unkeyed")])
    return counts.select(F.explode(modes).alias("_m")).select("_m.mode", "_m.rows", "_m.added")
