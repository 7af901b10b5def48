"""Connected components of a links table, found with joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_dir


def kept(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read again: computed once, and safe from lost executors."""
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; the component is its smallest node.

    Each round a node takes the smallest label among its own, its neighbours' and
    its label's label, so that labels travel twice as far with every round.
    """
    both = kept(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        onward = labels.select(F.col("node").alias("label"), F.col("component").alias("onward"))
        moved = labels.join(near, F.col("node") == F.col("a")) \
                      .join(onward, F.col("component") == F.col("label")) \
                      .select("node", F.least("component", "near", "onward").alias("component"),
                              (F.least("near", "onward") < F.col("component")).alias("changed"))
        moved = kept(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(node, component)`` after joining those that ``links(a, b)`` connect.

    Only links between different groups are followed, once for each pair of groups.  A
    node without a group is one of its own.
    """
    group = lambda of: groups.select(F.col("node").alias(of), F.col("component").alias(f"group_{of}"))
    between = links.join(group("a"), "a", "left").join(group("b"), "b", "left").select(
        "a", "b", F.coalesce("group_a", "a").alias("x"), F.coalesce("group_b", "b").alias("y"))
    between = kept(between.where("x != y"), "between-groups")
    if between.isEmpty():
        return groups
    moved = components(between.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    alone = between.select(F.explode(F.array("a", "b")).alias("node")).distinct() \
                   .join(groups, "node", "left_anti").select("node", F.col("node").alias("component"))
    moved = moved.select(F.col("node").alias("component"), F.col("component").alias("now"))
    return kept(groups.unionByName(alone).join(moved, "component", "left")
                      .select("node", F.coalesce("now", "component").alias("component")), "groups")


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(a, b)`` with a < b; the component is its smallest node.

    Each node first joins its smallest partner, so that the search for components runs
    over few groups where many nodes share theirs.
    """
    smallest = kept(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")), "smallest")
    heads = links.select(F.col("a").alias("node")).distinct().join(smallest, "node", "left_anti")
    return merged(smallest.unionByName(heads.select("node", F.col("node").alias("component"))), links)
