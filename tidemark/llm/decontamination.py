"""Benchmark items inside training documents.

A test item is short and a document may be very long, so their similarity says
little; what counts is the share of the item's five-word sequences (shingles)
that the document contains.  Items are put into classes by size.  Each gets a
MinHash sketch: for every hash function, its shingle with the smallest value.
The share of a sketch that a document contains estimates the containment, for
documents of any length.  Pairs that may reach the threshold are then verified
on all shingles.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import kept
from tidemark.sources.tables import read_table

SHINGLE = 5
CONTAINMENT = 0.8
#: Hash functions for items of up to so many shingles; larger items take the last number.
SKETCH_SIZES = {16: 16, 64: 24, 256: 32}
#: A pair is verified if the estimated containment reaches this share of the threshold.
SLACK = 0.5
#: Items of fewer words occur in texts of all kinds, so they don't make a document contaminated.
LEAST_WORDS = 3
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _words(text: Column) -> Column:
    """Runs of letters and digits in lower case; in scripts without spaces every character is a word."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    return F.split(F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(text: Column, length: int, of: callable) -> Column:
    """``of`` applied to every run of ``length`` words; a shorter text is one run."""
    words = _words(text)
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1))),
                                 lambda i: of(F.slice(w, i, length)))
    return F.transform(F.array(words), runs)[0]  # the words are bound once, not split anew for every shingle


def _sketches(items: DataFrame, length: int) -> DataFrame:
    """``(item_id, place, shingle, size)``: the shingle that each hash function picks from an item."""
    hashed = items.select("item_id", F.array_distinct(_shingles(F.col("text"), length, F.xxhash64)).alias("shingles"))
    size = F.lit(max(SKETCH_SIZES.values()))
    for most, functions in sorted(SKETCH_SIZES.items(), reverse=True):
        size = F.when(F.size("shingles") <= most, functions).otherwise(size)
    return hashed.withColumn("size", size) \
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("size")))) \
        .withColumn("shingle", F.explode("shingles")) \
        .groupBy("item_id", "place", "size").agg(F.min_by("shingle", F.xxhash64("shingle", "place")).alias("shingle"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
                    length: int = SHINGLE) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every document that holds enough of an item's shingles.

    Words are runs of letters and digits in any case, and single characters in scripts
    without spaces.  Items without words and rows without an id match nothing; an item
    shorter than a shingle matches where all its words stand in a row.  Repeated rows
    of a document or item count once, by the union of their shingles.
    """
    has_words = F.col("text").rlike(r"[\p{L}\p{N}]")
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    items = items.select("item_id", "text", F.size(_words(F.col("text"))).alias("n")) \
                 .where(F.col("item_id").isNotNull() & has_words)
    short = [_holding_phrases(docs, items.where(F.col("n") == row["n"]), row["n"])
             for row in items.where(F.col("n") < length).select("n").distinct().collect()]  # a few lengths at most
    items = items.where(F.col("n") >= length)
    sketches = kept(_sketches(items, length), "item-sketches")  # its size is known when the join is planned
    found = docs.select("doc_id", F.explode(_shingles(F.col("text"), length, F.xxhash64)).alias("shingle")) \
        .join(sketches, "shingle").groupBy("doc_id", "item_id", "size").agg(F.count_distinct("place").alias("hits")) \
        .where(F.col("hits") >= F.col("size") * containment * SLACK).select("doc_id", "item_id")
    found = kept(found, "possible-leaks")

    whole = lambda of: F.array_distinct(F.flatten(F.collect_list(_shingles(F.col("text"), length, of))))
    plain = lambda words: F.concat_ws(" ", words)
    wanted = items.groupBy("item_id").agg(whole(plain).alias("wanted"))
    suspects = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    held = suspects.groupBy("doc_id").agg(whole(plain).alias("held"))
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    long = found.join(wanted, "item_id").join(held, "doc_id") \
        .select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment)
    return reduce(DataFrame.unionByName, short, long)


def _holding_phrases(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """The documents that hold all ``length`` words of an item in a row."""
    phrases = lambda df, id_: df.select(id_, F.explode(F.array_distinct(
        _shingles(F.col("text"), length, lambda words: F.concat_ws(" ", words)))).alias("phrase"))
    return phrases(docs, "doc_id").join(phrases(items, "item_id"), "phrase").select("doc_id", "item_id").distinct() \
        .withColumn("containment", F.lit(1.0))


def drop_contaminated(docs: DataFrame, items: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that contain no benchmark item of ``least_words`` or more, with all their columns.

    Rows without a doc_id are not searched and stay.
    """
    items = items.where(F.size(_words(F.col("text"))) >= least_words)
    return docs.join(contained_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti") \
               .select(docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` found in the ``documents`` table."""
    return contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
