"""Removal of lines that an earlier document already has.

The keys of all lines seen so far are kept as sorted runs in levels.  A batch of
new documents is anti-joined with the runs, which tells the lines that are new;
these become a run of their own on the lowest level.  When a level has a few
runs, they are merged into one run of the next level, so the number of runs
grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import kept
from tidemark.session import ship_by_value
from tidemark.sources.tables import read_table

#: Shorter lines (in code points, without white space at the ends) are never removed.
LEAST_CHARS = 10
#: Documents are taken in so many batches, by doc_id.
BATCHES = 4
#: Runs on one level before they are merged.
FANOUT = 2


def _key(line: str, least: int) -> bytes | None:
    """What a line is compared by: its text in ASCII lower case without white space at the ends, as 128 bits."""
    line = line.strip(" \t\n\x0b\x0c\r")
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least else None


class SeenLines:
    """The keys of all lines seen so far, each with the first document that has it."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout, self.levels = fanout, []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, keys: DataFrame) -> None:
        """Add ``keys(key, owner)``, none of which a run has yet."""
        self._put(keys, 0)

    def _put(self, keys: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(kept(keys.repartition("key").sortWithinPartitions("key"), f"lines-level-{level}"))
        if len(self.levels[level]) == self.fanout:
            merged, self.levels[level] = reduce(DataFrame.unionByName, self.levels[level]), []
            self._put(merged, level + 1)


def _line_keys(docs: DataFrame, least: int) -> DataFrame:
    """``(doc_id, key)``: each key of each document once."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = {_key(line, least) for line in (text.as_py() or "").split("\n")} - {None}
                owners.extend([doc] * len(own))
                keys.extend(own)
            yield pa.record_batch({"doc_id": pa.array(owners, pa.int64()), "key": pa.array(keys, pa.binary())})

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(scan, "doc_id long, key binary")


def repeated_lines(docs: DataFrame, least: int = LEAST_CHARS, batches: int = BATCHES,
                   fanout: int = FANOUT) -> DataFrame:
    """``(doc_id, key)`` of the lines that a document with a smaller doc_id also has."""
    lines = kept(_line_keys(docs, least), "line-keys")
    cuts = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    cuts = [None, *sorted({int(c) for c in cuts}), None]
    seen, repeated = SeenLines(fanout), []
    for low, high in zip(cuts[:-1], cuts[1:]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        firsts = batch.groupBy("key").agg(F.min("doc_id").alias("owner"))
        for run in seen.runs():
            firsts = firsts.join(run, "key", "left_anti")
        firsts = kept(firsts, "first-lines")
        repeated.append(batch.join(firsts, (batch["key"] == firsts["key"]) & (batch["doc_id"] == firsts["owner"]),
                                   "left_anti"))
        seen.add(firsts)
    return reduce(DataFrame.unionByName, repeated)


def _without_repeats(docs: DataFrame, least: int, **options) -> DataFrame:
    """``docs`` without repeated lines, and the columns ``_n_lines`` (before) and ``_n_dropped``."""
    drops = repeated_lines(docs, least, **options).groupBy(F.col("doc_id").alias("_of_doc")) \
        .agg(F.collect_set("key").alias("_drops"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("_drops")):
                lines = (text.as_py() or "").split("\n")
                drop = set(drop.as_py() or ())
                left = [line for line in lines if _key(line, least) not in drop] if drop else lines
                texts.append("\n".join(left))
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            batch = batch.drop_columns(["_drops"])
            yield batch.append_column("_n_lines", pa.array(counts, pa.int64())) \
                       .append_column("_n_dropped", pa.array(dropped, pa.int64()))

    joined = docs.join(drops, F.col("doc_id") == F.col("_of_doc"), "left").drop("_of_doc")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(rewrite, f"{fields}, _n_lines long, _n_dropped long")


def drop_repeated_lines(docs: DataFrame, least: int = LEAST_CHARS, **options) -> DataFrame:
    """``docs`` with each repeated line left only in the smallest doc_id that holds it.

    Lines are compared in ASCII lower case and without white space at their ends;
    those of under ``least`` code points stay.  A null text becomes an empty one.
    Rows without a doc_id stay as they are, and repeated rows are treated alike.
    All columns are returned.
    """
    return _without_repeats(docs, least, **options).drop("_n_lines", "_n_dropped")


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document of ``documents``, how many of them go, and a digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return _without_repeats(docs, LEAST_CHARS).select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))


ship_by_value(__name__)
