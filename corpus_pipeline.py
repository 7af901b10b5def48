"""Prepares a training corpus: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame.  Its result is
written as Parquet and read again as the next stage's documents, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_dedup, near_duplicates, packing, quality
from tidemark.llm.graph import kept
from tidemark.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't mostly repeat themselves.

    Null and empty texts go.  Rows without a doc_id and repeated rows are judged as all others.
    """
    return quality.keep_good(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier one already has, and their new lengths if ``n_chars`` holds them.

    Rows without a doc_id keep all their lines, and repeated rows lose the same ones.
    """
    cleaned = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_deduplication(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate class, and all rows without a doc_id.  Of repeated rows one stays."""
    return near_duplicates.keep_first_copies(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item.  Null texts hold none."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of the remaining documents with their ids, and their places in training sequences.

    A null text is packed as an empty one, and rows without a doc_id as all others.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("MinHash near-dedup", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the ``documents`` table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
