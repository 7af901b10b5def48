"""Removal of long passages that an earlier document already has.

A window is a number of consecutive words.  Of each window, the phrase of a few
words with the smallest hash is its mark; neighbouring windows mostly share one,
so a document has few marks, and windows that are equal have the same.  The
words of all windows around one mark are a region.

Phrases that mark regions in several documents are confirmed as recurring.  If
an earlier document has the same region, all of it goes.  Where the surroundings
of a phrase differ, the first document of every kind of region is searched
again: the phrases are compiled into an Aho-Corasick automaton for each shard of
documents, the shard is streamed through it, and the windows around every
occurrence are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import kept
from tidemark.llm.textscan import Run, runs
from tidemark.session import ship_by_value
from tidemark.sources.tables import read_table

WINDOW = 50
PHRASE = 8
_LOW = np.uint64(0xFFFFFFFF)


def _window_starts(run: Run, window: int) -> np.ndarray:
    n = len(run.word_doc) - window + 1
    return np.flatnonzero(run.word_doc[:n] == run.word_doc[window - 1:]) if n > 0 else np.zeros(0, np.int64)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of each value and the ``span - 1`` after it."""
    values, width = values.copy(), 1
    while width < span:
        step = min(width, span - width)
        values[:-step] = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _regions(run: Run, window: int, phrase: int) -> dict[str, np.ndarray]:
    """The marks of a run's windows, and the words from the first to the last window with each mark."""
    starts = _window_starts(run, window)
    first, hashes = run.grams(phrase)
    grams, order = np.zeros(len(run.word_doc), np.uint64), np.full(len(run.word_doc), ~np.uint64(0))
    grams[first] = hashes
    order[first] = (hashes & ~_LOW) | first.astype(np.uint64)
    mark = (_smallest(order, window - phrase + 1)[starts] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.diff(mark, prepend=-1))
    begins = starts[new]
    ends = starts[np.append(new[1:], len(starts)) - 1] + window if len(starts) else begins
    same_1, same_2 = run.passages(begins, ends)
    doc = run.word_doc[begins]
    return {"doc": doc, "phrase": grams[mark[new]].view(np.int64), "same_1": same_1.view(np.int64),
            "same_2": same_2.view(np.int64), "begin": begins - run.word_bounds[doc], "end": ends - run.word_bounds[doc]}


def marked_regions(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                found = _regions(run, window, phrase)
                doc = batch.column("doc_id").take(pa.array(found.pop("doc") + run.first_row))
                yield pa.record_batch({"doc_id": doc} | {
                    k: pa.array(v, pa.int32() if k in ("begin", "end") else pa.int64()) for k, v in found.items()})

    return docs.mapInArrow(scan, "doc_id long, phrase long, same_1 long, same_2 long, begin int, end int")


def _occurrences(run: Run, phrases: list[set[int]], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every place in the shard's documents where one of its phrases stands: (document, first words)."""
    first, hashes = run.grams(length)
    here = np.isin(hashes.view(np.int64), np.fromiter(set().union(*phrases), np.int64))
    data = run.data.tobytes()
    words = [data[a:b].split() for a, b in zip(run.bounds[:-1], run.bounds[1:])]
    automaton = ahocorasick.Automaton()
    for hit in first[here][np.unique(hashes[here], return_index=True)[1]]:
        doc = run.word_doc[hit]
        at = hit - run.word_bounds[doc]
        text = b" %s " % b" ".join(words[doc][at:at + length])
        automaton.add_word(text.decode("latin-1"), len(text))  # a character for every byte
    automaton.make_automaton()
    for doc, own in enumerate(words):
        begins = np.cumsum([0, *(len(word) + 1 for word in own)])
        hits = [end - size + 1 for end, size in automaton.iter((b" %s " % b" ".join(own)).decode("latin-1"))]
        if hits:
            yield doc, np.searchsorted(begins, hits)


def _windows_around(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """The windows of ``docs(doc_id, text, phrases)`` that hold one of the phrases."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                phrases = [set(x) for x in batch.column("phrases").slice(run.first_row, len(run)).to_pylist()]
                near = np.zeros(len(run.word_doc) + 1, np.int64)
                for doc, places in _occurrences(run, phrases, phrase):
                    places = places + run.word_bounds[doc]
                    np.add.at(near, np.maximum(places - window + phrase, run.word_bounds[doc]), 1)
                    np.add.at(near, places + 1, -1)
                starts = _window_starts(run, window)
                starts = starts[np.cumsum(near)[starts] > 0]
                same_1, same_2 = run.passages(starts, starts + window)
                doc = run.word_doc[starts]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(doc + run.first_row)),
                    "same_1": pa.array(same_1.view(np.int64)), "same_2": pa.array(same_2.view(np.int64)),
                    "begin": pa.array(starts - run.word_bounds[doc], pa.int32())})

    return docs.mapInArrow(scan, "doc_id long, same_1 long, same_2 long, begin int")


def repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``(doc_id, begin, end)``: words that lie in windows which a smaller doc_id also has."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    regions = kept(marked_regions(docs, window, phrase), "regions")
    recurring = regions.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")) \
                       .where("low < high").select("phrase")
    recurring = kept(recurring, "recurring-phrases")  # read back, the join can split a phrase that many share
    regions = kept(regions.join(recurring, "phrase"), "recurring-regions")
    same = ["phrase", "same_1", "same_2"]
    kinds = kept(regions.groupBy(*same).agg(F.min("doc_id").alias("owner")), "region-kinds")
    whole = regions.join(kinds, same).where("owner < doc_id").select("doc_id", "begin", "end")

    disputed = kinds.groupBy("phrase").count().where("count > 1")
    searched = kinds.join(disputed, "phrase").groupBy(F.col("owner").alias("doc_id")) \
                    .agg(F.collect_set("phrase").alias("phrases"))
    windows = kept(_windows_around(docs.join(searched, "doc_id"), window, phrase), "windows")
    owners = windows.groupBy("same_1", "same_2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")) \
                    .where("owner < last").drop("last")
    single = windows.join(owners, ["same_1", "same_2"]).where("owner < doc_id") \
                    .select("doc_id", "begin", (F.col("begin") + window).alias("end"))
    return whole.union(single)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``docs``.

    A word goes if a window of ``window`` words around it also begins in a document
    with a smaller doc_id.  ``text`` holds the other words, joined by one space.  A
    null text has no words.  Rows without a doc_id stay whole; repeated rows of a
    document must have the same text and are treated alike.
    """
    ranges = repeated_passages(docs, window, phrase).groupBy(F.col("doc_id").alias("of_doc")) \
        .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, begins, ends in zip(*(batch.column(c) for c in ("text", "begins", "ends"))):
                words = (text.as_py() or "").encode().split()  # of bytes: at ASCII white space only
                counts.append(len(words))
                if begins.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begins.values.to_numpy(), 1)
                    np.add.at(change, ends.values.to_numpy(), -1)
                    words = [word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})

    return docs.select("doc_id", "text").join(ranges, F.col("doc_id") == F.col("of_doc"), "left") \
        .select("doc_id", "text", "begins", "ends").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document of ``documents``, how many go, and a digest of those that stay."""
    return drop_repeated_passages(read_table(spark, root, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


ship_by_value(__name__)
