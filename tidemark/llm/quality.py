"""Quality rules on repetition.

Web text of poor quality repeats itself.  For every document the share of its
characters that lies inside repeated word sequences of several lengths, inside
repeated lines and in words said again at once is measured from rolling hashes
of whole texts.  A document is rejected when one of the shares is above its limit.

Any long text says most of its word pairs more than once, so of sequences of 2 to
4 words only the one that fills most of a document counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.textscan import Run, covered, runs, seen_twice, within
from tidemark.session import ship_by_value
from tidemark.sources.tables import read_table

#: Largest share of a document's word characters inside repeated sequences of so many words.
#: Good short documents with one repeated line reach 0.21, by up to 12 words; longer sequences hardly occur in them.
REPEATED_CHARS = {5: 0.22, 8: 0.21, 12: 0.20, 16: 0.15}
#: Largest share of them inside copies of a single sequence of so many words.
MOST_SAID_CHARS = {2: 0.30, 3: 0.40, 4: 0.45}
#: Largest share of them in words that equal the word before.
SAID_AGAIN_CHARS = 0.20
#: Largest share of its word characters in lines that repeat an earlier line.
REPEATED_LINE_CHARS = 0.20
#: Most symbols of ``#*$%&<>|`` for each word.
SYMBOLS_PER_WORD = 0.1
#: The hard rules: fewest words, and the largest percentage of words in repeated 5-word sequences.
LEAST_WORDS, MOST_REPEATED_PERCENT, SEQUENCE = 10, 20, 5

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

STATISTICS = pa.schema([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())])


def _repeated_words(run: Run, length: int) -> np.ndarray:
    """Which words lie in a sequence of ``length`` words that their document holds at least twice."""
    first, hashes = run.grams(length)
    repeated, _ = seen_twice(within(run.word_doc[first], hashes))
    return covered(first[repeated], length, len(run.word_doc))


def _most_said(run: Run, length: int) -> np.ndarray:
    """For each document: the word characters in all copies of the repeated sequence that fills most of it."""
    first, hashes = run.grams(length)
    keys = within(run.word_doc[first], hashes)
    repeated, _ = seen_twice(keys)
    most, first, keys = np.zeros(len(run), np.int64), first[repeated], keys[repeated]
    if len(first):
        order = np.argsort(keys, kind="stable")
        first, same = first[order], np.diff(keys[order]) == 0
        begins = first.copy()  # copies may overlap: each counts from where the one before ends
        begins[1:][same] = np.maximum(first[1:], first[:-1] + length)[same]
        before = np.concatenate(([0], np.cumsum(run.word_chars)))
        kinds = np.flatnonzero(np.concatenate(([True], ~same)))
        np.maximum.at(most, run.word_doc[first[kinds]], np.add.reduceat(before[first + length] - before[begins], kinds))
    return most


def _said_again(run: Run) -> np.ndarray:
    """Which words equal the word before them in their document."""
    again = np.zeros(len(run.word_doc), bool)
    again[1:] = (np.diff(run.word_hash) == 0) & (np.diff(run.word_doc) == 0)
    return again


def _repeated_lines(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """For each document: lines with a word that equal an earlier line, and the word characters in them."""
    line_of_word = np.searchsorted(run.line_starts, run.starts, "right") - 1
    chars = np.bincount(line_of_word, run.word_chars, len(run.line_starts)).astype(np.int64)
    lines = np.flatnonzero(chars)
    doc = np.searchsorted(run.bounds, run.line_starts[lines], "right") - 1
    _, later = seen_twice(within(doc, run.line_hash[lines]))
    return (np.bincount(doc[later], minlength=len(run)),
            np.bincount(doc[later], chars[lines[later]], len(run)).astype(np.int64))


def measure(texts: pa.Array) -> pa.Table:
    """The statistics and verdict of each text of a column, in its order."""
    parts = []
    for run in runs(texts):
        n_words, chars = np.diff(run.word_bounds), run.words_per_doc(run.word_chars)
        symbols = run.per_doc(SYMBOL[run.data])
        dup_lines, dup_line_chars = _repeated_lines(run)
        n_repeat = run.words_per_doc(_repeated_words(run, SEQUENCE))
        failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED_PERCENT * n_words)
        bad = failed | (symbols > SYMBOLS_PER_WORD * n_words) | (dup_line_chars > REPEATED_LINE_CHARS * chars)
        for length, share in REPEATED_CHARS.items():
            inside = run.words_per_doc(run.word_chars * _repeated_words(run, length))
            bad |= inside > share * chars
        for length, share in MOST_SAID_CHARS.items():
            bad |= _most_said(run, length) > share * chars
        bad |= run.words_per_doc(run.word_chars * _said_again(run)) > SAID_AGAIN_CHARS * chars
        parts.append(pa.table([n_words, chars, symbols, dup_lines, n_repeat, failed, ~bad], schema=STATISTICS))
    return pa.concat_tables(parts) if parts else STATISTICS.empty_table()


def quality_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the rules keep it.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Each input row gives
    one row, repeated rows too.  A null or empty text has no words and fails.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column("text"))
            yield from found.add_column(0, "doc_id", batch.column("doc_id")).combine_chunks().to_batches()

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns; null and empty texts go."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(measure(batch.column("text")).column("kept").combine_chunks())

    return docs.mapInArrow(scan, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics of the whole ``documents`` table."""
    return quality_statistics(read_table(spark, root, "documents"))


ship_by_value(__name__)
