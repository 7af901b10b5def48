"""Periodic runs: stretches of words that repeat with a fixed period.

The words of many documents are indexed together by a suffix array.  The sorting
leaves names behind that tell whether two blocks of 2, 4, 8 ... words are equal.

Whatever repeats with a period holds a block of about that size whose copy begins
one period later.  For each block on a dyadic grid, a wavelet matrix over the
suffix array gives its occurrences in the windows next to it.  In a window no
wider than the block they form one arithmetic progression, whose members are the
candidate periods.  Each candidate is then extended as far as its period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textscan import Run, runs
from tidemark.session import ship_by_value

#: Fewest words of a run; it also holds its period at least twice.
SHORTEST = 12
#: The smallest blocks have 4 words (2 ** 2).  One begins at every third word, so that every run holds one.
FIRST_LEVEL, FIRST_STRIDE = 2, 3


class SuffixIndex:
    """Suffixes of a sequence in their order, and names of its blocks of 1, 2, 4 ... symbols.

    ``names[k][i]`` is the first slot among the sorted suffixes of those that begin
    with the ``2 ** k`` symbols at i.  The sequence ends with a symbol that occurs once.
    """

    def __init__(self, symbols: np.ndarray):
        n, length = len(symbols), 1
        self.suffixes, self.names = np.argsort(symbols, kind="stable"), []
        slots, keys, name = np.arange(n), symbols[self.suffixes], np.zeros(n, np.int32)
        while len(slots):
            begins = np.concatenate(([True], keys[1:] != keys[:-1]))
            name = name.copy()
            name[self.suffixes[slots]] = np.maximum.accumulate(np.where(begins, slots, 0))
            self.names.append(name)
            slots = slots[~(begins & np.append(begins[1:], True))]
            at = self.suffixes[slots]
            keys = name[at].astype(np.int64) * n + name[at + length]
            order = np.argsort(keys, kind="stable")
            self.suffixes[slots], keys = at[order], keys[order]
            length *= 2

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from a on equal those from b on."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            length += (self.names[k][a + length] == self.names[k][b + length]).astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before a equal those before b, where a < b."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            x, y = a - length - (1 << k), b - length - (1 << k)
            length += ((x >= 0) & (self.names[k][np.maximum(x, 0)] == self.names[k][np.maximum(y, 0)])).astype(np.int64) << k
        return length


class WaveletMatrix:
    """Counts and finds values by size within slices of an array."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, (len(values) - 1).bit_length()))):
            zero = (values >> bit) & 1 == 0
            self.levels.append((bit, np.concatenate(([0], np.cumsum(zero)))))
            values = np.concatenate((values[zero], values[~zero]))

    @staticmethod
    def _onward(slot, zeros, one, before):
        return np.where(one, slot - zeros + before[-1], zeros)

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each slice are smaller than its bound."""
        count = np.zeros(len(low), np.int64)
        for bit, before in self.levels:
            a, b, one = before[low], before[high], (bound >> bit) & 1 == 1
            count += np.where(one, b - a, 0)
            low, high = self._onward(low, a, one, before), self._onward(high, b, one, before)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of the given rank, counted from 0, in each slice."""
        value = np.zeros(len(low), np.int64)
        for bit, before in self.levels:
            a, b = before[low], before[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value |= one.astype(np.int64) << bit
            low, high = self._onward(low, a, one, before), self._onward(high, b, one, before)
        return value


def _candidates(index: SuffixIndex, successors: WaveletMatrix, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``2 ** level`` words that occur again, and how far behind."""
    n, block, names = len(index.suffixes), 1 << level, index.names[level]
    first, stride = (1, FIRST_STRIDE) if level == FIRST_LEVEL else (2 * block - 1, block)
    last = 4 * block - 2
    sizes, at = np.bincount(names, minlength=n), np.arange(0, n, stride)
    at = at[sizes[names[at]] > 1]
    starts, periods = [], []
    for near in range(first, last + 1, block):
        low, high = names[at].astype(np.int64), names[at] + sizes[names[at]]
        skipped = successors.below(low, high, np.minimum(at + near, n - 1))
        found = successors.below(low, high, np.minimum(at + min(near + block, last + 1), n - 1)) - skipped
        low, high, skipped, s, found = (x[found > 0] for x in (low, high, skipped, at, found))
        nearest = successors.smallest(low, high, skipped) - s
        step, several, begin = np.zeros(len(s), np.int64), found > 1, np.zeros(len(s), np.int64)
        step[several] = successors.smallest(low[several], high[several], skipped[several] + 1) - s[several] - nearest[several]
        # While the step itself holds as a period, larger periods on the same stretch are never the smallest.
        holds = step[several] + index.common_after(s[several], s[several] + step[several])
        within = (holds - block - nearest[several]) // step[several] + 1
        begin[several] = np.clip(within, 0, found[several])
        own = several & (nearest == step) & (begin > 0)
        starts.append(s[own])
        periods.append(step[own])
        left = found - begin
        member = np.arange(left.sum()) - np.repeat(np.cumsum(left) - left, left)
        starts.append(np.repeat(s, left))
        periods.append(np.repeat(nearest + begin * step, left) + member * np.repeat(step, left))
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period.

    The last symbol must occur only once, as must each symbol that no run may cross.
    ``shortest`` is 12 at least.
    """
    index = SuffixIndex(symbols)
    found = [np.zeros((0, 3), np.int64)]
    if len(index.names) > FIRST_LEVEL + 1:
        successors = WaveletMatrix(index.suffixes)
        for level in range(FIRST_LEVEL, len(index.names) - 1):
            at, period = _candidates(index, successors, level)
            start = at - index.common_before(at, at + period)
            end = at + period + index.common_after(at, at + period)
            run = end - start >= np.maximum(shortest, 2 * period)
            found.append(np.unique(np.stack((start[run], end[run], period[run]), axis=1), axis=0))
    start, end, period = np.unique(np.concatenate(found), axis=0).T
    smallest = np.ones(len(start), bool)  # a multiple of a run's period spans the same words
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _with_ends(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """The words of a scan as numbers with a mark of its own after each document, and each document's first place."""
    _, words = np.unique(run.word_hash, return_inverse=True)
    symbols = np.insert(words.astype(np.int64), run.word_bounds[1:], -1 - np.arange(len(run)))
    return symbols, run.word_bounds[:-1] + np.arange(len(run))


def _joined(run: Run, stays: np.ndarray) -> pa.Array:
    """Each document's remaining words, joined by one space."""
    data, change = run.data.copy(), np.zeros(len(run.data) + 1, np.int8)
    starts, ends, doc = run.starts[stays], run.ends[stays], run.word_doc[stays]
    change[starts] += 1
    change[ends] -= 1
    copied = np.cumsum(change[:-1], dtype=np.int8) > 0
    gaps = ends[:-1][doc[1:] == doc[:-1]]
    data[gaps], copied[gaps] = 0x20, True
    offsets = np.concatenate(([0], np.cumsum(copied)))[run.bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(run), pa.py_buffer(offsets), pa.py_buffer(data[copied])).cast(pa.string())


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(doc_id, runs, collapsed)``: each document's periodic runs, and its words without their repetitions.

    A run is a stretch of words with smallest period q that holds it at least twice,
    has ``shortest`` words or more (12 at least) and can't be extended.  ``runs`` lists
    the start (a word's number from 0), length and period of each, by start and then
    period.  ``collapsed`` has the words, joined by one space, that lie in no run or
    among a run's first q words only.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Each input row gives one
    row, repeated rows and rows without a doc_id too.  A null or empty text has no runs
    and an empty ``collapsed``.  A task needs about 4 bytes of memory a word for each
    doubling up to the longest repeated passage in what it scans at once.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                symbols, places = _with_ends(run)
                start, length, period = find_runs(symbols, shortest)
                doc = np.searchsorted(places, start, "right") - 1
                # In symbols, a document's words come after the end marks of those before it.
                again = np.bincount(start + period - doc, minlength=len(run.word_doc) + 1) \
                    - np.bincount(start + length - doc, minlength=len(run.word_doc) + 1)
                stays = np.cumsum(again)[:len(run.word_doc)] == 0
                each = pa.StructArray.from_arrays([pa.array(x) for x in (start - places[doc], length, period)],
                                                  ["start", "length", "period"])
                cuts = np.searchsorted(doc, np.arange(len(run) + 1)).astype(np.int32)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(run.first_row, len(run)),
                                       "runs": pa.ListArray.from_arrays(cuts, each), "collapsed": _joined(run, stays)})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize(collapsed: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the longest one (ties: smallest start, then period), and digests."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


ship_by_value(__name__)
