"""Packing tokenized documents into sequences of a fixed length.

Only the histogram of piece lengths decides how pieces are combined.  Patterns
of a few lengths that fill a sequence exactly are listed, and non-negative least
squares fits how often each is repeated, so that together they use up the
histogram.  The counts are rounded down, and what is left is packed best-fit,
longest first, many equal pieces at a time.  The resulting plan says which ranks
of each length go where; its size depends on the sequence length, not on the
number of documents.  Spark numbers the pieces within each length and looks up
their places.
"""

from __future__ import annotations

import os
import sys
import types
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import kept
from tidemark.llm.textscan import Run, runs
from tidemark.session import ship_by_value
from tidemark.sources.tables import read_table

SEQUENCE = 4096
#: The id that ends every document.
END = 1
VOCABULARY = "word_bpe_49k.json"
#: Partner lengths tried for each length when patterns of three are listed.
PARTNERS = 8
#: Words whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED = 1_500_000


class WordIds:
    """Token ids of white-space separated words, found once for each different word.

    For tokenizers that never join text across white space, so that a text's ids
    are those of its words in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begins, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember new words, given in the order of their hashes."""
        counts, ids = [], []
        lines = [words[i:i + 256] for i in range(0, len(words), 256)]
        for line, coded in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
            begins = np.cumsum([0, *(len(w) + 1 for w in line)])
            at = np.fromiter((o[0] for o in coded.offsets), np.int64, len(coded))
            counts.append(np.diff(np.searchsorted(at, begins)))
            ids.append(np.array(coded.ids, np.uint32))
        new = len(self.begins) - 1 + np.arange(len(words))
        self.begins = np.concatenate((self.begins, self.begins[-1] + np.cumsum(np.concatenate(counts))))
        self.ids = np.concatenate((self.ids, *ids))
        where = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, where, hashes), np.insert(self.place, where, new)

    def of(self, run: Run) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run's documents, and where each document's begin."""
        if len(self.known) > REMEMBERED:
            self.forget()
        words, first, which = np.unique(run.word_hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, words)
        new = np.ones(len(words), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != words[at < len(self.known)]
        if new.any():
            data = run.data.tobytes()
            self._learn(words[new], [data[a:b].decode() for a, b in zip(run.starts[first[new]], run.ends[first[new]])])
        place = self.place[np.searchsorted(self.known, words)][which] if len(words) else np.zeros(0, np.int64)
        begins, sizes = self.begins[place], self.begins[place + 1] - self.begins[place]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate(([0], ends))[run.word_bounds]


def _word_ids(path: str) -> WordIds:
    """The words that this Python worker knows already, from earlier tasks too."""
    store = sys.modules.setdefault("_token_ids_of_worker", types.ModuleType("_token_ids_of_worker")).__dict__
    return store.get(path) or store.setdefault(path, WordIds(path))


def token_pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """Every document as token pieces of at most ``sequence`` ids, with a checksum of each piece's ids."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _word_ids(vocabulary)
        for batch in batches:
            ids_of = batch.column("doc_id")
            for run in runs(batch.column("text")):
                ids, bounds = coder.of(run)
                rows, ids = [], np.insert(ids.astype("<u4"), bounds[1:], end)
                for doc, (a, b) in enumerate(zip(bounds[:-1] + np.arange(len(run)), bounds[1:] + np.arange(len(run)) + 1)):
                    own = ids[a:b]
                    rows += [(run.first_row + doc, n, start, len(part := own[start:start + sequence]), zlib.crc32(part))
                             for n, start in enumerate(range(0, len(own), sequence))]
                row, piece, start, length, crc = map(np.array, zip(*rows))
                yield pa.record_batch({
                    "doc_id": ids_of.take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()), "ids": pa.ListArray.from_arrays(
                        np.concatenate(([0], np.cumsum(length))).astype(np.int32), ids.astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def _patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths (0: none) that fill a sequence exactly and that the histogram has."""
    full = len(counts) - 1
    found = []
    for longest in np.flatnonzero(counts)[::-1]:
        rest = full - longest
        if rest == 0:
            found.append((longest, 0, 0))
            continue
        second = np.arange((rest + 1) // 2, min(longest, rest) + 1)
        third = rest - second
        supply = np.minimum(counts[second], np.where(third > 0, counts[third], counts[second]))
        best = np.argsort(-supply, kind="stable")[:PARTNERS]
        found += [(longest, second[i], third[i]) for i in best if supply[i] > 0]
    return np.array(found, np.int64).reshape(-1, 3)


def _fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares by multiplicative updates."""
    has = patterns > 0
    wanted = np.where(has, counts[patterns], 0).sum(axis=1).astype(float)
    repeats = np.where(has, counts[patterns], np.inf).min(axis=1) / PARTNERS
    for _ in range(rounds):
        used = np.bincount(patterns[has], np.broadcast_to(repeats[:, None], patterns.shape)[has], len(counts))
        repeats *= wanted / np.maximum(np.where(has, used[patterns], 0).sum(axis=1), 1e-12)
    return repeats


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, from how many there are of each length (``counts[length]``).

    Rows of (length, first rank, number, first sequence, offset): so many pieces of
    that length, from that rank on, go to as many sequences in a row, at that offset.
    """
    left, ranks, plan, opened = counts.copy(), np.zeros(len(counts), np.int64), [], 0
    full = len(counts) - 1

    def put(length: int, number: int, sequence: int, offset: int) -> None:
        plan.append((length, ranks[length], number, sequence, offset))
        ranks[length] += number
        left[length] -= number

    patterns = _patterns(counts)
    repeats = _fit(patterns, counts) if len(patterns) else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable"):
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        number = min(int(repeats[i] + 1e-6), int((left[lengths] // times).min()))
        if number:
            offset = 0
            for length in patterns[i][patterns[i] > 0]:
                put(length, number, opened, offset)
                offset += length
            opened += number

    free = defaultdict(list)  # sequences by the room they have: (first, number)
    has_room = np.zeros(full + 1, bool)
    for length in np.flatnonzero(left)[::-1]:
        while left[length]:
            room = length + int(has_room[length:].argmax())
            if not has_room[room]:
                number, room = -(-int(left[length]) // (full // length)), full
                free[room].append((opened, number))
                opened += number
            first, number = free[room].pop()
            taken = min(number, int(left[length]))
            put(length, taken, first, full - room)
            if taken < number:
                free[room].append((first + taken, number - taken))
            free[room - length].append((first, taken))
            has_room[room], has_room[room - length] = bool(free[room]), room > length
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces(row, doc_id, piece, start, length, ids_crc32)`` with ``sequence_id`` and ``offset``.

    Each sequence is filled from 0 without gaps.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))  # splits common lengths
    groups = kept(pieces.groupBy("length", "_part").count(), "piece-lengths")
    counts = np.zeros(sequence + 1, np.int64)
    for row in groups.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row for each length
        counts[row["length"]] = row["n"]
    plan = packing_plan(counts)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    before = groups.select("length", "_part", (F.sum("count").over(Window.partitionBy("length").orderBy("_part"))
                                               - F.col("count")).alias("_before"))
    ranked = pieces.join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") - 1 + F.row_number().over(
        Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")))
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        key = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            row = plan[np.searchsorted(key, (length << 48) + rank, "right") - 1]
            yield batch.drop_columns(["_rank"]) \
                .append_column("sequence_id", pa.array(row[:, 3] + rank - row[:, 1])) \
                .append_column("offset", pa.array(row[:, 4]))

    return ranked.select("row", "doc_id", "piece", "start", "length", "ids_crc32", "_rank").mapInArrow(
        place, "row long, doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def _numbered_pieces(docs: DataFrame, vocabulary: str | None, sequence: int) -> DataFrame:
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_pieces(docs, vocabulary, sequence).withColumn("row", F.monotonically_increasing_id())


def pack_documents(docs: DataFrame, vocabulary: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Token pieces of every document with their ids, and their places in sequences of at most ``sequence`` ids.

    ``vocabulary`` is a tokenizer file; by default a word-level one in the folder
    that ``TOKENIZER_DIR`` names.  A null or empty text is one piece that only has
    the closing id.  Repeated rows and rows without a doc_id are packed each on their own.
    """
    pieces = kept(_numbered_pieces(docs, vocabulary, sequence), "token-pieces")
    return pack(pieces.drop("ids"), sequence).join(pieces.select("row", "ids"), "row").drop("row")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of the whole ``documents`` table's token pieces in training sequences, without the ids."""
    pieces = _numbered_pieces(read_table(spark, root, "documents"), None, SEQUENCE).drop("ids")
    return pack(kept(pieces, "token-pieces")).drop("row")


ship_by_value(__name__)
