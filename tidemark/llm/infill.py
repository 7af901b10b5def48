"""Fill-in-the-middle training texts.

A document is cut twice between tokens and written as prefix, suffix and middle,
so that a model learns to fill gaps.  A token is a run of ASCII letters or any one
other character.  The places are given as token numbers, so the tokens before them
have to be counted.

A rolling hash cuts every text into chunks wherever its last 32 bytes say so.
Passages that many documents share then fall into equal chunks.  For each chunk a
task remembers its number of tokens and whether letters touch its ends, found again
by the chunk's content.  From these summaries follow a document's number of tokens
and the one chunk that holds each cut.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textscan import Run, mix, runs
from tidemark.session import ship_by_value
from tidemark.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: A text in its own form, and the orders prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

#: Chunks have 2 ** 9 bytes on average.
CHUNK_BITS = np.uint64(9)
#: Bytes of chunks that a task remembers before it starts afresh.
REMEMBERED_BYTES = 1 << 26

_GEAR = mix(np.arange(1, 257, dtype=np.uint64))
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# In UTF-8: the bytes 80 to BF continue a character.
_TOKEN = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xBF]")


def chunk_starts(run: Run) -> np.ndarray:
    """First byte of each chunk; chunks lie within documents and hold whole characters."""
    rolling = _GEAR[run.data]
    for width in (1, 2, 4, 8, 16):
        before = np.zeros(len(rolling), np.uint64)
        before[width:] = rolling[:-width]
        rolling = rolling + (before << np.uint64(width))
    begins = np.zeros(len(run.data) + 1, bool)
    begins[1:] = rolling >> (np.uint64(64) - CHUNK_BITS) == 0
    begins[:-1] &= run.is_character
    begins[run.bounds] = True
    return np.flatnonzero(begins[:-1])


class ChunkCounts:
    """Numbers of tokens of chunks, remembered by content."""

    def __init__(self, room: int = REMEMBERED_BYTES):
        self.room, self.used, self.known = room, 0, {}

    def __call__(self, chunk: bytes) -> int:
        count = self.known.get(chunk)  # equal hashes are compared byte by byte
        if count is None:
            count = len(_TOKEN.findall(chunk))
            if self.used > self.room:
                self.used, self.known = 0, {}
            self.known[chunk] = count
            self.used += len(chunk)
        return count


class TokenPlaces:
    """Finds tokens of a scan's documents by number."""

    def __init__(self, run: Run, counts: ChunkCounts):
        self.run, self.data, self.starts = run, run.data.tobytes(), chunk_starts(run)
        self.ends = np.append(self.starts[1:], len(self.data))
        own = np.array([counts(self.data[a:b]) for a, b in zip(self.starts.tolist(), self.ends.tolist())], np.int64)
        # A word that goes on from the chunk before counts there.
        letters = _LETTERS[run.data]
        inner = ~np.isin(self.starts, run.bounds)
        self.joined = (inner & letters[self.starts] & letters[self.starts - 1]).astype(np.int64)
        self.before = np.concatenate(([0], np.cumsum(own - self.joined)))
        self.first = self.before[np.searchsorted(self.starts, run.bounds)]
        self.per_doc = np.diff(self.first)

    def byte_of(self, doc: int, token: int) -> int:
        """Where a document's token begins; the document's end for the number after its last token."""
        if token == self.per_doc[doc]:
            return int(self.run.bounds[doc + 1])
        number = self.first[doc] + token
        chunk = int(np.searchsorted(self.before, number, "right")) - 1
        start, end = int(self.starts[chunk]), int(self.ends[chunk])
        nth = int(number - self.before[chunk] + self.joined[chunk])
        return start + next(islice(_TOKEN.finditer(self.data[start:end]), nth, None)).start()


def _choices(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n_tokens, form, prefix_chars, middle_chars, output)`` for each document.

    Both cuts and the form follow from a hash of the seed and the doc_id, so a rerun
    gives the same texts.  ``plain_percent`` of the documents stay as they are, and so
    do empty ones and those that hold one of the marks; their two lengths are null.
    ``suffix_first_percent`` of the others begin with the suffix.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Each input row gives one
    row, repeated rows too.  A null text is an empty one, and a null doc_id counts as
    an id without digits.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            for run in runs(batch.column("text")):
                places = TokenPlaces(run, counts)
                chars = np.concatenate(([0], np.cumsum(run.is_character)))
                ids = batch.column("doc_id").slice(run.first_row, len(run))
                found = []
                for doc, doc_id in enumerate(ids.to_pylist()):
                    n, (a, b) = int(places.per_doc[doc]), run.bounds[doc:doc + 2].tolist()
                    text = places.data[a:b]
                    one, two, plain, order = _choices(seed, doc_id)
                    if not text or plain % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        found.append((n, PLAIN, None, None, text))
                        continue
                    cuts = sorted((one % (n + 1), two % (n + 1)))
                    x, y = (places.byte_of(doc, token) for token in cuts)
                    prefix, middle, suffix = places.data[a:x], places.data[x:y], places.data[y:b]
                    if order % 100 < suffix_first_percent:
                        form, output = SPM, (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
                    else:
                        form, output = PSM, (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
                    found.append((n, form, int(chars[x] - chars[a]), int(chars[y] - chars[x]), b"".join(output)))
                columns = [pa.array(values, kind) for values, kind in zip(
                    zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.record_batch([ids, *columns],
                                      ["doc_id", "n_tokens", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_tokens long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The document's text, rebuilt from its output and form."""
    part = F.split(output, "<[PSM]>")  # a cut text holds no mark of its own
    return F.when(F.col(form) == PSM, F.concat(part[1], part[3], part[2])) \
            .when(F.col(form) == SPM, F.concat(part[2], part[3], part[1])).otherwise(F.col(output))


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, lengths and digests of the ``documents`` table's fill-in-the-middle texts."""
    return fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))


ship_by_value(__name__)
