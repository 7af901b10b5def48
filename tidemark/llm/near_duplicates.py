"""Near-duplicate documents by weighted MinHash.

A document is a bag of five-word sequences (shingles).  Its signature comes from
throwing darts: every shingle owns a region as wide as its weight (how often the
document holds it), and a random but reproducible shower of darts falls on that
region over time.  Each dart belongs to one coordinate of the signature, and the
earliest dart of a coordinate is its value.  Only about ``k log k`` darts are
drawn however long the text, and two documents agree in a coordinate with the
probability of their weighted Jaccard similarity.

Signatures are cut into bands.  Documents that agree in a whole band meet in a
bucket, where each is compared with the bucket's first document, exactly and on
all shingles.  Members that are not similar to the first may still be so to each
other; an overlap join on how they differ from the first finds those pairs.  It looks
at few members at a time and merges groups in between, so a group of many copies
never makes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import kept, linked_groups, merged
from tidemark.llm.textscan import Run, mix, runs, within
from tidemark.session import ship_by_value
from tidemark.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: Bands and rows: a pair at similarity 0.8 meets in no band with probability 5e-8.
BANDS, ROWS = 32, 4
#: So many of a member's first differences are at hand to tell whether a pair was found before; more only save work.
#: 31 bits of each are enough: a pair is lost to chance less often than for want of a common band.
HEAD = 16
#: About so many members of a bucket meet at first, and so many times as many in every later round.
FIRST_PARTY, PARTY_GROWTH = 8, 16
_STEP = np.uint64(0xD1B54A32D192ED03)


def _shingles(run: Run, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and key of every shingle; a repeat of a shingle has a key of its own.

    A text shorter than a shingle is one shingle of all its words.
    """
    first, keys = run.grams(length)
    docs = run.word_doc[first]
    short = np.flatnonzero((np.diff(run.word_bounds) > 0) & (np.diff(run.word_bounds) < length))
    if len(short):
        docs, keys = np.concatenate((docs, short)), np.concatenate((keys, _whole(run)[short]))
    order = np.argsort(within(docs, keys))
    docs, keys = docs[order], keys[order]
    place = np.arange(len(keys))
    begins = np.ones(len(keys), bool)
    begins[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    nth = place - np.maximum.accumulate(np.where(begins, place, 0))
    return docs, mix(keys + nth.astype(np.uint64) * _STEP)


def _whole(run: Run, salt: int = 0) -> np.ndarray:
    """A hash of each document's words in their order."""
    n = np.diff(run.word_bounds)
    place = np.arange(len(run.word_doc)) - np.repeat(run.word_bounds[:-1], n)
    sums = np.zeros(len(run), np.uint64)
    if len(place):
        sums[n > 0] = np.add.reduceat(mix(run.word_hash + (place + salt).astype(np.uint64) * _STEP),
                                      run.word_bounds[:-1][n > 0])
    return mix(sums + n.astype(np.uint64) + np.uint64(salt))


def dart_signatures(docs: np.ndarray, keys: np.ndarray, n_docs: int, k: int) -> np.ndarray:
    """An ``n_docs`` x ``k`` array of signatures of the documents that own the keys; 0 for one without keys."""
    signature = np.zeros((n_docs, k), np.uint64)
    weight = np.bincount(docs, minlength=n_docs)
    darts, open_docs = k * (np.log(k) + 3), weight > 0
    while open_docs.any():
        until = darts / np.maximum(weight, 1)  # when about so many darts have fallen on the whole document
        chosen = open_docs[docs]
        doc, key, time = docs[chosen], keys[chosen], np.zeros(chosen.sum())
        places, times, names = [], [], []
        while len(doc):  # the next dart of every region that is still due one
            key = mix(key + _STEP)
            time = time - np.log(((key >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53)
            due = time < until[doc]
            doc, key, time = doc[due], key[due], time[due]
            name = mix(key ^ _STEP)
            places.append(doc * k + (name % np.uint64(k)).astype(np.int64))
            times.append(time)
            names.append(name)
        place, time, name = map(np.concatenate, (places, times, names))
        earliest = np.full(n_docs * k, np.inf)
        np.minimum.at(earliest, place, time)
        hit = time == earliest[place]
        signature.reshape(-1)[place[hit]] = name[hit] | np.uint64(1)
        open_docs &= np.isinf(earliest.reshape(n_docs, k)).any(axis=1)
        darts *= 2
    return signature


def _bands(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    total = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None, :], len(signature), axis=0)
    for row in range(rows):
        total = mix(total + signature[:, row * bands:(row + 1) * bands] * _STEP)
    return total.view(np.int64)


def sketches(docs: DataFrame, bands: int = BANDS, rows: int = ROWS, shingle: int = SHINGLE) -> DataFrame:
    """For each document, two hashes of its words in order and its band keys (none without words)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                keys = _bands(dart_signatures(*_shingles(run, shingle), len(run), bands * rows), bands, rows)
                sizes = np.where(np.diff(run.word_bounds) > 0, bands, 0)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(run.first_row, len(run)),
                    "same_1": _whole(run).view(np.int64), "same_2": _whole(run, 1).view(np.int64),
                    "bands": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32),
                                                      keys[sizes > 0].reshape(-1))})

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, same_1 long, same_2 long, bands array<long>")


def _shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column("text")):
                doc, keys = _shingles(run, shingle)
                packed = np.sort((doc.astype(np.uint64) << np.uint64(40)) | (keys >> np.uint64(24)))
                cuts = np.searchsorted(packed >> np.uint64(40), np.arange(len(run) + 1))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(run.first_row, len(run)),
                    "shingles": pa.array([packed[a:b].astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                                          for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, shingles binary")


def _unpacked(data: pa.Scalar) -> np.ndarray:
    wide = np.zeros((len(data.as_py()) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data.as_py(), np.uint8).reshape(-1, 5)
    return wide.view(np.int64)[:, 0]


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a", "of_b")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the weighted Jaccard similarity of their shingles."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = _unpacked(x), _unpacked(y)
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(both / max(1, len(x) + len(y) - both))
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"),
                                   "similarity": pa.array(found, pa.float64())})

    return _with_sets(pairs, sets).mapInArrow(compare, "a long, b long, similarity double")


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the size of b and the shingles that only one of the two has."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_unpacked(y) for y in batch.column("of_b")]
            unlike = [np.setxor1d(_unpacked(x), y, assume_unique=True) for x, y in zip(batch.column("of_a"), own)]
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"),
                                   "size": pa.array(map(len, own), pa.int32()),
                                   "unlike": pa.array(unlike, pa.list_(pa.int64()))})

    return _with_sets(pairs, sets).mapInArrow(compare, "a long, b long, size int, unlike array<long>")


def _short(shingle: Column) -> Column:
    return shingle.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def _common_differences(stars: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """For each member b of a star, the shingles (``marks``) where a similar member may meet it.

    Two members differ in what exactly one of them does not share with the leader a,
    so similar members must have much of their differences in common.  That is an
    overlap join on these small sets: ordered by how many members have each
    element, rarest first, the first common element must leave enough room behind it.
    """
    each = _differences(stars, sets).select("a", "b", "size", F.size("unlike").alias("n"), F.explode("unlike").alias("shingle"))
    each = kept(each, "differences")
    common = each.groupBy("a", "shingle").count()
    order = Window.partitionBy("a", "b").orderBy("count", "shingle")
    each = each.join(common, ["a", "shingle"]).withColumn("room", F.col("n") + 1 - F.row_number().over(order)).where("count > 1")
    # Whatever the other member is, this much must be common.
    share = (1 - similarity) / (1 + similarity)
    each = each.where(F.col("room") >= F.col("n") - F.col("size") * (1 + 1 / similarity) * share - 1e-6)
    marks = F.sort_array(F.collect_list(F.struct("count", "shingle", "room")))
    return kept(each.groupBy("a", "b", "size", "n").agg(marks.alias("marks")), "common-differences")


def _in_several_groups(members: DataFrame, groups: DataFrame, met: int) -> DataFrame:
    """The members with each mark that more than ``met`` of them and several groups have.

    Each row has the member's group and the largest one there.  It also brings the
    member's first marks up to its own, so that two members meet at the first mark
    they have in common and not at every one.
    """
    own = groups.select(F.col("node").alias("b"), "component")
    each = members.join(own, "b", "left").select(
        "a", "b", "size", "n", F.coalesce("component", "b").alias("component"),
        F.transform(F.slice("marks", 1, HEAD), lambda m: _short(m["shingle"])).alias("head"),
        F.explode(F.filter(F.transform("marks", lambda m, i: F.struct(m["count"].alias("count"), m["shingle"].alias("shingle"),
                                                                      m["room"].alias("room"), (i + 1).alias("place"))),
                           lambda m: m["count"] > met)).alias("mark"))
    each = each.select("a", "b", "size", "n", "component", "mark.count", "mark.shingle", "mark.room",
                       F.slice("head", F.lit(1), F.col("mark.place")).alias("head"))
    sizes = each.groupBy("a", "shingle", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("a", "shingle").agg(F.max_by("component", F.struct("members", "component")).alias("largest"),
                                                F.count("*").alias("groups")).where("groups > 1").drop("groups")
    return each.join(largest, ["a", "shingle"])


def _meetings(each: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` from different groups that meet at a common mark, among about ``width`` members each.

    The members of the largest group are found by the others and don't look for partners.
    """
    each = each.withColumn("table", F.pmod(F.xxhash64("b"), F.ceil(F.col("count") / width)))
    other = each.select("a", "shingle", "table", *(F.col(c).alias(f"other_{c}") for c in ("b", "component", "size", "n", "room", "head")))
    most = (F.col("size") + F.col("other_size")) * (1 - similarity) / (1 + similarity)
    need = (F.col("n") + F.col("other_n") - most) / 2 - 1e-6
    # Members with many common marks meet at the first of them.
    here = _short(F.col("shingle"))
    first = F.coalesce(F.get(F.array_intersect("head", "other_head"), F.lit(0)), here) == here
    return each.where("component != largest").join(other, ["a", "shingle", "table"]).where(
        (F.col("component") != F.col("other_component")) & (F.col("room") >= need) & (F.col("other_room") >= need) & first) \
        .select(F.least("b", "other_b").alias("a"), F.greatest("b", "other_b").alias("b")).distinct()


def _joined_members(stars: DataFrame, sets: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``groups`` merged wherever members of one star are similar though the leader is not like both.

    Members with a common difference first meet in small parties, and groups that are
    linked merge before larger ones meet.  Many copies are one group after few
    comparisons, and in the end all members that are still apart have met.
    """
    members, met = _common_differences(stars, sets, similarity), 1
    while True:
        divided = kept(_in_several_groups(members, groups, met), "divided")
        if divided.isEmpty():
            return groups
        met = FIRST_PARTY if met == 1 else PARTY_GROWTH * met
        pairs = kept(_meetings(divided, met, similarity), "pairs")
        if not pairs.isEmpty():
            groups = merged(groups, _compared(pairs, sets).where(F.col("similarity") >= similarity))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS,
                           shingle: int = SHINGLE) -> DataFrame:
    """``(doc_id, class_id)`` for every document: the smallest doc_id that it is linked to.

    Documents with the same words in the same order are in one class (texts
    without any word are one such group), and so are documents that a chain of
    pairs with at least ``similarity`` connects.  Rows without a doc_id are left
    out; repeated rows of a document give one row.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketched = kept(sketches(docs, bands, rows, shingle), "sketches")
    texts = sketched.groupBy("same_1", "same_2").agg(F.min_by("bands", "doc_id").alias("bands"),
                                                     F.min("doc_id").alias("first_id"))
    texts = kept(texts, "texts")
    members = texts.select(F.col("first_id").alias("doc"), F.explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("doc").alias("leader"), F.count("*").alias("size")).where("size > 1")
    members = kept(members.join(leaders, "bucket"), "buckets")

    stars = members.where("doc > leader").select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct()
    involved = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = kept(_shingle_sets(docs.join(involved, "doc_id").dropDuplicates(["doc_id"]), shingle), "shingles")
    compared = kept(_compared(stars, sets), "compared")
    links = compared.where(F.col("similarity") >= similarity).select("a", "b")
    groups = linked_groups(links)

    # Stars whose members are in several groups may hide links between the members.
    group = lambda of: groups.select(F.col("node").alias(of), F.col("component").alias(f"group_{of}"))
    grouped = compared.join(group("a"), "a", "left").join(group("b"), "b", "left").select(
        "a", "b", (F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).alias("apart"))
    mixed = grouped.groupBy("a").agg(F.count("*").alias("size"), F.max("apart").alias("mixed")).where("size > 1 AND mixed")
    groups = _joined_members(compared.select("a", "b").join(kept(mixed.select("a"), "mixed"), "a"), sets, groups, similarity)

    first = sketched.select("doc_id", "same_1", "same_2").distinct() \
                    .join(texts.select("same_1", "same_2", "first_id"), ["same_1", "same_2"])
    return first.join(groups, F.col("first_id") == F.col("node"), "left") \
                .groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("class_id"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The first document of each near-duplicate class, with all its columns.

    Rows without a doc_id are compared with nothing and stay.  Of the rows with one
    doc_id a single one stays, whatever their texts.
    """
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns) \
               .unionAll(docs.where("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of every document of the ``documents`` table."""
    return near_duplicate_classes(read_table(spark, root, "documents"))


ship_by_value(__name__)
