"""Fill-in-the-middle texts against a plain version, on texts made up for these tests."""

import hashlib
import re

import numpy as np
import pyarrow as pa

from tidemark.llm import infill
from tidemark.llm.textscan import runs

RNG = np.random.default_rng(11)
SHARED = "".join(RNG.choice(list("abc XYZ.é漢\n"), 6000))
TEXTS = ["", None, "a", "abc", "é", "x<P>y", "word " * 3000, "letters" * 2000, "漢字" * 1500, SHARED, f"Then {SHARED}", "<S<>M>P <p>",
         *("".join(RNG.choice(list("ab <>PSM.é"), n)) for n in RNG.integers(1, 400, 60))]


def plain_version(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if order % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(tokens), form, len(p), len(m), output


def test_equals_plain_version_and_restores(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, form string")
    rows = infill.fill_in_middle(docs.unionAll(docs.where("doc_id = 9"))).withColumn("back", infill.restored()).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n_tokens, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, TEXTS[r.doc_id])
        assert r.back == (TEXTS[r.doc_id] or "")


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some words here")], "doc_id long, text string")
    assert infill.fill_in_middle(docs).withColumn("back", infill.restored()).first().back == "some words here"
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_fall_into_equal_chunks():
    counts = infill.ChunkCounts()
    run, = runs(pa.array([SHARED, f"Then {SHARED}"]))
    chunks = len(infill.TokenPlaces(run, counts).starts)
    assert chunks > 10 and len(counts.known) <= chunks / 2 + 3


def test_forgetting_changes_nothing():
    run, = runs(pa.array([t or "" for t in TEXTS]))
    small, large = (infill.TokenPlaces(run, infill.ChunkCounts(room)) for room in (100, 1 << 26))
    assert small.per_doc.tolist() == large.per_doc.tolist() == [len(re.findall("[A-Za-z]+|[^A-Za-z]", t or "")) for t in TEXTS]
