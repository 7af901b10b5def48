"""The corpus pipeline on documents made up for this test."""

import numpy as np
import pytest

import corpus_pipeline

RNG = np.random.default_rng(21)


def prose(n):
    return " ".join(f"{a}{b}" for a, b in zip(RNG.choice(["alder", "brook", "cedar", "delta"], n), RNG.integers(0, 900, n)))


ITEM, COPIED, LINE = prose(30), prose(200), prose(12)
TEXTS = {
    0: prose(80), 1: None, 2: "", 3: COPIED, 4: f"{COPIED} once more", 5: "over and over " * 30, 6: f"{prose(60)}\n{LINE}",
    7: f"{LINE}\n{prose(60)}", 8: f"{prose(90)} {ITEM} {prose(90)}", 9: prose(6000),
}


@pytest.mark.parametrize("extra", ["source string", "n_chars int"])
def test_all_stages(spark, tmp_path, extra):
    value = "x" if "string" in extra else 5
    rows = [(i, text, value) for i, text in TEXTS.items()] + [(0, TEXTS[0], value), (None, prose(70), value), (None, None, value)]
    spark.createDataFrame(rows, f"doc_id long, text string, {extra}").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 3, 6, 7, 9, None}  # clean documents stay, with or without an id
    assert sum(r.doc_id == 0 for r in packed) == 1 and sum(r.piece == 0 for r in packed) == 6
    assert all(len(r.ids) == r.length for r in packed)
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
