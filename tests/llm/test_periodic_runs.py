"""Periodic runs against a search over all periods, on word sequences made up for these tests."""

import numpy as np

from tidemark.llm.periodic_runs import collapse_runs, find_runs, summarize


def every_run(words, shortest=12):
    spans = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, 2 * q):
                spans.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((i, j - i, q) for (i, j), q in spans.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    again = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def sequences():
    rng = np.random.default_rng(3)
    short, long = "a", "ab"
    for _ in range(9):
        short, long = long, long + short
    yield from (list(long[k:k + 140]) for k in range(0, 60, 7))  # Fibonacci words hold very many runs
    for _ in range(300):
        n, kinds = int(rng.integers(0, 120)), int(rng.integers(1, 4))
        yield [f"w{x}" for x in rng.integers(0, kinds, n)]
        words = np.resize(rng.integers(0, kinds + 1, rng.integers(1, 45)), n)
        words[rng.integers(0, max(n, 1), 2)[:n]] = 0
        yield [f"w{x}" for x in words]


def test_finds_every_run():
    for words in sequences():
        _, symbols = np.unique(np.array(words, dtype=str), return_inverse=True)
        found = find_runs(np.append(symbols.astype(np.int64), -1))
        assert list(zip(*(x.tolist() for x in found))) == every_run(words), words


def test_documents(spark):
    texts = {0: None, 1: "", 2: " \n ", 3: "la " * 12, 4: "la " * 11, 5: "é\tb\n" * 30 + "end", 6: "x " * 6, 7: "x " * 6,
             8: " ".join(f"w{i % 700}" for i in range(30000)), 9: "one two three"}
    texts |= {i: " ".join(words) for i, words in enumerate(sequences(), 10) if i % 40 == 0}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, runs int")
    rows = collapse_runs(docs.unionAll(docs.where("doc_id = 5"))).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        found = [(0, 30000, 700)] if row.doc_id == 8 else every_run(words)
        assert [tuple(r) for r in row.runs] == found
        assert row.collapsed == collapsed(words, found)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b " * 8 + "x " + "c d e " * 5 + "e y " + "f g " * 8
    none, found = summarize(collapse_runs(spark.createDataFrame([(1, text), (0, "a")], "doc_id long, text string"))) \
        .orderBy("doc_id").collect()
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert (found.n_runs, found.start, found.length, found.period, found.exponent_milli) == (3, 0, 16, 2, 8000)
