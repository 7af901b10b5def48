"""Operators against brute-force versions on small rows built here.

The rows include ties, nulls, a group far larger than the rest and values on
bucket edges.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators.bursts import peak_arrivals
from tidemark.operators.dedupe import first_per_key
from tidemark.operators.inversions import count_descending_pairs
from tidemark.operators.percentiles import approx_percentiles, rank_percentiles
from tidemark.operators.quota import with_quota

UTC = dt.timezone.utc


def rank_rule(values, p):
    values = sorted(values)
    n = len(values)
    if n == 0:
        return 0
    from fractions import Fraction
    pos = min(n - 1, int(Fraction(str(p)) / 100 * n))
    return values[pos]


def test_descending_pairs_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(12):
        size = 700 if g == 0 else rnd.randint(0, 40)
        for i in range(size):
            rows.append((f"u{g}", rnd.randint(1, 10_000) * 10 + g, rnd.choice([None] + list(range(20)))))
    rows.append((None, 1, 5))
    rows.append((None, 2, 1))
    df = spark.createDataFrame(rows, "u string, id long, amount int")
    got = {r["u"]: r["pairs"] for r in count_descending_pairs(df, "u", "id", "amount").collect()}
    want = {}
    by = {}
    for u, i, a in rows:
        if u is not None and a is not None:
            by.setdefault(u, []).append((i, a))
    for u, items in by.items():
        n = sum(1 for x in items for y in items if x[0] < y[0] and x[1] > y[1])
        if n:
            want[u] = n
    assert got == want


def test_peak_arrivals_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 9, 10, 14, 59, 59, 990000, tzinfo=UTC)
    times = [base + dt.timedelta(microseconds=rnd.randint(0, 40_000)) for _ in range(300)]
    times += [base + dt.timedelta(microseconds=10_000)] * 5 + [base + dt.timedelta(microseconds=20_000 - 1)]
    df = spark.createDataFrame([(t.date() if t.hour < 15 else (t + dt.timedelta(days=1)).date(), t) for t in times],
                               "d date, t timestamp")
    got = {r["d"]: (r["arrivals"], r["peak"], r["peak_at"]) for r in peak_arrivals(df, ["d"], "t", 10_000).collect()}
    micros = {}
    for d, t in df.collect():
        micros.setdefault(d, []).append(int(t.replace(tzinfo=UTC).timestamp() * 1_000_000 + 0.5))
    for d, ts in micros.items():
        counts = [(sum(1 for s in ts if t - 10_000 < s <= t), t) for t in ts]
        peak = max(c for c, _ in counts)
        first = min(t for c, t in counts if c == peak)
        arrivals, p, at = got[d]
        assert (arrivals, p) == (len(ts), peak)
        assert int(at.replace(tzinfo=UTC).timestamp() * 1_000_000 + 0.5) == first


def test_rank_percentiles_match_rule(spark):
    rnd = random.Random(5)
    rows = [("hot", rnd.randint(0, 50)) for _ in range(1000)]
    rows += [("small", v) for v in [5, 1, 3, 3]] + [("one", 9)] + [("empty", None)] * 3
    df = spark.createDataFrame(rows, "g string, v long")
    pct = {"p50": 50, "p95": 95, "p99": 99, "p999": 99.9}
    got = {r["g"]: r for r in rank_percentiles(df, ["g"], "v", pct, max_col="worst").collect()}
    for g in ["hot", "small", "one", "empty"]:
        vals = [v for gg, v in rows if gg == g and v is not None]
        for name, p in pct.items():
            assert got[g][name] == rank_rule(vals, p), (g, name)
        assert got[g]["n"] == len(vals)
        assert got[g]["worst"] == (max(vals) if vals else 0)
    approx = {r["g"]: r for r in approx_percentiles(df, ["g"], "v", pct).collect()}
    for g in ["hot", "small", "one"]:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        for name, p in pct.items():
            from fractions import Fraction
            exact = min(n - 1, int(Fraction(str(p)) / 100 * n))
            ranks = [i for i, v in enumerate(vals) if v == approx[g][name]]
            assert any(abs(i - exact) <= 0.01 * n for i in ranks), (g, name)


def test_quota_matches_sequential_rule(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        dev = "hot" if i % 2 else rnd.choice(["a", "b", None])
        rows.append((dev, i // 3, i % 3, rnd.random() < 0.7))
    df = spark.createDataFrame(rows, "dev string, t long, s int, ok boolean")
    got = {(r["t"], r["s"]): r["used"] for r in with_quota(df, "dev", ["t", "s"], "ok", 5).collect()}
    used = {}
    for dev, t, s, ok in sorted(rows, key=lambda r: (r[1], r[2])):
        before = used.get(dev, 0)
        assert got[(t, s)] == before
        if ok and before < 5:
            used[dev] = before + 1


def test_first_per_key(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), (None, 5), (None, 4)], "k string, t int")
    got = {r["k"]: r["t"] for r in first_per_key(df, ["k"], [F.col("t").asc()]).collect()}
    assert got == {"a": 1, "b": 2, None: 4}


def test_descending_pairs_large_group_path(spark):
    rnd = random.Random(9)
    rows = [("hot", rnd.randint(0, 3000), rnd.randint(0, 30)) for _ in range(400)]
    rows += [("small", i, 10 - i) for i in range(5)] + [("small", 2, 3)]
    df = spark.createDataFrame(rows, "u string, id long, amount int")
    got = {r["u"]: r["pairs"] for r in count_descending_pairs(df, "u", "id", "amount",
                                                              small_group_rows=50, value_range=4).collect()}
    want = {}
    for u in ("hot", "small"):
        items = [(i, a) for g, i, a in rows if g == u]
        want[u] = sum(1 for x in items for y in items if x[0] < y[0] and x[1] > y[1])
    assert got == want


def test_rank_percentiles_across_many_ranges(spark):
    rnd = random.Random(21)
    rows = [("hot", rnd.randint(-500, 5000)) for _ in range(900)] + [(None, 3), (None, -40), ("e", None)]
    rows += [("ties", 7)] * 30
    df = spark.createDataFrame(rows, "g string, v long")
    pct = {"p50": 50, "p95": 95, "p99": 99, "p999": 99.9}
    got = {r["g"]: r for r in rank_percentiles(df, ["g"], "v", pct, max_col="worst", coarse_width=7,
                                               count_where={"neg": lambda v: v < 0}).collect()}
    for g in ["hot", None, "e", "ties"]:
        vals = [v for gg, v in rows if gg == g and v is not None]
        for name, p in pct.items():
            assert got[g][name] == rank_rule(vals, p), (g, name)
        assert got[g]["n"] == len(vals)
        assert got[g]["neg"] == sum(1 for v in vals if v < 0)
