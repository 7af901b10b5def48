"""Property tests: operators against brute force on random small inputs."""

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.bursts import peak_arrivals
from tidemark.operators.inversions import count_descending_pairs
from tidemark.operators.percentiles import rank_percentiles

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
groups = st.sampled_from(["a", "b", "c"])


@SETTINGS
@given(st.lists(st.tuples(groups, st.integers(0, 40), st.integers(-5, 5)), min_size=0, max_size=60),
       st.integers(1, 8), st.integers(1, 4))
def test_pairs_property(spark, rows, small_group_rows, value_range):
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {r["g"]: r["pairs"] for r in count_descending_pairs(df, "g", "o", "v", small_group_rows=small_group_rows,
                                                               value_range=value_range).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        items = [(o, v) for gg, o, v in rows if gg == g]
        n = sum(1 for x in items for y in items if x[0] < y[0] and x[1] > y[1])
        if n:
            want[g] = n
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(groups, st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=80),
       st.integers(1, 16))
def test_percentiles_property(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, v long")
    pct = {"p50": 50, "p90": 90, "p999": 99.9}
    got = {r["g"]: r for r in rank_percentiles(df, ["g"], "v", pct, max_col="mx", coarse_width=width).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(vals)
        for name, p in pct.items():
            want = vals[min(n - 1, int(Fraction(str(p)) / 100 * n))] if n else 0
            assert got[g][name] == want
        assert got[g]["n"] == n and got[g]["mx"] == (vals[-1] if vals else 0)


@SETTINGS
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=60))
def test_peak_property(spark, offsets):
    base = dt.datetime(2026, 9, 12, 3, 0, tzinfo=dt.timezone.utc)
    rows = [("d", base + dt.timedelta(microseconds=o)) for o in offsets]
    got = peak_arrivals(spark.createDataFrame(rows, "d string, t timestamp"), ["d"], "t", 10_000).first()
    counts = [(sum(1 for s in offsets if t - 10_000 < s <= t), t) for t in offsets]
    peak = max(c for c, _ in counts)
    first = min(t for c, t in counts if c == peak)
    assert (got["arrivals"], got["peak"]) == (len(offsets), peak)
    assert got["peak_at"] == (base + dt.timedelta(microseconds=first)).replace(tzinfo=None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["d1", "d2", None]), st.booleans()), min_size=1, max_size=50),
       st.integers(0, 6))
def test_quota_property(spark, rows, quota):
    from tidemark.operators.quota import with_quota
    data = [(dev, i, ok) for i, (dev, ok) in enumerate(rows)]
    df = spark.createDataFrame(data, "dev string, t long, ok boolean")
    got = {r["t"]: r["used"] for r in with_quota(df, "dev", ["t"], "ok", quota).collect()}
    used = {}
    for dev, t, ok in data:
        before = used.get(dev, 0)
        assert got[t] == before
        if ok and before < quota:
            used[dev] = before + 1
