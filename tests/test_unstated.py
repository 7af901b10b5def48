"""Jobs without a SQL answer, checked by round trips and brute-force versions."""

import os
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import data_dir
from tidemark.plans import lake, outbox
from tidemark.sources.footprint import footprint
from tidemark.sources.lake import write_layout
from tidemark.sources.tables import read_table

SCALE = "sf0.01"


def test_rebuilt_keys_round_trip(spark):
    rows = outbox.dedup_key_build(spark, data_dir(SCALE))
    known = rows.where(F.col("event_type").isin("OrderPlaced", "OrderCancelled"))
    assert known.where(F.col("error").isNotNull()).count() == known.where(F.col("key").isNull()).count()
    assert known.where(F.col("matches")).count() == known.where(F.col("key").isNotNull()).count()
    other = rows.where(~F.col("event_type").isin("OrderPlaced", "OrderCancelled"))
    assert other.where(F.col("error") != "unknown_type").count() == 0
    assert other.where(F.col("matches").isNotNull()).count() == 0


def test_approx_latency_within_one_percent_rank(spark):
    root = data_dir(SCALE)
    approx = {r["worker"]: r for r in outbox.latency_profile_approx(spark, root).collect()}
    values = {}
    for worker, v in read_table(spark, root, "delivery_attempts").select("worker", "latency_ms").collect():
        if v is not None:
            values.setdefault(worker, []).append(v)
    exact = {r["worker"]: r for r in outbox.latency_profile(spark, root).collect()}
    for worker, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[worker]["n"] == n and approx[worker]["worst"] == exact[worker]["worst"]
        for name, p in outbox.LATENCY_PERCENTS.items():
            pos = min(n - 1, int(Fraction(str(p)) / 100 * n))
            ranks = [i for i, v in enumerate(vals) if v == approx[worker][name]]
            assert any(abs(i - pos) <= 0.01 * n for i in ranks), (worker, name)


def test_footprint_matches_listing_and_footers(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.001"), "lake_events")
    path = write_layout(rows, str(tmp_path / "lake"), "parquet_by_day")
    got = {r["prefix"]: r for r in footprint(spark, path, ["name", "amount"]).collect()}
    for folder in sorted(d for d in os.listdir(path) if d.startswith("dt=")):
        files = [os.path.join(path, folder, f) for f in os.listdir(os.path.join(path, folder)) if f.endswith(".parquet")]
        assert got[folder]["files"] == len(files)
        assert got[folder]["bytes"] == sum(os.path.getsize(f) for f in files)
        for column in ["name", "amount"]:
            total = 0
            for f in files:
                meta = pq.read_metadata(f)
                for g in range(meta.num_row_groups):
                    for c in range(meta.num_columns):
                        chunk = meta.row_group(g).column(c)
                        if chunk.path_in_schema == column:
                            total += chunk.total_compressed_size
            assert got[folder]["column_bytes"][column] == total


def test_compaction_job_keeps_rows(spark):
    root = data_dir(SCALE)
    out = {r["dt"]: r for r in lake.day_file_compaction(spark, root).collect()}
    stored = {r["dt"]: r["count"] for r in read_table(spark, root, "lake_events").groupBy("dt").count().collect()}
    assert {d: r["rows"] for d, r in out.items()} == stored
    assert all(1 <= r["files"] <= lake.FILES_PER_DAY for r in out.values())


def test_capture_lag_and_delivery_delay_by_hand(spark):
    import collections
    from tests.compare import data_dir
    from tidemark.plans.orders import change_capture_lag, land_changes
    from tidemark.plans.outbox import outbox_delivery_delay
    from tidemark.sources.tables import read_table
    root = data_dir("odd")
    rank = lambda values, p: values[min(len(values) - 1, len(values) * p // 100)] if values else 0
    lags = collections.defaultdict(list)
    for r in land_changes(read_table(spark, root, "change_records")).selectExpr(
            "date(commit_ts + interval 9 hours) d", "op", "(unix_micros(commit_ts) - unix_micros(updated_at)) / 1000 lag").collect():
        for op in (r.op, None):
            lags[r.d, op].append(r.lag)
    found = change_capture_lag(spark, root).collect()
    assert len(found) == len(lags)
    for r in found:
        own = sorted(int(x) for x in lags[r.local_day, r.op] if x is not None)
        assert (r.records, r.lags, r.p50_ms, r.p95_ms, r.max_ms) == \
               (len(lags[r.local_day, r.op]), len(own), rank(own, 50), rank(own, 95), own[-1] if own else 0)
    arrivals = {}
    for r in read_table(spark, root, "delivery_attempts").where("received_at IS NOT NULL").collect():
        arrivals[r.outbox_id] = min(r.received_at, arrivals.get(r.outbox_id, r.received_at))
    messages = read_table(spark, root, "outbox").collect()
    rows = outbox_delivery_delay(spark, root).collect()
    assert sum(r.messages for r in rows) == len(messages)
    assert sum(r.missing for r in rows) == sum(m.id not in arrivals for m in messages)
    worst = max(int((arrivals[m.id] - m.created_at).total_seconds() * 1000) for m in messages if m.id in arrivals)
    assert max(r.worst_ms for r in rows) == worst
