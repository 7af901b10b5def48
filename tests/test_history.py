"""Events of several schema generations, one local day, and order history; all rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from tidemark.plans import lake, orders
from tidemark.plans.events import build_summary, event_durations, rebuild_history, with_items
from tidemark.sources.drift import SchemaMismatch
from tidemark.sources.generations import EVENT_GENERATIONS
from tidemark.sources.lake import write_layout
from tidemark.sources.tables import read_table

UTC = dt.timezone.utc


def at(day, hour=0):
    return dt.datetime(2026, 9, day, hour, tzinfo=UTC)


def event(event_id, **given):
    return {"event_id": event_id, "name": "item_view", "received_at": at(12), "dt": dt.date(2026, 9, 12), **given}


def store(spark, generation, path, *rows):
    schema = EVENT_GENERATIONS[generation]
    spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema).write.mode("append").parquet(path)


@pytest.mark.parametrize("payload, items", [
    (None, None), ("{}", None), ('{"itemId":7}', [7]), ('{"items":[3,3,1]}', [3, 3, 1]), ('{"items":[],"itemId":4}', []),
    ('{"items":null,"itemId":4}', [4]), ('{"itemId":null}', None), ('{"a":{"items":["x"]}}', None),
])
def test_readable_payloads(spark, payload, items):
    row = with_items(spark.createDataFrame([(payload,)], "payload string")).first()
    assert (row.readable, row["items"]) == (True, items)


@pytest.mark.parametrize("payload", ["", "{", "[1]", "null", '"x"', '{"itemId":"7"}', '{"itemId":1.5}', '{"items":5}', '{"items":["1"]}',
                                     '{"items":[1,null]}', '{"items":[1.5]}', '{"items":{"a":1}}', '{"itemId":true}'])
def test_unreadable_payloads(spark, payload):
    row = with_items(spark.createDataFrame([(payload,)], "payload string")).first()
    assert (row.readable, row["items"]) == (False, None)


def test_history_over_both_generations(spark, tmp_path):
    raw, out = f"{tmp_path}/raw", f"{tmp_path}/out"
    store(spark, "duration", raw, event("a", duration_ms=5, amount=100, payload='{"itemId":1}'), event("bad", payload="{", user_id="u"))
    store(spark, "dwell", raw, event("b", dwell_ms=6, amount="200", payload='{"items":[2]}'),
          event("a", dwell_ms=9, received_at=at(13)))
    for _ in range(2):
        table, quarantine = rebuild_history(spark, raw, out)
        found = {r.event_id: (r.duration_ms, r.amount, r["items"]) for r in spark.read.parquet(table).collect()}
        assert found == {"a": (5, 100, [1]), "b": (6, 200, [2])}
        kept = spark.read.parquet(quarantine).first()
        assert (kept.event_id, kept.payload, kept.user_id) == ("bad", "{", "u")
    assert event_durations(spark, raw).count() == 3
    with pytest.raises(SchemaMismatch, match="several generations"):
        event_durations(spark, raw, strict=True)


def test_files_of_no_generation_stop_the_read(spark, tmp_path):
    raw = f"{tmp_path}/raw"
    store(spark, "duration", raw, event("a"))
    assert event_durations(spark, raw, strict=True).count() == 1
    spark.read.parquet(raw).withColumnRenamed("duration_ms", "length_ms").write.parquet(f"{raw}/later")
    with pytest.raises(SchemaMismatch, match="no known generation"):
        rebuild_history(spark, raw, f"{tmp_path}/out")


def test_day_report_opens_three_folders(spark, tmp_path):
    events = read_table(spark, data_dir("sf0.001"), "lake_events")
    copy, day = write_layout(events, f"{tmp_path}/lake", "parquet_by_day"), dt.date(2026, 9, 14)
    report = lake.day_report(spark, copy, build_summary(events, f"{tmp_path}/summary"), day)
    counts = lake.local_day_counts(spark, copy, [day]).first()
    sums = report.agg(F.sum("events"), F.sum("summary_events")).first()
    assert tuple(sums) == (counts.widened, counts.by_folder)
    opened = lake.local_day_rows(spark, copy, day).select(F.col("_metadata.file_path").alias("f")).distinct().collect()
    assert {r.f.split("dt=")[1][:10] for r in opened} <= {"2026-09-13", "2026-09-14", "2026-09-15"}
    plan = lake.local_day_rows(spark, copy, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_order_history(spark):
    row = lambda order, status, seq, day, deleted=False: (order, "u", status, 10, at(1), at(day), at(day), deleted, seq)
    landed = spark.createDataFrame(
        [row(1, "CANCELLED", 5, 12), row(1, "CANCELLED", 6, 13), row(1, "CANCELLED", 7, 14, True), row(2, "PAID", 3, 11),
         row(3, "PAID", 1, 10, True), row(3, "PAID", 9, 15), row(None, "PAID", 10, 15)],
        "order_id long, user_id string, status string, amount int, created_at timestamp, updated_at timestamp, "
        "commit_ts timestamp, deleted boolean, seq long")
    dump = spark.createDataFrame([(1, "u", "PAID", 10, at(1), at(2)), (3, "u", "PENDING", 10, at(1), at(3)), (1, "u", "PAID", 10, at(1), at(2))],
                                 "order_id long, user_id string, status string, amount int, created_at timestamp, updated_at timestamp")
    history = orders.history_from(dump, landed)
    days = lambda t: t and t.replace(tzinfo=None).day
    found = sorted((r.order_id, r.version, r.status, days(r.valid_from), days(r.valid_to) or 0) for r in history.collect())
    assert found == [(1, 1, "PAID", 2, 12), (1, 2, "CANCELLED", 12, 13), (1, 3, "CANCELLED", 13, 14), (2, 1, "PAID", 11, 0),
                     (3, 1, "PENDING", 3, 10), (3, 2, "PAID", 15, 0)]
    then = {r.order_id: r.status for r in orders.orders_at(history, at(12)).collect()}
    assert then == {1: "CANCELLED", 2: "PAID"}


def test_a_day_of_commits_behind_a_later_sequence_is_applied_after_a_restart(spark, tmp_path):
    columns = "order_id long, user_id string, status string, amount int, created_at timestamp, updated_at timestamp, " \
              "commit_ts timestamp, deleted boolean, seq long"
    change = lambda order, seq, day: (order, "u", "PAID", 10, at(1), at(day), at(day), False, seq)
    dump = spark.createDataFrame([], ", ".join(columns.split(", ")[:6]))
    first, both = (spark.createDataFrame(rows, columns) for rows in ([change(1, 11, 11)], [change(1, 11, 11), change(2, 10, 12)]))
    path = orders.upsert_order_state(spark, dump, first, str(tmp_path))
    assert orders.upsert_order_state(spark, dump, both, str(tmp_path)) == path
    assert {r.order_id for r in orders.read_order_state(spark, path).collect()} == {1, 2}
