"""Writers: reruns change nothing, restarts resume, layouts replace only what they rewrite."""

import threading

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from tidemark.plans.budget import backfill, read_assignments
from tidemark.plans.events import build_summary, load_event_batches
from tidemark.plans.gateway import collect_events, land_intake, screen
from tidemark.plans.lake import convert_layouts
from tidemark.plans.orders import (current_from, export_snapshot, land_changes, read_order_state,
                                   union_dump_and_changes, upsert_order_state)
from tidemark.sources import lake
from tidemark.sources.csv_orders import load_csv_orders
from tidemark.sources.drift import SchemaMismatch, read_retyped, read_strict, read_with_aliases
from tidemark.sources.footprint import files_by_prefix
from tidemark.sources.lake import append_hourly, read_layout, rewrite_days, write_layout
from tidemark.sources.tables import read_table
from tidemark.sources.warehouse import bucketed_table, load_batch, new_rows

SMALL = "sf0.001"


def table(spark, name):
    return read_table(spark, data_dir(SMALL), name)


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_collector_rerun_inserts_nothing(spark, tmp_path):
    rows = table(spark, "gateway_intake")
    base = str(tmp_path / "collector")
    first = collect_events(spark, rows, base, "b1")
    before = bag(spark.read.parquet(f"{base}/warehouse"))
    assert first == len(before) > 0
    assert collect_events(spark, rows, base, "b1") == 0
    assert bag(spark.read.parquet(f"{base}/warehouse")) == before
    raw = spark.read.json(f"{base}/raw", schema="event_id string").count()
    accepted = rows.where(F.col("insert_id").isNotNull() & (F.col("insert_id") != "")).count()
    assert raw <= accepted


def test_intake_rerun_writes_nothing_new(spark, tmp_path):
    screened = screen(table(spark, "gateway_intake"))
    lake, quarantine = str(tmp_path / "lake"), str(tmp_path / "q")
    land_intake(spark, screened, lake, quarantine)
    before = bag(spark.read.parquet(lake))
    land_intake(spark, screened, lake, quarantine)
    assert bag(spark.read.parquet(lake)) == before
    assert spark.read.parquet(quarantine).where(F.col("reason").isNull()).count() == 0


def test_event_batches_rerun(spark, tmp_path):
    rows = table(spark, "lake_events").select("event_id", "name", "user_id", "received_at", "dt")
    path = str(tmp_path / "wh")
    inserted = load_event_batches(spark, rows, path)
    total = spark.read.parquet(path).count()
    assert sum(inserted.values()) == total == rows.select("event_id").distinct().count()
    again = load_event_batches(spark, rows, path)
    assert sum(again.values()) == 0 and spark.read.parquet(path).count() == total


def test_warehouse_is_not_shuffled_for_a_batch(spark, tmp_path):
    path, order = str(tmp_path / "it's a warehouse"), [F.col("at").asc()]

    def batch(*rows):
        return spark.createDataFrame(rows, "id string, at int")
    assert load_batch(spark, path, batch(("a", 2), ("a", 1), ("b", 1)), "id", order, "day", 1, buckets=3) == 2
    assert load_batch(spark, path, batch(("b", 0), ("c", 5)), "id", order, "day", 2) == 1
    name = bucketed_table(spark, path, spark.read.parquet(path).schema, "id")
    spark.sql(f"DROP TABLE {name}")  # as in a new session: the files stay
    assert load_batch(spark, path, batch(("c", 0), ("d", 5)), "id", order, "day", 3) == 1
    assert bag(spark.read.parquet(path)) == [("a", 1, 1), ("b", 1, 1), ("c", 5, 2), ("d", 5, 3)]

    plan = new_rows(batch(("a", 1)), spark.table(name), "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan and "BroadcastExchange" not in plan


def test_backfill_twice_and_concurrently(spark, tmp_path):
    promos, prices, assigned = table(spark, "promotions"), table(spark, "catalog_prices"), table(spark, "promo_assignments")
    root = str(tmp_path / "assign")
    first = backfill(spark, promos, prices, assigned, root)
    assert first > 0
    assert backfill(spark, promos, prices, assigned, root) == 0
    root2 = str(tmp_path / "assign2")
    results = []
    threads = [threading.Thread(target=lambda: results.append(backfill(spark, promos, prices, assigned, root2)))
               for _ in range(2)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    pairs = read_assignments(spark, root2)
    assert pairs.count() == pairs.distinct().count() == first
    assert max(results) == first  # both may write the same pairs; reading gives each once


def test_upsert_resumes_after_stop(spark, tmp_path):
    dump, landed = table(spark, "order_dump"), land_changes(table(spark, "change_records"))
    from tidemark.functions.calendar import local_day
    days = sorted(r[0] for r in landed.select(local_day("commit_ts")).distinct().collect())
    root = str(tmp_path / "state")
    upsert_order_state(spark, dump, landed.where(local_day("commit_ts") <= F.lit(days[1])), root, bucket_width=50)
    final = upsert_order_state(spark, dump, landed, root, bucket_width=50)
    fresh = upsert_order_state(spark, dump, landed, str(tmp_path / "fresh"), bucket_width=50)
    assert bag(read_order_state(spark, final)) == bag(read_order_state(spark, fresh))
    applied = spark.read.parquet(f"{root}/_applied")
    assert applied.count() == applied.distinct().count() == len(days)
    want = current_from(union_dump_and_changes(dump, landed))
    assert bag(read_order_state(spark, final).select(*want.columns)) == bag(want)


def test_summary_rebuild_replaces(spark, tmp_path):
    rows = table(spark, "lake_events")
    path = str(tmp_path / "summary")
    build_summary(rows, path)
    build_summary(rows, path)
    stored = spark.read.parquet(path)
    assert stored.agg(F.sum("events")).first()[0] == rows.count()


def test_converted_json_layouts_are_compressed_and_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake, "ROWS_PER_PACKED_FILE", 100, raising=False)
    rows = table(spark, "lake_events")
    paths = convert_layouts(spark, rows, str(tmp_path))
    for layout in ("json_flat", "json_by_day"):
        back = read_layout(spark, paths[layout], layout)
        assert bag(back.select(rows.columns).na.fill("")) == bag(rows.na.fill(""))
        plain = write_layout(rows, str(tmp_path / f"plain_{layout}"), layout)
        size = {path: files_by_prefix(spark, path, "*.json*").agg(F.sum("bytes")).first()[0] for path in (paths[layout], plain)}
        assert size[paths[layout]] < size[plain] / 2
        assert back.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0] <= 100


def test_day_rewrite_replaces_only_that_day(spark, tmp_path):
    rows = table(spark, "lake_events")
    path = write_layout(rows, str(tmp_path / "by_day"), "parquet_by_day")
    day = rows.agg(F.min("dt")).first()[0]
    write_layout(rows.where(F.col("dt") == F.lit(day)).limit(3), path, "parquet_by_day")
    back = spark.read.parquet(path)
    assert back.where(F.col("dt") == F.lit(day)).count() == 3
    assert back.where(F.col("dt") != F.lit(day)).count() == rows.where(F.col("dt") != F.lit(day)).count()


def test_compaction_bounds_files(spark, tmp_path):
    rows = table(spark, "lake_events")
    path = str(tmp_path / "compact")
    rewrite_days(rows, path, 4)
    rewrite_days(rows, path, 4)
    back = spark.read.parquet(path)
    files = back.groupBy("dt").agg(F.count_distinct(F.col("_metadata.file_path")).alias("n"))
    assert files.agg(F.max("n")).first()[0] <= 4
    cols = rows.columns
    assert bag(back.select(*cols)) == bag(rows.select(*cols))


def test_hourly_appends_never_overwrite(spark, tmp_path):
    rows = table(spark, "lake_events").drop("dt")
    path = str(tmp_path / "raw")
    append_hourly(rows, path)
    append_hourly(rows, path)
    assert spark.read.json(path, schema="event_id string").count() == 2 * rows.count()


def test_snapshot_export_replaces_label(spark, tmp_path):
    current = current_from(union_dump_and_changes(table(spark, "order_dump"),
                                                  land_changes(table(spark, "change_records"))))
    out = str(tmp_path / "exports")
    path = export_snapshot(current, out, max_rows_per_file=20)
    export_snapshot(current, out, max_rows_per_file=20)
    back = spark.read.parquet(path)
    assert back.count() == current.count()
    per_file = back.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    assert per_file <= 20


def test_drift_reads(spark, tmp_path):
    old = spark.createDataFrame([("a", 10, "5"), ("b", 20, "6")], "event_id string, duration_ms long, amount string")
    new = spark.createDataFrame([("c", 30, 7), ("d", None, None)], "event_id string, dwell_ms long, amount long")
    p1, p2 = str(tmp_path / "g1"), str(tmp_path / "g2")
    old.write.parquet(p1)
    new.write.parquet(p2)
    with pytest.raises(SchemaMismatch):
        read_strict(spark, [p1, p2])
    renamed = str(tmp_path / "g3")
    new.drop("amount").write.parquet(renamed)
    old_only = str(tmp_path / "g4")
    old.drop("amount").write.parquet(old_only)
    aliased = read_with_aliases(spark, [old_only, renamed], {"duration_ms": ["dwell_ms"]})
    assert {r["event_id"]: r["duration_ms"] for r in aliased.collect()} == {"a": 10, "b": 20, "c": 30, "d": None}
    retyped = read_retyped(spark, [p1, p2], "amount", "long")
    assert sorted(r["amount"] for r in retyped.collect() if r["amount"] is not None) == [5, 6, 7]


def test_csv_short_lines_counted(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text("id,user_id,sku,qty,amount,status,created_at\n"
                    "1,u1,SKU-1,2,100,PAID,2026-09-01T00:00:00Z\n"
                    "2,u2,SKU-2\n"
                    "3,u3,SKU-3,1,x,PAID,2026-09-01T00:00:00Z,extra\n")
    load = load_csv_orders(spark, [str(path)])
    rows = {r["id"]: r for r in load.orders.collect()}
    assert set(rows) == {1, 3} and rows[3]["amount"] is None and rows[1]["qty"] == 2
    assert load.counts.get["short_lines"] == 1


def test_summary_lookup_equals_raw_count(spark, tmp_path):
    from tidemark.plans.events import summary_lookup
    rows = table(spark, "lake_events")
    path = build_summary(rows, str(tmp_path / "summary"))
    for r in rows.groupBy("dt", "name").count().collect():
        hit = summary_lookup(spark, path, r["dt"], r["name"]).collect()
        assert len(hit) == 1 and hit[0]["events"] == r["count"]


def test_one_day_scan_reads_one_folder_and_three_columns(spark, tmp_path):
    from tidemark.plans.lake import scan_one_day
    rows = table(spark, "lake_events")
    path = write_layout(rows, str(tmp_path / "by_day"), "parquet_by_day")
    day = rows.agg(F.max("dt")).first()[0]
    df = scan_one_day(spark, path, day)
    assert df.first()["rows"] == rows.where(F.col("dt") == F.lit(day)).count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert set(read.split(",")) == {"name:string", "amount:bigint", "user_id:string"}
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_resend_merge_keyed_and_unkeyed(spark):
    from tidemark.plans.reconcile import merge_resend, resend_effect
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "event_id string, v int")
    resend = spark.createDataFrame([("a", 1), ("c", 3)], "event_id string, v int")
    assert sorted(r["event_id"] for r in merge_resend(stored, resend, keyed=True).collect()) == ["a", "b", "c"]
    assert merge_resend(stored, resend, keyed=False).count() == 4
    effect = {r["mode"]: (r["rows"], r["added"]) for r in resend_effect(stored, resend).collect()}
    assert effect == {"keyed": (3, 1), "unkeyed": (4, 2)}


def test_change_append_lands_each_seq_once(spark, tmp_path):
    from tidemark.plans.orders import append_changes
    changes = table(spark, "change_records")
    folder = str(tmp_path / "changes")
    first = append_changes(spark, changes, folder)
    assert first == land_changes(changes).count() > 0
    assert append_changes(spark, changes, folder) == 0
    landed = spark.read.parquet(folder)
    assert landed.count() == landed.select("seq").distinct().count() == first


def test_publish_policy_is_checked():
    from tidemark.plans.outbox import PUBLISH_POLICY, check_policy
    check_policy(PUBLISH_POLICY)
    with pytest.raises(ValueError):
        check_policy({"A": {"publishers": [], "queue": "a"}})
    with pytest.raises(ValueError):
        check_policy({"A": {"publishers": ["x"], "queue": "q"}, "B": {"publishers": ["y"], "queue": "q"}})


def test_hourly_sink_gives_back_whole_rows(spark, tmp_path):
    from tidemark.sources.lake import append_hourly, read_hourly
    rows = table(spark, "lake_events")
    path = append_hourly(rows, str(tmp_path / "raw"))
    assert bag(read_hourly(spark, path, rows.schema)) == bag(rows)


def test_late_records_of_an_applied_day_are_applied(spark, tmp_path):
    dump, landed = table(spark, "order_dump"), land_changes(table(spark, "change_records"))
    middle = landed.approxQuantile("seq", [0.5], 0)[0]
    root = str(tmp_path / "state")
    upsert_order_state(spark, dump, landed.where(F.col("seq") <= middle), root, bucket_width=50)
    final = read_order_state(spark, upsert_order_state(spark, dump, landed, root, bucket_width=50))
    want = current_from(union_dump_and_changes(dump, landed))
    assert bag(final.select(*want.columns)) == bag(want)


def test_first_load_can_be_repeated_after_it_was_cut_off(spark, tmp_path):
    from tidemark.sources.tables import read_if_exists
    (tmp_path / "table" / "_temporary").mkdir(parents=True)
    assert read_if_exists(spark, str(tmp_path / "table")) is None
