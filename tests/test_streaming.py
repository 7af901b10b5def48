"""Streaming jobs over small file streams built here: restarts, replays and caps."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.streaming import jobs
from tidemark.streaming.jobs import DRAIN

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 9, 12, 3, 0, tzinfo=UTC)
EVENTS = "event_id string, name string, received_at timestamp, dt date"


def add_file(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def assert_same_rows(got, want):
    got = got.select(want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_key_counts_as_new_only_in_its_first_batch(spark, tmp_path):
    """A key seen by a later clock than the batch's own is known, though its earliest time is the batch's."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    schema = "_row struct<event_id: string>, _first_seen timestamp, _last_seen timestamp, _batch timestamp"
    add_file(spark, [(("new",), at(5), at(5), at(5)), (("clock set back",), at(5), at(9), at(5)),
                     (("known",), at(1), at(5), at(5))], schema, src)
    query = jobs.write_first_rows(jobs.file_stream(spark, src, schema), out, str(tmp_path / "ckpt"), DRAIN)
    jobs.drain(query)
    assert [r["event_id"] for r in spark.read.parquet(out).collect()] == ["new"]


def test_dedupe_survives_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_file(spark, [("a", "purchase", at(1), None), ("b", "item_view", at(2), None), ("a", "purchase", at(3), None)],
             EVENTS, src)
    jobs.drain(jobs.dedupe_events(jobs.file_stream(spark, src, EVENTS), out, ckpt, trigger=DRAIN))
    add_file(spark, [("a", "purchase", at(4), None), ("c", "cart_add", at(5), None)], EVENTS, src)
    jobs.drain(jobs.dedupe_events(jobs.file_stream(spark, src, EVENTS), out, ckpt, trigger=DRAIN))
    got = sorted((r["event_id"], r["received_at"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", at(1).replace(tzinfo=None)), ("b", at(2).replace(tzinfo=None)),
                   ("c", at(5).replace(tzinfo=None))]


def test_landing_caps_file_size(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    filed = [None, dt.date(2026, 9, 11)]  # made up: days that differ from the local day of receipt
    add_file(spark, [(f"e{i}", "x", at(i * 600), filed[i % 2]) for i in range(50)], EVENTS, src)
    jobs.drain(jobs.land_by_local_day(jobs.file_stream(spark, src, EVENTS), out, ckpt, trigger=DRAIN,
                                      max_rows_per_file=10))
    back = spark.read.parquet(out)
    assert back.count() == 50
    assert_same_rows(jobs.as_received(back), spark.read.parquet(src))
    assert back.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0] <= 10


def test_bounded_intake_caps_rows_per_trigger(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for f in range(5):
        add_file(spark, [(f"e{f}-{i}", "x", at(i), None) for i in range(10)], EVENTS, src)
    schema = spark.read.parquet(src).schema
    query = jobs.drain(jobs.bounded_intake(spark, src, schema, out, ckpt, rows_per_file=10,
                                           max_rows_per_trigger=20, trigger=DRAIN))
    sizes = [p["numInputRows"] for p in query.recentProgress]
    assert max(sizes) <= 20 and sum(sizes) == 50
    assert spark.read.parquet(out).count() == 50


def test_bounded_intake_keeps_its_logs_short(spark, tmp_path, monkeypatch):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    monkeypatch.setattr(jobs, "SHORT_LOGS", dict.fromkeys(getattr(jobs, "SHORT_LOGS", {}), "0s"), raising=False)
    spark.range(0, 14, 1, 14).write.parquet(src)
    spark.conf.set("spark.sql.streaming.minBatchesToRetain", "2")
    try:
        jobs.drain(jobs.bounded_intake(spark, src, "id long", out, ckpt, rows_per_file=1, max_rows_per_trigger=1,
                                       trigger=DRAIN))
    finally:
        spark.conf.unset("spark.sql.streaming.minBatchesToRetain")
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == list(range(14))
    for log in (tmp_path / "ckpt/sources/0", tmp_path / "out/_spark_metadata"):
        names = {f.name for f in log.iterdir() if not f.name.startswith(".")}
        assert "13" in names and len(names) <= 6


def test_dual_write_counts_tool_failure(spark, tmp_path):
    src = str(tmp_path / "src")
    add_file(spark, [("a", "purchase", at(1), None), ("b", "banner", at(2), None)], EVENTS, src)

    def broken(rows, folder):
        raise RuntimeError("tool unavailable")

    paths = {k: str(tmp_path / k) for k in ["lake", "tool", "failures", "ckpt"]}
    jobs.drain(jobs.dual_write(jobs.file_stream(spark, src, EVENTS), paths["lake"], paths["tool"],
                               paths["failures"], paths["ckpt"], tool_writer=broken, trigger=DRAIN))
    assert_same_rows(jobs.as_received(spark.read.parquet(paths["lake"])), spark.read.parquet(src))
    assert spark.read.parquet(paths["failures"]).count() == 1


def test_dual_write_counts_a_tool_that_cannot_be_read(spark, tmp_path):
    src = str(tmp_path / "src")
    paths = {k: str(tmp_path / k) for k in ["lake", "tool", "failures", "ckpt"]}
    add_file(spark, [("a", "purchase", at(1), None)], EVENTS, src)

    def run():
        jobs.drain(jobs.dual_write(jobs.file_stream(spark, src, EVENTS), paths["lake"], paths["tool"],
                                   paths["failures"], paths["ckpt"], trigger=DRAIN))
    run()
    # A deliberately damaged file in the tool's store, made for this test.
    damaged = tmp_path / "tool" / "batch=99"
    damaged.mkdir()
    (damaged / "part.parquet").write_bytes(b"not parquet")
    add_file(spark, [("b", "purchase", at(2), None)], EVENTS, src)
    run()
    assert spark.read.parquet(paths["lake"]).count() == 2
    assert spark.read.parquet(paths["failures"]).count() == 1


CHANGES = ("seq long, table_name string, op string, "
           "after struct<order_id long, user_id string, status string, amount int, created_at timestamp, "
           "updated_at timestamp>")


def change(seq, order_id, op="insert", table="shop.orders"):
    return (seq, table, op, (order_id, "u1", "PAID", 100 * order_id, at(seq), at(seq)))


def test_relay_once_per_order_across_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_file(spark, [change(1, 1), change(2, 2), change(1, 1), change(3, 9, table="shop.other")], CHANGES, src)
    jobs.drain(jobs.relay_order_inserts(jobs.file_stream(spark, src, CHANGES), out, ckpt, trigger=DRAIN))
    add_file(spark, [change(2, 2), change(4, 3), change(5, 1, op="update")], CHANGES, src)
    jobs.drain(jobs.relay_order_inserts(jobs.file_stream(spark, src, CHANGES), out, ckpt, trigger=DRAIN))
    messages = spark.read.parquet(out)
    assert sorted(r["key"] for r in messages.collect()) == ["1", "2", "3"]
    decoded = jobs.decode_messages(messages.select("key", "value"))
    assert {r["order_id"]: r["amount"] for r in decoded.collect()} == {1: 100, 2: 200, 3: 300}


def test_consumer_replay_gives_same_rows(spark, tmp_path):
    topic = str(tmp_path / "topic")
    add_file(spark, [("1", '{"orderId":1,"userId":"u","status":"PAID","amount":5,"createdAt":"2026-09-01T00:00:00Z"}'),
                     ("2", None)], "key string, value string", topic)
    outs = []
    for run in ("first", "replay"):
        out = str(tmp_path / run)
        jobs.drain(jobs.consume_messages(jobs.file_stream(spark, topic, "key string, value string"), out,
                                         str(tmp_path / f"{run}-ckpt"), trigger=DRAIN))
        outs.append(sorted(tuple(r) for r in spark.read.parquet(out).collect()))
    assert outs[0] == outs[1] and len(outs[0]) == 1


INTAKE = ("request_id long, seq int, request_at timestamp, device_id string, user_agent string, origin string, "
          "insert_id string, event_type string, source_app string, producer_type string, occurred_at string, "
          "received_at string, schema_version string, payload string")


def test_quota_state_survives_restart(spark, tmp_path):
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    events, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")

    def rows(lo, hi):
        return [(i, 0, at(i), "dev", "Mozilla", "https://example.com", "fa9bde5d-fbab-45ea-b6c7-d55d0cb7b192",
                 "view", "web", "client", "2026-09-12T03:00:00Z", None, "2", "{}") for i in range(lo, hi)]
    add_file(spark, rows(0, 80), INTAKE, src)
    jobs.drain(jobs.gateway_quota(jobs.file_stream(spark, src, INTAKE), events, quarantine, ckpt, trigger=DRAIN))
    add_file(spark, rows(80, 150), INTAKE, src)
    jobs.drain(jobs.gateway_quota(jobs.file_stream(spark, src, INTAKE), events, quarantine, ckpt, trigger=DRAIN))
    assert spark.read.parquet(events).count() == 100
    q = spark.read.parquet(quarantine)
    assert q.count() == 50 and q.where(F.col("reason") == "quota").count() == 50


def test_relay_times_are_utc_in_any_session_zone(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_file(spark, [change(1, 1)], CHANGES, src)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        jobs.drain(jobs.relay_order_inserts(jobs.file_stream(spark, src, CHANGES), out, ckpt, trigger=DRAIN))
        value = spark.read.parquet(out).first()["value"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert '"createdAt":"2026-09-12T03:00:01.000000Z"' in value


FULL_CHANGES = ("seq long, commit_ts timestamp, table_name string, op string, "
                "before struct<order_id long, user_id string, status string, amount int, created_at timestamp, "
                "updated_at timestamp>, "
                "after struct<order_id long, user_id string, status string, amount int, created_at timestamp, "
                "updated_at timestamp>")


def full_change(seq, order_id, op, status="PAID", updated=None, table="shop.orders"):
    image = (order_id, "u1", status, 10 * order_id, at(0), at(updated if updated is not None else seq))
    return (seq, at(seq), table, op, image if op != "insert" else None, image if op != "delete" else None)


def test_change_landing_resumes_without_gaps_or_repeats(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_file(spark, [full_change(1, 1, "insert"), full_change(2, 2, "insert"), full_change(2, 2, "insert")],
             FULL_CHANGES, src)
    jobs.drain(jobs.land_change_stream(jobs.file_stream(spark, src, FULL_CHANGES), out, ckpt, trigger=DRAIN))
    add_file(spark, [full_change(2, 2, "insert"), full_change(3, 1, "update", "CANCELLED"),
                     full_change(4, 2, "delete"), full_change(5, 9, "insert", table="shop.other")], FULL_CHANGES, src)
    jobs.drain(jobs.land_change_stream(jobs.file_stream(spark, src, FULL_CHANGES), out, ckpt, trigger=DRAIN))
    landed = {r["seq"]: (r["op"], r["order_id"], r["deleted"]) for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).count() == len(landed) == 4
    assert landed[4] == ("delete", 2, True) and landed[3] == ("update", 1, False)


def test_order_state_survives_restart(spark, tmp_path):
    dump_rows = [(o, "u1", "PAID", 10 * o, at(0), at(0), False) for o in (1, 2, 3)]
    dump_schema = ("order_id long, user_id string, status string, amount int, created_at timestamp, "
                   "updated_at timestamp, deleted boolean")
    dump_src, src = str(tmp_path / "dump"), str(tmp_path / "src")
    add_file(spark, dump_rows, dump_schema, dump_src)
    add_file(spark, [full_change(5, 1, "update", "CANCELLED"), full_change(6, 4, "insert")], FULL_CHANGES, src)
    paths = {k: str(tmp_path / k) for k in ["updates", "ckpt"]}

    def run():
        dump = spark.read.parquet(dump_src)
        changes = jobs.file_stream(spark, src, FULL_CHANGES)
        jobs.drain(jobs.keep_order_state(dump, changes, paths["updates"], paths["ckpt"], trigger=DRAIN))
    run()
    add_file(spark, [full_change(7, 2, "delete"), full_change(8, 1, "update", "PAID", updated=1)], FULL_CHANGES, src)
    run()
    state = {r["order_id"]: r["status"] for r in jobs.current_order_state(spark, paths["updates"]).collect()}
    assert state == {1: "CANCELLED", 3: "PAID", 4: "PAID"}


def test_landing_restart_loses_and_repeats_nothing(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_file(spark, [(f"e{i}", "x", at(i * 60), None) for i in range(30)], EVENTS, src)
    jobs.drain(jobs.land_by_local_day(jobs.file_stream(spark, src, EVENTS, 1), out, ckpt, trigger=DRAIN))
    add_file(spark, [(f"f{i}", "x", at(i * 60), None) for i in range(20)], EVENTS, src)
    add_file(spark, [("e0", "x", at(0), None)], EVENTS, src)
    jobs.drain(jobs.land_by_local_day(jobs.file_stream(spark, src, EVENTS, 1), out, ckpt, trigger=DRAIN))
    back = spark.read.parquet(out)
    assert back.count() == 51
    assert back.where(F.col("event_id") == "e0").count() == 2


def test_dual_write_replayed_batch_writes_nothing_twice(spark, tmp_path):
    import os
    src = str(tmp_path / "src")
    add_file(spark, [("a", "purchase", at(1), None), ("a", "purchase", at(2), None), ("b", "banner", at(3), None)],
             EVENTS, src)
    paths = {k: str(tmp_path / k) for k in ["lake", "tool", "failures", "ckpt"]}

    def run():
        jobs.drain(jobs.dual_write(jobs.file_stream(spark, src, EVENTS), paths["lake"], paths["tool"],
                                   paths["failures"], paths["ckpt"], trigger=DRAIN))
    run()
    before = (spark.read.parquet(paths["lake"]).count(), spark.read.parquet(paths["tool"]).count())
    # Forget that batch 0 committed (a checkpoint this test made), so the restart replays it.
    for name in ("0", ".0.crc"):
        marker = os.path.join(paths["ckpt"], "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    run()
    after = (spark.read.parquet(paths["lake"]).count(), spark.read.parquet(paths["tool"]).count())
    assert before == after == (3, 1)


def test_dedupe_replayed_batch_writes_nothing_twice(spark, tmp_path):
    import os
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    add_file(spark, [("a", "x", at(1), None), ("a", "x", at(2), None), ("b", "y", at(3), None)], EVENTS, src)
    jobs.drain(jobs.dedupe_events(jobs.file_stream(spark, src, EVENTS), out, ckpt, trigger=DRAIN))
    # Forget that batch 0 committed (a checkpoint this test made), so the restart replays it.
    for name in ("0", ".0.crc"):
        marker = os.path.join(ckpt, "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    jobs.drain(jobs.dedupe_events(jobs.file_stream(spark, src, EVENTS), out, ckpt, trigger=DRAIN))
    got = sorted((r["event_id"], r["received_at"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", at(1).replace(tzinfo=None)), ("b", at(3).replace(tzinfo=None))]


def test_quota_replayed_batch_counts_once(spark, tmp_path):
    import os
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    events, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    rows = [(i, 0, at(i), "dev", "Mozilla", "https://example.com", "fa9bde5d-fbab-45ea-b6c7-d55d0cb7b192",
             "view", "web", "client", "2026-09-12T03:00:00Z", None, "2", "{}") for i in range(120)]
    add_file(spark, rows, INTAKE, src)

    def run():
        jobs.drain(jobs.gateway_quota(jobs.file_stream(spark, src, INTAKE), events, quarantine, ckpt, trigger=DRAIN))
    run()
    # Forget that batch 0 committed (a checkpoint this test made), so the restart replays it.
    for name in ("0", ".0.crc"):
        marker = os.path.join(ckpt, "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    run()
    accepted, refused = spark.read.parquet(events), spark.read.parquet(quarantine)
    assert (accepted.count(), refused.count()) == (100, 20)
    assert_same_rows(accepted.unionByName(refused), spark.read.parquet(src).withColumn(
        "accepted", F.col("request_id") < 100).withColumn("reason", F.when(F.col("request_id") >= 100, "quota")))


def test_order_state_replayed_batch_gives_same_state(spark, tmp_path):
    import os
    dump_schema = ("order_id long, user_id string, status string, amount int, created_at timestamp, "
                   "updated_at timestamp, deleted boolean")
    dump_src, src = str(tmp_path / "dump"), str(tmp_path / "src")
    add_file(spark, [(o, "u1", "PAID", 10 * o, at(0), at(0), False) for o in (1, 2)], dump_schema, dump_src)
    add_file(spark, [full_change(5, 1, "update", "CANCELLED"), full_change(6, 2, "delete", updated=0)],
             FULL_CHANGES, src)
    updates, ckpt = str(tmp_path / "updates"), str(tmp_path / "ckpt")

    def run():
        jobs.drain(jobs.keep_order_state(spark.read.parquet(dump_src),
                                         jobs.file_stream(spark, src, FULL_CHANGES), updates, ckpt, trigger=DRAIN))
    run()
    first = sorted(map(tuple, jobs.current_order_state(spark, updates).collect()))
    # Forget that batch 0 committed (a checkpoint this test made), so the restart replays it.
    for name in ("0", ".0.crc"):
        marker = os.path.join(ckpt, "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    run()
    again = sorted(map(tuple, jobs.current_order_state(spark, updates).collect()))
    assert first == again and [r[0] for r in again] == [1] and again[0][2] == "CANCELLED"
