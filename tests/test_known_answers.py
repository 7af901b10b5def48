"""Known answers for small inputs built here."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.calendar import utc_day
from tidemark.operators.quota import with_quota
from tidemark.plans.budget import eligible_pairs
from tidemark.plans.events import item_metric
from tidemark.plans.gateway import quota_usage, screen, strict_reason, traffic_reason
from tidemark.plans.lake import local_day_rows

UTC = dt.timezone.utc
GOOD_ID = "fa9bde5d-fbab-45ea-b6c7-d55d0cb7b192"
INTAKE = ("request_id long, seq int, request_at timestamp, device_id string, user_agent string, origin string, "
          "insert_id string, event_type string, source_app string, producer_type string, occurred_at string, "
          "received_at string, schema_version string, payload string")


def intake_row(i, insert_id=GOOD_ID, event_type="page_view", agent="Mozilla/5.0", origin="https://example.com",
               device="d1", at=dt.datetime(2026, 9, 12, 3, 0, tzinfo=UTC)):
    return (1000 + i, 0, at + dt.timedelta(seconds=i), device, agent, origin, insert_id, event_type, "web",
            "client", "2026-09-12T03:00:00Z", None, "2", "{}")


def test_local_day_forms_and_pruning(spark, tmp_path):
    day = dt.date(2026, 9, 12)
    local = [dt.datetime(2026, 9, 12, h, m, tzinfo=dt.timezone(dt.timedelta(hours=9))) for h, m in
             [(1, 10), (8, 59), (12, 0), (20, 45), (22, 5)]]
    far = [dt.datetime(2026, 9, d, 3, tzinfo=UTC) for d in (5, 8, 20)]
    df = spark.createDataFrame([(t.astimezone(UTC),) for t in local + far], "received_at timestamp")
    path = str(tmp_path / "lake")
    df.withColumn("dt", utc_day("received_at")).write.partitionBy("dt").parquet(path)
    counts = {form: local_day_rows(spark, path, day, form).count() for form in ["folder", "time", "both", "widened"]}
    assert counts == {"folder": 3, "time": 5, "both": 3, "widened": 5}
    assert folders_read(local_day_rows(spark, path, day, "widened")) == 2
    assert folders_read(local_day_rows(spark, path, day, "folder")) == 1
    assert folders_read(local_day_rows(spark, path, day, "time")) == 5


def folders_read(df):
    """Day folders the scan opened, from the scan's own metrics."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


def test_strict_validation_and_traffic(spark):
    rows = [intake_row(0, insert_id=GOOD_ID + "\n"), intake_row(1, event_type=""), intake_row(2), intake_row(3),
            intake_row(4, agent="AcmeCrawler 0.3"), intake_row(5, origin="https://shop.invalid")]
    df = spark.createDataFrame(rows, INTAKE)
    strict = [r[0] for r in df.orderBy("request_id").select(strict_reason()).collect()]
    assert strict[:4] == ["insert_id", "event_type", None, None]
    traffic = [r[0] for r in df.orderBy("request_id").select(traffic_reason()).collect()]
    assert traffic[4:] == ["bot", "origin"]
    screened = {r["request_id"]: r["reason"] for r in screen(df).collect()}
    assert screened[1004] == "bot" and screened[1005] == "origin"


def test_quota_with_one_used(spark):
    rows = [("d", i, True) for i in range(17)]
    df = spark.createDataFrame(rows, "dev string, t long, ok boolean")
    used = with_quota(df, "dev", ["t"], "ok", 7).where("t > 1")
    accepted = used.where(F.col("used") < 7).count()
    assert (accepted, used.count() - accepted) == (5, 10)


def test_gateway_quota_counts_only_accepted(spark):
    rows = [intake_row(i, insert_id=None if i % 5 == 0 else GOOD_ID) for i in range(150)]
    out = screen(spark.createDataFrame(rows, INTAKE), quota=100)
    reasons = {r["reason"]: r["n"] for r in out.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert reasons[None] == 100
    assert reasons["insert_id"] + reasons["quota"] == 50


def test_quota_starts_anew_each_minute(spark):
    rows = [intake_row(i) for i in [0, *range(10, 18), 60, 61]] + [intake_row(1, agent="AcmeCrawler 0.3")]
    r = quota_usage(spark.createDataFrame(rows, INTAKE), quota=4).collect()
    assert [tuple(x)[2:6] for x in r] == [(6, 5, 1, 1013)]


def test_item_metric_example(spark):
    rows = [("item_view", 1, '{"itemId": 42}')] * 2 + [("item_view", 2, '{"items": [42, 43]}')] * 3
    df = spark.createDataFrame([(dt.date(2026, 9, 12), *r) for r in rows],
                               "dt date, name string, schema_version int, payload string")
    r = item_metric(df).first()
    assert (r["rows"], r["with_item_id"], r["items"]) == (5, 2, 8)


def test_eligibility_example(spark):
    products = spark.createDataFrame([(i, 5000 + 10 * i) for i in range(2000)], "product_id long, price int")
    promos = spark.createDataFrame([(1, "eligibility", 10_000), (2, "budget", None)],
                                   "promo_id long, kind string, min_price int")
    assert eligible_pairs(promos, products).count() == 1500
