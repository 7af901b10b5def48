"""Column helpers on small rows built here, including boundary values."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.calendar import local_day, millis_between, utc_day, utc_hour
from tidemark.functions.keys import dedup_key, percent_encode
from tidemark.functions.text import (is_json_number, is_uuid_v4, json_number_as_int, parse_instant,
                                     utf16_length)

UTC = dt.timezone.utc


def one_column(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_local_day_boundary(spark):
    df = one_column(spark, [dt.datetime(2026, 9, 16, 14, 59, 59, tzinfo=UTC),
                            dt.datetime(2026, 9, 16, 15, 0, 0, tzinfo=UTC),
                            dt.datetime(1969, 12, 31, 23, 0, 0, tzinfo=UTC), None], "timestamp")
    got = [tuple(r) for r in df.select(local_day("v"), utc_day("v"), utc_hour("v")).collect()]
    assert got[0] == (dt.date(2026, 9, 16), dt.date(2026, 9, 16), 14)
    assert got[1] == (dt.date(2026, 9, 17), dt.date(2026, 9, 16), 15)
    assert got[2] == (dt.date(1970, 1, 1), dt.date(1969, 12, 31), 23)
    assert got[3] == (None, None, None)


def test_local_day_ignores_session_zone(spark):
    df = one_column(spark, [dt.datetime(2026, 9, 16, 15, 0, 0, tzinfo=UTC)], "timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(local_day("v")).first()[0] == dt.date(2026, 9, 17)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_millis_round_toward_zero(spark):
    base = dt.datetime(2026, 9, 1, tzinfo=UTC)
    rows = [(base + dt.timedelta(microseconds=1999), base), (base, base + dt.timedelta(microseconds=1999))]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    assert [r[0] for r in df.select(millis_between("a", "b")).collect()] == [1, -1]


def test_dedup_key(spark):
    df = spark.createDataFrame([("T", "a:b", None), ("T", "a", "b"), ("T", "x" * 200, None),
                                ("T", "한 글!'()~*", None), ("T", None, None)], "t string, p1 string, p2 string")
    got = [tuple(r[0]) for r in df.select(dedup_key("t", [F.col("p1"), F.col("p2")]).alias("k")).collect()]
    assert got[0] == ("T:a%3Ab:null", None)
    assert got[1] == ("T:a:b", None)
    assert got[0][0] != got[1][0]
    assert got[2] == (None, "too_long")
    assert got[3][0] == "T:%ED%95%9C%20%EA%B8%80!'()~*:null"
    assert got[4][0] == "T:null:null"
    plus = one_column(spark, ["a+b c"], "string").select(percent_encode("v")).first()[0]
    assert plus == "a%2Bb%20c"


def test_text_checks(spark):
    uuids = ["fa9bde5d-fbab-45ea-b6c7-d55d0cb7b192", "FA9BDE5D-FBAB-45EA-B6C7-D55D0CB7B192",
             "fa9bde5d-fbab-35ea-b6c7-d55d0cb7b192", "fa9bde5dfbab45eab6c7d55d0cb7b192",
             " fa9bde5d-fbab-45ea-b6c7-d55d0cb7b192", "fa9bde5d-fbab-45ea-c6c7-d55d0cb7b192", "", None]
    got = [r[0] for r in one_column(spark, uuids, "string").select(is_uuid_v4("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False]
    nums = ["2", "2.0", '"2"', "-1e3", "02", " 2", None, "2."]
    got = [r[0] for r in one_column(spark, nums, "string").select(is_json_number("v")).collect()]
    assert got == [True, True, False, True, False, False, False, False]
    ints = [r[0] for r in one_column(spark, nums, "string").select(json_number_as_int("v")).collect()]
    assert ints[:4] == [2, 2, None, -1000]
    times = ["2026-09-13T04:37:58+09:00", "2026-09-12T19:37:58.5Z", "2026-09-13", "2026-09-13 04:37:58",
             "not a time", "", None, "2026-13-40T00:00:00Z"]
    got = [r[0] for r in one_column(spark, times, "string").select(parse_instant("v")).collect()]
    assert got[0] == dt.datetime(2026, 9, 12, 19, 37, 58)
    assert got[1] == dt.datetime(2026, 9, 12, 19, 37, 58, 500000)
    assert got[2:] == [None] * 6
    units = [r[0] for r in one_column(spark, ["abc", "한글", "a😀", None], "string").select(utf16_length("v")).collect()]
    assert units == [3, 2, 3, None]


def test_payload_amount_types(spark):
    from tidemark.plans.events import payload_amount
    payloads = ['{"amount":123}', '{"amount":"456"}', '{"amount":"-5"}', '{"amount":-7}', '{"amount":12.5}',
                '{"amount":1200.0}', '{"x":1}', '{bad', None, '{"amount":null}', '{"amount":"12a"}']
    got = [r[0] for r in one_column(spark, payloads, "string").select(payload_amount(F.col("v"))).collect()]
    assert got == [123, 456, None, -7, None, 1200, None, None, None, None, None]
