"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["lake_events", "gateway_intake", "order_dump", "change_records", "promotions", "payments",
          "catalog_prices", "promo_assignments", "app_clients", "feature_rules", "outbox",
          "delivery_attempts"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``) or of the odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):  # Decimal
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def assert_same_bag(left, right, label=""):
    lc, rc = Counter(left), Counter(right)
    if lc != rc:
        only_l = list((lc - rc).elements())[:5]
        only_r = list((rc - lc).elements())[:5]
        raise AssertionError(f"{label}: {len(left)} vs {len(right)} rows; "
                             f"only in Spark {only_l}; only in SQL {only_r}")
