"""Order state from a full dump plus the database change log, and what is built on it.

The dump is a snapshot of the order table; change records are decoded log
entries (insert, update, delete) committed after it.  Landing turns change
records into order rows with a ``deleted`` flag; the union of dump and landed
rows, reduced to the newest row per order with tombstones dropped afterwards,
is the current order table.  Revenue, exports and audits read that table.

Ties: a delete keeps the old row's ``updated_at``, so ordering by time alone
can let a deleted order survive.  Rows are therefore ranked by ``updated_at``,
then log sequence (dump rows below every change), then ``deleted`` first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import local_day, millis_between, ts_literal, utc
from tidemark.operators.dedupe import first_per_key, top_per_key
from tidemark.operators.inversions import count_descending_pairs
from tidemark.operators.percentiles import rank_percentiles
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_if_exists, read_table

ORDER_COLUMNS = ["order_id", "user_id", "status", "amount", "created_at", "updated_at"]
ORDER_TABLE = "shop.orders"
UNION_COLUMNS = ORDER_COLUMNS + ["deleted", "dump_label", "exported_at", "seq", "op"]
CURRENT_LABEL = "orders-current"
BALANCE_FROM, BALANCE_DAYS = dt.date(2026, 9, 10), 7
DUMP_TIME = "2026-09-09T15:00:00Z"


# ---------------------------------------------------------------------------
# Building blocks (DataFrame -> DataFrame)

def order_images(changes: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """Order rows from change records: after image for insert/update, before image
    with ``deleted`` true for delete."""
    image = F.when(F.col("op") == "delete", F.col("before")).otherwise(F.col("after"))
    rows = (changes.where((F.col("table_name") == table) & F.col("op").isin("insert", "update", "delete"))
                   .select("seq", "commit_ts", "op", image.alias("_img")))
    return rows.select("seq", "commit_ts", "op", *[F.col(f"_img.{c}").alias(c) for c in ORDER_COLUMNS],
                       (F.col("op") == "delete").alias("deleted"))


def land_changes(changes: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """The order rows of change records.  Replayed records (same ``seq``) land once.

    Images are flattened before the dedupe so that it aggregates scalar
    columns (a hash aggregate) rather than structs.
    """
    return order_images(changes, table).dropDuplicates(["seq"])


def union_dump_and_changes(dump: DataFrame, landed: DataFrame) -> DataFrame:
    """Bag union by column name; columns absent on one side are null."""
    snapshot = dump.select(*ORDER_COLUMNS, "deleted", "dump_label", "exported_at")
    changes = landed.select(*ORDER_COLUMNS, "deleted", "seq", "op")
    return snapshot.unionByName(changes, allowMissingColumns=True).select(*UNION_COLUMNS)


def history_from(dump: DataFrame, landed: DataFrame) -> DataFrame:
    """Every state that each order had, with the time from and until which it held.

    The dump's row is an order's first version.  Each landed insert or update begins the
    next one when it was committed, and any landed row ends the one before.  So an order
    has at most one open version (``valid_to`` is null), and a deleted order has none.
    """
    first = dump_orders(dump).withColumn("valid_from", F.col("updated_at")).withColumn("deleted", F.lit(False))
    later = landed.where("order_id IS NOT NULL").select(*ORDER_COLUMNS, F.col("commit_ts").alias("valid_from"), "deleted", "seq")
    in_order = Window.partitionBy("order_id").orderBy(F.col("seq").asc_nulls_first())
    number = F.count_if(~F.col("deleted")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return first.unionByName(later, allowMissingColumns=True) \
        .select(*ORDER_COLUMNS, "deleted", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                number.cast("int").alias("version")) \
        .where("NOT deleted").select("order_id", "version", "user_id", "status", "amount", "valid_from", "valid_to")


def orders_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The orders that existed at a time, as they were then, from their history."""
    at = ts_literal(time)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def newest_rows(candidates: DataFrame) -> DataFrame:
    """Newest row per order (tombstones still present)."""
    return first_per_key(candidates, ["order_id"], [
        F.col("updated_at").desc(), F.col("seq").desc_nulls_last(), F.col("deleted").desc()])


def current_from(candidates: DataFrame) -> DataFrame:
    """Live orders: newest row per order, then tombstones dropped."""
    return newest_rows(candidates).where(~F.col("deleted")).select(*ORDER_COLUMNS)


def dump_orders(dump: DataFrame) -> DataFrame:
    """The dump alone as an order table, one row per order (export retries removed)."""
    return dump.dropDuplicates(["order_id"]).select(*ORDER_COLUMNS)


def checkout_viewers(events: DataFrame) -> DataFrame:
    """Distinct (folder day, user) pairs of checkout views; the busiest user adds one row a day."""
    return (events.where((F.col("name") == "checkout_view") & F.col("user_id").isNotNull())
                  .select("dt", "user_id").distinct())


def paid_per_user(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("status") == "PAID").groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_amount")))


def revenue_by_day(events: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per folder day: viewers, and for each named order source the count and sum of
    the viewers' PAID orders.

    Orders are aggregated per user first and the sources are joined to the
    viewers together, so the viewers are built and shuffled once.
    """
    days = events.select("dt").distinct()
    viewers = checkout_viewers(events)
    tagged = None
    for label, orders in sources.items():
        part = paid_per_user(orders).withColumn("_source", F.lit(label))
        tagged = part if tagged is None else tagged.unionByName(part)
    wide = []
    for label in sources:
        mine = F.col("_source") == label
        wide += [F.sum(F.when(mine, F.col("_orders"))).alias(f"{label}_orders"),
                 F.sum(F.when(mine, F.col("_amount"))).alias(f"{label}_amount")]
    if len(sources) == 1:
        label = next(iter(sources))
        paid = tagged.select("user_id", F.col("_orders").alias(f"{label}_orders"),
                             F.col("_amount").alias(f"{label}_amount"))
    else:
        paid = tagged.groupBy("user_id").agg(*wide)
    measures = [c for c in paid.columns if c != "user_id"]
    per_day = (viewers.join(paid, "user_id", "left").groupBy("dt")
                      .agg(F.count(F.lit(1)).alias("viewers"), *[F.sum(c).alias(c) for c in measures]))
    out = days.join(per_day, "dt", "left")
    return out.select("dt", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["viewers", *measures]])


def viewer_revenue_from(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per folder day: distinct checkout viewers, and count and sum of their PAID orders."""
    out = revenue_by_day(events, {"current": orders})
    return out.select("dt", "viewers", F.col("current_orders").alias("paid_orders"),
                      F.col("current_amount").alias("amount"))


def staleness_from(events: DataFrame, current: DataFrame, stale: DataFrame) -> DataFrame:
    out = revenue_by_day(events, {"stale": stale, "current": current})
    gap = F.col("stale_amount") - F.col("current_amount")
    return out.select("dt", "stale_orders", "current_orders", "stale_amount", "current_amount",
                      gap.alias("gap"),
                      F.when(F.col("current_amount") != 0,
                             F.lit(100.0) * gap.cast("double") / F.col("current_amount").cast("double"))
                       .alias("gap_pct"))


def incremental_from(current: DataFrame, since: dt.datetime) -> DataFrame:
    """Orders updated strictly after ``since``; deletes are invisible to a poll."""
    return (current.where(F.col("updated_at") > ts_literal(since))
                   .select(*ORDER_COLUMNS, F.lit(False).alias("deleted")))


def extraction_profile(source: str, rows: DataFrame) -> DataFrame:
    per_order = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"),
                                             F.count_if(F.col("deleted")).alias("_deletes"))
    return per_order.agg(
        F.lit(source).alias("source"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("_deletes"), F.lit(0)).cast("long").alias("deletes"),
        F.count_if((F.col("_rows") > 1) & F.col("order_id").isNotNull()).alias("multi_version"))


def apply_change_batch(state: DataFrame, batch: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """Merge one batch of landed changes into an order table.

    Within a batch only each order's last record (by ``seq``) matters: insert
    and update set the row to the after image, delete removes it, or, with
    ``keep_deletes``, leaves the row with ``deleted`` true.  Applying the same
    batch twice gives the same table.
    """
    last = first_per_key(batch, ["order_id"], [F.col("seq").desc()])
    keys = last.select(F.col("order_id").alias("_changed"))
    kept = state.join(keys, state["order_id"].eqNullSafe(keys["_changed"]), "left_anti")
    if keep_deletes:
        return kept.unionByName(last.select(*ORDER_COLUMNS, "deleted"))
    return kept.unionByName(last.where(~F.col("deleted")).select(*ORDER_COLUMNS))


# ---------------------------------------------------------------------------
# Writers

def export_snapshot(current: DataFrame, out_root: str, label: str = CURRENT_LABEL,
                    max_rows_per_file: int = 50_000) -> str:
    """Write the whole order table under ``label``, replacing that label's files."""
    path = f"{out_root.rstrip('/')}/{label}"
    (current.select(*ORDER_COLUMNS, F.lit(False).alias("deleted"), F.lit(label).alias("dump_label"))
            .write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).parquet(path))
    return path


def export_incremental(current: DataFrame, out_root: str, since: dt.datetime,
                       label: str = "orders-incremental") -> str:
    path = f"{out_root.rstrip('/')}/{label}"
    incremental_from(current, since).write.mode("overwrite").parquet(path)
    return path


STATE_BUCKET_WIDTH = 100_000


def _with_bucket(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("bucket", F.floor(F.col("order_id") / F.lit(width)).cast("long"))


def append_changes(spark: SparkSession, changes: DataFrame, folder: str) -> int:
    """Append landed change rows to ``folder``, skipping log sequences already there.

    A restart that re-reads records therefore lands no ``seq`` twice.  Returns
    the number of rows appended.
    """
    rows = land_changes(changes)
    held = read_if_exists(spark, folder)
    if held is not None:
        rows = rows.join(held.select("seq"), "seq", "left_anti")
    rows = rows.checkpoint(eager=True)
    appended = rows.count()
    rows.write.mode("append").parquet(folder)
    return appended


def upsert_order_state(spark: SparkSession, dump: DataFrame, landed: DataFrame, state_root: str,
                       bucket_width: int = STATE_BUCKET_WIDTH) -> str:
    """Apply landed changes to the order table one local day of commits at a time.

    The table lives at ``state_root/current``, partitioned into order-id ranges
    (``bucket``).  A day's batch rewrites only the ranges it touches: their rows
    are read with a semi-join on ``bucket`` (so other ranges are pruned),
    merged with the batch, staged, and swapped in with a dynamic partition
    overwrite.  Deleted orders stay as rows with ``deleted`` true, so a touched
    range is never empty; ``read_order_state`` hides them.  After each day the
    day and its last log sequence are recorded in ``state_root/_applied``; a later
    run applies the records of new days, and those of a recorded day that come after
    its sequence.  Applying a day twice gives the same table, so a stop half way through
    a swap is repaired by the rerun.  Returns the table path.
    """
    root = state_root.rstrip("/")
    current = f"{root}/current"
    applied = read_if_exists(spark, f"{root}/_applied")
    if applied is not None:
        done = applied.groupBy(F.col("batch_day").alias("_day")).agg(F.max("last_seq").alias("_seq"))
        landed = landed.join(done, local_day("commit_ts") == F.col("_day"), "left") \
                       .where("_seq IS NULL OR seq > _seq").drop("_day", "_seq")
    days = landed.groupBy(local_day("commit_ts").alias("d")).agg(F.max("seq")).orderBy("d").collect()
    start = _with_bucket(dump_orders(dump).withColumn("deleted", F.lit(False)), bucket_width)
    if applied is None and not _exists(spark, f"{root}/_initial"):
        start.write.mode("overwrite").partitionBy("bucket").parquet(current)
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(f"{root}/_initial")
    for day, day_seq in days:
        batch = _with_bucket(landed.where(local_day("commit_ts") == F.lit(day)), bucket_width)
        touched = batch.select(F.col("bucket").alias("_touched")).distinct()
        state = spark.read.schema(start.schema).parquet(current)
        state = state.join(touched, state["bucket"].eqNullSafe(touched["_touched"]), "left_semi")
        merged = _with_bucket(apply_change_batch(state.drop("bucket"), batch.drop("bucket"), keep_deletes=True),
                              bucket_width)
        staging = f"{root}/_staging/{day.isoformat()}"
        merged.write.mode("overwrite").partitionBy("bucket").parquet(staging)
        (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("bucket").parquet(current))
        spark.createDataFrame([(day, day_seq)], "batch_day date, last_seq long").write.mode("append").parquet(f"{root}/_applied")
    return current


def read_order_state(spark: SparkSession, path: str) -> DataFrame:
    """The live order table kept by ``upsert_order_state``."""
    return spark.read.parquet(path).where(~F.col("deleted")).select(*ORDER_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    return read_if_exists(spark, path) is not None



# ---------------------------------------------------------------------------
# Jobs over the input tables (spark, root) -> DataFrame

def landed_changes(spark: SparkSession, root: str) -> DataFrame:
    return land_changes(read_table(spark, root, "change_records"))


def union_candidates(spark: SparkSession, root: str) -> DataFrame:
    return union_dump_and_changes(read_table(spark, root, "order_dump"), landed_changes(spark, root))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    return current_from(union_candidates(spark, root))


def order_change_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the change log into a change folder and return what was landed."""
    folder = f"{scratch_dir(spark, 'order_change_landing')}/changes"
    append_changes(spark, read_table(spark, root, "change_records"), folder)
    return spark.read.parquet(folder)


def snapshot_change_union(spark: SparkSession, root: str) -> DataFrame:
    return union_candidates(spark, root)


def order_history_build(spark: SparkSession, root: str) -> DataFrame:
    path = f"{scratch_dir(spark, 'order_history_build')}/history"
    history_from(read_table(spark, root, "order_dump"), land_changes(read_table(spark, root, "change_records"))).write.parquet(path)
    return spark.read.parquet(path)


def order_current_state(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(spark, root)


def viewer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return viewer_revenue_from(read_table(spark, root, "lake_events"), current_orders(spark, root))


def snapshot_staleness(spark: SparkSession, root: str) -> DataFrame:
    return staleness_from(read_table(spark, root, "lake_events"), current_orders(spark, root),
                          dump_orders(read_table(spark, root, "order_dump")))


def order_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    path = export_snapshot(current_orders(spark, root), scratch_dir(spark, "order_snapshot_export"))
    return spark.read.parquet(path)


def order_incremental_poll(spark: SparkSession, root: str) -> DataFrame:
    path = export_incremental(current_orders(spark, root), scratch_dir(spark, "order_incremental_poll"),
                              utc(DUMP_TIME))
    return spark.read.parquet(path)


def extraction_comparison(spark: SparkSession, root: str) -> DataFrame:
    dump = read_table(spark, root, "order_dump").select("order_id", "deleted")
    poll = incremental_from(current_orders(spark, root), utc(DUMP_TIME)).select("order_id", "deleted")
    log = landed_changes(spark, root).select("order_id", "deleted")
    return (extraction_profile("dump", dump)
            .unionByName(extraction_profile("poll", poll))
            .unionByName(extraction_profile("changelog", log)))


def repeat_purchase_shrink(spark: SparkSession, root: str) -> DataFrame:
    return count_descending_pairs(current_orders(spark, root), "user_id", "order_id", "amount", "pairs")


def recent_orders_per_user(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    ranked = top_per_key(current_orders(spark, root), ["user_id"],
                         [F.col("created_at").desc(), F.col("order_id").desc()], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "order_id", "created_at", "status", "amount")


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return current_orders(spark, root).groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def order_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    path = upsert_order_state(spark, read_table(spark, root, "order_dump"), landed_changes(spark, root),
                              scratch_dir(spark, "order_state_upsert"))
    return read_order_state(spark, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the input tables, used to test the jobs.

LANDED_CHANGES_SQL = """
SELECT DISTINCT seq, commit_ts, op,
  CASE WHEN op = 'delete' THEN "before".order_id ELSE "after".order_id END AS order_id,
  CASE WHEN op = 'delete' THEN "before".user_id ELSE "after".user_id END AS user_id,
  CASE WHEN op = 'delete' THEN "before".status ELSE "after".status END AS status,
  CASE WHEN op = 'delete' THEN "before".amount ELSE "after".amount END AS amount,
  CASE WHEN op = 'delete' THEN "before".created_at ELSE "after".created_at END AS created_at,
  CASE WHEN op = 'delete' THEN "before".updated_at ELSE "after".updated_at END AS updated_at,
  op = 'delete' AS deleted
FROM change_records
WHERE table_name = 'shop.orders' AND op IN ('insert', 'update', 'delete')
"""

ORDER_HISTORY_BUILD_SQL = f"""
WITH steps AS (
  SELECT DISTINCT ON (order_id) order_id, user_id, status, amount, updated_at AS valid_from, false AS deleted, -1 AS seq FROM order_dump
  UNION ALL
  SELECT order_id, user_id, status, amount, commit_ts, deleted, seq
  FROM ({LANDED_CHANGES_SQL}) WHERE order_id IS NOT NULL),
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY seq) AS valid_to FROM steps)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY seq) AS INTEGER) AS version,
       user_id, status, amount, valid_from, valid_to
FROM spans WHERE NOT deleted
"""

UNION_CANDIDATES_SQL = f"""
SELECT order_id, user_id, status, amount, created_at, updated_at, deleted, dump_label, exported_at,
       CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS op
FROM order_dump
UNION ALL
SELECT order_id, user_id, status, amount, created_at, updated_at, deleted,
       CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ), seq, op
FROM ({LANDED_CHANGES_SQL})
"""

CURRENT_ORDERS_SQL = f"""
SELECT order_id, user_id, status, amount, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY updated_at DESC, seq DESC NULLS LAST, deleted DESC) AS rn
  FROM ({UNION_CANDIDATES_SQL})
) WHERE rn = 1 AND NOT deleted
"""

ORDER_CHANGE_LANDING_SQL = LANDED_CHANGES_SQL
SNAPSHOT_CHANGE_UNION_SQL = UNION_CANDIDATES_SQL
ORDER_CURRENT_STATE_SQL = CURRENT_ORDERS_SQL

_DUMP_ORDERS = """
SELECT DISTINCT order_id, user_id, status, amount, created_at, updated_at FROM order_dump
"""


def _viewer_revenue_sql(orders_sql: str) -> str:
    return f"""
WITH days AS (SELECT DISTINCT dt FROM lake_events),
viewers AS (SELECT DISTINCT dt, user_id FROM lake_events
            WHERE name = 'checkout_view' AND user_id IS NOT NULL),
paid AS (SELECT * FROM ({orders_sql}) WHERE status = 'PAID')
SELECT d.dt,
  (SELECT count(*) FROM viewers v WHERE v.dt = d.dt) AS viewers,
  (SELECT count(*) FROM paid p WHERE p.user_id IN (SELECT user_id FROM viewers v WHERE v.dt = d.dt)) AS paid_orders,
  (SELECT coalesce(sum(amount), 0) FROM paid p
    WHERE p.user_id IN (SELECT user_id FROM viewers v WHERE v.dt = d.dt)) AS amount
FROM days d
"""


VIEWER_REVENUE_SQL = _viewer_revenue_sql(CURRENT_ORDERS_SQL)

SNAPSHOT_STALENESS_SQL = f"""
WITH cur AS ({_viewer_revenue_sql(CURRENT_ORDERS_SQL)}),
old AS ({_viewer_revenue_sql(_DUMP_ORDERS)})
SELECT cur.dt, old.paid_orders AS stale_orders, cur.paid_orders AS current_orders,
       old.amount AS stale_amount, cur.amount AS current_amount,
       old.amount - cur.amount AS gap,
       CASE WHEN cur.amount <> 0 THEN 100.0 * (old.amount - cur.amount) / cur.amount END AS gap_pct
FROM cur JOIN old USING (dt)
"""

ORDER_SNAPSHOT_EXPORT_SQL = f"""
SELECT *, false AS deleted, 'orders-current' AS dump_label FROM ({CURRENT_ORDERS_SQL})
"""

ORDER_INCREMENTAL_POLL_SQL = f"""
SELECT *, false AS deleted FROM ({CURRENT_ORDERS_SQL})
WHERE updated_at > TIMESTAMPTZ '2026-09-09 15:00:00+00'
"""

EXTRACTION_COMPARISON_SQL = f"""
WITH src AS (
  SELECT 'dump' AS source, order_id, deleted FROM order_dump
  UNION ALL SELECT 'poll', order_id, deleted FROM ({ORDER_INCREMENTAL_POLL_SQL})
  UNION ALL SELECT 'changelog', order_id, deleted FROM ({LANDED_CHANGES_SQL})
), per AS (
  SELECT source, order_id, count(*) AS n, count(*) FILTER (WHERE deleted) AS d FROM src GROUP BY ALL
), sources AS (SELECT * FROM (VALUES ('dump'), ('poll'), ('changelog')) t(source))
SELECT s.source, coalesce(sum(n), 0) AS rows, count(order_id) AS orders,
       coalesce(sum(d), 0) AS deletes, count(*) FILTER (WHERE n > 1 AND order_id IS NOT NULL) AS multi_version
FROM sources s LEFT JOIN per USING (source) GROUP BY s.source
"""

REPEAT_PURCHASE_SHRINK_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT a.user_id, count(*) AS pairs
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.order_id < b.order_id AND a.amount > b.amount
GROUP BY a.user_id
"""

RECENT_ORDERS_PER_USER_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, order_id, created_at, status, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, order_id DESC) AS rank
  FROM ({CURRENT_ORDERS_SQL})
) WHERE rank <= 20
"""

ORDER_STATE_UPSERT_SQL = CURRENT_ORDERS_SQL

ORDER_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS orders FROM ({CURRENT_ORDERS_SQL}) GROUP BY status
"""


def change_capture_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far the change log runs behind the orders: commit time minus the order's own update time."""
    landed = land_changes(read_table(spark, root, "change_records")) \
        .select(local_day("commit_ts").alias("local_day"), "op", millis_between("commit_ts", "updated_at").alias("lag"))
    both = landed.withColumn("op", F.explode(F.array(F.col("op"), F.lit(None))))  # each row counts for its op and for all
    lags = rank_percentiles(both, ["local_day", "op"], "lag", {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}, count_col="lags", max_col="max_ms")
    records = both.groupBy("local_day", "op").agg(F.count("*").alias("records"))
    return records.join(lags, (records["local_day"] == lags["local_day"]) & records["op"].eqNullSafe(lags["op"])) \
        .select(records["local_day"], records["op"], "records", "lags", "p50_ms", "p95_ms", "p99_ms", "max_ms")


def order_day_end_balance(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per status at the end of each local day, whatever was committed later."""
    days = [BALANCE_FROM + dt.timedelta(days=i) for i in range(BALANCE_DAYS)]
    landed = land_changes(read_table(spark, root, "change_records")).where("order_id IS NOT NULL") \
        .select("order_id", "status", "amount", "deleted", "seq", local_day("commit_ts").alias("since"))
    start = read_table(spark, root, "order_dump").dropDuplicates(["order_id"]) \
        .select("order_id", "status", "amount", "deleted", F.lit(None).cast("long").alias("seq"), F.lit(days[0]).alias("since"))
    # An order's last state of each day stands until the next day with a change.
    states = start.unionByName(landed).withColumn("since", F.greatest("since", F.lit(days[0]))).groupBy("order_id", "since") \
        .agg(F.max_by(F.struct("status", "amount", "deleted", "seq"), F.coalesce("seq", F.lit(-1))).alias("state"))
    later = Window.partitionBy("order_id").orderBy("since")
    best = F.max(F.struct(F.coalesce("state.seq", F.lit(-1)).alias("seq"), F.col("state"))).over(later)["state"]
    states = states.select("order_id", "since", best.alias("state"), F.lead("since").over(later).alias("next"))
    until = F.least(F.coalesce(F.date_sub("next", 1), F.lit(days[-1])), F.lit(days[-1]))
    return states.where((~F.col("state.deleted")) & (F.col("since") <= until)) \
        .select(F.explode(F.sequence("since", until)).alias("day"), "state.status", "state.amount") \
        .groupBy("day", "status").agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))


ORDER_DAY_END_BALANCE_SQL = """
WITH landed AS (SELECT DISTINCT ON (seq) seq, commit_ts, CASE WHEN op = 'delete' THEN before ELSE after END AS img, op = 'delete' AS gone
                FROM change_records WHERE table_name = 'shop.orders' AND op IN ('insert', 'update', 'delete')),
rows AS (SELECT img.order_id AS order_id, img.status AS status, img.amount AS amount, gone, seq, commit_ts FROM landed WHERE img.order_id IS NOT NULL
         UNION ALL SELECT DISTINCT ON (order_id) order_id, status, amount, deleted, -1, NULL FROM order_dump),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-09-10', DATE '2026-09-17', INTERVAL 1 DAY) t(d)),
last AS (SELECT day, order_id, arg_max({'status': status, 'amount': amount, 'gone': gone}, seq) AS s FROM days, rows
         WHERE commit_ts IS NULL OR epoch_us(commit_ts) < epoch_us(CAST(day AS TIMESTAMP)) + 15 * 3600000000 GROUP BY day, order_id)
SELECT day, s.status AS status, count(*) AS orders, CAST(sum(s.amount) AS BIGINT) AS amount FROM last WHERE NOT s.gone GROUP BY ALL
"""
