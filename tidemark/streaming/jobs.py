"""Structured Streaming jobs: landing, dedupe, dual writes, relays and keyed state.

Every job takes a streaming DataFrame (a file or message source), output
folders and a checkpoint folder, and returns the started ``StreamingQuery``.
The same transforms as the batch jobs are used wherever Spark allows them on
streams.  Sinks are exactly-once: file sinks keep their own commit log, and
``foreachBatch`` writers overwrite a folder named by the batch id, so a batch
replayed after a failure rewrites instead of duplicating.

``trigger`` is a ``DataStreamWriter.trigger`` keyword set: the default writes
every ten seconds of processing time; ``DRAIN`` processes everything available
and stops, which is how a flush on demand is expressed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.calendar import local_day
from tidemark.operators.dedupe import first_per_key
from tidemark.operators.joins import broadcast_if_small
from tidemark.plans.gateway import DEVICE_QUOTA, is_server, judge, write_split
from tidemark.plans.orders import ORDER_COLUMNS, land_changes, newest_rows, order_images
from tidemark.sources.tables import read_if_exists
from tidemark.streaming.versions import batch_folder, is_whole, last_whole, versions_until

EVERY_TEN_SECONDS = {"processingTime": "10 seconds"}
DRAIN = {"availableNow": True}
FUNNEL_NAMES = ["item_view", "cart_add", "checkout_view", "purchase"]
MESSAGE_VALUE_SCHEMA = "orderId bigint, userId string, status string, amount int, createdAt timestamp"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Every trigger lists the logs of the file source and sink; by default their files stay for ten minutes.
SHORT_LOGS = {f"spark.sql.streaming.{log}.log.cleanupDelay": "1min" for log in ("fileSource", "fileSink")}


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A stream of the files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query has processed all available input, then stop it."""
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    return query


def _file_sink(df: DataFrame, out: str, checkpoint: str, trigger: dict, partition_by=(),
               max_rows_per_file: int | None = None, mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", out)
                .option("checkpointLocation", checkpoint).outputMode(mode).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    return writer.start()


# ---------------------------------------------------------------------------
# First row per key, with state that never expires

def first_rows_stream(stream: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Per key, the earliest row by ``order_cols`` seen so far, as a streaming aggregate.

    Each input row is stamped with its micro-batch's timestamp; the aggregate
    keeps the key's earliest row (``_row``) and the batch in which the key first
    appeared (``_first_seen``).  In update mode a key is emitted in every batch
    that contains it, and ``_batch`` is the emitting batch's timestamp, so
    ``_first_seen == _last_seen == _batch`` marks the one batch where the key is
    new, also when a restart finds the clock set back.  The state lives in the
    JVM state store, survives restarts and never expires.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    return (stream.withColumn("_seen", F.current_timestamp())
                  .groupBy(*key_cols)
                  .agg(F.min_by(F.struct(*[F.col(c) for c in stream.columns]), order).alias("_row"),
                       F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
                  .withColumn("_batch", F.current_timestamp()))


def write_first_rows(first: DataFrame, out: str, checkpoint: str, trigger: dict,
                     shape: Callable[[DataFrame], DataFrame] = lambda df: df) -> StreamingQuery:
    """Append each key's row once, in the batch where the key first appears.

    Each batch overwrites its own folder, so a replayed batch rewrites it.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        is_new = (F.col("_first_seen") == F.col("_batch")) & (F.col("_last_seen") == F.col("_batch"))
        new = batch.where(is_new).select("_row.*")
        shape(new).write.mode("overwrite").parquet(batch_folder(out, batch_id))

    return (first.writeStream.outputMode("update").foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


# ---------------------------------------------------------------------------
# Jobs

def by_local_day(rows: DataFrame) -> DataFrame:
    """``dt`` becomes the local day of receipt, to file rows under; a ``dt`` the rows have is kept as ``own_dt``."""
    return rows.withColumnRenamed("dt", "own_dt").withColumn("dt", local_day("received_at"))


def as_received(filed: DataFrame) -> DataFrame:
    """Rows filed by local day, with the ``dt`` they had before."""
    return filed.drop("dt").withColumnRenamed("own_dt", "dt")


def land_by_local_day(stream: DataFrame, out: str, checkpoint: str, trigger: dict = EVERY_TEN_SECONDS,
                      max_rows_per_file: int = 1_000) -> StreamingQuery:
    """File each event under ``dt`` = local day of its own receive time, in small files.

    ``as_received`` gives the streamed rows back.
    """
    return _file_sink(by_local_day(stream), out, checkpoint, trigger, ("dt",), max_rows_per_file)


def dedupe_events(stream: DataFrame, out: str, checkpoint: str, trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Drop events whose id was already seen; append-only output, earliest copy kept."""
    return write_first_rows(first_rows_stream(stream, ["event_id"], ["received_at"]), out, checkpoint, trigger)


def dedupe_events_within(stream: DataFrame, out: str, checkpoint: str, delay: str = "1 hour",
                         trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Bounded-state dedupe: ids are forgotten once the watermark passes them by ``delay``."""
    deduped = stream.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["event_id"])
    return _file_sink(deduped, out, checkpoint, trigger)


def write_tool_rows(rows: DataFrame, folder: str) -> None:
    """The analytics tool's store: one folder of keyed rows per batch."""
    rows.write.mode("overwrite").parquet(folder)


def _tool_ids(spark: SparkSession, tool: str, batch_id: int) -> DataFrame | None:
    """Event ids the tool holds from other batches, or None before its first write."""
    held = read_if_exists(spark, tool)
    return None if held is None else held.where(F.col("batch") != batch_id).select("event_id")


def dual_write(stream: DataFrame, lake: str, tool: str, failures: str, checkpoint: str,
               tool_writer: Callable[[DataFrame, str], None] = write_tool_rows,
               trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Every event to the lake by local day, then funnel events to the tool keyed by id.

    The lake write comes first; a tool failure is recorded under ``failures``
    and does not undo it or fail the batch.  Both writes overwrite their batch
    folder, and the tool skips ids it already holds from other batches, so a
    replayed batch writes nothing twice.  That check broadcasts the batch's ids
    (a trigger's worth, size-checked) and semi-joins the tool's id column, so
    the tool table is scanned but never shuffled.
    """
    spark = stream.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            by_local_day(rows).write.mode("overwrite").partitionBy("dt").parquet(batch_folder(lake, batch_id))
            _to_tool(rows, batch_id)
        finally:
            rows.unpersist()

    def _to_tool(rows: DataFrame, batch_id: int) -> None:
        funnel = first_per_key(rows.where(F.col("name").isin(*FUNNEL_NAMES)), ["event_id"],
                               [F.col("received_at").asc()])
        ids, _ = broadcast_if_small(funnel.select("event_id"))  # our own fault if this fails, so the batch does too
        try:
            held = _tool_ids(spark, tool, batch_id)
            if held is not None:
                seen = held.join(ids, "event_id", "left_semi")
                funnel = funnel.join(seen, "event_id", "left_anti")
            tool_writer(funnel, batch_folder(tool, batch_id))
        except Exception as failure:  # the tool can't be read or written: count it, keep the lake write
            spark.createDataFrame([(batch_id, str(failure))], "batch_id long, error string") \
                 .write.mode("overwrite").parquet(batch_folder(failures, batch_id))

    return (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
                  .trigger(**trigger).start())


def order_inserts(changes: DataFrame, table: str = "shop.orders") -> DataFrame:
    return (changes.where((F.col("table_name") == table) & (F.col("op") == "insert"))
                   .select("seq", *[F.col(f"after.{c}").alias(c) for c in ORDER_COLUMNS]))


def as_messages(inserts: DataFrame) -> DataFrame:
    """Keyed JSON messages: key = order id as text, value = the after image as JSON."""
    value = F.to_json(F.struct(F.col("order_id").alias("orderId"), F.col("user_id").alias("userId"),
                               "status", "amount", F.col("created_at").alias("createdAt")),
                      {"timestampFormat": ISO_MICROS, "timeZone": "UTC", "ignoreNullFields": "false"})
    return inserts.select(F.col("order_id").cast("string").alias("key"), value.alias("value"),
                          "order_id", "user_id", "status", "amount", "created_at")


def relay_order_inserts(changes: DataFrame, out: str, checkpoint: str,
                        trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Relay each new order once (its first insert by ``seq``) as a keyed JSON message.

    Replayed and repeated inserts are dropped; after a stop the query resumes
    from its checkpoint with no loss and no repeat.
    """
    first = first_rows_stream(order_inserts(changes), ["order_id"], ["seq"])
    return write_first_rows(first, out, checkpoint, trigger, as_messages)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decoded order messages; messages with a null value are skipped."""
    body = F.from_json(F.col("value"), MESSAGE_VALUE_SCHEMA)
    return (messages.where(F.col("value").isNotNull()).select("key", body.alias("_m"))
                    .select("key", F.col("_m.orderId").alias("order_id"), F.col("_m.userId").alias("user_id"),
                            F.col("_m.status").alias("status"), F.col("_m.amount").alias("amount"),
                            F.col("_m.createdAt").alias("created_at")))


def consume_messages(messages: DataFrame, out: str, checkpoint: str,
                     trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Decode keyed JSON messages into rows.  A fresh checkpoint replays from the start."""
    return _file_sink(decode_messages(messages), out, checkpoint, trigger)


def _session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session like the given one but for some settings, for a stream to read them whenever it needs them."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def bounded_intake(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                   rows_per_file: int = 1_000, max_rows_per_trigger: int = 10_000,
                   trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Load every event, admitting at most ``max_rows_per_trigger`` rows per trigger.

    The landing jobs write files of at most ``rows_per_file`` rows, so taking
    ``max_rows_per_trigger // rows_per_file`` files per trigger bounds the rows
    in flight.  (A message source would use ``maxOffsetsPerTrigger`` instead.)
    The stream runs in a session of its own that keeps its logs short, so that
    triggers don't slow down as they add up.
    """
    files = max(1, max_rows_per_trigger // rows_per_file)
    stream = file_stream(_session_with(spark, SHORT_LOGS), source, schema, files)
    return _file_sink(stream, out, checkpoint, trigger)


def gateway_quota(intake: DataFrame, events: str, quarantine: str, checkpoint: str,
                  trigger: dict = EVERY_TEN_SECONDS, quota: int = DEVICE_QUOTA) -> StreamingQuery:
    """Accepted rows to the event sink, rejected rows with a reason to quarantine, both whole.

    Each batch is judged like a batch input, given what its devices had used of
    their quota before; a busy device's rows can be spread over many tasks.  The
    counts lie in versions beside the checkpoint and never start anew.
    """
    spark, counts = intake.sparkSession, f"{checkpoint.rstrip('/')}/device-counts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = versions_until(spark, counts, batch_id - 1).drop("batch") if batch_id else None
        write_split(judge(batch, quota, used_before=before), "accepted",
                    batch_folder(events, batch_id), batch_folder(quarantine, batch_id))
        accepted = spark.read.schema(intake.schema).parquet(batch_folder(events, batch_id)).where(~is_server())
        used = accepted.groupBy("device_id").agg(F.count(F.lit(1)).alias("used"))
        if before is not None and is_whole(batch_id):
            used = used.unionByName(before).groupBy("device_id").agg(F.sum("used").alias("used"))
        used.write.mode("overwrite").parquet(batch_folder(counts, batch_id))

    return (intake.writeStream.foreachBatch(per_batch)
                  .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def land_change_stream(changes: DataFrame, out: str, checkpoint: str,
                       trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Land order change records once per log sequence; resumes without gaps or repeats."""
    return _file_sink(land_changes(changes), out, checkpoint, trigger)


STATE_COLUMNS = [*ORDER_COLUMNS, "deleted", "seq"]


def _applied(spark: SparkSession, updates: str, batch_id: int) -> int:
    """The highest log sequence in the newest whole state up to a batch."""
    return spark.read.parquet(batch_folder(f"{updates}/_applied", last_whole(batch_id))).first()["seq"]


def _newest_orders(spark: SparkSession, updates: str, batch_id: int, changes: DataFrame | None = None) -> DataFrame:
    """Newest row per order, deleted ones included, after a batch and some later changes.

    An order that the whole state lacks, and of which only records up to its last
    sequence come later, was deleted before; such replays don't bring it back.
    """
    rows = versions_until(spark, updates, batch_id)
    whole = F.col("batch") == last_whole(batch_id)
    rows = rows.select(*STATE_COLUMNS, whole.alias("_whole"))
    if changes is not None:
        rows = rows.unionByName(changes.select(*STATE_COLUMNS, F.lit(False).alias("_whole")))
    alive = F.max(F.col("_whole") | F.coalesce(F.col("seq") > _applied(spark, updates, batch_id), F.lit(True)))
    newest = F.max(F.struct("updated_at", "seq", "deleted", "user_id", "status", "amount", "created_at"))
    return rows.groupBy("order_id").agg(newest.alias("_row"), alive.alias("_alive")).where("_alive") \
               .select("order_id", "_row.*").select(*STATE_COLUMNS)


def keep_order_state(dump: DataFrame, changes: DataFrame, updates: str, checkpoint: str,
                     trigger: dict = EVERY_TEN_SECONDS) -> StreamingQuery:
    """Maintain order state from a stream of change records, on top of a dump.

    The first batch writes the dump with its changes applied.  Later ones write the
    orders that they changed, deleted ones as such, and from time to time the whole
    state, which deleted orders leave.  Change records come in log order, but may
    come again.
    """
    spark, updates = changes.sparkSession, updates.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_whole(batch_id):
            rows = newest_rows(batch)
        elif batch_id == 0:
            start = dump.select(*ORDER_COLUMNS, "deleted", F.lit(None).cast("long").alias("seq"))
            rows = newest_rows(start.unionByName(batch))
        else:
            rows = _newest_orders(spark, updates, batch_id - 1, batch)
        if is_whole(batch_id):
            last = batch.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("seq"))
            if batch_id:
                earlier = versions_until(spark, updates, batch_id - 1).agg(F.max("seq").alias("seq"))
                known = F.lit(_applied(spark, updates, batch_id - 1))
                last = last.unionByName(earlier).agg(F.greatest(F.max("seq"), known).alias("seq"))
            last.write.mode("overwrite").parquet(batch_folder(f"{updates}/_applied", batch_id))
            rows = rows.where(~F.col("deleted"))
        rows.write.mode("overwrite").parquet(batch_folder(updates, batch_id))

    return (order_images(changes).select(*STATE_COLUMNS).writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def current_order_state(spark: SparkSession, updates: str) -> DataFrame:
    """The live order table after the newest batch that ``keep_order_state`` wrote."""
    newest = spark.read.parquet(updates).agg(F.max("batch").alias("batch")).first()["batch"]
    if newest is None:  # no order yet
        return spark.read.parquet(updates).select(*ORDER_COLUMNS)
    return _newest_orders(spark, updates.rstrip("/"), newest).where(~F.col("deleted")).select(*ORDER_COLUMNS)
