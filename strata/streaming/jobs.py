"""Streaming jobs over the landed feeds.

Inputs are read as file streams and run with ``availableNow``: each run
processes what has landed and stops, with progress in a checkpoint, so a
restart resumes where the last committed micro-batch ended. Results that
change after they are first written (window counts, current state) are
logged per micro-batch with ``foreachBatch`` under the batch id and
compacted once per run; a micro-batch replayed after a failure overwrites
its own log entry, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata import retail
from strata.functions import casts
from strata.operators import merge, quality, shape
from strata.plans.context import Run
from strata.sources import feeds
from strata.sources.lake import Lake, filesystem
from strata.streaming import sessions as sessions_state

WATERMARK = "3 days"


def checkpoint(lake: Lake, name: str) -> str:
    return f"{lake.root}/_checkpoints/{name}"


def run_to_end(stream: DataFrame, lake: Lake, name: str, sink: Callable[[DataFrame, int], None],
               mode: str = "update") -> None:
    """Process everything available through ``sink`` and stop."""
    query = (stream.writeStream.outputMode(mode)
             .option("checkpointLocation", checkpoint(lake, name))
             .foreachBatch(sink)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# -- current-state upserts --------------------------------------------------------

def checked_changes(run: Run, source: str, bronze: DataFrame) -> DataFrame:
    """Change events typed and gated exactly as the silver job does; valid only."""
    spec = retail.CDC_SPECS[source]
    typed = shape.cdc_flatten(bronze, spec, run.clock)
    return quality.tag(typed, run.rule_sets().get(source, []), spec.key, "is_deleted").where(F.col(quality.VALID))


def checked_orders(run: Run, bronze: DataFrame) -> DataFrame:
    return checked_changes(run, "orders", bronze).select(
        "order_id", "customer_id", "order_status", "total_amount", "order_date_raw",
        F.col("cdc_lsn").alias("last_lsn"), "is_deleted")


def orders_upsert(run: Run, max_files: int | None = None, events: DataFrame | None = None,
                  name: str = "current.orders") -> DataFrame:
    """Stream order events into ``current.orders``.

    Each micro-batch logs its newest change per order; the run ends by
    folding the log into the table, and readers resolve both, so a batch
    costs its own size rather than the table's.
    """
    if events is None:
        events = feeds.stream_feed(run.spark, run.feeds, retail.FEED_OF_SOURCE["orders"], max_files)
    valid = checked_orders(run, feeds.with_lineage(events, "orders", run.clock))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge.append_changes(run.lake, name, batch, "order_id", "last_lsn", batch_id)

    run_to_end(valid, run.lake, name, sink, mode="append")
    merge.compact(run.lake, name, "order_id", "last_lsn")
    return merge.current_rows(merge.resolved(run.lake, name, "order_id", "last_lsn"))


def orders_stream_upsert(spark, feed_dir: str) -> DataFrame:
    return orders_upsert(Run.start(spark, feed_dir, "orders-upsert"))


CUSTOMER_FIELDS = ["customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country"]


def customer_merge(run: Run, cutoff: dt.datetime) -> DataFrame:
    """Merge valid customer changes in two batches split at ``cutoff``."""
    from strata.plans import silver
    rows = silver.tagged_rows(run, "customers", keep=("landed_at",))
    valid = rows.where(F.col(quality.VALID)).select(
        *CUSTOMER_FIELDS, F.col("cdc_lsn").alias("last_lsn"), "is_deleted", "landed_at")
    edge = F.lit(cutoff).cast("timestamp")
    name = "current.customers"
    for batch in (valid.where(F.col("landed_at") < edge), valid.where(F.col("landed_at") >= edge)):
        merge.merge_latest(run.lake, name, batch.drop("landed_at"), "customer_id", "last_lsn")
    return merge.current_rows(run.lake.table(name))


def customer_current_merge(spark, feed_dir: str) -> DataFrame:
    return customer_merge(Run.start(spark, feed_dir, "customer-merge"),
                          dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc))


# -- log streams -------------------------------------------------------------------

def parsed_log_stream(run: Run, source: str, max_files: int | None = None) -> DataFrame:
    stream = feeds.stream_feed(run.spark, run.feeds, retail.LOG_FEED, max_files)
    stream = stream.where(F.col("source_system") == source).drop("source_system")
    return shape.parse_log(feeds.with_lineage(stream, source, run.clock), retail.LOG_SPECS[source], run.clock)


def _log_grows(run: Run, name: str, keys: list[str], grows: str):
    """Sink logging updated aggregate rows. Counts only grow, so the row
    with the larger count is the newer one when the log is resolved."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        merge.append_changes(run.lake, name, batch.withColumn("_key", F.struct(*keys)), "_key", grows,
                             batch_id)
    return sink


def _resolve_grows(run: Run, name: str, grows: str) -> DataFrame:
    merge.compact(run.lake, name, "_key", grows)
    return merge.resolved(run.lake, name, "_key", grows).drop("_key")


def window_counts(run: Run, clicks: DataFrame | None = None,
                  name: str = "streams.clickstream_window_counts") -> DataFrame:
    """Events per five-minute window and event name from a stream of
    parsed clickstream lines (by default the landed clickstream feed)."""
    if clicks is None:
        clicks = parsed_log_stream(run, "clickstream_logs")
    clicks = clicks.where(F.col("event_time").isNotNull())
    counts = (clicks.withWatermark("event_time", WATERMARK)
              .groupBy(F.window("event_time", "5 minutes"), "event_name")
              .agg(F.count("*").alias("events"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "event_name", "events"))
    run_to_end(counts, run.lake, name, _log_grows(run, name, ["window_start", "event_name"], "events"))
    return _resolve_grows(run, name, "events").where(F.col("events") > 0)


def clickstream_window_counts(spark, feed_dir: str) -> DataFrame:
    return window_counts(Run.start(spark, feed_dir, "click-windows"))


def gateway_failure_rate(run: Run) -> DataFrame:
    name = "streams.gateway_failure_rate"
    lines = parsed_log_stream(run, "payment_gateway_logs").where(
        F.col("event_time").isNotNull() & F.col("gateway").isNotNull() & (F.col("gateway") != ""))
    outcome = F.col("event_name").isin("PAYMENT_SUCCESS", "PAYMENT_FAILED")
    rates = (lines.withWatermark("event_time", WATERMARK)
             .groupBy(F.window("event_time", "1 hour", "15 minutes"), "gateway")
             .agg(F.count_if(outcome).alias("outcomes"),
                  F.count_if(F.col("event_name") == "PAYMENT_FAILED").alias("failures"))
             .select(F.col("window.start").alias("window_start"), "gateway", "outcomes", "failures"))
    run_to_end(rates, run.lake, name, _log_grows(run, name, ["window_start", "gateway"], "outcomes"))
    out = _resolve_grows(run, name, "outcomes").where(F.col("outcomes") > 0)
    return out.withColumn("failure_rate", (F.col("failures") / F.col("outcomes")).cast("double"))


def gateway_failure_rate_stream(spark, feed_dir: str) -> DataFrame:
    return gateway_failure_rate(Run.start(spark, feed_dir, "gateway-rate"))


def sessions(run: Run, max_files: int | None = None) -> DataFrame:
    """User sessions split by more than 30 minutes of inactivity.

    State per user is bounded by the three-day watermark; late lines merge
    the sessions they bridge (see ``streaming.sessions``).
    """
    name = "streams.clickstream_sessions"
    clicks = parsed_log_stream(run, "clickstream_logs", max_files).where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    updates = sessions_state.session_updates(clicks, "user_id", "event_time",
                                             F.col("event_name") == "ORDER_PLACED", WATERMARK)
    loc = run.lake.location(name)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{loc}/batch={batch_id}")

    run_to_end(updates, run.lake, name, sink, mode="append")
    logged = StructType(sessions_state.EMITTED.fields + [StructField("batch", LongType())])
    log = run.spark.read.schema(logged).parquet(loc)
    return sessions_state.resolve(log)


def clickstream_sessions_stream(spark, feed_dir: str) -> DataFrame:
    return sessions(Run.start(spark, feed_dir, "sessions"))


# -- change-stream deduplication ----------------------------------------------------

def cdc_message_stream(run: Run, source: str, max_files: int | None = None) -> DataFrame:
    stream = feeds.stream_feed(run.spark, run.feeds, retail.FEED_OF_SOURCE[source], max_files)
    op = F.col("payload.op")
    key = retail.CDC_SPECS[source].key
    return stream.select(F.lit(source).alias("source"),
                         shape.cdc_field(op, key).cast("bigint").alias("event_key"),
                         F.col("payload.source.lsn").alias("lsn"), op.alias("op"),
                         "source_file_name", "landed_at")


FIRST_DELIVERY = ("source", "event_key", "lsn", "op", "source_file_name", "landed_at")


def first_copies(batch: DataFrame) -> DataFrame:
    """Per event, the copy with the earliest landing (then smallest file name)."""
    keys = ["source", "event_key", "lsn"]
    packed = F.struct(F.col("landed_at"), F.col("source_file_name"), F.col("op"))
    return (batch.groupBy(*keys).agg(F.min(packed).alias("_f"))
            .select(*keys, "_f.op", "_f.source_file_name", "_f.landed_at"))


def dedup(run: Run, max_files: int | None = None) -> DataFrame:
    """First delivery of every change event of the four landed change feeds."""
    stream = None
    for source in retail.CDC_SOURCES:
        s = cdc_message_stream(run, source, max_files)
        stream = s if stream is None else stream.unionByName(s)
    return dedup_stream(run, stream)


def dedup_stream(run: Run, stream: DataFrame, name: str = "streams.cdc_first_delivery") -> DataFrame:
    """First delivery of every change event across the four change streams.

    Each micro-batch keeps its earliest copy per event and drops events an
    earlier batch already emitted. A replay lands at most three days after
    its first copy, so a batch only consults emitted events that landed
    from three days before its own earliest copy: the emitted keys are
    appended per landing week and read with partition pruning, so the
    state a batch touches is bounded by the watermark, and older weeks are
    never read again.
    """
    out_name = name
    out = run.lake.location(out_name)
    keys = ["source", "event_key", "lsn"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(batch).persist()
        earliest = firsts.agg(F.min("landed_at")).first()[0]
        if earliest is None:
            firsts.unpersist()
            return
        horizon = earliest - dt.timedelta(days=3)
        fresh = firsts
        fs, root = filesystem(run.spark, out)
        if fs.exists(root):
            seen = (run.spark.read.parquet(out)
                    .where((F.col("landed_week") >= casts.week_start(F.lit(horizon)))
                           & (F.col("batch") != batch_id))
                    .select(*keys))
            fresh = firsts.join(seen, keys, "left_anti")
        (fresh.withColumn("landed_week", casts.week_start("landed_at")).withColumn("batch", F.lit(batch_id))
         .hint("rebalance", "landed_week")
         .write.mode("overwrite").partitionBy("landed_week", "batch")
         .option("partitionOverwriteMode", "dynamic").parquet(out))
        firsts.unpersist()

    run_to_end(stream, run.lake, out_name, sink, mode="append")
    fs, root = filesystem(run.spark, out)
    if not fs.exists(root):  # no event has arrived yet
        return run.spark.createDataFrame([], stream.schema).select(*FIRST_DELIVERY)
    return run.spark.read.parquet(out).select(*FIRST_DELIVERY)


def cdc_stream_dedup(spark, feed_dir: str) -> DataFrame:
    return dedup(Run.start(spark, feed_dir, "cdc-dedup"))

