"""Orders matched with their first payment, from two change streams.

Either side may arrive first, and days late. So neither is dropped by a watermark:
each stream keeps what it has seen in a table of its own, the first event of every
order and the times of its successful payments. Every micro-batch adds to a log under
its batch id, so a batch replayed after a failure changes nothing, and a restart goes
on after the last committed one. The tables are joined when the result is read; it
does not depend on how the events were dealt to batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import retail
from strata.operators import merge
from strata.plans.context import Run
from strata.sources import feeds
from strata.streaming.jobs import checked_changes, run_to_end

ORDERS, PAYMENTS = "streams.placed_orders", "streams.successful_payments"
WITHIN = dt.timedelta(hours=24)


def placed_orders(changes: DataFrame) -> DataFrame:
    """Inserts of orders with a date; the earliest change of an order is ``sooner``."""
    return changes.where((F.col("cdc_operation") == "c") & F.col("order_date_raw").isNotNull()).select(
        "order_id", "customer_id", "total_amount", "order_date_raw", (-F.col("cdc_lsn")).alias("sooner"))


def successful_payments(changes: DataFrame) -> DataFrame:
    """Each time at which a payment of an order was successful."""
    done = F.upper(F.trim("payment_status")) == "SUCCESS"
    paid = changes.where(done & F.col("order_id").isNotNull() & F.col("updated_at_raw").isNotNull())
    return paid.select(F.struct("order_id", F.col("updated_at_raw").alias("paid_at")).alias("payment"), F.lit(0).alias("same"))


SIDES = (("orders", ORDERS, placed_orders, "order_id", "sooner"), ("payments", PAYMENTS, successful_payments, "payment", "same"))


def follow(run: Run, max_files: int | None = None) -> None:
    """Take in all events of both streams that have landed since the last time."""
    for source, table, reduced, key, order in SIDES:
        events = feeds.stream_feed(run.spark, run.feeds, retail.FEED_OF_SOURCE[source], max_files)
        changes = checked_changes(run, source, feeds.with_lineage(events, source, run.clock))

        def sink(batch: DataFrame, batch_id: int, table: str = table, key: str = key, order: str = order) -> None:
            merge.append_changes(run.lake, table, batch, key, order, batch_id)

        run_to_end(reduced(changes), run.lake, table, sink, mode="append")
        merge.compact(run.lake, table, key, order)


def paid_orders(run: Run, within: dt.timedelta = WITHIN) -> DataFrame:
    """Every order seen so far with its first successful payment from the order's
    time to ``within`` later; ``paid_at`` is null for orders left unpaid."""
    orders, payments = (merge.resolved(run.lake, table, key, order) for _, table, _, key, order in SIDES)
    times = payments.select("payment.*")
    due = F.col("order_date_raw") + int(within.total_seconds() * 1_000_000)
    first = (orders.select("order_id", "order_date_raw").join(times, "order_id")
             .where(F.col("paid_at").between(F.col("order_date_raw"), due))
             .groupBy("order_id").agg(F.min("paid_at").alias("paid_at")))
    return orders.join(first, "order_id", "left").select(
        "order_id", "customer_id", "total_amount", F.timestamp_micros("order_date_raw").alias("order_date"),
        F.timestamp_micros("paid_at").alias("paid_at"))


def order_payment_match_stream(spark, feed_dir: str) -> DataFrame:
    run = Run.start(spark, feed_dir, "payment-match")
    follow(run)
    return paid_orders(run)
