"""Reports that people act on: rows to repair, carts to remind of, orders to chase."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata import retail
from strata.functions import casts
from strata.functions import rules as R
from strata.plans.analytics import live
from strata.plans.build import build_tables
from strata.plans.context import Run
from strata.plans.silver import gate, table_rules, typed_rows, valid_rows


# -- rejected rows ------------------------------------------------------------

def rejected_rows(run: Run, table: str) -> DataFrame:
    """Rejected rows of one table with the text of every rule they failed."""
    typed = typed_rows(run, table)
    key, deleted = gate(table)
    failed = []
    for rule in table_rules(run, table, typed):
        value = None if rule.rule_type == "not_null" else rule.rule_value
        text = " ".join(x for x in (rule.column_name, rule.rule_type, value) if x is not None)
        passed = R.passes(rule, typed, F.col(deleted) if deleted else None, key)
        failed.append(F.when(~passed, F.lit(text)))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*failed)))) if failed else F.array().cast("array<string>")
    return (typed.select(F.lit(table).alias("table_name"), "source_file_name",
                         F.col(retail.ROW_KEY[table]).cast("string").alias("row_key"), reasons.alias("failed_rules"))
            .where(F.size("failed_rules") > 0))


def rejected_row_reasons(spark, feed_dir: str) -> DataFrame:
    """Every rejected row of the rule-checked tables with all the rules it failed."""
    run = Run.start(spark, feed_dir, "rejected-rows")
    return reduce(DataFrame.unionByName, [rejected_rows(run, t) for t in retail.RULED_TABLES])


# -- raw feeds ----------------------------------------------------------------


def profile(rows: DataFrame, table: str, precision: int = 14) -> DataFrame:
    """One row per column of ``rows``: nulls, blanks, longest text, distinct values.

    Distinct values are estimated from a sketch of ``2 ** precision`` counters
    per column, exact for few values and within about 1 % otherwise.
    """
    measures = []
    for field in rows.schema:
        c = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, StringType)
        blank = F.count_if(c.rlike(r"^[ \t\r\n]*\z")) if text else F.lit(0)
        measures.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"),
            F.count_if(c.isNull()).alias("null_count"), blank.cast("long").alias("blank_count"),
            (F.max(F.length(c)) if text else F.lit(None)).cast("int").alias("max_length"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(precision))), F.lit(0))
            .alias("distinct_count")))
    return rows.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))


def raw_column_profile(spark, feed_dir: str) -> DataFrame:
    """Profile of every column of the raw feeds, to write quality rules from."""
    run = Run.start(spark, feed_dir, "column-profile")
    parts = []
    for name in [*retail.FEED_OF_SOURCE.values(), retail.LOG_FEED]:
        rows = run.feed(name)
        if "payload" in rows.columns:
            rows = rows.where("payload.after IS NOT NULL").select("payload.after.*")
        parts.append(profile(rows.drop("source_file_name", "landed_at"), name))
    return reduce(DataFrame.unionByName, parts)


COMPARED = ("product_name", "category", "brand", "vendor_id", "mrp", "selling_price", "is_active")


def snapshot_changes(rows: DataFrame, key: str, compared: tuple[str, ...]) -> DataFrame:
    """Differences between each full snapshot file and its collector's previous one.

    ``rows`` hold ``source_file_name`` and ``landed_at`` beside the data. The
    value sets of each product are compared, so repeated rows don't matter.
    """
    files = rows.groupBy("source_file_name").agg(F.min("landed_at").alias("at"))
    order = Window.partitionBy(F.substring_index("source_file_name", "_", -1)).orderBy("at", "source_file_name")
    files = files.select("source_file_name", F.lag("source_file_name").over(order).alias("previous"),
                         F.lead("source_file_name").over(order).alias("next"))
    sets = [F.array_sort(F.collect_set(F.struct(F.col(c).alias("v")))).alias(c) for c in compared]
    states = rows.where(F.col(key).isNotNull()).groupBy("source_file_name", key).agg(*sets).join(files, "source_file_name")
    new = states.where("previous IS NOT NULL").select("source_file_name", key, F.struct(*compared).alias("new"))
    old = states.where("next IS NOT NULL").select(F.col("next").alias("source_file_name"), key, F.struct(*compared).alias("old"))
    changed = F.array_compact(F.array(*[F.when(F.col(f"new.{c}") != F.col(f"old.{c}"), F.lit(c)) for c in compared]))
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").otherwise("CHANGED")
    return (new.join(old, ["source_file_name", key], "full")
            .select("source_file_name", key, change.alias("change"),
                    F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where((F.col("change") != "CHANGED") | (F.size("changed_columns") > 0)))


def catalog_snapshot_changes(spark, feed_dir: str) -> DataFrame:
    """Products added, changed and removed between consecutive catalog snapshots."""
    run = Run.start(spark, feed_dir, "catalog-changes")
    return snapshot_changes(typed_rows(run, "product_catalog", keep=("landed_at",)), "product_id", COMPARED)


# -- orders and carts ---------------------------------------------------------

def fulfilment(run: Run) -> DataFrame:
    """One row per live order with the time of each step it has reached."""
    orders = live(run, "orders", ["order_status", "order_date_raw"]).select(
        "order_id", "order_status", casts.micros_ts("order_date_raw").alias("order_date"))
    paid = (valid_rows(run, "payments").where(F.upper(F.trim("payment_status")) == "SUCCESS")
            .groupBy("order_id").agg(casts.micros_ts(F.min("updated_at_raw")).alias("paid_at")))
    fmt = F.lit("yyyy-MM-dd'T'HH:mm:ss")
    shipments = (run.bronze("shipments_api")
                 .groupBy("order_id", "shipment_id")
                 .agg(F.min(F.try_to_timestamp("shipped_date", fmt)).alias("shipped"),
                      F.max(F.try_to_timestamp("delivered_date", fmt)).alias("delivered"))
                 .groupBy("order_id")
                 .agg(F.min("shipped").alias("shipped_at"),
                      F.when(F.bool_and(F.col("delivered").isNotNull()), F.max("delivered")).alias("delivered_at")))
    returns = run.bronze("return_requests").groupBy("order_id").agg(F.count_distinct("return_id").alias("returns"))
    joined = orders.join(paid, "order_id", "left").join(shipments, "order_id", "left").join(returns, "order_id", "left")
    hours = (F.unix_micros("delivered_at") - F.unix_micros("order_date")) / 3.6e9
    return joined.select("order_id", "order_status", "order_date", "paid_at", "shipped_at", "delivered_at",
                         F.coalesce("returns", F.lit(0)).alias("returns"), hours.alias("delivery_hours"))


def order_fulfilment(spark, feed_dir: str) -> DataFrame:
    """Every live order from placement through payment and delivery to return."""
    return fulfilment(Run.start(spark, feed_dir, "fulfilment"))


def carts_left(run: Run) -> DataFrame:
    """Sessions that ended with a filled cart and without an order."""
    build_tables(run, ["gold.dim_product", "gold.dim_customer"])
    lines = valid_rows(run, "clickstream_logs").where(
        "session_id <> '' AND user_id IS NOT NULL AND event_time IS NOT NULL").select(
        "session_id", "user_id", "event_time", "event_name", "product_id")
    session = ["session_id", "user_id"]
    sessions = lines.groupBy(*session).agg(
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_event_at"),
        F.max(F.coalesce(F.col("event_name") == "ORDER_PLACED", F.lit(False))).alias("ordered")).where("NOT ordered")
    removed = F.col("event_name") == "REMOVE_FROM_CART"
    held = (lines.where(F.col("event_name").isin("ADD_TO_CART", "REMOVE_FROM_CART") & F.col("product_id").isNotNull())
            .groupBy(*session, "product_id").agg(F.max(F.struct("event_time", removed.alias("removed"))).alias("latest"))
            .where("NOT latest.removed"))
    prices = run.table("gold.dim_product").select("product_id", "selling_price")
    carts = held.join(prices, "product_id", "left").groupBy(*session).agg(
        F.count("*").alias("products"), F.coalesce(F.sum("selling_price"), F.lit(0)).cast("decimal(20,2)").alias("cart_value"))
    left = sessions.join(carts, session)
    orders = live(run, "orders", ["customer_id", "order_date_raw"]).select(
        F.col("customer_id").alias("user_id"), casts.micros_ts("order_date_raw").alias("ordered_at"))
    placed = F.col("ordered_at").between(F.col("first_at"), F.col("last_event_at") + F.expr("INTERVAL 24 HOURS"))
    bought = left.join(orders, "user_id").where(placed).select(*session).distinct()
    emails = run.table("gold.dim_customer").where("is_current").select(F.col("customer_id").alias("user_id"), "email")
    return left.join(bought, session, "left_anti").join(emails, "user_id", "left").select(
        "session_id", "user_id", "last_event_at", "products", "cart_value", "email")


def abandoned_carts(spark, feed_dir: str) -> DataFrame:
    """Sessions to remind of their cart, with its value and the customer's email."""
    return carts_left(Run.start(spark, feed_dir, "abandoned-carts"))
