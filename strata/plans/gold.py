"""Gold jobs: dimensions, facts and summaries built from silver.

Silver keeps every change event, so facts keep them too and flag the
current version of each key; summaries read only live rows (the current,
undeleted version of each key, replays once). Aggregations run with
map-side partial aggregation, so a hot product or customer is combined in
every task before the shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import casts
from strata.operators import latest as L
from strata.operators import layout
from strata.plans.context import Run
from strata.plans.silver import valid_rows
from strata.retail import FACT_CLUSTERING

TRACKED_CUSTOMER = ["first_name", "last_name", "email", "phone", "city", "state", "country"]


def file_landing(run: Run, source: str) -> DataFrame:
    """When each landed file of a source arrived: ``(source_file_name, landed_at)``."""
    return (run.bronze(source).groupBy("source_file_name")
            .agg(F.max("landed_at").alias("landed_at")))


def with_landing(run: Run, rows: DataFrame, source: str) -> DataFrame:
    """Attach the arrival time of each row's file (one row per file on the right)."""
    return rows.join(file_landing(run, source), "source_file_name", "left")


# -- dimensions ---------------------------------------------------------------

def dim_product(run: Run) -> DataFrame:
    """Type-1 product dimension: per product the row of the latest snapshot."""
    rows = with_landing(run, run.table("silver.product_catalog"), "product_catalog")
    top = L.latest(rows, "product_id", ["landed_at", "source_file_name"])
    out = top.select("product_id", "product_name", "category", "brand", "vendor_id", "mrp",
                     "selling_price", "is_active",
                     F.col("source_file_name").alias("last_seen_file"))
    return run.lake.overwrite(out, "gold.dim_product")


def dim_vendor(run: Run) -> DataFrame:
    """Vendor dimension: per vendor id the row of the latest snapshot."""
    rows = with_landing(run, run.table("silver.vendor_master"), "vendor_master")
    top = L.latest(rows, "vendor_id", ["landed_at", "source_file_name"])
    out = top.select("vendor_id", "vendor_name", "vendor_city", "vendor_state",
                     "vendor_contact_email", "is_active")
    return run.lake.overwrite(out, "gold.dim_vendor")


def scd2_versions(events: DataFrame, key: str, tracked: list[str], seq: str,
                  ts: str, deleted: str) -> DataFrame:
    """Type-2 versions of keyed change events, in one shuffle by key.

    Events are ordered by ``seq`` per key; replays (same ``seq``, same
    content) count once. A non-delete event opens a version when it is the
    first, follows a delete, or changes a tracked value (NULLs compare
    equal); a delete closes the open version. ``valid_to`` is the next
    opening or closing event's ``ts``.
    """
    by_key = Window.partitionBy(key).orderBy(seq, ts)
    prev = events.where(F.col(key).isNotNull() & F.col(seq).isNotNull()).select(
        "*",
        F.lag(F.col(seq)).over(by_key).alias("_prev_seq"),
        F.lag(F.col(deleted)).over(by_key).alias("_prev_deleted"),
        *[F.lag(F.col(c)).over(by_key).alias("_prev_" + c) for c in tracked],
    )
    # A replay sits right after its original; the row before any first
    # delivery is the previous event (or one of its identical replays).
    unique = prev.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col(seq)))
    opens = ~F.col(deleted) & (
        F.col("_prev_seq").isNull() | F.col("_prev_deleted") | L.null_safe_differs(tracked, "_prev_")
    )
    boundaries = unique.withColumn("_opens", opens).where(F.col("_opens") | F.col(deleted))
    versions = boundaries.select(
        "*",
        F.lead(F.col(ts)).over(by_key).alias("_next_ts"),
        F.sum(F.col("_opens").cast("int")).over(
            by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_version"),
    ).where(F.col("_opens"))
    return versions.select(
        key, F.col("_version").cast("int").alias("version"), *tracked,
        F.col(ts).alias("valid_from"), F.col("_next_ts").alias("valid_to"),
        F.col("_next_ts").isNull().alias("is_current"),
    )


def dim_customer(run: Run) -> DataFrame:
    """Type-2 customer dimension from the customer change log."""
    silver = run.table("silver.customers").select(
        "customer_id", *TRACKED_CUSTOMER, "cdc_lsn", "cdc_event_timestamp", "is_deleted")
    out = scd2_versions(silver.where(F.col("customer_id").isNotNull()), "customer_id",
                        TRACKED_CUSTOMER, "cdc_lsn", "cdc_event_timestamp", "is_deleted")
    return run.lake.overwrite(out, "gold.dim_customer")


# -- facts --------------------------------------------------------------------

def _write_fact(run: Run, name: str, fact: DataFrame) -> DataFrame:
    a, b = FACT_CLUSTERING[name]
    return run.lake.overwrite(layout.zorder(fact, [a, b]), f"gold.{name}")


def fact_orders(run: Run) -> DataFrame:
    silver = run.table("silver.orders")
    fact = L.flag_current(silver, "order_id").select(
        "source_file_name", "order_id", "customer_id", "order_status", "total_amount",
        casts.micros_ts("order_date_raw").alias("order_date"),
        "cdc_operation", "is_deleted", "cdc_lsn", "is_current")
    return _write_fact(run, "fact_orders", fact)


def fact_order_items(run: Run) -> DataFrame:
    silver = run.table("silver.order_items")
    gross = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).try_cast("decimal(20,2)")
    fact = L.flag_current(silver, "order_item_id").select(
        "source_file_name", "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        "discount_amount", "item_total", gross.alias("gross_amount"),
        "cdc_operation", "is_deleted", "cdc_lsn", "is_current")
    return _write_fact(run, "fact_order_items", fact)


def fact_payments(run: Run) -> DataFrame:
    silver = run.table("silver.payments")
    fact = L.flag_current(silver, "payment_id").select(
        "source_file_name", "payment_id", "order_id", "amount", "payment_status",
        "payment_method", casts.micros_ts("payment_date_raw").alias("payment_date"),
        "cdc_operation", "is_deleted", "cdc_lsn", "is_current")
    return _write_fact(run, "fact_payments", fact)


# -- summaries ----------------------------------------------------------------

def live_orders(run: Run, columns: list[str] | None = None) -> DataFrame:
    return L.live(run.table("gold.fact_orders"), "order_id", columns)


def live_items(run: Run, columns: list[str] | None = None) -> DataFrame:
    return L.live(run.table("gold.fact_order_items"), "order_item_id", columns)


def live_payments(run: Run, columns: list[str] | None = None) -> DataFrame:
    return L.live(run.table("gold.fact_payments"), "payment_id", columns)


def sales_by_day(orders: DataFrame) -> DataFrame:
    """The daily sales summary of live ``orders``."""
    revenue = F.sum("total_amount").cast("decimal(20,2)")
    return (orders.groupBy(casts.utc_day("order_date").alias("order_day"))
            .agg(F.count("*").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.coalesce(revenue, F.lit(0).cast("decimal(20,2)")).alias("revenue"))
            .withColumn("avg_order_value",
                        F.round(F.col("revenue") / F.col("orders"), 2).cast("decimal(20,2)")))


def daily_sales_summary(run: Run) -> DataFrame:
    out = sales_by_day(live_orders(run, ["order_date", "customer_id", "total_amount"]))
    return run.lake.overwrite(out, "gold.daily_sales_summary")


def failures_by_day(payments: DataFrame) -> DataFrame:
    """The payment failure summary of live ``payments``."""
    failed = F.col("payment_status") == "FAILED"
    return (payments.groupBy(casts.utc_day("payment_date").alias("payment_day"), "payment_method")
            .agg(F.count("*").alias("payments"),
                 F.count_if(failed).alias("failed_payments"),
                 F.coalesce(F.sum(F.when(failed, F.col("amount"))), F.lit(0))
                 .cast("decimal(20,2)").alias("failed_amount"))
            .withColumn("failure_rate", F.col("failed_payments") / F.col("payments")))


def payment_failure_summary(run: Run) -> DataFrame:
    out = failures_by_day(live_payments(run, ["payment_date", "payment_method", "payment_status", "amount"]))
    return run.lake.overwrite(out, "gold.payment_failure_summary")


def performance_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """The performance summary of live ``items``, named from ``products``."""
    items = items.where(F.col("product_id").isNotNull())
    line_gross = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    # Two levels: (product, order) first, so the hot product's distinct
    # orders are spread by order id before they are counted per product.
    per_order = (items.groupBy("product_id", "order_id")
                 .agg(F.sum("quantity").alias("units"),
                      F.sum(line_gross).alias("gross"),
                      F.sum("discount_amount").alias("discount")))
    per_product = (per_order.groupBy("product_id")
                   .agg(F.count("order_id").alias("orders"),
                        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(30,2)").alias("gross"),
                        F.coalesce(F.sum("discount"), F.lit(0)).cast("decimal(30,2)").alias("discount")))
    names = products.select(F.col("product_id").cast("bigint").alias("product_id"), "product_name", "category")
    return (per_product.join(names, "product_id", "left")
            .select("product_id", "product_name", "category", "orders", "units", "gross", "discount",
                    (F.col("gross") - F.col("discount")).cast("decimal(30,2)").alias("net")))


def product_performance_summary(run: Run) -> DataFrame:
    items = live_items(run, ["product_id", "order_id", "quantity", "unit_price", "discount_amount"])
    return run.lake.overwrite(performance_by_product(items, run.table("gold.dim_product")), "gold.product_performance_summary")


def orders_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The summary of live ``orders`` per customer, with data of current ``customers``."""
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("*").alias("order_count"),
                         F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_spend"),
                         F.min("order_date").alias("first_order_at"),
                         F.max("order_date").alias("last_order_at")))
    return per_customer.join(customers.select("customer_id", "first_name", "last_name", "email", "city"), "customer_id", "left")


def customer_360_summary(run: Run) -> DataFrame:
    orders = live_orders(run, ["customer_id", "total_amount", "order_date"])
    current = run.table("gold.dim_customer").where(F.col("is_current"))
    return run.lake.overwrite(orders_by_customer(orders, current), "gold.customer_360_summary")


def inventory_alert_summary(run: Run) -> DataFrame:
    rows = with_landing(run, run.table("silver.inventory_snapshot"), "inventory_snapshot")
    top = L.latest(rows, ["product_id", "warehouse_location"], ["landed_at", "source_file_name"])
    stock, level = F.col("stock_quantity"), F.col("reorder_level")
    status = (F.when(stock == 0, "OUT_OF_STOCK")
              .when(level.isNotNull() & (stock <= level), "LOW_STOCK")
              .otherwise("OK"))
    out = top.select("product_id", "warehouse_location", "inventory_id", "stock_quantity",
                     "reorder_level", status.alias("stock_status"),
                     F.when(level.isNotNull(), F.greatest(level - stock, F.lit(0))).alias("shortfall"))
    return run.lake.overwrite(out, "gold.inventory_alert_summary")


def order_item_totals(run: Run) -> DataFrame:
    """The business check on valid order items: rows, distinct items, units, gross."""
    items = valid_rows(run, "order_items")
    line = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    return items.agg(
        F.count("*").alias("item_rows"),
        F.count_distinct("order_item_id").alias("distinct_items"),
        F.sum("quantity").alias("units"),
        F.round(F.sum(line), 2).cast("decimal(38,2)").alias("gross_value"),
    )


# The tables each gold job reads, built (concurrently) before it runs.
INPUTS = {
    "dim_product": ("silver.product_catalog",),
    "dim_customer": ("silver.customers",),
    "dim_vendor": ("silver.vendor_master",),
    "fact_orders": ("silver.orders",),
    "fact_order_items": ("silver.order_items",),
    "fact_payments": ("silver.payments",),
    "daily_sales_summary": ("gold.fact_orders",),
    "payment_failure_summary": ("gold.fact_payments",),
    "product_performance_summary": ("gold.fact_order_items", "gold.dim_product"),
    "customer_360_summary": ("gold.fact_orders", "gold.dim_customer"),
    "inventory_alert_summary": ("silver.inventory_snapshot",),
}

BUILDERS = {
    "dim_product": dim_product,
    "dim_customer": dim_customer,
    "dim_vendor": dim_vendor,
    "fact_orders": fact_orders,
    "fact_order_items": fact_order_items,
    "fact_payments": fact_payments,
    "daily_sales_summary": daily_sales_summary,
    "payment_failure_summary": payment_failure_summary,
    "product_performance_summary": product_performance_summary,
    "customer_360_summary": customer_360_summary,
    "inventory_alert_summary": inventory_alert_summary,
}


def _query(table: str):
    def query(spark, feed_dir: str) -> DataFrame:
        return Run.start(spark, feed_dir, f"gold-{table}").table(f"gold.{table}")
    query.__name__ = f"gold_{table}"
    query.__doc__ = f"Build gold.{table} (and what it needs) from the feeds in ``feed_dir``."
    return query


gold_dim_product = _query("dim_product")
gold_dim_customer_scd2 = _query("dim_customer")
gold_dim_vendor = _query("dim_vendor")
gold_fact_orders = _query("fact_orders")
gold_fact_order_items = _query("fact_order_items")
gold_fact_payments = _query("fact_payments")
gold_inventory_alerts = _query("inventory_alert_summary")
gold_daily_sales = _query("daily_sales_summary")
gold_payment_failures = _query("payment_failure_summary")
gold_product_performance = _query("product_performance_summary")
gold_customer_360 = _query("customer_360_summary")


def order_item_totals_query(spark, feed_dir: str) -> DataFrame:
    """Item rows, distinct items, units and gross value of valid order items."""
    return order_item_totals(Run.start(spark, feed_dir, "order-item-totals"))
