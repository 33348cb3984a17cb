"""Reports on the retail tables: integrity, delivery, money and behaviour.

Most are a scan, a partial aggregation and at most one join. Live rows are
the current, undeleted version of each key (replays once), taken straight
from silver with the map-side-combined ``latest`` aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import retail
from strata.functions import casts
from strata.operators import latest as L
from strata.operators import graph, sequences, shape
from strata.plans.build import build_tables
from strata.plans.context import Run
from strata.plans.silver import valid_rows

KEY_OF = {name: spec.key for name, spec in retail.CDC_SPECS.items()}


def live(run: Run, table: str, columns: list[str] | None = None) -> DataFrame:
    """Live rows of a silver change log, reading only ``columns`` (and what
    choosing the live row needs)."""
    return L.live_from_silver(valid_rows(run, table), KEY_OF[table], columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- integrity ----------------------------------------------------------------

def orphans(run: Run) -> DataFrame:
    """Live children whose parent key exists in no silver row (or product)."""
    build_tables(run, ["gold.dim_product"])
    orders = live(run, "orders", ["customer_id"])
    items = live(run, "order_items", ["order_id", "product_id"])
    payments = live(run, "payments", ["order_id"])
    customer_keys = valid_rows(run, "customers").select(F.col("customer_id").alias("parent_key")).distinct()
    order_keys = valid_rows(run, "orders").select(F.col("order_id").alias("parent_key")).distinct()
    product_keys = run.table("gold.dim_product").select(
        F.col("product_id").cast("bigint").alias("parent_key")).distinct()

    def kind(name: str, child: DataFrame, child_key: str, parent_col: str, parents: DataFrame) -> DataFrame:
        rows = child.where(F.col(parent_col).isNotNull()).select(
            F.col(child_key).alias("child_key"), F.col(parent_col).alias("parent_key"))
        return (rows.join(parents, "parent_key", "left_anti")
                .select(F.lit(name).alias("kind"), "child_key", "parent_key"))

    return _union([
        kind("order_without_customer", orders, "order_id", "customer_id", customer_keys),
        kind("item_without_order", items, "order_item_id", "order_id", order_keys),
        kind("item_without_product", items, "order_item_id", "product_id", product_keys),
        kind("payment_without_order", payments, "payment_id", "order_id", order_keys),
    ])


def referential_orphans(spark, feed_dir: str) -> DataFrame:
    return orphans(Run.start(spark, feed_dir, "orphans"))


# -- change-feed delivery -------------------------------------------------------

def cdc_events(run: Run) -> DataFrame:
    """``(source, event_key, lsn, op, source_file_name, landed_at, ...)`` of
    every landed change message, replays included."""
    frames = []
    for source in retail.CDC_SOURCES:
        bronze = run.bronze(source)
        op = F.col("payload.op")
        frames.append(bronze.select(
            F.lit(source).alias("source"),
            shape.cdc_field(op, KEY_OF[source]).cast("bigint").alias("event_key"),
            F.col("payload.source.lsn").alias("lsn"),
            op.alias("op"),
            "source_file_name", "landed_at",
            F.col("payload.ts_ms").alias("capture_ms"),
            F.col("payload.source.ts_ms").alias("commit_ms")))
    return _union(frames)


def replayed_events(run: Run) -> DataFrame:
    return (cdc_events(run).groupBy("source", "event_key", "lsn")
            .agg(F.count("*").alias("copies"), F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"))
            .where(F.col("copies") > 1))


def cdc_replayed_events(spark, feed_dir: str) -> DataFrame:
    return replayed_events(Run.start(spark, feed_dir, "replays"))


def out_of_order_keys(run: Run) -> DataFrame:
    firsts = (cdc_events(run).groupBy("source", "event_key", "lsn")
              .agg(F.min("landed_at").alias("landed_at")))
    return sequences.count_inversions(firsts, ["source", "event_key"], "lsn", "landed_at")


def cdc_out_of_order_keys(spark, feed_dir: str) -> DataFrame:
    return out_of_order_keys(Run.start(spark, feed_dir, "out-of-order"))


def freshness(run: Run) -> DataFrame:
    delay = (F.unix_micros(F.col("landed_at")) - F.col("commit_ms") * F.lit(1000)) / F.lit(1e6)
    return (cdc_events(run).withColumn("delay", delay)
            .groupBy("source", F.to_date("landed_at").alias("landed_day"))
            .agg(F.count("*").alias("events"),
                 F.count_if(F.col("delay") > 3600).alias("late_events"),
                 F.max("delay").cast("double").alias("max_delay_seconds")))


def ingest_freshness(spark, feed_dir: str) -> DataFrame:
    return freshness(Run.start(spark, feed_dir, "freshness"))


def capture_lag(run: Run, accuracy: int = 10_000) -> DataFrame:
    lag = (F.col("capture_ms") - F.col("commit_ms")).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (cdc_events(run).groupBy("source")
            .agg(F.count("*").alias("events"), q.alias("q"))
            .select("source", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def cdc_capture_lag_approx(spark, feed_dir: str) -> DataFrame:
    return capture_lag(Run.start(spark, feed_dir, "capture-lag"))


# -- money --------------------------------------------------------------------

def _norm_status(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


def gateway_mismatch(run: Run) -> DataFrame:
    lines = valid_rows(run, "payment_gateway_logs").where(F.col("payment_id").isNotNull())
    outcome = (lines.groupBy("payment_id")
               .agg(F.max(F.col("event_name") == "PAYMENT_SUCCESS").alias("ok"),
                    F.max(F.col("event_name") == "PAYMENT_FAILED").alias("failed"))
               .select("payment_id",
                       F.when(F.col("ok"), "SUCCESS").when(F.col("failed"), "FAILED").alias("gateway_outcome"))
               .where(F.col("gateway_outcome").isNotNull()))
    db = live(run, "payments", ["order_id", "payment_status"]).select("payment_id", "order_id", _norm_status("payment_status").alias("db_status"))
    j = db.join(outcome, "payment_id")
    bad = (((F.col("gateway_outcome") == "FAILED") & F.col("db_status").isin("SUCCESS", "REFUNDED"))
           | ((F.col("gateway_outcome") == "SUCCESS") & (F.col("db_status") == "FAILED")))
    return j.where(bad).select("payment_id", "order_id", "gateway_outcome", "db_status")


def payment_gateway_mismatch(spark, feed_dir: str) -> DataFrame:
    return gateway_mismatch(Run.start(spark, feed_dir, "gateway-mismatch"))


def payment_balance(run: Run) -> DataFrame:
    paid = (live(run, "payments", ["order_id", "payment_status", "amount"]).where(_norm_status("payment_status") == "SUCCESS")
            .groupBy("order_id").agg(F.sum("amount").alias("paid")))
    orders = live(run, "orders", ["order_status", "total_amount"]).select("order_id", "order_status", "total_amount")
    j = orders.join(paid, "order_id", "left")
    paid_col = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(20,2)")
    balance = (F.col("total_amount") - paid_col).cast("decimal(20,2)")
    return (j.select("order_id", "order_status", "total_amount", paid_col.alias("paid"), balance.alias("balance"))
            .where(F.col("balance").isNull() | (F.col("balance") != 0)))


def order_payment_balance(spark, feed_dir: str) -> DataFrame:
    return payment_balance(Run.start(spark, feed_dir, "payment-balance"))


def order_value_quantiles(run: Run, accuracy: int = 10_000) -> DataFrame:
    orders = live(run, "orders", ["total_amount", "order_date_raw"]).where(F.col("total_amount").isNotNull())
    week = casts.week_start(casts.micros_ts("order_date_raw"))
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(week.alias("week_start"))
            .agg(F.count("*").alias("orders"), q.alias("q"))
            .select("week_start", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def order_value_quantiles_approx(spark, feed_dir: str) -> DataFrame:
    return order_value_quantiles(Run.start(spark, feed_dir, "order-quantiles"))


# -- shipments and returns --------------------------------------------------------

SHIPMENT_STAGES = ("CREATED", "IN_TRANSIT", "OUT_FOR_DELIVERY", "DELIVERED", "LOST")
RETURN_STAGES = ("REQUESTED", "APPROVED", "REFUNDED", "REJECTED")


def _stage_rank(c: str, ranks: dict[str, int]) -> Column:
    m = F.create_map(*[x for k, v in ranks.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[F.col(c)], F.lit(0))


def latest_shipments(run: Run) -> DataFrame:
    # DELIVERED and LOST are both final and rank equally.
    ranks = {"CREATED": 1, "IN_TRANSIT": 2, "OUT_FOR_DELIVERY": 3, "DELIVERED": 4, "LOST": 4}
    feed = run.bronze("shipments_api").withColumn("_rank", _stage_rank("shipment_status", ranks))
    top = L.latest(feed, "shipment_id", ["landed_at", "_rank"])
    fmt = F.lit("yyyy-MM-dd'T'HH:mm:ss")
    shipped = F.try_to_timestamp(F.col("shipped_date"), fmt)
    delivered = F.try_to_timestamp(F.col("delivered_date"), fmt)
    hours = (F.unix_micros(delivered) - F.unix_micros(shipped)) / F.lit(3.6e9)
    return top.select("shipment_id", "order_id", "carrier", "shipment_status",
                      shipped.alias("shipped_at"), delivered.alias("delivered_at"),
                      hours.cast("double").alias("transit_hours"))


def shipment_latest_status(spark, feed_dir: str) -> DataFrame:
    return latest_shipments(Run.start(spark, feed_dir, "shipments"))


def returns_per_product(run: Run) -> DataFrame:
    ranks = {"REQUESTED": 1, "APPROVED": 2, "REFUNDED": 3, "REJECTED": 3}
    feed = run.bronze("return_requests").withColumn("_rank", _stage_rank("return_status", ranks))
    top = L.latest(feed, "return_id", ["landed_at", "_rank"]).where(F.col("product_id").isNotNull())
    refunded = F.col("return_status") == "REFUNDED"
    returns = (top.groupBy("product_id")
               .agg(F.count_distinct("return_id").alias("returns"),
                    F.count_if(refunded).alias("refunded"),
                    F.coalesce(F.sum(F.when(refunded & (F.col("refund_amount") > 0), F.col("refund_amount"))),
                               F.lit(0.0)).alias("refund_total")))
    sold = live(run, "order_items", ["product_id"]).groupBy("product_id").agg(F.count("*").alias("sold_items"))
    j = returns.join(sold, "product_id", "left")
    sold_items = F.coalesce(F.col("sold_items"), F.lit(0).cast("bigint"))
    return j.select("product_id", "returns", "refunded", F.col("refund_total").cast("double"),
                    sold_items.alias("sold_items"),
                    F.when(sold_items > 0, F.col("returns") / sold_items).cast("double").alias("return_rate"))


def returns_by_product(spark, feed_dir: str) -> DataFrame:
    return returns_per_product(Run.start(spark, feed_dir, "returns"))


# -- customers and products ---------------------------------------------------------

def order_gaps(run: Run) -> DataFrame:
    orders = live(run, "orders", ["customer_id", "order_date_raw"]).where(
        F.col("customer_id").isNotNull() & F.col("order_date_raw").isNotNull())
    gaps = sequences.consecutive_gaps(orders.withColumn("_at", casts.micros_ts("order_date_raw")),
                                      "customer_id", "_at")
    day = F.lit(float(sequences.DAY_MICROS))
    return (gaps.where(F.col("n") >= 2)
            .select("customer_id", F.col("n").alias("orders"),
                    ((F.col("last") - F.col("first")) / (F.col("n") - 1) / day).alias("avg_gap_days"),
                    (F.col("max_gap") / day).alias("max_gap_days")))


def customer_order_gaps(spark, feed_dir: str) -> DataFrame:
    return order_gaps(Run.start(spark, feed_dir, "order-gaps"))


def stock_at_order(run: Run) -> DataFrame:
    items = (live(run, "order_items", ["product_id", "created_at"])
             .where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
             .select("order_item_id", "product_id", "created_at"))
    from strata.plans.gold import with_landing
    inv = with_landing(run, valid_rows(run, "inventory_snapshot"), "inventory_snapshot")
    per_file = (inv.where(F.col("product_id").isNotNull())
                .groupBy(F.col("product_id").cast("bigint").alias("product_id"), "source_file_name", "landed_at")
                .agg(F.sum("stock_quantity").cast("bigint").alias("stock")))
    # Two files landing at the same instant: the greater file name wins.
    snaps = L.latest(per_file, ["product_id", "landed_at"], ["source_file_name"]) \
        .select("product_id", F.col("landed_at").alias("snapshot_at"), "stock")
    joined = sequences.as_of_join(items, snaps, "product_id", "created_at", "snapshot_at", ["stock"])
    return joined.select("order_item_id", "product_id", "created_at", "snapshot_at",
                         F.col("stock").alias("stock_at_order"))


def inventory_at_order_time(spark, feed_dir: str) -> DataFrame:
    return stock_at_order(Run.start(spark, feed_dir, "stock-at-order"))


def pair_counts(run: Run, min_orders: int = 3) -> DataFrame:
    baskets = (live(run, "order_items", ["order_id", "product_id"]).where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
               .select("order_id", "product_id").distinct())
    # a product in fewer orders cannot be part of a pair that is in enough
    often = baskets.groupBy("product_id").count().where(F.col("count") >= min_orders)
    baskets = baskets.join(often, "product_id", "left_semi")
    a, b = baskets.alias("a"), baskets.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
    return (pairs.groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
            .agg(F.count("*").alias("orders"))
            .where(F.col("orders") >= min_orders))


def product_pair_counts(spark, feed_dir: str) -> DataFrame:
    return pair_counts(Run.start(spark, feed_dir, "pairs"))


def top_products(run: Run, k: int = 10) -> DataFrame:
    items = live(run, "order_items", ["product_id", "created_at", "item_total"]) \
        .where(F.col("product_id").isNotNull())
    weekly = (items.groupBy(casts.week_start("created_at").alias("week_start"), "product_id")
              .agg(F.coalesce(F.sum("item_total"), F.lit(0)).cast("decimal(30,2)").alias("net_value")))
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("net_value"), "product_id"))
    return (weekly.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("week_start", "rank", "product_id", "net_value"))


def top_products_weekly(spark, feed_dir: str) -> DataFrame:
    return top_products(Run.start(spark, feed_dir, "top-products"))


# -- logs ------------------------------------------------------------------------

def late_lines(run: Run) -> DataFrame:
    from strata.functions import logs
    rows = run.feed(retail.LOG_FEED).select("source_system", "landed_at",
                                            logs.event_time(F.col("value")).alias("event_time"))
    late = F.unix_micros("landed_at") - F.unix_micros("event_time") > F.lit(2 * 3_600_000_000)
    return (rows.where(F.col("event_time").isNotNull())
            .groupBy("source_system", F.to_date("event_time").alias("event_day"))
            .agg(F.count("*").alias("lines"), F.count_if(late).alias("late_lines")))


def late_log_lines(spark, feed_dir: str) -> DataFrame:
    return late_lines(Run.start(spark, feed_dir, "late-lines"))


def funnel(run: Run) -> DataFrame:
    clicks = valid_rows(run, "clickstream_logs").where(
        F.col("session_id").isNotNull() & (F.col("session_id") != "") & F.col("event_time").isNotNull())

    def saw(name: str) -> Column:
        return F.max(F.col("event_name") == name)

    sessions = clicks.groupBy("session_id").agg(
        F.to_date(F.min("event_time")).alias("session_day"),
        saw("PAGE_VIEW").alias("v"), saw("ADD_TO_CART").alias("c"),
        saw("CHECKOUT_STARTED").alias("k"), saw("ORDER_PLACED").alias("o"))
    return sessions.groupBy("session_day").agg(
        F.count("*").alias("sessions"), F.count_if("v").alias("viewed"), F.count_if("c").alias("carted"),
        F.count_if("k").alias("checkout"), F.count_if("o").alias("ordered"))


def clickstream_funnel(spark, feed_dir: str) -> DataFrame:
    return funnel(Run.start(spark, feed_dir, "funnel"))


def daily_visitors(run: Run, rsd: float = 0.005) -> DataFrame:
    clicks = valid_rows(run, "clickstream_logs").where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return clicks.groupBy(F.to_date("event_time").alias("event_day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("visitors"))


def daily_visitors_approx(spark, feed_dir: str) -> DataFrame:
    return daily_visitors(Run.start(spark, feed_dir, "visitors"))


def heavy_products(run: Run, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of product page views.

    Per-product counts are exact (partially aggregated, one row per
    product), which meets any approximate bound; the total is a window over
    the view count, read first as one number.
    """
    views = valid_rows(run, "clickstream_logs").where(
        (F.col("event_name") == "PAGE_VIEW") & F.col("product_id").isNotNull())
    per_product = views.groupBy("product_id").agg(F.count("*").alias("views"))
    total = views.count()
    return per_product.where(F.col("views") >= F.lit(share * total)).select("product_id", "views")


def heavy_products_approx(spark, feed_dir: str) -> DataFrame:
    return heavy_products(Run.start(spark, feed_dir, "heavy-products"))


def identity_clusters(run: Run) -> DataFrame:
    """Customers linked by a shared email (trimmed, lower-cased) or phone
    (digits only), transitively; clusters of two or more."""
    customers = valid_rows(run, "customers").where(F.col("customer_id").isNotNull())
    email = F.lower(F.trim(F.col("email")))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    links = customers.select("customer_id", F.concat(F.lit("e:"), email).alias("token")) \
        .where(email.isNotNull() & (email != "")) \
        .unionByName(customers.select("customer_id", F.concat(F.lit("p:"), phone).alias("token"))
                     .where(phone.isNotNull() & (phone != "")))
    comp = graph.components(links, "customer_id", "token")
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size"))


def customer_identity_clusters(spark, feed_dir: str) -> DataFrame:
    return identity_clusters(Run.start(spark, feed_dir, "identity-clusters"))


# -- order lifecycle and catalog coverage ----------------------------------------

# Steps an order may take: forward through fulfilment, cancellation before
# shipping, return after delivery.
ORDER_STEPS = {
    ("PLACED", "CONFIRMED"), ("CONFIRMED", "SHIPPED"), ("SHIPPED", "DELIVERED"),
    ("PLACED", "CANCELLED"), ("CONFIRMED", "CANCELLED"), ("DELIVERED", "RETURNED"),
}


def status_transitions(orders: DataFrame) -> DataFrame:
    """Status changes between consecutive events of each order.

    Events are ordered by ``cdc_lsn`` per order (replays once); statuses are
    compared trimmed and upper-cased; deletes end an order's sequence. A
    change is dated by the later event's ``updated_at``; ``expected`` says
    whether the step is one of the order lifecycle's steps.
    """
    events = (orders.where(F.col("order_id").isNotNull() & F.col("cdc_lsn").isNotNull())
              .select("order_id", "cdc_lsn", F.upper(F.trim("order_status")).alias("status"),
                      "updated_at_raw", "is_deleted")
              .dropDuplicates(["order_id", "cdc_lsn"]))
    by_order = Window.partitionBy("order_id").orderBy("cdc_lsn")
    steps = (events.withColumn("from_status", F.lag("status").over(by_order))
             .withColumn("_after_delete", F.lag("is_deleted").over(by_order))
             .where(~F.col("is_deleted") & ~F.coalesce(F.col("_after_delete"), F.lit(False))
                    & F.col("from_status").isNotNull() & F.col("status").isNotNull()
                    & (F.col("from_status") != F.col("status"))))
    return (steps.groupBy(casts.utc_day(casts.micros_ts("updated_at_raw")).alias("transition_day"),
                          "from_status", F.col("status").alias("to_status"))
            .agg(F.count("*").alias("transitions"))
            .select("transition_day", "from_status", "to_status", "transitions",
                    _expected_step().alias("expected")))


def _expected_step() -> Column:
    allowed = F.lit(False)
    for a, b in sorted(ORDER_STEPS):
        allowed = allowed | ((F.col("from_status") == a) & (F.col("to_status") == b))
    return allowed


def order_status_transitions(spark, feed_dir: str) -> DataFrame:
    """Order status changes per day, flagging steps outside the lifecycle."""
    run = Run.start(spark, feed_dir, "status-transitions")
    return status_transitions(valid_rows(run, "orders"))


def catalog_coverage(products: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor id of the current catalog: products, active products and
    their share, and whether the vendor dimension knows the vendor. Vendor
    ids are matched trimmed and upper-cased; products without one form a
    NULL group."""
    norm = F.upper(F.trim(F.col("vendor_id")))
    per_vendor = (products.select(norm.alias("vendor_key"), "is_active")
                  .groupBy("vendor_key")
                  .agg(F.count("*").alias("products"),
                       F.count_if(F.col("is_active")).alias("active_products")))
    known = (vendors.groupBy(norm.alias("vendor_key")).agg(F.min("vendor_name").alias("vendor_name"))
             .withColumn("_known", F.lit(True)))
    joined = per_vendor.join(known, "vendor_key", "left")
    return joined.select(F.col("vendor_key").alias("vendor_id"), "vendor_name",
                         F.coalesce("_known", F.lit(False)).alias("known_vendor"),
                         "products", "active_products",
                         (F.col("active_products") / F.col("products")).alias("active_share"))


def vendor_catalog_coverage(spark, feed_dir: str) -> DataFrame:
    """Catalog coverage per vendor from the product and vendor dimensions."""
    run = Run.start(spark, feed_dir, "vendor-coverage")
    build_tables(run, ["gold.dim_product", "gold.dim_vendor"])
    return catalog_coverage(run.table("gold.dim_product"), run.table("gold.dim_vendor"))
