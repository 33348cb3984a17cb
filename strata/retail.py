"""The retail configuration: feeds, column specs, jobs and checks.

The engine is generic; this module is the one place that knows the shop's
tables. Specs are plain data so that adding a feed or a job is a new row,
not new code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Change-data-capture sources (one message per landed file).
CDC_SOURCES = ("customers", "orders", "order_items", "payments")

# Input table holding each source's landed rows, and the source it feeds.
FEED_OF_SOURCE = {
    "customers": "customer_events",
    "orders": "order_events",
    "order_items": "order_item_events",
    "payments": "payment_events",
    "product_catalog": "product_catalog",
    "inventory_snapshot": "inventory_snapshot",
    "vendor_master": "vendor_master",
    "return_requests": "return_requests",
    "shipments_api": "shipment_feed",
}
# The three log sources share one input table, split by ``source_system``.
LOG_SOURCES = ("clickstream_logs", "app_events_logs", "payment_gateway_logs")
LOG_FEED = "service_logs"
CSV_SOURCES = ("product_catalog", "inventory_snapshot", "vendor_master")
JSON_SOURCES = ("return_requests", "shipments_api")

BRONZE_SOURCES = CDC_SOURCES + CSV_SOURCES + JSON_SOURCES + LOG_SOURCES


@dataclass(frozen=True)
class CdcSpec:
    """Silver shape of one change feed.

    ``columns`` rows are ``(output, kind, row_field)``; kinds: ``long``,
    ``text``, ``money`` (decimal(10,2)), ``raw`` (epoch microseconds kept as
    bigint), ``ts`` (epoch microseconds as timestamp), and envelope fields
    ``op``, ``deleted``, ``lsn``, ``event_ms``, ``event_ts``.
    """

    name: str
    key: str
    columns: tuple[tuple[str, str, str | None], ...]


CDC_SPECS = {
    "orders": CdcSpec("orders", "order_id", (
        ("order_id", "long", "order_id"),
        ("customer_id", "long", "customer_id"),
        ("order_date_raw", "raw", "order_date"),
        ("order_status", "text", "order_status"),
        ("total_amount", "money", "total_amount"),
        ("city", "text", "city"),
        ("state", "text", "state"),
        ("updated_at_raw", "raw", "updated_at"),
        ("cdc_operation", "op", None),
        ("is_deleted", "deleted", None),
        ("cdc_lsn", "lsn", None),
    )),
    "payments": CdcSpec("payments", "payment_id", (
        ("payment_id", "long", "payment_id"),
        ("order_id", "long", "order_id"),
        ("amount", "money", "payment_amount"),
        ("payment_status", "text", "payment_status"),
        ("payment_method", "text", "payment_method"),
        ("transaction_id", "text", "transaction_id"),
        ("payment_date_raw", "raw", "payment_date"),
        ("updated_at_raw", "raw", "updated_at"),
        ("cdc_operation", "op", None),
        ("is_deleted", "deleted", None),
        ("cdc_lsn", "lsn", None),
    )),
    "customers": CdcSpec("customers", "customer_id", (
        ("customer_id", "long", "customer_id"),
        ("first_name", "text", "first_name"),
        ("last_name", "text", "last_name"),
        ("email", "text", "email"),
        ("phone", "text", "phone"),
        ("city", "text", "city"),
        ("state", "text", "state"),
        ("country", "text", "country"),
        ("created_at_raw", "raw", "created_at"),
        ("updated_at_raw", "raw", "updated_at"),
        ("created_at", "ts", "created_at"),
        ("updated_at", "ts", "updated_at"),
        ("cdc_operation", "op", None),
        ("cdc_event_ts_ms", "event_ms", None),
        ("cdc_event_timestamp", "event_ts", None),
        ("is_deleted", "deleted", None),
        ("cdc_lsn", "lsn", None),
    )),
    "order_items": CdcSpec("order_items", "order_item_id", (
        ("order_item_id", "long", "order_item_id"),
        ("order_id", "long", "order_id"),
        ("product_id", "long", "product_id"),
        ("quantity", "long", "quantity"),
        ("unit_price", "money", "unit_price"),
        ("item_total", "money", "item_total"),
        ("discount_amount", "money", "discount_amount"),
        ("created_at_raw", "raw", "created_at"),
        ("created_at", "ts", "created_at"),
        ("cdc_operation", "op", None),
        ("cdc_event_ts_ms", "event_ms", None),
        ("cdc_event_timestamp", "event_ts", None),
        ("is_deleted", "deleted", None),
        ("cdc_lsn", "lsn", None),
    )),
}


@dataclass(frozen=True)
class FlatSpec:
    """Silver shape of a CSV snapshot: ``(column, kind)``, kinds ``text``,
    ``int``, ``money``, ``bool``. ``key`` names the column that identifies a
    row in reports."""

    name: str
    key: str | None
    columns: tuple[tuple[str, str], ...]


FLAT_SPECS = {
    "product_catalog": FlatSpec("product_catalog", "product_id", (
        ("product_id", "int"), ("product_name", "text"), ("category", "text"),
        ("brand", "text"), ("vendor_id", "text"), ("mrp", "money"),
        ("selling_price", "money"), ("is_active", "bool"), ("_rescued_data", "text"),
    )),
    "inventory_snapshot": FlatSpec("inventory_snapshot", None, (
        ("inventory_id", "text"), ("product_id", "int"), ("warehouse_location", "text"),
        ("stock_quantity", "int"), ("reorder_level", "int"), ("last_updated", "text"),
    )),
    "vendor_master": FlatSpec("vendor_master", "vendor_id", (
        ("vendor_id", "text"), ("vendor_name", "text"), ("vendor_city", "text"),
        ("vendor_state", "text"), ("vendor_contact_email", "text"), ("is_active", "bool"),
        ("_rescued_data", "text"),
    )),
}


@dataclass(frozen=True)
class LogSpec:
    """Silver shape of a log source: ``(column, parser, key)`` with parsers
    ``text``, ``id`` and ``amount``."""

    name: str
    fields: tuple[tuple[str, str, str], ...]


LOG_SPECS = {
    "clickstream_logs": LogSpec("clickstream_logs", (
        ("user_id", "id", "user_id"), ("session_id", "text", "session_id"),
        ("event_name", "text", "event"), ("product_id", "id", "product_id"),
        ("page", "text", "page"), ("device", "text", "device"),
    )),
    "app_events_logs": LogSpec("app_events_logs", (
        ("service", "text", "service"), ("event_name", "text", "event"),
        ("order_id", "id", "order_id"), ("customer_id", "id", "customer_id"),
        ("payment_id", "id", "payment_id"), ("amount", "amount", "amount"),
        ("transaction_id", "text", "transaction_id"), ("product_id", "id", "product_id"),
        ("stock_quantity", "id", "stock_quantity"), ("reorder_level", "id", "reorder_level"),
        ("carrier", "text", "carrier"), ("tracking_id", "text", "tracking_id"),
        ("status", "text", "status"),
    )),
    "payment_gateway_logs": LogSpec("payment_gateway_logs", (
        ("gateway", "text", "gateway"), ("event_name", "text", "event"),
        ("order_id", "id", "order_id"), ("payment_id", "id", "payment_id"),
        ("amount", "amount", "amount"), ("status", "text", "status"),
        ("failure_reason", "text", "failure_reason"),
        ("transaction_id", "text", "transaction_id"), ("refund_id", "text", "refund_id"),
    )),
}

# Row types of the change feeds as the source database defines them; the
# envelope around them is the same for every feed.
CDC_ROW_TYPES = {
    "customers": ("customer_id bigint, first_name string, last_name string, email string, phone string, "
                  "city string, state string, country string, created_at bigint, updated_at bigint"),
    "orders": ("order_id bigint, customer_id bigint, order_status string, order_date bigint, "
               "total_amount double, city string, state string, updated_at bigint"),
    "order_items": ("order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
                    "unit_price double, discount_amount double, item_total double, created_at bigint"),
    "payments": ("payment_id bigint, order_id bigint, payment_method string, payment_status string, "
                 "payment_amount double, transaction_id string, payment_date bigint, updated_at bigint"),
}
CDC_SOURCE_BLOCK = ("version string, connector string, name string, ts_ms bigint, snapshot string, "
                    "db string, ts_us bigint, schema string, table string, txId bigint, lsn bigint")


def cdc_envelope(source: str) -> str:
    """DDL of one landed change message: the ``payload`` envelope."""
    row = CDC_ROW_TYPES[source]
    return (f"payload struct<before: struct<{_colon(row)}>, after: struct<{_colon(row)}>, "
            f"source: struct<{_colon(CDC_SOURCE_BLOCK)}>, "
            "transaction: struct<id: string, total_order: bigint, data_collection_order: bigint>, "
            "op: string, ts_ms: bigint, ts_us: bigint>")


def _colon(ddl: str) -> str:
    return ", ".join(f"`{name}`: {kind}" for name, kind in (f.strip().split(" ", 1) for f in ddl.split(",")))


RULED_TABLES = CSV_SOURCES + CDC_SOURCES
SILVER_TABLES = RULED_TABLES + LOG_SOURCES
#: The column that names a row of each rule-checked table in reports.
ROW_KEY = {"product_catalog": "product_id", "inventory_snapshot": "inventory_id", "vendor_master": "vendor_id",
           **{name: spec.key for name, spec in CDC_SPECS.items()}}


@dataclass(frozen=True)
class Job:
    """One audited job: what it reads, what it writes, and which quarantine
    slice holds its rejected rows (None for jobs without rules)."""

    pipeline_name: str
    layer: str
    source_table: str
    target_table: str
    quarantine_table: str | None = None


AUDITED_JOBS = (
    Job("silver_product_catalog_load", "silver", "bronze.product_catalog", "silver.product_catalog", "product_catalog"),
    Job("silver_inventory_snapshot_load", "silver", "bronze.inventory_snapshot", "silver.inventory_snapshot", "inventory_snapshot"),
    Job("silver_vendor_master_load", "silver", "bronze.vendor_master", "silver.vendor_master", "vendor_master"),
    Job("silver_customers_cdc_load", "silver", "bronze.customers", "silver.customers", "customers"),
    Job("silver_orders_cdc_load", "silver", "bronze.orders", "silver.orders", "orders"),
    Job("silver_order_items_cdc_load", "silver", "bronze.order_items", "silver.order_items", "order_items"),
    Job("silver_payments_cdc_load", "silver", "bronze.payments", "silver.payments", "payments"),
    Job("silver_clickstream_logs_parse", "silver", "bronze.clickstream_logs", "silver.clickstream_logs"),
    Job("silver_app_events_logs_parse", "silver", "bronze.app_events_logs", "silver.app_events_logs"),
    Job("silver_payment_gateway_logs_parse", "silver", "bronze.payment_gateway_logs", "silver.payment_gateway_logs"),
    Job("gold_dim_product_scd1", "gold", "silver.product_catalog", "gold.dim_product"),
    Job("gold_dim_customer_scd2", "gold", "silver.customers", "gold.dim_customer"),
    Job("gold_dim_vendor_build", "gold", "silver.vendor_master", "gold.dim_vendor"),
    Job("gold_fact_orders_build", "gold", "silver.orders", "gold.fact_orders"),
    Job("gold_fact_order_items_build", "gold", "silver.order_items", "gold.fact_order_items"),
    Job("gold_fact_payments_build", "gold", "silver.payments", "gold.fact_payments"),
    Job("gold_daily_sales_summary_build", "gold", "gold.fact_orders", "gold.daily_sales_summary"),
    Job("gold_payment_failure_summary_build", "gold", "gold.fact_payments", "gold.payment_failure_summary"),
    Job("gold_product_performance_summary_build", "gold", "gold.fact_order_items", "gold.product_performance_summary"),
    Job("gold_customer_360_summary_build", "gold", "gold.fact_orders", "gold.customer_360_summary"),
    Job("gold_inventory_alert_summary_build", "gold", "silver.inventory_snapshot", "gold.inventory_alert_summary"),
)

GOLD_TABLES = tuple(j.target_table.split(".", 1)[1] for j in AUDITED_JOBS if j.layer == "gold")


@dataclass(frozen=True)
class CountCheck:
    """A reconciliation: ``source = target + failed`` or ``source = target``."""

    validation_name: str
    source_table: str
    target_table: str
    mode: str
    quarantine_table: str | None = None


COUNT_CHECKS = tuple(
    CountCheck(f"bronze_to_silver_{t}", f"bronze.{t}", f"silver.{t}",
               "source_equals_target_plus_failed", t)
    for t in RULED_TABLES
) + tuple(
    CountCheck(f"silver_to_gold_fact_{t}", f"silver.{t}", f"gold.fact_{t}", "source_equals_target")
    for t in ("orders", "order_items", "payments")
)

# SLA limits in minutes per pipeline layer; any other layer gets the default.
SLA_LIMIT_MINUTES = {"bronze": 15.0, "silver": 20.0, "gold": 30.0}
SLA_DEFAULT_MINUTES = 30.0

# Clustering keys of the fact tables.
FACT_CLUSTERING = {
    "fact_orders": ("customer_id", "order_date"),
    "fact_payments": ("order_id", "payment_date"),
    "fact_order_items": ("product_id", "order_id"),
}
