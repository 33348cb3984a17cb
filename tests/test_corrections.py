"""Releasing quarantined rows, exporting a customer's records, paying vendors."""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from strata import retail
from strata.plans import maintenance, privacy, quality_reports, sales, silver
from strata.plans.build import build_tables, raise_first
from strata.plans.context import RULES_TABLE, Run

RUN_TIMES = ("processed_timestamp", "ingestion_timestamp", "load_date", "error_timestamp", "record_data")


def content(df):
    return Counter(tuple(r) for r in df.select(*[c for c in df.columns if c not in RUN_TIMES]).collect())


def test_release_leaves_what_a_build_with_the_relaxed_rules_would(spark, small_dir):
    tables = [f"silver.{t}" for t in retail.RULED_TABLES]
    run = Run.start(spark, small_dir, "release")
    released = Counter(r.table_name for r in quality_reports.quarantine_release(spark, run).collect())
    assert sum(released.values()) > 0
    plain = Run.start(spark, small_dir, "relaxed")
    plain.lake.overwrite(run.lake.table(RULES_TABLE), RULES_TABLE)
    raise_first(build_tables(plain, tables))
    for name in tables:
        assert content(run.table(name)) == content(plain.table(name))
    assert content(run.quarantine()) == content(plain.quarantine())
    assert run.quarantine().select("error_timestamp").distinct().count() == 1
    assert all(silver.release(run, table).isEmpty() for table in retail.RULED_TABLES)


def test_an_export_holds_every_row_of_the_customer_and_opens_few_files(spark, small_dir):
    run = Run.start(spark, small_dir, "export")
    got = privacy.customer_data_export(spark, run, 17).collect()
    count = Counter(r.table_name for r in got)
    orders = {r.order_id for r in run.table("gold.fact_orders").where("customer_id = 17").collect()}
    rejected = [json.loads(r.record_data) for r in run.quarantine().collect()]
    orders |= {r["order_id"] for r in rejected if r["table_name"] == "orders" and r.get("customer_id") == 17 and "order_id" in r}
    for name in privacy.FACTS:
        assert count[f"gold.{name}"] == sum(r.order_id in orders for r in run.table(f"gold.{name}").collect())
    assert count["quarantine_records"] == sum(r.get("customer_id") == 17 or r.get("order_id") in orders for r in rejected)
    returns = run.bronze("return_requests").collect()
    assert count["bronze.return_requests"] == sum(r.customer_id == 17 or r.order_id in orders for r in returns)
    assert all(set(json.loads(r.record)) == set(run.table("silver.customers").columns) for r in got if r.table_name == "silver.customers")
    assert privacy.customer_records(run, -5).count() == 0


def test_only_files_whose_range_holds_a_key_are_opened(spark, lake):
    fact = spark.range(1000).select(F.col("id").alias("order_id"), (F.col("id") % 7).alias("product_id"))
    run = Run(spark, "unused", lake)
    lake.overwrite(fact.repartitionByRange(10, "order_id"), "gold.fact_order_items")
    keys = spark.createDataFrame([(3,), (5,), (998,), (5000,)], "k long")
    assert len(maintenance.matching_files(run, "fact_order_items", "order_id", keys)) == 2
    assert {r.order_id for r in maintenance.rows_with(run, "fact_order_items", "order_id", keys).collect()} == {3, 5, 998}
    lake.overwrite(fact.where("order_id > 900").coalesce(1), "gold.fact_order_items")  # the ranges are out of date now
    assert {r.order_id for r in maintenance.rows_with(run, "fact_order_items", "order_id", keys).collect()} == {998}
    assert maintenance.rows_with(run, "fact_order_items", "order_id", keys.where("k > 1000")).count() == 0


def test_vendors_are_paid_for_kept_orders_less_refunds(spark):
    # Made-up sales and returns for the test.
    march, april = dt.datetime(2026, 3, 31, 23, 59), dt.datetime(2026, 4, 1)
    items = spark.createDataFrame(
        [(1, 1, 2, Decimal("10.00"), Decimal("1.50"), march), (2, 1, 1, Decimal("10.00"), None, april),
         (3, 2, 5, Decimal("1.00"), None, march), (4, 1, 9, Decimal("9.00"), None, march), (1, 7, None, Decimal("3.00"), None, None)],
        "order_id long, product_id long, quantity long, unit_price decimal(10,2), discount_amount decimal(10,2), created_at timestamp")
    orders = spark.createDataFrame([(1, "PLACED"), (2, None), (3, " cancelled ")], "order_id long, order_status string")
    returns = spark.createDataFrame(
        [("r1", 1, "REFUNDED", 2.005, "2026-04-09"), ("r1", 1, "REFUNDED", 2.005, "2026-04-09"), ("r2", 2, "REFUNDED", 4.0, "9999-99-99"),
         ("r3", 1, "REQUESTED", 5.0, "2026-04-09"), ("r4", 1, "REFUNDED", -5.0, "2026-04-09"), ("r5", 1, "REFUNDED", None, None)],
        "return_id string, product_id long, return_status string, refund_amount double, return_date string")
    products = spark.createDataFrame([(1, " v1"), (2, "V2")], "product_id int, vendor_id string")
    vendors = spark.createDataFrame([("V1", "One")], "vendor_id string, vendor_name string")
    got = {(r.vendor_id, r.month and r.month.month): (r.vendor_name, r.units, *map(str, (r.sales, r.refunds, r.balance)))
           for r in sales.vendor_statement(items, orders, returns, products, vendors).collect()}
    assert got == {("V1", 3): ("One", 2, "18.50", "0.00", "18.50"), ("V1", 4): ("One", 1, "10.00", "2.01", "7.99"),
                   ("V2", None): (None, 0, "0.00", "4.00", "-4.00"), (None, None): (None, 0, "0.00", "0.00", "0.00")}
