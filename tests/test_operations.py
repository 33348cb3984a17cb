"""Expected values are written by hand from what each report promises."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata import retail
from strata.plans import gold, operations, quality_reports
from strata.plans.context import Run

DAY = 86_400_000_000
START = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def at(days):
    return dt.datetime(2026, 3, 1) + dt.timedelta(days=days)


@pytest.fixture
def feeds(spark, small_dir, tmp_path):
    """Feeds with the landed schemas that hold only the rows a test gives."""

    def write(**tables):
        for name in [*retail.FEED_OF_SOURCE.values(), retail.LOG_FEED, "quality_rules"]:
            schema = spark.read.parquet(f"{small_dir}/{name}.parquet").schema
            rows = [json.dumps(r, default=str) for r in tables.get(name, [])]
            lines = spark.createDataFrame([(r,) for r in rows], "j string")
            lines.select(F.from_json("j", schema).alias("r")).select("r.*").write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def event(lsn, op, row, day=0):
    side = "before" if op == "d" else "after"
    return {"source_file_name": f"raw/f{lsn}", "landed_at": at(day), "payload": {side: row, "op": op, "ts_ms": 0, "source": {"lsn": lsn, "ts_ms": 0}}}


def order(lsn, key, day, customer=1, op="c", total=10.0):
    return event(lsn, op, {"order_id": key, "customer_id": customer, "order_status": "PLACED", "order_date": START + day * DAY, "total_amount": total})


def test_fulfilment_follows_each_live_order(spark, feeds):
    def ship(key, shipment, sent, came):
        return {"order_id": key, "shipment_id": shipment, "shipped_date": sent, "delivered_date": came, "landed_at": at(5), "source_file_name": "s"}

    folder = feeds(
        order_events=[order(1, 1, 0), order(1, 1, 0), order(2, 2, 1), order(3, 3, 1), event(4, "d", {"order_id": 3})],
        payment_events=[event(k, "c", {"payment_id": k, "order_id": 1, "payment_status": s, "updated_at": START + d * DAY, "payment_amount": 5.0})
                        for k, s, d in ((5, " success ", 2), (6, "SUCCESS", 1), (7, "FAILED", 0))],
        shipment_feed=[ship(1, "a", "2026-03-02T00:00:00", None), ship(1, "a", "2026-03-02T00:00:00", "2026-03-04T12:00:00"),
                       ship(1, "b", "bad", "2026-03-03T00:00:00"), ship(2, "c", None, "2026-03-05T00:00:00"), ship(2, "d", None, None)],
        return_requests=[{"return_id": r, "order_id": 1, "landed_at": at(9), "source_file_name": "r"} for r in ("x", "x", "y")])
    got = {r.order_id: tuple(r)[1:] for r in operations.order_fulfilment(spark, folder).collect()}
    assert got == {1: ("PLACED", at(0), at(1), at(1), at(3.5), 2, 84.0), 2: ("PLACED", at(1), None, None, None, 0, None)}


def test_carts_without_a_later_order_are_listed(spark, feeds):
    def line(session, user, minute, name, product=""):
        text = f"2026-03-01 10:{minute:02d}:00 INFO user_id={user} session_id={session} event={name}" + (f" product_id={product}" if product else "")
        return {"value": text, "source_system": "clickstream_logs", "landed_at": at(1), "source_file_name": "l"}

    folder = feeds(
        service_logs=[line("s1", 1, 0, "ADD_TO_CART", 7), line("s1", 1, 0, "ADD_TO_CART", 7), line("s1", 1, 3, "ADD_TO_CART", 8),
                      line("s1", 1, 9, "PAGE_VIEW"), line("s2", 1, 0, "ADD_TO_CART", 7), line("s2", 1, 0, "REMOVE_FROM_CART", 7),
                      line("s3", 2, 0, "ADD_TO_CART", 7), line("s4", 3, 0, "ADD_TO_CART", 7), line("s4", 3, 1, "ORDER_PLACED")],
        order_events=[order(1, 1, 1, customer=2), order(2, 2, 5, customer=1)],
        product_catalog=[{"product_id": "7", "product_name": "p", "selling_price": "2.50", "is_active": "true", "landed_at": at(0), "source_file_name": "c"}],
        customer_events=[event(1, "c", {"customer_id": 1, "email": "a@example.org"})])
    got = [tuple(r) for r in operations.abandoned_carts(spark, folder).collect()]
    assert got == [("s1", 1, dt.datetime(2026, 3, 1, 10, 9), 2, Decimal("2.50"), "a@example.org")]


def test_snapshot_changes_compare_each_collector_with_itself(spark):
    def row(file, day, key, name, price):
        return (f"raw/{file}", at(day), key, name, price)

    rows = [row("1_a", 0, 1, "x", 1), row("1_a", 0, 2, "y", 2), row("1_a", 0, 3, None, 3), row("2_b", 1, 9, "z", 9),
            row("3_a", 2, 1, "x", 5), row("3_a", 2, 1, "x", 5), row("3_a", 2, 3, None, 3), row("3_a", 2, 4, "n", 4), row("3_a", 2, None, "n", 4),
            row("4_a", 3, 1, "x", 5), row("4_a", 3, 3, None, 3), row("4_a", 3, 4, "n", 4)]
    frame = spark.createDataFrame(rows, "source_file_name string, landed_at timestamp, id int, name string, price int")
    got = sorted(tuple(r) for r in operations.snapshot_changes(frame, "id", ("name", "price")).collect())
    assert got == [("raw/3_a", 1, "CHANGED", ["price"]), ("raw/3_a", 2, "REMOVED", []), ("raw/3_a", 4, "ADDED", [])]


def test_profile_counts_nulls_blanks_and_lengths(spark):
    frame = spark.createDataFrame([("a", 1, None), (" \t\n", 1, None), ("", None, None), ("ünï", 2, None), (None, 2, None)], "t string, n int, x string")
    got = {r.column_name: tuple(r)[2:] for r in operations.profile(frame, "f").collect()}
    assert got == {"t": (5, 1, 2, 3, 4), "n": (5, 1, 0, None, 2), "x": (5, 5, 0, None, 0)}


def test_rejected_rows_name_every_failed_rule(spark, small_dir):
    got = operations.rejected_row_reasons(spark, small_dir)
    assert got.where("size(failed_rules) = 0").count() == 0
    per_table = {r.table_name: r["count"] for r in got.groupBy("table_name").count().collect()}
    counts = {r.table_name: r.invalid_rows for r in quality_reports.dq_counts(spark, small_dir).collect()}
    assert per_table == {t: n for t, n in counts.items() if n}


def test_stock_alerts_and_daily_sales_from_hand_written_rows(spark, feeds):
    def stock(product, amount, level, file="i", day=0):
        return {"inventory_id": f"I{product}", "product_id": str(product), "warehouse_location": "W", "stock_quantity": amount,
                "reorder_level": level, "landed_at": at(day), "source_file_name": file}

    folder = feeds(
        inventory_snapshot=[stock(1, "0", None), stock(2, "3", "5"), stock(3, "9", "5"), stock(4, "4", None), stock(5, "9", "5"), stock(5, "1", "5", "j", 1)],
        order_events=[order(1, 1, 0, total=10.0), order(2, 2, 0, customer=1, total=20.0), order(3, 3, 1, customer=2, total=5.0), event(4, "d", {"order_id": 3})])
    run = Run.start(spark, folder, "by-hand")
    alerts = {r.product_id: (r.stock_status, r.shortfall) for r in gold.gold_inventory_alerts(spark, run).collect()}
    assert alerts == {1: ("OUT_OF_STOCK", None), 2: ("LOW_STOCK", 2), 3: ("OK", 0), 4: ("OK", None), 5: ("LOW_STOCK", 4)}
    sales = gold.gold_daily_sales(spark, run).collect()
    assert len(sales) == 1 and Decimal("30.00") in tuple(sales[0]) and 2 in tuple(sales[0])


def test_the_greatest_row_of_the_latest_file_describes_a_product(spark, feeds):
    def product(name, brand, price, file, day):
        return {"product_id": "7", "product_name": name, "brand": brand, "selling_price": price, "landed_at": at(day), "source_file_name": file}

    folder = feeds(product_catalog=[product("z", "z", "9", "a", 0), product("x", None, "5", "b", 1), product("x", "b", "1", "b", 1),
                                    product("x", "b", "2", "b", 1), product("w", "z", "9", "b", 1), product("x", "b", "2", "a2", 1)])
    row = gold.gold_dim_product(spark, folder).collect()
    assert [(r.product_name, r.brand, r.selling_price, r.last_seen_file) for r in row] == [("x", "b", Decimal("2.00"), "b")]
