"""Tables by name in SQL, their versions, and reports over failing jobs."""

import dataclasses
import datetime as dt
import os
from collections import defaultdict

import pytest

from strata.plans import governance, maintenance, quality_reports, sales
from strata.plans.context import Run
from strata.sources.lake import Lake


def test_sql_reads_each_new_version_by_name(spark, tmp_path):
    run = Run.on(spark, "unused", str(tmp_path / "lake"))
    run.lake.overwrite(spark.range(3), "gold.numbers")
    before = spark.sql("SELECT * FROM gold.numbers")
    assert before.count() == 3
    run.lake.overwrite(spark.range(5).selectExpr("id", "id * 2 AS twice"), "gold.numbers")
    assert spark.sql("SELECT sum(twice) FROM gold.numbers").first()[0] == 20
    run.lake.overwrite(spark.createDataFrame([(1, True), (2, False)], "id int, _dq_valid boolean"), "silver.checked", partition_by=["_dq_valid"])
    assert [tuple(r) for r in spark.sql("SELECT * FROM silver.checked").collect()] == [(1,)]
    spark.sql("DROP VIEW gold.numbers")
    run.lake.append(spark.range(2), "bronze.events", spark.range(1).schema)
    again = Run.on(spark, "unused", str(tmp_path / "lake"))
    assert sorted(again.name_tables()) == ["bronze.events", "gold.numbers", "silver.checked"]
    again.lake.append(spark.range(2), "bronze.events", spark.range(1).schema)
    assert spark.sql("SELECT * FROM bronze.events").count() == 4 and spark.sql("SELECT * FROM gold.numbers").count() == 5


def test_only_own_versions_replaced_long_ago_are_deleted(spark, tmp_path):
    days = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 10, 17)]
    lake = Lake(spark, str(tmp_path / "lake"), clock=days[0])
    lake.overwrite(spark.range(1), "gold.t")
    lake = Lake(spark, str(tmp_path / "lake"))  # another run
    for n, day in enumerate(days[1:], 2):
        lake = dataclasses.replace(lake, clock=day)
        lake.overwrite(spark.range(n), "gold.t")
    kept = spark.read.parquet(f"{lake.location('gold.t')}/v=00000003")
    run = Run(spark, "unused", dataclasses.replace(lake, clock=days[3] + dt.timedelta(hours=1)))
    got = [(r.version, r.row_count, r.status) for r in maintenance.version_cleanup(run, ["gold.t"], dt.timedelta(hours=168)).collect()]
    assert got == [(1, 1, "expired"), (2, 2, "deleted"), (3, 3, "kept"), (4, 4, "current")]
    assert os.path.exists(f"{lake.location('gold.t')}/v=00000001") and not os.path.exists(f"{lake.location('gold.t')}/v=00000002")
    assert kept.count() == 3 and lake.table("gold.t").count() == 4
    again = maintenance.version_cleanup(run, ["gold.t"], dt.timedelta(hours=168)).collect()
    assert [r.status for r in again] == ["expired", "kept", "current"]


def test_city_sales_equal_a_plain_computation(spark, small_dir):
    got = sales.city_category_sales(spark, small_dir)
    assert [f.dataType.simpleString() for f in got.schema] == ["date", "string", "string", "bigint", "bigint", "decimal(30,2)"]

    def live(name, key):
        newest = {}
        for r in spark.table(f"gold.{name}").collect():
            if r[key] is not None and (r[key] not in newest or r.cdc_lsn > newest[r[key]].cdc_lsn):
                newest[r[key]] = r
        return {k: r for k, r in newest.items() if not r.is_deleted}

    orders, items = live("fact_orders", "order_id"), live("fact_order_items", "order_item_id")
    versions, category = defaultdict(list), {r.product_id: r.category for r in spark.table("gold.dim_product").collect()}
    for r in spark.table("gold.dim_customer").collect():
        versions[r.customer_id].append(r)
    want = defaultdict(lambda: [set(), 0, 0])
    for item in items.values():
        order = orders.get(item.order_id)
        if order is None:
            continue
        known = sorted(versions[order.customer_id], key=lambda r: r.version)
        then = [r for r in known if order.order_date and r.valid_from <= order.order_date]
        city = (then[-1] if then else known[0]).city if known else None
        group = want[order.order_date and order.order_date.date().replace(day=1), city, category.get(item.product_id)]
        group[0].add(item.order_id)
        group[1] += item.quantity or 0
        group[2] += (item.quantity * item.unit_price if item.quantity is not None and item.unit_price is not None else 0) - (item.discount_amount or 0)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == {k: (len(a), b, c) for k, (a, b, c) in want.items()}


@pytest.mark.parametrize("report", [governance.layer_table_counts, quality_reports.quarantine_by_table])
def test_a_missing_feed_stops_reports_that_count_all_tables(spark, small_dir, tmp_path, report):
    for name in os.listdir(small_dir):
        if name != "vendor_master.parquet":
            os.symlink(f"{small_dir}/{name}", tmp_path / name)
    with pytest.raises(RuntimeError, match="vendor_master"):
        report(spark, str(tmp_path))
