"""Deleted customers leave no personal data anywhere in a lake."""

import dataclasses
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import erasure, refresh
from strata.plans.build import build_tables, raise_first
from strata.plans.context import Run
from strata.sources.lake import Lake
from strata.streaming import bronze_load

# Customers and contact data made up for these tests.
PEOPLE = [  # customer, log position, operation, name
    (1, 10, "c", "Gonegirl"), (1, 10, "c", "Gonegirl"), (1, 20, "u", "Goneagain"), (1, 30, "d", None),
    (2, 11, "c", "Backman"), (2, 21, "d", None), (2, 31, "c", "Backman"),
    (3, 12, "c", "Staying"), (None, 13, "c", "Nobody"), (None, 14, "d", None),
    (4, None, "c", "Gonetie"), (4, None, "d", None), (5, 15, "c", "Keptnull"), (5, None, "d", None),
]


def land(spark, small_dir, people, folder, part):
    schema = spark.read.parquet(f"{small_dir}/customer_events.parquet").schema
    rows = []
    for n, (customer, position, op, name) in enumerate(people):
        image = dict(customer_id=customer, first_name=name, last_name=name, email=name and f"{name}@example.com", phone=name, city="Pune")
        rows.append((f"{part}-{n}", {("before" if op == "d" else "after"): image, "op": op, "source": {"lsn": position}, "ts_ms": 1000 * n}))
    made = spark.createDataFrame(rows, T.StructType([schema["source_file_name"], schema["payload"]])).withColumn("landed_at", F.timestamp_seconds(F.lit(1_780_000_000)))
    made.select(*schema.names).coalesce(1).write.mode("append").parquet(f"{folder}/customer_events.parquet")


def stored_text(root):
    """Everything in the Parquet files below a folder, also in those that no table reads."""
    return " ".join(str(pq.ParquetFile(os.path.join(folder, name)).read().to_pylist())
                    for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet"))


@pytest.fixture
def feeds(spark, small_dir, tmp_path):
    for name in ("quality_rules", "order_events", "order_item_events", "payment_events", "product_catalog"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    land(spark, small_dir, PEOPLE, tmp_path, "first")
    return str(tmp_path)


def names(run):
    rows = run.bronze("customers").select(F.coalesce("payload.after.first_name", "payload.before.first_name"))
    return sorted(r[0] for r in rows.collect() if r[0])


def test_no_table_version_or_quarantined_record_keeps_erased_data(spark, small_dir, feeds):
    run = Run.start(spark, feeds, "erasure")
    bronze_load.load_feed(run, "customers")
    tables = ["silver.customers", "gold.dim_customer", "gold.customer_360_summary"]
    for _ in range(2):  # leaves an older version of each
        raise_first(build_tables(run, tables, rebuild=True))
        run.times.clear()
    refresh.refresh_all(run, parts=2)
    before = {name: run.lake.table(name).count() for name in tables}
    assert "Gone" in stored_text(run.lake.root)
    assert erasure.erase_deleted_customers(run) == []
    text = stored_text(run.lake.root)
    assert "Gone" not in text and all(name in text for name in ("Backman", "Staying", "Nobody", "Keptnull"))
    assert {name: run.lake.table(name).count() for name in tables} == before
    assert names(run) == ["Backman", "Backman", "Keptnull", "Nobody", "Staying"]

    erasure.erase_deleted_customers(run)  # again: nothing changes
    assert names(run) == ["Backman", "Backman", "Keptnull", "Nobody", "Staying"]
    land(spark, small_dir, [(3, 40, "d", None), (6, 41, "c", "Newcomer")], feeds, "second")
    for _ in range(2):  # a load after the erasure adds only what is new, once
        bronze_load.load_feed(run, "customers")
        assert run.bronze("customers").count() == len(PEOPLE) + 2
    erasure.erase_deleted_customers(run)
    assert names(run) == ["Backman", "Backman", "Keptnull", "Newcomer", "Nobody"]
    assert "Staying" not in stored_text(run.lake.root)
    refresh.refresh_all(run)  # goes on from its erased entries
    text = str(run.lake.table("gold.customer_360_summary").collect())
    assert "Newcomer" in text and "Gone" not in text and "Staying" not in text


def test_folders_of_earlier_runs_are_named_not_deleted(spark, feeds):
    first = Run.start(spark, feeds, "erasure")
    bronze_load.load_feed(first, "customers")
    raise_first(build_tables(first, ["gold.dim_customer"]))
    later = dataclasses.replace(first, lake=Lake(spark, first.lake.root))
    left = erasure.erase_deleted_customers(later)
    assert sorted(folder.removeprefix(first.lake.root) for folder in left) == [
        "/bronze/customers/data", "/gold/dim_customer/v=00000001", "/silver/customers/v=00000001"]
    assert all(os.path.exists(folder.removeprefix("file:")) for folder in left)
    assert "Goneagain" not in str(later.table("gold.dim_customer").collect())
