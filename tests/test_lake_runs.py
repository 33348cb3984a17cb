"""Runs over several days, failures and retries on one lake."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import retail
from strata.operators import graph
from strata.plans import daily, gold, governance, silver
from strata.plans.context import QUARANTINE_TABLE, Run
from strata.sources import discovery
from strata.sources.lake import Lake

SPLIT = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)


def land(spark, source, target, rows, skip=()):
    """Append the landed rows that satisfy ``rows`` to the feeds under ``target``."""
    for name in [*retail.FEED_OF_SOURCE.values(), retail.LOG_FEED, "quality_rules"]:
        if name in skip:
            continue
        feed = spark.read.parquet(f"{source}/{name}.parquet")
        if "landed_at" in feed.columns:
            feed = feed.where(rows)
        elif os.path.exists(f"{target}/{name}.parquet"):
            continue
        feed.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.fixture
def names():
    return ([f"silver.{t}" for t in retail.SILVER_TABLES] + [f"gold.{t}" for t in retail.GOLD_TABLES]
            + [f"bronze.{s}" for s in retail.BRONZE_SOURCES])


def counts(run, names):
    found, errors = governance.table_counts(run, names)
    assert not errors
    return {r.table_name: r.record_count for r in found.collect()}


def test_the_second_day_reaches_every_layer(spark, small_dir, tmp_path, names):
    feeds, root = str(tmp_path / "feeds"), str(tmp_path / "lake")
    land(spark, small_dir, feeds, F.col("landed_at") < SPLIT)
    daily.daily(Run.on(spark, feeds, root), retries=0, delay_s=0)
    first = counts(Run.on(spark, feeds, root), names)
    discovery.set_enabled(Run.on(spark, feeds, root), "payments", False)
    land(spark, small_dir, feeds, F.col("landed_at") >= SPLIT)
    daily.daily(Run.on(spark, feeds, root), retries=0, delay_s=0)
    second = counts(Run.on(spark, feeds, root), names)
    for table in ("bronze.payments", "silver.payments", "gold.fact_payments", "gold.payment_failure_summary"):
        assert second[table] == first[table]
    discovery.set_enabled(Run.on(spark, feeds, root), "payments", True)
    run = Run.on(spark, feeds, root)
    audit = daily.daily(run, retries=0, delay_s=0)
    third = counts(run, names)
    assert third["silver.payments"] > second["silver.payments"]
    whole = Run.start(spark, small_dir, "whole")
    governance.build_all(whole, [n for n in names if not n.startswith("bronze")])
    assert third == counts(whole, names)
    checks = run.lake.table(governance.VALIDATION_TABLE, governance.VALIDATION_SCHEMA)
    assert {r.validation_status for r in checks.select("validation_status").distinct().collect()} == {"PASS"}
    mine = audit.where(F.col("created_at") == F.lit(run.clock)).collect()
    assert len(mine) == 21 and len({r.start_time for r in mine}) > 5 and all(r.start_time < r.end_time for r in mine)
    versions = run.lake._versions("silver.orders")
    gold.gold_daily_sales(spark, run)
    assert run.lake._versions("silver.orders") == versions  # a job on an existing lake reads what is there


def test_audit_and_reconciliation_report_a_missing_feed(spark, small_dir, tmp_path):
    land(spark, small_dir, str(tmp_path), F.lit(True), skip=("vendor_master",))
    audit = {r.pipeline_name: r for r in governance.job_audit_run(spark, str(tmp_path)).collect()}
    failed = {name for name, r in audit.items() if r.status == "FAILED"}
    assert len(audit) == 21 and failed == {"silver_vendor_master_load", "gold_dim_vendor_build"}
    assert all(audit[n].records_read is None and audit[n].error_message for n in failed)
    checks = {r.validation_name: r.validation_status for r in governance.count_reconciliation_run(spark, str(tmp_path)).collect()}
    assert len(checks) == 10 and [n for n, s in checks.items() if s != "PASS"] == ["bronze_to_silver_vendor_master"]


def test_reconciliation_counts_what_is_stored(spark, small_dir):
    run = Run.start(spark, small_dir, "extra-rows")
    run.table("silver.orders")
    folder = run.lake.current_location("silver.orders") + "/_dq_valid=true"
    spark.read.parquet(folder).limit(5).write.mode("append").parquet(folder)
    check = retail.CountCheck("orders", "bronze.orders", "silver.orders", "source_equals_target_plus_failed", "orders")
    row = governance.reconcile(run, (check,)).first()
    assert (row.validation_status, row.difference_count) == ("FAIL", -5)


def test_a_retry_keeps_the_rejected_rows(spark, small_dir, monkeypatch):
    run = Run.start(spark, small_dir, "retry")
    write = Lake.replace_slice
    monkeypatch.setattr(Lake, "replace_slice", lambda *a, **k: (_ for _ in ()).throw(OSError("no space")))
    with pytest.raises(OSError):
        silver.build_silver(run, "order_items")
    assert not run.lake.exists("silver.order_items")
    monkeypatch.setattr(Lake, "replace_slice", write)
    valid = run.table("silver.order_items").count()
    rejected = run.quarantine().where("table_name = 'order_items'").count()
    assert rejected > 0 and valid + rejected == run.feed("order_item_events").count()
    assert run.lake.exists(QUARANTINE_TABLE)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(700).select(F.col("id").alias("entity"), F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("token"))
    alone = spark.createDataFrame([(9000, -1), (9001, -2), (None, 5), (9002, None)], "entity long, token long")
    found = {r.entity: r.component for r in graph.components(chain.unionByName(alone)).collect()}
    assert found == {**{i: 0 for i in range(700)}, 9000: 9000, 9001: 9001, 9002: 9002}
