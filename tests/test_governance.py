import datetime as dt

from pyspark.sql import functions as F

from strata import retail
from strata.plans import governance
from strata.plans.context import Run

UTC = dt.timezone.utc


def test_sla_limits_at_the_edge_and_for_unknown_layers(spark):
    start = dt.datetime(2026, 6, 1, 2, 0, tzinfo=UTC)
    rows = [("a", "silver", start, start + dt.timedelta(minutes=20), "SUCCESS"),
            ("b", "silver", start, start + dt.timedelta(minutes=20, microseconds=1), "SUCCESS"),
            ("c", "Gold", start, start + dt.timedelta(minutes=29), "SUCCESS"),
            ("d", None, start, start - dt.timedelta(minutes=1), "SUCCESS"),
            ("e", "bronze", start, None, "SUCCESS"),
            ("f", "bronze", start, start, "FAILED")]
    audit = spark.createDataFrame(rows, "pipeline_name string, pipeline_layer string, start_time timestamp, "
                                        "end_time timestamp, status string")
    out = {r.pipeline_name: (r.expected_duration_minutes, r.sla_status)
           for r in governance.evaluate_sla(audit, start).collect()}
    assert out == {"a": (20.0, "MET"), "b": (20.0, "BREACHED"), "c": (30.0, "MET"), "d": (30.0, "MET")}


def test_missing_tables_fail_their_checks_without_stopping(spark, small_dir):
    run = Run.start(spark, small_dir, "reconcile-test")
    checks = (retail.CountCheck("ok", "bronze.orders", "silver.orders", "source_equals_target_plus_failed", "orders"),
              retail.CountCheck("missing", "silver.orders", "gold.nowhere", "source_equals_target"),
              retail.CountCheck("odd_mode", "bronze.orders", "silver.orders", "sideways"))
    run.table("silver.orders")
    out = {r.validation_name: r for r in governance.reconcile(run, checks).collect()}
    assert out["ok"].validation_status == "PASS"
    assert out["ok"].validation_message == "Source count matches target count plus failed count."
    assert out["missing"].validation_status == "FAILED" and out["missing"].source_count is None
    assert out["odd_mode"].validation_status == "FAILED" and out["odd_mode"].difference_count is None


def test_audit_reports_a_missing_table_as_a_failed_row(spark, small_dir):
    run = Run.start(spark, small_dir, "audit-test")
    jobs = (retail.Job("silver_orders_cdc_load", "silver", "bronze.orders", "silver.orders", "orders"),
            retail.Job("gold_ghost_build", "gold", "gold.nowhere", "gold.ghost"))
    run.table("silver.orders")
    out = {r.pipeline_name: r for r in governance.audit_jobs(run, jobs).collect()}
    good, bad = out["silver_orders_cdc_load"], out["gold_ghost_build"]
    assert good.status == "SUCCESS" and good.records_read == good.records_written + good.records_failed
    assert bad.status == "FAILED" and bad.records_read is None and "gold.nowhere" in bad.error_message


def test_layer_counts_follow_the_laws(spark, small_dir):
    counts = {r.table_name: r.record_count for r in governance.layer_table_counts(spark, small_dir).collect()}
    feed = spark.read.parquet(f"{small_dir}/order_events.parquet").count()
    assert counts["bronze.orders"] == feed
    for fact in ("orders", "order_items", "payments"):
        assert counts[f"gold.fact_{fact}"] == counts[f"silver.{fact}"]
    assert len(counts) == 33
    assert F is not None
