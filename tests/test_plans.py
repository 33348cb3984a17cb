"""Plan shape: bronze to silver is a single scan with no shuffle and no Python."""

from strata.plans import silver
from strata.plans.context import Run


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_rows_need_no_shuffle_and_no_python(spark, small_dir):
    run = Run.start(spark, small_dir, "plan-test")
    for table in ("orders", "order_items", "product_catalog", "clickstream_logs"):
        text = plan_text(silver.tagged_rows(run, table))
        assert "Exchange" not in text, table
        assert "Python" not in text and "ArrowEval" not in text, table
        assert "WholeStageCodegen" in text or "*(" in text, table


def test_scan_reads_only_needed_columns(spark, small_dir):
    run = Run.start(spark, small_dir, "prune-test")
    df = silver.typed_rows(run, "orders").select("order_id", "total_amount")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "payload" in text and "ReadSchema" in text
    assert "landed_at" not in text.split("ReadSchema")[1][:300]
