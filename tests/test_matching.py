"""Orders and payments matched over micro-batches, restarts and odd events."""

import pytest
from pyspark.sql import functions as F

from strata.plans.context import Run
from strata.streaming import matching


def land(spark, source, target, part, parts):
    """Add the change events whose file falls into ``part`` to the feeds under ``target``."""
    for name in ("order_events", "payment_events"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.where(F.pmod(F.xxhash64("source_file_name"), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.fixture
def feeds(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/quality_rules.parquet").write.parquet(f"{tmp_path}/feeds/quality_rules.parquet")
    return f"{tmp_path}/feeds"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_batches_and_restarts_do_not_change_the_matches(spark, small_dir, feeds, tmp_path):
    want = rows(matching.order_payment_match_stream(spark, small_dir))
    assert any(r[-1] for r in want) and not all(r[-1] for r in want)
    for part in range(3):  # files arrive in no order; each round is a restart
        land(spark, small_dir, feeds, part, 3)
        run = Run.on(spark, feeds, f"{tmp_path}/lake")
        matching.follow(run, max_files=1)
        if part == 1:
            assert 0 < len(rows(matching.paid_orders(run))) < len(want)
    assert rows(matching.paid_orders(run)) == want
    matching.follow(run)
    assert rows(matching.paid_orders(run)) == want


def test_the_first_payment_within_a_day_counts(spark):
    day = 86_400_000_000
    changes = "order_id long, customer_id long, total_amount decimal(10,2), order_date_raw long, cdc_operation string, cdc_lsn long"
    orders = spark.createDataFrame([(1, 9, None, 5, "c", 20), (1, 8, None, 99, "c", 30), (2, 9, None, 5, "u", 20), (3, 9, None, None, "c", 1), (4, 9, None, 7, "c", 1)], changes)
    paid = spark.createDataFrame([(1, " success", day + 5), (1, "SUCCESS", 4), (1, "FAILED", 5), (4, "SUCCESS", day + 8), (None, "SUCCESS", 7), (4, "SUCCESS", None)],
                                 "order_id long, payment_status string, updated_at_raw long")
    run = Run.start(spark, "unused", "matching-test")
    for (_, table, reduced, key, order), events in zip(matching.SIDES, (orders, paid)):
        matching.merge.append_changes(run.lake, table, reduced(events), key, order, 0)
    got = {r.order_id: (r.customer_id, r.paid_at and r.paid_at.microsecond) for r in matching.paid_orders(run).collect()}
    assert got == {1: (9, 5), 4: (9, None)}
