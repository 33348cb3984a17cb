"""Governance: table counts, job audit, count reconciliation, SLA checks.

Every report is one set-based plan. Table counts are a ``UNION ALL`` of one
count per table (an empty table reports 0); job and check configurations
are small literal DataFrames joined to those counts. A table that cannot
be read does not stop the run: it becomes a ``FAILED`` row with NULL counts
and the error text.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from strata import retail, session
from strata.operators import quality
from strata.plans.context import QUARANTINE_TABLE as QUARANTINE, Run
from strata.sources.lake import TableMissing

AUDIT_TABLE = "governance.pipeline_audit_log"
VALIDATION_TABLE = "governance.record_count_validation"
SLA_TABLE = "governance.sla_monitoring"

AUDIT_SCHEMA = StructType([
    StructField("audit_id", StringType()),
    StructField("pipeline_name", StringType()),
    StructField("pipeline_layer", StringType()),
    StructField("source_table", StringType()),
    StructField("target_table", StringType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("status", StringType()),
    StructField("records_read", LongType()),
    StructField("records_written", LongType()),
    StructField("records_failed", LongType()),
    StructField("error_message", StringType()),
    StructField("created_at", TimestampType()),
])

VALIDATION_SCHEMA = StructType([
    StructField("validation_id", StringType()),
    StructField("validation_name", StringType()),
    StructField("source_table", StringType()),
    StructField("target_table", StringType()),
    StructField("source_count", LongType()),
    StructField("target_count", LongType()),
    StructField("failed_count", LongType()),
    StructField("difference_count", LongType()),
    StructField("validation_status", StringType()),
    StructField("validation_message", StringType()),
    StructField("validation_timestamp", TimestampType()),
])

SLA_SCHEMA = StructType([
    StructField("sla_id", StringType()),
    StructField("pipeline_name", StringType()),
    StructField("pipeline_layer", StringType()),
    StructField("expected_duration_minutes", DoubleType()),
    StructField("actual_duration_minutes", DoubleType()),
    StructField("sla_status", StringType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("checked_at", TimestampType()),
])


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


# -- table counts -------------------------------------------------------------

def stored_table(run: Run, name: str) -> DataFrame:
    """A table as it is, by ``layer.table``, without running its job; bronze may
    come straight from its feed."""
    layer, table = name.split(".", 1)
    if layer == "bronze":
        return run.bronze(table)
    if name not in run.errors and not run.lake.exists(name):
        raise TableMissing(f"table or view not found: {name}")
    return run.table(name)


def table_counts(run: Run, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """``(table_name, record_count)`` for every readable table, plus the
    error text of each table that could not be read.

    Rows are counted where they are stored; without columns to read, that
    takes only the files' footers.
    """
    def opened(name: str) -> DataFrame | Exception:
        try:
            return stored_table(run, name)
        except (TableMissing, KeyError, AnalysisException) as exc:
            return exc

    frames, errors = [], {}
    with ThreadPoolExecutor(max_workers=8) as pool:
        found = list(pool.map(opened, names))
    for name, df in zip(names, found):
        if isinstance(df, Exception):
            errors[name] = run.errors.get(name, f"{type(df).__name__}: {df}")
            continue
        frames.append(df.agg(F.count("*").alias("record_count"))
                      .select(F.lit(name).alias("table_name"), "record_count"))
    base = run.spark.createDataFrame([], "table_name string, record_count bigint")
    return reduce(lambda a, b: a.unionByName(b), frames, base), errors


def quarantine_counts(run: Run) -> DataFrame:
    """Rejected rows per table in the ``bronze_to_silver`` stage."""
    return (run.quarantine().where(F.col("pipeline_stage") == quality.STAGE)
            .groupBy("table_name").agg(F.count("*").alias("failed")))


def build_all(run: Run, names: list[str]) -> None:
    """Run the jobs behind ``names``; a failing job is left for the audit to report."""
    from strata.plans.build import build_tables
    build_tables(run, names)


def layer_table_counts(spark, feed_dir: str) -> DataFrame:
    """Row counts of every bronze, silver and gold table after one run; a table
    whose job failed stops the report."""
    from strata.plans.build import raise_first
    run = Run.start(spark, feed_dir, "layer-counts")
    names = ([f"bronze.{s}" for s in retail.BRONZE_SOURCES]
             + [f"silver.{t}" for t in retail.SILVER_TABLES]
             + [f"gold.{t}" for t in retail.GOLD_TABLES])
    build_all(run, names)
    counts, errors = table_counts(run, names)
    raise_first(errors)
    return counts


# -- job audit ----------------------------------------------------------------

def _jobs_frame(run: Run, jobs) -> DataFrame:
    rows = [(j.pipeline_name, j.layer, j.source_table, j.target_table, j.quarantine_table,
             *run.times.get(j.target_table, (run.clock, run.clock))) for j in jobs]
    return run.spark.createDataFrame(
        rows, "pipeline_name string, pipeline_layer string, source_table string, target_table string, "
              "quarantine_table string, start_time timestamp, end_time timestamp")


def audit_jobs(run: Run, jobs=retail.AUDITED_JOBS) -> DataFrame:
    """Audit rows for ``jobs``: rows read, written and failed, or the failure,
    and when each job began and ended in this run."""
    names = sorted({j.source_table for j in jobs} | {j.target_table for j in jobs})
    counts, errors = table_counts(run, names)
    cfg = _jobs_frame(run, jobs)
    src = counts.select(F.col("table_name").alias("source_table"), F.col("record_count").alias("records_read"))
    tgt = counts.select(F.col("table_name").alias("target_table"), F.col("record_count").alias("records_written"))
    failed = quarantine_counts(run).select(F.col("table_name").alias("quarantine_table"),
                                           F.col("failed").alias("q_failed"))
    error_rows = [(n, e) for n, e in errors.items()]
    errs = run.spark.createDataFrame(error_rows, "table_name string, error string") if error_rows \
        else run.spark.createDataFrame([], "table_name string, error string")
    src_err = errs.select(F.col("table_name").alias("source_table"), F.col("error").alias("src_error"))
    tgt_err = errs.select(F.col("table_name").alias("target_table"), F.col("error").alias("tgt_error"))
    joined = (cfg.join(F.broadcast(src), "source_table", "left")
                 .join(F.broadcast(tgt), "target_table", "left")
                 .join(F.broadcast(failed), "quarantine_table", "left")
                 .join(F.broadcast(src_err), "source_table", "left")
                 .join(F.broadcast(tgt_err), "target_table", "left"))
    error = F.coalesce(F.col("src_error"), F.col("tgt_error"))
    ok = error.isNull()
    fail_count = F.when(F.col("quarantine_table").isNull(), F.lit(0).cast("bigint")) \
        .otherwise(F.coalesce(F.col("q_failed"), F.lit(0).cast("bigint")))
    return joined.select(
        F.expr("uuid()").alias("audit_id"),
        "pipeline_name", "pipeline_layer", "source_table", "target_table",
        "start_time", "end_time",
        F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(ok, F.col("records_read")).cast("bigint").alias("records_read"),
        F.when(ok, F.col("records_written")).cast("bigint").alias("records_written"),
        F.when(ok, fail_count).cast("bigint").alias("records_failed"),
        error.alias("error_message"),
        _ts(run.clock).alias("created_at"),
    )


def job_audit_run(spark, feed_dir: str) -> DataFrame:
    """Run every silver and gold job once, then audit them into the audit log."""
    run = Run.start(spark, feed_dir, "job-audit")
    build_all(run, [j.target_table for j in retail.AUDITED_JOBS])
    rows = audit_jobs(run)
    written = run.lake.append(rows, AUDIT_TABLE, AUDIT_SCHEMA)
    return written.select("pipeline_name", "pipeline_layer", "status", "records_read",
                          "records_written", "records_failed", "error_message", "audit_id",
                          "start_time", "end_time")


def audit_record(run: Run, pipeline_name: str, layer: str, source_table: str, target_table: str,
                 start: dt.datetime, end: dt.datetime, status: str, records_read: int | None,
                 records_written: int | None, records_failed: int | None,
                 error_message: str | None = None) -> DataFrame:
    """Append one audit record, creating the audit table if absent."""
    row = run.spark.createDataFrame(
        [(pipeline_name, layer, source_table, target_table, start, end, status,
          records_read, records_written, records_failed, error_message)],
        "pipeline_name string, pipeline_layer string, source_table string, target_table string, "
        "start_time timestamp, end_time timestamp, status string, records_read bigint, "
        "records_written bigint, records_failed bigint, error_message string")
    stamped = row.withColumn("audit_id", F.expr("uuid()")).withColumn("created_at", _ts(session.run_clock()))
    return run.lake.append(stamped, AUDIT_TABLE, AUDIT_SCHEMA)


def audit_record_append(spark, feed_dir: str) -> DataFrame:
    """Append one finished job's audit record to a log holding the recorded runs."""
    run = Run.start(spark, feed_dir, "audit-append")
    run.lake.append(run.feed("run_audit"), AUDIT_TABLE, AUDIT_SCHEMA)
    utc = dt.timezone.utc
    return audit_record(run, "silver_orders_cdc_load", "silver", "bronze.orders", "silver.orders",
                        dt.datetime(2026, 6, 1, 2, 0, 0, tzinfo=utc),
                        dt.datetime(2026, 6, 1, 2, 7, 30, tzinfo=utc),
                        "SUCCESS", 100, 97, 3, None)


def summarize_audit(audit: DataFrame) -> DataFrame:
    """Runs and summed counts per layer and status (NULL when all are NULL)."""
    return audit.groupBy("pipeline_layer", "status").agg(
        F.count("*").alias("runs"),
        F.sum("records_read").alias("records_read"),
        F.sum("records_written").alias("records_written"),
        F.sum("records_failed").alias("records_failed"))


def audit_summary(spark, feed_dir: str) -> DataFrame:
    run = Run.start(spark, feed_dir, "audit-summary")
    return summarize_audit(run.feed("run_audit"))


# -- count reconciliation -----------------------------------------------------

MATCH = "Source count matches target count"
MISMATCH = "Source count does not match target count"


def reconcile(run: Run, checks=retail.COUNT_CHECKS, at: dt.datetime | None = None) -> DataFrame:
    """Evaluate count checks as one plan; missing tables give ``FAILED`` rows."""
    at = at or session.run_clock()
    names = sorted({c.source_table for c in checks} | {c.target_table for c in checks})
    counts, errors = table_counts(run, names)
    rows = [(c.validation_name, c.source_table, c.target_table, c.mode, c.quarantine_table,
             c.source_table in errors or c.target_table in errors) for c in checks]
    cfg = run.spark.createDataFrame(rows, "validation_name string, source_table string, "
                                          "target_table string, mode string, quarantine_table string, "
                                          "missing boolean")
    src = counts.select(F.col("table_name").alias("source_table"), F.col("record_count").alias("source_count"))
    tgt = counts.select(F.col("table_name").alias("target_table"), F.col("record_count").alias("target_count"))
    failed = quarantine_counts(run).select(F.col("table_name").alias("quarantine_table"),
                                           F.col("failed").alias("q_failed"))
    j = (cfg.join(F.broadcast(src), "source_table", "left")
            .join(F.broadcast(tgt), "target_table", "left")
            .join(F.broadcast(failed), "quarantine_table", "left"))
    three_way = F.col("mode") == "source_equals_target_plus_failed"
    two_way = F.col("mode") == "source_equals_target"
    failed_count = F.when(three_way, F.coalesce(F.col("q_failed"), F.lit(0).cast("bigint")))
    diff = (F.when(three_way, F.col("source_count") - F.col("target_count") - failed_count)
             .when(two_way, F.col("source_count") - F.col("target_count")))
    missing = F.col("missing")
    status = (F.when(missing, "FAILED").when(diff.isNull(), "FAILED")
               .when(diff == 0, "PASS").otherwise("FAIL"))
    suffix = F.when(three_way, F.lit(" plus failed count.")).otherwise(F.lit("."))
    message = (F.when(missing, F.lit("Table not found."))
                .when(diff.isNull(), F.concat(F.lit("Unknown validation mode: "), F.col("mode")))
                .when(diff == 0, F.concat(F.lit(MATCH), suffix))
                .otherwise(F.concat(F.lit(MISMATCH), suffix)))
    def null_if_missing(c: Column) -> Column:
        return F.when(~missing, c).cast("bigint")

    return j.select(
        F.expr("uuid()").alias("validation_id"),
        "validation_name", "source_table", "target_table",
        null_if_missing(F.col("source_count")).alias("source_count"),
        null_if_missing(F.col("target_count")).alias("target_count"),
        null_if_missing(failed_count).alias("failed_count"),
        null_if_missing(diff).alias("difference_count"),
        status.alias("validation_status"),
        message.alias("validation_message"),
        _ts(at).alias("validation_timestamp"),
    )


def _reconciliation_run(run: Run, at: dt.datetime | None = None) -> DataFrame:
    build_all(run, [c.target_table for c in retail.COUNT_CHECKS])
    results = reconcile(run, at=at)
    return run.lake.append(results, VALIDATION_TABLE, VALIDATION_SCHEMA)


def count_reconciliation_run(spark, feed_dir: str) -> DataFrame:
    """Run silver and fact jobs, reconcile counts, append the results."""
    run = Run.start(spark, feed_dir, "reconciliation")
    written = _reconciliation_run(run)
    return written.select("validation_name", "source_count", "target_count", "failed_count",
                          "difference_count", "validation_status", "validation_message",
                          "validation_id", "validation_timestamp")


def _history_of_two_runs(spark, feed_dir: str, label: str) -> DataFrame:
    run = Run.start(spark, feed_dir, label)
    _reconciliation_run(run)
    return _reconciliation_run(run)


def reconciliation_summary(spark, feed_dir: str) -> DataFrame:
    """Checks per status over the validation history (two runs)."""
    history = _history_of_two_runs(spark, feed_dir, "reconciliation-summary")
    return history.groupBy("validation_status").agg(F.count("*").alias("checks"))


def reconciliation_history(spark, feed_dir: str) -> DataFrame:
    """Validation results newest first (two runs)."""
    history = _history_of_two_runs(spark, feed_dir, "reconciliation-history")
    return history.select("validation_name", "source_count", "target_count", "failed_count",
                          "difference_count", "validation_status", "validation_timestamp",
                          "validation_id").orderBy(F.desc("validation_timestamp"))


# -- SLA ----------------------------------------------------------------------

def sla_limit(layer: Column) -> Column:
    """Minutes allowed for a layer; other or NULL layers get the default."""
    limits = F.create_map(*[x for k, v in retail.SLA_LIMIT_MINUTES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(limits[layer], F.lit(retail.SLA_DEFAULT_MINUTES))


def evaluate_sla(audit: DataFrame, checked_at: dt.datetime) -> DataFrame:
    """One row per successful run with both times: duration against its limit."""
    runs = audit.where((F.col("status") == "SUCCESS") & F.col("start_time").isNotNull()
                       & F.col("end_time").isNotNull())
    expected = sla_limit(F.col("pipeline_layer"))
    actual = (F.unix_micros(F.col("end_time")) - F.unix_micros(F.col("start_time"))) / F.lit(60_000_000.0)
    return runs.select(
        "pipeline_name", "pipeline_layer",
        expected.cast("double").alias("expected_duration_minutes"),
        actual.cast("double").alias("actual_duration_minutes"),
        F.when(actual <= expected, "MET").otherwise("BREACHED").alias("sla_status"),
        "start_time", "end_time",
        F.expr("uuid()").alias("sla_id"),
        _ts(checked_at).alias("checked_at"),
    )


def sla_check_run(spark, feed_dir: str) -> DataFrame:
    """Rebuild the SLA table from the recorded runs."""
    run = Run.start(spark, feed_dir, "sla-check")
    sla = evaluate_sla(run.feed("run_audit"), run.clock)
    return run.lake.overwrite(sla, SLA_TABLE)


def summarize_sla(sla: DataFrame) -> DataFrame:
    return sla.groupBy("pipeline_layer", "sla_status").agg(
        F.count("*").alias("runs"),
        F.round(F.avg("actual_duration_minutes"), 2).alias("avg_minutes"),
        F.max("actual_duration_minutes").alias("max_minutes"))


def sla_summary(spark, feed_dir: str) -> DataFrame:
    return summarize_sla(sla_check_run(spark, feed_dir))
