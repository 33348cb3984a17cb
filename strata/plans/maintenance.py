"""Table maintenance: compaction, multi-column clustering, previews.

Both rewrites read the current version and write a new one, which readers
switch to atomically when it commits; the rows never change.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import layout
from strata.plans.context import Run
from strata.retail import FACT_CLUSTERING

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per data file: row count and min/max of ``cols`` (what Parquet keeps
    in its footers, as a table a planner or a person can read)."""
    aggs = [F.count("*").alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(*aggs)


def _ranged(name: str) -> list[str]:
    """Columns of which each file's range is kept: those that facts are looked up by."""
    return sorted({*FACT_CLUSTERING[name], "order_id"})


def compact(run: Run, name: str, target_bytes: int = TARGET_FILE_BYTES) -> tuple[int, int]:
    """Rewrite ``gold.<name>`` into files of about ``target_bytes``, keeping
    its clustering; returns rows before and after."""
    table = f"gold.{name}"
    before = run.table(table)
    rows_before = before.count()
    _, size = layout.file_stats(before)
    files = layout.target_files(size, target_bytes)
    rewritten = layout.zorder(before, list(FACT_CLUSTERING[name]), files=files)
    rows_after = run.lake.overwrite(rewritten, table).count()
    return rows_before, rows_after


def fact_compaction(spark, feed_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    run = Run.start(spark, feed_dir, "compaction")
    rows = [(name, *compact(run, name, target_bytes)) for name in FACT_CLUSTERING]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def cluster(run: Run, name: str) -> int:
    """Rewrite ``gold.<name>`` Z-ordered on its clustering columns, record
    per-file ranges, and return its row count."""
    table = f"gold.{name}"
    cols = list(FACT_CLUSTERING[name])
    current = run.table(table)
    written = run.lake.overwrite(layout.zorder(current, cols), table)
    run.lake.overwrite(file_ranges(written, _ranged(name)), f"gold.{name}_file_ranges")
    return written.count()


def file_index(run: Run, name: str) -> DataFrame:
    """The stored file ranges of ``gold.<name>``, made anew if they are those of an older version."""
    table, index = f"gold.{name}", f"gold.{name}_file_ranges"
    fact = run.table(table)
    version = run.lake.current_location(table).rsplit("/", 1)[-1]
    if run.lake.exists(index):
        known = run.lake.table(index)
        first = known.select("file").first()
        if first is not None and f"/{name}/{version}/" in unquote(first.file):
            return known
    return run.lake.overwrite(file_ranges(fact, _ranged(name)), index)


def matching_files(run: Run, name: str, column: str, keys: DataFrame) -> list[str]:
    """Files of ``gold.<name>`` that can hold one of ``keys`` (one column) in
    ``column``: ``order_id`` or one of those the fact is clustered on."""
    wanted = keys.toDF("_wanted")
    ranges = F.broadcast(file_index(run, name).select("file", f"min_{column}", f"max_{column}"))  # one row a file
    held = wanted.join(ranges, F.col("_wanted").between(F.col(f"min_{column}"), F.col(f"max_{column}")))
    return sorted(unquote(row.file) for row in held.select("file").distinct().collect())


def rows_with(run: Run, name: str, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``gold.<name>`` whose ``column`` is among ``keys``; only matching files are opened."""
    fact, files = run.table(f"gold.{name}"), matching_files(run, name, column, keys)
    rows = run.spark.read.schema(fact.schema).parquet(*files) if files else run.spark.createDataFrame([], fact.schema)
    return rows.join(keys.toDF("_wanted"), F.col(column) == F.col("_wanted"), "left_semi")


def fact_zorder(spark, feed_dir: str) -> DataFrame:
    run = Run.start(spark, feed_dir, "zorder")
    rows = [(name, cluster(run, name), ",".join(FACT_CLUSTERING[name])) for name in FACT_CLUSTERING]
    return spark.createDataFrame(rows, "table_name string, rows bigint, cluster_columns string")


def version_cleanup(run: Run, names: list[str], keep: dt.timedelta = dt.timedelta(hours=168)) -> DataFrame:
    """Delete versions of ``names`` that were replaced more than ``keep`` ago, and
    report every version and what became of it."""
    rows = [(name, version.number, version.written_at, version.rows, status)
            for name in names for version, status in run.lake.expire(name, keep)]
    return run.spark.createDataFrame(
        rows, "table_name string, version int, written_at timestamp, row_count bigint, status string")


def preview(df: DataFrame, n: int | None, order: list[str]) -> DataFrame:
    """The first ``n`` rows in the stated order (all rows without ``n``)."""
    ordered = df.orderBy(*order)
    return ordered.limit(n) if n is not None else ordered


def table_preview(spark, feed_dir: str, n: int = 20) -> DataFrame:
    run = Run.start(spark, feed_dir, "preview")
    events = run.feed("order_events").select(
        "source_file_name", F.col("payload.op").alias("op"), F.col("payload.source.lsn").alias("lsn"))
    return preview(events, n, ["source_file_name"])
