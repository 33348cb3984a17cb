"""Incremental bronze loads: each landed file is appended exactly once.

A load is a file stream run with ``availableNow``: it picks up every file
not seen before, appends it with lineage columns through the Parquet file
sink (partitioned by load date), records progress in the source's checkpoint, and stops. A rerun with
no new files appends nothing; a restart after a failure resumes from the
checkpoint, and the sink's commit log keeps half-written batches invisible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import retail
from strata.plans.context import Run
from strata.sources import discovery, feeds, raw
from strata.sources.lake import PART, Lake


def checkpoint(lake: Lake, name: str) -> str:
    return f"{lake.root}/_checkpoints/{name}"


def append_stream(rows: DataFrame, lake: Lake, source: str, system=None) -> None:
    """Append a stream of landed rows to ``bronze.<source>`` with lineage.

    A bronze table that was written anew since its first load (``rewrite``) is one
    in numbered parts; each further batch becomes a part of its own.
    """
    system = source if system is None else system
    name = f"bronze.{source}"
    out = feeds.with_lineage(rows, system, lake.clock)
    writer = (out.writeStream.option("checkpointLocation", checkpoint(lake, name))
              .trigger(availableNow=True))
    if lake.parts(name):
        writer = writer.foreachBatch(lambda batch, number: _add_part(lake, name, batch, number + 1))
    else:
        folder = f"{lake.location(name)}/data"
        if not lake.exists(name):
            lake.own.add(folder)
        writer = writer.format("parquet").partitionBy("load_date").option("path", folder)
    writer.start().awaitTermination()


def _add_part(lake: Lake, name: str, batch: DataFrame, part: int) -> None:
    """Store a batch as ``part``; a batch that is repeated replaces its first try."""
    lake.replace_parts(batch.withColumn(PART, F.lit(part)), name, {part})


def rewrite(lake: Lake, source: str, rows: DataFrame) -> None:
    """Store ``rows`` in place of all that was loaded into ``bronze.<source>``. The
    last load must have ended; later ones add to ``rows`` what is new."""
    lake.replace_parts(rows.withColumn(PART, F.lit(0)), f"bronze.{source}")


def stored_schema(spark, lake: Lake, source: str, infer: Callable[[], StructType]) -> StructType:
    """The schema of a JSON feed, inferred on its first load and kept beside the
    checkpoints, so every later load reads with the same one."""
    path = f"{lake.root}/_schemas/{source}"
    schema = raw.load_schema(spark, path)
    if schema is None:
        schema = infer()
        raw.store_schema(spark, schema, path)
    return schema


def load_feed(run: Run, source: str, max_files: int | None = None) -> None:
    """Load one source from its landed feed table, read as a stream."""
    if source in retail.LOG_SOURCES:
        stream = feeds.stream_feed(run.spark, run.feeds, retail.LOG_FEED, max_files)
        stream = stream.where(F.col("source_system") == source).drop("source_system")
    else:
        feed = retail.FEED_OF_SOURCE[source]
        schema = stored_schema(run.spark, run.lake, source, lambda: run.feed(feed).schema) if source in retail.JSON_SOURCES else None
        stream = feeds.stream_feed(run.spark, run.feeds, feed, max_files, schema)
    append_stream(stream, run.lake, source)


def loaded_this_run(run: Run, source: str, rescued: bool = False) -> DataFrame:
    """Rows this run appended to ``bronze.<source>``, per file."""
    bronze = run.lake.table(f"bronze.{source}")
    stamp = F.lit(run.clock).cast("timestamp")
    # Bronze is partitioned by load date, so only this run's day is read.
    mine = bronze.where((F.col("load_date") == F.to_date(stamp)) & (F.col("ingestion_timestamp") == stamp))
    aggs = [F.count("*").alias("rows_loaded")]
    if rescued:
        found = (F.count_if(F.col("_rescued_data").isNotNull()) if "_rescued_data" in bronze.columns
                 else F.lit(0).cast("bigint"))
        aggs.append(found.alias("rescued_rows"))
    return mine.groupBy("source_system", "source_file_name").agg(*aggs)


def _ingest(spark, feed_dir: str, sources: tuple[str, ...], label: str, rescued: bool = False) -> DataFrame:
    run = Run.start(spark, feed_dir, label)
    out = None
    for source in sources:
        load_feed(run, source)
        part = loaded_this_run(run, source, rescued)
        out = part if out is None else out.unionByName(part)
    return out


def bronze_cdc_ingest(spark, feed_dir: str) -> DataFrame:
    """Load the four change feeds into bronze; rows loaded per file."""
    return _ingest(spark, feed_dir, retail.CDC_SOURCES, "bronze-cdc")


def bronze_csv_ingest(spark, feed_dir: str) -> DataFrame:
    """Load the three CSV snapshot feeds into bronze; rows and rescued rows per file."""
    return _ingest(spark, feed_dir, retail.CSV_SOURCES, "bronze-csv", rescued=True)


def bronze_json_ingest(spark, feed_dir: str) -> DataFrame:
    """Load the return-request and shipment feeds into bronze; rows per file."""
    return _ingest(spark, feed_dir, retail.JSON_SOURCES, "bronze-json")


def bronze_log_ingest(spark, feed_dir: str) -> DataFrame:
    """Load the three log feeds into bronze; lines per file."""
    return _ingest(spark, feed_dir, retail.LOG_SOURCES, "bronze-logs")


def load_feeds(run: Run, sources: Iterable[str], workers: int = 6) -> None:
    """Load several sources side by side; each has its own table and checkpoint. If
    one fails, the others are still loaded before its error is raised."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(lambda source: load_feed(run, source), sources))


def load_all_feeds(run: Run) -> None:
    load_feeds(run, retail.BRONZE_SOURCES)


def load_enabled_feeds(run: Run) -> None:
    """Load the new files of every source that the registry enables. Those of a
    disabled source wait until it is enabled again."""
    enabled = {row.source_name for row in run.lake.table(discovery.REGISTRY_TABLE).where("enabled").collect()}
    load_feeds(run, [source for source in retail.BRONZE_SOURCES if source in enabled])


def raw_stream(spark, lake: Lake, folder: str, source: str, file_format: str) -> DataFrame | None:
    """The incremental reader for one raw source folder, by its format.

    Change feeds use their explicit envelope; other JSON feeds infer a
    schema once and keep it next to the checkpoints, so every later run
    reads with the same schema, and fields it lacks are rescued. Unknown
    formats give ``None``.
    """
    if file_format == "csv":
        return raw.csv_stream(spark, folder)
    if file_format == "text":
        return raw.text_stream(spark, folder)
    if file_format == "json":
        if source in retail.CDC_ROW_TYPES:
            return raw.json_stream(spark, folder, StructType.fromDDL(retail.cdc_envelope(source)))
        schema = stored_schema(spark, lake, source, lambda: raw.infer_json_schema(spark, folder))
        return raw.json_records_stream(spark, folder, schema)
    return None


def load_registry(spark, lake: Lake, registry: DataFrame, raw_root: str) -> list[str]:
    """Load every enabled registry source from ``raw_root``; returns the
    sources loaded (unknown formats are skipped)."""
    loaded = []
    for row in registry.where(F.col("enabled")).orderBy("source_name").collect():
        stream = raw_stream(spark, lake, f"{raw_root.rstrip('/')}/{row.source_name}",
                            row.source_name, row.file_format)
        if stream is None:
            continue
        append_stream(stream, lake, row.source_name)
        loaded.append(row.source_name)
    return loaded
