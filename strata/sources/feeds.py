"""Landed feeds as Spark reads them, and the bronze lineage columns.

A feed folder holds one Parquet table per raw source as its loaders
landed it (``<name>.parquet``). Bronze is a faithful copy of a feed plus
four lineage columns; ``landed_at`` is carried along so later jobs can
order snapshots by the time their file arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import retail

SOURCE_OF_FEED = {feed: source for source, feed in retail.FEED_OF_SOURCE.items()}
LINEAGE = ("source_file_name", "source_system", "ingestion_timestamp", "load_date")


def feed_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, base: str, table: str) -> DataFrame:
    """One landed input table, read with column pruning and pushdown."""
    return spark.read.parquet(feed_path(base, table))


def stream_feed(spark: SparkSession, base: str, table: str, max_files: int | None = None,
                schema: StructType | None = None) -> DataFrame:
    """The same table read incrementally as a file stream.

    Change messages are read with their explicit envelope, whatever the first
    files hold; other feeds with ``schema`` or else that of the landed table.
    """
    source = SOURCE_OF_FEED.get(table)
    if source in retail.CDC_ROW_TYPES:
        schema = StructType.fromDDL(f"source_file_name string, {retail.cdc_envelope(source)}, landed_at timestamp")
    schema = schema or read_feed(spark, base, table).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A file stream reads folders; a one-character class turns the table
    # file into a glob that matches only itself.
    path = feed_path(base, table)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def with_lineage(df: DataFrame, source_system, clock: dt.datetime) -> DataFrame:
    """Add bronze lineage: source system, ingestion time and load date.

    ``source_system`` is a source name or a Column (the log feed carries
    its own). ``source_file_name`` is kept from the feed.
    """
    system = F.lit(source_system) if isinstance(source_system, str) else source_system
    stamp = F.lit(clock).cast("timestamp")
    return (df.withColumn("source_system", system)
              .withColumn("ingestion_timestamp", stamp)
              .withColumn("load_date", F.to_date(stamp)))


def bronze_from_feed(spark: SparkSession, base: str, source: str, clock: dt.datetime) -> DataFrame:
    """The bronze rows of one source, built from its landed feed."""
    if source in retail.LOG_SOURCES:
        feed = read_feed(spark, base, retail.LOG_FEED).where(F.col("source_system") == source)
        return with_lineage(feed.drop("source_system"), source, clock)
    return with_lineage(read_feed(spark, base, retail.FEED_OF_SOURCE[source]), source, clock)
