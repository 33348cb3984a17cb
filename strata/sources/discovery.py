"""Source discovery from landed file names, the source registry, the raw
file gate and the per-file ingest manifest.

A landed file is named ``raw/<source>/...``; the folder after ``raw/`` is
its source. Everything here aggregates file names with partial
aggregation, so only one row per source (or per file) is shuffled; the
registry itself is metadata, one row per source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import retail
from strata.plans.context import Run

REGISTRY_TABLE = "governance.source_metadata"


class NoRawFiles(RuntimeError):
    """Raised when no raw file has landed, so the run must not start."""


FORMATS = {"csv": "csv", "json": "json", "log": "text"}
EXCLUDED = ("config",)

# Input tables holding landed rows; the log table is split by source_system.
LANDED_TABLES = ("customer_events", "order_events", "order_item_events", "payment_events",
                 "product_catalog", "inventory_snapshot", "vendor_master", "return_requests",
                 "shipment_feed", "service_logs")


def source_of(path: Column) -> Column:
    """The folder after ``raw/`` in a landed file's path."""
    return F.regexp_extract(path, r"(?:^|/)raw/([^/]+)/", 1)


def landed_files(run: Run) -> DataFrame:
    """``(source_file_name, landed_at)`` of every landed row, all feeds."""
    frames = [run.feed(t).select("source_file_name", "landed_at") for t in LANDED_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def discover(files: DataFrame, cdc_names=retail.CDC_SOURCES, excluded=EXCLUDED) -> DataFrame:
    """One registry row per source folder holding at least one usable file.

    ``files`` has ``source_file_name`` and, optionally, ``source_name``
    (else taken from the path). The format comes from the lower-cased
    extension of the source's alphabetically first file; other extensions,
    excluded folders and names starting with ``_`` are left out.
    """
    if "source_name" not in files.columns:
        # All files of a folder have the same source, so only its first one is parsed.
        path = F.col("source_file_name")
        folder = F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))
        files = (files.groupBy(folder.alias("_folder")).agg(F.min(path).alias("source_file_name"))
                 .withColumn("source_name", source_of(path)))
    per_source = (files.select("source_name", "source_file_name")
                  .where((F.col("source_name") != "") & ~F.col("source_name").startswith("_")
                         & ~F.col("source_name").isin(*excluded))
                  .groupBy("source_name").agg(F.min("source_file_name").alias("first_file")))
    ext = F.lower(F.regexp_extract(F.col("first_file"), r"\.([^./]+)$", 1))
    fmt = F.create_map(*[x for k, v in FORMATS.items() for x in (F.lit(k), F.lit(v))])[ext]
    name = F.col("source_name")
    is_cdc = name.isin(*cdc_names)
    source_type = F.when(is_cdc, "cdc").when(name.endswith("_api"), "api").otherwise("file")
    return (per_source.withColumn("file_format", fmt).where(F.col("file_format").isNotNull())
            .select("source_name",
                    source_type.alias("source_type"),
                    "file_format",
                    F.concat(F.lit("bronze."), name).alias("bronze_table"),
                    F.when(is_cdc, "cdc").otherwise("full_load").alias("load_type"),
                    F.lit(True).alias("enabled"),
                    F.concat(F.lit("raw/"), name).alias("raw_path"),
                    F.concat(F.lit("_checkpoints/bronze."), name).alias("checkpoint_path"),
                    name.alias("source_system")))


def registry(run: Run) -> DataFrame:
    """Discover sources and overwrite the registry table; a source that was
    disabled in it stays disabled."""
    found = discover(landed_files(run)).withColumn("created_at", F.lit(run.clock).cast("timestamp"))
    if run.lake.exists(REGISTRY_TABLE):
        before = run.lake.table(REGISTRY_TABLE).select("source_name", F.col("enabled").alias("_was"))
        found = (found.join(before, "source_name", "left")
                 .withColumn("enabled", F.coalesce("_was", "enabled")).drop("_was"))
    return run.lake.overwrite(found, REGISTRY_TABLE)


def set_enabled(run: Run, source: str, enabled: bool) -> DataFrame:
    """Enable or disable one source in the registry."""
    rows = run.lake.table(REGISTRY_TABLE)
    switched = F.when(F.col("source_name") == source, F.lit(enabled)).otherwise(F.col("enabled"))
    return run.lake.overwrite(rows.withColumn("enabled", switched), REGISTRY_TABLE)


def raw_source_registry(spark, feed_dir: str) -> DataFrame:
    run = Run.start(spark, feed_dir, "source-registry")
    return registry(run).select("source_name", "source_type", "file_format", "bronze_table",
                                "load_type", "enabled")


def select_sources(reg: DataFrame, source_type: str | None = None) -> DataFrame:
    """Enabled sources, optionally of one type, numbered in name order."""
    chosen = reg.where(F.col("enabled"))
    if source_type is not None:
        chosen = chosen.where(F.col("source_type") == source_type)
    # The registry holds one row per source, so a single ordered window is small.
    position = F.row_number().over(Window.orderBy("source_name"))
    return chosen.select(position.cast("int").alias("position"), "source_name", "source_type",
                         "file_format").orderBy("source_name")


def source_selection(spark, feed_dir: str, source_type: str | None = "cdc") -> DataFrame:
    run = Run.start(spark, feed_dir, "source-selection")
    return select_sources(registry(run), source_type)


# -- raw landing folders ----------------------------------------------------------

def folder_files(spark, raw_root: str) -> DataFrame:
    """Every file under ``raw_root`` with its source folder, size and time.

    The listing is a ``binaryFile`` scan selecting only metadata columns,
    so no file content is read. Spark leaves out hidden (``_``, ``.``) and
    empty files.
    """
    from strata.sources.lake import filesystem
    fs, root = filesystem(spark, raw_root)
    qualified = fs.makeQualified(root).toString().rstrip("/")
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(raw_root)
               .select("path", "length", "modificationTime"))
    rel = F.expr(f"substring(path, {len(qualified) + 2})")
    return listing.select(F.col("path").alias("source_file_name"),
                          F.substring_index(rel, "/", 1).alias("source_name"),
                          F.col("length").alias("bytes"),
                          F.col("modificationTime").alias("landed_at"),
                          (F.instr(rel, "/") > 0).alias("_in_folder")).where("_in_folder").drop("_in_folder")


def discover_folder(spark, raw_root: str) -> DataFrame:
    """Registry rows for the source folders under ``raw_root``."""
    return discover(folder_files(spark, raw_root))


def folder_inventory(spark, raw_root: str) -> DataFrame:
    """Files and bytes per source folder; fails when no file has landed."""
    files = folder_files(spark, raw_root).where(~F.col("source_name").startswith("_"))
    inv = files.groupBy("source_name").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"),
                                           F.min("landed_at").alias("first_landed"),
                                           F.max("landed_at").alias("last_landed"))
    if inv.limit(1).count() == 0:
        raise NoRawFiles(f"no raw files found under {raw_root}")
    return inv


# -- raw file gate --------------------------------------------------------------

def _named_rows(run: Run) -> DataFrame:
    frames = []
    for source, table in retail.FEED_OF_SOURCE.items():
        frames.append(run.feed(table).select(F.lit(source).alias("source_name"),
                                             "source_file_name", "landed_at"))
    frames.append(run.feed(retail.LOG_FEED).select(F.col("source_system").alias("source_name"),
                                                   "source_file_name", "landed_at"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_inventory(run: Run) -> DataFrame:
    """Files, rows and landing span per source; fails when nothing landed."""
    inv = (_named_rows(run).groupBy("source_name")
           .agg(F.count_distinct("source_file_name").alias("files"),
                F.count("*").alias("rows"),
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed")))
    if inv.where(F.col("rows") > 0).limit(1).count() == 0:
        raise NoRawFiles(f"no raw files found under {run.feeds}")
    return inv


def raw_file_inventory(spark, feed_dir: str) -> DataFrame:
    return raw_inventory(Run.start(spark, feed_dir, "raw-inventory"))


# -- ingest manifest -------------------------------------------------------------

def manifest(run: Run) -> DataFrame:
    """One row per landed file: bronze target, rows loaded, rescued rows, status."""
    files = (landed_files(run).select("source_file_name").distinct()
             .withColumn("source", source_of(F.col("source_file_name"))))
    loaded = []
    for source in retail.BRONZE_SOURCES:
        bronze = run.bronze(source)
        rescued = (F.count_if(F.col("_rescued_data").isNotNull()) if "_rescued_data" in bronze.columns
                   else F.lit(0).cast("bigint"))
        loaded.append(bronze.groupBy("source_file_name")
                      .agg(F.count("*").alias("rows_loaded"), rescued.alias("rescued_rows")))
    per_file = reduce(lambda a, b: a.unionByName(b), loaded)
    rows = F.coalesce(F.col("rows_loaded"), F.lit(0).cast("bigint"))
    return (files.join(per_file, "source_file_name", "left")
            .select("source_file_name",
                    F.concat(F.lit("bronze."), F.col("source")).alias("target_table"),
                    rows.alias("rows_loaded"),
                    F.coalesce(F.col("rescued_rows"), F.lit(0).cast("bigint")).alias("rescued_rows"),
                    F.when(rows > 0, "LOADED").otherwise("MISSING").alias("status")))


def ingest_manifest(spark, feed_dir: str) -> DataFrame:
    """Load every feed into bronze, then report per landed file."""
    from strata.streaming import bronze_load
    run = Run.start(spark, feed_dir, "ingest-manifest")
    bronze_load.load_all_feeds(run)
    return manifest(run)


def rescued_rows(run: Run) -> DataFrame:
    """CSV lines whose content did not fit the header, per source and file."""
    frames = []
    for source in retail.CSV_SOURCES:
        bronze = run.bronze(source)
        if "_rescued_data" not in bronze.columns:
            continue
        key = retail.FLAT_SPECS[source].key
        record_key = F.col(key).cast("string") if key else F.lit(None).cast("string")
        frames.append(bronze.where(F.col("_rescued_data").isNotNull()).select(
            F.lit(source).alias("source_system"), "source_file_name",
            record_key.alias("record_key"), F.col("_rescued_data").alias("rescued_data")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def bronze_rescued_rows(spark, feed_dir: str) -> DataFrame:
    return rescued_rows(Run.start(spark, feed_dir, "rescued-rows"))
