"""Erase the names and contact data of deleted customers from the whole lake.

A customer counts as deleted when the newest change event is a delete. Erasing sets
the personal columns to NULL wherever a stored row belongs to such a customer; rows,
keys, places and all other data stay, so counts and sums do not change.

Every table is committed on its own, bronze last. A job that stops in between is
simply run again: what it finds erased stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import shape
from strata.plans import silver
from strata.plans.build import build_tables, raise_first
from strata.plans.context import Run
from strata.sources import catalog
from strata.sources.lake import PART
from strata.streaming import bronze_load

PERSONAL = ("first_name", "last_name", "email", "phone")
#: What a version's statistics hold beside the notes of the job that wrote it.
MEASURED = ("rows", "written_at", "parts", "schema", "valid", "invalid")


def _event(field: str) -> Column:
    return shape.cdc_field(F.col("payload.op"), field)


def deleted_customers(events: DataFrame) -> DataFrame:
    """``customer_id`` of each customer whose change event with the highest log
    position is a delete. Events without a position come first; of equal ones a delete wins."""
    position = F.col("payload.source.lsn")
    gone = F.coalesce(F.col("payload.op") == "d", F.lit(False))
    last = F.max(F.struct(position.isNotNull().alias("known"), position.alias("position"), gone.alias("gone")))
    return (events.groupBy(_event("customer_id").alias("customer_id")).agg(last.alias("last"))
            .where(F.col("customer_id").isNotNull() & F.col("last.gone")).select("customer_id"))


def _without_personal() -> Column:
    """A change message whose rows have no personal data."""
    message = F.col("payload")
    for name in ("before", "after"):
        image = F.col(f"payload.{name}")
        for field in PERSONAL:
            image = image.withField(field, F.lit(None).cast("string"))
        message = message.withField(name, image)  # a nested path per field would double the expression each time
    return message


def erased(rows: DataFrame, deleted: DataFrame, customer: Column | None = None) -> DataFrame:
    """``rows`` without the personal data of ``deleted`` customers, whether it stands in
    columns or in change messages. ``customer`` is by default the column ``customer_id``."""
    theirs = F.col("_deleted").isNotNull()
    blank = {name: F.when(~theirs, F.col(name)) for name in PERSONAL if name in rows.columns}
    if "payload" in rows.columns:
        blank["payload"] = F.when(theirs, _without_personal()).otherwise(F.col("payload"))
    ids = deleted.select(F.col("customer_id").alias("_deleted"))
    met = rows.join(ids, (F.col("customer_id") if customer is None else customer) == F.col("_deleted"), "left")
    return met.select(*[blank.get(name, F.col(name)).alias(name) for name in rows.columns])


def _holds(rows: DataFrame, deleted: DataFrame) -> bool:
    """Whether a row of a deleted customer still has personal data."""
    some = F.coalesce(*[F.col(name) for name in PERSONAL if name in rows.columns]).isNotNull()
    return not rows.where(some).join(deleted, "customer_id", "left_semi").isEmpty()


def _rewrite(run: Run, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write the next version of a gold or working table, with the notes of the present one."""
    lake = run.lake
    notes = {key: value for key, value in (lake.stats(name) or {}).items() if key not in MEASURED}
    if lake.parts(name):
        part = F.regexp_extract("_metadata.file_path", rf"/{PART}=(\d+)/", 1).cast("int")
        lake.replace_parts(change(lake.part_rows(name).withColumn(PART, part)), name, notes=notes)
    else:
        lake.overwrite(change(lake.table(name)), name, stats={key: F.lit(value) for key, value in notes.items()})


def erase_deleted_customers(run: Run) -> list[str]:
    """Erase deleted customers from bronze, silver, gold, the quarantine and all working
    tables, and delete the older versions that still hold them.

    A run deletes only what it wrote itself. Folders of earlier runs are no longer read
    by any job, and are returned for the owner of the storage to delete.
    """
    lake = run.lake
    events = lake.table("bronze.customers")
    deleted = lake.overwrite(deleted_customers(events), "governance.deleted_customers")

    def change(rows: DataFrame) -> DataFrame:
        return erased(rows, deleted)

    touched = []
    for name in catalog.tables(lake):
        columns = set(lake.table(name).columns)
        if name.startswith("refresh.") and name.endswith("_newer"):  # left over from the last refresh
            lake.overwrite(lake.table(name).limit(0), name)
        elif not {"customer_id"} < columns or not columns & set(PERSONAL):
            continue
        elif _holds(lake.table(name), deleted):
            if name == "silver.customers":
                silver.rewrite(run, "customers", change)
            else:
                _rewrite(run, name, change)
        touched.append(name)
    bronze_load.rewrite(lake, "customers", erased(events, deleted, _event("customer_id")))
    return [folder for name in ["bronze.customers", *touched] for folder in lake.drop_replaced(name)]


def customer_data_erasure(spark, feed_dir: str) -> DataFrame:
    """The customer events as bronze holds them once deleted customers are erased."""
    run = Run.start(spark, feed_dir, "erasure")
    bronze_load.load_feed(run, "customers")
    raise_first(build_tables(run, ["silver.customers", "gold.dim_customer"]))
    erase_deleted_customers(run)
    deleted = run.lake.table("governance.deleted_customers").select("customer_id", F.lit(True).alias("erased"))
    rows = run.bronze("customers").select("source_file_name", *[_event(c).alias(c) for c in ("customer_id", *PERSONAL)])
    return rows.join(deleted, "customer_id", "left").select(
        "source_file_name", "customer_id", *PERSONAL, F.coalesce("erased", F.lit(False)).alias("erased"))
