"""Keyed upserts on Parquet: merge batches of changes into a current table.

The current table keeps one row per key: the change with the greatest
ordering value seen so far, deletes included as tombstones so an older
change arriving later can never bring a deleted row back. A merge is
``latest(current ∪ batch)`` written as a new table version, so

* applying a batch twice changes nothing (the order value decides),
* batches may arrive in any grouping and order with the same result, and
* a merge interrupted before its version commits leaves the old version
  in place; rerunning it gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.latest import latest
from strata.sources.lake import Lake, filesystem


def merge_latest(lake: Lake, name: str, changes: DataFrame, key: str, order: str) -> DataFrame:
    """Upsert ``changes`` into ``name`` by ``key``, newest ``order`` wins."""
    batch = latest(changes, key, [order])
    if lake.exists(name):
        current = lake.table(name)
        batch = latest(current.unionByName(batch.select(*current.columns)), key, [order])
    return lake.overwrite(batch, name)


def current_rows(table: DataFrame, deleted: str = "is_deleted") -> DataFrame:
    """The live rows of a merged table (tombstones hidden)."""
    return table.where(~F.col(deleted)).drop(deleted)


# -- merge-on-read for streams ---------------------------------------------------
#
# A stream upserts many small batches into one large table. Rewriting the
# table per batch costs the table's size every time; instead each batch
# appends its newest change per key to a change log, readers resolve the
# base version plus the log, and a compaction folds the log into a new
# base version, recording the last batch it absorbed.

def _log(lake: Lake, name: str) -> str:
    return f"{lake.location(name)}_changes"


def append_changes(lake: Lake, name: str, changes: DataFrame, key: str, order: str,
                   batch_id: int) -> None:
    """Log one batch's newest change per key (a replayed batch overwrites its own)."""
    latest(changes, key, [order]).write.mode("overwrite").parquet(f"{_log(lake, name)}/batch={batch_id}")


def _through(lake: Lake, name: str) -> int:
    stats = lake.stats(name) if lake.exists(name) else None
    return -1 if not stats or stats.get("through_batch") is None else int(stats["through_batch"])


def resolved(lake: Lake, name: str, key: str, order: str) -> DataFrame | None:
    """Base version plus logged changes not yet compacted, newest per key."""
    parts = []
    if lake.exists(name):
        parts.append(lake.table(name))
    fs, log = filesystem(lake.spark, _log(lake, name))
    if fs.exists(log):
        changes = lake.spark.read.parquet(_log(lake, name))
        changes = changes.where(F.col("batch") > _through(lake, name)).drop("batch")
        parts.append(changes if not parts else changes.select(*parts[0].columns))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest(rows, key, [order])


def compact(lake: Lake, name: str, key: str, order: str) -> DataFrame | None:
    """Fold the change log into a new base version."""
    fs, log = filesystem(lake.spark, _log(lake, name))
    if not fs.exists(log):
        return lake.table(name) if lake.exists(name) else None
    last = lake.spark.read.parquet(_log(lake, name)).agg(F.max("batch")).first()[0]
    current = resolved(lake, name, key, order)
    if current is None or last is None or last <= _through(lake, name):
        return lake.table(name) if lake.exists(name) else None
    return lake.overwrite(current, name, stats={"through_batch": F.lit(int(last))})
