"""Current state of keyed change logs.

``latest`` keeps one row per key with the greatest ordering tuple. It is an
aggregate (``max`` of a struct led by the ordering columns), so Spark
combines rows map-side before the shuffle: a key updated many times sends
one row per task, not one per event. ``flag_current`` marks, without
dropping anything, the rows that carry their key's greatest value; it is
one window over the key, a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order`` tuple.

    Ties on ``order`` are broken by the rest of the row, so the choice is
    deterministic; identical rows are interchangeable anyway.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.where(not_null)
              .groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys])
              .agg(F.max(packed).alias("_m"))
              .select("_m._row.*"))


def flag_current(df: DataFrame, key: str, order: str = "cdc_lsn",
                 name: str = "is_current") -> DataFrame:
    """Add ``is_current``: the row's ``order`` is the greatest of its key."""
    top = F.max(order).over(Window.partitionBy(key))
    return df.withColumn(name, F.coalesce(F.col(order) == top, F.lit(False)))


def _needed(df: DataFrame, key: str, columns: list[str] | None, extra: list[str]) -> DataFrame:
    """Project to the columns a caller uses, so the scan reads only those
    (a packed row would otherwise pin every column)."""
    if columns is None:
        return df
    keep = list(dict.fromkeys([key, *extra, *columns]))
    return df.select(*keep)


def live(fact: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Live rows of a fact: its current, undeleted version, replays once."""
    rows = _needed(fact, key, columns, ["cdc_lsn", "is_current", "is_deleted"])
    return latest(rows.where(F.col("is_current") & ~F.col("is_deleted")), key, ["cdc_lsn"])


def live_from_silver(silver: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Live rows straight from a silver change log: per key the event with
    the highest ``cdc_lsn``, kept only when it is not a delete."""
    top = latest(_needed(silver, key, columns, ["cdc_lsn", "is_deleted"]), key, ["cdc_lsn"])
    return top.where(~F.col("is_deleted"))


def null_safe_differs(cols: list[str], prev_prefix: str) -> Column:
    """True when any column differs from its ``prev_prefix`` twin, NULLs equal."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(prev_prefix + c))
    return out
