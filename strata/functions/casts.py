"""Column casts shared by the silver jobs.

All of them are null-safe under ANSI mode: a value that does not fit its
type becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"


def money(c: Column | str) -> Column:
    """A double or numeric text as ``decimal(10,2)``, half-up; NULL past its range."""
    return _try(c, MONEY)


def _try(c: Column | str, type_name: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(type_name)


def text_money(c: Column | str) -> Column:
    """Numeric text as ``decimal(10,2)``; surrounding spaces ignored."""
    return _try(F.trim(_as_col(c)), MONEY)


def text_int(c: Column | str) -> Column:
    """Integer text as ``int``; surrounding spaces ignored, anything else NULL."""
    return _try(F.trim(_as_col(c)), "int")


def text_bool(c: Column | str) -> Column:
    """'true' / 'false' in any case, surrounding spaces ignored; else NULL."""
    norm = F.lower(F.trim(_as_col(c)))
    return F.when(norm == "true", F.lit(True)).when(norm == "false", F.lit(False)) \
        .otherwise(F.lit(None).cast("boolean"))


def micros_ts(c: Column | str) -> Column:
    """Epoch microseconds as a timestamp, full precision."""
    return F.timestamp_micros(_as_col(c))


def millis_ts(c: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_as_col(c))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(_as_col(ts))


def week_start(ts: Column | str) -> Column:
    """The Monday on or before a timestamp's UTC day."""
    return F.date_trunc("week", _as_col(ts)).cast("date")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
