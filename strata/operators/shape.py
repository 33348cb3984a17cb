"""Bronze-to-silver projections: flatten change events, type CSV text,
parse log lines. Each is one ``select`` of built-in expressions, so it
fuses with the scan into a single code-generated stage and needs no
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import casts, logs
from strata.retail import CdcSpec, FlatSpec, LogSpec
from strata.sources.feeds import LINEAGE


def _clock(clock: dt.datetime) -> Column:
    return F.lit(clock).cast("timestamp")


def cdc_field(op: Column, field: str, payload: str = "payload") -> Column:
    """A field of the changed row: of ``after``, or for deletes of ``before``
    (often just the key). Chosen per field, so a scan reads no others."""
    return F.when(op == "d", F.col(f"{payload}.before.{field}")).otherwise(F.col(f"{payload}.after.{field}"))


def cdc_flatten(bronze: DataFrame, spec: CdcSpec, clock: dt.datetime,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed silver row per change event, replays included.

    ``keep`` names bronze columns to carry along (e.g. ``landed_at``).
    """
    op = F.col("payload.op")
    envelope = {
        "op": op,
        "deleted": F.coalesce(op == "d", F.lit(False)),
        "lsn": F.col("payload.source.lsn").cast("bigint"),
        "event_ms": F.col("payload.ts_ms").cast("bigint"),
        "event_ts": casts.millis_ts(F.col("payload.ts_ms")),
    }
    cols = []
    for out, kind, field in spec.columns:
        if kind in envelope:
            expr = envelope[kind]
        elif kind in ("long", "raw"):
            expr = cdc_field(op, field).cast("bigint")
        elif kind == "text":
            expr = cdc_field(op, field).cast("string")
        elif kind == "money":
            expr = casts.money(cdc_field(op, field))
        elif kind == "ts":
            expr = casts.micros_ts(cdc_field(op, field))
        else:
            raise ValueError(f"unknown column kind {kind!r}")
        cols.append(expr.alias(out))
    cols += [F.col(c) for c in LINEAGE]
    cols.append(_clock(clock).alias("processed_timestamp"))
    cols += [F.col(c) for c in keep]
    return bronze.select(*cols)


_FLAT = {
    "text": lambda c: F.col(c),
    "int": lambda c: casts.text_int(c),
    "money": lambda c: casts.text_money(c),
    "bool": lambda c: casts.text_bool(c),
}


def typed_flat(bronze: DataFrame, spec: FlatSpec, clock: dt.datetime,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """CSV text columns cast to their silver types; bad values become NULL."""
    cols = [_FLAT[kind](name).alias(name) for name, kind in spec.columns]
    cols += [F.col(c) for c in LINEAGE]
    cols.append(_clock(clock).alias("processed_timestamp"))
    cols += [F.col(c) for c in keep]
    return bronze.select(*cols)


def parse_log(bronze: DataFrame, spec: LogSpec, clock: dt.datetime,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per log line, junk and repeated lines included."""
    line = F.col("value")
    cols = [logs.event_time(line).alias("event_time"), logs.log_level(line).alias("log_level")]
    cols += [logs.FIELD_PARSERS[kind](line, key).alias(name) for name, kind, key in spec.fields]
    cols.append(line.alias("value"))
    cols += [F.col(c) for c in LINEAGE]
    cols.append(_clock(clock).alias("processed_timestamp"))
    cols += [F.col(c) for c in keep]
    return bronze.select(*cols)
