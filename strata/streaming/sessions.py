"""Event-time sessionization with state bounded by the watermark.

Per user, the state holds only the sessions a late event could still
change: those whose last event plus the gap lies after the watermark.
Each micro-batch merges the user's new events into those sessions (an
interval merge, vectorised with numpy), emits every session that changed
and a retraction for every session that a late event merged into another,
then drops the sessions the watermark has passed; they are final.

The sink appends each micro-batch's emissions under its batch id (a
replayed batch overwrites its own folder), and the session table is the
latest emission per ``(user, session_start)`` minus retractions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (ArrayType, BooleanType, LongType, StructField, StructType,
                               TimestampType)

from strata.operators.latest import latest

GAP_MICROS = 30 * 60 * 1_000_000

STATE = StructType([
    StructField("starts", ArrayType(LongType())),
    StructField("lasts", ArrayType(LongType())),
    StructField("counts", ArrayType(LongType())),
    StructField("ordered", ArrayType(BooleanType())),
])

EMITTED = StructType([
    StructField("user_id", LongType()),
    StructField("session_start", TimestampType()),
    StructField("session_end", TimestampType()),
    StructField("events", LongType()),
    StructField("ordered", BooleanType()),
    StructField("retracted", BooleanType()),
])


def merge_intervals(starts: np.ndarray, lasts: np.ndarray, counts: np.ndarray,
                    ordered: np.ndarray, gap: int) -> tuple[np.ndarray, ...]:
    """Merge intervals closer than ``gap`` (a gap of exactly ``gap`` joins)."""
    order = np.lexsort((lasts, starts))
    s, la, c, o = starts[order], lasts[order], counts[order], ordered[order]
    reach = np.maximum.accumulate(la)
    new = np.ones(len(s), dtype=bool)
    new[1:] = s[1:] - reach[:-1] > gap
    cut = np.flatnonzero(new)
    return (s[cut], np.maximum.reduceat(la, cut), np.add.reduceat(c, cut),
            np.logical_or.reduceat(o, cut))


def _emit(user: int, starts, lasts, counts, ordered, retracted: bool, gap: int) -> pd.DataFrame:
    return pd.DataFrame({
        "user_id": np.full(len(starts), user, dtype=np.int64),
        "session_start": pd.to_datetime(np.asarray(starts, dtype=np.int64), unit="us"),
        "session_end": pd.to_datetime(np.asarray(lasts, dtype=np.int64) + gap, unit="us"),
        "events": np.asarray(counts, dtype=np.int64),
        "ordered": np.asarray(ordered, dtype=bool),
        "retracted": np.full(len(starts), retracted, dtype=bool),
    })


def update_sessions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                    gap: int = GAP_MICROS) -> Iterator[pd.DataFrame]:
    """Fold a user's new events into their open sessions."""
    user = int(key[0])
    if state.exists:
        old = state.get
        s0, l0 = np.array(old[0], dtype=np.int64), np.array(old[1], dtype=np.int64)
        c0, o0 = np.array(old[2], dtype=np.int64), np.array(old[3], dtype=bool)
    else:
        s0 = l0 = c0 = np.zeros(0, dtype=np.int64)
        o0 = np.zeros(0, dtype=bool)
    if state.hasTimedOut:
        s, la, c, o = s0, l0, c0, o0
        changed = np.zeros(len(s), dtype=bool)
    else:
        events = pd.concat(list(batches), ignore_index=True)
        t = events["t"].to_numpy(dtype=np.int64)
        s, la, c, o = merge_intervals(np.concatenate([s0, t]), np.concatenate([l0, t]),
                                      np.concatenate([c0, np.ones(len(t), dtype=np.int64)]),
                                      np.concatenate([o0, events["is_order"].to_numpy(dtype=bool)]), gap)
        before = {int(a): (int(b), int(d), bool(e)) for a, b, d, e in zip(s0, l0, c0, o0)}
        changed = np.array([before.get(int(a)) != (int(b), int(d), bool(e))
                            for a, b, d, e in zip(s, la, c, o)], dtype=bool)
        gone = sorted(set(before) - {int(a) for a in s})
        if gone:
            yield _emit(user, gone, [before[g][0] for g in gone], [before[g][1] for g in gone],
                        [before[g][2] for g in gone], True, gap)
        if changed.any():
            yield _emit(user, s[changed], la[changed], c[changed], o[changed], False, gap)
    watermark_us = state.getCurrentWatermarkMs() * 1000
    keep = la + gap >= watermark_us
    if keep.any():
        state.update((s[keep].tolist(), la[keep].tolist(), c[keep].tolist(), o[keep].tolist()))
        state.setTimeoutTimestamp(int((la[keep].min() + gap) // 1000) + 1)
    elif state.exists:
        state.remove()


def session_updates(events: DataFrame, user: str, ts: str, is_order, watermark: str) -> DataFrame:
    """A stream of session upserts and retractions from a stream of events."""
    rows = (events.select(F.col(user).alias("user_id"), F.col(ts).alias("event_time"),
                          F.unix_micros(F.col(ts)).alias("t"), is_order.alias("is_order"))
            .withWatermark("event_time", watermark))
    return rows.groupBy("user_id").applyInPandasWithState(
        update_sessions, EMITTED, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def resolve(log: DataFrame) -> DataFrame:
    """Sessions from the emission log: latest emission per key, unless retracted."""
    top = latest(log, ["user_id", "session_start"], ["batch"])
    return top.where(~F.col("retracted")).select("user_id", "session_start", "session_end",
                                                 "events", "ordered")
