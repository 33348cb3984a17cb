"""Per-key sequence operators that stay balanced when one key is huge.

``consecutive_gaps`` cuts each key's timeline into fixed-width time
buckets. Gaps inside a bucket come from a window over ``(key, bucket)``;
gaps across buckets from one row per non-empty bucket. A customer holding
a third of all orders is therefore spread over as many tasks as it has
buckets, and the result is still exact.

``as_of_join`` attaches to each event the latest snapshot at or before its
time. For each day on which a key has events, the snapshot that holds when
the day begins and those of the day itself are equi-joined on ``(key, day)``:
each event meets few snapshots, a hot key is split by day, and a wrong date
far in the future adds one day, not all days up to it.

``count_inversions`` counts pairs ordered one way by sequence and the
other way by arrival, per key, without forming pairs. A key with few events
is counted at once, if it has a descent at all. The events of a larger key
are cut into buckets by sequence and by arrival: pairs that differ in both
are counted from a histogram of the buckets, the others inside one bucket
each, so the key is spread over many tasks and the result is still exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
#: Events from which on a key is counted in buckets, and the quantiles that part them.
LARGE_KEY = 1 << 17
QUANTILES = 128


def consecutive_gaps(df: DataFrame, key: str, ts: str, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Per key: ``n`` events, ``first``/``last`` (epoch µs) and ``max_gap``
    (µs) between consecutive events by time; equal times give 0."""
    t = F.unix_micros(F.col(ts).cast("timestamp"))
    rows = df.select(F.col(key).alias("k"), t.alias("t")).where(F.col("k").isNotNull() & F.col("t").isNotNull())
    rows = rows.withColumn("b", F.floor(F.col("t") / F.lit(bucket_micros)))
    inner = Window.partitionBy("k", "b").orderBy("t")
    local = (rows.withColumn("d", F.col("t") - F.lag("t").over(inner))
             .groupBy("k", "b")
             .agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"),
                  F.max("d").alias("local_gap")))
    across = Window.partitionBy("k").orderBy("b")
    per_bucket = local.withColumn("cross_gap", F.col("lo") - F.lag("hi").over(across))
    return (per_bucket.groupBy(F.col("k").alias(key))
            .agg(F.sum("n").alias("n"), F.min("lo").alias("first"), F.max("hi").alias("last"),
                 F.greatest(F.max("local_gap"), F.max("cross_gap")).alias("max_gap")))


def as_of_join(events: DataFrame, snapshots: DataFrame, key: str, ts: str,
               snap_ts: str, values: list[str]) -> DataFrame:
    """Each event with the latest snapshot of its key at or before ``ts``.

    ``snapshots`` holds one row per ``(key, snap_ts)``. Events without such
    a snapshot keep NULL snapshot columns.
    """
    ev = events.withColumn("_day", F.to_date(F.col(ts)))
    days = ev.select(key, "_day").where(F.col(key).isNotNull() & F.col("_day").isNotNull()).distinct()
    held = F.struct(F.col(snap_ts).alias("_start"), *values)
    snaps = snapshots.select(key, F.col(snap_ts).cast("timestamp").alias("_at"), held.alias("_held"))
    marks = snaps.unionByName(days.select(key, F.col("_day").cast("timestamp").alias("_at"), "_day"),
                              allowMissingColumns=True)
    # what holds when a day begins: the last snapshot before it
    before = Window.partitionBy(key).orderBy("_at", F.col("_day").asc_nulls_last())
    carried = (marks.withColumn("_held", F.last("_held", ignorenulls=True).over(
                   before.rowsBetween(Window.unboundedPreceding, -1)))
               .where(F.col("_day").isNotNull() & F.col("_held").isNotNull()).select(key, "_day", "_held"))
    within = snaps.withColumn("_day", F.to_date("_at")).join(days, [key, "_day"], "left_semi")
    known = carried.unionByName(within.select(key, "_day", "_held")).select(key, "_day", "_held.*")
    exploded = known.withColumn("_end", F.lead("_start").over(Window.partitionBy(key, "_day").orderBy("_start")))
    cond = [ev[key] == exploded[key], ev["_day"] == exploded["_day"],
            ev[ts] >= exploded["_start"], exploded["_end"].isNull() | (ev[ts] < exploded["_end"])]
    joined = ev.join(exploded, cond, "left")
    return joined.select(ev["*"], exploded["_start"].alias(snap_ts),
                         *[exploded[v] for v in values]).drop("_day")


def _inversions(seq: np.ndarray, arrived: np.ndarray, weight: np.ndarray) -> int:
    """Pairs with a lower ``seq`` and a later ``arrived``, each as often as its weights say."""
    order = np.lexsort((arrived, seq))  # equal sequence numbers are not ordered against each other
    ranks, weight = np.unique(arrived, return_inverse=True)[1][order], weight[order]
    total = 0
    # Two ranks differ first in one bit: count there the ones that stand before zeros.
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        group, one = ranks >> (bit + 1), (ranks >> bit & 1).astype(bool)
        ones = np.concatenate([[0], np.cumsum(weight * one)])
        before = ones[:-1] - ones[np.searchsorted(group, group)]
        total += int((weight * before)[~one].sum())
        order = np.argsort(ranks >> bit, kind="stable")
        ranks, weight = ranks[order], weight[order]
    return total


def _bucket(value: Column, edges: Column) -> Column:
    """Odd for a value that is an edge, which has a bucket of its own, else even."""
    return (2 * F.size(F.filter(edges, lambda e: e < value)) + F.array_contains(edges, value).cast("int")).cast("bigint")


def _bucketed(events: DataFrame, large: DataFrame, keys: list[str]) -> DataFrame:
    """The events of ``large`` keys as parts whose inversions add up to those of the key."""
    rows = events.join(F.broadcast(large), keys)
    cuts = [i / QUANTILES for i in range(1, QUANTILES)]
    edges = rows.groupBy(*keys).agg(*[F.array_distinct(F.percentile_approx(F.when(F.col("weight") > 0, F.col(c)), cuts)).alias(f"{c}_edges")
                                      for c in ("seq", "arrived")])
    rows = rows.join(F.broadcast(edges), keys).select(
        *keys, "seq", "arrived", "weight", "events",
        F.coalesce(_bucket(F.col("seq"), F.col("seq_edges")), F.lit(0)).alias("s"),
        F.coalesce(_bucket(F.col("arrived"), F.col("arrived_edges")), F.lit(0)).alias("a"))
    across = (rows.groupBy(*keys, "s", "a").agg(F.sum("weight").alias("weight"), F.sum("events").alias("events"))
              .select(*keys, F.lit(0).cast("bigint").alias("part"), F.col("s").alias("seq"), F.col("a").alias("arrived"), "weight", "events"))
    none = F.lit(0).cast("bigint").alias("events")
    # an odd bucket holds one value, so no pair in it is ordered both ways
    by_seq = rows.where("s % 2 = 0").select(*keys, (F.col("s") + 1).alias("part"), "seq", "arrived", "weight", none)
    by_arrival = rows.where("a % 2 = 0").select(*keys, (-F.col("a") - 1).alias("part"), F.col("s").alias("seq"), "arrived", "weight", none)
    return across.unionByName(by_seq).unionByName(by_arrival)


def count_inversions(events: DataFrame, keys: list[str], seq: str, arrived: str,
                     large_key: int = LARGE_KEY) -> DataFrame:
    """Per key with at least one inversion: ``events`` and ``inversions``,
    the pairs with ``seq_a < seq_b`` and ``arrived_a > arrived_b``. Events
    without a sequence number or arrival are in no pair."""
    number, at = F.col(seq).cast("bigint"), F.unix_micros(F.col(arrived).cast("timestamp"))
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    rows = events.dropna(subset=keys).select(
        *keys, F.coalesce(number, zero).alias("seq"), F.coalesce(at, zero).alias("arrived"),
        F.when(number.isNotNull() & at.isNotNull(), one).otherwise(zero).alias("weight"), one.alias("events"))
    large = rows.groupBy(*keys).count().where(F.col("count") > large_key).select(*keys)
    small = rows.join(F.broadcast(large), keys, "left_anti")
    order = Window.partitionBy(*keys).orderBy("seq", "arrived")
    suspects = (small.where("weight > 0")
                .withColumn("_descent", F.col("arrived") < F.max("arrived").over(order.rowsBetween(Window.unboundedPreceding, -1)))
                .groupBy(*keys).agg(F.max("_descent").alias("_has")).where("_has").select(*keys))
    whole = small.join(suspects, keys, "left_semi").withColumn("part", zero)
    parts = whole.unionByName(_bucketed(rows, large, keys))
    schema = ", ".join(f"{k} {events.schema[k].dataType.simpleString()}" for k in keys) + \
        ", events bigint, inversions bigint"

    def per_part(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        found = _inversions(*[pdf[c].to_numpy() for c in ("seq", "arrived", "weight")])
        return pd.DataFrame([[*group[:-1], pdf["events"].sum(), found]], columns=[*keys, "events", "inversions"])

    counted = parts.groupBy(*keys, "part").applyInPandas(per_part, schema)
    return (counted.groupBy(*keys).agg(F.sum("events").alias("events"), F.sum("inversions").alias("inversions"))
            .where(F.col("inversions") > 0))
