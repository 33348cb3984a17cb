"""What was known about a key at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def totals_before(rows: DataFrame, events: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """``rows`` and, for each of ``values``, its sum over the ``events`` of the same
    ``key`` that happened earlier, as ``<key>_<value>``.

    ``at`` is in microseconds; events of the same instant don't count. Rows without a
    key or a time have sums of 0. Events are first summed up by day and then ordered
    within each day, so a key with very many of them is spread over its days.
    """
    names = [f"{key}_{value}" for value in values]
    row = F.struct(*rows.columns)
    both = (rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), row.alias("_row"), *[F.lit(0).cast("bigint").alias(n) for n in names])
            .unionByName(events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), *[F.col(v).cast("bigint").alias(n) for v, n in zip(values, names)]),
                         allowMissingColumns=True)
            .withColumn("_day", F.floor(F.col("_at") / DAY)))
    timed = both.where(F.col("_key").isNotNull() & F.col("_at").isNotNull())
    sooner = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (timed.groupBy("_key", "_day").agg(*[F.sum(n).alias(n) for n in names])
            .select("_key", "_day", *[F.coalesce(F.sum(n).over(sooner), F.lit(0)).alias(f"_{n}") for n in names]))
    today = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    summed = (timed.select("_key", "_day", "_row", *[F.coalesce(F.sum(n).over(today), F.lit(0)).alias(n) for n in names])
              .where(F.col("_row").isNotNull()).join(days, ["_key", "_day"])
              .select("_row.*", *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in names]))
    rest = rows.where(F.col(key).isNull() | F.col(at).isNull())
    return summed.unionByName(rest.select("*", *[F.lit(0).cast("bigint").alias(n) for n in names]))
