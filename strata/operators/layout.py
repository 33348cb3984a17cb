"""File layout: multi-column clustering (Z-order) and compaction.

Z-order puts each clustering column into buckets of about equally many rows
and interleaves the bits of their numbers, so rows close on either column
land in the same files. That value is cut into balanced ranges, one a file, and
sorting within each range keeps Parquet row-group min/max tight for both columns.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

BITS = 9
ZVALUE = "_zvalue"


def _numeric(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    if isinstance(kind, DateType):
        return F.unix_date(F.col(name)).cast("bigint")
    return F.col(name).cast("double")


def with_zvalue(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add the interleaved bucket bits of ``cols``.

    Buckets hold about as many rows each: their edges are approximate
    quantiles, found in one pass, so an extreme value takes up one bucket
    instead of squeezing all others into another.
    """
    names = [f"{ZVALUE}_{i}" for i in range(len(cols))]
    shaped = df.withColumns({n: _numeric(df, c).cast("double") for n, c in zip(names, cols)})
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = shaped.approxQuantile(names, steps, 0.5 / (1 << BITS))
    z = F.lit(0).cast("bigint")
    for j, (name, edges) in enumerate(zip(names, cuts)):
        splits = [-math.inf, *sorted(set(edges)), math.inf]
        bucket = f"{name}_bucket"
        if len(splits) < 3:
            continue
        shaped = Bucketizer(splits=splits, inputCol=name, outputCol=bucket, handleInvalid="keep").transform(shaped)
        held = F.coalesce(F.col(bucket), F.lit(0)).cast("bigint")
        for bit in range(BITS + 1):  # one more for the bucket of missing values
            place = bit * len(cols) + len(cols) - 1 - j
            z = z.bitwiseOR(F.shiftleft(F.shiftright(held, bit).bitwiseAND(F.lit(1)), place))
    return shaped.withColumn(ZVALUE, z).select(*df.columns, ZVALUE)


def zorder(df: DataFrame, cols: list[str], files: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by the Z-value of ``cols``."""
    shaped = with_zvalue(df, cols)
    if files:  # quantiles of all rows, so that the same rows fall into the same files each time
        steps = [i / files for i in range(1, files)]
        cuts = shaped.approxQuantile(ZVALUE, steps, 0.1 / files) if steps else []
        splits = [-math.inf, *sorted(set(cuts)), math.inf]
        number = F.size(F.filter(F.lit(splits[1:-1]).cast("array<double>"), lambda cut: cut <= F.col(ZVALUE)))
        shaped = shaped.repartitionById(files, number)
    else:
        shaped = shaped.repartitionByRange(ZVALUE)
    return shaped.sortWithinPartitions(ZVALUE, *cols).drop(ZVALUE)


def file_stats(df: DataFrame) -> tuple[int, int]:
    """Number of files and total bytes behind a file-based DataFrame."""
    row = (df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
           .groupBy("p").agg(F.max("s").alias("s"))
           .agg(F.count("*").alias("files"), F.sum("s").alias("bytes")).first())
    return int(row["files"] or 0), int(row["bytes"] or 0)


def target_files(total_bytes: int, target_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / max(1, target_bytes)))
