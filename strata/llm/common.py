"""Helpers the training-data operators share.

Nothing here collects rows. What is broadcast has a fixed largest size: a
sketch grows with the keys it holds, up to ``SKETCH_BITS[1] / 8`` bytes.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session

#: ASCII white space, as the word and text definitions of this package use it.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"

#: Least and most bits of a membership sketch: 2 to 128 MB when broadcast.
SKETCH_BITS = 1 << 24, 1 << 30
#: Bits for each key of a sketch, as long as that is within the limits.
BITS_PER_KEY = 16
#: Groups that :func:`join_groups` broadcasts at most.
LARGE_GROUPS = 4096


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there, so later
    steps neither recompute it nor depend on an executor that may be lost."""
    spark = df.sparkSession
    path = session.new_run_root(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes handed to Python at once, however long the texts of a table are.
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that the jobs of this package assume."""
    session.prepare(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` of ``folder``."""
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def local_file(spark: SparkSession, label: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a file and send it to every executor, where
    ``SparkFiles.get`` finds it under the returned name."""
    path = os.path.join(tempfile.mkdtemp(prefix=f"{label}-"), f"{label}-{uuid.uuid4().hex}.bin")
    write(path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, changed where needed to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


class Sketch(NamedTuple):
    """A bitmap of ``size`` slots, as rows of 4 KB; slots of held keys are set."""

    bits: DataFrame
    size: int


def _slot(key: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size)) + 1


def sketch(keys: DataFrame, key: str) -> Sketch:
    """A bitmap of all keys, with as many slots as their number asks for."""
    keys = stored(keys.select(key), "sketch-keys")
    size = min(max(SKETCH_BITS[0], 1 << (BITS_PER_KEY * keys.count()).bit_length()), SKETCH_BITS[1])
    slots = keys.select(_slot(F.col(key), size).alias("slot"))
    return Sketch(slots.groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")), size)


def with_flag(df: DataFrame, key: Column, held: Sketch, flag: str) -> DataFrame:
    """Add ``flag``: False if ``key`` is surely not in the sketch ``held``."""
    slot = _slot(key, held.size)
    position = F.bitmap_bit_position(slot)
    bucket, octets = unused(df, "_bucket", "_bits")
    bits = held.bits.select(F.col("_bucket").alias(bucket), F.col("_bits").alias(octets))
    one = F.substring(F.col(octets), F.floor(position / 8).cast("int") + 1, F.lit(1))
    byte = F.conv(F.hex(one), 16, 10).cast("bigint")
    found = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return (df.withColumn(bucket, F.bitmap_bucket_number(slot))
            .join(F.broadcast(bits), bucket, "left")
            .withColumn(flag, found).drop(bucket, octets))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group, rows without one left out.

    ``groups`` has one row for each ``keys`` and says in ``size`` how many rows
    share them. The few groups that hold a large part of all rows are broadcast,
    so no task gets all rows of one of them; all others meet in a shuffle. Both
    tables are read twice and should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > total // LARGE_GROUPS
    few = F.broadcast(groups.where(large))
    rest = rows.join(few.select(*keys), keys, "left_anti")
    return rows.join(few, keys).unionByName(rest.join(groups.where(~large), keys))


def most_frequent(counts: DataFrame, size: int, n: str = "n") -> DataFrame:
    """The rows of the highest frequency levels that together are at most ``size``.

    Levels are eighths of a power of two of ``n``, so few rows tell where to stop,
    and no task has to sort the table.
    """
    level = F.floor(F.log2(n) * 8)
    room, least = size, None
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        room -= row.rows
        if room < 0:
            break
        least = row.level
    return counts.where(level >= F.lit(least))


def row_key(id_col: str, text_col: str) -> Column:
    """What tells rows apart: the id, null ids last, with a hash of the text."""
    row = F.col(id_col)
    return F.struct(row.isNull().alias("none"), row.alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text"))


def kept_once(df: DataFrame, judged: DataFrame, key: str) -> DataFrame:
    """One row of ``df`` for each ``key`` that is ``kept`` in ``judged``, which
    has a row for every row of ``df`` that is not alone with its text.

    Only rows that a sketch of the dropped and the repeated keys cannot clear
    are shuffled; all others pass straight through with their text.
    """
    (flag,) = unused(df, "_maybe")
    listed = stored(judged.groupBy(key, "kept").count().where("NOT kept OR count > 1").select(key, "kept"), "not-alone")
    marked = with_flag(df, F.col(key), sketch(listed, key), flag)
    clear = marked.where(~F.col(flag)).drop(flag)
    rest = marked.where(F.col(flag)).drop(flag).join(listed.where("NOT kept").select(key), key, "left_anti")
    return clear.unionByName(rest.dropDuplicates([key]))
