"""Exact deduplication by progressive refinement.

Texts are compared ever more closely: by length, then by a hash of their
first characters, then by a digest of the whole text, which is computed
only for texts that still share length and prefix hash with another. The
surviving (length, prefix) groups travel back to the scan as a sketch of
fixed size, so texts are never shuffled and every step moves a few bytes a
document. A text that a third of all documents share is counted map-side
before it is shuffled.

White space runs count as one space. A null text equals an empty one. Of rows
with equal ids and texts one stays; rows with equal ids and different texts are
judged each by its own text. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import common

PREFIX_CHARS = 64

#: White space that is anything but one single space.
_RUNS = f"[\\x09-\\x0D][{common.SPACE}]*|\\x20[{common.SPACE}]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _RUNS, " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """``(id, keep_id, group_size, kept)`` and the ``carry`` columns for every row.

    ``keep_id`` is the smallest id among equal texts, ``group_size`` the
    number of rows that share the text.
    """
    carry = carry or {}
    text = normalised(F.col(text_col))
    close = F.struct(F.length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)))
    shared = (docs.select(F.xxhash64(close).alias("near")).groupBy("near").count()
              .where("count > 1"))
    flagged = common.with_flag(docs, F.xxhash64(close), common.sketch(shared, "near"), "_near")
    rows = common.stored(
        flagged.select(F.col(id_col).alias("_id"),
                       F.when(F.col("_near"), F.unhex(F.sha2(text, 256))).alias("_digest"),
                       *[c.alias(name) for name, c in carry.items()]), "exact-dedup")
    near = rows.where("_digest IS NOT NULL")
    groups = common.stored(near.groupBy("_digest").agg(F.min("_id").alias("_keep"), F.count("*").alias("_size")), "exact-groups")
    alone = rows.where("_digest IS NULL").withColumns(
        {"_keep": F.col("_id"), "_size": F.lit(1).cast("bigint")})
    grouped = common.join_groups(near, groups, ["_digest"], "_size")
    return alone.unionByName(grouped).select(
        F.col("_id").alias(id_col), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), *carry)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, that of the smallest id."""
    (key,) = common.unused(docs, "_row")
    keyed = docs.withColumn(key, common.row_key(id_col, text_col))
    return common.kept_once(keyed, duplicate_groups(keyed, key, text_col).where("group_size > 1"), key).drop(key)
