"""Mixing sources to target weights by weighted random order.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis), so better documents tend to come first. A
source whose target exceeds its size is first taken in complete epochs; the
rest of the target is filled in key order until the token budget is met.

The prefix sums that find where a budget ends never sort a whole source:
sums over 4,096 key ranges find the range where the budget ends, sums over
its 4,096 parts the part, and only that part is summed key by key. What
remains is one threshold per source, which a plain scan applies to the
documents, so no text is shuffled.

Keys derive from a hash of the id: reruns agree. Documents that share an id
are taken alike. A null source is a source of its own, in last place. A
null text has size 0. Weights that are null, NaN or not above 0 count as
the smallest weight. An empty table gives an empty plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm import common

RANGES = 4096
MOST_EPOCHS = 3
LEAST_WEIGHT = 1e-3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(common.WORD)), F.lit(0)).cast("bigint")


def text_quality(text: Column) -> Column:
    """Share of a text's characters that are not marks such as ``*``, ``$`` or ``|``."""
    marks = F.regexp_count(text, F.lit(r"[!#$%&*|<>{}\\^~=_]"))
    return 1 - marks / F.greatest(F.length(text), F.lit(1))


def order_key(id_col: Column, weight: Column, seed: int) -> Column:
    """The exponential key of a document; small keys come first."""
    unit = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    weight = F.when(F.isnan(weight) | weight.isNull(), LEAST_WEIGHT).otherwise(
        F.greatest(weight.cast("double"), F.lit(LEAST_WEIGHT)))
    return -F.log(unit) / weight


def targets(sizes: DataFrame, weights: Sequence[float], cap: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source ``(source, source_size)``.

    The sources, in code point order, weigh ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``cap`` times its source; what is cut
    off is shared among the others by weight. Full sources are those with the
    least size per weight, so one ordered pass settles them all.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    ring = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(ring, ((place - 1) % len(weights) + 1).cast("int")))
    full = F.col("source_size") * cap
    before = W.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        W.unboundedPreceding, -1)
    all_rows = W.partitionBy(F.lit(0)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    rate = ((F.sum("source_size").over(all_rows) - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
            / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    settled = weighed.withColumn("rate", rate).withColumn(
        "rate", F.max(F.when(F.col("rate") * F.col("weight") <= full, F.col("rate"))).over(all_rows))
    return settled.select("source", "source_size",
                          F.least(full, F.coalesce(F.col("rate") * F.col("weight"), full)).alias("target"))


def _budget_end(rows: DataFrame, need: DataFrame, level: str) -> DataFrame:
    """Per source the first ``level`` whose running size reaches ``need``,
    and in ``need`` what is still open when that level begins."""
    sums = (rows.join(need, rows["source"].eqNullSafe(need["_source"]))
            .groupBy("_source", "need", level).agg(F.sum("size").alias("_size")))
    upto = F.sum("_size").over(W.partitionBy("_source").orderBy(level))
    ends = (sums.withColumn("_upto", upto).where("_upto >= need")
            .groupBy("_source", "need").agg(F.min(F.struct(level, "_upto", "_size")).alias("_end")))
    return ends.select("_source", F.col(f"_end.{level}").alias(level),
                       (F.col("need") - F.col("_end._upto") + F.col("_end._size")).alias("need"),
                       F.col("_end._size").alias("end_size"))


def plan(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """One row per source of ``sizes(source, size, key)``: ``source_size``,
    ``target``, whole ``epochs`` and ``last_key``, up to which documents are
    taken once more (null: none)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("key").alias("scale"))
    totals = common.stored(totals, "mix-sources")
    wanted = targets(totals.select("source", "source_size"), weights)
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    wanted = common.stored(wanted.withColumn("epochs", epochs), "mix-targets")
    need = (wanted.select(F.col("source").alias("_source"),
                          (F.col("target") - F.col("epochs") * F.col("source_size")).alias("need"))
            .where("need > 0"))
    scales = totals.select(F.col("source").alias("_source"), "scale")
    rank = 1 - F.exp(-F.col("key") / F.greatest(F.col("scale"), F.lit(1e-300)))
    fine = F.least(F.floor(rank * RANGES * RANGES), F.lit(RANGES * RANGES - 1))
    ranked = sizes.join(scales, sizes["source"].eqNullSafe(scales["_source"])).select(
        "source", "size", "key", F.floor(fine / RANGES).alias("coarse"), fine.alias("fine"))
    for level, inner in (("coarse", "fine"), ("fine", "key")):
        end = common.stored(_budget_end(ranked, need, level), f"mix-{level}")
        at = end.select(F.col("_source").alias("_s"), F.col(level).alias("_l"))
        ranked = ranked.join(at, ranked["source"].eqNullSafe(at["_s"]) & (ranked[level] == at["_l"]),
                             "left_semi")
        need = end.select("_source", "need")
    last = _budget_end(ranked, need, "key")
    # the document where the budget ends is taken if that comes nearer to it
    near = last.select("_source", F.when(F.col("need") * 2 >= F.col("end_size"), F.col("key"))
                       .otherwise(F.col("key") * (1 - 1e-15)).alias("last_key"))
    return wanted.join(near, wanted["source"].eqNullSafe(near["_source"]), "left").drop("_source")


def with_copies(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", quality: Column | None = None,
                weights: Sequence[float] = (1, 2, 3), seed: int = 42,
                keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row.

    ``copies`` is how often the mix takes the document. ``keep`` names the
    columns of ``docs`` to return (default: all).
    """
    kept = list(docs.columns if keep is None else keep)
    quality = text_quality(F.col(text_col)) if quality is None else quality
    parts = F.struct(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                     order_key(F.col(id_col), quality, seed).alias("key"))
    if keep is None:
        sizes = common.stored(docs.select(parts.alias("m")).select("m.*"), "mix-sizes")
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), parts.alias("m"))
    else:
        rows = common.stored(docs.select(F.struct(*kept).alias("row"), parts.alias("m")), "mix-sizes")
        sizes = rows.select("m.*")
    sources = common.stored(plan(sizes, weights), "mix-plan")
    rows = rows.join(sources, F.col("m.source").eqNullSafe(sources["source"]))
    extra = F.coalesce(F.col("m.key") <= F.col("last_key"), F.lit(False)).cast("int")
    return rows.select(*[F.col(f"row.`{c}`") for c in kept if c not in ADDED], F.col("m.size").alias("size"),
                       "source_size", "target", (F.col("epochs") + extra).cast("int").alias("copies"))


#: Columns that :func:`with_copies` adds; equally named ones of the input give way.
ADDED = ("size", "source_size", "target", "copies")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    (row,) = common.unused(docs, "_row")
    packed = docs.select("*", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row))
    taken = with_copies(packed, **options).where("copies > 0")
    return (taken.select(F.col(row), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
            .select(f"{row}.*"))
