"""Near-duplicate detection by SimHash.

A document's fingerprint has 64 bits; each is the majority of that bit in
the hashes of its word shingles. Documents whose fingerprints differ in few
bits are linked, and linked documents form groups, transitively.

All links are found without comparing all pairs. Fingerprints within four
bits of each other agree on at least one of five blocks of bits, so each
distinct fingerprint is dealt to five sets, one per block and value. In each
set a :class:`~strata.llm.hamming.GrayIndex` finds the components and reports
one link per member, not one per pair. A set that outgrows ``SET_ROWS`` is
cut into parts, and every two parts meet in a task of their own, so no task
holds more than two parts. Exact copies share one fingerprint and are counted
map-side; no text is shuffled.

Words are split at ASCII white space after lower-casing A-Z. A document with
fewer words than a shingle has its whole word sequence as one; one without
words (or with a null text) has fingerprint zero and is linked like any
other. Rows with equal ids are judged each by its own text. An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import common
from strata.llm.hamming import GrayIndex
from strata.operators.graph import link_components

BITS = 64
SEED = 42
SET_ROWS = 1 << 19
#: Shingles whose bits are counted at once.
AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(line)]
    width = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends[width:])), "<u8", len(words) - width)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), AT_ONCE):
        octets = hashes[at:at + AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``(id, code)`` with the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["id", "code"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, code long")


def _linked(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``part``, from rows sorted by it."""

    def links(parts: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        index = GrayIndex(parts, codes.view(np.uint64))
        first = index.components(distance)
        moved = np.flatnonzero(first != np.arange(len(first)))
        ends = [index.codes[moved].view(np.int64), index.codes[first[moved]].view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    parts, codes = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        parts = np.r_[parts, batch.column(0).to_numpy()]
        codes = np.r_[codes, batch.column(1).to_numpy()]
        if len(parts) > SET_ROWS and (whole := np.searchsorted(parts, parts[-1])):
            yield links(parts[:whole], codes[:whole])
            parts, codes = parts[whole:], codes[whole:]
    if len(parts):
        yield links(parts, codes)


def close_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct ``code`` values that
    steps of at most ``distance`` differing bits connect."""
    width = -(-BITS // (distance + 1))
    blocks = [F.shiftrightunsigned("code", at).bitwiseAND((1 << min(width, BITS - at)) - 1)
              for at in range(0, BITS, width)]
    dealt = codes.select("code", F.posexplode(F.array(*blocks)).alias("block", "value"))
    large = (dealt.groupBy("block", "value").count().where(F.col("count") > SET_ROWS)
             .withColumn("pieces", F.ceil(F.col("count") / SET_ROWS)).drop("count"))
    sets = dealt.join(large, ["block", "value"], "left")
    piece = F.pmod(F.xxhash64("code"), F.coalesce("pieces", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("pieces", F.lit(1)) - 1))
    met = sets.select("code", "block", "value", piece.alias("piece"), other.alias("other"))
    part = F.xxhash64("block", "value", F.least("piece", "other"), F.greatest("piece", "other"))
    return (met.select(part.alias("part"), "code").repartition("part").sortWithinPartitions("part")
            .mapInArrow(lambda batches: _linked(batches, distance), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row; the component is the
    smallest id of the group, the fingerprint 16 hexadecimal digits."""
    rows = common.stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    codes = common.stored(rows.groupBy("code").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "simhash-codes")
    links = common.stored(close_links(codes.select("code"), distance).distinct(), "simhash-links")
    found = link_components(links).select(F.col("node").alias("code"), "component")
    groups = codes.join(found, "code", "left").withColumn("component", F.coalesce("component", "code"))
    groups = common.stored(groups, "simhash-groups")
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("codes"))
    named = common.join_groups(groups, common.stored(least, "simhash-least"), ["component"], "codes")
    named = common.stored(named.select("code", "component_id", "copies"), "simhash-named")
    return common.join_groups(rows, named, ["code"], "copies").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row, that of the smallest id, of each group."""
    (key,) = common.unused(docs, "_row")
    keyed = docs.withColumn(key, common.row_key(id_col, text_col))
    found = near_duplicates(keyed, key, text_col, shingle, distance)
    return common.kept_once(keyed, found.select(key, (F.col(key) == F.col("component_id")).alias("kept")), key).drop(key)
