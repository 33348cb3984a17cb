"""Substring deduplication by hashing lines and pieces of lines.

Texts are cut into units that do not overlap: at every line, and inside lines at
words chosen by content, those whose hash is the least among their :data:`REACH`
neighbours on both sides. So whatever stands around a passage that repeats, all of
it but a few words at each end is cut into the same units. Of all units with equal
digests the one with the smallest document id and offset stays and the others are
repeated. Neighbouring repeated units are merged, and runs of ``min_words`` words or
more are to be removed; shorter lines and phrases that everyone uses are left alone.
The offsets in the original text are kept. Words are compared with A-Z in lower
case, whatever white space parts them; only a line break always ends a unit.

Texts are read twice: the first time only hashes are shuffled, after a map-side
count. A sketch then clears the units that occur once, before units and first
occurrences are joined. Null texts and texts without words have no units. Rows with
equal ids are one document, whose occurrences at one offset stay or go together. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm import common
from strata.llm.quality import word_hashes

MIN_WORDS = 25
REACH = 3
#: Words of a unit at most, for text that says the same again and again.
LONGEST = 32
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
COLUMNS = ("row", "start", "end", "words", "key", "check")


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _begins(keys: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Which words begin a unit: the first of each line, and those with the least
    key within reach in their line, the rightmost of equal ones."""
    begins = np.r_[True, line[1:] != line[:-1]]
    place = np.arange(len(keys)) + REACH * np.cumsum(begins)
    apart = np.full(place[-1] + 1 + REACH, _NONE)  # lines stand apart, so that none cuts its neighbour
    apart[place] = keys
    least = np.ones(len(keys), bool)
    for step in range(1, REACH + 1):
        least &= (keys <= apart[place - step]) & (keys < apart[place + step])
    begins |= least
    at = np.arange(len(keys))
    return begins | ((at - np.maximum.accumulate(np.where(begins, at, 0))) % LONGEST == 0)


def _units_of(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
    """The units of all ``texts``: the index of the text, start and end in
    characters, the number of words, and two independent hashes."""
    texts = [text or b"" for text in texts]
    octets = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[octets], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return dict.fromkeys(COLUMNS, np.empty(0, np.int64))
    offsets = np.cumsum([0, *[len(text) + 1 for text in texts]])
    row = np.searchsorted(offsets, starts, side="right") - 1
    words = word_hashes(octets, starts, ends)
    at = np.flatnonzero(_begins(_mixed(words), np.searchsorted(np.flatnonzero(octets == 10), starts)))
    upto = np.r_[at[1:], len(words)]
    row = row[at]
    up, down = _powers(_BASE, len(words)), _powers(pow(_BASE, -1, 1 << 64), len(words))
    key, check = (_mixed(np.add.reduceat(hashes * up, at) * down[at]).view(np.int64) for hashes in (words, _mixed(words + _NONE)))
    inner = np.flatnonzero(octets & 0xC0 == 0x80)  # bytes that begin no character

    def characters(place: np.ndarray) -> np.ndarray:
        return place - np.searchsorted(inner, place)

    first = characters(offsets[row])
    end = np.minimum(np.r_[starts, len(octets)][upto], offsets[row + 1] - 1)
    return {"row": row, "start": characters(starts[at]) - first, "end": characters(end) - first, "words": upto - at,
            "key": key, "check": check}


def units(text: str) -> list[tuple[int, int, tuple[int, int]]]:
    """``(start, end, hashes)`` of every unit of ``text``, in characters; a unit
    ends where the next word begins."""
    found = _units_of([text.encode()])
    start, end, key, check = (found[name].tolist() for name in ("start", "end", "key", "check"))
    return list(zip(start, end, zip(key, check)))


def _units(docs: DataFrame, id_col: str, text_col: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of all units: ``id``, ``start``, ``end``, ``words``, ``key``, ``check``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _units_of(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found["row"])) if name == "id" else
                                              pa.array(found[name], pa.int64()) for name in columns], list(columns))

    kinds = {"id": docs.schema[id_col].dataType.simpleString()}
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        run, ", ".join(f"`{name}` {kinds.get(name, 'long')}" for name in columns))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, start, end, first_id)``: the spans to remove, and the smallest id of
    a document that keeps a unit of such a span."""
    often = _units(docs, id_col, text_col, ["key"]).groupBy("key").count().where("count > 1")
    found = _units(docs, id_col, text_col, ["id", "start", "end", "words", "key", "check"])
    marked = common.with_flag(found, F.col("key"), common.sketch(often, "key"), "maybe").where("maybe")
    shared = common.stored(marked.drop("maybe"), "repeats-shared")
    kept = (shared.groupBy("key", "check").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
            .where("n > 1"))
    again = common.join_groups(shared, common.stored(kept, "repeats-first"), ["key", "check"], "n")
    gone = again.where(~F.struct("id", "start").eqNullSafe(F.col("first")))
    order = W.partitionBy("id").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    begins = gone.withColumn("begins", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    spans = begins.withColumn("span", F.sum("begins").over(order.rowsBetween(W.unboundedPreceding, 0)))
    return (spans.groupBy("id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                            F.min("first.id").alias("first_id"), F.sum("words").alias("words"))
            .where(F.col("words") >= min_words).select(F.col("id").alias(id_col), "start", "end", "first_id"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all repeated spans cut out of the texts."""
    spans = repeated_spans(docs, id_col, text_col, min_words)
    key, cuts = common.unused(docs, "_id", "_cuts")
    by_doc = spans.groupBy(F.col(id_col).alias(key)).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(cuts))
    text, cut = F.col(text_col), F.col(cuts)
    begins = F.concat(F.array(F.lit(0).cast("bigint")), cut["end"])
    ends = F.concat(cut["start"], F.array(F.length(text).cast("bigint")))
    left = F.zip_with(begins, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    joined = docs.join(by_doc, docs[id_col] == by_doc[key], "left")
    return joined.withColumn(text_col, F.when(cut.isNull(), text).otherwise(F.array_join(left, ""))).select(*docs.columns)
