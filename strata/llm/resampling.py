"""Importance resampling towards a target corpus.

Features are runs of words, hashed into buckets. A bucket that is more frequent
in the target texts than in all documents has a positive gain, and a document
weighs as much as its features gain on average. Random noise with a Gumbel
distribution is added to the weight, so the documents with the highest scores
are a sample that is drawn by importance, without replacement.

Documents are ranked by a distributed radix sort. From the last digit of the
composite key (score, id) to the first, every pass counts the digits of each part
of the table, turns the counts into global offsets, and moves every row to the
place that its offset and its rank among equal digits of its part give. So a pass
is one shuffle, however often a digit occurs.

Gains are in thousandths, rounded down, like weights and scores, so that reruns
agree. Null texts have no features, and a document without features weighs
nothing. Rows with equal ids are judged each by its own text; null ids come after
all others of their score. An empty table gives an empty result, and an empty
target is no error: rare buckets then gain most.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm import common

BUCKETS = 10_000
SCALE = 1000
#: Bytes of a text whose words are held together.
AT_ONCE = 1 << 20
#: Features a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Bits of a digit at most, and rows of a part, of the radix sort.
DIGIT_BITS = 16
PART_ROWS = 1 << 18

#: Letters, digits and all bytes above ASCII, in lower case; the rest parts words.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class _Buckets(dict):
    """The bucket of each feature, computed when it is first met."""

    def __init__(self, number: int):
        super().__init__()
        self.number = number

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = zlib.crc32(feature) % self.number
        return bucket

    def of(self, features: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def features(text: bytes, longest: int = 1) -> Iterator[tuple[int, list[bytes]]]:
    """All runs of one to ``longest`` words, by length, a part of the text at a time."""
    octets, at, last = text.translate(_LETTERS), 0, []
    while at < len(octets):
        end = octets.find(b" ", at + AT_ONCE)
        end = len(octets) if end < 0 else end
        words = octets[at:end].split()
        yield 1, words
        line = last + words
        for size in range(2, longest + 1):
            first = max(len(last) - size + 1, 0)
            yield size, [b" ".join(line[i:i + size]) for i in range(first, len(line) - size + 1)]
        last, at = line[max(len(line) - longest + 1, 0):] if longest > 1 else [], end


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in features(text.as_py() or b"", longest):
                    counts += np.bincount(known.of(found), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    found = texts.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds: the logarithm of its share of the
    target over its share of the corpus, each count one higher, in thousandths."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1) -> DataFrame:
    """``(id, n_words, n_features, weight)`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(len(gain))
        for batch in batches:
            sums = np.zeros((len(batch), 3), np.int64)
            for row, text in enumerate(batch.column(1)):
                for size, found in features(text.as_py() or b"", longest):
                    sums[row] += len(found) if size == 1 else 0, len(found), gain[known.of(found)].sum()
            words, number, total = sums.T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, number, total // np.maximum(number, 1)))], names)

    names = [id_col, "n_words", "n_features", "weight"]
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(
        run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(id_value: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_value.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-SCALE * F.log(-F.log((h.cast("double") + 0.5) / F.lit(2.0 ** 32))))


def _pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Rows in ``part`` and ``place``, moved so that ``digit`` ascends and rows
    with equal digits stay in order."""
    rows = common.stored(rows.withColumn("digit", digit), "radix")
    counts = rows.groupBy("digit", "part").agg(F.count("*").alias("n"))
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # at most 65,536 rows
    smaller = totals.select("digit", (F.sum("n").over(W.orderBy("digit")) - F.col("n")).alias("smaller"))
    earlier = F.sum("n").over(W.partitionBy("digit").orderBy("part")) - F.col("n")
    offsets = counts.select("digit", "part", earlier.alias("earlier")).join(F.broadcast(smaller), "digit")
    inside = F.row_number().over(W.partitionBy("digit", "part").orderBy("place")) - 1
    moved = rows.withColumn("inside", inside).join(offsets, ["digit", "part"])
    place = F.col("smaller") + F.col("earlier") + F.col("inside")
    return moved.withColumn("place", place).withColumn("part", F.floor(place / PART_ROWS)).select(*rows.columns[:-1])


def ranked(rows: DataFrame, keys: list[Column]) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 and so on in ascending order of the long
    ``keys``. Rows that are equal in all of them stand next to each other."""
    names = [f"key{i}" for i in range(len(keys))]
    packed = common.stored(rows.select(F.struct(*rows.columns).alias("row"), *[k.alias(n) for k, n in zip(keys, names)]), "radix-keys")
    edges = packed.agg(*[F.struct(F.min(n), F.max(n)) for n in names]).first()
    at = F.monotonically_increasing_id()
    packed = packed.withColumn("part", F.shiftright(at, 33)).withColumn("place", at)
    for name, (low, high) in reversed(list(zip(names, edges))):
        span = (high or 0) - (low or 0)
        value = F.col(name) - (low or 0) if span < 1 << 63 else F.col(name).bitwiseXOR(F.lit(-1 << 63))
        bits = max(span.bit_length(), 1)
        width = -(-bits // -(-bits // DIGIT_BITS))
        for shift in range(0, bits, width):
            packed = _pass(packed, F.shiftrightunsigned(value, shift).bitwiseAND((1 << width) - 1))
    return packed.select("row.*", (F.col("place") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every row. Of the documents
    with ``min_words`` words, ``percent`` in a hundred are drawn; these have a rank."""
    gain = gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    scored = weigh(docs, gain, id_col, text_col, longest).withColumn("score", F.col("weight") + noise(F.col(id_col), seed))
    scored = common.stored(scored, "resampling-scores")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    order = [-F.col("score"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))]
    chosen = ranked(scored.where(enough), order)
    chosen = chosen.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return chosen.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")
