"""Line deduplication with two Bloom filters.

A first scan hashes the lines of every document, once for each document and
line. Two filters over these hashes hold which bits were set at least once and at
least twice. They are filled by each task for its own rows and merged block by
block. A line whose bits were not all set twice stands in one document only; all
others are suspected repeats. Only these are shuffled, to confirm by a 128-bit
hash in how many documents the line stands and which of them keeps it. In the end
only documents that lose lines meet their list of line numbers; the others pass
through.

The filters have :data:`BITS_PER_LINE` bits for each line, up to ``MOST_BITS``.
A corpus with many more lines than that has more suspects and the same result.

Lines end at a line feed. They are compared without ASCII white space at both ends
and with A-Z in lower case. A null or empty text is one empty line. Each row counts
as a document of its own, but rows with equal ids keep a line together; a null id
ranks below all others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import common

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Bits of each filter for a line of a document, and how many of them it sets.
BITS_PER_LINE = 8
PROBES = 3
#: Bits of a filter: one block at least, 128 MB at most.
BLOCK_BITS = 1 << 19
MOST_BITS = 1 << 30


def line_keys(text: bytes, min_chars: int = MIN_CHARS) -> dict[bytes, list[int]]:
    """The line numbers at which each line of ``min_chars`` characters or more stands."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip().lower()
        if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
            found.setdefault(key, []).append(number)
    return found


def _hashed(docs: DataFrame, text_col: str, min_chars: int) -> DataFrame:
    """``(row, a, b, lines)``: a row for each document and line, with two hashes."""
    schema = T.StructType([docs.schema["row"], *[T.StructField(c, T.LongType()) for c in "ab"],
                           T.StructField("lines", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, lines = [], [], []
            for row, text in enumerate(batch.column(1)):
                for key, numbers in line_keys(text.as_py() or b"", min_chars).items():
                    rows.append(row)
                    digests.append(xxhash.xxh3_128_digest(key))
                    lines.append(numbers)
            a, b = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(a), pa.array(b), pa.array(lines, pa.list_(pa.int32()))],
                schema.names)

    return docs.select("row", F.col(text_col).cast("binary")).mapInArrow(run, schema)


def _slots(batch: pa.RecordBatch, bits: int) -> np.ndarray:
    """The bits of each line hash, one row for each probe."""
    a, b = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
    return np.stack([(a + np.uint64(i) * (b | np.uint64(1))) & np.uint64(bits - 1) for i in range(PROBES)]).astype(np.int64)


def _fill(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The two filters of a task's own rows, in blocks; those without a bit are left out."""
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for batch in batches:
        slots, n = np.unique(_slots(batch, bits), return_counts=True)
        octet, mask = slots >> 3, (1 << (slots & 7)).astype(np.uint8)
        again = (n > 1) | (once[octet] & mask > 0)
        np.bitwise_or.at(twice, octet[again], mask[again])
        np.bitwise_or.at(once, octet, mask)
    for block, (first, second) in enumerate(zip(once.reshape(-1, BLOCK_BITS // 8), twice.reshape(-1, BLOCK_BITS // 8))):
        if first.any():
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([first.tobytes()]), pa.array([second.tobytes()])],
                                             ["block", "once", "twice"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One twice-seen filter for each run of equal blocks."""
    last, once, twice = None, None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last]), pa.array([twice.tobytes()])], ["block", "twice"])

    for batch in batches:
        for block, *filters in zip(*batch.columns):
            first, second = (np.frombuffer(f.as_buffer(), np.uint8) for f in filters)
            if block.as_py() != last:
                if last is not None:
                    yield done()
                last, once, twice = block.as_py(), np.zeros_like(first), np.zeros_like(first)
            twice |= second | once & first
            once |= first
    if last is not None:
        yield done()


def seen_twice(hashes: DataFrame) -> tuple[str, int]:
    """The name of a file that every executor has, with the filter of all ``(a, b)``
    that may occur more than once, and its number of bits. ``hashes`` should be stored."""
    bits = min(max(BLOCK_BITS, 1 << (BITS_PER_LINE * hashes.count() - 1).bit_length()), MOST_BITS)
    filled = hashes.select("a", "b").mapInArrow(lambda batches: _fill(batches, bits), "block long, once binary, twice binary")
    blocks = (filled.repartition("block").sortWithinPartitions("block").mapInArrow(_merge, "block long, twice binary"))

    def write(path: str) -> None:
        merged = np.memmap(path, np.uint8, "w+", shape=bits // 8)
        for row in blocks.toLocalIterator():
            merged[row.block * BLOCK_BITS // 8:][:BLOCK_BITS // 8] = np.frombuffer(row.twice, np.uint8)
        merged.flush()

    return common.local_file(hashes.sparkSession, "seen-twice", write), bits


def suspects(hashes: DataFrame) -> DataFrame:
    """The rows of ``hashes`` whose ``(a, b)`` may occur more than once; none that does is missing."""
    file, bits = seen_twice(hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.memmap(SparkFiles.get(file), np.uint8, "r")
        for batch in batches:
            slots = _slots(batch, bits)
            yield batch.filter(pa.array((held[slots >> 3] >> (slots & 7) & 1).all(axis=0)))

    rest = [c for c in hashes.columns if c not in "ab"]
    rows = hashes.select("a", "b", *rest)
    return rows.mapInArrow(run, rows.schema)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                   min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(row, gone)``: the numbers of the lines that a document loses, with its
    :func:`~strata.llm.common.row_key`. A line of ``min_documents`` documents or
    more stays only in the one with the largest id."""
    keyed = docs.select(common.row_key(id_col, text_col).alias("row"), text_col)
    hashes = common.stored(_hashed(keyed, text_col, min_chars), "line-hashes")
    maybe = common.stored(suspects(hashes), "line-suspects")
    often = (maybe.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("row.id").alias("keeper"))
             .where(F.col("n") >= min_documents))
    found = common.join_groups(maybe, common.stored(often, "lines-repeated"), ["a", "b"], "n")
    return (found.where(~F.col("row.id").eqNullSafe(F.col("keeper"))).groupBy("row")
            .agg(F.array_sort(F.flatten(F.collect_set("lines"))).alias("gone")))


def _cut(docs: DataFrame, text_col: str, gone_col: str) -> DataFrame:
    """``docs`` without the lines whose numbers ``gone_col`` lists."""
    names = docs.columns
    text_at, gone_at = names.index(text_col), names.index(gone_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, gone in zip(batch.column(text_at), batch.column(gone_at)):
                text, gone = text.as_py(), set(gone.as_py() or ())
                texts.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
            columns = list(batch.columns)
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS, dropped: str = "n_dropped") -> DataFrame:
    """``docs`` without repeated lines; ``dropped`` tells how many each text lost."""
    key, gone, flag = common.unused(docs, "_row", "_gone", "_loses")
    losses = common.stored(repeated_lines(docs, id_col, text_col, min_chars, min_documents), "lines-gone")
    keyed = docs.withColumn(key, common.row_key(id_col, text_col))
    marked = common.with_flag(keyed, F.col(key), common.sketch(losses, "row"), flag)
    losing = marked.where(flag).join(losses.select(F.col("row").alias(key), F.col("gone").alias(gone)), key, "left")
    rest = [c for c in docs.columns if c != dropped]
    cut = _cut(losing.select(*rest, gone), text_col, gone)
    number = F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias(dropped)
    return marked.where(~F.col(flag)).select(*rest, F.lit(0).cast("bigint").alias(dropped)).unionByName(cut.select(*rest, number))
