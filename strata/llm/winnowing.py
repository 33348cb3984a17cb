"""Document fingerprints by winnowing.

Every run of ``k`` bytes gets a rolling hash. Of each window of ``window``
hashes the least is kept, the rightmost of equal ones, with its position. So
texts share a hash whenever they share any ``k + window - 1`` bytes, and the
position says where, although only about ``2 / (window + 1)`` of all hashes
are kept.

A text shorter than a window is one window; one shorter than ``k`` has a
single hash, that of the whole text. A null text counts as empty, and an empty
text has no hashes. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

K = 8
WINDOW = 16
#: Windows looked at together; bounds the memory that a long text takes.
AT_ONCE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
MARKS = "array<struct<hash:bigint,pos:bigint>>"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(_BASE, AT_ONCE + K + WINDOW)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), AT_ONCE + K + WINDOW)


def _hashes(octets: np.ndarray, k: int) -> np.ndarray:
    """32-bit hashes of all runs of ``k`` bytes, as 64-bit integers."""
    sums = np.zeros(len(octets) + 1, np.uint64)
    np.cumsum((octets.astype(np.uint64) + np.uint64(1)) * _UP[:len(octets)], out=sums[1:])
    rolled = (sums[k:] - sums[:-k]) * _DOWN[:len(octets) - k + 1]
    rolled ^= rolled >> np.uint64(29)
    return (rolled * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)


def winnow(text: bytes | None, k: int = K, window: int = WINDOW) -> np.ndarray:
    """The kept hashes as ``hash << 32 | ~position``, in order of position."""
    octets = np.frombuffer(text or b"", np.uint8)
    if not len(octets):
        return np.empty(0, np.uint64)
    k = min(k, len(octets))
    window = min(window, len(octets) - k + 1)
    kept = []
    for at in range(0, len(octets) - k - window + 2, AT_ONCE):
        hashes = _hashes(octets[at:at + AT_ONCE + k + window - 2], k)
        least = hashes << np.uint64(32) | (_LOW - np.arange(at, at + len(hashes), dtype=np.uint64))
        reach = 1
        while reach < window:
            step = min(reach, window - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        kept.append(least[np.r_[True, least[1:] != least[:-1]]])
    marks = np.concatenate(kept)
    return marks[np.r_[True, marks[1:] != marks[:-1]]]


def fingerprints(docs: DataFrame, columns: dict[str, str], k: int = K, window: int = WINDOW) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps a text
    column to the name of its array of ``(hash, pos)``, ordered by position."""
    rest = [c for c in docs.columns if c not in columns and c not in columns.values()]
    texts = [F.col(f"`{c}`").cast("binary").alias(f"_text{i}") for i, c in enumerate(columns)]
    schema = T.StructType([docs.schema[c] for c in rest])
    for name in columns.values():
        schema.add(name, T.ArrayType(T.StructType().add("hash", "long").add("pos", "long")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for column in batch.columns[len(rest):]:
                marks = [winnow(text.as_py(), k, window) for text in column]
                ends = np.cumsum([0, *map(len, marks)])
                flat = np.concatenate([*marks, np.empty(0, np.uint64)])
                pairs = pa.StructArray.from_arrays([pa.array((flat >> np.uint64(32)).astype(np.int64)),
                                                    pa.array((_LOW - (flat & _LOW)).astype(np.int64))], ["hash", "pos"])
                found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], *found], schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in rest], *texts).mapInArrow(run, schema)


def as_text(marks: np.ndarray) -> str:
    """Kept hashes as one string, eight hexadecimal digits each."""
    return (marks >> np.uint64(32)).astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes over the mean number of hashes, 0 to 1; 1 for two empty texts."""
    a, b = (np.unique(marks >> np.uint64(32)) for marks in (a, b))
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def compare(docs: DataFrame, text_col: str, others: Sequence[str], k: int = K, window: int = WINDOW) -> DataFrame:
    """Replace ``text_col`` and each of ``others`` by its fingerprint as a string, and
    add how alike ``text_col`` and each other text are, as ``near_`` and its name.
    A text that stood in the row before is not fingerprinted again."""
    texts = [text_col, *others]
    rest = [c for c in docs.columns if c not in texts]
    schema = T.StructType([*[docs.schema[c] for c in rest], *[T.StructField(c, T.StringType()) for c in texts],
                           *[T.StructField(f"near_{c}", T.DoubleType()) for c in others]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes | None, np.ndarray] = {}
        for batch in batches:
            found: list[list] = [[] for _ in schema.names[len(rest):]]
            for row in zip(*batch.columns[len(rest):]):
                row = [text.as_py() for text in row]
                known = {text: known[text] if text in known else winnow(text, k, window) for text in row}
                marks = [known[text] for text in row]
                values = [*map(as_text, marks), *[likeness(marks[0], other) for other in marks[1:]]]
                for column, value in zip(found, values):
                    column.append(value)
            kinds = [pa.string()] * len(texts) + [pa.float64()] * len(others)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], *map(pa.array, found, kinds)], schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in rest], *[F.col(f"`{c}`").cast("binary").alias(c) for c in texts]).mapInArrow(run, schema)
