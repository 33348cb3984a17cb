"""Quality classifier: a generalised additive model with pairwise terms.

A text is described by a few measures of its letters and words. Boosting
visits the features in turn, each time fitting a shallow tree of that feature
alone to what is left to explain, and adds its small step to the feature's
lookup table; then the pairs of features that explain most of the rest get
tables of their own. A score is the sum of one table entry per feature and
pair, so the model can be read and drawn, and scoring is one vectorised
addition per table.

Labels are joined to at most ``sample`` labelled documents, chosen by a hash
of their id; only their features are collected. Texts are scored whole, in
batches, without a shuffle. Null and empty texts have measures of 0 and get a
score like any other. Without labels of both kinds the score is the share of
good labels, or 0.5. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import common

SAMPLE = 20_000
FEATURES = ("words", "word_length", "capitals", "digits", "stops", "marks", "lines", "repeats", "variety", "foreign")
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, RIDGE = 150, 0.1, 5.0

#: Kinds of bytes: space, line break, capital, digit, sentence mark, other mark, part of a non-ASCII letter.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 11, 12, 13, 32]] = 1
_KIND[10] = 2
_KIND[65:91] = 3
_KIND[48:58] = 4
_KIND[[ord(c) for c in ".,;:'\"?()-"]] = 5
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 6
_KIND[128:] = 7
#: Bytes measured at once; a longer text is measured in pieces that end between words.
AT_ONCE = 1 << 20


def word_hashes(octets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word from its length and its bytes, eight at a time."""
    padded = np.concatenate([octets, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    size = ends - starts
    hashes = size.astype(np.uint64)
    at = 0
    live = np.arange(len(starts))
    while len(live):
        chunk = np.ascontiguousarray(eight[starts[live] + at]).view("<u8").ravel()
        spare = np.maximum(8 - (size[live] - at), 0).astype(np.uint64) * np.uint64(8)
        chunk = chunk << spare  # drops what lies behind the word
        hashes[live] = (hashes[live] ^ chunk) * np.uint64(0x9E3779B97F4A7C15)
        hashes[live] ^= hashes[live] >> np.uint64(32)
        at += 8
        live = live[size[live] > at]
    return hashes


def measures(text: bytes | None) -> np.ndarray:
    """The :data:`FEATURES` of a text."""
    octets = np.frombuffer(text or b"", np.uint8)
    kinds, words, same, at = np.zeros(8, np.int64), 0, 0, 0
    last, seen = np.empty(0, np.uint64), []
    while at < len(octets):
        part = octets[at:at + AT_ONCE]
        kind = _KIND[part]
        if at + AT_ONCE < len(octets):
            size = 1 + np.flatnonzero((kind == 1) | (kind == 2)).max(initial=-1) or len(part)
            part, kind = part[:size], kind[:size]
        at += len(part)
        kinds += np.bincount(kind, minlength=8)
        inside = np.concatenate([[False], (kind != 1) & (kind != 2), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        words += len(edges) // 2
        hashes = np.concatenate([last, word_hashes(part, edges[::2], edges[1::2])])
        same += int((hashes[1:] == hashes[:-1]).sum())
        last = hashes[-1:]
        seen.append(np.unique(hashes))
    distinct = len(np.unique(np.concatenate(seen))) if len(seen) > 1 else sum(map(len, seen))
    spaces, breaks, capitals, digits, stops, marks, foreign = kinds[1:]
    letters = len(octets) - spaces - breaks
    solid, some = max(1, letters), max(1, words)
    return np.array([np.log1p(words), letters / some, capitals / solid, digits / solid, stops / some, marks / solid,
                     breaks / some, same / some, distinct / some ** 0.9, foreign / solid])


@dataclass
class Model:
    """Lookup tables per feature and per pair, over bins cut at ``edges``."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, i], side="right")]
        low = [np.searchsorted(edges, x[:, i], side="right") for i, edges in enumerate(self.coarse)]
        for i, j, table in self.pairs:
            total += table[low[i], low[j]]
        return _share(total)


def _share(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _tree(grad: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The steps of a tree over ordered bins that splits ``depth`` times in a row."""
    g, h = np.cumsum(grad), np.cumsum(weight)
    step = np.full(len(grad), g[-1] / (h[-1] + RIDGE))
    if depth and len(grad) > 1:
        gain = g[:-1] ** 2 / (h[:-1] + RIDGE) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + RIDGE)
        cut = int(np.argmax(gain)) + 1
        step[:cut], step[cut:] = _tree(grad[:cut], weight[:cut], depth - 1), _tree(grad[cut:], weight[cut:], depth - 1)
    return step


def _cross(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that splits two features once each."""
    g, h = (np.pad(m.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for m in (grad, weight))
    best, steps = -1.0, np.zeros_like(grad)
    for a in range(1, grad.shape[0]):
        for b in range(1, grad.shape[1]):
            corners = [(slice(x, y), slice(u, v), m) for x, y in ((0, a), (a, grad.shape[0]))
                       for u, v in ((0, b), (b, grad.shape[1]))
                       for m in [[t[y, v] - t[x, v] - t[y, u] + t[x, u] for t in (g, h)]]]
            gain = sum(m[0] ** 2 / (m[1] + RIDGE) for _, _, m in corners)
            if gain > best:
                best = gain
                for rows, columns, m in corners:
                    steps[rows, columns] = m[0] / (m[1] + RIDGE)
    return best, steps


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Boost the tables on features ``x`` and labels ``y`` (0 or 1)."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = Model(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    columns = range(x.shape[1])
    model.edges = [_edges(x[:, i], BINS) for i in columns]
    model.coarse = [_edges(x[:, i], PAIR_BINS) for i in columns]
    fine = [np.searchsorted(model.edges[i], x[:, i], side="right") for i in columns]
    low = [np.searchsorted(model.coarse[i], x[:, i], side="right") for i in columns]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    total = np.full(len(y), model.base)

    def rest(where: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = _share(total)
        return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*rest(fine[i], len(table)))
            table += step
            total += step[fine[i]]

    def cells(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)
        return low[i] * shape[1] + low[j], shape

    def cross(i: int, j: int) -> tuple[float, np.ndarray]:
        where, shape = cells(i, j)
        return _cross(*[m.reshape(shape) for m in rest(where, shape[0] * shape[1])])

    ranked = sorted(combinations(columns, 2), key=lambda pair: -cross(*pair)[0])
    model.pairs = [(i, j, np.zeros(cells(i, j)[1])) for i, j in ranked[:PAIRS]]
    for _ in range(ROUNDS // 5):
        for i, j, table in model.pairs:
            step = RATE * cross(i, j)[1]
            table += step
            total += step[low[i], low[j]]
    return model


def _measured(rows: DataFrame, text_col: str, keep: Sequence[str], name: str, kind: T.DataType, value) -> DataFrame:
    """``keep`` and in ``name`` what ``value`` makes of each batch's features."""
    schema = T.StructType([*[rows.schema[c] for c in keep], T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measures(text.as_py()) for text in batch.column(len(keep))]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], value(x)], schema.names)

    (octets,) = common.unused(rows, "_octets")
    return rows.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).cast("binary").alias(octets)).mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, label: Column, id_col: str = "doc_id", text_col: str = "text",
          sample: int = SAMPLE) -> Model:
    """Fit a model on at most ``sample`` rows of ``labels`` with a ``label`` of 0 or 1."""
    chosen = (labels.select(F.col(id_col).alias("_id"), label.cast("double").alias("_label")).where("_label IN (0, 1)")
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select("_label", text_col)
    found = _measured(rows, text_col, ["_label"], "x", T.ArrayType(T.DoubleType()),
                      lambda x: pa.array(list(x), pa.list_(pa.float64()))).toPandas()
    x = np.array(found["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, found["_label"]))  # the same sums whatever order rows arrive in
    return fit(x[order], found["_label"].to_numpy(float)[order])


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score",
          keep: Sequence[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) and ``score_col``, the likelihood of good
    quality, for every row."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != score_col]
    return _measured(docs, text_col, keep, score_col, T.DoubleType(), lambda x: pa.array(model.scores(x)))


def keep_good(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their columns."""
    (name,) = common.unused(docs, "_score")
    return score(docs, model, text_col, name).where(F.col(name) >= least).drop(name)
