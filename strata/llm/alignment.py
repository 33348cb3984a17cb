"""Alignment of the tokens that two tokenizers cut the same texts into.

A is a byte-level BPE vocabulary (:mod:`~strata.llm.bpe`), B a sentencepiece BPE
model with byte fallback, which puts a space before every text; A gets that space
too. Tokens of A and B are linked when their byte ranges overlap. Every token
points to the overlapping token that reaches farthest to the right. Doubling these
steps leads each token to the last one of its component, which names its group: the
smallest run of text that both tokenizers cut at both ends.

No token of either vocabulary has a space after anything but white space. So texts
are taken apart before such spaces, and each distinct part is aligned once.

How usual a link is, is the number of documents that hold its pair of ids. Pairs
are counted over all documents. The most frequent ones are sent to every executor,
at most :data:`LISTED`; links of other pairs find their count by a shuffle.

Strings of special tokens in a text are plain text. A text has no tokens if it is
null or empty, or if its pieces do not give back its bytes, as with a U+2581 in it.
Rows with equal ids are separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import bpe, common

#: Pairs whose counts are sent to every executor: 16 bytes each.
LISTED = 1 << 20
#: Parts of texts, and characters of them, that a task remembers before it starts afresh.
REMEMBERED = 400_000, 20_000_000
#: Parts of one text that are held together.
AT_ONCE = 200_000

#: Parts that are encoded as one text.
TOGETHER = 64

_SPACE, _OTHER = f"[{bpe._SPACES}]", f"[{bpe._SPACES.replace(' ', '')}]"
#: A space and all that follows, up to a space that stands after no white space.
_PART = re.compile(f" {_SPACE}*(?:[^{bpe._SPACES}]+(?:{_OTHER}{_SPACE}*)?)*")

_BLANK = {chr(c) for c in range(0x3001) if re.match(_SPACE, chr(c))}


class Pieces:
    """A sentencepiece model and the bytes of its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^\u2581]\u2581", name) for name in names):
            raise ValueError(f"{path} has pieces that reach across spaces")
        self.text = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("\u2581", " ").encode()
                     for i, name in enumerate(names)]
        self.size = np.array([len(text) for text in self.text])
        self.before = len(self.model.encode("a"))

    def encode(self, parts: Sequence[str]) -> list[list[int]]:
        """The ids of each part, which begins with a space."""
        return [ids[self.before:] for ids in self.model.encode(["a" + part for part in parts], num_threads=1)]


@functools.lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """The model of a file, loaded once per process."""
    return Pieces(path)


class Aligned(NamedTuple):
    """What is known of some parts: a row of numbers for each (tokens of A, tokens
    of B, groups, links), the groups as text, and the linked pairs as 64-bit integers."""

    numbers: np.ndarray
    groups: list[str]
    pairs: list[bytes]


def _last_of_component(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For every token, those of A first, the last token of B in its component."""
    a_start, b_start = (np.r_[0, end[:-1]] for end in (a_end, b_end))
    farthest = np.searchsorted(a_start, b_end) - 1
    own = np.arange(len(b_end)) + len(a_end)
    step = np.r_[np.searchsorted(b_start, a_end) - 1 + len(a_end), np.where(a_end[farthest] > b_end, farthest, own)]
    while not np.array_equal(further := step[step], step):
        step = further
    return step - len(a_end)


def _gives_back(part: str, model: Pieces) -> bool:
    return b"".join([model.text[i] for i in model.encode([part])[0]]) == part.encode()


def align_parts(parts: Sequence[str], vocab: bpe.Vocabulary, model: Pieces) -> Aligned:
    """Align distinct parts. One that its pieces do not give back has no groups
    and -1 tokens."""
    loose = [i + 1 for i, part in enumerate(parts) if part[-1] in _BLANK]  # the next part would change how these are cut
    cuts = sorted({*range(TOGETHER, len(parts), TOGETHER), *loose, len(parts)})
    texts = ["".join(parts[i:j]) for i, j in zip([0, *cuts], cuts)]
    b = np.fromiter(itertools.chain.from_iterable(model.encode(texts)), np.int64)
    if b"".join(map(model.text.__getitem__, b.tolist())) != "".join(texts).encode():
        good = np.array([_gives_back(part, model) for part in parts])
        if good.all():
            raise ValueError("the model cuts texts across spaces")
        numbers, groups, pairs = np.full((len(parts), 4), -1), np.full(len(parts), "", object), np.full(len(parts), b"", object)
        if good.any():
            numbers[good], groups[good], pairs[good] = align_parts([parts[i] for i in np.flatnonzero(good)], vocab, model)
        return Aligned(numbers, groups.tolist(), pairs.tolist())

    words = [word for text in texts for word in vocab.words(text)]
    distinct = list(set(words))
    coded = dict(zip(distinct, vocab.merge([word.encode() for word in distinct])))
    a = np.frombuffer(b"".join(map(coded.__getitem__, words)), np.int32).astype(np.int64)
    a_end, b_end = np.cumsum(vocab.size[a]), np.cumsum(model.size[b])
    ends = np.cumsum([len(part.encode()) for part in parts])
    a_upto, b_upto = (np.r_[0, np.searchsorted(end, ends) + 1] for end in (a_end, b_end))
    last = _last_of_component(a_end, b_end)

    first = np.searchsorted(b_end, a_end - vocab.size[a], side="right")
    links = np.searchsorted(b_end - model.size[b], a_end) - first
    upto = np.cumsum(links)
    other = np.repeat(first - upto + links, links) + np.arange(upto[-1])
    pairs = (np.repeat(a, links) << 32 | b[other]).tobytes()
    upto = np.r_[0, upto][a_upto]
    n_groups = np.diff(np.r_[0, np.cumsum(last[len(a):] == np.arange(len(b)))][b_upto])
    return Aligned(np.stack([np.diff(a_upto), np.diff(b_upto), n_groups, np.diff(upto)], axis=1),
                   _spelled(a, b, last, a_upto + b_upto),
                   [pairs[i:j] for i, j in itertools.pairwise((8 * upto).tolist())])


@functools.lru_cache(maxsize=1)
def _numerals(size: int) -> list[str]:
    """Every id below ``size``, followed by each separator and by none."""
    return [f"{i}{mark}" for i in range(size) for mark in (",", "|", ";", "")]


def _spelled(a: np.ndarray, b: np.ndarray, last: np.ndarray, upto: np.ndarray) -> list[str]:
    """The groups between each two of ``upto`` tokens."""
    order = np.argsort(2 * last + np.r_[np.zeros(len(a), np.int64), np.ones(len(b), np.int64)], kind="stable")
    label, kind = last[order], order >= len(a)
    mark = np.r_[np.where(label[1:] != label[:-1], 2, kind[1:] != kind[:-1]), 3]
    mark[upto[1:] - 1] = 3
    ids = np.r_[a, b]
    tokens = list(map(_numerals(1 << int(ids.max()).bit_length()).__getitem__, (4 * ids[order] + mark).tolist()))
    return ["".join(tokens[i:j]) for i, j in itertools.pairwise(upto.tolist())]


class Counts:
    """How many documents hold each frequent pair, and whether no other pair of its
    A id is in more; from a file of :func:`_listed`."""

    def __init__(self, path: str):
        self.pairs, self.n, self.top = np.memmap(path, np.int64, "r").reshape(3, -1)

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which pairs are listed, their counts, and which of them are the best."""
        at = np.searchsorted(self.pairs, pairs)  # the file ends with a pair above all others
        known = self.pairs[at] == pairs
        return known, np.where(known, self.n[at], 0), known & (self.top[at] == 1)


def _parts(text: str) -> Iterator[list[str]]:
    """The parts of a text, not too many at a time."""
    if len(text) < 2 * AT_ONCE:
        yield _PART.findall(" " + text)
    else:
        parts = _PART.finditer(" " + text)
        while block := [part.group() for part in itertools.islice(parts, AT_ONCE)]:
            yield block


class Aligner:
    """Aligns texts and remembers the parts it met."""

    def __init__(self, vocab: bpe.Vocabulary, model: Pieces):
        self.vocab, self.model = vocab, model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.numbers = np.empty((0, 4), np.int64)
        self.groups: list[str] = []
        self.pairs: list[bytes] = []

    def _learn(self, parts: list[str]) -> None:
        if len(self.known) > REMEMBERED[0] or self.size > REMEMBERED[1]:
            self._forget()
        fresh = list({part for part in parts if part not in self.known})
        if not fresh:
            return
        found = align_parts(fresh, self.vocab, self.model)
        held = len(self.groups)
        self.known.update(zip(fresh, range(held, held + len(fresh))))
        self.size += sum(map(len, fresh))
        if held + len(fresh) > len(self.numbers):
            self.numbers = np.vstack([self.numbers[:held], np.zeros((held + 2 * len(fresh), 4), np.int64)])
        self.numbers[held:held + len(fresh)] = found.numbers
        self.groups += found.groups
        self.pairs += found.pairs

    def blocks(self, texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """For each text in turn its number and which known parts it consists of; a
        very long text comes in several pieces."""
        waiting, size = [], 0
        for row, text in enumerate(texts):
            for block in _parts(text) if text else ():
                waiting.append((row, block))
                size += len(block)
                if size >= AT_ONCE:
                    yield from self._found(waiting)
                    waiting, size = [], 0
        yield from self._found(waiting)

    def _found(self, waiting: list[tuple[int, list[str]]]) -> Iterator[tuple[int, np.ndarray]]:
        self._learn([part for _, block in waiting for part in block])
        for row, block in waiting:
            yield row, np.fromiter(map(self.known.__getitem__, block), np.int64, len(block))


NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def _lists(rows: list[np.ndarray], kind: type) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
                                    pa.array(np.concatenate([*rows, np.empty(0, kind)]).astype(kind)))


def linked(docs: DataFrame, vocab_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups, pairs, times)`` of every row: each
    pair of ids that is linked in the text, and how often. A pair is the id of A times
    2 to the 32, plus that of B."""
    schema = T.StructType([docs.schema[id_col], *[T.StructField(c, T.LongType()) for c in NUMBERS], T.StructField("groups", T.StringType()),
                           T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(bpe.vocabulary(vocab_path), pieces(model_path))
        for batch in batches:
            sums = np.zeros((len(batch), 4), np.int64)
            groups: list[list[str]] = [[] for _ in sums]
            links: list[list[bytes]] = [[] for _ in sums]
            bad = np.zeros(len(batch), bool)
            for row, parts in aligner.blocks(batch.column(1).to_pylist()):
                found = aligner.numbers[parts]
                bad[row] |= (found[:, 0] < 0).any()
                sums[row] += found.sum(axis=0)
                parts = parts.tolist()
                groups[row].append(";".join(map(aligner.groups.__getitem__, parts)))
                links[row].append(b"".join(map(aligner.pairs.__getitem__, parts)))
            sums[bad] = 0
            held = [np.unique(np.frombuffer(b"" if b else b"".join(x), np.int64), return_counts=True) for x, b in zip(links, bad)]
            texts = pa.array(["" if b else ";".join(g) for g, b in zip(groups, bad)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums.T), texts, _lists([x for x, _ in held], np.int64), _lists([n for _, n in held], np.int32)],
                schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """``(pair, n)``: in how many documents a pair is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    return links.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _listed(counts: DataFrame) -> str:
    """Send the most frequent pairs to all executors; returns the name of the file."""
    table = common.most_frequent(counts, LISTED).select("pair", "n", F.col("top").cast("bigint")).toArrow()
    columns = [np.r_[table[name].to_numpy(), last] for name, last in zip(("pair", "n", "top"), ((1 << 63) - 1, 0, 0))]
    rows = np.stack(columns)[:, np.argsort(columns[0])]
    return common.local_file(counts.sparkSession, "pair-counts", rows.astype(np.int64).tofile)


def align(docs: DataFrame, vocab_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
          carry: dict[str, Column] | None = None) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of every row.

    ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``; with
    ``carry``, only these expressions over it are kept. ``n_best`` links have a
    pair that is in as many documents as any pair with the same id of A.
    """
    carry = carry or {"groups": F.col("groups")}
    links = linked(docs, vocab_path, model_path, id_col, text_col).withColumns(carry)
    links = common.stored(links.select(id_col, *NUMBERS, *carry, "pairs", "times", F.monotonically_increasing_id().alias("row")), "aligned")
    counts = common.stored(pair_counts(links), "pair-counts")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))  # at most one row for each id of A
    usual = counts.withColumn("a", a).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("top"))
    file = _listed(usual)
    rest = [c for c in links.columns if c not in ("pairs", "times")]
    schema = T.StructType([*[links.schema[c] for c in rest], T.StructField("best", T.LongType()), T.StructField("total", T.LongType()),
                           T.StructField("rare", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = Counts(SparkFiles.get(file))
        for batch in batches:
            lists, times = batch.column(len(rest)), batch.column(len(rest) + 1).flatten().to_numpy()
            pairs, edges = lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            known, n, top = listed.of(pairs)
            best, total = (np.diff(np.r_[0, np.cumsum(x)][edges]) for x in (times.astype(np.int64) * top, times * n))
            again = np.where(known, 0, times)
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(again)][edges], pa.int32()), pa.array(np.repeat(pairs, again)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], pa.array(best), pa.array(total), rare], schema.names)

    found = common.stored(links.select(*rest, "pairs", "times").mapInArrow(run, schema), "aligned-counts")
    rare = found.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("links"))
    more = (rare.join(usual, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("top"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum")))
    best, total = (F.col(c) + F.coalesce(m, F.lit(0)) for c, m in (("best", "more_best"), ("total", "more_sum")))
    return found.join(more, "row", "left").select(id_col, *NUMBERS, best.alias("n_best"), total.alias("count_sum"), *carry)
