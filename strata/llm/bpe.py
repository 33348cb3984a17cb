"""Byte-level BPE encoding and decoding with a given vocabulary.

Frequent words are looked up, all others merged. Encoding first counts the
words of all documents, encodes the most frequent ones once and compiles
them into a :mod:`~strata.llm.lexicon`, which every executor maps into
memory. A word it lacks is merged pair by pair, by the lowest merge rank and
from left to right, so the lexicon only saves time and never changes a
result. Decoding joins the bytes of the ids.

The vocabulary file is that of a public tokenizer in the JSON format of the
``tokenizers`` library; its path must hold on every machine. Strings of added
tokens (such as ``<|endoftext|>``) become their own ids. A null text encodes
like an empty one, to no ids; null or unknown ids decode to nothing. An empty
table gives an empty result.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import common
from strata.llm.lexicon import Lexicon, write

LEXICON_WORDS = 100_000
#: Bytes of the longest word that the lexicon may hold.
LISTED = 64
#: Words a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Longer words are merged one by one, with a queue of pairs.
SHORT = 200
#: Characters whose words are looked up together.
AT_ONCE = 1_000_000

_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")


def _ranges(kind: str) -> str:
    """The characters below U+10000 of a general category, as a regex set."""
    held = [c for c in range(0x10000) if unicodedata.category(chr(c))[0] == kind]
    edges = [i for i in range(1, len(held)) if held[i] != held[i - 1] + 1]
    return "".join(f"\\u{held[a]:04x}-\\u{held[b - 1]:04x}" for a, b in zip([0, *edges], [*edges, len(held)]))


class Vocabulary:
    """Merges, token bytes and the word pattern of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
        hidden = [b for b in range(256) if b not in shown]
        letter = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        byte = {c: b for b, c in letter.items()}
        ids = spec["model"]["vocab"]
        self.single = np.array([ids[letter[b]] for b in range(256)], np.int64)
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges] + [0], np.int64)  # id by rank
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: bytes(byte[c] for c in token) for token, i in ids.items() if token not in self.added}
        texts |= {i: token.encode() for token, i in self.added.items()}
        size = [len(texts.get(i, b"")) for i in range(max(texts) + 2)]  # the last id stands for unknown ones
        self.size = np.array(size, np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.text = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        sets = {"S": _SPACES, "L": _ranges("L"), "N": _ranges("N")}
        self.plain = re.compile(_PATTERN.format(**sets))
        self.full = regex.compile(_PATTERN.format(S=_SPACES, L=r"\p{L}", N=r"\p{N}"))

    def words(self, text: str) -> list[str]:
        """The pieces that merges do not cross."""
        return (self.full if _ASTRAL.search(text) else self.plain).findall(text)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of the ids between each two ``ends``."""
        ids = np.where((ids >= 0) & (ids < len(self.size)), ids, len(self.size) - 1)
        size = self.size[ids]
        upto = np.r_[0, np.cumsum(size)]
        letters = self.text[np.repeat(self.start[ids] - upto[:-1], size) + np.arange(upto[-1])]
        raw = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(upto[ends].astype(np.int32)), pa.py_buffer(letters)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text encodes to
            return pa.array([text.as_py().decode("utf-8", "replace") for text in raw], pa.string())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; the number of merges if there is none."""
        asked = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        return np.where(self.keys[at] == asked, self.ranks[at], len(self.keys))

    def merge(self, words: Sequence[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers. All words take their next
        merge together."""
        found = [b""] * len(words)
        short = [i for i, word in enumerate(words) if 0 < len(word) <= SHORT]
        for i, word in enumerate(words):
            if len(word) > SHORT:
                found[i] = self._merge_long(word)
        if not short:
            return found
        ids = self.single[np.frombuffer(b"".join([words[i] for i in short]), np.uint8)]
        owner = np.repeat(short, [len(words[i]) for i in short])
        none = len(self.keys)
        rank = np.full(len(ids), none)
        rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(ids[:-1], ids[1:]), none)
        while len(ids):
            begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[begin, len(ids)])
            least = np.minimum.reduceat(rank, begin)
            ready = least == none
            if ready.any():
                left = np.repeat(~ready, size)
                whole, ends = ids[~left].astype(np.int32).tobytes(), 4 * np.cumsum(size[ready])
                for i, a, b in zip(owner[begin[ready]].tolist(), [0, *ends.tolist()], ends.tolist()):
                    found[i] = whole[a:b]
                ids, owner, rank, least, size = ids[left], owner[left], rank[left], least[~ready], size[~ready]
            hit = rank == np.repeat(least, size)
            place = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], place, 0)) if len(ids) else place
            first = np.flatnonzero(hit & ((place - run) % 2 == 0))  # of "aaa" the left pair merges
            ids[first] = self.merged[rank[first]]
            keep = np.ones(len(ids), bool)
            keep[first + 1] = False
            at = first - np.arange(len(first))  # where the merged ids stand now
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            changed = np.zeros(len(ids) + 1, bool)
            changed[at] = changed[at - 1] = True  # of the first one, the spare last place
            fresh = np.flatnonzero(changed[:-1])
            rank[fresh] = none
            fresh = fresh[fresh + 1 < len(ids)]
            fresh = fresh[owner[fresh] == owner[fresh + 1]]
            rank[fresh] = self._rank(ids[fresh], ids[fresh + 1])
        return found

    def _merge_long(self, word: bytes) -> bytes:
        ids = self.single[np.frombuffer(word, np.uint8)]
        first = self._rank(ids[:-1], ids[1:]).tolist()
        ids, none = ids.tolist(), len(self.keys)
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        queue = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank < none]
        heapq.heapify(queue)
        known: dict[tuple[int, int], int] = {}
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    pair = ids[x], ids[y]
                    if pair not in known:
                        known[pair] = int(self._rank(*np.array(pair)[:, None])[0])
                    if known[pair] < none:
                        heapq.heappush(queue, (known[pair], x, *pair))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()


@functools.lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once per process."""
    return Vocabulary(path)


class Encoder:
    """Encodes texts with a vocabulary and a lexicon; remembers words it met."""

    def __init__(self, vocab: Vocabulary, lexicon: Lexicon | None):
        self.vocab, self.lexicon, self.known = vocab, lexicon, {}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = [w for w in words if w not in self.known]
        raw = [w.encode() for w in fresh]
        numbers = self.lexicon.find(raw).tolist() if self.lexicon else [-1] * len(raw)
        merged = iter(self.vocab.merge([word for word, number in zip(raw, numbers) if number < 0]))
        for word, number in zip(fresh, numbers):
            self.known[word] = next(merged) if number < 0 else self.lexicon.output(number).tobytes()

    def _pieces(self, text: str) -> list[str]:
        """Words, and the strings of added tokens as pieces of their own."""
        parts = self.vocab.split.split(text) if self.vocab.added else [text]
        if len(parts) == 1:
            return self.vocab.words(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.vocab.words(part))]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit integers."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._pieces(text))
            size += len(text)
            if size > AT_ONCE:
                yield from self._joined(waiting)
                waiting, size = [], 0
        yield from self._joined(waiting)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        self._learn(set().union(*texts))
        self.known.update({t: np.int32(i).tobytes() for t, i in self.vocab.added.items()})
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each word follows a space, over all documents.
    Words of more than :data:`LISTED` bytes, such as texts without spaces, are left out."""
    words = docs.select(F.explode(F.split(text_col, " ")).alias("word")).where(F.octet_length("word") <= LISTED)
    return words.groupBy("word").agg(F.count("*").alias("n"))


def build_lexicon(docs: DataFrame, vocab_path: str, text_col: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of ``docs`` and send the file to all
    executors; returns its name there. At most ``size`` words of :data:`LISTED`
    bytes are collected."""
    top = common.most_frequent(common.stored(word_counts(docs, text_col), "word-counts"), size).select("word")
    vocab = vocabulary(vocab_path)
    pieces = {piece for row in top.toLocalIterator() for piece in vocab.words(" " + row.word)}
    words = [piece.encode() for piece in pieces]
    outputs = {word: np.frombuffer(ids, np.int32) for word, ids in zip(words, vocab.merge(words))}
    return common.local_file(docs.sparkSession, "lexicon", lambda path: write(path, outputs))


def encode(docs: DataFrame, vocab_path: str, text_col: str = "text", ids_col: str = "token_ids",
           lexicon: str | None = None) -> DataFrame:
    """Replace ``text_col`` by ``ids_col``, an array of token ids. ``lexicon``
    names a file of :func:`build_lexicon`; without one, all words are merged."""
    rest = [c for c in docs.columns if c not in (text_col, ids_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # made anew for each task, so that idle workers hold no words
        encoder = Encoder(vocabulary(vocab_path), Lexicon(SparkFiles.get(lexicon)) if lexicon else None)
        for batch in batches:
            coded = list(encoder.encode(text.as_py() or "" for text in batch.column(0)))
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ids], [*rest, ids_col])

    out = T.StructType([*[docs.schema[c] for c in rest], T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return docs.select(text_col, *[F.col(f"`{c}`") for c in rest]).mapInArrow(run, out)


def decode(coded: DataFrame, vocab_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text of ``ids_col``."""
    names = [c for c in coded.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(vocab_path)
        for batch in batches:
            rows = batch.column(names.index(ids_col))
            ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())]
            texts = vocab.decode(pc.fill_null(rows.flatten(), -1).to_numpy(zero_copy_only=False), ends)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*names, text_col])

    kept = coded.select(*[F.col(f"`{c}`") for c in names])
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(text_col, T.StringType())]))
