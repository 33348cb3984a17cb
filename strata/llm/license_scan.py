"""Licence scan: notices, identifier tags and licence expressions.

An Aho-Corasick automaton goes once over the words of a text and finds every
phrase of :data:`NOTICES`, overlapping ones too. Where it meets an identifier
tag (``SPDX-License-Identifier: MIT OR (Apache-2.0 AND GPL-2.0 WITH ...)``), a
shunting-yard parser reads the expression behind it. ``score`` says how freely
a text may be reused, 0 to 1: a choice (``OR``) counts as its freest side,
joint terms (``AND``) and several notices as the strictest, an exception
(``WITH``) loosens a licence halfway. Without any notice it is ``UNSTATED``.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
A null text has no words. An expression that breaks off or is malformed counts
up to there. Rows are kept as they are; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Phrases as words, and the label each of them gives.
NOTICES = {
    "all rights reserved": "reserved",
    "apache license version 2 0": "apache-2.0",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0-1.0",
    "general public license": "gpl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl-2.0",
    # how the usual texts of these licences begin; they do not give their own names
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
}
#: How freely texts under a licence may be reused, by the start of its label.
FREEDOM = {
    "0bsd": 1.0, "apache": 1.0, "bsd": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.7, "cc-by-sa": 0.6, "gpl": 0.5, "agpl": 0.4,
    "cc-by-nd": 0.3, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNSTATED = 0.5
_TAG = "spdx license identifier"
_TAGGED = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}
_WORDS = bytes(b if chr(b).isdigit() and b < 128 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32
               for b in range(256))


def freedom(label: str) -> float:
    """The value of the longest start of ``label`` in :data:`FREEDOM`."""
    starts = [s for s in FREEDOM if label == s or label.startswith(s + "-")]
    return FREEDOM[max(starts, key=len)] if starts else UNSTATED


def evaluate(expression: str) -> tuple[float, list[str]]:
    """Freedom of a licence expression and the licences it names."""
    values: list[float] = []
    waiting: list[str] = []
    named: list[str] = []

    def apply() -> None:
        kind = waiting.pop()
        if kind in _BINDS and len(values) > 1:
            b, a = values.pop(), values.pop()
            values.append(max(a, b) if kind == "or" else min(a, b) if kind == "and" else (a + 1) / 2)

    operand = True  # what may come next
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _BINDS and not operand:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                apply()
            waiting.append(word)
            operand = True
        elif word == "(" and operand:
            waiting.append(word)
        elif word == ")" and not operand and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif operand and word not in _BINDS and word not in "()":
            if not (waiting and waiting[-1] == "with"):
                named.append(word)
            values.append(freedom(word))
            operand = False
        else:
            break
    if operand and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator without its right side
    while waiting:
        apply()
    return (values[0] if values else UNSTATED), named


@functools.lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*phrases, _TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: bytes | None, notices: Mapping[str, str] = NOTICES) -> tuple[int, list[tuple[str, int]], list[str], float]:
    """``(words, places, tagged licences, score)``; a place is a phrase of
    ``notices`` and the number of its first word."""
    words = (text or b"").translate(_WORDS).split()
    line = f" {b' '.join(words).decode()} "
    places, tagged, seen, at = [], False, 0, 0
    for end, phrase in _automaton(tuple(notices)).iter(line):
        seen += line.count(" ", at, end)  # spaces before the one that ends the phrase
        at = end
        if phrase == _TAG:
            tagged = True
        else:
            places.append((phrase, seen - 1 - phrase.count(" ")))
    read = [evaluate(m) for m in _TAGGED.findall(text.decode())] if tagged else []
    named = [name for _, names in read for name in names]
    values = [freedom(notices[phrase]) for phrase, _ in places] + [value for value, names in read if names]
    return len(words), places, named, min(values, default=UNSTATED)


SCHEMA = (T.StructType().add("n_words", "long")
          .add("places", T.ArrayType(T.StructType().add("phrase", "string").add("word", "long")))
          .add("tagged", T.ArrayType(T.StringType())).add("score", "double"))


def scan_licenses(docs: DataFrame, text_col: str = "text", notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Replace ``text_col`` by ``n_words``, ``places`` of phrases, ``tagged``
    licences and ``score``. ``notices`` maps phrases, as words in lower case, to
    licence labels."""
    rest = [c for c in docs.columns if c != text_col and c not in SCHEMA.names]
    schema = T.StructType([docs.schema[c] for c in rest] + SCHEMA.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.list_(pa.struct([("phrase", pa.string()), ("word", pa.int64())]))
        for batch in batches:
            found = [scan(text.as_py(), notices) for text in batch.column(len(rest))]
            n, places, tagged, score = zip(*found) if found else ((), (), (), ())
            places = [[{"phrase": p, "word": w} for p, w in own] for own in places]
            columns = zip((n, places, tagged, score), (pa.int64(), place, pa.list_(pa.string()), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], *[pa.array(c, t) for c, t in columns]], schema.names)

    return docs.select(*[docs[f"`{c}`"] for c in rest], docs[text_col].cast("binary")).mapInArrow(run, schema)
