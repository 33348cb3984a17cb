"""URL filtering with a sorted digest array.

A rule names a host and the beginning of a path, such as ``example.org/fr/``,
and a verdict. It fits the host and all its subdomains if the path starts
with the rule's; of several fitting rules the longest decides, of equally long
ones the one with the longer host. URLs that no rule fits get the default.

The 64-bit hashes of all rules lie sorted in one file that every worker maps
into memory, beside the rules themselves. For each URL the host's suffixes are
joined with the path's prefixes of the lengths that rules have, all of them
are looked up at once by binary search, and a hit counts only if the stored
rule is the same string, so colliding hashes do no harm.

The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
in lower case; the path is what follows up to ``?`` or ``#``. A null URL or one
without ``://`` has neither and gets the default. Rows are kept as they are,
repeated ones too; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import common

DEFAULT = "allow"
#: A rule list is configuration; a longer one is refused rather than sent out.
MOST_RULES = 50_000_000
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_digest = xxhash.xxh64_intdigest


def host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _URL, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, _URL, 2)


def write(path: str, rules: Mapping[str, str]) -> None:
    """Compile ``rules`` (host and path to verdict) into the file ``path``."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be sent to every executor")
    if wrong := [r for r in rules if "/" not in r]:
        raise ValueError(f"a rule needs a path, '/' at least: {wrong[:3]}")
    ranked = sorted((_digest(rule.encode()), rule.encode(), verdict.encode()) for rule, verdict in rules.items())
    texts = [text for _, *pair in ranked for text in pair]
    lengths = sorted({len(r.partition("/")[2].encode()) + 1 for r in rules})
    with open(path, "wb") as out:
        hosts = max((len(r.partition("/")[0].encode()) for r in rules), default=0)
        np.array([len(ranked), len(lengths), hosts], np.int64).tofile(out)
        np.array([digest for digest, _, _ in ranked], np.uint64).tofile(out)
        np.array(lengths, np.int64).tofile(out)
        np.cumsum([0, *map(len, texts)], dtype=np.int64).tofile(out)
        out.write(b"".join(texts))


class Rules:
    """Reads a file of :func:`write` in place."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.uint8, "r"))
        n, m, self.longest = map(int, data[:24].view(np.int64))
        edges = 24 + 8 * np.cumsum([0, n, m, 2 * n + 1])
        self.digests = data[edges[0]:edges[1]].view(np.uint64)
        self.lengths = data[edges[1]:edges[2]].view(np.int64).tolist()
        self.ends, self.text = data[edges[2]:edges[3]].view(np.int64), data[edges[3]:]

    def _text(self, i: int) -> bytes:
        return self.text[self.ends[i]:self.ends[i + 1]].tobytes()

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """The deciding ``(rule, verdict)`` of each URL."""
        tried, owner = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            host, path = host.encode(), path.encode()
            if len(host) > self.longest:  # no rule fits more than the labels at its end
                host = host[-self.longest - 1:].partition(b".")[2]
            while host:
                tries = [host + path[:n] for n in self.lengths if n <= len(path)]
                tried += tries
                owner += [i] * len(tries)
                host = host.partition(b".")[2]
        found: list[tuple[str, str] | None] = [None] * len(hosts)
        if not tried or not len(self.digests):
            return found
        asked = np.fromiter(map(_digest, tried), np.uint64, len(tried))
        at = np.searchsorted(self.digests, asked)
        for k in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == asked):
            place = int(at[k])
            while place < len(self.digests) and self.digests[place] == asked[k]:
                if self._text(2 * place) == tried[k]:
                    rule = tried[k].decode()
                    if found[owner[k]] is None or len(rule) > len(found[owner[k]][0]):
                        found[owner[k]] = (rule, self._text(2 * place + 1).decode())
                place += 1
        return found


@functools.lru_cache(maxsize=2)
def _rules(name: str) -> Rules:
    return Rules(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url", default: str = DEFAULT) -> DataFrame:
    """Replace ``url_col`` by ``host``, ``path``, ``rule`` (null: none fits) and ``verdict``."""
    name = common.local_file(pages.sparkSession, "url-rules", lambda path: write(path, rules))
    added = ["host", "path", "rule", "verdict"]
    rest = [c for c in pages.columns if c != url_col and c not in added]
    schema = T.StructType([pages.schema[c] for c in rest] + [T.StructField(c, T.StringType()) for c in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _rules(name)
        for batch in batches:
            found = held.judge(*[c.to_pylist() for c in batch.columns[-2:]])
            rule = pa.array([f and f[0] for f in found], pa.string())
            verdict = pa.array([f[1] if f else default for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], schema.names)

    host, path = host_and_path(F.col(url_col))
    return pages.select(*[F.col(f"`{c}`") for c in rest], host.alias("host"), path.alias("path")).mapInArrow(run, schema)


def allowed(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url") -> DataFrame:
    """The rows of ``pages`` whose URL is not blocked, with all their columns."""
    (row,) = common.unused(pages, "_row")
    packed = pages.select(F.struct("*").alias(row), F.col(url_col))
    return judge_urls(packed, rules, url_col).where("verdict <> 'block'").select(f"{row}.*")
