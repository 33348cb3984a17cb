import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from strata.llm import resampling

WORDS = "alpha beta gamma delta ünï 漢字 x1 night Day rain".split()


def made_up(seed, n):
    rnd = random.Random(seed)
    texts = [" ".join(rnd.choices(WORDS, weights=range(1, 11) if seed else None, k=rnd.randrange(60))) for _ in range(n)]
    return texts


def plain(docs, target, percent, longest):
    def runs(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    s, t = (Counter(bucket(f) for text in texts for f in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    rows = []
    for i, text in docs:
        words, found = runs(text)
        weight = sum(gain[bucket(f)] for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((i, len(found), weight, score, len(words) >= 20))
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    rank = {r[0]: n + 1 for n, r in enumerate(drawn[:len(drawn) * percent // 100])}
    return sorted((*r[:4], rank.get(r[0]) if r[4] else None) for r in rows if r[0] is not None)


def test_scores_and_ranks_equal_a_plain_computation(spark):
    docs = list(enumerate(made_up(0, 200))) + [(900, None), (901, ""), (902, "...!"), (None, "Rain " * 30), (-5, "a" * 3_000_000 + " b" * 25)]
    target = [*made_up(1, 40), None, ""]
    frame = spark.createDataFrame([(i, t, 7, "clash") for i, t in docs], "doc_id long, text string, score int, bucket string").repartition(3)
    for longest, percent in ((1, 10), (3, 50)):
        got = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, longest=longest)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        rows = [tuple(r) for r in got.collect()]
        assert sorted(r for r in rows if r[0] is not None) == plain(docs, target, percent, longest)
        assert len(rows) == len(docs)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    assert [r.weight for r in resampling.resample(spark.createDataFrame([(1, "a b")], none.schema), none).collect()] == [-693]


def test_parts_of_a_long_text_hold_all_runs(monkeypatch):
    monkeypatch.setattr(resampling, "AT_ONCE", 7)
    text = " ".join(str(i) for i in range(200)).encode()
    found = Counter(size for size, runs in resampling.features(text, 4) for _ in runs)
    assert found == {1: 200, 2: 199, 3: 198, 4: 197}
    assert len({run for _, runs in resampling.features(text, 4) for run in runs}) == 794


def test_radix_ranks_equal_a_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PART_ROWS", 64)
    monkeypatch.setattr(resampling, "DIGIT_BITS", 5)
    rnd = np.random.default_rng(1)
    for low, high in ((0, 1), (-40, 3000), (-2 ** 63, 2 ** 63 - 1)):
        rows = [(int(a), int(b)) for a, b in zip(rnd.integers(0, 4, 500), rnd.integers(low, high, 500))]
        got = resampling.ranked(spark.createDataFrame(rows, "a long, b long").repartition(5), [-F.col("a"), F.col("b")]).collect()
        assert [r.rank for r in sorted(got, key=lambda r: r.rank)] == list(range(1, 501))
        assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.rank)] == sorted(rows, key=lambda r: (-r[0], r[1]))
        if high > 2 ** 60:
            break
