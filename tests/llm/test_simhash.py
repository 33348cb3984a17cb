import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from strata.llm import hamming, simhash


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    hashes = [xxhash.xxh64(" ".join(words[i:i + k]), seed=42).intdigest() for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def plain_components(codes, distance):
    first = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i in range(len(codes)):
            for j in range(i):
                if (codes[i] ^ codes[j]).bit_count() <= distance and first[i] != first[j]:
                    first[i] = first[j] = min(first[i], first[j])
                    changed = True
    return first


def scattered(seed, n=260):
    """Random codes, chains of small steps and one dense cluster."""
    rnd = random.Random(seed)
    codes = [rnd.getrandbits(64) for _ in range(n // 4)]
    for _ in range(6):
        code = rnd.getrandbits(64)
        for _ in range(n // 12):
            code ^= sum(1 << b for b in rnd.sample(range(64), rnd.choice([1, 4, 4, 5, 6])))
            codes.append(code)
    base = rnd.getrandbits(64)
    codes += [base ^ sum(1 << b for b in rnd.sample(range(64), 3)) for _ in range(n // 4)]
    return sorted(set(codes))


def groups(keys, labels):
    out = {}
    for k, label in zip(keys, labels):
        out.setdefault(label, set()).add(k)
    return sorted(map(sorted, out.values()))


def test_fingerprints_equal_the_definition(spark):
    texts = [None, "", " \n", "One", "a b c", "A b\tC  d e", "ÄÖ x y É z w", "word " * 3000, "a b c d " * 40_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(simhash.fingerprints(frame, "doc_id", "text").collect())
    for i, text in enumerate(texts[:-1]):
        assert got[i] % 2**64 == plain_fingerprint(text), text


def test_the_index_finds_the_components_of_all_pairs(monkeypatch):
    monkeypatch.setattr(hamming, "AT_ONCE", 200)
    monkeypatch.setattr(hamming, "REFRESH", 50)
    for seed in range(4):
        codes = scattered(seed)
        sets = [c % 2 for c in codes] if seed % 2 else [0] * len(codes)
        index = hamming.GrayIndex(np.array(sets), np.array(codes, np.uint64))
        got = groups(index.codes.tolist(), index.components(4))
        want = sorted(g for s in set(sets) for own in [[c for c, x in zip(codes, sets) if x == s]]
                      for g in groups(own, plain_components(own, 4)))
        assert got == want


def test_links_across_blocks_and_split_sets_connect_the_same_groups(spark, monkeypatch):
    codes = scattered(9)
    frame = spark.createDataFrame([(int(np.uint64(c).view(np.int64)),) for c in codes], "code long")
    want = [g for g in groups(codes, plain_components(codes, 4)) if len(g) > 1]
    for rows in (simhash.SET_ROWS, 30):
        monkeypatch.setattr(simhash, "SET_ROWS", rows)
        links = [(a % 2**64, b % 2**64) for a, b in simhash.close_links(frame, 4).collect()]
        at = {c: i for i, c in enumerate(codes)}
        assert all((a ^ b).bit_count() > 0 for a, b in links)
        labels = hamming.merged(np.arange(len(codes)), np.array([at[a] for a, _ in links]), np.array([at[b] for _, b in links]))
        assert [g for g in groups(codes, labels) if len(g) > 1] == want


def test_one_document_of_each_group_stays(spark):
    rnd = random.Random(3)
    long = [f"w{rnd.randrange(900)}" for _ in range(600)]
    near = [*long[:300], "changed", *long[301:]]
    rows = [(5, " ".join(long), "x"), (2, " ".join(near), "x"), (9, " ".join(long).upper(), "x"), (7, "another text altogether", "x"),
            (8, None, "x"), (3, "", "x"), (7, "another text altogether", "x"), (None, "no id at all here", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, code string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame).collect()}
    assert found == {5: 2, 2: 2, 9: 2, 7: 7, 8: 3, 3: 3, None: None}
    left = simhash.drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 3, 7]
    assert simhash.near_duplicates(frame.where(F.lit(False))).collect() == []
