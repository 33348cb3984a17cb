import random

import numpy as np
import pytest

from strata.llm import winnowing


def plain(text, k, window):
    """The rightmost least hash of every window, one by one."""
    k = min(k, len(text))
    hashes = [int(winnowing._hashes(np.frombuffer(text[i:i + k], np.uint8), k)[0]) for i in range(len(text) - k + 1)]
    window = min(window, len(hashes))
    kept = []
    for i in range(len(hashes) - window + 1):
        part = hashes[i:i + window]
        at = max(j for j in range(window) if part[j] == min(part)) + i
        if (hashes[at], at) not in kept:
            kept.append((hashes[at], at))
    return kept


def unpacked(marks):
    return [(int(m) >> 32, 0xFFFFFFFF - (int(m) & 0xFFFFFFFF)) for m in marks]


@pytest.mark.parametrize("at_once", [1 << 18, 50])
def test_kept_hashes_equal_the_definition(monkeypatch, at_once):
    monkeypatch.setattr(winnowing, "AT_ONCE", at_once)
    rnd = random.Random(2)
    for size in (1, 3, 8, 9, 20, 300):
        for letters in (b"a", b"ab", bytes(range(256))):
            text = bytes(rnd.choices(letters, k=size))
            assert unpacked(winnowing.winnow(text, 8, 5)) == plain(text, 8, 5)


def test_a_long_shared_passage_is_always_found():
    rnd = random.Random(4)
    for _ in range(50):
        passage = bytes(rnd.choices(b"abcdefgh ", k=winnowing.K + winnowing.WINDOW - 1))
        texts = [bytes(rnd.choices(b"abcdefgh ", k=rnd.randrange(300))) + passage + bytes(rnd.choices(b"xyz ", k=99)) for _ in "ab"]
        a, b = ({h: p for h, p in unpacked(winnowing.winnow(t))} for t in texts)
        assert any(texts[0][a[h]:a[h] + winnowing.K] == texts[1][b[h]:b[h] + winnowing.K] for h in a.keys() & b.keys())


def test_likeness_of_odd_texts(spark):
    long = " ".join(f"word{i * i}" for i in range(90_000))
    rows = [(1, long, long), (2, None, ""), (3, "", "abc"), (4, "abc", "abc"), (4, "abc", "abd"), (5, long, long[:len(long) // 2])]
    frame = spark.createDataFrame(rows, "doc_id int, text string, pos string").coalesce(1)
    got = winnowing.compare(frame, "text", ["pos"]).collect()
    near = [r.near_pos for r in got]
    assert near[:5] == [1, 1, 0, 1, 0] and 0.6 < near[5] < 1
    assert got[0].text == got[0].pos == got[5].text and got[1].text == "" and len(got[3].text) == 8
    marked = winnowing.fingerprints(frame, {"text": "a", "pos": "b"}).collect()
    assert ["".join(f"{m.hash:08x}" for m in r.a) for r in marked] == [r.text for r in got]
    assert winnowing.fingerprints(frame.limit(0), {"text": "a"}).collect() == winnowing.compare(frame.limit(0), "text", ["pos"]).collect() == []


def test_short_texts_with_a_new_second_half_are_still_alike():
    rnd = random.Random(5)
    for _ in range(200):
        half, *rest = (bytes(rnd.choices(b"abcdefghijklmnop ", k=23)) for _ in range(3))
        a, b = ({h for h, _ in unpacked(winnowing.winnow(half + end))} for end in rest)
        assert a & b
