import random
import re

import pytest

from strata.llm import license_scan as ls


@pytest.mark.parametrize("expression, value", [
    ("MIT", 1.0), ("GPL-3.0-only", 0.5), ("MIT OR GPL-2.0", 1.0), ("MIT AND GPL-2.0", 0.5),
    ("GPL-2.0 WITH Classpath-exception-2.0", 0.75), ("CC-BY-NC-4.0 OR GPL-2.0 AND MIT", 0.5),
    ("(CC-BY-NC-4.0 OR MIT) AND GPL-2.0", 0.5), ("MIT AND (GPL-2.0 WITH x OR reserved)", 0.75),
    ("MIT OR", 1.0), ("(GPL-2.0", 0.5), ("AND MIT", 0.5), ("", 0.5), ("GPL-2.0 */ more words", 0.5), (") MIT", 0.5)])
def test_expressions(expression, value):
    assert ls.evaluate(expression)[0] == value


def test_places_equal_a_plain_search():
    rnd = random.Random(6)
    vocabulary = "cc by nc all rights reserved general public license version 3 é ünder".split()
    for _ in range(200):
        text = "".join(w.upper() + rnd.choice(" -,\n_") for w in rnd.choices(vocabulary, k=40))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = sorted((p, i) for p in ls.NOTICES for i in range(len(words)) if words[i:i + p.count(" ") + 1] == p.split())
        n, places, _, _ = ls.scan(text.encode())
        assert (n, sorted(places)) == (len(words), want)


def test_odd_rows_and_tags(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, "x\n# SPDX-License-Identifier: Apache-2.0 OR GPL-2.0 WITH e\nMIT License"),
            (4, "word " * 200_000 + "all rights  reserved"), (None, "SPDX-License-Identifier")]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "doc_id int, text string, score int")
    got = ls.scan_licenses(frame).collect()
    assert [r.n_words for r in got] == [0, 0, 0, 15, 200_003, 3]
    assert got[3].tagged == ["apache-2.0", "gpl-2.0"] and got[3].score == 1.0
    assert got[4].places[0].word == 200_000 and got[4].score == 0.0 and got[5].score == 0.5
    assert ls.scan_licenses(frame.limit(0)).collect() == []


def test_usual_licence_texts_and_own_phrases(spark):
    rows = [("Permission is hereby granted, free of charge, to any person obtaining a copy of this software",),
            ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",),
            ("House rules apply.",)]
    frame = spark.createDataFrame(rows, "text string")
    assert [r.score for r in ls.scan_licenses(frame).collect()] == [1.0, 1.0, 0.5]
    got = ls.scan_licenses(frame, notices={"house rules": "reserved"}).collect()
    assert [[p.phrase for p in r.places] for r in got] == [[], [], ["house rules"]] and got[2].score == 0.0
