from collections import defaultdict

import numpy as np
import pytest

from strata.llm import line_dedup

# made-up texts; "shared" lines stand in several documents
SHARED = "This line is shared by Many documents."
ROWS = [(1, SHARED + "\nalone in the first document\nshort"), (2, "\t" + SHARED.upper() + "  \n\nshort"), (3, "short\n" + SHARED + "\n" + SHARED),
        (4, None), (5, ""), (6, "ünïcödé ünïcödé ünï\nü" * 3), (7, "ünïcödé ünïcödé ünï\nü"), (8, "ünïcödé ünïcödé ünï\nü"),
        (9, "only twice, so it stays here"), (10, "only twice, so it stays here\r"), (11, "x" * 300_000 + "\n" + SHARED + "\n"),
        (12, "exactly 20 letters!!\nexactly 20 letters!!"), (12, "exactly 20 letters!!"), (13, "exactly 20 letters!!"),
        (None, "no id has the least one\n\n"), (14, "no id has the least one"), (15, "no id has the least one"), (16, "\n\n\n")]


def plain(rows, least):
    where = defaultdict(list)
    for i, text in rows:
        for key in {line.strip(" \t\n\r\v\f").lower() if line.isascii() else line for line in (text or "").split("\n")}:
            if len(key) >= 20:
                where[key].append(i)
    keeper = {key: max((i for i in ids if i is not None), default=None) for key, ids in where.items() if len(ids) >= least}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(x.strip(" \t\n\r\v\f").lower() if x.isascii() else x, i) == i]
        out.append((i, "\n".join(kept), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [2, 3])
def test_lines_are_dropped_as_a_plain_search_does(spark, least):
    frame = spark.createDataFrame([(i, t, "clash", "clash") for i, t in ROWS], "doc_id long, text string, row string, _gone string")
    got = line_dedup.drop_repeated_lines(frame, min_documents=least)
    assert got.columns == [*frame.columns, "n_dropped"]
    rows = got.collect()
    assert {(r.row, r._gone) for r in rows} == {("clash", "clash")}
    assert sorted(((r.doc_id, r.text or "", r.n_dropped) for r in rows), key=str) == plain(ROWS, least)


def test_an_empty_table_stays_empty(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_the_filters_pass_all_repeats_and_few_others(spark):
    rnd = np.random.default_rng(3)
    once = rnd.integers(-2 ** 63, 2 ** 63 - 1, (200_000, 2))
    rows = np.vstack([once, once[:5000]])
    frame = spark.createDataFrame([tuple(r) for r in rows.tolist()], "a long, b long").repartition(7)
    passed = {(r.a, r.b) for r in line_dedup.suspects(frame.cache()).collect()}
    assert set(map(tuple, once[:5000].tolist())) <= passed
    assert len(passed) < 5000 + 6000
