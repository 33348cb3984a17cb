import re
from collections import defaultdict

from pyspark.sql import functions as F

from strata.llm import common, exact_dedup, simhash

ROWS = [(1, "one  two"), (2, "one\ttwo"), (3, "one two "), (4, None), (5, ""), (6, "x" * 70 + "a"),
        (7, "x" * 70 + "b"), (8, "x" * 70 + "a"), (9, "long " * 20_000), (10, "long\n" * 20_000), (11, "ünï\x0b"),
        (12, "ünï "), (12, "ünï "), (None, "no id"), (13, " "), (14, " ")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, kept string")


def test_groups_equal_a_plain_grouping(spark):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    want = sorted(((i, min((x for x in g if x is not None), default=None) if len(g) > 1 else i, len(g))
                   for g in groups.values() for i in g), key=str)
    got = exact_dedup.duplicate_groups(frame(spark, ROWS)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_dropping_keeps_one_document_of_each_text_and_all_columns(spark):
    left = exact_dedup.drop_duplicates(frame(spark, ROWS))
    assert left.columns == ["doc_id", "text", "kept"]
    ids = sorted(r.doc_id or 0 for r in left.collect())
    assert ids == [0, 1, 3, 4, 6, 7, 9, 11, 13, 14]


def test_repeated_ids_are_judged_by_their_texts(spark):
    a, b, c = ("".join(f"{x}{i * i} " for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (None, c)]
    for drop in (exact_dedup.drop_duplicates, simhash.drop_near_duplicates):
        left = drop(frame(spark, rows))
        assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, a), (2, b), (3, c)]


def test_an_empty_table_gives_an_empty_result(spark):
    assert exact_dedup.duplicate_groups(frame(spark, [])).collect() == []
    assert exact_dedup.drop_duplicates(frame(spark, [])).collect() == []


def test_a_sketch_never_misses_a_key(spark):
    keys = spark.range(0, 5000, 7).withColumnRenamed("id", "k")
    rows = common.with_flag(spark.range(5000), F.col("id"), common.sketch(keys, "k"), "hit").collect()
    assert all(r.hit for r in rows if r.id % 7 == 0)
    assert sum(r.hit for r in rows) < 740
