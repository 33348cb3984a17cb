import pytest
from pyspark.sql import functions as F

from strata.llm import mixing


def fill(sizes, weights, cap=3.0):
    """Targets by repeated sharing, one full source after another."""
    total, open_, out = float(sum(sizes)), set(range(len(sizes))), {}
    while open_:
        rate = (total - sum(out.values())) / sum(weights[i] for i in open_)
        full = {i for i in open_ if rate * weights[i] > cap * sizes[i]}
        for i in full or open_:
            out[i] = cap * sizes[i] if full else rate * weights[i]
        open_ -= full or open_
    return [out[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 5, 1, 40], [7], [0, 0], [0, 10, 3, 900, 2, 1]])
def test_targets_equal_repeated_sharing(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes))]
    frame = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(frame, (1, 2, 3)).collect()}
    want = fill(sizes, [(1, 2, 3)[i % 3] for i in range(len(sizes))])
    assert [got[n] for n in names] == pytest.approx(want)


def corpus(spark, n=3000):
    rows = spark.range(n).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 40).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 100 == 1, None)
        .otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"), F.lit("clash").alias("copies"))
    odd = spark.createDataFrame([(None, None, None, "x"), (5, "again", "s5", "x"), (5, "again", "s5", "x")],
                                "doc_id long, text string, source string, copies string")
    return rows.unionByName(odd)


def test_each_source_takes_about_its_target_in_whole_epochs_and_a_part(spark):
    rows = mixing.with_copies(corpus(spark)).collect()
    assert len(rows) == 3003
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
    for own in by.values():
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 41
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
        assert max(r.copies for r in own) <= 3
    assert sum(g[0].target for g in by.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_reruns_agree_and_the_mix_repeats_rows_with_their_columns(spark):
    docs = corpus(spark)
    plan = {(r.doc_id, r.source): r.copies for r in mixing.with_copies(docs.repartition(5)).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = {(r.doc_id, r.source): r["count"] for r in mixed.where("doc_id <> 5").groupBy("doc_id", "source").count().collect()}
    assert counts == {k: v for k, v in plan.items() if v and k[0] not in (None, 5)}


def test_heavier_documents_come_first_more_often(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"),
                                      F.when(F.col("id") % 2 == 0, "x").otherwise("y").alias("source"),
                                      F.when(F.col("id") % 4 < 2, 1.0).otherwise(0.25).alias("q"))
    rows = mixing.with_copies(docs, quality=F.col("q"), weights=(1, 3)).where("source = 'x'").collect()
    taken = {q: sum(r.copies for r in rows if r.q == q) for q in (1.0, 0.25)}
    assert sum(taken.values()) == 5000
    assert taken[1.0] > 2.5 * taken[0.25]


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mixing.mix(corpus(spark).limit(0)).collect() == []
