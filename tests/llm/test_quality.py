import os

import numpy as np
from pyspark.sql import functions as F

from strata.llm import quality


def test_measures_count_what_they_name():
    x = dict(zip(quality.FEATURES, quality.measures("One one, TWO 22!\nzwei zwei zwei ähm zweihundertfünfzig".encode())))
    assert round(np.expm1(x["words"])) == 9
    assert x["repeats"] == 2 / 9 and x["lines"] == 1 / 9 and x["variety"] == 7 / 9 ** 0.9
    assert x["stops"] == 1 / 9 and x["capitals"] > 0 and x["digits"] > 0 and x["marks"] > 0 and x["foreign"] > 0
    assert not quality.measures(None).any() and not quality.measures(b"").any()
    assert np.isfinite(quality.measures(b"x y " * 700_000)).all()


def test_measures_do_not_depend_on_the_size_of_pieces(monkeypatch):
    text = ("One one, two 22 three!\nzwei zwei ähm " * 30).encode()
    whole = quality.measures(text)
    monkeypatch.setattr(quality, "AT_ONCE", 50)
    assert (quality.measures(text) == whole).all()


def test_tables_learn_single_features_and_an_interaction():
    rnd = np.random.default_rng(1)
    x = rnd.random((6000, 4))
    y = np.where(x[:, 0] > 0.8, 0, (x[:, 1] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)
    model = quality.fit(x[:4000], y[:4000])
    right = (model.scores(x[4000:]) >= 0.5) == y[4000:]
    assert right.mean() > 0.93
    assert {(1, 2)} <= {(i, j) for i, j, _ in model.pairs}


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(docs, labels.where(~out), F.col("quality"), sample=2000)
    rows = quality.score(docs, model, keep=["doc_id"]).join(labels.where(out), "doc_id").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.97


def test_odd_rows_get_a_score(spark):
    rows = [(1, None, 9.0), (2, "", 9.0), (2, "", 9.0), (None, "Some text.", 9.0), (3, "word " * 300_000, 9.0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (7, 0)], "doc_id int, quality int")
    model = quality.train(docs, labels, F.col("quality"))
    got = quality.score(docs, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), labels, F.col("quality"))).collect() == []
