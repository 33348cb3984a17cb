import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from strata.operators import graph, latest, layout, merge, sequences
from strata.plans import gold

UTC = dt.timezone.utc


def ts(minutes):
    return dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minutes)


def test_latest_keeps_greatest_order_and_drops_null_keys(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "b"), (2, 1, "c"), (None, 9, "z")],
                               "k int, lsn int, v string")
    out = sorted(tuple(r) for r in latest.latest(df, "k", ["lsn"]).collect())
    assert out == [(1, 7, "b"), (2, 1, "c")]


def test_flag_current_marks_replays_of_the_top_event(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (1, 7), (2, 1)], "k int, cdc_lsn int")
    flags = sorted(tuple(r) for r in latest.flag_current(df, "k").collect())
    assert flags == [(1, 5, False), (1, 7, True), (1, 7, True), (2, 1, True)]


SCD_SCHEMA = "customer_id int, first_name string, cdc_lsn int, cdc_event_timestamp timestamp, is_deleted boolean"


def scd(spark, rows):
    df = spark.createDataFrame(rows, SCD_SCHEMA)
    out = gold.scd2_versions(df, "customer_id", ["first_name"], "cdc_lsn", "cdc_event_timestamp", "is_deleted")
    return sorted(tuple(r) for r in out.collect())


def test_scd2_updates_noops_deletes_reinserts_and_replays(spark):
    rows = [
        (1, "Ann", 1, ts(0), False),
        (1, "Ann", 2, ts(1), False),        # no-op update
        (1, "Anne", 3, ts(2), False),       # change
        (1, "Anne", 3, ts(2), False),       # replay
        (1, None, 4, ts(3), True),          # delete closes
        (1, "Anne", 5, ts(4), False),       # re-insert opens
        (2, None, 1, ts(0), True),          # delete with nothing open
        (2, "Bo", 2, ts(5), False),
    ]
    assert scd(spark, rows) == [
        (1, 1, "Ann", ts(0), ts(2), False),
        (1, 2, "Anne", ts(2), ts(3), False),
        (1, 3, "Anne", ts(4), None, True),
        (2, 1, "Bo", ts(5), None, True),
    ]
    shuffled = rows[:]
    random.Random(7).shuffle(shuffled)
    assert scd(spark, shuffled) == scd(spark, rows)


def brute_gaps(rows):
    out = {}
    for k, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        t = sorted(r[1] for r in group)
        gaps = [b - a for a, b in zip(t, t[1:])]
        out[k] = (len(t), t[0], t[-1], max(gaps) if gaps else None)
    return out


def test_consecutive_gaps_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = [(1, rnd.randrange(0, 90 * 86_400_000_000)) for _ in range(400)]
    rows += [(k, rnd.randrange(0, 90 * 86_400_000_000)) for k in range(2, 30) for _ in range(rnd.randrange(1, 6))]
    rows += [(5, rows[-1][1])]  # equal times give a zero gap
    df = spark.createDataFrame(rows, "k bigint, t bigint").withColumn("at", F.timestamp_micros("t"))
    got = {r.k: (r.n, r.first, r.last, r.max_gap) for r in sequences.consecutive_gaps(df, "k", "at").collect()}
    assert got == brute_gaps(rows)


def test_as_of_join_matches_brute_force(spark):
    snaps = [(1, ts(0), 10), (1, ts(3000), 20), (1, ts(9000), 30), (2, ts(100), 5)]
    events = [(1, ts(-5)), (1, ts(0)), (1, ts(2999)), (1, ts(3000)), (1, ts(20000)), (2, ts(50)), (2, ts(7000)), (3, ts(1))]
    ev = spark.createDataFrame(events, "k int, at timestamp")
    sn = spark.createDataFrame(snaps, "k int, snap timestamp, stock int")
    got = sorted(tuple(r) for r in sequences.as_of_join(ev, sn, "k", "at", "snap", ["stock"]).collect())
    want = []
    for k, at in events:
        cands = [(s, v) for kk, s, v in snaps if kk == k and s <= at]
        best = max(cands) if cands else (None, None)
        want.append((k, at, best[0], best[1]))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


def test_count_inversions_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for key in range(40):
        n = rnd.randrange(1, 8)
        lsns = rnd.sample(range(100), n)
        rows += [("s", key, lsn, ts(rnd.randrange(0, 50))) for lsn in lsns]
    df = spark.createDataFrame(rows, "source string, event_key int, lsn int, landed_at timestamp")
    got = {(r.source, r.event_key): (r.events, r.inversions)
           for r in sequences.count_inversions(df, ["source", "event_key"], "lsn", "landed_at").collect()}
    want = {}
    for key in range(40):
        ev = [(lsn, at) for s, k, lsn, at in rows if k == key]
        inv = sum(1 for a in ev for b in ev if a[0] < b[0] and a[1] > b[1])
        if inv:
            want[("s", key)] = (len(ev), inv)
    assert got == want


def test_a_key_with_most_events_is_counted_in_buckets(spark, monkeypatch):
    monkeypatch.setattr(sequences, "QUANTILES", 16)
    rnd = random.Random(12)
    rows = [(1, lsn, ts(rnd.choice([5, lsn + rnd.randrange(900)]))) for lsn in range(3000)]
    rows += [(key, lsn, ts(rnd.randrange(9))) for key in range(2, 12) for lsn in range(4)] + [(1, None, ts(3)), (None, 1, ts(3))]
    df = spark.createDataFrame(rows, "k int, lsn long, at timestamp")
    got = {r.k: (r.events, r.inversions) for r in sequences.count_inversions(df, ["k"], "lsn", "at", large_key=100).collect()}
    want = {}
    for key in range(1, 12):
        ev = [(lsn, at) for k, lsn, at in rows if k == key]
        found = sum(a[1] > b[1] for i, a in enumerate(ev) for b in ev[i + 1:] if b[0] is not None)
        want |= {key: (len(ev), found)} if found else {}
    assert got == want
    whole = df.where("k = 1").select("k", F.col("lsn").alias("seq"), F.unix_micros("at").alias("arrived"),
                                     F.lit(1).alias("weight"), F.lit(1).alias("events")).dropna()
    parts = sequences._bucketed(whole, whole.select("k").distinct(), ["k"]).groupBy("part").count().collect()
    assert len(parts) > 16 and max(r["count"] for r in parts if r.part) < 600


def test_components_match_union_find(spark):
    links = [(1, "e:a"), (2, "e:a"), (2, "p:1"), (3, "p:1"), (4, "e:b"), (5, "e:c"), (6, "e:c"),
             (7, "p:9"), (8, "p:9"), (8, "e:d"), (9, "e:d"), (10, "e:x")]
    df = spark.createDataFrame(links, "customer_id int, token string")
    got = {r.customer_id: r.component for r in graph.components(df, "customer_id", "token").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_token = {}
    for c, t in links:
        by_token.setdefault(t, []).append(c)
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    want = {c: find(c) for c, _ in links}
    assert got == want


def test_zorder_keeps_rows_and_clusters(spark):
    rows = [(i % 37, i * 13 % 101, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b int, v int")
    out = layout.zorder(df, ["a", "b"], files=8)
    assert sorted(tuple(r) for r in out.collect()) == sorted(rows)
    assert out.rdd.getNumPartitions() <= 8


def test_merge_is_idempotent_and_order_free(spark, lake):
    schema = "k int, last_lsn int, v string, is_deleted boolean"
    a = spark.createDataFrame([(1, 1, "x", False), (2, 1, "y", False)], schema)
    b = spark.createDataFrame([(1, 3, None, True), (2, 2, "y2", False), (1, 2, "x2", False)], schema)
    merge.merge_latest(lake, "current.t1", a, "k", "last_lsn")
    merge.merge_latest(lake, "current.t1", b, "k", "last_lsn")
    merge.merge_latest(lake, "current.t1", b, "k", "last_lsn")
    first = sorted(tuple(r) for r in merge.current_rows(lake.table("current.t1")).collect())
    merge.merge_latest(lake, "current.t2", b, "k", "last_lsn")
    merge.merge_latest(lake, "current.t2", a, "k", "last_lsn")
    second = sorted(tuple(r) for r in merge.current_rows(lake.table("current.t2")).collect())
    assert first == second == [(2, 2, "y2")]


def test_merge_on_read_equals_copy_on_write(spark, lake):
    schema = "k int, last_lsn int, v string, is_deleted boolean"
    batches = [
        [(1, 1, "x", False), (2, 1, "y", False), (3, 1, "z", False)],
        [(1, 3, None, True), (2, 2, "y2", False), (1, 2, "x2", False)],
        [(1, 4, "x4", False), (3, 0, "stale", False)],
    ]
    for i, rows in enumerate(batches):
        merge.append_changes(lake, "current.log_t", spark.createDataFrame(rows, schema), "k", "last_lsn", i)
        if i == 1:
            merge.compact(lake, "current.log_t", "k", "last_lsn")
    merge.append_changes(lake, "current.log_t", spark.createDataFrame(batches[2], schema), "k", "last_lsn", 2)
    got = sorted(tuple(r) for r in merge.current_rows(merge.resolved(lake, "current.log_t", "k", "last_lsn")).collect())
    merge.compact(lake, "current.log_t", "k", "last_lsn")
    after = sorted(tuple(r) for r in merge.current_rows(lake.table("current.log_t")).collect())
    assert got == after == [(1, 4, "x4"), (2, 2, "y2"), (3, 1, "z")]


def test_as_of_join_makes_no_rows_for_days_without_events(spark):
    snaps = spark.createDataFrame([(k, ts(1440 * d), d) for k in range(20) for d in range(0, 40, 10)], "k int, snap timestamp, stock int")
    far = ts(1440 * 365 * 90)  # a wrong date
    events = spark.createDataFrame([(k, ts(1440 * 25)) for k in range(20)] + [(3, far), (None, far)], "k int, at timestamp")
    joined = sequences.as_of_join(events, snaps, "k", "at", "snap", ["stock"])
    assert sorted(r.stock for r in joined.where("k IS NOT NULL").collect()) == [20] * 20 + [30]
    assert "explode" not in joined._jdf.queryExecution().optimizedPlan().toString()


def test_an_extreme_value_leaves_the_clustering_of_both_columns_tight(spark, scratch):
    rows = [(i * 7919 % 10_000, i * 104_729 % 9973, i) for i in range(20_000)] + [(10 ** 9, -10 ** 9, -1), (None, None, -2)]
    df = spark.createDataFrame(rows, "a long, b long, v long")
    out = layout.zorder(df, ["a", "b"], files=16)
    assert out.columns == df.columns and out.count() == len(rows)
    parts = out.groupBy(F.spark_partition_id()).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in "ab" for f in (F.min, F.max)]).collect()
    for column in "ab":
        hit = [p for p in parts if p[f"min_{column}"] <= 5000 <= p[f"max_{column}"]]
        assert len(hit) <= 8, (column, len(hit))


def test_one_file_and_an_empty_table_can_be_clustered(spark):
    df = spark.range(100).selectExpr("id AS a", "id % 7 AS b")
    assert layout.zorder(df, ["a", "b"], files=1).select(F.spark_partition_id()).distinct().count() == 1
    assert layout.zorder(df.limit(0), ["a", "b"], files=4).count() == 0
