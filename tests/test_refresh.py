"""Summaries renewed in steps equal those built at once."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import refresh
from strata.plans.build import build_tables, raise_first
from strata.plans.context import Run
from strata.sources.lake import PART

MAY = dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc)


def rows(run, name):
    return Counter(tuple(r) for r in run.lake.table(f"gold.{name}").collect())


def test_steps_and_a_restart_end_in_the_summaries_of_a_full_build(spark, small_dir, monkeypatch):
    full = Run.start(spark, small_dir, "full")
    names = [summary.name for summary in refresh.summaries()]
    raise_first(build_tables(full, [f"gold.{name}" for name in names]))
    run = Run.start(spark, small_dir, "steps")
    first = refresh.refresh_all(run, until=MAY, parts=4)
    assert {r.change for r in first.collect()} == {"ADDED"}
    before = {name: rows(run, name) for name in names}

    # the entries of one step fail to commit after their summaries did
    commit = run.lake._commit
    monkeypatch.setattr(run.lake, "_commit", lambda name, *rest: 1 / 0 if name in {f"refresh.{n}" for n in names} else commit(name, *rest))
    with pytest.raises(ZeroDivisionError):
        refresh.refresh_all(run)
    monkeypatch.undo()
    refresh.refresh_all(run)
    for name in names:
        assert rows(run, name) == rows(full, name) != before[name]
    versions = {name: run.lake.versions(f"gold.{name}") for name in names}
    assert refresh.refresh_all(run).count() == 0
    assert versions == {name: run.lake.versions(f"gold.{name}") for name in names}


def test_new_rows_are_sought_in_the_files_by_landing_time(spark, small_dir):
    run = Run.start(spark, small_dir, "plan")
    source = refresh.summaries()[0].sources[0]
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = refresh._landed(run, source, int(MAY.timestamp() * 1e6), None)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(landed_at,2026-05-02" in plan


def test_only_newer_entries_count_and_tell_where_they_counted_before(spark):
    schema = "kind string, key long, at long, file string, deleted boolean, day string, amount int"
    known = spark.createDataFrame([("o", 1, 5, "", False, "mon", 10), ("o", 2, 5, "", False, None, 20),
                                   ("o", 3, 9, "", True, "tue", 0), ("p", 1, 1, "", False, "wed", 1)], schema)
    fresh = spark.createDataFrame([("o", 1, 5, "", False, "mon", 10),  # a replay
                                   ("o", 2, 7, "", True, None, 20), ("o", 2, 6, "", False, "fri", 21),
                                   ("o", 3, 8, "", False, "tue", 30),  # older than the delete
                                   ("o", 4, 1, "", False, "sun", 40), ("o", 4, 1, "", False, "sun", 40)], schema)
    got = {r.entry.key: (r.entry.at, r.entry.deleted, r.entry.amount, r.before and r.before.asDict())
           for r in refresh.newer_entries(known, fresh, ("day",)).collect()}
    assert got == {2: (7, True, 20, {"day": None}), 4: (1, False, 40, None)}


def test_changes_between_two_states_with_null_keys_and_values(spark):
    schema = "day string, method string, n int, text string"
    before = spark.createDataFrame([("a", None, 1, None), ("b", "x", 1, "t"), (None, None, 2, "t"), ("c", "x", None, None)], schema)
    after = spark.createDataFrame([("a", None, 1, "T"), ("b", "x", 1, "t"), ("d", "x", 1, None), ("c", "x", None, None)], schema)
    got = {tuple(r) for r in refresh.row_changes(before, after, ("day", "method")).collect()}
    assert got == {("a", None, "CHANGED"), (None, None, "REMOVED"), ("d", "x", "ADDED")}


def test_untouched_parts_keep_their_files_and_stay_while_used(spark, lake):
    def numbered(n, factor=1):
        return spark.range(n).select("id", (F.col("id") * factor).alias("v"), (F.col("id") % 3).cast("int").alias(PART))

    lake.replace_parts(numbered(9), "gold.t")
    files = set(lake.part_rows("gold.t", {0, 2}).inputFiles())
    now = lake.replace_parts(numbered(9, 10).where(f"{PART} = 1"), "gold.t", {1})
    assert {r.id: r.v for r in now.collect()} == {i: i * 10 if i % 3 == 1 else i for i in range(9)}
    assert files < set(now.inputFiles()) and lake.stats("gold.t")["rows"] == 9
    assert [state for _, state in lake.expire("gold.t", dt.timedelta(days=-1))] == ["kept", "current"]
    assert lake.replace_parts(numbered(0), "gold.t", {0, 1, 2}).columns == ["id", "v"] and lake.table("gold.t").count() == 0
    assert [state for _, state in lake.expire("gold.t", dt.timedelta(days=-1))] == ["deleted", "deleted", "current"]
