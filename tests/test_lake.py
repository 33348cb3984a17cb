from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.sources import discovery
from strata.sources.lake import TableMissing


def test_overwrite_makes_new_versions_readable_from_the_old(spark, lake):
    lake.overwrite(spark.range(3), "gold.t")
    again = lake.overwrite(lake.table("gold.t").selectExpr("id + 10 AS id"), "gold.t")
    assert sorted(r.id for r in again.collect()) == [10, 11, 12]


def test_missing_table_raises(lake):
    try:
        lake.table("silver.nothing")
    except TableMissing:
        return
    raise AssertionError("expected TableMissing")


def test_replace_slice_clears_stale_rows(spark, lake):
    schema = StructType([StructField("t", StringType()), StructField("v", LongType())])
    lake.replace_slice(spark.createDataFrame([(1,), (2,)], "v bigint"), "governance.q", {"t": "a"}, schema)
    lake.replace_slice(spark.createDataFrame([(3,)], "v bigint"), "governance.q", {"t": "b"}, schema)
    lake.replace_slice(spark.createDataFrame([], "v bigint"), "governance.q", {"t": "a"}, schema)
    rows = sorted(tuple(r) for r in lake.partitioned("governance.q", schema).collect())
    assert rows == [("b", 3)]


def test_append_creates_with_fixed_schema(spark, lake):
    schema = StructType([StructField("a", StringType()), StructField("n", LongType())])
    lake.append(spark.createDataFrame([("x", 1)], "a string, n bigint"), "governance.log", schema)
    out = lake.append(spark.createDataFrame([("y", None)], "a string, n bigint"), "governance.log", schema)
    assert out.schema == schema and out.count() == 2


def test_folders_of_a_table_are_written_without_sorting_its_rows(lake):
    rows = lake.spark.range(0, 1000, 1, 1).selectExpr("id", "id % 2 = 0 AS even")
    lake.overwrite(rows, "silver.numbers", partition_by=["even"])
    stored = lake.table("silver.numbers")
    assert stored.where("even = 'true'").count() == stored.where("even = 'false'").count() == 500
    lake.spark.sql("CREATE TABLE numbers_by_half (id bigint, even boolean) USING parquet PARTITIONED BY (even)")
    plan = lake.spark.sql("EXPLAIN INSERT INTO numbers_by_half SELECT id, id % 2 = 0 FROM range(1000)").first()[0]
    lake.spark.sql("DROP TABLE numbers_by_half")
    assert "Sort" not in plan


def test_sources_are_told_from_one_file_per_folder(spark):
    # File names are made up for the test.
    names = ["raw/orders/b.json", "raw/orders/a.csv", "x/raw/logs/day=1/b.log", "x/raw/logs/day=0/z.log", "raw/_tmp/a.csv", "raw/config/a.csv",
             "loose.csv", None]
    found = discovery.discover(spark.createDataFrame([(n,) for n in names], "source_file_name string"))
    assert {(r.source_name, r.file_format) for r in found.collect()} == {("orders", "csv"), ("logs", "text")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan[plan.rindex("Aggregate"):]
