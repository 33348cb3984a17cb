import os

import pytest
from pyspark.sql import functions as F

from strata.functions import rules as R
from strata.operators import quality
from strata.plans import quality_reports


def rule(column, kind, value=None, table="t"):
    return R.Rule(table, column, kind, value)


@pytest.fixture
def rows(spark):
    # Made-up rows and addresses for the test, with NULL, NaN and boundary values.
    return spark.createDataFrame(
        [(1, 10.0, 5.0, "a", "x@example.com", False),
         (2, 0.0, 0.0, "b", "bad-email", False),
         (3, None, 7.0, None, None, False),
         (None, -1.0, 9.0, "A", "y@example.org", True),
         (5, float("nan"), 1.0, "", "z@example.com", False)],
        "id int, amount double, price double, code string, email string, deleted boolean")


def verdicts(df, r, key=None, deleted=None):
    col = R.passes(r, df, F.col(deleted) if deleted else None, key)
    return [row[0] for row in df.orderBy(F.monotonically_increasing_id()).select(col).collect()]


def test_not_null_empty_string_passes(rows):
    assert verdicts(rows, rule("code", "not_null")) == [True, True, False, True, True]


def test_comparisons_at_the_boundary_and_on_null(rows):
    assert verdicts(rows, rule("amount", "greater_than", "0")) == [True, False, False, False, True]
    assert verdicts(rows, rule("amount", "greater_than_equal", "0")) == [True, True, False, False, True]
    assert verdicts(rows, rule("amount", "less_than", "0")) == [False, False, False, True, False]
    assert verdicts(rows, rule("amount", "less_than_equal", "0")) == [False, True, False, True, False]


def test_column_comparison(rows):
    assert verdicts(rows, rule("price", "less_than_equal_column", "amount")) == [True, True, False, False, True]


def test_allowed_values_strip_items_not_data_and_case_sensitive(rows):
    assert verdicts(rows, rule("code", "allowed_values", " a, b ,c")) == [True, True, False, False, False]


def test_regex_is_a_search(rows):
    email = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
    assert verdicts(rows, rule("email", "regex", email)) == [True, False, False, True, True]
    assert verdicts(rows, rule("email", "regex", "example")) == [True, False, False, True, True]


def test_rules_that_cannot_be_judged_reject_rows(rows):
    assert verdicts(rows, rule("missing_column", "not_null")) == [False] * 5
    assert verdicts(rows, rule("amount", "greater_than", None)) == [False] * 5
    assert verdicts(rows, rule("amount", "no_such_type", "1")) == [False] * 5


def test_deletes_are_judged_on_the_key_only(rows):
    assert verdicts(rows, rule("amount", "greater_than", "0"), key="id", deleted="deleted") == \
        [True, False, False, True, True]
    assert verdicts(rows, rule("id", "not_null"), key="id", deleted="deleted") == [True, True, True, False, True]


def test_split_keeps_every_row(spark, rows):
    rs = [rule("amount", "greater_than", "0"), rule("code", "not_null")]
    valid, invalid = quality.split(rows, rs)
    assert valid.count() + invalid.count() == rows.count()
    assert sorted(r.id for r in valid.collect()) == [1, 5]


def test_no_rules_means_all_valid(rows):
    valid, invalid = quality.split(rows, [])
    assert (valid.count(), invalid.count()) == (5, 0)


def test_enabled_rules_only_identical_once(spark):
    table = spark.createDataFrame(
        [("t", "a", "not_null", None, "m", "critical", "true"),
         ("t", "a", "not_null", None, "m", "critical", " TRUE "),
         ("t", "b", "greater_than", "0", "m", "warning", "false"),
         ("u", "c", "not_null", None, "m", "critical", "true")],
        "table_name string, column_name string, rule_type string, rule_value string, "
        "error_message string, severity string, enabled string")
    assert R.rules_for_table(table, "t") == [rule("a", "not_null")]


def test_rule_failure_counts_per_rule(spark, rows):
    rs = [rule("amount", "greater_than", "0"), rule("code", "not_null"), rule("id", "not_null")]
    out = {(r.column_name, r.rule_type): r.failed_rows
           for r in quality.rule_failure_counts(rows, "t", rs).collect()}
    assert out == {("amount", "greater_than"): 3, ("code", "not_null"): 1, ("id", "not_null"): 1}


def test_load_rules_types_enabled(spark):
    raw = spark.createDataFrame([("t", "a", "not_null", None, "m", "critical", "True "),
                                 ("t", "b", "not_null", None, "m", "critical", "no")],
                                "` table_name` string, column_name string, rule_type string, rule_value string, "
                                "error_message string, severity string, enabled string")
    import datetime as dt
    out = quality.load_rules(raw, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert out.columns == ["table_name", "column_name", "rule_type", "rule_value", "error_message",
                           "severity", "enabled", "created_at"]
    assert [r.enabled for r in out.collect()] == [True, None]


def test_replace_and_seed_rules(spark):
    schema = ("table_name string, column_name string, rule_type string, rule_value string, "
              "error_message string, severity string, enabled string")
    current = spark.createDataFrame([("p", "a", "not_null", None, "m", "critical", "false"),
                                     ("q", "b", "not_null", None, "m", "critical", "true"),
                                     ("q", "b", "not_null", None, "m", "critical", "true")], schema)
    new = spark.createDataFrame([("p", "z", "not_null", None, "n", "critical", "true")], schema)
    replaced = quality.replace_table_rules(current, "p", new)
    assert sorted((r.table_name, r.column_name) for r in replaced.collect()) == [("p", "z"), ("q", "b"), ("q", "b")]
    again = quality.replace_table_rules(replaced, "p", new)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, replaced.collect()))
    defaults = spark.createDataFrame([("p", "d", "not_null", None, "x", "critical", "true"),
                                      ("r", "d", "not_null", None, "x", "critical", "true")], schema)
    seeded = quality.seed_missing_rules(current, defaults)
    assert sorted(r.table_name for r in seeded.collect()) == ["p", "q", "q", "r"]
    assert quality.seed_missing_rules(seeded, defaults).count() == seeded.count()


def test_quarantine_rows_keep_the_record_as_json(spark):
    import datetime as dt
    import json
    invalid = spark.createDataFrame([(7, None, "raw/orders/f.json")],
                                    "order_id bigint, total_amount decimal(10,2), source_file_name string")
    row = quality.quarantine_rows(invalid, "orders", dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)).first()
    assert json.loads(row.record_data) == {"order_id": 7, "source_file_name": "raw/orders/f.json",
                                           "source_name": "orders", "table_name": "orders"}
    assert (row.error_reason, row.pipeline_stage, row.table_name) == \
        ("One or more DQ rules failed", "bronze_to_silver", "orders")


def test_rules_that_cannot_be_judged_are_listed_with_the_first_reason(spark, small_dir, tmp_path):
    rows = [("orders", "order_id", "not_null", None), ("orders", "total_amount", "greater_than", " 1.5e2 "), ("orders", "city", "regex", "^[A-Z]+$"),
            ("nowhere", "x", "magic", None), ("orders", "stock", "magic", "1"), ("orders", "city", "magic", "1"), ("orders", "city", "regex", "("),
            ("orders", "total_amount", "less_than", "1_000"), ("orders", "total_amount", "less_than", "nan"), ("orders", "city", "allowed_values", " "),
            ("orders", "order_id", "less_than_equal_column", "stock"), ("orders", "city", "regex", None), ("orders", "city", "regex", "(")]
    rules = spark.createDataFrame([(*r, "made up", "critical", " TRUE ") for r in rows] + [("off", "x", "y", "z", "made up", "critical", "false")],
                                  "table_name string, column_name string, rule_type string, rule_value string, error_message string, severity string, enabled string")
    for name in os.listdir(small_dir):
        if name != "quality_rules.parquet":
            os.symlink(f"{small_dir}/{name}", tmp_path / name)
    rules.write.parquet(f"{tmp_path}/quality_rules.parquet")
    got = {tuple(r)[1:4]: r.problem for r in quality_reports.quality_rule_check(spark, str(tmp_path)).collect()}
    assert got == {("x", "magic", None): "UNKNOWN_TABLE", ("stock", "magic", "1"): "UNKNOWN_COLUMN", ("city", "magic", "1"): "UNKNOWN_TYPE",
                   **{r[1:]: "BAD_VALUE" for r in rows[6:12]}}
    listed = quality_reports.quality_rule_check(spark, small_dir).collect()  # a rule of a feed that no job checks
    assert [(r.table_name, r.problem) for r in listed] == [("return_requests", "UNKNOWN_TABLE")]
