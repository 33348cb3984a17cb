"""Rules table jobs and reports on what the quality gate decided.

Counts are computed from the same tagged rows the silver jobs write, so a
report can never disagree with the gate. Per-table results are unioned
into one plan: one Spark job scans the seven inputs side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import retail
from strata.functions import rules as R
from strata.operators import quality
from strata.plans import silver
from strata.plans.build import build_tables, raise_first
from strata.plans.context import RULES_TABLE, Run

RAW_RULES_TABLE = "governance.data_quality_rules_text"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- the rules table ----------------------------------------------------------

def quality_rules_load(spark, feed_dir: str) -> DataFrame:
    """Load the rule CSV rows into the typed rules table, replacing it."""
    run = Run.start(spark, feed_dir, "rules-load")
    typed = quality.load_rules(run.feed("quality_rules"), run.clock)
    return run.lake.overwrite(typed, RULES_TABLE)


REPLACEMENT_PAYMENT_RULES = [
    ("payment_id", "not_null", None),
    ("amount", "greater_than", "0"),
    ("payment_status", "allowed_values", "SUCCESS,FAILED,PENDING,REFUNDED"),
]

DEFAULT_RULES = [
    ("shipments_api", "shipment_id", "not_null", None),
    ("shipments_api", "order_id", "not_null", None),
    ("customers", "phone", "not_null", None),
    ("return_requests", "refund_amount", "greater_than_equal", "0"),
]

_TEXT_RULE_SCHEMA = ("table_name string, column_name string, rule_type string, rule_value string, "
                     "error_message string, severity string, enabled string")


def _text_rules(run: Run) -> DataFrame:
    if not run.lake.exists(RAW_RULES_TABLE):
        raw = quality.strip_header(run.feed("quality_rules"))
        run.lake.overwrite(raw.select(*quality.RULE_TEXT_COLUMNS, "enabled"), RAW_RULES_TABLE)
    return run.lake.table(RAW_RULES_TABLE)


def rules_replace_for_table(spark, feed_dir: str, table: str = "payments",
                            new_rules: list[tuple] | None = None) -> DataFrame:
    """Replace every rule of ``table`` by ``new_rules``; other tables untouched."""
    run = Run.start(spark, feed_dir, "rules-replace")
    rows = [(table, c, t, v, "replaced", "critical", "true")
            for c, t, v in (new_rules or REPLACEMENT_PAYMENT_RULES)]
    fresh = spark.createDataFrame(rows, _TEXT_RULE_SCHEMA)
    replaced = quality.replace_table_rules(_text_rules(run), table, fresh)
    return run.lake.overwrite(replaced, RAW_RULES_TABLE)


def rules_seed_defaults(spark, feed_dir: str, defaults: list[tuple] | None = None) -> DataFrame:
    """Add default rules for tables that have no rule row yet."""
    run = Run.start(spark, feed_dir, "rules-seed")
    rows = [(t, c, k, v, "default", "critical", "true") for t, c, k, v in (defaults or DEFAULT_RULES)]
    seeded = quality.seed_missing_rules(_text_rules(run), spark.createDataFrame(rows, _TEXT_RULE_SCHEMA))
    return run.lake.overwrite(seeded, RAW_RULES_TABLE)


PROBLEMS_TABLE = "governance.rule_problems"


def rule_problems(run: Run) -> DataFrame:
    """Enabled rules that cannot be judged, each with the first reason that applies.
    Such a rule would reject every row of its table, or do nothing at all."""
    pattern = run.spark._jvm.java.util.regex.Pattern

    def is_pattern(text: str) -> bool:
        try:
            return pattern.compile(text) is not None
        except IllegalArgumentException:
            return False

    tables = {table: silver.typed_rows(run, table).columns for table in retail.RULED_TABLES}
    rules = R.rules_for_table(run.rules(), None)
    found = [(rule.table_name, rule.column_name, rule.rule_type, rule.rule_value, R.problem(rule, tables, is_pattern)) for rule in rules]
    return run.spark.createDataFrame(
        [row for row in found if row[-1]], "table_name string, column_name string, rule_type string, rule_value string, problem string")


def quality_rule_check(spark, feed_dir: str) -> DataFrame:
    return rule_problems(Run.start(spark, feed_dir, "rule-check"))


# -- gate reports -------------------------------------------------------------

def dq_counts(spark, feed_dir: str) -> DataFrame:
    """Input, valid and invalid rows of each rule-checked table, one plan."""
    run = Run.start(spark, feed_dir, "dq-counts")
    frames = []
    for table in retail.RULED_TABLES:
        tagged = silver.tagged_rows(run, table)
        frames.append(tagged.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("input_rows"),
            F.count_if(F.col(quality.VALID)).alias("valid_rows"),
            F.count_if(~F.col(quality.VALID)).alias("invalid_rows")))
    return _union(frames)


def dq_rule_failures(spark, feed_dir: str) -> DataFrame:
    """Rows failing each enabled rule of the rule-checked tables."""
    run = Run.start(spark, feed_dir, "dq-rule-failures")
    frames = []
    for table in retail.RULED_TABLES:
        typed = silver.typed_rows(run, table)
        key, deleted = silver.gate(table)
        table_rules = run.rule_sets().get(table, [])
        seen, unique = set(), []
        for rule in table_rules:
            if rule.identity not in seen:
                seen.add(rule.identity)
                unique.append(rule)
        frames.append(quality.rule_failure_counts(typed, table, unique, key, deleted))
    return _union(frames)


def run_ruled_silver(run: Run) -> None:
    raise_first(build_tables(run, [f"silver.{t}" for t in retail.RULED_TABLES]))


def quarantine_by_table(spark, feed_dir: str) -> DataFrame:
    """Quarantined rows per table after every rule-checked silver job ran once."""
    run = Run.start(spark, feed_dir, "quarantine-by-table")
    run_ruled_silver(run)
    return (run.quarantine().groupBy("table_name").agg(F.count("*").alias("rows"))
            .orderBy("table_name"))


def quarantine_listing(spark, feed_dir: str, table: str = "orders") -> DataFrame:
    """One table's quarantined records, newest first."""
    run = Run.start(spark, feed_dir, "quarantine-listing")
    run.table(f"silver.{table}")
    q = run.quarantine().where(F.col("table_name") == table)
    return q.select(*[f.name for f in quality.QUARANTINE_SCHEMA.fields]).orderBy(F.desc("error_timestamp"))


def quarantine_trend(spark, feed_dir: str) -> DataFrame:
    """Input and rejected rows per table and day their source file landed."""
    run = Run.start(spark, feed_dir, "quarantine-trend")
    frames = []
    for table in retail.RULED_TABLES:
        tagged = silver.tagged_rows(run, table, keep=("landed_at",))
        frames.append(tagged.groupBy(F.to_date("landed_at").alias("landed_day")).agg(
            F.count("*").alias("rows"),
            F.count_if(~F.col(quality.VALID)).alias("quarantined"))
            .withColumn("table_name", F.lit(table)))
    out = _union(frames)
    return out.select("table_name", "landed_day", "rows", "quarantined",
                      (F.col("quarantined") / F.col("rows")).alias("share"))



def quarantine_release(spark, feed_dir: str, severity: str = "warning") -> DataFrame:
    """Disable all rules of one ``severity`` and move the quarantined rows that then pass
    into silver: one row each, with its table, file and key."""
    run = Run.start(spark, feed_dir, "release")
    raise_first(build_tables(run, [f"silver.{t}" for t in retail.RULED_TABLES]))
    rules = run.rules()
    relaxed = F.coalesce(F.lower(F.trim("severity")) == severity, F.lit(False))
    run.change_rules(rules.withColumn("enabled", F.when(relaxed, F.lit(False)).otherwise(F.col("enabled"))))
    run.rule_sets()
    with ThreadPoolExecutor(max_workers=len(retail.RULED_TABLES)) as pool:
        released = list(pool.map(lambda table: silver.release(run, table), retail.RULED_TABLES))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), "source_file_name", F.col(retail.ROW_KEY[table]).cast("string").alias("row_key"))
        for table, rows in zip(retail.RULED_TABLES, released)])
