"""The quality gate: split rows by their rules, shape rejects for the
quarantine, and keep the rules table itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from strata.functions import rules as R

VALID = "_dq_valid"
REJECT_REASON = "One or more DQ rules failed"
STAGE = "bronze_to_silver"

RULE_TEXT_COLUMNS = ("table_name", "column_name", "rule_type", "rule_value", "error_message", "severity")

RULES_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RULE_TEXT_COLUMNS]
    + [StructField("enabled", BooleanType()), StructField("created_at", TimestampType())]
)

QUARANTINE_SCHEMA = StructType([
    StructField("source_name", StringType()),
    StructField("table_name", StringType()),
    StructField("record_data", StringType()),
    StructField("error_reason", StringType()),
    StructField("source_file_name", StringType()),
    StructField("error_timestamp", TimestampType()),
    StructField("pipeline_stage", StringType()),
])


def written_valid() -> Column:
    """The verdict read back from a table partitioned by it (folder text)."""
    return F.col(VALID).cast("string") == "true"


def tag(df: DataFrame, table_rules: list[R.Rule], key: str | None = None,
        deleted: str | None = None) -> DataFrame:
    """Add the boolean verdict column ``_dq_valid`` (never NULL)."""
    deleted_col = F.col(deleted) if deleted else None
    return df.withColumn(VALID, R.verdict(table_rules, df, deleted_col, key))


def split(df: DataFrame, table_rules: list[R.Rule], key: str | None = None,
          deleted: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid and invalid rows; together they are exactly the input."""
    tagged = tag(df, table_rules, key, deleted)
    return (tagged.where(F.col(VALID)).drop(VALID), tagged.where(~F.col(VALID)).drop(VALID))


def quarantine_rows(invalid: DataFrame, table: str, clock: dt.datetime,
                    stage: str = STAGE) -> DataFrame:
    """Rejected rows in the shared quarantine shape.

    ``record_data`` is the rejected row as a JSON object, followed by the
    source and table it was rejected from; NULL fields are left out.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in invalid.columns],
                                 F.lit(table).alias("source_name"), F.lit(table).alias("table_name")))
    return invalid.select(
        F.lit(table).alias("source_name"),
        F.lit(table).alias("table_name"),
        payload.alias("record_data"),
        F.lit(REJECT_REASON).alias("error_reason"),
        F.col("source_file_name"),
        F.lit(clock).cast("timestamp").alias("error_timestamp"),
        F.lit(stage).alias("pipeline_stage"),
    )


def rule_failure_counts(df: DataFrame, table: str, table_rules: list[R.Rule],
                        key: str | None = None, deleted: str | None = None) -> DataFrame:
    """Rows failing each rule, one global aggregate over the table.

    A row failing several rules counts under each; rules without failures
    report 0.
    """
    deleted_col = F.col(deleted) if deleted else None
    spark = df.sparkSession
    schema = "table_name string, column_name string, rule_type string, rule_value string, failed_rows bigint"
    if not table_rules:
        return spark.createDataFrame([], schema)
    aggs = [F.count_if(~R.passes(rule, df, deleted_col, key)).alias(f"r{i}")
            for i, rule in enumerate(table_rules)]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(rule.identity[0]).alias("table_name"),
                     F.lit(rule.identity[1]).alias("column_name"),
                     F.lit(rule.identity[2]).alias("rule_type"),
                     F.lit(rule.identity[3]).cast("string").alias("rule_value"),
                     F.col(f"r{i}").cast("bigint").alias("failed_rows"))
            for i, rule in enumerate(table_rules)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# -- the rules table ----------------------------------------------------------

def strip_header(df: DataFrame) -> DataFrame:
    """Column names as written in a CSV header may carry stray spaces."""
    return df.toDF(*[c.strip() for c in df.columns])


def load_rules(raw: DataFrame, clock: dt.datetime) -> DataFrame:
    """Typed rules from their CSV text: eight columns, ``enabled`` boolean.

    ``enabled`` is true or false for 'true' / 'false' in any case, else NULL.
    """
    raw = strip_header(raw)
    norm = F.lower(F.trim(F.col("enabled")))
    enabled = F.when(norm == "true", True).when(norm == "false", False) \
        .otherwise(F.lit(None).cast("boolean"))
    return raw.select(*[F.col(c).cast("string") for c in RULE_TEXT_COLUMNS],
                      enabled.alias("enabled"),
                      F.lit(clock).cast("timestamp").alias("created_at"))


def read_rules_csv(spark, path: str) -> DataFrame:
    """The rule CSV as text columns (header names may carry spaces)."""
    return strip_header(spark.read.option("header", True).csv(path))


def replace_table_rules(rules: DataFrame, table: str, new_rules: DataFrame) -> DataFrame:
    """Every rule of other tables unchanged, plus ``new_rules`` for ``table``."""
    kept = rules.where(~F.col("table_name").eqNullSafe(F.lit(table)))
    fresh = new_rules.withColumn("table_name", F.lit(table))
    return kept.unionByName(fresh.select(*rules.columns))


def seed_missing_rules(rules: DataFrame, defaults: DataFrame) -> DataFrame:
    """Add defaults only for tables with no rule row at all, enabled or not."""
    known = rules.select("table_name").distinct()
    missing = defaults.join(known, "table_name", "left_anti")
    return rules.unionByName(missing.select(*rules.columns))
