"""Data-quality rules as data, compiled to Spark predicates.

A rule row is ``(table_name, column_name, rule_type, rule_value, ...)``.
Rules are metadata: a handful of rows per table, collected to the driver
and turned into one boolean ``Column`` per rule, so the check itself runs
inside whole-stage code generation with no Python in the hot path.

A rule whose verdict is NULL (say ``total_amount > 0`` on a NULL total)
counts as failed, so no row is ever lost between the valid and the
invalid side. A rule that cannot be judged at all (a column the table
lacks, a missing operand, an unknown type) is NULL on every row: it
rejects rows instead of stopping the job, and shows up in the per-rule
failure report.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

RULE_TYPES = (
    "not_null",
    "greater_than",
    "greater_than_equal",
    "less_than",
    "less_than_equal",
    "less_than_equal_column",
    "allowed_values",
    "regex",
)

_COMPARE = {
    "greater_than": lambda c, v: c > v,
    "greater_than_equal": lambda c, v: c >= v,
    "less_than": lambda c, v: c < v,
    "less_than_equal": lambda c, v: c <= v,
}


_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@dataclass(frozen=True)
class Rule:
    table_name: str
    column_name: str
    rule_type: str
    rule_value: str | None

    @property
    def identity(self) -> tuple[str, str, str, str | None]:
        """The rule's reporting key; ``not_null`` carries no operand."""
        value = None if self.rule_type == "not_null" else self.rule_value
        return (self.table_name, self.column_name, self.rule_type, value)


def enabled_flag(rules: DataFrame) -> Column:
    """True for enabled rules, whether ``enabled`` is boolean or text."""
    if isinstance(rules.schema["enabled"].dataType, StringType):
        return F.lower(F.trim(F.col("enabled"))) == "true"
    return F.coalesce(F.col("enabled"), F.lit(False))


def rules_for_table(rules: DataFrame, table: str | None, columns: list[str] | None = None) -> list[Rule]:
    """Enabled rules of one table (of all tables for ``None``), identical
    rows once, in a stable order."""
    wanted = enabled_flag(rules)
    if table is not None:
        wanted = wanted & (F.col("table_name") == table)
    rows = (rules.where(wanted)
            .select("table_name", "column_name", "rule_type", "rule_value")
            .distinct().collect())
    return sorted({Rule(r.table_name, r.column_name, r.rule_type, r.rule_value) for r in rows},
                  key=lambda r: (r.table_name or "", r.column_name or "", r.rule_type or "",
                                 r.rule_value or ""))


def problem(rule: Rule, tables: dict[str, list[str]], is_pattern: Callable[[str], bool]) -> str | None:
    """Why a rule cannot be judged on the columns of ``tables``, or None if it can."""
    if rule.table_name not in tables:
        return "UNKNOWN_TABLE"
    columns, value = tables[rule.table_name], (rule.rule_value or "").strip()
    if rule.column_name not in columns:
        return "UNKNOWN_COLUMN"
    if rule.rule_type not in RULE_TYPES:
        return "UNKNOWN_TYPE"
    if rule.rule_type == "not_null":
        return None
    usable = bool(value)
    if rule.rule_type in _COMPARE:
        usable = _NUMBER.fullmatch(value) is not None
    elif rule.rule_type == "less_than_equal_column":
        usable = rule.rule_value in columns
    elif rule.rule_type == "regex":
        usable = usable and is_pattern(rule.rule_value)
    return None if usable else "BAD_VALUE"


def judgeable(rule: Rule, columns: list[str]) -> bool:
    """Whether the rule names a known type, existing columns and an operand."""
    if rule.rule_type not in RULE_TYPES or rule.column_name not in columns:
        return False
    if rule.rule_type == "not_null":
        return True
    if rule.rule_value is None:
        return False
    if rule.rule_type == "less_than_equal_column":
        return rule.rule_value in columns
    if rule.rule_type in _COMPARE:
        try:
            float(rule.rule_value)
        except ValueError:
            return False
    return True


def condition(rule: Rule, df: DataFrame) -> Column:
    """The rule as a predicate; NULL where the value cannot be judged."""
    if not judgeable(rule, df.columns):
        return F.lit(None).cast("boolean")
    col = F.col(rule.column_name)
    kind = rule.rule_type
    if kind == "not_null":
        return col.isNotNull()
    if kind in _COMPARE:
        value = F.lit(float(rule.rule_value))
        if not isinstance(df.schema[rule.column_name].dataType, NumericType):
            col = col.try_cast("double")
        return _COMPARE[kind](col, value)
    if kind == "less_than_equal_column":
        return col <= F.col(rule.rule_value)
    if kind == "allowed_values":
        items = [item.strip() for item in (rule.rule_value or "").split(",")]
        return col.cast("string").isin(items)
    if kind == "regex":
        return col.cast("string").rlike(rule.rule_value)
    raise ValueError(f"unknown rule type {kind!r}")


def passes(rule: Rule, df: DataFrame, deleted: Column | None = None, key: str | None = None) -> Column:
    """Verdict of one rule as a non-null boolean.

    Delete events carry only their key, so on them only rules on the key
    column are judged; other rules pass.
    """
    verdict = F.coalesce(condition(rule, df), F.lit(False))
    if deleted is not None and key is not None and rule.column_name != key:
        verdict = deleted | verdict
    return verdict


def verdict(rules: list[Rule], df: DataFrame, deleted: Column | None = None,
            key: str | None = None) -> Column:
    """AND of all rules; with no rules every row is valid."""
    out = F.lit(True)
    for rule in rules:
        out = out & passes(rule, df, deleted, key)
    return out
