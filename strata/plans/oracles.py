"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<query>.sql`` reads the landed tables under their own names and
computes the query's result independently of the Spark code: rules are
judged by unpivoting rows and joining them to the rules table, live rows
come from ``row_number`` windows, and so on. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
