"""Which job builds which table, so a run can build what a job needs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from strata.plans.context import Run
from strata.sources.lake import TableMissing


def builder(name: str) -> Callable[[Run], DataFrame]:
    layer, table = name.split(".", 1)
    if layer == "silver":
        from strata import retail
        from strata.plans import silver
        if table in retail.SILVER_TABLES:
            return lambda run: silver.build_silver(run, table)
    if layer == "gold":
        from strata.plans import gold
        from strata.plans.build import build_tables
        if table in gold.BUILDERS:
            def build(run: Run) -> DataFrame:
                build_tables(run, list(gold.INPUTS.get(table, ())))
                return gold.BUILDERS[table](run)
            return build
    raise TableMissing(f"table or view not found: {name}")
