"""The daily run: gate, discover, load the sources that the registry enables
into bronze, list quality rules that cannot be judged, rebuild silver and gold, then audit, reconcile and check SLAs,
strictly in that order.

Only one run may be active per lakehouse root: a run claims a lock file
created atomically (``createNewFile`` fails if it exists) and removes it
when it ends. Each step is retried a fixed number of times before the run
fails; steps are idempotent (bronze loads are checkpointed, tables are
written as new versions), so a retry never duplicates rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from strata import retail
from strata.plans import governance, quality_reports
from strata.plans.build import build_tables, raise_first
from strata.plans.context import Run
from strata.sources import discovery
from strata.sources.lake import filesystem
from strata.streaming import bronze_load


class RunInProgress(RuntimeError):
    """Raised when another daily run holds the lakehouse lock."""


def _claim(run: Run) -> str:
    lock = f"{run.lake.root}/_ACTIVE_RUN"
    fs, path = filesystem(run.spark, lock)
    fs.mkdirs(path.getParent())
    if not fs.createNewFile(path):
        raise RunInProgress(f"another run is active: {lock}")
    return lock


def _release(run: Run, lock: str) -> None:
    fs, path = filesystem(run.spark, lock)
    fs.delete(path, False)


def _with_retries(step: Callable[[], object], retries: int, delay_s: float) -> object:
    for attempt in range(retries + 1):
        try:
            return step()
        except discovery.NoRawFiles:
            raise
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_s)
    return None


def _rebuild(run: Run, tables: list[str]) -> None:
    """Build all ``tables`` from today's bronze; a retry runs only what failed."""
    for name in [*run.errors]:
        del run.errors[name]
        run.times.pop(name, None)
    raise_first(build_tables(run, tables, rebuild=True))


def daily(run: Run, retries: int = 2, delay_s: float = 300.0) -> DataFrame:
    """Run every layer in order; returns the audit rows this run recorded."""
    lock = _claim(run)
    try:
        steps: list[Callable[[], object]] = [
            lambda: discovery.raw_inventory(run).count(),
            lambda: discovery.registry(run),
            lambda: bronze_load.load_enabled_feeds(run),
            lambda: run.lake.overwrite(quality_reports.rule_problems(run), quality_reports.PROBLEMS_TABLE),
        ]
        tables = [f"silver.{t}" for t in retail.SILVER_TABLES] + [f"gold.{t}" for t in retail.GOLD_TABLES]
        steps.append(lambda: _rebuild(run, tables))
        for step in steps:
            _with_retries(step, retries, delay_s)
        audit = governance.audit_jobs(run)
        written = run.lake.append(audit, governance.AUDIT_TABLE, governance.AUDIT_SCHEMA)
        _with_retries(lambda: run.lake.append(governance.reconcile(run), governance.VALIDATION_TABLE,
                                              governance.VALIDATION_SCHEMA), retries, delay_s)
        _with_retries(lambda: run.lake.overwrite(governance.evaluate_sla(written, run.clock),
                                                 governance.SLA_TABLE), retries, delay_s)
        run.name_tables()
        return written
    finally:
        _release(run, lock)


def daily_full_run(spark, feed_dir: str, lake_root: str | None = None) -> DataFrame:
    """Daily entry point over the feeds in ``feed_dir``.

    ``lake_root`` is the lakehouse to maintain; by default a fresh one.
    """
    if lake_root is None:
        run = Run.start(spark, feed_dir, "daily")
    else:
        run = Run.on(spark, feed_dir, lake_root)
    return daily(run, retries=2, delay_s=5.0)
