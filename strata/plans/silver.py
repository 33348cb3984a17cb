"""Silver jobs: bronze rows typed, checked against their rules, written.

One pass over bronze: the typed rows carry their verdict and are written
once, partitioned by it. Readers of the silver table see the valid
partition only; the rejected partition (a small share) is turned into the
table's quarantine slice, which is replaced as a whole so a clean rerun
leaves no stale rejects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import retail
from strata.functions import rules as R
from strata.operators import quality, shape
from strata.plans.context import QUARANTINE_TABLE, Run


def typed_rows(run: Run, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of ``table`` in their silver shape, before any rule.

    ``keep`` carries extra bronze columns along, e.g. ``landed_at``.
    """
    bronze = run.bronze(table)
    if table in retail.CDC_SPECS:
        return shape.cdc_flatten(bronze, retail.CDC_SPECS[table], run.clock, keep)
    if table in retail.FLAT_SPECS:
        return shape.typed_flat(bronze, retail.FLAT_SPECS[table], run.clock, keep)
    if table in retail.LOG_SPECS:
        return shape.parse_log(bronze, retail.LOG_SPECS[table], run.clock, keep)
    raise KeyError(f"no silver table {table!r}")


def gate(table: str) -> tuple[str | None, str | None]:
    """The key column and delete flag the rules of ``table`` are judged with."""
    if table in retail.CDC_SPECS:
        return retail.CDC_SPECS[table].key, "is_deleted"
    return None, None


def table_rules(run: Run, table: str, typed: DataFrame) -> list[R.Rule]:
    if table in retail.LOG_SPECS:
        return []
    return run.rule_sets().get(table, [])


def tagged_rows(run: Run, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows with their verdict column."""
    typed = typed_rows(run, table, keep)
    key, deleted = gate(table)
    return quality.tag(typed, table_rules(run, table, typed), key, deleted)


def valid_rows(run: Run, table: str) -> DataFrame:
    """The valid silver rows of ``table``: read if the lake holds the table, else
    computed from bronze on the fly, so a report reads only the columns it needs
    and writes nothing."""
    name = f"silver.{table}"
    if name in run.errors or run.lake.exists(name):
        return run.table(name)
    return tagged_rows(run, table).where(F.col(quality.VALID)).drop(quality.VALID)


def write_silver(run: Run, table: str, tagged: DataFrame, rejected_at: dt.datetime | None = None) -> DataFrame:
    """Write ``tagged`` rows as ``silver.<table>`` and replace its quarantine slice;
    return the valid rows. ``rejected_at`` is by default the run's clock.

    The slice is replaced before the table commits, so a job that fails in
    between leaves no table behind and a retry writes both again.
    """
    name = f"silver.{table}"

    def keep_rejected(written: DataFrame) -> None:
        rejected = written.where(~quality.written_valid()).drop(quality.VALID)
        run.lake.replace_slice(quality.quarantine_rows(rejected, table, rejected_at or run.clock),
                               QUARANTINE_TABLE,
                               {"table_name": table, "pipeline_stage": quality.STAGE},
                               quality.QUARANTINE_SCHEMA)

    run.lake.overwrite(tagged, name, partition_by=[quality.VALID],
                       stats={"valid": F.count_if(F.col(quality.VALID)),
                              "invalid": F.count_if(~F.col(quality.VALID))},
                       before_commit=None if table in retail.LOG_SPECS else keep_rejected)
    return run.table(name)


def build_silver(run: Run, table: str) -> DataFrame:
    """Build ``silver.<table>`` and its quarantine slice from bronze; return the valid rows."""
    return write_silver(run, table, tagged_rows(run, table))


def release(run: Run, table: str) -> DataFrame:
    """Judge the rejected rows of ``silver.<table>`` again by the rules that are enabled
    now, and move those that pass from the quarantine into the table. Returns them.

    The table keeps its rejected rows in their own types, next to the valid ones, so
    nothing has to be restored from the quarantine's text. Both are written anew as
    one version, which repeats safely after a failure. The other rejected rows keep
    the time of their rejection. Valid rows are not judged again: rules that became
    stricter need a rebuild.
    """
    stored = run.lake.table(f"silver.{table}").withColumn(quality.VALID, quality.written_valid())
    key, deleted = gate(table)
    rejected = stored.where(~F.col(quality.VALID)).drop(quality.VALID)
    again = quality.tag(rejected, run.rule_sets().get(table, []), key, deleted)
    released = again.where(F.col(quality.VALID)).drop(quality.VALID)
    if not released.isEmpty():
        write_silver(run, table, stored.where(F.col(quality.VALID)).unionByName(again), _rejected_at(run, table))
    return released


def _rejected_at(run: Run, table: str) -> dt.datetime | None:
    """When the quarantined rows of ``table`` were rejected."""
    since = run.quarantine().where(F.col("table_name") == table).agg(F.unix_micros(F.min("error_timestamp"))).first()[0]
    return None if since is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=since)


def rewrite(run: Run, table: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``silver.<table>`` and its quarantine slice anew with ``change`` made to
    their rows. No row is judged again, and rejected ones keep the time of their rejection."""
    stored = run.lake.table(f"silver.{table}").withColumn(quality.VALID, quality.written_valid())
    write_silver(run, table, change(stored), _rejected_at(run, table))


def _job(table: str):
    def job(spark, feed_dir: str) -> DataFrame:
        return build_silver(Run.start(spark, feed_dir, f"silver-{table}"), table)
    job.__name__ = f"silver_{table}"
    job.__doc__ = f"Build silver.{table} from the landed feeds in ``feed_dir``."
    return job


silver_product_catalog = _job("product_catalog")
silver_inventory_snapshot = _job("inventory_snapshot")
silver_vendor_master = _job("vendor_master")
silver_customers = _job("customers")
silver_orders = _job("orders")
silver_order_items = _job("order_items")
silver_payments = _job("payments")
silver_clickstream = _job("clickstream_logs")
silver_app_events = _job("app_events_logs")
silver_payment_gateway = _job("payment_gateway_logs")
