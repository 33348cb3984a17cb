"""Gold summaries kept up to date by renewing only what new events touch.

A full build reads all events again each day. Here every summary keeps the newest
entry of each order, payment, item, product or customer it is made from, in narrow
rows. New events are compared with these entries; those that are newer replace them,
and the days, products and customers on either side are summed up again.

Entries and summary rows lie in numbered parts, chosen by the hash of the day or id
they count under, so an entry is in the same part as its summary row. Only touched
parts are read for the sums and written again; the files of all others stay.

A summary is committed before its entries. If a refresh fails in between, the next
one finds the same events still newer than the entries and renews the same rows.
Events may therefore come again, in any order or number of steps. How far each feed
was read is kept with the entries; the last hour before is read again, for files
that became visible late. After a change of quality rules everything is built anew,
because old events may then be judged otherwise.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import casts
from strata.operators import quality
from strata.plans import gold
from strata.plans.context import Run
from strata.plans.silver import tagged_rows
from strata.sources.lake import PART

PARTS = 32
OVERLAP = dt.timedelta(hours=1)
#: What an entry starts with: its kind and key, and what makes it newer than another.
ENTRY = ["kind", "key", "at", "file", "deleted"]


@dataclass(frozen=True)
class Source:
    """Entries made from the valid rows of a silver table."""

    table: str
    key: str
    columns: dict[str, Column]

    def entries(self, rows: DataFrame) -> DataFrame:
        """Changes are ordered by their log position, snapshot rows by their file's arrival."""
        changes = "cdc_lsn" in rows.columns
        at = F.col("cdc_lsn") if changes else F.unix_micros(F.col("landed_at").cast("timestamp"))
        entry = [F.lit(self.table), F.col(self.key).cast("bigint"), at.cast("bigint"),
                 F.lit("") if changes else F.col("source_file_name"), F.col("is_deleted") if changes else F.lit(False)]
        return (rows.select(*[c.alias(name) for name, c in zip(ENTRY, entry)], *[c.alias(name) for name, c in self.columns.items()])
                .where(F.col("key").isNotNull() & F.col("at").isNotNull()))


@dataclass(frozen=True)
class Summary:
    """A gold summary: its key, what it is made from, and how live entries add up."""

    name: str
    keys: tuple[str, ...]
    sources: tuple[Source, ...]
    build: Callable[[DataFrame], DataFrame]


def _same(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}


def _of(entries: DataFrame, table: str) -> DataFrame:
    return entries.where(F.col("kind") == table)


def summaries() -> list[Summary]:
    ordered, paid = casts.micros_ts("order_date_raw"), casts.micros_ts("payment_date_raw")
    return [
        Summary("daily_sales_summary", ("order_day",),
                (Source("orders", "order_id", {"order_day": casts.utc_day(ordered), "order_date": ordered,
                                               **_same("customer_id", "total_amount")}),),
                gold.sales_by_day),
        Summary("payment_failure_summary", ("payment_day", "payment_method"),
                (Source("payments", "payment_id", {"payment_day": casts.utc_day(paid), "payment_date": paid,
                                                   **_same("payment_method", "payment_status", "amount")}),),
                gold.failures_by_day),
        Summary("product_performance_summary", ("product_id",),
                (Source("order_items", "order_item_id", _same("product_id", "order_id", "quantity", "unit_price", "discount_amount")),
                 Source("product_catalog", "product_id", {"product_id": F.col("product_id").cast("bigint"), **_same("product_name", "category")})),
                lambda live: gold.performance_by_product(_of(live, "order_items"), _of(live, "product_catalog"))),
        Summary("customer_360_summary", ("customer_id",),
                (Source("orders", "order_id", {**_same("customer_id", "total_amount"), "order_date": ordered}),
                 Source("customers", "customer_id", _same("customer_id", "first_name", "last_name", "email", "city"))),
                lambda live: gold.orders_by_customer(_of(live, "orders"), _of(live, "customers"))),
    ]


def _landed(run: Run, source: Source, since: int | None, until: dt.datetime | None) -> DataFrame:
    """Valid rows that landed since the last refresh, with the hour before it."""
    rows = tagged_rows(run, source.table, ("landed_at",))
    if since is not None:
        rows = rows.where(F.col("landed_at") >= F.lit(dt.datetime.fromtimestamp(since / 1e6, dt.timezone.utc) - OVERLAP))
    if until is not None:
        rows = rows.where(F.col("landed_at") < F.lit(until))
    return rows.where(F.col(quality.VALID))


def newer_entries(known: DataFrame, fresh: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per kind and key of which ``fresh`` holds a newer entry than ``known``: the
    newest as ``entry``, and as ``before`` the summary keys that the known one has.

    Of equally new entries one that is no delete wins, then the greater row.
    """
    values = [c for c in known.columns if c not in ENTRY]
    named = fresh.select(F.col("kind").alias("_kind"), F.col("key").alias("_key")).distinct()
    met = known.join(named, (F.col("kind") == F.col("_kind")) & (F.col("key") == F.col("_key")), "left_semi")
    both = met.withColumn("_known", F.lit(True)).unionByName(fresh.select(*known.columns).withColumn("_known", F.lit(False)))
    rank = F.struct("at", "file", (~F.col("deleted")).alias("live"), F.struct(*values).alias("values"), "_known")
    newest = both.groupBy("kind", "key").agg(F.max(rank).alias("top"), F.max(F.when(F.col("_known"), F.struct(*keys))).alias("before"))
    entry = F.struct("kind", "key", "top.at", "top.file", (~F.col("top.live")).alias("deleted"), "top.values.*")
    return newest.where(~F.col("top._known")).select(entry.alias("entry"), "before")


def _matching(rows: DataFrame, groups: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """``rows`` that have (``left_semi``) or lack (``left_anti``) their key in ``groups``; nulls are equal."""
    other = groups.select(*[F.col(key).alias(f"_group_{key}") for key in keys])
    return rows.join(other, reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_group_{key}")) for key in keys]), how)


def row_changes(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys`` and ``change`` of each row ADDED, REMOVED or CHANGED between two states of a table."""
    values = F.struct(*[c for c in after.columns if c not in keys])
    both = (before.select(*keys, values.alias("old")).unionByName(after.select(*keys, values.alias("new")), allowMissingColumns=True)
            .groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    change = (F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED")
              .when(~F.col("old").eqNullSafe(F.col("new")), "CHANGED"))
    return both.select(*keys, change.alias("change")).where(F.col("change").isNotNull())


def refresh(run: Run, summary: Summary, until: dt.datetime | None = None, parts: int = PARTS) -> DataFrame:
    """Bring ``gold.<summary>`` up to date with all rows landed before ``until``,
    by default all, and return what changed in it, as ``row_changes`` does."""
    lake, keys = run.lake, summary.keys
    table, state = f"gold.{summary.name}", f"refresh.{summary.name}"
    judged = [run.rule_sets().get(source.table, []) for source in summary.sources]
    rules = hashlib.sha256(repr([sorted(map(repr, group)) for group in judged]).encode()).hexdigest()
    last = lake.stats(state) or {}
    if last.get("rules") != rules or not lake.parts(table):  # new, or written by a full build since
        last = {}
    parts = last.get("number", parts)
    marks = dict(last.get("marks", {}))
    landed = [_landed(run, source, marks.get(source.table), until) for source in summary.sources]
    for source, rows in zip(summary.sources, landed):
        newest = rows.agg(F.unix_micros(F.max("landed_at").cast("timestamp"))).first()[0]
        marks[source.table] = max(filter(None, (newest, marks.get(source.table))), default=None)

    fresh = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [s.entries(rows) for s, rows in zip(summary.sources, landed)])
    known = lake.table(state) if last else run.spark.createDataFrame([], fresh.schema)
    newer = lake.overwrite(newer_entries(known, fresh, keys), f"{state}_newer")
    part = F.pmod(F.hash(keys[0]), F.lit(parts)).alias(PART)
    groups = (newer.select(*[F.col(f"entry.{key}") for key in keys])
              .union(newer.where(F.col("before").isNotNull()).select(*[F.col(f"before.{key}") for key in keys])).distinct())
    touched = {row[0] for row in groups.select(part).distinct().collect()} if last else None  # at most one row a part
    old = lake.part_rows(table, touched) if last else lake.table(table) if lake.exists(table) else None
    if last and not touched:
        return row_changes(old, old, keys)

    entries = newer.select("entry.*")
    if last:
        replaced = entries.select(F.col("kind").alias("_kind"), F.col("key").alias("_key"))
        same = (F.col("kind") == F.col("_kind")) & (F.col("key") == F.col("_key"))
        entries = lake.part_rows(state, touched).join(replaced, same, "left_anti").unionByName(entries)

    def renew(written: DataFrame) -> None:
        live = written.drop(PART).where(~F.col("deleted"))
        if last:
            rows = summary.build(_matching(live, groups, keys, "left_semi"))
            rows = _matching(old, groups, keys, "left_anti").unionByName(rows)
        else:
            rows = summary.build(live)
        lake.replace_parts(rows.withColumn(PART, part), table, touched)

    lake.replace_parts(entries.withColumn(PART, part), state, touched, {"rules": rules, "marks": marks, "number": parts}, renew)
    after = lake.part_rows(table, touched)
    return row_changes(after.limit(0) if old is None else old, after, keys)


def refresh_all(run: Run, until: dt.datetime | None = None, parts: int = PARTS) -> DataFrame:
    """Refresh the four summaries side by side and list every row that changed:
    ``table_name``, its key in ``day``, ``payment_method`` and ``id``, and ``change``."""
    run.rule_sets()
    todo = summaries()
    with ThreadPoolExecutor(max_workers=len(todo)) as pool:
        changes = list(pool.map(lambda summary: refresh(run, summary, until, parts), todo))

    def listed(summary: Summary, rows: DataFrame) -> DataFrame:
        key = {"day" if name.endswith("_day") else "id" if name.endswith("_id") else name: F.col(name) for name in summary.keys}
        return rows.select(F.lit(f"gold.{summary.name}").alias("table_name"),
                           *[key.get(name, F.lit(None)).cast(kind).alias(name)
                             for name, kind in (("day", "date"), ("payment_method", "string"), ("id", "bigint"))], "change")

    return reduce(DataFrame.unionByName, map(listed, todo, changes))


def gold_incremental_refresh(spark, feed_dir: str, since: dt.datetime = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Which summary rows changed through the events that landed since a closing date."""
    run = Run.start(spark, feed_dir, "refresh")
    refresh_all(run, until=since)
    return refresh_all(run)
