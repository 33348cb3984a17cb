"""A run: the landed feeds it reads, the tables it writes, its clock.

Jobs take a ``Run`` and read their inputs through it: bronze from the
bronze table when a load has written one, else straight from the landed
feed (bronze is a faithful copy of it); silver and gold from the tables
earlier jobs of the same run wrote. ``ensure`` builds a missing upstream
table once, so a job can be run on its own or as part of the daily run.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strata import session
from strata.operators import quality
from strata.sources import catalog, feeds
from strata.sources.lake import Lake, TableMissing

RULES_TABLE = "governance.data_quality_rules"
QUARANTINE_TABLE = "governance.quarantine_records"


@dataclass
class Run:
    spark: SparkSession
    feeds: str
    lake: Lake
    builders: dict[str, Callable[["Run"], DataFrame]] = field(default_factory=dict)
    #: When the job of each table began and ended in this run.
    times: dict[str, tuple[dt.datetime, dt.datetime]] = field(default_factory=dict)
    #: Error text of each table whose job failed in this run.
    errors: dict[str, str] = field(default_factory=dict)
    _rules: dict[str, list] = field(default_factory=dict)
    _lock: threading.Lock = field(default_factory=threading.Lock)

    @classmethod
    def start(cls, spark: SparkSession, feed_dir: str, label: str = "run") -> "Run":
        """A run on a fresh lake, or on the one a ``Run`` given as ``feed_dir`` holds."""
        if isinstance(feed_dir, Run):
            return feed_dir
        return cls(spark, feed_dir, Lake.fresh(spark, label))

    @classmethod
    def on(cls, spark: SparkSession, feed_dir: str, lake_root: str) -> "Run":
        """A run on the existing lake at ``lake_root``. Any job takes it in place
        of its feed folder and then reads the tables that are there. Each table it
        writes can be read as ``layer.table`` in SQL."""
        run = cls(spark, feed_dir, Lake(session.prepare(spark), lake_root))
        run.lake.committed = lambda name: catalog.publish(run.lake, name)
        return run

    def name_tables(self) -> list[str]:
        """Make all tables of the lake readable as ``layer.table`` in SQL, also those
        that earlier runs wrote; new versions replace them from then on."""
        self.lake.committed = lambda name: catalog.publish(self.lake, name)
        return catalog.publish_all(self.lake)

    @property
    def clock(self) -> dt.datetime:
        return self.lake.clock

    def feed(self, table: str) -> DataFrame:
        return feeds.read_feed(self.spark, self.feeds, table)

    def bronze(self, source: str) -> DataFrame:
        name = f"bronze.{source}"
        if self.lake.exists(name):
            return self.lake.table(name)
        return feeds.bronze_from_feed(self.spark, self.feeds, source, self.clock)

    def rules(self) -> DataFrame:
        """The rules table if a load wrote one, else the typed rule feed."""
        if self.lake.exists(RULES_TABLE):
            return self.lake.table(RULES_TABLE)
        return quality.load_rules(self.feed("quality_rules"), self.clock)

    def change_rules(self, rules: DataFrame) -> None:
        """Store ``rules`` as the rules table; later jobs of this run follow them."""
        self.lake.overwrite(rules, RULES_TABLE)
        with self._lock:
            self._rules.clear()

    def rule_sets(self) -> dict[str, list]:
        """Enabled rules of every table, collected once per run (metadata)."""
        from strata.functions import rules as R
        with self._lock:
            if not self._rules:
                grouped: dict[str, list] = {}
                for rule in R.rules_for_table(self.rules(), None):
                    grouped.setdefault(rule.table_name, []).append(rule)
                self._rules.update(grouped)
                self._rules.setdefault("", [])
            return self._rules

    def quarantine(self) -> DataFrame:
        return self.lake.partitioned(QUARANTINE_TABLE, quality.QUARANTINE_SCHEMA)

    def table(self, name: str) -> DataFrame:
        """A silver or gold table, built by its job first if the lake lacks it.

        A table whose job failed in this run counts as missing, so that jobs
        that need it fail too instead of reading an older version.
        """
        if name in self.errors:
            raise TableMissing(self.errors[name])
        if not self.lake.exists(name):
            build = self.builders.get(name)
            if build is None:
                from strata.plans import registry
                build = registry.builder(name)
            build(self)
        df = self.lake.table(name)
        if quality.VALID in df.columns:
            df = df.where(quality.written_valid()).drop(quality.VALID)
        return df
