"""Layered table store on plain Parquet: bronze, silver, gold, governance.

A table name is ``layer.table``. Three write shapes cover every job:

* ``overwrite`` writes a complete new version folder ``v=<n>`` next to the
  old ones. Its statistics file comes last and commits it; readers pick the
  highest committed version, so the swap is atomic for readers and a table
  can be rebuilt from its own current version.
* ``append`` adds files to one folder; the table is created with a fixed
  schema on first use.
* ``replace_slice`` overwrites one static partition folder of a
  partitioned table, e.g. one ``(table_name, pipeline_stage)`` slice of the
  quarantine. Writing an empty slice clears stale rows.
* ``replace_parts`` writes a new version that holds only some numbered parts
  anew and shares the files of all others with earlier versions.

Old versions are left in place for readers still using them, until ``expire``
or ``drop_replaced`` deletes them. The statistics of a version are gathered while it is written
(``observe``); they hold its row count and the run's clock.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import session

_VERSION = re.compile(r"^v=(\d+)$")
#: The column that numbers the parts of a table written by ``replace_parts``.
PART = "_part"


class TableMissing(Exception):
    """Raised when a job reads a table that no job has written."""


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as Hadoop sees it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _read_text(spark: SparkSession, fs, path) -> str:
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = filesystem(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


class Version(NamedTuple):
    """One stored version of a table."""

    number: int
    written_at: dt.datetime
    rows: int


@dataclass
class Lake:
    """Tables of one run under ``root``, stamped with the run's clock."""

    spark: SparkSession
    root: str
    clock: dt.datetime = field(default_factory=session.run_clock)
    #: Called with the name of each table of which a version was committed.
    committed: Callable[[str], None] | None = None
    #: Folders of tables that this run wrote; no others are ever removed.
    own: set[str] = field(default_factory=set)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Lake":
        session.prepare(spark)
        return cls(spark, session.new_run_root(spark, label))

    def location(self, name: str) -> str:
        layer, table = name.split(".", 1)
        return f"{self.root}/{layer}/{table}"

    # -- versioned tables -------------------------------------------------
    def _versions(self, name: str) -> list[int]:
        loc = self.location(name)
        found = []
        for child in _children(self.spark, loc):
            match = _VERSION.match(child)
            if match and _exists(self.spark, f"{loc}/{child}/_STATS"):
                found.append(int(match.group(1)))
        return sorted(found)

    def overwrite(self, df: DataFrame, name: str, *,
                  partition_by: list[str] | None = None,
                  stats: dict[str, Column] | None = None,
                  before_commit: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back.

        ``stats`` are extra aggregates computed while writing (no second
        pass); the row count is always recorded. ``before_commit`` gets the
        written rows; if it fails, the version stays invisible.
        """
        target = self._next_version(name)
        observation = Observation(f"write-{uuid.uuid4().hex}")
        measures = {"rows": F.count(F.lit(1)), **(stats or {})}
        observed = df.observe(observation, *[c.alias(k) for k, c in measures.items()])
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        values = {k: (int(v) if v is not None else None) for k, v in observation.get.items()}
        if before_commit is not None:
            before_commit(self.spark.read.parquet(target))
        return self._commit(name, target, values)

    def _next_version(self, name: str) -> str:
        versions = _children(self.spark, self.location(name))
        taken = [int(m.group(1)) for m in map(_VERSION.match, versions) if m]
        return f"{self.location(name)}/v={max(taken, default=0) + 1:08d}"

    def _commit(self, name: str, target: str, stats: dict) -> DataFrame:
        _write_text(self.spark, f"{target}/_STATS", json.dumps(stats | {"written_at": int(self.clock.timestamp() * 1_000_000)}))
        self.own.add(target)
        if self.committed is not None:
            self.committed(name)
        return self.table(name)

    def versions(self, name: str) -> list[Version]:
        """All committed versions of a table that are still stored, oldest first."""
        found = []
        for number in self._versions(name):
            fs, path = filesystem(self.spark, f"{self.location(name)}/v={number:08d}/_STATS")
            stats = json.loads(_read_text(self.spark, fs, path))
            at = stats.get("written_at", fs.getFileStatus(path).getModificationTime() * 1000)
            found.append(Version(number, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=at), stats["rows"]))
        return found

    def expire(self, name: str, keep: dt.timedelta) -> list[tuple[Version, str]]:
        """Delete versions that were replaced more than ``keep`` before the run's clock.

        Tells of each version whether it is ``current``, ``kept``, ``deleted`` or, if
        another run wrote it, ``expired``: its folder is left to whoever manages the
        storage. A version that shares files with one that stays is kept as well.
        """
        versions = self.versions(name)
        stay = [v.number for v, after in zip(versions, [*versions[1:], None]) if after is None or self.clock - after.written_at <= keep]
        shared = {number for v in stay for number, _ in self.parts(name, v).values()}
        states = []
        for version, after in zip(versions, [*versions[1:], None]):
            folder = f"{self.location(name)}/v={version.number:08d}"
            if after is None or version.number in stay or version.number in shared:
                state = "kept" if after else "current"
            elif folder not in self.own:
                state = "expired"
            else:
                fs, path = filesystem(self.spark, folder)
                fs.delete(filesystem(self.spark, f"{folder}/_STATS")[1], False)  # no reader starts on it from here on
                fs.delete(path, True)
                state = "deleted"
            states.append((version, state))
        return states

    def drop_replaced(self, name: str) -> list[str]:
        """Delete everything stored of a versioned table but its current version, also
        what was replaced just now and the folder it was appended to before it had
        versions. Returns the folders that remain because another run wrote them."""
        self.expire(name, dt.timedelta(microseconds=-1))
        location, current = self.location(name), self.current_location(name)
        appended = f"{location}/data"
        if appended in self.own and current != appended:
            fs, path = filesystem(self.spark, appended)
            fs.delete(path, True)
        shared = {f"v={version:08d}" for version, _ in self.parts(name).values()}
        stored = [c for c in _children(self.spark, location) if (c == "data" or _VERSION.match(c)) and c not in shared]
        return [f"{location}/{child}" for child in stored if f"{location}/{child}" != current]

    def stats(self, name: str) -> dict[str, int] | None:
        """Statistics recorded when the current version was written."""
        loc = self.current_location(name)
        if loc is None or not _VERSION.match(loc.rsplit("/", 1)[-1]):
            return None
        fs, path = filesystem(self.spark, f"{loc}/_STATS")
        if not fs.exists(path):
            return None
        return json.loads(_read_text(self.spark, fs, path))

    def current_location(self, name: str) -> str | None:
        versions = self._versions(name)
        if versions:
            return f"{self.location(name)}/v={versions[-1]:08d}"
        data = f"{self.location(name)}/data"
        if _exists(self.spark, data):
            return data
        partitioned = self.location(name)
        if _exists(self.spark, f"{partitioned}/_PARTITIONED"):
            return partitioned
        return None

    def exists(self, name: str) -> bool:
        return self.current_location(name) is not None

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current version of a table; ``TableMissing`` if absent."""
        loc = self.current_location(name)
        if loc is None:
            raise TableMissing(f"table or view not found: {name}")
        if self.parts(name):
            return self.part_rows(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(loc)

    # -- versioned tables in numbered parts ---------------------------------
    def parts(self, name: str, version: int | None = None) -> dict[int, tuple[int, int]]:
        """Each part of a version (by default the current one): the version that
        wrote its files, and its rows. Empty for tables that are not in parts."""
        if version is None:
            stats = self.stats(name)
        else:
            fs, path = filesystem(self.spark, f"{self.location(name)}/v={version:08d}/_STATS")
            stats = json.loads(_read_text(self.spark, fs, path))
        return {int(part): tuple(held) for part, held in (stats or {}).get("parts", {}).items()}

    def part_folders(self, name: str, only: set[int] | None = None) -> list[str]:
        """The folders of the current version's parts, one pattern for each
        version that wrote some of them."""
        by_version: dict[int, list[str]] = {}
        for part, (version, _) in sorted(self.parts(name).items()):
            if only is None or part in only:
                by_version.setdefault(version, []).append(str(part))
        return [f"{self.location(name)}/v={version:08d}/{PART}={{{','.join(parts)}}}" for version, parts in by_version.items()]

    def part_rows(self, name: str, only: set[int] | None = None) -> DataFrame:
        """The rows of some parts, by default of all; no other file is opened."""
        schema = StructType.fromJson(self.stats(name)["schema"])
        folders = self.part_folders(name, only)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace_parts(self, df: DataFrame, name: str, replaced: set[int] | None = None, notes: dict | None = None,
                      before_commit: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Write the next version of ``name``: in the parts ``replaced`` (by default
        all) it holds the rows of ``df``, elsewhere those of the current version,
        whose files stay where they are.

        ``df`` numbers its parts in the column :data:`PART`, which is not stored as
        one. ``notes`` are kept with the version's statistics. ``before_commit`` is
        as in ``overwrite``.
        """
        kept = {} if replaced is None else {part: held for part, held in self.parts(name).items() if part not in replaced}
        target = self._next_version(name)
        number = int(target.rsplit("=", 1)[-1])
        # whole parts in few files, but a very large part in several
        df.hint("rebalance", F.col(PART)).write.mode("errorifexists").partitionBy(PART).parquet(target)
        written = self.spark.read.schema(df.schema).parquet(target)
        held = {row[PART]: (number, row["count"]) for row in written.groupBy(PART).count().collect()}
        if not kept and not held:  # files to read an empty table from
            self.spark.createDataFrame([], df.drop(PART).schema).write.parquet(f"{target}/{PART}=0")
            held = {0: (number, 0)}
        if before_commit is not None:
            before_commit(written)
        parts = kept | held
        return self._commit(name, target, {**(notes or {}), "rows": sum(rows for _, rows in parts.values()), "parts": parts,
                                           "schema": df.drop(PART).schema.jsonValue()})

    # -- append-only tables -----------------------------------------------
    def create_if_absent(self, name: str, schema: StructType) -> None:
        data = f"{self.location(name)}/data"
        if not _exists(self.spark, data):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(data)

    def append(self, df: DataFrame, name: str, schema: StructType) -> DataFrame:
        """Append rows in the table's fixed schema, creating it if absent."""
        self.create_if_absent(name, schema)
        df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]) \
            .write.mode("append").parquet(f"{self.location(name)}/data")
        return self.table(name, schema)

    # -- partitioned tables with replaceable slices -------------------------
    def ensure_partitioned(self, name: str) -> None:
        """Mark ``name`` as a partitioned table (created empty if absent)."""
        fs, marker = filesystem(self.spark, f"{self.location(name)}/_PARTITIONED")
        if not fs.exists(marker):
            fs.mkdirs(marker.getParent())
            fs.createNewFile(marker)

    def replace_slice(self, df: DataFrame, name: str, slice_values: dict[str, str],
                      schema: StructType) -> None:
        """Overwrite one static partition of ``name`` with ``df``.

        ``schema`` is the table schema; the slice columns are left out of the
        files and carried by the folder names.
        """
        loc = self.location(name)
        self.ensure_partitioned(name)
        sub = "/".join(f"{k}={v}" for k, v in slice_values.items())
        data_fields = [f for f in schema.fields if f.name not in slice_values]
        observation = Observation(f"slice-{uuid.uuid4().hex}")
        rows = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in data_fields]) \
            .observe(observation, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("overwrite").parquet(f"{loc}/{sub}")
        _write_text(self.spark, f"{loc}/{sub}/_STATS", json.dumps({"rows": int(observation.get["rows"])}))

    def slice_stats(self, name: str, slice_values: dict[str, str]) -> dict[str, int] | None:
        """Statistics recorded when a slice was last replaced."""
        sub = "/".join(f"{k}={v}" for k, v in slice_values.items())
        fs, path = filesystem(self.spark, f"{self.location(name)}/{sub}/_STATS")
        return json.loads(_read_text(self.spark, fs, path)) if fs.exists(path) else None

    def partitioned(self, name: str, schema: StructType) -> DataFrame:
        """Read a partitioned table; an absent table reads as empty."""
        loc = self.location(name)
        if not _exists(self.spark, f"{loc}/_PARTITIONED"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(loc).select(*schema.fieldNames())
