"""Session settings the library relies on, and where a run keeps its tables.

Every time in this library is UTC, so a job pins the session time zone
before it plans anything. Tables are written under a shared folder: the
one the cluster names in ``spark.checkpoint.dir``, else the session's
warehouse folder. Each run takes a fresh sub-folder, so two runs never
overwrite each other's files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

RUN_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task writes two folders at a time, such as valid and rejected rows, without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes (UTC time, adaptive execution, unsorted writes)."""
    for key, value in RUN_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables of this session.

    ``spark.checkpoint.dir`` wins; without it the warehouse folder is used
    and also registered as the checkpoint folder, so ``checkpoint()`` works.
    On a cluster that folder must not be local to each machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_strata"
        if not spark.sparkContext.master.startswith("local") and root.startswith(("file:", "/")):
            raise ValueError(f"{root} is local to each machine; set spark.checkpoint.dir to a folder that all of them share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one run's tables under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_clock() -> dt.datetime:
    """The instant a run starts; stamped on every row the run writes."""
    return dt.datetime.now(dt.timezone.utc)
