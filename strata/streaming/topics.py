"""Routing of change messages from a topic stream to per-source folders.

A message is ``(topic, value)``; its source is the topic's last dot
segment. Tombstones (NULL values) and topics of no known source are
dropped. Values are decoded as JSON; text that does not parse is kept
whole in ``rescued`` instead of stopping the stream. Messages land under
``<out>/source=<source>/`` through the file sink, whose commit log makes
a restart resume after the last committed offset without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE = "op string, source struct<lsn bigint>, _corrupt string"


def route(messages: DataFrame, sources: list[str]) -> DataFrame:
    """``(source, op, lsn, rescued, value)`` for every routable message."""
    source = F.substring_index(F.col("topic"), ".", -1)
    decoded = F.from_json(F.col("value"), ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt",
                                                      "mode": "PERMISSIVE"})
    kept = messages.where(F.col("value").isNotNull()).withColumn("source", source) \
        .where(F.col("source").isin(*sources))
    parsed = kept.withColumn("_m", decoded)
    return parsed.select("source", F.col("_m.op").alias("op"), F.col("_m.source.lsn").alias("lsn"),
                         F.col("_m._corrupt").alias("rescued"), "value")


def run_routing(messages: DataFrame, sources: list[str], out: str, checkpoint: str) -> None:
    """Route a message stream into ``out``, partitioned by source, and stop."""
    query = (route(messages, sources).writeStream.format("parquet")
             .partitionBy("source")
             .option("path", out)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
