"""Readers for raw landing folders: CSV with a header, multi-line JSON,
and text logs, each as an incremental file stream.

Every reader adds ``source_file_name`` (the file's full path) and
``landed_at`` (its modification time) from the file metadata, so bronze
rows can be traced to the file that delivered them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RESCUED = "_rescued_data"


def _with_file(df: DataFrame) -> DataFrame:
    return (df.withColumn("source_file_name", F.col("_metadata.file_path"))
              .withColumn("landed_at", F.col("_metadata.file_modification_time")))


def header_schema(spark: SparkSession, folder: str) -> StructType:
    """All-string schema from the header of the folder's CSV files.

    Header names are stripped of surrounding spaces; a column for content
    that does not fit the header is added at the end.
    """
    first = spark.read.option("header", True).option("recursiveFileLookup", True).csv(folder).columns
    return StructType([StructField(c.strip(), StringType()) for c in first]
                      + [StructField(RESCUED, StringType())])


def csv_stream(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """CSV files with a header, every column as text.

    Header names may be padded with spaces; quoted fields follow RFC 4180 (a
    quote inside is doubled, line breaks are kept); files in sub-folders are
    read too. A ragged line keeps its raw text in ``_rescued_data`` (Spark's
    corrupt record column under PERMISSIVE mode); other lines leave it NULL.
    Columns are taken by position, so a file whose header has the same names in
    another order stops the load instead of filling the wrong columns.
    """
    schema = schema or header_schema(spark, folder)
    names = [name for name in schema.fieldNames() if name != RESCUED]
    line = F.array(*[F.trim(F.coalesce(F.col(f"`{name}`"), F.lit(""))) for name in names])
    header = F.array(*[F.lit(name) for name in names])
    moved = F.array_sort(line) == F.array_sort(header)
    complaint = F.concat(F.lit("columns in another order in "), F.col("_metadata.file_path"))
    stream = (spark.readStream.schema(schema)
              .option("multiLine", True)
              .option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", RESCUED)
              .option("escape", '"')
              .option("recursiveFileLookup", True)
              .csv(folder))
    return _with_file(stream.where(F.when(line == header, False).when(moved, F.raise_error(complaint).cast("boolean"))
                                   .otherwise(True)))


def infer_json_schema(spark: SparkSession, folder: str) -> StructType:
    """Schema of multi-line JSON files (an array file yields one row per element)."""
    return spark.read.option("multiLine", True).option("recursiveFileLookup", True).json(folder).schema


def store_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Keep an inferred schema so later runs read with the same one."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1) \
        .write.mode("overwrite").text(path)


def load_schema(spark: SparkSession, path: str) -> StructType | None:
    try:
        text = spark.read.text(path).first()
    except Exception:
        return None
    return StructType.fromJson(json.loads(text[0])) if text else None


def json_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Multi-line JSON files with a fixed schema."""
    stream = (spark.readStream.schema(schema).option("multiLine", True)
              .option("recursiveFileLookup", True).json(folder))
    return _with_file(stream)


def json_records_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Multi-line JSON files, objects or arrays of them, typed by a stored schema.

    What the schema has no place for is kept as a JSON object in ``_rescued_data``:
    fields that are new since it was stored, and values that do not fit the type of
    their column, which is then NULL. Fields inside nested objects are typed, not
    compared; a new one there is left out.
    """
    whole = (spark.readStream.schema("content variant").option("singleVariantColumn", "content").option("multiLine", True)
             .option("recursiveFileLookup", True).json(folder))
    records = F.coalesce(F.try_variant_get("content", "$", "array<variant>"), F.array("content"))
    rows = _with_file(whole.withColumn("record", F.explode(records))).drop("content")
    fields = [f for f in schema.fields if f.name != RESCUED]
    typed = {f.name: F.try_variant_get("record", f"$['{f.name}']", f.dataType.simpleString()) for f in fields}
    held = F.map_filter(F.expr("try_variant_get(record, '$', 'map<string,variant>')"), lambda _, value: ~F.is_variant_null(value))
    unfit = F.array(*[F.when(value.isNull(), F.lit(name)) for name, value in typed.items()])
    rest = F.map_filter(held, lambda name, _: ~name.isin(*typed) | F.coalesce(F.array_contains(F.array_compact(unfit), name), F.lit(False)))
    return rows.select(*[value.alias(name) for name, value in typed.items()],
                       F.when(F.size(rest) > 0, F.to_json(rest)).alias(RESCUED), "source_file_name", "landed_at")


def text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line, the line in ``value``."""
    return _with_file(spark.readStream.text(folder))
