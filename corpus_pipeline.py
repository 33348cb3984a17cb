"""From raw documents to a tokenised training mix, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all that the one before
it kept, and is written to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, common, exact_dedup, jobs, mixing, quality, simhash


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = jobs.quality_model(docs, common.table(spark, folder, "labels"))
    return quality.keep_good(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    common.prepare(spark)
    return exact_dedup.drop_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    common.prepare(spark)
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    common.prepare(spark)
    return mixing.mix(docs, weights=(1, 2, 3))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of texts."""
    common.prepare(spark)
    path = jobs.tokenizer_path()
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), path, lexicon=bpe.build_lexicon(docs, path))
    return coded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_fingerprints),
    ("source mix", weighted_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents of ``folder``."""
    docs = common.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
