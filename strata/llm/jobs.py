"""The operators applied to whole landed tables, as ``(spark, folder)`` jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (alignment, bpe, common, exact_dedup, license_scan, line_dedup, mixing, quality, repeats, resampling,
                        simhash, url_filter)


#: Hosts and paths with the verdict for their pages.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Phrases whose places are reported.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """A model of ``labels.quality``, learned without the held-out documents."""
    return quality.train(docs, labels.where(~held_out(F.col("doc_id"))), F.col("quality"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its equal texts, the size of
    that group and the digest of the normalised text."""
    documents = common.table(spark, folder, "documents")
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    return exact_dedup.duplicate_groups(documents, carry={"text_sha256": digest}).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its size in words and how many of them the mix takes;
    sources weigh 1, 2, 3 in turn and share the size of the whole corpus."""
    documents = common.table(spark, folder, "documents")
    planned = mixing.with_copies(documents, weights=(1, 2, 3), keep=["doc_id"])
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its SimHash over four-word shingles and the smallest
    id it is linked with by steps of at most four differing bits."""
    return simhash.near_duplicates(common.table(spark, folder, "documents"), shingle=4, distance=4)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the text they give."""
    documents = common.table(spark, folder, "documents").select("doc_id", "text")
    path = tokenizer_path()
    coded = bpe.encode(documents, path, lexicon=bpe.build_lexicon(documents, path))
    ids = F.trim(F.to_json("token_ids"), F.lit("[]"))
    return bpe.decode(coded, path).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = common.table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and the label it predicts."""
    documents = common.table(spark, folder, "documents")
    model = quality_model(documents, common.table(spark, folder, "labels"))
    return quality.score(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents carry licence phrases, and all licences found in them."""
    found = license_scan.scan_licenses(common.table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("places", lambda p: p["phrase"].isin(*BASE_PHRASES))
    labels = F.create_map(*[F.lit(x) for pair in license_scan.NOTICES.items() for x in pair])

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    named = F.transform("places", lambda p: labels[p["phrase"]])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"), joined(F.transform(base, lambda p: labels[p["phrase"]])).alias("base_labels"),
        joined(F.concat(named, "tagged")).alias("labels"), "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every span of a document that an earlier one also holds, and which one that is."""
    return repeats.repeated_spans(common.table(spark, folder, "documents"))


def lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that three or more documents share: how
    many lines it had and lost, and the digest of what is left."""
    text = F.coalesce("text", F.lit(""))
    lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    documents = common.table(spark, folder, "documents").select("doc_id", "text", lines.cast("bigint").alias("n_lines"))
    return line_dedup.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual
    the linked pairs of ids are in the whole corpus."""
    documents = common.table(spark, folder, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.align(documents, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"),
                           carry={"groups_sha256": digest})


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark texts most
    likely, and rank them; all others have no rank."""
    documents = common.table(spark, folder, "documents").select("doc_id", "text")
    return resampling.resample(documents, common.table(spark, folder, "benchmark"), percent=10, min_words=20, seed=2024)
