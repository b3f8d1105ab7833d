"""One query per operator, each over its whole table.

Every function takes (spark, root), where ``root`` is the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.llm.decontaminate import benchmark_overlap
from pairwatch.llm.filter_audit import audit_filters
from pairwatch.llm.language import identify_languages, learn_languages
from pairwatch.llm.line_dedup import repeated_lines
from pairwatch.llm.merkle import compare_with_edits
from pairwatch.llm.mixing import mix_sources
from pairwatch.llm.near_dedup import near_duplicates
from pairwatch.llm.packing import pack_tokens, read_ranks
from pairwatch.llm.quality import learn_quality, score_quality
from pairwatch.llm.ranked_search import rank_documents
from pairwatch.llm.simhash_dedup import simhash_groups
from pairwatch.llm.span_dedup import remove_repeated_spans
from pairwatch.llm.token_counts import count_tokens

GOOD_FROM = 0.3
VOCABULARY = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fixed split of the documents by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates(read_documents(spark, root))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also stands in a benchmark item, and in which ones."""
    found = benchmark_overlap(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines to drop from every document because an earlier line is nearly the same."""
    return repeated_lines(read_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a training mix takes, how often and in what order, with no source taken over twice."""
    return mix_sources(read_documents(spark, root), max_passes=2.0).select(
        "doc_id", "source", "mix_weight", "mix_pass", "mix_order"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_documents(spark, root)
    model = learn_languages(documents.where(_fold(3) != 1))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "ambiguous"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    return count_tokens(read_documents(spark, root), read_ranks(_vocabulary()))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, and how alike they are."""
    compared = compare_with_edits(read_documents(spark, root))
    return compared.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "changed"
    )


def repeated_span_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 13-word sequences that earlier documents have, as a digest."""
    return remove_repeated_spans(read_documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed training sequences of 2,048 token ids."""
    return pack_tokens(read_documents(spark, root), _vocabulary(), 2048)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    documents = read_documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(_fold(5) != 0)
    scored = score_quality(documents, learn_quality(documents, labels.select("doc_id", F.col("quality").alias("label"))))
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best-matching documents for every benchmark item."""
    return rank_documents(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), top=20)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes from each language at every step of every order."""
    return audit_filters(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def simhash_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document, as hex digits, and its group of close fingerprints."""
    return simhash_groups(read_documents(spark, root)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
