"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and writes its own result, so a
failed run can go on from the last whole stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.llm.components import keep
from pairwatch.llm.decontaminate import benchmark_overlap
from pairwatch.llm.language import UNKNOWN, identify_languages, learn_languages
from pairwatch.llm.mixing import mix_sources
from pairwatch.llm.near_dedup import near_duplicates
from pairwatch.llm.packing import pack_tokens
from pairwatch.llm.queries import VOCABULARY, read_documents


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and fill in the language of those that lack one."""
    known = identify_languages(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to one and a half times a source, so that large ones weigh less."""
    return mix_sources(docs, max_passes=1.5).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids, packed into sequences of 2,048."""
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), 2048)


STAGES = [
    ("identify languages", identify),
    ("remove near duplicates", deduplicate),
    ("remove benchmark passages", decontaminate),
    ("mix sources", mix),
    ("pack token ids", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``, after all stages."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
