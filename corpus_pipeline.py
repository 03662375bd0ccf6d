"""From raw documents to token ids in five stages.

Each stage is a function of (spark, docs, folder) that works on all rows the
stage before it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.llm import bpe_codec, exact_dedup, language_id, mixing, near_dedup
from feedyard.llm.frames import table, tokenizer_file
from feedyard.session import scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a recognisable language and fill in missing language codes."""
    return language_id.in_known_language(docs, language_id.learn(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lower the share of poor and hostile texts to its target; no document is repeated."""
    return mixing.mixed(docs, mixing.domain_labels(spark, folder), mixing.TARGETS, whole_domain="sound")


def token_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    return bpe_codec.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("mixing to target weights", target_mixture),
    ("token encoding", token_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written and read again."""
    docs, written = table(spark, folder, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
