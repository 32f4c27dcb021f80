"""Prepare training batches from raw documents by filtering, deduplicating and packing them.

Each stage consumes the previous stage's output. Both filters are trained on the data directory's labelled documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardlake.llm.frames import settle
from wardlake.llm.packing import plan_batches, split_sequences
from wardlake.llm.passages import remove_repeats
from wardlake.llm.quality import drop_low_quality, learn_quality_rules
from wardlake.llm.queries import read_table, train_toxicity_from_dir
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.llm.toxicity import drop_toxic


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the learned decision list."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, rules)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which the classifier detects a toxic passage."""
    return drop_toxic(docs, train_toxicity_from_dir(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and recompute `n_chars`."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its text, length bucket, batch and slot."""
    return plan_batches(split_sequences(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
