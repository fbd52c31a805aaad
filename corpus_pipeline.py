"""Turns raw documents into token ids for training: filter, deduplicate, decontaminate, mask, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from creditlab.llm import byte_pairs, decontamination, quality_rules, secrets, simhash
from creditlab.llm.batches import tokenizer_file
from creditlab.session import new_work_dir
from creditlab.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least key.

    Rows are told apart by a number of their own, so of rows with one key only the first stays. Null
    keys come last.
    """
    folder = new_work_dir(spark, "numbered")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    docs.select(order.alias("row"), F.struct("*").alias("document")).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = simhash.near_duplicates(numbered.select("row", "document.text"), shingle=4, max_bits=4, key="row")
    kept = groups.where(F.col("row") == F.col("component_id")).select("row.number")
    return numbered.join(kept, F.col("row.number") == F.col("number"), "left_semi").select("document.*")


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    cleaned = decontamination.remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_pairs.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("secrets", masked_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written to the shared folder and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
