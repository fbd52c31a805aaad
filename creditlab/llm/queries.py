"""Jobs over the `documents` and `pages` tables: each applies one operator with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from creditlab.llm import (
    byte_pairs, decontamination, main_text, quality_classifier, quality_rules, repeated_passages, secrets, sharding, simhash,
    token_counts, url_filter, whitening,
)
from creditlab.llm.batches import tokenizer_file
from creditlab.session import new_work_dir
from creditlab.sources.tables import read_table

# Texts with more tokens than a model's shortest context are over the limit.
TOKEN_LIMIT = 512

SHARDS = 24

# Hosts and the starts of paths that are decided by hand.
URL_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    counted = token_counts.token_counts(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the labels, chosen by key, is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = quality_classifier.score_quality(documents(spark, folder), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    found = main_text.extract_main_text(keyed, key="page")
    return found.select("page.*", "text", F.length("text").cast("bigint").alias("n_chars"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, and whether the weighed quality rules keep it."""
    judged = quality_rules.judge_quality(documents(spark, folder), f"{new_work_dir(spark, 'quality')}/measures")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept", "good_chance")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside passages of benchmark items, and which items they come from."""
    found = decontamination.find_contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda total, span: total + span["words"]).cast("bigint")
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them are."""
    found = secrets.find_secrets(documents(spark, folder))
    known = F.filter("spans", lambda x: x["kind"] != "random")
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its address."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES, url_filter.labelled_urls(spark))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the written shards, and where it would with one shard more."""
    written = sharding.write_shards(documents(spark, folder), SHARDS)
    key, text = F.col("record.doc_id"), F.col("record.text")
    digests = written.select(
        "shard", "bucket", "place", key.alias("doc_id"), sharding.record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), sharding.shard_of(key, SHARDS + 1, 42).alias("grown_shard"),
    )
    return sharding.with_slots(digests).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard"
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's values on the 32 leading whitened components."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats in the corpus, and a digest of the rest."""
    found = repeated_passages.without_repeats(documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", removed.cast("bigint").alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
