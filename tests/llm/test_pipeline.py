"""The corpus pipeline keeps clean documents whole and encodes them."""

from __future__ import annotations

import random

import corpus_pipeline
from creditlab.llm import byte_pairs
from creditlab.llm.batches import tokenizer_file
from rows import SCHEMA, sentence


def test_stages_keep_the_columns_and_clean_documents(spark, small_dir):
    first = docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, small_dir)
        assert docs.columns == first.columns
        assert 0 < docs.count() <= before


def test_run_encodes_what_is_left(spark, small_dir):
    content = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = corpus_pipeline.run(spark, small_dir)
    texts = byte_pairs.decode(encoded, content).collect()
    given = {row.doc_id: row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert texts and sum(row.decoded.decode() == given[row.doc_id] for row in texts) > 0.8 * len(texts)


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    draw = random.Random(3)
    a, b, c, d = (sentence(draw, 60) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (None, c), (3, d)]
    docs = spark.createDataFrame([(key, text, "en", "made", len(text)) for key, text in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row.text, row.doc_id) for row in kept.collect()) == sorted([(a, 1), (b, None), (c, 3), (d, 3)])
