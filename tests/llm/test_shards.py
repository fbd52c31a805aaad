"""Shards hold every record once, in a shuffled order without gaps."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from creditlab.llm import sharding
from rows import documents, odd_texts, sentence


def test_every_record_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 20_000)  # several buckets in each shard
    draw = random.Random(10)
    texts = [*odd_texts(), *(sentence(draw, 50) for _ in range(600))]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 9"))  # a repeated row
    written = sharding.write_shards(docs, 4)
    rows = sharding.with_slots(written).selectExpr("record.doc_id", "record.text", "shard", "bucket", "slot").collect()
    assert sorted((row.doc_id, row.text or "") for row in rows) == sorted([*((i, t or "") for i, t in enumerate(texts)), (9, texts[9])])
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append((row.slot, row.doc_id))
    assert len({row.bucket for row in rows}) > 1
    for each in slots.values():
        each.sort()
        assert [slot for slot, _ in each] == list(range(len(each)))
        assert [key for _, key in each] != sorted(key for _, key in each)


def test_a_row_repeated_very_often_spreads_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 20_000)
    draw = random.Random(11)
    docs = documents(spark, [sentence(draw, 50) for _ in range(600)])
    docs = docs.union(docs.where("doc_id = 9").crossJoin(spark.range(600).select()))
    written = sharding.write_shards(docs, 4)
    sizes = written.groupBy("shard", "bucket").agg(F.sum(sharding.record_size(F.col("record.text"))).alias("size")).collect()
    assert written.count() == 1_200
    assert max(row.size for row in sizes) < 2 * sharding.BUCKET_BYTES


def test_few_partitions_do_not_gather_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 2_000)
    draw = random.Random(12)
    written = sharding.write_shards(documents(spark, [sentence(draw, 50) for _ in range(3_000)]), 4)
    buckets = written.select("shard", "bucket", F.input_file_name().alias("file")).distinct()  # a task writes one file
    assert buckets.count() > 300
    assert buckets.groupBy("file").count().agg(F.max("count")).first()[0] <= 8


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5_000).select("id", sharding.shard_of("id", 6, 1).alias("old"), sharding.shard_of("id", 7, 1).alias("new"))
    rows = keys.collect()
    assert all(row.old == row.new or row.new == 6 for row in rows)
    assert 500 < sum(row.new == 6 for row in rows) < 950


def test_empty_table(spark):
    assert sharding.with_slots(sharding.write_shards(documents(spark, ["x"]).where("false"), 3)).count() == 0
