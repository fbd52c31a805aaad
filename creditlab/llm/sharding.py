"""Deals documents into shuffled shards of training data with a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets that fit in memory; the second shuffles
each bucket by itself (Spark's `shuffle` draws as Fisher and Yates do) and writes it. A shard is a
row of buckets, so no task ever holds a whole shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from creditlab.session import new_work_dir

# Bytes of text that a bucket should hold.
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the highest hash of key, seed and shard.

    Only the key and the number of shards decide. With one more shard, rows move into the new one
    or stay.
    """
    chances = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(i)).alias("chance"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.greatest(*chances)["shard"] if shards > 1 else F.lit(0)


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text and 8 for the key; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def write_shards(
    docs: DataFrame, shards: int, path: str | None = None, seed: int = 42, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write all records, shuffled, below `path` (else the shared folder), and return them as read back.

    Columns: `record` with all columns of the document, `shard`, `bucket` and `place`, the record's
    position in its bucket. Records with one key share a shard, null keys too. Rows are dealt to its
    buckets by their place in `docs`, so that exact repeats spread as well; `docs` must therefore give
    its rows in the same order when a part is read again, as tables of files do.
    """
    path = path or f"{new_work_dir(docs.sparkSession, 'shards')}/records"
    sizes = docs.groupBy(shard_of(F.col(key), shards, seed).alias("shard")).agg(F.sum(record_size(F.col(text))).alias("size"))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    buckets = max(1, -(-largest // BUCKET_BYTES))
    record = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    dealt = docs.select(
        record.alias("record"),
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).cast("int").alias("bucket"),
    )
    # As many tasks as buckets: whatever the session's number of partitions, a task holds one or a few.
    apart = dealt.repartition(shards * buckets, "shard", "bucket")
    gathered = apart.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
    shuffled = gathered.select("shard", "bucket", F.expr(f"shuffle(records, {int(seed)})").alias("records"))
    placed = shuffled.select("shard", "bucket", F.posexplode("records").alias("place", "record"))
    placed.write.parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """The written records with `slot`, their position in the shard: gapless from 0, bucket by bucket."""
    sizes = written.groupBy("shard", "bucket").agg(F.count("place").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    return written.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place")).drop("start")
