"""Connected components of links that never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from creditlab.session import new_work_dir, stored

# Far beyond need: the number of rounds grows with the logarithm of the longest chain of links.
MAX_ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of `links` (columns `a` and `b`): the node and the least node it is linked with.

    Each round points every neighbour of a node at the least one, first its larger neighbours, then
    its smaller ones, until all components are stars. Both steps keep at most as many links as there
    were. Minima are aggregated and written before they are joined with the links, so that Spark can
    split the links of a node with very many. Each round is written to the shared folder, so a lost
    executor costs one round at most. Nodes with a null are ignored; an empty table gives an empty one.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def written(pairs: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        pairs.write.parquet(f"{folder}/{name}")
        table = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/{name}")
        mark = table.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))"), F.sum((F.col("b") == F.col("a")).cast("int")))
        return table, tuple(mark.first())

    start = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, mark = written(start.where("a <> b").distinct(), "0")
    for turn in range(1, MAX_ROUNDS):
        if not mark[0]:
            break
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("low")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        stars, new_mark = written(small, str(turn))
        if new_mark == mark:
            break
        mark = new_mark
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
