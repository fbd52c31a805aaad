"""Deep trees over many rows: Spark ML grows the top, and every branch below it grows in a task of its own.

A learner that grows level by level sends the statistics of all nodes of a level from every task. A deep tree has nodes in
proportion to its rows, so that traffic outgrows them. Here only the top levels work that way, until a branch holds about
`BRANCH_ROWS` rows. The rows are then dealt out by branch once, and all further levels need no exchange. A split only
looks at the range of thresholds a value is in, so rows that agree in all ranges are counted first and handled as one. Splits follow
the rules of Spark ML's classification tree: Gini impurity, the same thresholds, the first of equally good splits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.functions.bounded import collect_bounded
from creditlab.operators.tree_depths import leaves_at, node_levels, saved_nodes
from creditlab.session import stored

BRANCH_ROWS = 20_000
MAX_BINS = 32
THRESHOLD_ROWS = 10_000


def thresholds(values: np.ndarray) -> list[float]:
    """At most 31 midpoints between neighbouring values that cut `values` into about equal parts."""
    distinct, counts = np.unique(values, return_counts=True)
    middles, below = (distinct[:-1] + distinct[1:]) / 2, np.cumsum(counts)
    if len(middles) >= MAX_BINS:
        stride, chosen = len(values) / MAX_BINS, []
        for i in range(len(middles)):
            target = stride * (len(chosen) + 1)
            if abs(below[i] - target) < abs(below[i + 1] - target):
                chosen.append(i)
        middles = middles[chosen]
    return middles[np.isfinite(middles)].tolist()


def binning(rows: DataFrame, n: int, seed: int):
    """A function that adds `bins` to rows: for each feature that varies, the range its value is in, numbered from 1.

    Like Spark ML's trees, it takes the thresholds from about 10,000 of the `n` rows.
    """
    some = rows.sample(THRESHOLD_ROWS / n, seed) if n > THRESHOLD_ROWS else rows
    seen = some.select(vector_to_array("features").alias("x")).toArrow()["x"].combine_chunks()
    table = seen.flatten().to_numpy().reshape(len(seen), -1)
    found = {i: cuts for i in range(table.shape[1]) if (cuts := thresholds(table[:, i]))}
    names = [f"_bin{i}" for i in found]
    # A value equal to a threshold belongs below it, and Bucketizer's ranges start with their lower end.
    ranges = [[-math.inf, *np.nextafter(cuts, math.inf).tolist(), math.inf] for cuts in found.values()]

    def add(df: DataFrame) -> DataFrame:
        if not found:
            return df.withColumn("bins", F.array(F.lit(0).cast("tinyint")))
        values = df.withColumn("_x", vector_to_array("features"))
        values = values.select("*", *[F.col("_x")[i].alias(f"_value{i}") for i in found])
        cut = Bucketizer(splitsArray=ranges, inputCols=[f"_value{i}" for i in found], outputCols=names).transform(values)
        return cut.select(*df.columns, F.array(*[(F.col(name) + 1).cast("tinyint") for name in names]).alias("bins"))

    return add


def _gini(neg: np.ndarray, pos: np.ndarray) -> np.ndarray:
    n = np.maximum(neg + pos, 1)
    return 1.0 - (neg / n) ** 2 - (pos / n) ** 2


def best_splits(bins: np.ndarray, node: np.ndarray, neg: np.ndarray, pos: np.ndarray, counts: np.ndarray):
    """For each node its feature and last bin on the left; the feature is -1 where no split gains anything."""
    k, every = len(counts), np.arange(len(counts))
    gained, feature, last = np.zeros(k), np.full(k, -1), np.zeros(k, dtype=np.int64)
    total, impurity = counts.sum(axis=1, keepdims=True), _gini(*counts.T)[:, None]
    for i in range(bins.shape[1]):
        width = int(bins[:, i].max()) + 1
        if width < 2:
            continue
        cell = node * width + bins[:, i]
        left = [np.bincount(cell, w, k * width).reshape(k, width).cumsum(axis=1)[:, :-1] for w in (neg, pos)]
        right = [counts[:, c, None] - left[c] for c in (0, 1)]
        n_left, n_right = left[0] + left[1], right[0] + right[1]
        gain = impurity - n_left / total * _gini(*left) - n_right / total * _gini(*right)
        gain[(n_left == 0) | (n_right == 0)] = -1
        cut = gain.argmax(axis=1)
        better = gain[every, cut] > gained
        gained[better], feature[better], last[better] = gain[every, cut][better], i, cut[better]
    return feature, last


def grow_branch(bins: np.ndarray, neg: np.ndarray, pos: np.ndarray, levels: int):
    """(left children, class counts, node of each row) of a tree over rows that stand for `neg` and `pos` rows each.

    A right child follows its left one. Rows that stand for none are only sorted into the leaves.
    """
    home = np.zeros(len(bins), dtype=np.int64)
    left, counts, first = np.array([-1]), np.array([[neg.sum(), pos.sum()]], dtype=float), 0
    rows = np.arange(len(bins))
    for _ in range(levels):
        mixed = (counts[first:] > 0).all(axis=1)
        rows = rows[mixed[home[rows] - first]]
        if not len(rows):
            break
        node = (np.cumsum(mixed) - 1)[home[rows] - first]
        feature, last = best_splits(bins[rows], node, neg[rows], pos[rows], counts[first:][mixed])
        parents = (first + np.flatnonzero(mixed))[feature >= 0]
        first = len(left)
        left[parents] = first + 2 * np.arange(len(parents))
        moved = feature[node] >= 0
        rows, node = rows[moved], node[moved]
        home[rows] = left[home[rows]] + (bins[rows, feature[node]] > last[node])
        new = [np.bincount(home[rows] - first, w[rows], 2 * len(parents)) for w in (neg, pos)]
        left, counts = np.append(left, np.full(2 * len(parents), -1)), np.concatenate([counts, np.stack(new, axis=1)])
    return left, counts, home


def leaf_values(counts: np.ndarray, share: bool) -> np.ndarray:
    return counts[:, 1] / counts.sum(axis=1) if share else counts[:, 1]


def branch_scores(cells: pa.Table, level: int, depths: list[int], share: bool) -> pa.Table:
    """The cells of one branch that are to be scored, with their score at each depth; null where the branch is one leaf."""
    bins = cells["bins"].combine_chunks().flatten().to_numpy().reshape(len(cells), -1)
    neg, pos = (cells[name].to_numpy().astype(float) for name in ("neg", "pos"))
    left, counts, home = grow_branch(bins, neg, pos, max(depths) - level)
    right, values = np.where(left < 0, -1, left + 1), leaf_values(counts, share)
    asked = cells["asked"].to_numpy()
    leaves = np.stack([leaves_at(left, right, counts, max(d - level, 0))[home[asked]] for d in depths], axis=1).ravel()
    scores = pa.array(values[leaves], mask=leaves == 0)
    starts = np.arange(asked.sum() + 1, dtype=np.int32) * len(depths)
    kept = cells.filter(cells["asked"]).select(["branch", "bins", "zeros", "ones"])
    return kept.append_column("scores", pa.ListArray.from_arrays(starts, scores))


def cell_scores(train: DataFrame, rows: DataFrame, n: int, depths: list[int], share: bool, seed: int) -> tuple[DataFrame, object]:
    """(bins, zeros, ones, scores): every combination of bins in `rows`, how many of its rows have label 0 and 1, and its
    score by the trees grown on the `n` rows of `train` to each of `depths`; and the function that adds `bins`.

    A score is the number of class-1 rows in the leaf, or their share.
    """
    spark = train.sparkSession
    add_bins = binning(train, n, seed)
    both = train.select("features", "label_d", F.lit(True).alias("known")).unionAll(
        rows.select("features", "label_d", F.lit(False).alias("known")))
    good, known = F.col("label_d") == 1, F.col("known")
    cells = stored(add_bins(both).groupBy("bins").agg(
        F.count_if(known & ~good).alias("neg"), F.count_if(known & good).alias("pos"),
        F.count_if(~known & ~good).alias("zeros"), F.count_if(~known & good).alias("ones"), F.bool_or(~known).alias("asked"),
    ), "cells").withColumn("binned", array_to_vector(F.col("bins").cast("array<double>")))
    # The mean of 0 and 1 labels has half the Gini impurity as its variance, so this is the classification tree. Unlike that
    # one, it keeps leaves of one parent apart that predict the same class, so no branch gets larger than it must be.
    # The learner adds the value 0 to those it finds in a sample, hence one more bin.
    top = DecisionTreeRegressor(
        featuresCol="binned", labelCol="label_d", weightCol="weight", leafCol="branch", maxBins=MAX_BINS + 1, seed=seed,
        maxDepth=min(max(depths), max(1, math.ceil(math.log2(n / BRANCH_ROWS)))),
    )
    weighted = cells.select("binned", F.inline(F.array(
        F.struct(F.lit(0.0).alias("label_d"), F.col("neg").alias("weight")),
        F.struct(F.lit(1.0).alias("label_d"), F.col("pos").alias("weight")),
    ))).where("weight > 0")
    cores = spark.sparkContext.defaultParallelism
    model = top.fit(weighted.coalesce(cores))
    nodes = saved_nodes(spark, model)
    left, right = nodes["leftChild"].to_numpy(), nodes["rightChild"].to_numpy()
    stats = nodes["impurityStats"].combine_chunks().flatten().to_numpy().reshape(len(left), -1)
    counts, ends = np.stack([stats[:, 0] - stats[:, 1], stats[:, 1]], axis=1), np.flatnonzero(left < 0)
    level = np.zeros(len(left), dtype=np.int64)
    for depth, members in enumerate(node_levels(left, right)):
        level[members] = depth
    level = level[ends]

    cells = model.transform(cells).select(F.col("branch").cast("int").alias("branch"), "bins", "neg", "pos", "zeros", "ones", "asked")
    schema = "branch int, bins array<tinyint>, zeros bigint, ones bigint, scores array<double>"
    found = stored(cells.repartition(4 * cores, "branch").groupBy("branch").applyInArrow(
        lambda cells: branch_scores(cells, int(level[cells["branch"][0].as_py()]), depths, share), schema), "branch-scores")

    # Leaves of one parent that predict the same class are one leaf, also across the border between top and branches.
    single = np.ones((len(ends), len(depths)), dtype=bool)
    flags = found.groupBy("branch").agg(F.first(F.transform("scores", lambda s: s.isNull())).alias("single"))
    for row in collect_bounded(flags, len(ends), "branches"):
        single[row["branch"]] = row["single"]
    values, outer = leaf_values(counts, share), np.full((len(ends), len(depths)), np.nan)
    for i, depth in enumerate(depths):
        closed = np.zeros(len(left), dtype=bool)
        closed[ends] = single[:, i]
        outer[:, i] = values[leaves_at(left, right, counts, depth, closed)[ends]]
    starts = np.arange(len(ends) + 1, dtype=np.int32) * len(depths)
    tops = spark.createDataFrame(pa.table({
        "branch": np.arange(len(ends), dtype=np.int32), "outer": pa.ListArray.from_arrays(starts, outer.ravel()),
    }))
    scores = F.zip_with("scores", "outer", lambda inner, outer: F.coalesce(inner, outer)).alias("scores")
    return found.join(F.broadcast(tops), "branch").select("bins", "zeros", "ones", scores), add_bins


@dataclass
class DeepTree:
    """A tree of `depth` levels over the `n` rows of `train`, which grows when it is asked to score rows."""

    train: DataFrame
    n: int
    depth: int
    seed: int

    def transform(self, rows: DataFrame) -> DataFrame:
        """`rows` with the columns `probability` and `prediction` that a fitted tree of Spark ML adds."""
        cells, add_bins = cell_scores(self.train, rows, self.n, [self.depth], True, self.seed)
        share = F.col("scores")[0]
        scored = add_bins(rows).join(cells.select("bins", share.alias("_share")), "bins").drop("bins")
        return scored.select(
            *rows.columns, array_to_vector(F.array(1 - F.col("_share"), "_share")).alias("probability"),
            (F.col("_share") > 0.5).cast("double").alias("prediction"),
        )
