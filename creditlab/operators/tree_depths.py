"""Every shallower tree inside one deep tree.

A tree grows level by level, and no split depends on a later one. So the tree grown to a smaller depth is the deep tree
cut at that depth, and one growth serves all depths of a grid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditlab.session import new_work_dir


def node_levels(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Node numbers by depth; a leaf has no left child."""
    found = [np.array([0])]
    while (inner := found[-1][left[found[-1]] >= 0]).size:
        found.append(np.concatenate([left[inner], right[inner]]))
    return found


def leaves_at(left: np.ndarray, right: np.ndarray, counts: np.ndarray, depth: int, closed: np.ndarray | None = None) -> np.ndarray:
    """For every node, the leaf that holds its rows once the tree is cut at `depth`.

    As in any fitted tree, two leaves of one parent that predict the same class are one leaf. Where the tree goes on
    below its last nodes, `closed` marks those that are leaves all the same.
    """
    levels, predicted = node_levels(left, right), counts.argmax(axis=1)
    whole = left < 0 if closed is None else closed.copy()
    for level in levels[depth:]:
        whole[level] = True
    for level in reversed(levels[:depth]):
        inner = level[left[level] >= 0]
        a, b = left[inner], right[inner]
        whole[inner] = whole[a] & whole[b] & (predicted[a] == predicted[b])
    leaf = np.arange(len(left))
    for level in levels:
        inner = level[left[level] >= 0]
        for child in (left[inner], right[inner]):
            leaf[child] = np.where(whole[inner], leaf[inner], child)
    return leaf


def saved_nodes(spark: SparkSession, model) -> pa.Table:
    """The nodes of a fitted tree in order of their ids, read from the saved model."""
    path = new_work_dir(spark, "tree")
    model.write().save(path)
    return spark.read.parquet(f"{path}/data").select("id", "leftChild", "rightChild", "impurityStats").toArrow().sort_by("id")


def leaf_scores(spark: SparkSession, model, depths: list[int], share: bool) -> DataFrame:
    """(leaf, scores): per leaf of a fitted tree, the class-1 rows in it at each of `depths`, or their share.

    `leaf` is the number that the model's `leafCol` gives.
    """
    nodes = saved_nodes(spark, model)
    left, right = nodes["leftChild"].to_numpy(), nodes["rightChild"].to_numpy()
    counts = nodes["impurityStats"].combine_chunks().flatten().to_numpy().reshape(len(left), -1)
    scores = counts[:, 1] / counts.sum(axis=1) if share else counts[:, 1]
    ends = np.flatnonzero(left < 0)
    by_depth = np.stack([scores[leaves_at(left, right, counts, depth)[ends]] for depth in depths], axis=1)
    starts = np.arange(len(ends) + 1, dtype=np.int32) * len(depths)
    return spark.createDataFrame(pa.table({
        "leaf": np.arange(len(ends), dtype=np.float64), "scores": pa.ListArray.from_arrays(starts, by_depth.ravel()),
    }))
