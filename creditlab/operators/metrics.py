"""Classification metrics as DataFrames.

Every metric is derived from one count aggregate per (group, label, prediction). That aggregate
is combined map-side, so its shuffle carries at most groups x classes^2 rows per partition, and
everything after it works on a table whose size is bounded by the number of classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.functions.columns import safe_ratio
from creditlab.session import stored


def cell_counts(pairs: DataFrame, groups: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(groups..., label, prediction, n): pair counts per observed cell, computed and written once."""
    return stored(pairs.groupBy(*groups, F.col(label).cast("double").alias("label"),
                                F.col(prediction).cast("double").alias("prediction")).agg(F.count(F.lit(1)).alias("n")))


def accuracy(cells: DataFrame, groups: list[str]) -> DataFrame:
    """(groups..., n, accuracy)."""
    return cells.groupBy(*groups).agg(
        F.sum("n").alias("n"),
        safe_ratio(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)), F.sum("n")).alias(
            "accuracy"
        ),
    )


def confusion(cells: DataFrame, groups: list[str]) -> DataFrame:
    """(groups..., label, prediction, n) over the union of classes seen per group, zero cells included.

    The class grid is built by exploding each group's (small) class list twice, not by a join.
    """
    classes = cells.groupBy(*groups).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("label", "prediction"))))).alias("classes")
    )
    grid = classes.select(*groups, F.explode("classes").alias("label"), "classes").select(
        *groups, "label", F.explode("classes").alias("prediction")
    )
    return grid.join(cells, [*groups, "label", "prediction"], "left").select(
        *groups, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def per_label_rates(cells: DataFrame, groups: list[str]) -> DataFrame:
    """(groups..., label, precision, recall) for each distinct actual label.

    precision = TP / (TP + FP), 0 when the label is never predicted; recall = TP / (TP + FN).
    """
    actual = cells.groupBy(*groups, "label").agg(
        F.sum("n").alias("actual_n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    predicted = cells.groupBy(*groups, F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted_n"))
    joined = actual.join(predicted, [*groups, "label"], "left")
    return joined.select(
        *groups,
        "label",
        F.coalesce(safe_ratio(F.col("tp"), F.col("predicted_n")), F.lit(0.0)).alias("precision"),
        safe_ratio(F.col("tp"), F.col("actual_n")).alias("recall"),
    )


def evaluation_report(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Long table (groups..., metric, label, prediction, value) with accuracy, confusion cells,
    per-label precision and recall."""
    null_d = F.lit(None).cast("double")
    acc = accuracy(cells, groups).select(
        *groups, F.lit("accuracy").alias("metric"), null_d.alias("label"), null_d.alias("prediction"),
        F.col("accuracy").alias("value"),
    )
    conf = confusion(cells, groups).select(
        *groups, F.lit("confusion").alias("metric"), "label", "prediction", F.col("n").cast("double").alias("value")
    )
    rates = per_label_rates(cells, groups)
    prec = rates.select(*groups, F.lit("precision").alias("metric"), "label", null_d.alias("prediction"),
                        F.col("precision").alias("value"))
    rec = rates.select(*groups, F.lit("recall").alias("metric"), "label", null_d.alias("prediction"),
                       F.col("recall").alias("value"))
    return acc.unionByName(conf).unionByName(prec).unionByName(rec)
