"""ROC analysis: exact AUC, the ROC curve and a binned AUC, computed without a per-model sort.

Exact AUC needs, for every distinct score, the number of negatives scored below it. A window
ordered by score within each model would put a whole model into one task. Instead:

1. count positives and negatives per (group, score) (map-side combined; a score held by a third
   of all rows is still one row);
2. cut the score axis at approximate quantiles into `bins` ranges (a bounded list of split
   points, found by one sketch job) and assign each distinct score its range with Bucketizer;
3. total each (group, range) and turn those totals, a table of groups x bins rows, into offsets;
4. add a running sum inside each (group, range), whose size is about 1/bins of the distinct
   scores.

The result is exact; the bins only decide how work is divided among tasks. The counts are written
once, so the pairs behind them are evaluated once for the cuts, the totals and the ranks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlab.session import stored

DEFAULT_BINS = 1024

# Standard deviations around the mean that hold 95% of normally spread values.
NORMAL_95 = 1.959964


def score_counts(pairs: DataFrame, groups: list[str], score: str = "score", label: str = "label",
                 weight: str | None = None) -> DataFrame:
    """(groups..., score, pos, neg) over pairs with a non-null score; label 1 is positive.

    `weight` names a count column when the pairs are already aggregated.
    """
    w = F.col(weight) if weight else F.lit(1)
    return (
        pairs.where(F.col(score).isNotNull())
        .groupBy(*groups, F.col(score).cast("double").alias("score"))
        .agg(
            F.sum(F.when(F.col(label) == 1, w).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(w)).cast("bigint").alias("neg"),
        )
    )


def _score_splits(source: DataFrame, bins: int) -> list[float]:
    probs = [i / bins for i in range(1, bins)]
    finite = source.select(F.col("score").cast("double").alias("score")).where(
        F.col("score").isNotNull() & ~F.isnan("score")
    )
    cuts = finite.approxQuantile("score", probs, 1.0 / (8 * bins)) if bins > 1 else []
    inner = sorted({c for c in cuts if c is not None})
    return [float("-inf"), *inner, float("inf")]


def with_bins(counts: DataFrame, bins: int) -> DataFrame:
    """Add an integer `bin` column: the score's range among approximate quantiles of the scores."""
    splits = _score_splits(counts, bins)
    if len(splits) < 3:
        return counts.withColumn("bin", F.lit(0))
    bucketizer = Bucketizer(splits=splits, inputCol="score", outputCol="_bin", handleInvalid="keep")
    return bucketizer.transform(counts).withColumn("bin", F.col("_bin").cast("int")).drop("_bin")


def ranked_counts(counts: DataFrame, groups: list[str], bins: int = DEFAULT_BINS) -> DataFrame:
    """(groups..., score, pos, neg, pos_below, neg_below, total_pos, total_neg).

    pos_below / neg_below count pairs of the same group with a strictly smaller score.
    """
    binned = with_bins(counts, bins)
    bin_totals = binned.groupBy(*groups, "bin").agg(F.sum("pos").alias("bin_pos"), F.sum("neg").alias("bin_neg"))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = by_group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bin_totals.select(
        *groups,
        "bin",
        F.coalesce(F.sum("bin_pos").over(before), F.lit(0)).alias("pos_offset"),
        F.coalesce(F.sum("bin_neg").over(before), F.lit(0)).alias("neg_offset"),
        F.sum("bin_pos").over(by_group).alias("total_pos"),
        F.sum("bin_neg").over(by_group).alias("total_neg"),
    )
    within = Window.partitionBy(*groups, "bin").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return binned.join(offsets, [*groups, "bin"]).select(
        *groups,
        "score",
        "pos",
        "neg",
        (F.col("pos_offset") + F.coalesce(F.sum("pos").over(within), F.lit(0))).alias("pos_below"),
        (F.col("neg_offset") + F.coalesce(F.sum("neg").over(within), F.lit(0))).alias("neg_below"),
        "total_pos",
        "total_neg",
    )


def exact_auc(pairs: DataFrame, groups: list[str], score: str = "score", label: str = "label",
              bins: int = DEFAULT_BINS, weight: str | None = None) -> DataFrame:
    """(groups..., n, auc): P(score of a random positive > score of a random negative), ties half.

    auc is null when a group has pairs of one label only.
    """
    ranked = ranked_counts(stored(score_counts(pairs, groups, score, label, weight)), groups, bins)
    wins = F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)
    agg = ranked.groupBy(*groups).agg(
        F.sum(wins).alias("_wins"), F.first("total_pos").alias("_p"), F.first("total_neg").alias("_n")
    )
    return agg.select(
        *groups,
        (F.col("_p") + F.col("_n")).cast("bigint").alias("n"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"),
    )


def cheapest_threshold(pairs: DataFrame, groups: list[str], accepted_bad: int, refused_good: int, in_use: float = 0.5,
                       score: str = "score", label: str = "label", bins: int = DEFAULT_BINS) -> DataFrame:
    """(groups..., n, threshold, n_refused, cost, cost_in_use): refusing all scores below `threshold` costs least.

    Each accepted pair of label 0 costs `accepted_bad` and each refused one of label 1 `refused_good`. Of
    equally cheap thresholds the lowest holds; null refuses all. `cost_in_use` accepts scores above `in_use`.
    """
    ranked = ranked_counts(stored(score_counts(pairs, groups, score, label)), groups, bins)
    cost = (F.col("total_neg") - F.col("neg_below")) * accepted_bad + F.col("pos_below") * refused_good
    each = F.when(F.col("score") > in_use, F.col("neg") * accepted_bad).otherwise(F.col("pos") * refused_good)
    found = ranked.groupBy(*groups).agg(
        F.min(F.struct(
            cost.alias("cost"), F.col("score").alias("threshold"), (F.col("pos_below") + F.col("neg_below")).alias("n_refused")
        )).alias("best"),
        F.sum(each).alias("cost_in_use"), F.first("total_pos").alias("_p"), F.first("total_neg").alias("_n"),
    )
    n, none = F.col("_p") + F.col("_n"), F.col("_p") * refused_good
    some = F.col("best.cost") <= none
    return found.select(
        *groups, n.alias("n"), F.when(some, F.col("best.threshold")).alias("threshold"),
        F.when(some, F.col("best.n_refused")).otherwise(n).alias("n_refused"),
        F.least("best.cost", none).alias("cost"), "cost_in_use",
    )


def roc_points(pairs: DataFrame, groups: list[str], score: str = "score", label: str = "label",
               bins: int = DEFAULT_BINS) -> DataFrame:
    """(groups..., threshold, tpr, fpr) for every distinct score: shares of positives and
    negatives scored at or above the threshold; null when the group lacks that label."""
    ranked = ranked_counts(stored(score_counts(pairs, groups, score, label)), groups, bins)
    return ranked.select(
        *groups,
        F.col("score").alias("threshold"),
        F.when(F.col("total_pos") > 0, (F.col("total_pos") - F.col("pos_below")) / F.col("total_pos")).alias("tpr"),
        F.when(F.col("total_neg") > 0, (F.col("total_neg") - F.col("neg_below")) / F.col("total_neg")).alias("fpr"),
    )


def binned_auc(pairs: DataFrame, groups: list[str], score: str = "score", label: str = "label",
               bins: int = 1000) -> DataFrame:
    """(groups..., n, auc) from at most `bins` score ranges per group; pairs in one range count as ties.

    A group's ranges hold about equally many of its own pairs, however its scores are spread and
    whatever other groups there are."""
    ranked = ranked_counts(stored(score_counts(pairs, groups, score, label)), groups)
    below, all_ = F.col("pos_below") + F.col("neg_below"), F.col("total_pos") + F.col("total_neg")
    totals = ranked.groupBy(*groups, F.floor(below * bins / all_).alias("bin")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = by_group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    scored = totals.select(
        *groups, "pos", "neg",
        F.coalesce(F.sum("neg").over(before), F.lit(0)).alias("neg_below"),
    )
    agg = scored.groupBy(*groups).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    return agg.select(
        *groups,
        (F.col("_p") + F.col("_n")).cast("bigint").alias("n"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"),
    )


def auc_interval(pairs: DataFrame, groups: list[str], unit: str, score: str = "score", label: str = "label") -> DataFrame:
    """(groups..., n, auc, low, high): bounds that hold 95% of the AUCs of random redraws of units.

    A unit, such as an application, brings all its pairs. Instead of drawing, each unit's influence on the
    AUC is summed up: by how much its positives and negatives rank better or worse than the average one.
    The squares of the influences add up to the variance over redraws, whose AUCs spread normally. One more
    join with the counts per score is all it takes, at any size. auc, low and high are null for one label.
    """
    known = pairs.where(F.col(score).isNotNull()).select(*groups, unit, F.col(score).cast("double").alias("score"), (F.col(label) == 1).alias("good"))
    known = stored(known.groupBy(*groups, unit, "score").agg(F.count_if("good").alias("ups"), F.count_if(~F.col("good")).alias("downs")), "unit-scores")
    counts = stored(known.groupBy(*groups, "score").agg(F.sum("ups").alias("pos"), F.sum("downs").alias("neg")), "score-counts")
    ranked = stored(ranked_counts(counts, groups), "ranks")
    wins = F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)
    p, n = (F.first(name).cast("double") for name in ("total_pos", "total_neg"))
    whole = ranked.groupBy(*groups).agg(p.alias("p"), n.alias("n"), F.sum(wins).alias("wins"))
    whole = whole.select(*groups, (F.col("p") + F.col("n")).cast("bigint").alias("all"), F.try_divide("wins", F.col("p") * F.col("n")).alias("auc"))
    ranks = ranked.select(
        *groups, "score", "total_pos", "total_neg",
        F.try_divide(F.col("neg_below") + F.col("neg") * 0.5, F.col("total_neg")).alias("beaten"),
        F.try_divide(F.col("total_pos") - F.col("pos_below") - F.col("pos") * 0.5, F.col("total_pos")).alias("beaten_by"),
    ).join(whole, groups)
    gain = F.try_divide(F.col("ups") * (F.col("beaten") - F.col("auc")), F.col("total_pos"))
    loss = F.try_divide(F.col("downs") * (F.col("beaten_by") - F.col("auc")), F.col("total_neg"))
    influence = known.join(ranks, [*groups, "score"]).groupBy(*groups, unit).agg(F.sum(gain + loss).alias("influence"))
    spread = influence.groupBy(*groups).agg((NORMAL_95 * F.sqrt(F.sum(F.col("influence") ** 2))).alias("reach"))
    return whole.join(spread, groups).select(
        *groups, F.col("all").alias("n"), "auc", (F.col("auc") - F.col("reach")).alias("low"), (F.col("auc") + F.col("reach")).alias("high")
    )
