"""Monitoring jobs for deployed models and intake volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab.functions.columns import month_of, normalized_model, safe_ratio
from creditlab.operators import roc
from creditlab.operators.dedupe import one_per_key
from creditlab.plans.decisions import labelled_decisions
from creditlab.session import stored
from creditlab.sources import tables

SCORE_DRIFT_BY_MONTH_SQL = """
SELECT lower(trim(model_name)) AS model, strftime(decided_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       least(CAST(floor(score * 10) AS INTEGER), 9) AS score_bin, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY lower(trim(model_name)),
                                      strftime(decided_at AT TIME ZONE 'UTC', '%Y-%m')) AS share
FROM decision_log
WHERE score IS NOT NULL
GROUP BY 1, 2, 3
"""


def score_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per deployed model and month of decision: the share of scores in ten fixed bins.

    A shift of mass between bins shows drift before any outcome is known. The window that turns
    counts into shares runs over the aggregated table (models x months x 10 rows).
    """
    log = tables.decision_log(spark, folder).where(F.col("score").isNotNull())
    counts = log.groupBy(
        normalized_model().alias("model"),
        month_of("decided_at").alias("month"),
        F.least(F.floor(F.col("score") * 10).cast("int"), F.lit(9)).alias("score_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))
    per_month = Window.partitionBy("model", "month")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_month))


CALIBRATION_BINS = 10


def calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Per deployed model: mean score against the observed good-credit rate in score deciles.

    Pairs are counted per model and distinct score before anything is ranked, so no task gathers a
    model's decisions. Equal scores share the decile of the lowest rank among them.
    """
    counts = stored(roc.score_counts(labelled_decisions(spark, folder), ["model"]))
    n, below = F.col("pos") + F.col("neg"), F.col("pos_below") + F.col("neg_below")
    total = F.col("total_pos") + F.col("total_neg")
    ranked = roc.ranked_counts(counts, ["model"]).select(
        "model", "score", "pos", n.alias("n"), (F.floor(below * CALIBRATION_BINS / total) + 1).cast("int").alias("decile")
    )
    return ranked.groupBy("model", "decile").agg(
        F.sum("n").alias("n"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"),
        (F.sum("pos") / F.sum("n")).alias("good_rate"),
    )


BRANCH_SKEW_REPORT_SQL = """
WITH b AS (SELECT branch_id, count(*) AS n_rows, count(DISTINCT applicant_id) AS n_applicants
           FROM loan_applications GROUP BY branch_id)
SELECT branch_id, n_rows, n_applicants, n_rows / sum(n_rows) OVER () AS share_of_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, branch_id) AS INTEGER) AS rank
FROM b
"""


def branch_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct applicants and share of all landed rows per branch, largest first.

    Sizes the hot online branch and the tail, the input for choosing salts and partitions.
    The ranking window runs over the per-branch table, one row per branch.
    """
    apps = tables.applications(spark, folder)
    per_branch = apps.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("applicant_id").alias("n_applicants")
    )
    everything = Window.partitionBy(F.lit(0))
    return per_branch.select(
        "branch_id", "n_rows", "n_applicants",
        safe_ratio(F.col("n_rows"), F.sum("n_rows").over(everything)).alias("share_of_rows"),
        F.row_number().over(everything.orderBy(F.col("n_rows").desc(), "branch_id")).alias("rank"),
    )



APPROVAL_RATE_BY_SEGMENT_SQL = """
WITH d AS (SELECT lower(trim(model_name)) AS model, strftime(decided_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
                  application_id, prediction FROM decision_log),
a AS (SELECT DISTINCT application_id, purpose FROM loan_applications)
SELECT d.model, d.month, a.purpose, count(*) AS n,
       avg(CASE WHEN d.prediction = 1 THEN 1.0 ELSE 0.0 END) AS approval_rate
FROM d JOIN a ON d.application_id = a.application_id
GROUP BY 1, 2, 3
"""


def approval_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per deployed model, month of decision and loan purpose: decisions and the share that
    predict good credit, to watch how a policy treats each segment. Decisions on unknown
    applications have no purpose and are left out."""
    log = tables.decision_log(spark, folder).select(
        "application_id", normalized_model().alias("model"), month_of("decided_at").alias("month"), "prediction"
    )
    purposes = one_per_key(tables.applications(spark, folder).select("application_id", "purpose"))
    return log.join(purposes, "application_id").groupBy("model", "month", "purpose").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("prediction") == 1.0, 1.0).otherwise(0.0)).alias("approval_rate"),
    )
