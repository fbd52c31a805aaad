"""Jobs over the decision log: evaluate deployed models against the outcomes known today.

All metrics start from prediction/label pairs: each logged decision joined to its
application's current label. The join is a shuffle join on application_id; AQE splits a hot
application's partition if one application was scored very often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.functions.columns import month_of, normalized_model, safe_ratio
from creditlab.operators import metrics, roc
from creditlab.operators.outcomes import current_labels
from creditlab.plans.outcomes import CURRENT_LABEL_CTES
from creditlab.session import stored
from creditlab.sources import tables

PAIRS_CTES = f"""
{CURRENT_LABEL_CTES},
pairs AS (
  SELECT d.decision_id, lower(trim(d.model_name)) AS model, d.model_version, d.score, d.decided_at,
         d.application_id, CAST(d.prediction AS DOUBLE) AS prediction, CAST(c.label AS DOUBLE) AS label
  FROM decision_log d JOIN current_label c ON d.application_id = c.application_id
  WHERE c.label IS NOT NULL
)
"""


def labelled_decisions(spark: SparkSession, folder: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Decisions on applications with a known current label, with model normalized.

    Columns: decision_id, application_id, model, model_version, score, decided_at, prediction,
    label (both double), and those of the application that `carried` names.
    """
    labels = current_labels(
        tables.applications(spark, folder), tables.outcome_updates(spark, folder), carried
    ).where(F.col("label").isNotNull())
    log = tables.decision_log(spark, folder).select(
        "decision_id", "application_id", normalized_model().alias("model"), "model_version", "score",
        "decided_at", F.col("prediction").cast("double").alias("prediction"),
    )
    return log.join(labels.select("application_id", F.col("label").cast("double").alias("label"), *carried), "application_id")


PREDICTION_LABEL_PAIRS_SQL = f"""
WITH {PAIRS_CTES}
SELECT decision_id, model, prediction, label FROM pairs
"""


def prediction_label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(decision_id, model, prediction, label): the input of every decision metric."""
    return labelled_decisions(spark, folder).select("decision_id", "model", "prediction", "label")


def _cells(spark: SparkSession, folder: str, groups: list[str]) -> DataFrame:
    return metrics.cell_counts(labelled_decisions(spark, folder), groups)


ACCURACY_SQL = f"""
WITH {PAIRS_CTES}
SELECT model, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pairs GROUP BY model
"""


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each model's logged decisions that matched the known label."""
    return metrics.accuracy(_cells(spark, folder, ["model"]), ["model"])


CONFUSION_MATRIX_SQL = f"""
WITH {PAIRS_CTES},
classes AS (SELECT DISTINCT model, label AS c FROM pairs UNION SELECT DISTINCT model, prediction FROM pairs),
cells AS (SELECT model, label, prediction, count(*) AS n FROM pairs GROUP BY ALL)
SELECT a.model, a.c AS label, p.c AS prediction, coalesce(cells.n, 0) AS n
FROM classes a JOIN classes p ON a.model = p.model
LEFT JOIN cells ON cells.model = a.model AND cells.label = a.c AND cells.prediction = p.c
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Decision counts by model, actual and predicted class, zero cells included."""
    return metrics.confusion(_cells(spark, folder, ["model"]), ["model"])


PER_LABEL_CTES = """
actual AS (SELECT model, label, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS tp
           FROM pairs GROUP BY model, label),
predicted AS (SELECT model, prediction, count(*) AS n FROM pairs GROUP BY model, prediction)
"""

PRECISION_BY_LABEL_SQL = f"""
WITH {PAIRS_CTES}, {PER_LABEL_CTES}
SELECT a.model, a.label, coalesce(a.tp / p.n, 0.0) AS precision
FROM actual a LEFT JOIN predicted p ON a.model = p.model AND a.label = p.prediction
"""


def precision_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and actual class: TP / (TP + FP), 0 when the class is never predicted."""
    return metrics.per_label_rates(_cells(spark, folder, ["model"]), ["model"]).select("model", "label", "precision")


RECALL_BY_LABEL_SQL = f"""
WITH {PAIRS_CTES}, {PER_LABEL_CTES}
SELECT model, label, tp / n AS recall FROM actual
"""


def recall_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and actual class: TP / (TP + FN)."""
    return metrics.per_label_rates(_cells(spark, folder, ["model"]), ["model"]).select("model", "label", "recall")


EVALUATION_REPORT_SQL = f"""
WITH {PAIRS_CTES}, {PER_LABEL_CTES},
classes AS (SELECT DISTINCT model, label AS c FROM pairs UNION SELECT DISTINCT model, prediction FROM pairs),
cells AS (SELECT model, label, prediction, count(*) AS n FROM pairs GROUP BY ALL)
SELECT model, 'accuracy' AS metric, NULL::DOUBLE AS label, NULL::DOUBLE AS prediction,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS value
FROM pairs GROUP BY model
UNION ALL
SELECT a.model, 'confusion', a.c, p.c, coalesce(cells.n, 0)::DOUBLE
FROM classes a JOIN classes p ON a.model = p.model
LEFT JOIN cells ON cells.model = a.model AND cells.label = a.c AND cells.prediction = p.c
UNION ALL
SELECT a.model, 'precision', a.label, NULL, coalesce(a.tp / p.n, 0.0)
FROM actual a LEFT JOIN predicted p ON a.model = p.model AND a.label = p.prediction
UNION ALL
SELECT model, 'recall', label, NULL, tp / n FROM actual
"""


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Long table per model: accuracy, confusion cells, per-class precision and recall."""
    return metrics.evaluation_report(_cells(spark, folder, ["model"]), ["model"])


# Exact AUC by the rank formula: a positive beats every negative scored lower, ties count half.
AREA_UNDER_ROC_SQL = f"""
WITH {PAIRS_CTES},
s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM pairs WHERE score IS NOT NULL GROUP BY model, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
             sum(pos) OVER (PARTITION BY model) AS tp, sum(neg) OVER (PARTITION BY model) AS tn
      FROM s)
SELECT model, (max(tp) + max(tn))::BIGINT AS n,
       CASE WHEN max(tp) > 0 AND max(tn) > 0
            THEN sum(pos * (neg_below + 0.5 * neg)) / (max(tp) * max(tn)) END AS auc
FROM r GROUP BY model
"""


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each deployed model's score against the known label."""
    return roc.exact_auc(labelled_decisions(spark, folder), ["model"])


def auc_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each deployed model's AUC and how far chance may move it, had other applications come in."""
    return roc.auc_interval(labelled_decisions(spark, folder), ["model"], "application_id")


def binned_area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC from at most 1000 score ranges, for logs too large to rank every score."""
    return roc.binned_auc(labelled_decisions(spark, folder), ["model"], bins=1000)


ROC_CURVE_SQL = f"""
WITH {PAIRS_CTES},
s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM pairs WHERE score IS NOT NULL GROUP BY model, score),
r AS (SELECT *, sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS pos_at_or_above,
             sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS neg_at_or_above,
             sum(pos) OVER (PARTITION BY model) AS tp, sum(neg) OVER (PARTITION BY model) AS tn
      FROM s)
SELECT model, score AS threshold,
       CASE WHEN tp > 0 THEN pos_at_or_above / tp END AS tpr,
       CASE WHEN tn > 0 THEN neg_at_or_above / tn END AS fpr
FROM r
"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's (fpr, tpr) at every distinct score threshold."""
    return roc.roc_points(labelled_decisions(spark, folder), ["model"])


DECISION_LOG_EVALUATION_SQL = f"""
WITH {PAIRS_CTES},
s AS (SELECT model, model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg
      FROM pairs WHERE score IS NOT NULL GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, model_version ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
             sum(pos) OVER (PARTITION BY model, model_version) AS tp,
             sum(neg) OVER (PARTITION BY model, model_version) AS tn
      FROM s),
auc AS (SELECT model, model_version,
               CASE WHEN max(tp) > 0 AND max(tn) > 0
                    THEN sum(pos * (neg_below + 0.5 * neg)) / (max(tp) * max(tn)) END AS auc
        FROM r GROUP BY ALL),
m AS (SELECT model, model_version, count(*) AS n,
             avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
             count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp1,
             count(*) FILTER (WHERE prediction = 1) AS pred1,
             count(*) FILTER (WHERE label = 1) AS act1,
             count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tp0,
             count(*) FILTER (WHERE prediction = 0) AS pred0,
             count(*) FILTER (WHERE label = 0) AS act0
      FROM pairs GROUP BY ALL)
SELECT m.model, m.model_version, m.n, m.accuracy, auc.auc,
       CASE WHEN pred1 > 0 THEN tp1 / pred1 ELSE 0.0 END AS precision_1,
       CASE WHEN act1 > 0 THEN tp1 / act1 END AS recall_1,
       CASE WHEN pred0 > 0 THEN tp0 / pred0 ELSE 0.0 END AS precision_0,
       CASE WHEN act0 > 0 THEN tp0 / act0 END AS recall_0
FROM m LEFT JOIN auc ON m.model = auc.model AND m.model_version = auc.model_version
"""


def decision_log_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and version: accuracy, exact AUC, precision and recall of both classes."""
    groups = ["model", "model_version"]
    # One written aggregate of the joined pairs feeds both the counts and the AUC, so the join of
    # the log with the labels runs once; everything after it reads distinct scores.
    cells = stored(labelled_decisions(spark, folder).groupBy(*groups, "score", "prediction", "label").agg(
        F.count(F.lit(1)).alias("n")
    ))
    pred1, act1 = F.col("prediction") == 1.0, F.col("label") == 1.0
    pred0, act0 = F.col("prediction") == 0.0, F.col("label") == 0.0

    def n_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    counts = cells.groupBy(*groups).agg(
        F.sum("n").alias("n"),
        n_where(F.col("prediction") == F.col("label")).alias("correct"),
        n_where(pred1 & act1).alias("tp1"), n_where(pred1).alias("pred1"), n_where(act1).alias("act1"),
        n_where(pred0 & act0).alias("tp0"), n_where(pred0).alias("pred0"), n_where(act0).alias("act0"),
    )
    auc = roc.exact_auc(cells, groups, weight="n").select(*groups, "auc")
    return counts.join(auc, groups, "left").select(
        *groups,
        F.col("n").cast("bigint").alias("n"),
        safe_ratio(F.col("correct"), F.col("n")).alias("accuracy"),
        "auc",
        F.coalesce(safe_ratio(F.col("tp1"), F.col("pred1")), F.lit(0.0)).alias("precision_1"),
        safe_ratio(F.col("tp1"), F.col("act1")).alias("recall_1"),
        F.coalesce(safe_ratio(F.col("tp0"), F.col("pred0")), F.lit(0.0)).alias("precision_0"),
        safe_ratio(F.col("tp0"), F.col("act0")).alias("recall_0"),
    )


METRICS_BY_BRANCH_SQL = f"""
WITH {PAIRS_CTES},
branch AS (SELECT DISTINCT application_id, branch_id FROM loan_applications)
SELECT b.branch_id, p.model, count(*) AS n,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN prediction = 0 THEN 1.0 ELSE 0.0 END) AS share_predicted_bad
FROM pairs p JOIN branch b ON p.application_id = b.application_id
GROUP BY b.branch_id, p.model
"""


def metrics_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and share predicted bad per branch and deployed model."""
    pairs = labelled_decisions(spark, folder, carried=("branch_id",))
    return pairs.groupBy("branch_id", "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.when(F.col("prediction") == 0.0, 1.0).otherwise(0.0)).alias("share_predicted_bad"),
    )


MONTHLY_DECISION_ACCURACY_SQL = f"""
WITH {PAIRS_CTES}
SELECT model, strftime(decided_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(score) AS mean_score
FROM pairs GROUP BY 1, 2
"""


def monthly_decision_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each deployed model's accuracy and mean score by month of decision."""
    pairs = labelled_decisions(spark, folder)
    return pairs.groupBy("model", month_of("decided_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg("score").alias("mean_score"),
    )


def latest_decisions(log: DataFrame) -> DataFrame:
    """The decision in force per (application, model): latest decided_at, ties to the larger
    decision_id; a max over a struct, combined map-side."""
    latest = F.max(F.struct("decided_at", "decision_id", "model_version", "score", "prediction"))
    agg = log.groupBy("application_id", normalized_model().alias("model")).agg(
        latest.alias("d"), F.count(F.lit(1)).alias("n_decisions")
    )
    return agg.select(
        "application_id", "model",
        F.col("d.decision_id").alias("decision_id"),
        F.col("d.model_version").alias("model_version"),
        F.col("d.score").alias("score"),
        F.col("d.prediction").alias("prediction"),
        F.col("d.decided_at").alias("decided_at"),
        "n_decisions",
    )


LATEST_DECISION_PER_APPLICATION_SQL = """
SELECT application_id, model, decision_id, model_version, score, prediction, decided_at, n_decisions
FROM (SELECT *, lower(trim(model_name)) AS model,
             row_number() OVER (PARTITION BY application_id, lower(trim(model_name))
                                ORDER BY decided_at DESC, decision_id DESC) AS rn,
             count(*) OVER (PARTITION BY application_id, lower(trim(model_name))) AS n_decisions
      FROM decision_log) t
WHERE rn = 1
"""


def latest_decision_per_application(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's most recent decision per model, with how many it had."""
    return latest_decisions(tables.decision_log(spark, folder))


MODEL_AGREEMENT_SQL = f"""
WITH latest AS ({LATEST_DECISION_PER_APPLICATION_SQL})
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
       avg(CASE WHEN a.prediction = b.prediction THEN 1.0 ELSE 0.0 END) AS agreement
FROM latest a JOIN latest b ON a.application_id = b.application_id AND a.model < b.model
GROUP BY 1, 2
"""


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often two deployed models reach the same decision on the same application.

    Each application's decisions in force, one per model, form a short list; only the pairs of
    models that really share an application are made from it, and counted map-side.
    """
    latest = latest_decisions(tables.decision_log(spark, folder)).select("application_id", "model", "prediction")
    decided = latest.groupBy("application_id").agg(
        F.sort_array(F.collect_list(F.struct("model", "prediction"))).alias("decisions")
    )
    pairs = F.flatten(F.transform("decisions", lambda a, i: F.transform(
        F.slice("decisions", i + 2, F.size("decisions")),
        lambda b: F.struct(a["model"].alias("model_a"), b["model"].alias("model_b"), (a["prediction"] == b["prediction"]).alias("same")),
    )))
    return decided.select(F.inline(pairs)).groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("n_shared"), F.avg(F.when(F.col("same"), 1.0).otherwise(0.0)).alias("agreement")
    )
