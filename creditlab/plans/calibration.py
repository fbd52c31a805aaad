"""Turns deployed models' scores into probabilities that match observed outcomes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.functions.bounded import collect_bounded
from creditlab.functions.columns import hash_bucket, normalized_model, SPLIT_SALT, TRAIN_BUCKETS
from creditlab.operators import roc
from creditlab.plans.decisions import labelled_decisions
from creditlab.session import new_work_dir, stored
from creditlab.sources import tables

VERSION = ["model", "model_version"]


def fit_curves(pairs: DataFrame, parallelism: int = 4) -> dict[tuple[str, str], IsotonicRegressionModel]:
    """Per model version: the non-decreasing function of the score that is closest to the labels.

    Pairs are counted per version and score first, so a score that many decisions share is one row.
    """
    counts = stored(roc.score_counts(pairs, VERSION), "score-counts")
    rows = counts.select(*VERSION, "score", (F.col("pos") / (F.col("pos") + F.col("neg"))).alias("label"),
                         (F.col("pos") + F.col("neg")).cast("double").alias("weight"))
    versions = sorted(map(tuple, collect_bounded(counts.select(*VERSION).distinct(), 1_000, "model versions")))
    regression = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="probability")

    def fit(version: tuple[str, str]) -> IsotonicRegressionModel:
        return regression.fit(rows.where((F.col("model") == version[0]) & (F.col("model_version") == version[1])))

    with ThreadPoolExecutor(parallelism) as pool:
        return dict(zip(versions, pool.map(fit, versions)))


def with_probability(rows: DataFrame, curves: dict[tuple[str, str], IsotonicRegressionModel]) -> DataFrame:
    """The rows with `probability`, by the curve of their model version: null without one or without a score.

    Between two scores of a curve it is a straight line, beyond its ends constant. Each row is evaluated
    by its own version's curve only.
    """
    usable = rows.withColumn("_score", F.nanvl(F.col("score").cast("double"), F.lit(None).cast("double")))
    probability = F.lit(None).cast("double")
    for i, ((model, version), curve) in enumerate(curves.items()):
        usable = curve.copy({curve.featuresCol: "_score", curve.predictionCol: f"_{i}"}).transform(usable)
        mine = (F.col("model") == model) & (F.col("model_version") == version) & F.col("_score").isNotNull()
        probability = F.when(mine, F.col(f"_{i}")).otherwise(probability)
    return usable.select(*rows.columns, probability.alias("probability"))


def calibrated_scores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every logged decision with its score and the probability of good credit that it stands for.

    Curves come from train applications only. Two tables are written to `output`, or a fresh folder under
    the shared one: `scores`, and `report` with each version's mean squared error on test applications
    before and after.
    """
    path = output or new_work_dir(spark, "calibration")
    is_train = hash_bucket("application_id", SPLIT_SALT) < TRAIN_BUCKETS
    pairs = labelled_decisions(spark, folder).where(F.col("score").isNotNull() & ~F.isnan("score"))
    pairs = stored(pairs.select(*VERSION, "score", "label", is_train.alias("train")), "labelled-scores")
    curves = fit_curves(pairs.where("train"))

    def error(column: str):
        return F.avg((F.col(column) - F.col("label")) ** 2)

    with_probability(pairs.where("NOT train"), curves).groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n"), error("score").alias("error_before"), error("probability").alias("error_after")
    ).write.parquet(f"{path}/report")
    log = tables.decision_log(spark, folder).select("decision_id", normalized_model().alias("model"), "model_version", "score")
    with_probability(log, curves).write.parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")
