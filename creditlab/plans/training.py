"""Classifier jobs: fit, tune, score and evaluate logistic regression, trees and forests.

Every job prepares the applications once (select, clean, split), fits the indicator encoder on
train rows, persists the feature rows for the iterative learners and releases them when the
job's result has been materialized.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.functions.bounded import collect_bounded
from creditlab.operators import classifiers as clf
from creditlab.operators import metrics
from creditlab.operators.dedupe import one_per_key
from creditlab.operators.features import standard_chain, CodeIndicatorModel
from creditlab.operators.prepare import (
    CREDIT_SPEC, FeatureSpec, codes_listed, complete_condition, prepare_dataset, valid_codes,
)
from creditlab.plans.intake import ingest_uploads
from creditlab.plans.preparation import prepared_rows
from creditlab.plans.projection import principal_projection
from creditlab.session import new_work_dir, shared_dir, stored
from creditlab.sources.intake import last_records
from creditlab.sources import tables

FIT_REG_PARAM = 0.01
DEFAULT_TREE_DEPTH = 5


def _features(spark: SparkSession, folder: str) -> clf.PreparedFeatures:
    shared_dir(spark)  # deep trees checkpoint their node ids there
    return clf.prepare_features(prepared_rows(spark, folder))


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the result loose from the persisted training rows: write it as a checkpoint in the
    session's shared checkpoint folder, so releasing the cache cannot force a retrain."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- logistic regression


def logistic_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the L2 logistic model (regParam 0.01) fitted on all train rows."""
    features = _features(spark, folder)
    try:
        model = clf.logistic(FIT_REG_PARAM).fit(features.split("train"))
        rows = clf.coefficient_table(model, features.slot_names)
    finally:
        features.release()
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def save_fit_model(spark: SparkSession, folder: str, path: str):
    """Fit encoder, assembler and the regParam 0.01 logistic model on train rows as one
    PipelineModel and save it to `path`, for scoring jobs that start later."""
    prepared = clf.stable_layout(prepared_rows(spark, folder), CREDIT_SPEC.key).withColumn(
        "label_d", F.col("label").cast("double")
    )
    model = standard_chain(CREDIT_SPEC).then(clf.logistic(FIT_REG_PARAM)).build().fit(
        prepared.where(F.col("split") == "train")
    )
    model.write().save(path)
    return model


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by the regParam 0.01 model fitted on train rows."""
    features = _features(spark, folder)
    try:
        model = clf.logistic(FIT_REG_PARAM).fit(features.split("train"))
        out = _materialize(clf.scored_rows(model, features.split("test")))
    finally:
        features.release()
    return out


def logistic_candidates(spark: SparkSession, folder: str) -> list[tuple[int, float]]:
    return clf.grid_values(tables.tuning_grid(spark, folder), "logistic_regression")


def tuned_logistic(features: clf.PreparedFeatures, grid: DataFrame, parallelism: int = clf.PARALLEL_FITS):
    """The logistic model refitted on all train rows with the regParam that won the hold-out."""
    candidates = clf.grid_values(grid, "logistic_regression")
    tuned = clf.holdout_search(features, candidates, clf.logistic, clf.class1_probability(), parallelism)
    return clf.logistic(tuned.value).fit(features.split("train"))


def tuned_tree(features: clf.PreparedFeatures, grid: DataFrame, parallelism: int = clf.PARALLEL_FITS):
    """The tree refitted on all train rows with the maxDepth that won the hold-out."""
    candidates = clf.grid_values(grid, "decision_tree")
    tuned = clf.holdout_depth_search(features, candidates)
    return clf.tree_for_scoring(int(tuned.value), features.split("train"))


def default_forest(features: clf.PreparedFeatures, grid: DataFrame, parallelism: int = clf.PARALLEL_FITS):
    """The default forest fitted on all train rows; it takes nothing from the grid."""
    return clf.train_forest(features)


CLASSIFIERS = {"logistic_regression": tuned_logistic, "decision_tree": tuned_tree, "random_forest": default_forest}


def holdout_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Validation AUC of every regParam candidate, fitted on fit rows, and the one to refit."""
    features = _features(spark, folder)
    try:
        tuned = clf.holdout_search(features, logistic_candidates(spark, folder), clf.logistic, clf.class1_probability())
    finally:
        features.release()
    return tuned.table.select(
        F.col("value").alias("reg_param"), "position", F.col("auc").alias("validation_auc"), "is_best"
    )


def logistic_regularization_path(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients at every regParam of the grid, each fitted on fit rows."""
    features = _features(spark, folder)
    try:
        candidates = logistic_candidates(spark, folder)
        models = clf.fit_all([clf.logistic(v) for _, v in candidates], features.inner("fit"))
        names = features.slot_names
        rows = [
            (value, feature, coefficient)
            for (_, value), model in zip(candidates, models)
            for _, feature, coefficient in clf.coefficient_table(model, names)
        ]
    finally:
        features.release()
    return spark.createDataFrame(rows, "reg_param double, feature string, coefficient double")


@dataclass
class LogisticRun:
    features: clf.PreparedFeatures
    reg_param: float
    model: object
    tuning: DataFrame


def run_logistic(spark: SparkSession, folder: str) -> LogisticRun:
    """Tune regParam on the hold-out, then refit the winner on all train rows."""
    features = _features(spark, folder)
    tuned = clf.holdout_search(features, logistic_candidates(spark, folder), clf.logistic, clf.class1_probability())
    model = clf.logistic(tuned.value).fit(features.split("train"))
    return LogisticRun(features, tuned.value, model, tuned.table)


def logistic_test_scores(run: LogisticRun) -> DataFrame:
    return clf.scored_rows(run.model, run.features.split("test")).withColumn("reg_param", F.lit(run.reg_param))


def logistic_regression_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by the tuned and refitted logistic model."""
    run = run_logistic(spark, folder)
    try:
        return _materialize(logistic_test_scores(run))
    finally:
        run.features.release()


def report(scored: DataFrame) -> DataFrame:
    """Held-out accuracy, confusion cells, per-class precision and recall of scored test rows."""
    return metrics.evaluation_report(metrics.cell_counts(scored, []), [])


def logistic_train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation report of the logistic workflow's test rows."""
    run = run_logistic(spark, folder)
    try:
        return _materialize(report(logistic_test_scores(run)))
    finally:
        run.features.release()


def pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct applications awaiting an outcome with every predictor present and codes listed."""
    spec = CREDIT_SPEC
    apps = one_per_key(tables.applications(spark, folder).select(spec.key, "creditability", *spec.predictors))
    codes = valid_codes(tables.code_book(spark, folder), list(spec.categorical))
    return apps.where(
        F.col("creditability").isNull() & complete_condition(spec.predictors, apps) & codes_listed(codes)
    ).withColumn("label", F.lit(None).cast("int"))


def score_pending_applications(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score every application still awaiting its outcome with the tuned logistic model.

    The predictions are written as a table (to `output`, or a fresh folder under the shared
    checkpoint folder) and read back.
    """
    run = run_logistic(spark, folder)
    try:
        pending = run.features.featurize(pending_rows(spark, folder))
        scored = clf.scored_rows(run.model, pending).select(
            "application_id", "probability", "prediction", F.lit(run.reg_param).alias("reg_param")
        )
        target = output or new_work_dir(spark, "pending-scores")
        scored.write.parquet(target)
    finally:
        run.features.release()
    return spark.read.parquet(target)


# ---------------------------------------------------------------- decision tree


def tree_candidates(spark: SparkSession, folder: str) -> list[tuple[int, float]]:
    return clf.grid_values(tables.tuning_grid(spark, folder), "decision_tree")


def run_tree(spark: SparkSession, folder: str, rank_on: str = "rawPrediction"):
    """Tune maxDepth on the hold-out ranking by class-1 leaf counts (rawPrediction) or
    probability, then refit the winner on all train rows."""
    features = _features(spark, folder)
    tuned = clf.holdout_depth_search(features, tree_candidates(spark, folder), rank_on)
    model = clf.tree_for_scoring(int(tuned.value), features.split("train"))
    return features, int(tuned.value), model, tuned


def decision_tree_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by the tree whose depth won the hold-out search."""
    features, depth, model, _ = run_tree(spark, folder)
    try:
        out = model.transform(features.split("test")).select(
            "application_id", "label", "prediction", F.lit(depth).alias("max_depth")
        )
        return _materialize(out)
    finally:
        features.release()


def decision_tree_train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation report of the tuned tree on test rows."""
    features, _, model, _ = run_tree(spark, folder)
    try:
        return _materialize(report(model.transform(features.split("test")).select("label", "prediction")))
    finally:
        features.release()


def tree_tuning_by_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Tree tuned on class-1 probability instead of leaf counts; test rows with the chosen depth
    and that depth's validation AUC."""
    features, depth, model, tuned = run_tree(spark, folder, rank_on="probability")
    try:
        auc = [r["auc"] for r in collect_bounded(tuned.table.where(F.col("is_best")), 1, "best")][0]
        out = model.transform(features.split("test")).select(
            "application_id", "label", clf.class1_probability().alias("probability"), "prediction",
            F.lit(depth).alias("max_depth"), F.lit(auc).cast("double").alias("validation_auc"),
        )
        return _materialize(out)
    finally:
        features.release()


def decision_tree_fit(spark: SparkSession, folder: str, max_depth: int = DEFAULT_TREE_DEPTH) -> DataFrame:
    """A Gini tree of the given depth fitted on train rows: its size and each slot's importance."""
    features = _features(spark, folder)
    try:
        model = clf.grow_tree(max_depth, features.split("train"))
        importances = model.featureImportances.toArray().tolist()
        rows = [
            (max_depth, model.depth, model.numNodes, slot, name, float(importances[slot]))
            for slot, name in enumerate(features.slot_names)
        ]
    finally:
        features.release()
    return spark.createDataFrame(
        rows, "max_depth int, depth int, num_nodes int, slot int, feature string, importance double"
    )


# ---------------------------------------------------------------- random forest


def random_forest_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by a default random forest trained on all train rows."""
    features = _features(spark, folder)
    try:
        model = clf.train_forest(features)
        return _materialize(clf.scored_rows(model, features.split("test")))
    finally:
        features.release()


def random_forest_train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation report of the default forest on test rows."""
    features = _features(spark, folder)
    try:
        model = clf.train_forest(features)
        return _materialize(report(clf.scored_rows(model, features.split("test"))))
    finally:
        features.release()


def random_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The default forest fitted on train rows: per tree its depth, node count and weight."""
    features = _features(spark, folder)
    try:
        model = clf.train_forest(features)
        rows = [(i, t.depth, t.numNodes, float(w)) for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
    finally:
        features.release()
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int, weight double")


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 feature slots ranked by their importance in the default forest."""
    features = _features(spark, folder)
    try:
        model = clf.train_forest(features)
        importances = model.featureImportances.toArray().tolist()
        names = features.slot_names
    finally:
        features.release()
    order = sorted(range(len(names)), key=lambda i: (-importances[i], i))
    rows = [(rank + 1, slot, names[slot], float(importances[slot])) for rank, slot in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, slot int, feature string, importance double")


# ---------------------------------------------------------------- composition and comparison


def compose_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Chain the indicator encoder, the assembler and a logistic model into one stage list, fit it
    in order on train rows and describe each fitted stage."""
    prepared = clf.stable_layout(prepared_rows(spark, folder), CREDIT_SPEC.key).withColumn(
        "label_d", F.col("label").cast("double")
    )
    chain = standard_chain(CREDIT_SPEC).then(clf.logistic(FIT_REG_PARAM))
    fitted = chain.build().fit(prepared.where(F.col("split") == "train"))
    rows = []
    for position, stage in enumerate(fitted.stages):
        if isinstance(stage, CodeIndicatorModel):
            detail = ",".join(f"{c}:{w}" for c, w in zip(stage.getInputCols(), stage.getWidths()))
            inputs, outputs = stage.getInputCols(), stage.getOutputCols()
        elif hasattr(stage, "getInputCols"):
            inputs, outputs = stage.getInputCols(), [stage.getOutputCol()]
            detail = f"inputs={len(inputs)}"
        else:
            detail = f"regParam={stage.getRegParam()},iterations={stage.summary.totalIterations}"
            inputs, outputs = [stage.getFeaturesCol()], [stage.getPredictionCol(), stage.getProbabilityCol()]
        rows.append((position, type(stage).__name__, inputs, outputs, detail))
    return spark.createDataFrame(
        rows, "position int, stage string, input_columns array<string>, output_columns array<string>, fitted string"
    )


def train_and_score(applications: DataFrame, code_book: DataFrame, grid: DataFrame, classifiers: list[str],
                    spec: FeatureSpec = CREDIT_SPEC, parallelism: int = clf.PARALLEL_FITS) -> DataFrame:
    """Test rows of any table that `spec` describes, scored by each of the named `CLASSIFIERS`.

    All share one preparation and split. Each classifier fits up to `parallelism` candidates at a time. Columns: model, the key, label, probability, prediction.
    """
    shared_dir(applications.sparkSession)  # deep trees checkpoint their node ids there
    features = clf.prepare_features(prepare_dataset(applications, code_book, spec), spec)
    try:
        # The families are independent jobs over the same cached rows; submitting them together
        # keeps the cluster busy while one of them is between iterations.
        with ThreadPoolExecutor(max_workers=len(classifiers)) as pool:
            models = list(pool.map(lambda name: CLASSIFIERS[name](features, grid, parallelism), classifiers))
        parts = [
            clf.scored_rows(model, features.split("test"), spec.key).select(F.lit(name).alias("model"), "*")
            for name, model in zip(classifiers, models)
        ]
        return stored(reduce(DataFrame.unionByName, parts), "test-scores")
    finally:
        features.release()


def compare_models(applications: DataFrame, code_book: DataFrame, grid: DataFrame, output: str,
                   spec: FeatureSpec = CREDIT_SPEC, parallelism: int = clf.PARALLEL_FITS) -> DataFrame:
    """Evaluate all three classifiers on any table that `spec` describes, then project it with PCA.

    Writes the tables `report` and `pca_projection` under `output` and returns the report.
    """
    scored = train_and_score(applications, code_book, grid, list(CLASSIFIERS), spec, parallelism)
    result = metrics.evaluation_report(metrics.cell_counts(scored, ["model"]), ["model"])
    result.write.parquet(f"{output}/report")
    principal_projection(applications, spec).write.parquet(f"{output}/pca_projection")
    return applications.sparkSession.read.parquet(f"{output}/report")


def model_comparison(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Evaluate all three classifiers on the landed applications and project them with PCA; the
    tables go to `output`, or a fresh folder under the shared checkpoint folder."""
    return compare_models(
        tables.applications(spark, folder), tables.code_book(spark, folder), tables.tuning_grid(spark, folder),
        output or new_work_dir(spark, "model-comparison"),
    )


def csv_to_model_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The same run on uploaded CSV lines: parse them, quarantine the invalid ones, keep each
    application's last record, then evaluate the classifiers and project with PCA.

    `output` receives the tables `intake` (valid and quarantined lines), `report` and `pca_projection`.
    """
    target = output or new_work_dir(spark, "csv-report")
    records, _ = ingest_uploads(spark, folder, f"{target}/intake")
    return compare_models(
        last_records(records), tables.code_book(spark, folder), tables.tuning_grid(spark, folder), target
    )
