"""Training, tuning and scoring of the three classifiers with `pyspark.ml`.

Feature encoding is fitted once on training rows and shared by every candidate. Candidate fits
read persisted feature rows (MEMORY_AND_DISK: spills instead of failing, and lost blocks are
recomputed from lineage if an executor dies). Candidates are ranked by the distributed exact
AUC of `creditlab.operators.roc`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.functions.bounded import collect_bounded
from creditlab.operators import roc
from creditlab.operators.deep_trees import DeepTree, cell_scores
from creditlab.operators.features import fitted_widths, slot_names, standard_chain
from creditlab.operators.prepare import CREDIT_SPEC, FeatureSpec
from creditlab.operators.tree_depths import leaf_scores

SEED = 42
LOGISTIC_TOL = 1e-10
LOGISTIC_MAX_ITER = 500

# Up to so many rows or levels, a tree has few enough nodes for every task to send the statistics of all of them.
SMALL_TREE_ROWS = 100_000
SHALLOW_TREE = 12

# Candidates fitted at the same time: small jobs that wait for one another leave a cluster idle.
PARALLEL_FITS = 8


def logistic(reg_param: float) -> LogisticRegression:
    """L2-regularised binary logistic regression; the penalty is on standardized coefficients,
    the intercept is free and zero-deviation slots get coefficient 0."""
    return LogisticRegression(
        featuresCol="features", labelCol="label_d", regParam=float(reg_param), elasticNetParam=0.0,
        standardization=True, fitIntercept=True, maxIter=LOGISTIC_MAX_ITER, tol=LOGISTIC_TOL,
    )


def decision_tree(max_depth: int) -> DecisionTreeClassifier:
    """Gini tree, at most 32 thresholds per feature, at least one row per child."""
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label_d", maxDepth=int(max_depth), maxBins=32, impurity="gini",
        minInstancesPerNode=1, minInfoGain=0.0, seed=SEED, cacheNodeIds=True, checkpointInterval=10,
    )


def grow_tree(max_depth: int, rows: DataFrame, leaf_col: str = ""):
    """The fitted `decision_tree`, with one task per core however many partitions `rows` has.

    At every level, each task sends the statistics of all nodes. In a deep tree these outweigh the rows, so
    more tasks than cores only multiply what is sent and merged.
    """
    tree = decision_tree(max_depth).setLeafCol(leaf_col)
    return tree.fit(rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism))


def tree_for_scoring(max_depth: int, rows: DataFrame):
    """A tree over `rows` whose `transform` scores others, at any depth and number of rows."""
    n = 0 if max_depth <= SHALLOW_TREE else rows.count()
    return DeepTree(rows, n, max_depth, SEED) if n > SMALL_TREE_ROWS else grow_tree(max_depth, rows)


def random_forest(seed: int = SEED) -> RandomForestClassifier:
    """20 bootstrapped Gini trees of depth <= 5, sqrt(#features) candidates per split."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label_d", numTrees=20, maxDepth=5, maxBins=32, impurity="gini",
        featureSubsetStrategy="sqrt", subsamplingRate=1.0, bootstrap=True, seed=seed,
    )


def class1_probability(column: str = "probability"):
    return vector_to_array(F.col(column))[1]


def class1_raw(column: str = "rawPrediction"):
    return vector_to_array(F.col(column))[1]


def stable_layout(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition by key and sort within partitions: sampling inside tree learners then sees
    the same rows in the same order on every run, whatever the upstream shuffles did. The
    partition count defaults to the session's shuffle partitions, sized to the data; it is
    fixed rather than left to AQE, whose size-based merging would leave iterative learners with
    too few tasks to keep the cluster busy."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key)


@dataclass
class PreparedFeatures:
    """Shared input of all classifiers: encoder fitted on train rows, features persisted."""

    feature_model: PipelineModel
    rows: DataFrame  # prepared rows with `features` and `label_d`, persisted
    spec: FeatureSpec

    @property
    def widths(self) -> list[int]:
        return fitted_widths(self.feature_model)

    @property
    def slot_names(self) -> list[str]:
        return slot_names(self.widths, self.spec)

    def split(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == name)

    def inner(self, name: str) -> DataFrame:
        return self.rows.where(F.col("inner") == name)

    def featurize(self, df: DataFrame) -> DataFrame:
        return self.feature_model.transform(df).withColumn("label_d", F.col("label").cast("double"))

    def release(self) -> None:
        self.rows.unpersist()


def prepare_features(prepared: DataFrame, spec: FeatureSpec = CREDIT_SPEC) -> PreparedFeatures:
    """Fit the stock encoder on train rows and persist every prepared row with its features.

    The deduplicated, split rows are persisted once in a stable layout; the encoder's one
    aggregate and the feature transform both read that copy, so the input is scanned and
    shuffled once. Six columns, without the raw predictors, then replace it in the cache.
    """
    layout = stable_layout(prepared, spec.key).persist(StorageLevel.MEMORY_AND_DISK)
    feature_model = standard_chain(spec).build().fit(layout.where(F.col("split") == "train"))
    rows = feature_model.transform(layout).select(
        spec.key, "label", F.col("label").cast("double").alias("label_d"), "split", "inner", "features"
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    layout.unpersist()
    return PreparedFeatures(feature_model, rows, spec)


def grid_values(grid: DataFrame, model: str) -> list[tuple[int, float]]:
    """(position, value) candidates of one model from the tuning grid, in grid order."""
    rows = collect_bounded(grid.where(F.col("model") == model).select("position", "value"), 10_000, "tuning_grid")
    return sorted((int(r["position"]), float(r["value"])) for r in rows)


def fit_all(estimators: list, data: DataFrame, parallelism: int = PARALLEL_FITS) -> list:
    """Fit independent candidates concurrently; each fit is itself a distributed job."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(estimators)))) as pool:
        return list(pool.map(lambda est: est.fit(data), estimators))


@dataclass
class Tuned:
    position: int
    value: float
    table: DataFrame  # (position, value, auc, is_best)


def holdout_search(features: PreparedFeatures, candidates: list[tuple[int, float]], make_estimator,
                   score, parallelism: int = PARALLEL_FITS) -> Tuned:
    """Fit each candidate on fit rows, score validation rows, pick the best by exact AUC."""
    fit_rows = features.inner("fit")
    validation = features.inner("validation")
    models = fit_all([make_estimator(v) for _, v in candidates], fit_rows, parallelism)
    scored = None
    for (position, _), model in zip(candidates, models):
        part = model.transform(validation).select(F.lit(position).alias("position"), score.alias("score"), "label_d")
        scored = part if scored is None else scored.unionByName(part)
    return _best_by_auc(scored, candidates)


def holdout_depth_search(features: PreparedFeatures, candidates: list[tuple[int, float]], rank_on: str = "rawPrediction") -> Tuned:
    """The same search over maxDepth, ranked by class-1 rows in the leaf (rawPrediction) or their share (probability).

    Only the deepest tree is grown: cut at a candidate's depth, it is that candidate's tree. Validation
    rows are counted per leaf before the candidates score them.
    """
    depths, share = [int(value) for _, value in candidates], rank_on == "probability"
    fit, validation = features.inner("fit"), features.inner("validation")
    if (n := fit.count()) > SMALL_TREE_ROWS and max(depths) > SHALLOW_TREE:
        cells, _ = cell_scores(fit, validation, n, depths, share, SEED)
        leaves = cells.groupBy("scores").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
        counted = leaves.select("scores", F.inline(F.array(
            F.struct(F.lit(0.0).alias("label_d"), F.col("zeros").alias("n")),
            F.struct(F.lit(1.0).alias("label_d"), F.col("ones").alias("n")),
        )))
    else:
        model = grow_tree(max(depths), fit, "leaf")
        scores = leaf_scores(features.rows.sparkSession, model, depths, share)
        counted = model.transform(validation).groupBy("leaf", "label_d").agg(F.count(F.lit(1)).alias("n")).join(scores, "leaf")
    positions = F.array(*[F.lit(position) for position, _ in candidates])
    scored = counted.select("label_d", "n", F.explode(F.arrays_zip(positions.alias("position"), F.col("scores").alias("score"))).alias("each"))
    return _best_by_auc(scored.select("each.*", "label_d", "n"), candidates, weight="n")


def _best_by_auc(scored: DataFrame, candidates: list[tuple[int, float]], weight: str | None = None) -> Tuned:
    """The highest AUC wins, the smallest grid position on ties. The AUC table has one row per
    candidate, so it is brought to the driver once and the choice is made there."""
    auc_rows = collect_bounded(roc.exact_auc(scored, ["position"], label="label_d", weight=weight), 10_000, "candidate AUCs")
    aucs = {int(r["position"]): r["auc"] for r in auc_rows}
    ranked = sorted(candidates, key=lambda c: (aucs.get(c[0]) is None, -(aucs.get(c[0]) or 0.0), c[0]))
    position, value = ranked[0]
    table = scored.sparkSession.createDataFrame(
        [(p, v, aucs.get(p), p == position) for p, v in candidates],
        "position int, value double, auc double, is_best boolean",
    )
    return Tuned(position, value, table)


def coefficient_table(model, names: list[str]):
    """[(slot, feature, coefficient)] of a fitted logistic model plus the intercept row."""
    coefficients = model.coefficients.toArray().tolist()
    rows = [(i, names[i], float(c)) for i, c in enumerate(coefficients)]
    rows.append((None, "intercept", float(model.intercept)))
    return rows


def scored_rows(model, rows: DataFrame, key: str = "application_id") -> DataFrame:
    """(key, label, probability, prediction) with prediction = 1.0 iff probability > 0.5."""
    out = model.transform(rows).select(key, "label", class1_probability().alias("probability"))
    return out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


def train_forest(features: PreparedFeatures, seed: int = SEED):
    return random_forest(seed).fit(features.split("train"))
