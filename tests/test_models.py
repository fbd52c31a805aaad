"""Trained models against independent NumPy solutions, and workflow laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from creditlab.operators import classifiers as clf, deep_trees
from creditlab.plans import preparation, projection, training


def newton_logistic(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[np.ndarray, float]:
    """Minimise mean log-loss + reg/2 * sum((w_j * sd_j)^2), intercept free; sd_j = 0 -> w_j = 0."""
    sd = x.std(axis=0, ddof=1)
    live = sd > 0
    z = x[:, live] / sd[live]
    z1 = np.hstack([z, np.ones((len(z), 1))])
    beta = np.zeros(z1.shape[1])
    penalty = np.full(z1.shape[1], reg)
    penalty[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(z1 @ beta)))
        grad = z1.T @ (p - y) / len(y) + penalty * beta
        hess = (z1 * (p * (1 - p))[:, None]).T @ z1 / len(y) + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    w = np.zeros(x.shape[1])
    w[live] = beta[:-1] / sd[live]
    return w, float(beta[-1])


@pytest.fixture(scope="module")
def train_matrix(spark, small_dir):
    rows = preparation.standard_features(spark, small_dir).where(F.col("split") == "train")
    labels = preparation.prepare_dataset(spark, small_dir).select("application_id", "label")
    data = rows.join(labels, "application_id").orderBy("application_id").collect()
    x = np.array([r["features"] for r in data], dtype=float)
    y = np.array([r["label"] for r in data], dtype=float)
    return x, y


def test_logistic_coefficients_match_newton(spark, small_dir, train_matrix):
    x, y = train_matrix
    w, b = newton_logistic(x, y, training.FIT_REG_PARAM)
    got = {r["feature"]: (r["slot"], r["coefficient"]) for r in training.logistic_regression_fit(spark, small_dir).collect()}
    assert got["intercept"][1] == pytest.approx(b, abs=1e-4)
    for feature, (slot, coefficient) in got.items():
        if slot is None:
            continue
        assert coefficient == pytest.approx(w[slot], abs=1e-4 * max(1.0, abs(w[slot]))), feature
    dead = [s for s in range(x.shape[1]) if x[:, s].std() == 0]
    assert dead and all(got_slot[1] == 0.0 for got_slot in got.values() if got_slot[0] in dead)


def matrix_of(spark, folder, inner: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the fit or validation rows."""
    rows = preparation.standard_features(spark, folder).select("application_id", "features")
    labels = preparation.prepare_dataset(spark, folder).where(F.col("inner") == inner).select("application_id", "label")
    data = rows.join(labels, "application_id").orderBy("application_id").collect()
    return np.array([r["features"] for r in data], dtype=float), np.array([r["label"] for r in data], dtype=float)


@pytest.fixture(scope="module")
def fit_matrix(spark, small_dir):
    return matrix_of(spark, small_dir, "fit")


@pytest.fixture(scope="module")
def validation_matrix(spark, small_dir):
    return matrix_of(spark, small_dir, "validation")


def pair_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Share of pairs of a positive and a negative in which the positive scores higher, ties half."""
    apart = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((apart > 0).mean() + (apart == 0).mean() / 2)


def test_regularization_path_shrinks(spark, small_dir, fit_matrix):
    path = training.logistic_regularization_path(spark, small_dir).collect()
    regs = sorted({r["reg_param"] for r in path})
    assert len(regs) == 5
    x, y = fit_matrix
    sizes = []
    for reg in regs:
        found = {r["feature"]: r["coefficient"] for r in path if r["reg_param"] == reg}
        w, b = newton_logistic(x, y, reg)
        assert list(found.values()) == pytest.approx([*w, b], abs=1e-3)
        sizes.append(np.linalg.norm(np.array([value for name, value in found.items() if name != "intercept"]) * x.std(axis=0)))
    assert all(smaller < 0.9 * larger for larger, smaller in zip(sizes, sizes[1:]))


def test_holdout_aucs_equal_those_of_an_independent_fit(spark, small_dir, fit_matrix, validation_matrix):
    x, y = validation_matrix
    rows = training.holdout_grid_search(spark, small_dir).collect()
    assert len(rows) == 5
    for r in rows:
        w, b = newton_logistic(*fit_matrix, r["reg_param"])
        assert r["validation_auc"] == pytest.approx(pair_auc(x @ w + b, y), abs=2e-3)
        swapped = newton_logistic(x, y, r["reg_param"])[0]
        assert abs(pair_auc(fit_matrix[0] @ swapped, fit_matrix[1]) - r["validation_auc"]) > 5e-3


def test_holdout_marks_one_best(spark, small_dir):
    rows = training.holdout_grid_search(spark, small_dir).collect()
    assert sum(r["is_best"] for r in rows) == 1
    best = [r for r in rows if r["is_best"]][0]
    top = max(r["validation_auc"] for r in rows)
    assert best["validation_auc"] == top
    assert best["position"] == min(r["position"] for r in rows if r["validation_auc"] == top)


@pytest.mark.parametrize("job", ["decision_tree_workflow", "tree_tuning_by_probability"])
def test_tree_depth_is_the_best_on_validation_rows(spark, small_dir, fit_matrix, validation_matrix, job):
    """Trees of every depth, fitted here, ranked by class-1 rows in the leaf or by their share."""
    frames = [
        spark.createDataFrame([(Vectors.dense(row), float(label)) for row, label in zip(*data)], ["features", "label"])
        for data in (fit_matrix, validation_matrix)
    ]
    column = "rawPrediction" if job == "decision_tree_workflow" else "probability"
    aucs = []
    for depth in (1, 3, 5, 10, 15, 20, 25):
        scored = DecisionTreeClassifier(maxDepth=depth).fit(frames[0]).transform(frames[1]).select(column, "label").collect()
        aucs.append((-pair_auc(np.array([r[0][1] for r in scored]), np.array([r[1] for r in scored])), depth))
    found = getattr(training, job)(spark, small_dir).collect()
    assert {r["max_depth"] for r in found} == {min(aucs)[1]}
    if job == "tree_tuning_by_probability":
        assert found[0]["validation_auc"] == pytest.approx(-min(aucs)[0], abs=1e-12)
    held_out = preparation.prepare_dataset(spark, small_dir).where("split = 'test'").select("application_id", "label").collect()
    assert sorted((r["application_id"], r["label"]) for r in found) == sorted(map(tuple, held_out))


@pytest.mark.parametrize("rank_on", ["rawPrediction", "probability"])
def test_one_tree_ranks_all_depths_as_their_own_trees_do(spark, medium_dir, monkeypatch, rank_on):
    features = clf.prepare_features(preparation.prepared_rows(spark, medium_dir))
    candidates = training.tree_candidates(spark, medium_dir)
    score = clf.class1_raw() if rank_on == "rawPrediction" else clf.class1_probability()
    wanted = clf.holdout_search(features, candidates, clf.decision_tree, score)
    grown, tree = [], clf.decision_tree
    monkeypatch.setattr(clf, "decision_tree", lambda depth: grown.append(depth) or tree(depth))
    found = clf.holdout_depth_search(features, candidates, rank_on)
    features.release()
    assert grown == [25]
    assert found.value == wanted.value
    for a, b in zip(found.table.collect(), wanted.table.collect()):
        assert a["value"] == b["value"] and a["auc"] == pytest.approx(b["auc"], abs=1e-12)


@pytest.mark.parametrize("rank_on", ["rawPrediction", "probability"])
def test_branches_grown_in_tasks_of_their_own_make_the_same_tree(spark, medium_dir, monkeypatch, rank_on):
    """Over many rows, no learner sees all nodes of the deepest tree; every depth scores as its own tree does."""
    features = clf.prepare_features(preparation.prepared_rows(spark, medium_dir))
    candidates = training.tree_candidates(spark, medium_dir)
    wanted = clf.holdout_depth_search(features, candidates, rank_on)
    monkeypatch.setattr(clf, "SMALL_TREE_ROWS", 1000)
    monkeypatch.setattr(deep_trees, "BRANCH_ROWS", 200)
    monkeypatch.setattr(clf, "grow_tree", None)
    found = clf.holdout_depth_search(features, candidates, rank_on)
    assert found.value == wanted.value
    for a, b in zip(found.table.collect(), wanted.table.collect()):
        assert a["value"] == b["value"] and a["auc"] == pytest.approx(b["auc"], abs=1e-12)
    features.release()


def test_a_deep_tree_over_many_rows_scores_as_one_grown_at_once(spark, medium_dir, monkeypatch):
    features = clf.prepare_features(preparation.prepared_rows(spark, medium_dir))
    train, test = features.split("train"), features.split("test")
    monkeypatch.setattr(deep_trees, "BRANCH_ROWS", 200)
    whole = clf.grow_tree(20, train).transform(test)
    monkeypatch.setattr(clf, "SMALL_TREE_ROWS", 1000)
    parts = clf.tree_for_scoring(20, train)
    assert isinstance(parts, deep_trees.DeepTree)
    columns = ["application_id", "prediction", clf.class1_probability().alias("p")]
    found, wanted = ({r[0]: r[1:] for r in df.select(columns).collect()} for df in (parts.transform(test), whole))
    features.release()
    assert found.keys() == wanted.keys()
    assert all(found[key] == pytest.approx(wanted[key], abs=1e-12) for key in wanted)


def test_equal_rows_are_grown_as_one(spark, medium_dir, monkeypatch):
    """A tree over a table that holds every row twice costs the learner no more, and scores the same."""
    features = clf.prepare_features(preparation.prepared_rows(spark, medium_dir))
    train, test = features.split("train"), features.split("test")
    monkeypatch.setattr(deep_trees, "BRANCH_ROWS", 200)
    grown, fit = [], deep_trees.DecisionTreeRegressor.fit
    monkeypatch.setattr(deep_trees.DecisionTreeRegressor, "fit", lambda self, rows: grown.append(rows.count()) or fit(self, rows))
    once, twice = (
        {tuple(r["bins"]): r["scores"] for r in deep_trees.cell_scores(rows, test, train.count(), [3, 20], True, clf.SEED)[0].collect()}
        for rows in (train, train.unionAll(train))
    )
    features.release()
    assert grown[0] == grown[1] > 0
    assert once == twice


def test_a_tree_grows_with_no_more_tasks_than_cores(spark, medium_dir):
    """Each task sends statistics of every node, so a table in many partitions must not mean many tasks."""
    context = spark.sparkContext
    features = clf.prepare_features(preparation.prepared_rows(spark, medium_dir))
    rows = features.split("train").repartition(40, "application_id").persist()
    rows.count()
    context.setJobGroup("tree", "grow a tree")
    model = clf.grow_tree(12, rows)
    context.setLocalProperty("spark.jobGroup.id", None)
    rows.unpersist()
    features.release()
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("tree") for s in tracker.getJobInfo(job).stageIds]
    ran = [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]
    assert model.depth == 12 and len(ran) > 12
    assert max(ran) <= context.defaultParallelism


def _majority_share(spark, folder):
    rows = preparation.class_balance_baseline(spark, folder).collect()
    return max(r["share"] for r in rows), sum(r["n"] for r in rows)


@pytest.mark.parametrize("job", ["logistic_train_and_evaluate", "decision_tree_train_and_evaluate",
                                 "random_forest_train_and_evaluate"])
def test_reports_beat_the_majority_class(spark, medium_dir, job):
    report = getattr(training, job)(spark, medium_dir).collect()
    share, n_test = _majority_share(spark, medium_dir)
    cells = [r for r in report if r["metric"] == "confusion"]
    assert sum(r["value"] for r in cells) == n_test
    accuracy = [r["value"] for r in report if r["metric"] == "accuracy"][0]
    assert accuracy >= share - 0.02


def test_forest_is_repeatable(spark, small_dir):
    a = training.random_forest_workflow(spark, small_dir).orderBy("application_id").collect()
    b = training.random_forest_workflow(spark, small_dir).orderBy("application_id").collect()
    assert a == b
    assert all(0.0 <= r["probability"] <= 1.0 for r in a)


def test_pca_matches_eigendecomposition(spark, small_dir):
    rows = preparation.assemble_features(spark, small_dir).orderBy("application_id").collect()
    x = np.array([r["features"] for r in rows])
    cov = np.cov(x, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:3]
    axes = vectors[:, order].T
    for k in range(3):
        if axes[k][np.argmax(np.abs(axes[k]))] < 0:
            axes[k] = -axes[k]
    fit = projection.pca_fit(spark, small_dir).collect()
    for r in fit:
        j = preparation.RAW_ORDER.index(r["feature"])
        assert r["loading"] == pytest.approx(axes[r["component"] - 1][j], abs=1e-7)
        assert r["explained_variance"] == pytest.approx(values[order][r["component"] - 1] / np.trace(cov), rel=1e-9)
    projected = projection.pca_workflow(spark, small_dir).orderBy("application_id").collect()
    expected = x @ axes.T
    got = np.array([[r["pc1"], r["pc2"], r["pc3"]] for r in projected])
    assert np.allclose(got, expected, rtol=1e-9, atol=1e-6)
    assert np.allclose(axes @ axes.T, np.eye(3), atol=1e-12)


def test_embedding_spectrum(spark, small_dir):
    rows = projection.embedding_vectors(spark, small_dir).collect()
    x = np.array([r["e"] for r in rows])
    cov = np.cov(x, rowvar=False)
    values = np.sort(np.linalg.eigvalsh(cov))[::-1][:3]
    got = sorted(projection.embedding_pca_variance(spark, small_dir).collect(), key=lambda r: r["component"])
    for k, r in enumerate(got):
        assert r["eigenvalue"] == pytest.approx(values[k], rel=1e-8)
        assert r["explained_variance"] == pytest.approx(values[k] / np.trace(cov), rel=1e-8)


def test_pca_project_axes_ignore_test_rows(spark, small_dir):
    out = projection.pca_project(spark, small_dir)
    split = preparation.train_test_split(spark, small_dir)
    joined = out.join(split, "application_id")
    assert joined.where(F.col("split") != "test").count() == 0
    assert out.count() == joined.count()
    raw = preparation.assemble_features(spark, small_dir).join(split, "application_id").select("application_id", "features", "split").collect()
    train = np.array([r["features"] for r in raw if r["split"] == "train"])
    axes = np.linalg.eigh(np.cov(train, rowvar=False))[1][:, ::-1][:, :3]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(3)])
    rows = {r["application_id"]: np.array(r["features"]) for r in raw}
    for r in out.collect():
        assert (r["pc1"], r["pc2"], r["pc3"]) == pytest.approx(tuple(rows[r["application_id"]] @ axes), rel=1e-9, abs=1e-6)


def test_preview_shows_the_first_rows(spark, small_dir):
    every = sorted(map(tuple, projection.pca_workflow(spark, small_dir).collect()))
    shown = sorted(map(tuple, projection.preview_rows(spark, small_dir).collect()))
    assert len(shown) == 20
    for row, wanted in zip(shown, every):
        assert row == pytest.approx(wanted, rel=1e-9)


def test_calibration_deciles_cover_all_pairs(spark, small_dir):
    from creditlab.plans import decisions, monitoring

    rows = monitoring.calibration_by_decile(spark, small_dir).collect()
    pairs = decisions.labelled_decisions(spark, small_dir).where(F.col("score").isNotNull())
    expected = {r["model"]: r["count"] for r in pairs.groupBy("model").count().collect()}
    for model, n in expected.items():
        mine = [r for r in rows if r["model"] == model]
        assert sum(r["n"] for r in mine) == n
        assert all(1 <= r["decile"] <= 10 and 0.0 <= r["good_rate"] <= 1.0 for r in mine)
        ordered = sorted(mine, key=lambda r: r["decile"])
        assert all(a["max_score"] <= b["min_score"] for a, b in zip(ordered, ordered[1:]))


def test_model_descriptions(spark, small_dir):
    importance = training.forest_feature_importance(spark, small_dir).collect()
    assert [r["rank"] for r in importance] == list(range(1, 22))
    assert sum(r["importance"] for r in importance) == pytest.approx(1.0)
    assert all(a["importance"] >= b["importance"] for a, b in zip(importance, importance[1:]))
    trees = training.random_forest_fit(spark, small_dir).collect()
    assert len(trees) == 20 and all(r["depth"] <= 5 for r in trees)
    tree = training.decision_tree_fit(spark, small_dir).collect()
    assert len(tree) == 21 and all(r["depth"] <= r["max_depth"] for r in tree)
    stages = training.compose_stages(spark, small_dir).orderBy("position").collect()
    assert [r["stage"] for r in stages] == ["CodeIndicatorModel", "VectorAssembler", "LogisticRegressionModel"]


def test_logistic_workflow_scores_match_newton(spark, small_dir, train_matrix):
    scored = training.logistic_regression_workflow(spark, small_dir).collect()
    reg = scored[0]["reg_param"]
    assert all(r["reg_param"] == reg for r in scored)
    x, y = train_matrix
    w, b = newton_logistic(x, y, reg)
    test_rows = preparation.standard_features(spark, small_dir).where(F.col("split") == "test").collect()
    features = {r["application_id"]: np.array(r["features"]) for r in test_rows}
    assert set(features) == {r["application_id"] for r in scored}
    for r in scored:
        p = 1 / (1 + np.exp(-(features[r["application_id"]] @ w + b)))
        assert r["probability"] == pytest.approx(p, abs=1e-5)
        if abs(p - 0.5) > 1e-4:
            assert r["prediction"] == (1.0 if p > 0.5 else 0.0)


def test_test_rows_never_change_the_model(spark, small_dir, scratch):
    """Dropping half of the test rows changes neither the coefficients nor any other score."""
    from creditlab.sources import tables

    apps = tables.applications(spark, small_dir)
    split = preparation.train_test_split(spark, small_dir)
    dropped = split.where((F.col("split") == "test") & (F.col("bucket") % 2 == 0)).select("application_id")
    apps.join(dropped, "application_id", "left_anti").write.parquet(f"{scratch}/loan_applications.parquet")
    for name in ("code_book", "tuning_grid"):
        tables.read_table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    full = {r["feature"]: r["coefficient"] for r in training.logistic_regression_fit(spark, small_dir).collect()}
    fewer = {r["feature"]: r["coefficient"] for r in training.logistic_regression_fit(spark, scratch).collect()}
    assert full.keys() == fewer.keys()
    for feature, value in full.items():
        assert fewer[feature] == pytest.approx(value, abs=1e-9), feature
    a = {r["application_id"]: r["probability"] for r in training.score_rows(spark, small_dir).collect()}
    b = {r["application_id"]: r["probability"] for r in training.score_rows(spark, scratch).collect()}
    assert set(b) < set(a)
    assert all(b[k] == pytest.approx(a[k], abs=1e-9) for k in b)
