"""Jobs that judge models: compared with NumPy models fitted on rows selected by SQL or pandas."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duckdb_result
from creditlab.operators.prepare import CREDIT_SPEC, FeatureSpec
from creditlab.plans import decisions, model_review, preparation, training
from creditlab.sources import tables
from creditlab.sources.csv_files import read_csv
from creditlab.sources.intake import last_records
from test_models import newton_logistic

USABLE = " AND ".join(
    [f"a.{c} IN (SELECT code FROM code_book WHERE attribute = '{c}')" for c in CREDIT_SPEC.categorical]
    + [f"a.{c} IS NOT NULL AND NOT isnan(a.{c}::DOUBLE)" for c in CREDIT_SPEC.numeric]
)


def labelled_before(folder: str, moment: str, where: str):
    """Usable applications with the label that reports recorded before `moment`, else intake, give."""
    return duckdb_result(folder, f"""
        WITH a AS (SELECT DISTINCT ON (application_id) * FROM loan_applications),
        r AS (SELECT application_id, arg_max(creditability, (recorded_at, update_id)) AS reported
              FROM outcome_updates WHERE recorded_at < TIMESTAMPTZ '{moment}+00' GROUP BY 1)
        SELECT a.*, coalesce(r.reported, a.creditability) AS label FROM a LEFT JOIN r USING (application_id)
        WHERE coalesce(r.reported, a.creditability) IS NOT NULL AND {USABLE} AND {where}
    """)


def encode(rows, widths: list[int]) -> np.ndarray:
    codes = [
        (rows[c].to_numpy()[:, None] == np.arange(w)).astype(float) for c, w in zip(CREDIT_SPEC.categorical, widths)
    ]
    return np.hstack([*codes, rows[list(CREDIT_SPEC.numeric)].to_numpy(dtype=float)])


def pair_auc(score, label) -> float:
    good, bad = score[label == 1][:, None], score[label == 0][None, :]
    return float(((good > bad) + 0.5 * (good == bad)).mean())


def test_backtest_matches_a_model_fitted_on_what_was_known(spark, small_dir):
    found = {r["quarter"]: r for r in model_review.out_of_time_backtest(spark, small_dir).collect()}
    for quarter, start, end in (("2024-Q3", "2024-07-01", "2024-10-01"), ("2025-Q4", "2025-10-01", "2026-01-01")):
        before = f"TIMESTAMPTZ '{start} 00:00:00+00'"
        train = labelled_before(small_dir, f"{start} 00:00:00", f"submitted_at < {before} AND ingested_at < {before}")
        test = labelled_before(small_dir, "9999-01-01 00:00:00",
                               f"submitted_at >= {before} AND submitted_at < TIMESTAMPTZ '{end} 00:00:00+00'")
        widths = [int(train[c].max()) for c in CREDIT_SPEC.categorical]
        w, b = newton_logistic(encode(train, widths), train["label"].to_numpy(dtype=float), training.FIT_REG_PARAM)
        odds, label = encode(test, widths) @ w + b, test["label"].to_numpy()
        row = found[quarter]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert row["accuracy"] == pytest.approx(float(((odds > 0) == (label == 1)).mean()), abs=1.5 / len(test))
        assert row["auc"] == pytest.approx(pair_auc(odds, label), abs=2e-3)


def test_backtest_without_rows_is_empty(spark, small_dir, scratch):
    for name in ("loan_applications", "outcome_updates", "code_book"):
        rows = tables.read_table(spark, small_dir, name)
        (rows if name == "code_book" else rows.limit(0)).write.parquet(f"{scratch}/{name}.parquet")
    assert model_review.out_of_time_backtest(spark, scratch).collect() == []
    assert model_review.attribute_information_value(spark, scratch).collect() == []


def test_challenger_matches_counting_pairs(spark, small_dir):
    new = training.logistic_regression_workflow(spark, small_dir).toPandas()
    old = decisions.latest_decision_per_application(spark, small_dir).toPandas().dropna(subset=["score"])
    pairs = old.merge(new, on="application_id", suffixes=("_old", "_new"))
    found = {r["model"]: r for r in model_review.challenger_comparison(spark, small_dir).collect()}
    assert set(found) == set(pairs["model"])
    for model, rows in pairs.groupby("model"):
        old_right, new_right = rows["prediction_old"] == rows["label"], rows["prediction_new"] == rows["label"]
        row = found[model]
        assert row["n"] == len(rows)
        assert (row["only_deployed_right"], row["only_challenger_right"]) == (
            (old_right & ~new_right).sum(), (new_right & ~old_right).sum()
        )
        assert row["deployed_accuracy"] == pytest.approx(old_right.mean())
        assert row["challenger_accuracy"] == pytest.approx(new_right.mean())
        label = rows["label"].to_numpy()
        assert row["deployed_auc"] == pytest.approx(pair_auc(rows["score"].to_numpy(), label))
        assert row["challenger_auc"] == pytest.approx(pair_auc(rows["probability"].to_numpy(), label))


def test_reasons_match_effects_computed_per_row(spark, small_dir):
    scores = training.score_pending_applications(spark, small_dir).toPandas().set_index("application_id")
    train = preparation.prepare_dataset(spark, small_dir).where("split = 'train'").toPandas()
    widths = [int(train[c].max()) for c in CREDIT_SPEC.categorical]
    x = encode(train, widths)
    w, _ = newton_logistic(x, train["label"].to_numpy(dtype=float), float(scores["reg_param"].iloc[0]))
    pending = training.pending_rows(spark, small_dir).toPandas().set_index("application_id")
    found = {r["application_id"]: r for r in model_review.rejection_reasons(spark, small_dir).collect()}
    assert set(found) == set(scores.index[scores["prediction"] == 0.0]) and found
    edges = np.cumsum([0, *widths, *[1] * len(CREDIT_SPEC.numeric)])
    for key, row in found.items():
        terms = (encode(pending.loc[[key]], widths)[0] - x.mean(axis=0)) * w
        effects = {name: terms[a:b].sum() for name, a, b in zip(CREDIT_SPEC.predictors, edges, edges[1:])}
        expected = sorted((e, name) for name, e in effects.items() if e < 0)[:3]
        assert row["probability"] == pytest.approx(scores.loc[key, "probability"])
        assert len(row["reasons"]) == len(expected)
        # Effects that are nearly equal may change places between two solvers.
        assert [effects[name] for name in row["reasons"]] == pytest.approx([e for e, _ in expected], rel=0.01)


def test_last_record_counts_even_if_incomplete(spark):
    rows = [(1, 2, 7, 5), (1, 9, 7, 6), (2, 3, 7, None), (2, 4, 8, 1)]
    records = spark.createDataFrame(rows, "file_id long, line_no int, application_id long, age_years int")
    kept = {r["application_id"]: (r["file_id"], r["line_no"], r["age_years"]) for r in last_records(records).collect()}
    assert kept == {7: (2, 3, None), 8: (2, 4, 1)}


def test_uploaded_lines_give_one_split_for_all_models(spark, small_dir, scratch):
    report = training.csv_to_model_report(spark, small_dir, f"{scratch}/run").toPandas()
    cells = report[report["metric"] == "confusion"].groupby(["label", "model"])["value"].sum().unstack()
    assert set(cells.columns) == set(training.CLASSIFIERS)
    assert (cells.nunique(axis=1) == 1).all()
    assert spark.read.parquet(f"{scratch}/run/pca_projection").count() > cells.iloc[:, 0].sum()
    assert spark.read.parquet(f"{scratch}/run/intake").where("not valid and reason is null").count() == 0


def test_any_csv_file_can_be_trained_on(spark, scratch):
    # Made-up loans: large amounts and grade 2 are mostly not repaid.
    amount = (F.col("id") * 37 % 100).cast("double")
    grade = (F.col("id") % 3 + 1).cast("int")
    spark.range(600).select(
        F.col("id").alias("loan"), (amount + 20 * (grade == 2).cast("int") < 60).cast("int").alias("repaid"),
        grade.alias("grade"), amount.alias("amount"), (F.col("id") % 7).alias("months"),
    ).write.option("header", True).csv(f"{scratch}/loans")
    codes = spark.createDataFrame([("grade", c) for c in (1, 2, 3)], "attribute string, code int")
    grid = spark.createDataFrame(
        [("logistic_regression", 0, 0.01), ("decision_tree", 0, 3.0), ("decision_tree", 1, 5.0)],
        "model string, position int, value double",
    )
    spec = FeatureSpec(key="loan", label="repaid", categorical=("grade",), numeric=("amount", "months"))
    report = training.compare_models(read_csv(spark, f"{scratch}/loans"), codes, grid, f"{scratch}/out", spec).toPandas()
    accuracy = report[report["metric"] == "accuracy"].set_index("model")["value"]
    assert set(accuracy.index) == set(training.CLASSIFIERS) and accuracy.min() > 0.9
    assert spark.read.parquet(f"{scratch}/out/pca_projection").columns == ["loan", "pc1", "pc2", "pc3"]
