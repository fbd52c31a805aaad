"""Decision-log jobs: laws that relate the AUC, ROC and report queries to each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlab.operators import roc
from creditlab.plans import decisions, landing
from creditlab.sources import tables


def test_binned_auc_close_to_exact(spark, medium_dir):
    exact = {r["model"]: (r["n"], r["auc"]) for r in decisions.area_under_roc(spark, medium_dir).collect()}
    binned = {r["model"]: (r["n"], r["auc"]) for r in decisions.binned_area_under_roc(spark, medium_dir).collect()}
    assert set(exact) == set(binned)
    for model, (n, auc) in exact.items():
        assert binned[model][0] == n
        assert abs(binned[model][1] - auc) <= 0.01


def test_roc_area_equals_auc(spark, small_dir):
    aucs = {r["model"]: r["auc"] for r in decisions.area_under_roc(spark, small_dir).collect()}
    points = decisions.roc_curve(spark, small_dir).collect()
    for model, auc in aucs.items():
        curve = sorted((p["fpr"], p["tpr"]) for p in points if p["model"] == model)
        curve = [(0.0, 0.0), *curve]
        area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(curve, curve[1:]))
        assert area == pytest.approx(auc, abs=1e-12)


def test_report_cells_sum_to_pairs(spark, odd_dir):
    report = decisions.evaluation_report(spark, odd_dir).collect()
    pairs = decisions.prediction_label_pairs(spark, odd_dir)
    counts = {r["model"]: r["count"] for r in pairs.groupBy("model").count().collect()}
    for model, n in counts.items():
        cells = [r["value"] for r in report if r["model"] == model and r["metric"] == "confusion"]
        assert sum(cells) == n


@pytest.mark.parametrize("decisions_kept", [60, None])
def test_binned_auc_is_close_to_exact(spark, small_dir, decisions_kept):
    pairs = decisions.labelled_decisions(spark, small_dir)
    if decisions_kept:
        pairs = pairs.orderBy("decision_id").limit(decisions_kept)
    exact = {r["model"]: r["auc"] for r in roc.exact_auc(pairs, ["model"]).collect()}
    for row in roc.binned_auc(pairs, ["model"], bins=1000).collect():
        assert row["auc"] == exact[row["model"]] or abs(row["auc"] - exact[row["model"]]) <= 0.01


def test_distinct_applicants_within_five_percent(spark, medium_dir):
    exact = tables.applications(spark, medium_dir).groupBy("branch_id").agg(F.countDistinct("applicant_id").alias("n"))
    exact = {r["branch_id"]: r["n"] for r in exact.collect()}
    for row in landing.approx_distinct_applicants(spark, medium_dir).collect():
        assert abs(row["approx_applicants"] - exact[row["branch_id"]]) <= 0.05 * exact[row["branch_id"]]


def test_an_application_landed_again_with_a_changed_value_counts_twice(spark, small_dir, scratch):
    landed = spark.read.parquet(f"{small_dir}/loan_applications.parquet")
    changed = landed.where("age_years IS NOT NULL").limit(1).withColumn("age_years", (F.col("age_years") + 1).cast(landed.schema["age_years"].dataType))
    landed.union(changed).union(changed).write.parquet(f"{scratch}/loan_applications.parquet")
    before, after = (landing.missing_value_profile(spark, folder).first().n_rows for folder in (small_dir, scratch))
    assert after == before + 1
