"""Physical plans: no Python in the row path, no cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from creditlab.plans import decisions, landing, monitoring, outcomes, preparation, projection

JOBS = [
    decisions.prediction_label_pairs, decisions.evaluation_report, decisions.area_under_roc,
    decisions.roc_curve, decisions.decision_log_evaluation, decisions.model_agreement,
    decisions.metrics_by_branch, outcomes.latest_outcomes, outcomes.label_corrections,
    outcomes.pending_label_backlog, landing.dedupe_applications, landing.missing_value_profile,
    landing.code_range_validation, landing.approx_distinct_applicants, preparation.prepare_dataset,
    preparation.standard_features, preparation.one_hot_encode, projection.pca_workflow,
    monitoring.score_drift_by_month, monitoring.calibration_by_decile,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for name in FORBIDDEN:
        assert name not in text, name


@pytest.mark.parametrize("job", [decisions.accuracy, outcomes.pending_label_backlog, preparation.prepare_dataset,
                                 landing.late_row_report])
def test_scans_read_only_needed_columns(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    assert all("remarks" not in line and "foreign_worker" not in line for line in schemas)


@pytest.mark.parametrize("job", [decisions.evaluation_report, decisions.confusion_matrix, decisions.area_under_roc,
                                 decisions.roc_curve, decisions.decision_log_evaluation])
def test_metrics_are_derived_from_written_counts(spark, small_dir, job):
    """The join of the log with the labels has run before, once; the result never repeats it."""
    text = plan_text(job(spark, small_dir))
    assert "decision_log" not in text and "outcome_updates" not in text
