"""Streams over small landing folders: results equal the batch results after stops and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlab.operators import outcomes
from creditlab.operators.prepare import valid_codes
from creditlab.plans import training
from creditlab.sources import intake, tables
from creditlab.streaming import jobs

T0 = dt.datetime(2025, 3, 1, 10, 0)
DECISIONS = "decision_id long, application_id long, model_name string, model_version string, score double, " \
            "prediction double, decided_at timestamp"


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/landing/{name}")


def test_decision_monitor_survives_restart(spark, scratch):
    rows = [
        (1, 10, "logistic_regression", "v1", 0.9, 1.0, T0),
        (2, 11, " LOGISTIC_REGRESSION", "v1", None, 0.0, T0 + dt.timedelta(minutes=20)),
        (3, 12, "decision_tree", "v1", 0.4, 0.0, T0 + dt.timedelta(minutes=50)),
        (4, 13, "logistic_regression", "v2", 0.2, 0.0, T0 + dt.timedelta(hours=1, minutes=5)),
        (5, 14, "logistic_regression", "v2", 0.6, 1.0, T0 + dt.timedelta(minutes=59)),
    ]
    df = spark.createDataFrame(rows, DECISIONS)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _land(df.where("decision_id <= 2"), scratch, "a")
    jobs.run_decision_monitor(spark, f"{scratch}/landing/*", df.schema, out, ckpt)
    _land(df.where("decision_id > 2"), scratch, "b")
    jobs.run_decision_monitor(spark, f"{scratch}/landing/*", df.schema, out, ckpt)
    got = {(r["model"], r["window_start"]): (r["n"], r["n_predicted_bad"], r["mean_score"])
           for r in jobs.read_decision_monitor(spark, out).collect()}
    assert got[("logistic_regression", T0)] == (3, 1, 0.75)
    assert got[("logistic_regression", T0 + dt.timedelta(hours=1))] == (1, 1, 0.2)
    assert got[("decision_tree", T0)] == (1, 1, 0.4)
    assert len(got) == 3


def test_dedupe_drops_late_copies(spark, scratch):
    schema = "application_id long, ingested_at timestamp, credit_amount double"
    first = spark.createDataFrame([(1, T0, 100.0), (2, T0, float("nan")), (2, T0, float("nan"))], schema)
    later = spark.createDataFrame([(3, T0 + dt.timedelta(days=90), 5.0), (1, T0, 100.0)], schema)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _land(first, scratch, "a")
    jobs.run_dedupe(spark, f"{scratch}/landing/*", first.schema, out, ckpt)
    _land(later, scratch, "b")
    jobs.run_dedupe(spark, f"{scratch}/landing/*", first.schema, out, ckpt)
    got = sorted(r["application_id"] for r in jobs.read_deduplicated(spark, out).collect())
    assert got == [1, 2, 3]


def test_outcome_merge_in_any_order(spark, scratch):
    apps = spark.createDataFrame([(1, 1), (2, None), (3, 0)], "application_id long, creditability int")
    schema = "update_id long, application_id long, creditability int, recorded_at timestamp, source string"
    reports = spark.createDataFrame([
        (10, 1, 0, T0 + dt.timedelta(days=2), "servicing"),
        (11, 1, 1, T0 + dt.timedelta(days=1), "collections"),
        (12, 2, 1, T0, "manual_review"),
        (13, 2, 0, T0, "servicing"),
        (14, 9, 1, T0, "servicing"),
    ], schema)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # Newer reports land first, older ones later.
    _land(reports.where("update_id in (10, 13)"), scratch, "a")
    jobs.run_outcome_merge(spark, f"{scratch}/landing/*", reports.schema, out, ckpt)
    _land(reports.where("update_id not in (10, 13)"), scratch, "b")
    jobs.run_outcome_merge(spark, f"{scratch}/landing/*", reports.schema, out, ckpt)
    merged = jobs.merged_snapshot(spark, outcomes.intake_snapshot(apps), out)
    batch = outcomes.snapshot_from(apps, outcomes.latest_outcomes(reports))
    cols = ["application_id", "creditability", "label_source", "last_recorded_at", "last_update_id"]
    assert sorted(merged.select(cols).collect()) == sorted(batch.select(cols).collect())
    assert merged.count() == 3
    # Compacting writes a new version; compacting again over the same inputs changes nothing.
    outcomes.intake_snapshot(apps).write.parquet(f"{scratch}/base")
    first = jobs.compact_snapshot(spark, f"{scratch}/base", out, f"{scratch}/v1")
    again = jobs.compact_snapshot(spark, f"{scratch}/base", out, f"{scratch}/v2")
    assert sorted(first.select(cols).collect()) == sorted(again.select(cols).collect()) == sorted(
        batch.select(cols).collect())


def test_intake_stream_waits_for_header(spark, scratch):
    header = ",".join(h for h, _ in intake.HEADER_COLUMNS)
    record = "5,1,2,24,3,0,1200,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,ok"
    lines = spark.createDataFrame(
        [(1, "f.csv", 2, record), (1, "f.csv", 3, record.replace("5,", "6,", 1)), (1, "f.csv", 1, header),
         (1, "f.csv", 4, "7,9"), (2, "g.csv", 1, header), (2, "g.csv", 2, record.replace("5,", "8,", 1))],
        "file_id long, file_name string, line_no int, line string",
    )
    codes = {c: list(range(0, 11)) for c in intake.CODED_COLUMNS}
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # File 1's records arrive over two runs before its header; file 2 arrives whole at once.
    for name, cond in (("a", "file_id = 1 and line_no = 2"), ("b", "file_id = 1 and line_no in (3, 4) or file_id = 2"),
                       ("c", "file_id = 1 and line_no = 1")):
        _land(lines.where(cond), scratch, name)
        jobs.run_intake_parse(spark, f"{scratch}/landing/*", lines.schema, codes, out, ckpt)
    valid, quarantine = jobs.read_intake(spark, out)
    assert sorted((r["file_id"], r["line_no"], r["application_id"]) for r in valid.collect()) == [
        (1, 2, 5), (1, 3, 6), (2, 2, 8)]
    assert [(r["line_no"], r["reason"]) for r in quarantine.collect()] == [(4, "field_count")]
    assert valid.where(F.col("remarks") == "ok").count() == 3


def test_decision_monitor_keeps_very_late_decisions(spark, scratch):
    rows = [
        (1, 10, "decision_tree", "v1", 0.9, 1.0, T0 + dt.timedelta(days=200)),
        (2, 11, "decision_tree", "v1", 0.3, 0.0, T0),
    ]
    df = spark.createDataFrame(rows, DECISIONS)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _land(df.where("decision_id = 1"), scratch, "a")
    jobs.run_decision_monitor(spark, f"{scratch}/landing/*", df.schema, out, ckpt)
    _land(df.where("decision_id = 2"), scratch, "b")
    jobs.run_decision_monitor(spark, f"{scratch}/landing/*", df.schema, out, ckpt)
    got = {r["window_start"]: r["n"] for r in jobs.read_decision_monitor(spark, out).collect()}
    assert got == {T0 + dt.timedelta(days=200): 1, T0: 1}


def test_waiting_lines_leave_once_their_header_is_there(spark, scratch):
    header = ",".join(h for h, _ in intake.HEADER_COLUMNS)
    lines = spark.createDataFrame([(1, 2, "7,9"), (1, 1, header), (2, 2, "8")], "file_id long, line_no int, line string")
    for i, condition in enumerate(["line_no = 2 and file_id = 1", "line_no = 1", "file_id = 2"]):
        _land(lines.where(condition), scratch, str(i))
        jobs.run_intake_parse(spark, f"{scratch}/landing/*", lines.schema, {}, f"{scratch}/out", f"{scratch}/ckpt")
    waiting = [spark.read.schema(jobs.PENDING_SCHEMA).parquet(f"{scratch}/out/pending/batch_id={i}").count() for i in range(3)]
    assert waiting == [1, 0, 1]


def test_an_application_that_arrives_very_late_is_scored(spark, small_dir, scratch):
    apps = tables.applications(spark, small_dir)
    codes = valid_codes(tables.code_book(spark, small_dir), ["account_balance", "payment_status", "sex_marital", "guarantors", "concurrent_credits"])
    training.save_fit_model(spark, small_dir, f"{scratch}/model")
    usable = jobs.usable_stream(apps, codes)
    oldest = usable.orderBy("ingested_at").first()["application_id"]
    for name, condition in (("a", F.col("application_id") != oldest), ("b", F.col("application_id") == oldest)):
        _land(apps.where(condition), scratch, name)
        jobs.run_scoring(spark, f"{scratch}/landing/*", apps.schema, f"{scratch}/model", codes, f"{scratch}/out", f"{scratch}/ckpt")
    scored = sorted(r["application_id"] for r in jobs.read_scores(spark, f"{scratch}/out").collect())
    assert scored == sorted(r["application_id"] for r in usable.select("application_id").distinct().collect())


REPORTS = "update_id long, application_id long, creditability int, recorded_at timestamp, source string"


@pytest.mark.parametrize("decisions_first", [True, False])
def test_decisions_meet_their_outcomes_at_any_pace(spark, scratch, decisions_first):
    day = dt.timedelta(days=1)
    decisions = spark.createDataFrame([
        (1, 10, " Decision_Tree", "v1", 0.9, 1.0, T0),
        (2, 11, "decision_tree", "v1", 0.1, 0.0, T0 + day),
        (3, 12, "decision_tree", "v1", 0.1, 0.0, T0 + 2 * day),
        (4, 10, "decision_tree", "v2", 0.1, 0.0, T0 + 300 * day),
        (5, 13, "decision_tree", "v2", 0.8, 1.0, T0 + 900 * day),
    ], DECISIONS)
    reports = spark.createDataFrame([
        (21, 11, 1, T0 + day, "manual_review"),  # at the instant of the decision, not after it
        (22, 10, 0, T0 + 365 * day, "servicing"),  # the last instant for decision 1
        (23, 12, 0, T0 + 367 * day + dt.timedelta(microseconds=1), "servicing"),  # just too late
        (24, 10, 1, T0 + 400 * day, "collections"),  # a year after decision 1 has passed, not after decision 4
        (25, 99, 1, T0 + 800 * day, "servicing"),
    ], REPORTS)
    early_decisions, early_reports = (4, 21) if decisions_first else (1, 24)
    for name, decided, reported in (
        ("a", f"decision_id <= {early_decisions}", f"update_id <= {early_reports}"),
        ("b", f"decision_id > {early_decisions}", f"update_id > {early_reports}"),
    ):
        _land(decisions.where(decided), f"{scratch}/decisions", name)
        _land(reports.where(reported), f"{scratch}/reports", name)
        jobs.run_decision_outcomes(
            spark, f"{scratch}/decisions/landing/*", decisions.schema, f"{scratch}/reports/landing/*", reports.schema,
            f"{scratch}/out", f"{scratch}/ckpt")
    got = jobs.read_decision_outcomes(spark, f"{scratch}/out", decisions).collect()
    assert sorted(((r["decision_id"], r["update_id"], r["outcome"], r["wrong"]) for r in got), key=str) == [
        (1, 22, 0, True), (2, None, None, None), (3, None, None, None), (4, 22, 0, False), (4, 24, 1, True), (5, None, None, None)]
    assert {r["model"] for r in got} == {"decision_tree"}
    # Decisions 2 and 3 are settled once a year has passed; only 5 still waits.
    assert jobs.read_batches(spark, f"{scratch}/out").where("update_id IS NULL").count() == 2
