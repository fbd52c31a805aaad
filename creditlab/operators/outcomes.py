"""Outcome reports and current labels.

Outcome reports arrive late, twice, out of order and sometimes disagree. The latest report of an
application (by recorded_at, ties to the larger update_id) decides its label. "Latest" is a
`max` over a struct, an associative aggregate: Spark combines it map-side before the shuffle, so
an application with millions of reports costs one row per partition, and the result does not
depend on the order in which reports arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.functions.columns import normalized_source
from creditlab.operators.dedupe import one_per_key


def latest_report_struct() -> Column:
    """Ordering struct of a report: later recorded_at wins, then the larger update_id."""
    return F.struct(
        F.col("recorded_at"), F.col("update_id"), F.col("creditability"), normalized_source("source").alias("source")
    )


def latest_outcomes(reports: DataFrame) -> DataFrame:
    """One row per reported application: its latest report, report count and disagreement flag."""
    agg = reports.groupBy("application_id").agg(
        F.max(latest_report_struct()).alias("latest"),
        F.count(F.lit(1)).alias("n_reports"),
        (F.min("creditability") != F.max("creditability")).alias("disagree"),
    )
    return agg.select(
        "application_id",
        F.col("latest.update_id").alias("update_id"),
        F.col("latest.creditability").alias("creditability"),
        F.col("latest.recorded_at").alias("recorded_at"),
        F.col("latest.source").alias("source"),
        "n_reports",
        "disagree",
    )


def distinct_applications(applications: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Applications with re-delivered exact repeats removed.

    Project first so the shuffle carries only the needed columns; copies are equal in every
    column, so deduplicating the projection equals projecting the deduplicated table.
    """
    projected = applications.select(*columns) if columns else applications
    return one_per_key(projected) if "application_id" in projected.columns else projected.dropDuplicates()


def current_labels(applications: DataFrame, reports: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """(application_id, intake_label, report_label, label): label is the latest report's, else intake's.

    `carried` names further columns of the applications to keep.

    Reports on unknown applications are dropped by the left join.
    """
    apps = distinct_applications(applications, ["application_id", "creditability", *carried]).withColumnRenamed(
        "creditability", "intake_label"
    )
    latest = latest_outcomes(reports).select(
        "application_id", F.col("creditability").alias("report_label"), F.col("recorded_at").alias("report_recorded_at")
    )
    return apps.join(latest, "application_id", "left").withColumn(
        "label", F.coalesce(F.col("report_label"), F.col("intake_label"))
    )


def snapshot_from(applications: DataFrame, latest: DataFrame) -> DataFrame:
    """The labelled application table: one row per application, label set by its latest report.

    `latest` holds one row per application with update_id, creditability and recorded_at. The
    result keeps `last_update_id` so that later merges can order ties exactly.
    """
    apps = applications.dropDuplicates(["application_id"])
    rep = latest.select(
        "application_id",
        F.col("creditability").alias("_report_label"),
        F.col("recorded_at").alias("last_recorded_at"),
        F.col("update_id").alias("last_update_id"),
    )
    joined = apps.join(rep, "application_id", "left")
    has_report = F.col("last_recorded_at").isNotNull()
    return joined.select(
        *[
            F.coalesce(F.col("_report_label"), F.col(c)).alias(c) if c == "creditability" else F.col(c)
            for c in applications.columns
        ],
        F.when(has_report, F.lit("report")).otherwise(F.lit("intake")).alias("label_source"),
        "last_recorded_at",
        "last_update_id",
    )


def intake_snapshot(applications: DataFrame) -> DataFrame:
    """Snapshot before any report: one row per application with its intake label."""
    return applications.dropDuplicates(["application_id"]).select(
        *applications.columns,
        F.lit("intake").alias("label_source"),
        F.lit(None).cast("timestamp").alias("last_recorded_at"),
        F.lit(None).cast("bigint").alias("last_update_id"),
    )


def merge_reports(snapshot: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert reports into a stored snapshot by application_id.

    A report replaces the stored label only when it is later than the one already applied
    (recorded_at, then update_id), so older reports arriving after newer ones never win and
    merging the same reports twice changes nothing. Applications without any report keep
    their intake label.
    """
    incoming = latest_outcomes(reports).select(
        "application_id",
        F.struct(F.col("recorded_at"), F.col("update_id"), F.col("creditability")).alias("_new"),
    )
    stored = snapshot.withColumn(
        "_old",
        F.when(
            F.col("last_recorded_at").isNotNull(),
            F.struct(
                F.col("last_recorded_at").alias("recorded_at"),
                F.col("last_update_id").alias("update_id"),
                F.col("creditability"),
            ),
        ),
    )
    joined = stored.join(incoming, "application_id", "left")
    winner = F.greatest(F.col("_old"), F.col("_new"))
    out_cols = []
    for c in snapshot.columns:
        if c == "creditability":
            out_cols.append(F.coalesce(winner.getField("creditability"), F.col("creditability")).alias(c))
        elif c == "label_source":
            out_cols.append(F.when(winner.isNotNull(), F.lit("report")).otherwise(F.col(c)).alias(c))
        elif c == "last_recorded_at":
            out_cols.append(winner.getField("recorded_at").alias(c))
        elif c == "last_update_id":
            out_cols.append(winner.getField("update_id").alias(c))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)
