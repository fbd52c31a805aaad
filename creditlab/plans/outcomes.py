"""Jobs over outcome reports: latest outcomes, the labelled snapshot, corrections and backlogs.

Each job takes the warehouse folder and returns a DataFrame. The SQL constants state the same
results in plain SQL over tables registered under their names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.functions.columns import month_of
from creditlab.operators import outcomes as ops
from creditlab.sources import tables

# Latest report per application and each application's current label, in SQL.
CURRENT_LABEL_CTES = """
latest_report AS (
  SELECT application_id, update_id, creditability, recorded_at, source
  FROM (SELECT *, row_number() OVER (PARTITION BY application_id
                                     ORDER BY recorded_at DESC, update_id DESC) AS rn
        FROM outcome_updates) t
  WHERE rn = 1
),
intake AS (SELECT DISTINCT application_id, creditability FROM loan_applications),
current_label AS (
  SELECT i.application_id, i.creditability AS intake_label, r.creditability AS report_label,
         coalesce(r.creditability, i.creditability) AS label
  FROM intake i LEFT JOIN latest_report r ON i.application_id = r.application_id
)
"""

LATEST_OUTCOMES_SQL = """
SELECT r.application_id, r.update_id, r.creditability, r.recorded_at, lower(trim(r.source)) AS source,
       s.n_reports, s.disagree
FROM (SELECT *, row_number() OVER (PARTITION BY application_id
                                   ORDER BY recorded_at DESC, update_id DESC) AS rn
      FROM outcome_updates) r
JOIN (SELECT application_id, count(*) AS n_reports, min(creditability) <> max(creditability) AS disagree
      FROM outcome_updates GROUP BY application_id) s ON r.application_id = s.application_id
WHERE r.rn = 1
"""


def latest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest outcome per reported application, with report count and disagreement flag."""
    return ops.latest_outcomes(tables.outcome_updates(spark, folder))


def labelled_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot with the internal tie-break column kept, as stored for later merges."""
    apps = tables.applications(spark, folder)
    latest = ops.latest_outcomes(tables.outcome_updates(spark, folder))
    return ops.snapshot_from(apps, latest)


SNAPSHOT_COLUMNS = [*tables.APPLICATION_COLUMNS, "label_source", "last_recorded_at"]

LABELLED_SNAPSHOT_BUILD_SQL = f"""
WITH {CURRENT_LABEL_CTES},
apps AS (SELECT DISTINCT * FROM loan_applications)
SELECT a.application_id, a.applicant_id, a.branch_id, a.submitted_at, a.ingested_at,
       coalesce(r.creditability, a.creditability) AS creditability,
       a.account_balance, a.duration_months, a.payment_status, a.purpose, a.credit_amount, a.savings,
       a.employment_length, a.installment_pct, a.sex_marital, a.guarantors, a.residence_years,
       a.most_valuable_asset, a.age_years, a.concurrent_credits, a.housing, a.existing_credits,
       a.occupation, a.dependents, a.telephone, a.foreign_worker, a.remarks,
       CASE WHEN r.application_id IS NOT NULL THEN 'report' ELSE 'intake' END AS label_source,
       r.recorded_at AS last_recorded_at
FROM apps a LEFT JOIN latest_report r ON a.application_id = r.application_id
"""


def labelled_snapshot_build(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per application; label filled or corrected by its latest outcome report.

    Written the way the table is maintained: the intake snapshot is stored, every report is
    upserted into it by application_id, and the merged version is stored beside it. Rerunning on
    the same inputs, or merging the same reports again, gives the same table.
    """
    from creditlab.session import new_work_dir

    target = output or new_work_dir(spark, "labelled-snapshot")
    write_snapshot(ops.intake_snapshot(tables.applications(spark, folder)), f"{target}/intake")
    merged = merge_into_snapshot(spark, f"{target}/intake", tables.outcome_updates(spark, folder), f"{target}/current")
    return merged.select(*SNAPSHOT_COLUMNS)


def labelled_snapshot_from_intake(applications: DataFrame) -> DataFrame:
    """Starting snapshot for continuous merging: intake labels only."""
    return ops.intake_snapshot(applications)


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Store a snapshot (with its tie-break column) as Parquet."""
    snapshot.write.parquet(path)


def merge_into_snapshot(spark: SparkSession, snapshot_path: str, reports: DataFrame, output_path: str) -> DataFrame:
    """Upsert `reports` into the stored snapshot and write the new version to `output_path`.

    Writing a new version instead of overwriting the input keeps the job safe to rerun: the
    inputs are untouched until the caller switches to the new version.
    """
    stored = spark.read.parquet(snapshot_path)
    merged = ops.merge_reports(stored, reports)
    merged.write.parquet(output_path)
    return spark.read.parquet(output_path)


LABEL_CORRECTIONS_SQL = f"""
WITH {CURRENT_LABEL_CTES}
SELECT i.application_id, i.creditability AS intake_label, r.creditability AS reported_label,
       r.recorded_at, lower(trim(r.source)) AS source
FROM intake i JOIN latest_report r ON i.application_id = r.application_id
WHERE i.creditability IS NOT NULL AND r.creditability <> i.creditability
"""


def label_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose latest report contradicts the label recorded at intake."""
    apps = ops.distinct_applications(tables.applications(spark, folder), ["application_id", "creditability"])
    latest = ops.latest_outcomes(tables.outcome_updates(spark, folder))
    return (
        apps.where(F.col("creditability").isNotNull())
        .join(latest.withColumnRenamed("creditability", "reported_label"), "application_id")
        .where(F.col("reported_label") != F.col("creditability"))
        .select(
            "application_id",
            F.col("creditability").alias("intake_label"),
            "reported_label",
            "recorded_at",
            "source",
        )
    )


PENDING_LABEL_BACKLOG_SQL = f"""
WITH {CURRENT_LABEL_CTES},
apps AS (SELECT DISTINCT application_id, submitted_at FROM loan_applications)
SELECT strftime(a.submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) AS n_applications,
       count(*) FILTER (WHERE c.label IS NULL) AS n_pending,
       count(*) FILTER (WHERE c.intake_label IS NULL AND c.report_label IS NOT NULL) AS n_filled_by_report
FROM apps a JOIN current_label c ON a.application_id = c.application_id
GROUP BY 1
"""


def _apps_with_labels(spark: SparkSession, folder: str, extra: list[str]) -> DataFrame:
    apps = ops.distinct_applications(tables.applications(spark, folder), ["application_id", "creditability", *extra])
    latest = ops.latest_outcomes(tables.outcome_updates(spark, folder)).select(
        "application_id", F.col("creditability").alias("report_label")
    )
    return apps.join(latest, "application_id", "left").withColumn(
        "label", F.coalesce(F.col("report_label"), F.col("creditability"))
    )


def pending_label_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission month: applications, those still without an outcome, and those a report filled."""
    labelled = _apps_with_labels(spark, folder, ["submitted_at"])
    return labelled.groupBy(month_of("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count(F.when(F.col("label").isNull(), 1)).alias("n_pending"),
        F.count(F.when(F.col("creditability").isNull() & F.col("report_label").isNotNull(), 1)).alias(
            "n_filled_by_report"
        ),
    )


MONTHLY_DEFAULT_RATE_SQL = f"""
WITH {CURRENT_LABEL_CTES},
apps AS (SELECT DISTINCT application_id, submitted_at, purpose FROM loan_applications)
SELECT strftime(a.submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, a.purpose,
       count(*) AS n,
       avg(CASE WHEN c.label = 0 THEN 1.0 ELSE 0.0 END) AS bad_rate
FROM apps a JOIN current_label c ON a.application_id = c.application_id
WHERE c.label IS NOT NULL
GROUP BY 1, 2
"""


def monthly_default_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Bad-credit rate by submission month and purpose over applications with a known outcome."""
    labelled = _apps_with_labels(spark, folder, ["submitted_at", "purpose"]).where(F.col("label").isNotNull())
    return labelled.groupBy(month_of("submitted_at").alias("month"), "purpose").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("label") == 0, 1.0).otherwise(0.0)).alias("bad_rate"),
    )


OUTCOME_LATENCY_BY_MONTH_SQL = """
WITH apps AS (SELECT DISTINCT application_id, submitted_at FROM loan_applications),
first_report AS (SELECT application_id, min(recorded_at) AS first_at FROM outcome_updates GROUP BY application_id)
SELECT strftime(a.submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_applications,
       count(f.first_at) AS n_reported,
       avg((epoch_us(f.first_at) - epoch_us(a.submitted_at)) / 86400000000.0) AS mean_days_to_first_report,
       max((epoch_us(f.first_at) - epoch_us(a.submitted_at)) / 86400000000.0) AS max_days_to_first_report
FROM apps a LEFT JOIN first_report f ON a.application_id = f.application_id
GROUP BY 1
"""


def outcome_latency_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission month: applications, how many have an outcome report, and how many days the
    first report took on average and at most; the wait before a month's rows can train a model."""
    apps = ops.distinct_applications(tables.applications(spark, folder), ["application_id", "submitted_at"])
    first = tables.outcome_updates(spark, folder).groupBy("application_id").agg(F.min("recorded_at").alias("first_at"))
    days = (F.unix_micros("first_at") - F.unix_micros("submitted_at")) / F.lit(86_400_000_000.0)
    return apps.join(first, "application_id", "left").groupBy(month_of("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count("first_at").alias("n_reported"),
        F.avg(days).alias("mean_days_to_first_report"),
        F.max(days).alias("max_days_to_first_report"),
    )
