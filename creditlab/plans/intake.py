"""Jobs over uploaded CSV lines: type inference, typed ingestion and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlab.operators.prepare import valid_codes
from creditlab.session import new_work_dir
from creditlab.sources import intake, tables


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One inferred type and non-null count per header name across all uploaded files."""
    return intake.infer_column_types(tables.intake_lines(spark, folder))


def _codes(spark: SparkSession, folder: str) -> dict[str, list[int]]:
    return valid_codes(tables.code_book(spark, folder), intake.CODED_COLUMNS)


def ingest_uploads(spark: SparkSession, folder: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse every upload once; write the typed records and the quarantined lines under `output`."""
    return intake.ingest(tables.intake_lines(spark, folder), _codes(spark, folder), output)


def credit_csv_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed application records of every valid uploaded line (written, then read back)."""
    valid, _ = ingest_uploads(spark, folder, output or new_work_dir(spark, "intake"))
    return valid


def intake_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every uploaded record line that fails validation, with the first reason it fails."""
    _, quarantine = ingest_uploads(spark, folder, output or new_work_dir(spark, "intake"))
    return quarantine
