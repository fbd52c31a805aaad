"""Parquet tables of the credit warehouse.

Each table is one Parquet dataset `<folder>/<name>.parquet`. Readers return lazy DataFrames so
that Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "loan_applications"
INTAKE_LINES = "intake_lines"
OUTCOME_UPDATES = "outcome_updates"
DECISION_LOG = "decision_log"
CODE_BOOK = "code_book"
TUNING_GRID = "tuning_grid"
EMBEDDINGS = "embeddings"

# Columns of a landed application record, in table order.
APPLICATION_COLUMNS = [
    "application_id", "applicant_id", "branch_id", "submitted_at", "ingested_at", "creditability",
    "account_balance", "duration_months", "payment_status", "purpose", "credit_amount", "savings",
    "employment_length", "installment_pct", "sex_marital", "guarantors", "residence_years",
    "most_valuable_asset", "age_years", "concurrent_credits", "housing", "existing_credits",
    "occupation", "dependents", "telephone", "foreign_worker", "remarks",
]

# The 20 attribute columns of an application, in table order.
ATTRIBUTE_COLUMNS = APPLICATION_COLUMNS[6:26]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPLICATIONS)


def intake_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INTAKE_LINES)


def outcome_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OUTCOME_UPDATES)


def decision_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DECISION_LOG)


def code_book(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CODE_BOOK)


def tuning_grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TUNING_GRID)


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EMBEDDINGS)
