"""Jobs over landed applications: deduplication and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.functions.bounded import collect_bounded
from creditlab.functions.columns import month_of
from creditlab.operators.dedupe import one_per_key
from creditlab.operators.prepare import valid_codes
from creditlab.sources import tables

DEDUPE_APPLICATIONS_SQL = """
SELECT *, count(*) AS copies FROM loan_applications GROUP BY ALL
"""


def dedupe_applications(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct landed row and how many copies of it arrived.

    A grouping on all columns: Spark aggregates partially before the shuffle, so a row
    re-delivered a million times is reduced to one row per input partition first. Nulls group
    together and NaN equals NaN, as required for exact-repeat detection.
    """
    apps = tables.applications(spark, folder)
    return apps.groupBy(*apps.columns).agg(F.count(F.lit(1)).alias("copies"))


def distinct_rows(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Distinct landed rows projected on `columns` (repeats are copies in every column)."""
    return one_per_key(tables.applications(spark, folder).select(*columns))


MISSING_VALUE_PROFILE_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM loan_applications)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        + (f"count(*) FILTER (WHERE isnan({c})) AS n_nan, " if c == "credit_amount" else "0::BIGINT AS n_nan, ")
        + (f"count(*) FILTER (WHERE trim({c}, ' \t\n\r') = '') AS n_empty " if c == "remarks" else "0::BIGINT AS n_empty ")
        + "FROM d"
        for c in tables.APPLICATION_COLUMNS
    )
)


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the distinct landed rows: nulls, NaN and blank strings."""
    landed = tables.applications(spark, folder)
    types = dict(landed.dtypes)
    flags = {f"{c}__null": F.col(c).isNull() for c in landed.columns}
    flags |= {f"{c}__nan": F.isnan(c) for c in landed.columns if types[c] in ("double", "float")}
    flags |= {f"{c}__empty": F.regexp_replace(F.col(c), r"\s", "") == "" for c in landed.columns if types[c] == "string"}
    # Key, flags and a hash of all columns stand for the whole row in the shuffle.
    whole = F.xxhash64(*landed.columns).alias("row__hash")
    apps = landed.select("application_id", whole, *(flag.alias(name) for name, flag in flags.items())).distinct()
    aggs = [F.count(F.lit(1)).alias("n_rows"), *(F.count(F.when(F.col(name), 1)).alias(name) for name in flags)]
    wide = apps.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    per_column = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"{c}__null").alias("n_null"),
            (F.col(f"{c}__nan") if types[c] in ("double", "float") else zero).alias("n_nan"),
            (F.col(f"{c}__empty") if types[c] == "string" else zero).alias("n_empty"),
        )
        for c in landed.columns
    ])
    return wide.select(F.explode(per_column).alias("p")).select("p.*")


# Valid range of the one measured attribute that is checked like a code.
AGE_RANGE = (19, 75)


def code_range_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per coded attribute: values checked, values not in the code book, and the distinct invalid ones.

    The code book is a small fixed table read once; validity tests are literal IN lists inside
    one aggregation over the distinct rows.
    """
    book = tables.code_book(spark, folder)
    attributes = sorted(r["attribute"] for r in collect_bounded(book.select("attribute").distinct(), 10_000, "attributes"))
    codes = valid_codes(book, attributes)
    rows = one_per_key(tables.applications(spark, folder).select("application_id", *attributes, "age_years"))
    checks = {a: F.col(a).isin(codes[a]) for a in attributes}
    checks["age_years"] = F.col("age_years").between(*AGE_RANGE)
    aggs = []
    for a, ok in checks.items():
        bad = F.col(a).isNotNull() & ~ok
        aggs += [
            F.count(F.col(a)).alias(f"{a}__checked"),
            F.count(F.when(bad, 1)).alias(f"{a}__invalid"),
            F.array_sort(F.collect_set(F.when(bad, F.col(a)))).alias(f"{a}__codes"),
        ]
    wide = rows.agg(*aggs)
    per_attribute = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"{a}__checked").alias("n_checked"),
                 F.col(f"{a}__invalid").alias("n_invalid"), F.col(f"{a}__codes").alias("invalid_codes"))
        for a in checks
    ])
    return wide.select(F.explode(per_attribute).alias("p")).select("p.*")


CODE_RANGE_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM loan_applications),
long AS (
  UNPIVOT (SELECT application_id, account_balance, payment_status, purpose, savings, employment_length,
                  installment_pct, sex_marital, guarantors, residence_years, most_valuable_asset,
                  concurrent_credits, housing, existing_credits, occupation, dependents, telephone,
                  foreign_worker, age_years FROM d)
  ON COLUMNS(* EXCLUDE (application_id)) INTO NAME attribute VALUE v
),
attrs AS (SELECT DISTINCT attribute FROM code_book UNION SELECT 'age_years'),
checked AS (
  SELECT l.attribute, l.v,
         CASE WHEN l.attribute = 'age_years' THEN l.v BETWEEN 19 AND 75
              ELSE EXISTS (SELECT 1 FROM code_book c WHERE c.attribute = l.attribute AND c.code = l.v) END AS ok
  FROM long l
)
SELECT a.attribute, count(c.v) AS n_checked, count(c.v) FILTER (WHERE NOT c.ok) AS n_invalid,
       coalesce(list_sort(list_distinct(list(c.v) FILTER (WHERE NOT c.ok))), []::INTEGER[]) AS invalid_codes
FROM attrs a LEFT JOIN checked c ON a.attribute = c.attribute
GROUP BY a.attribute
"""

LATE_ROW_REPORT_SQL = """
WITH d AS (SELECT DISTINCT application_id, submitted_at, ingested_at FROM loan_applications)
SELECT strftime(submitted_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(submitted_at) > 86400000000) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(submitted_at)) / 3600000000.0) AS max_delay_hours
FROM d GROUP BY 1
"""


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission month: rows, rows landed more than 24 hours late, and the longest delay."""
    rows = distinct_rows(spark, folder, ["application_id", "submitted_at", "ingested_at"])
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("submitted_at")
    return rows.groupBy(month_of("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay_us > 24 * 3600 * 1_000_000, 1)).alias("n_late"),
        F.max(delay_us / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"),
    )


def approx_amount_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per purpose (bounded sketches)."""
    rows = distinct_rows(spark, folder, ["application_id", "purpose", "credit_amount"]).where(
        F.col("credit_amount").isNotNull() & ~F.isnan("credit_amount")
    )
    agg = rows.groupBy("purpose").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("credit_amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("purpose", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_applicants(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Rows and distinct applicants per branch, from one HyperLogLog sketch of 2^lg_config_k slots each."""
    return tables.applications(spark, folder).groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("applicant_id", F.lit(lg_config_k))).alias("approx_applicants"),
    )
