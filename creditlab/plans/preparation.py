"""Jobs that select, clean, split and encode applications for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.functions.columns import hash_bucket, SPLIT_SALT
from creditlab.operators import prepare
from creditlab.operators.dedupe import one_per_key
from creditlab.operators.features import indicator_array
from creditlab.operators.prepare import CREDIT_SPEC
from creditlab.sources import tables

PREDICTORS = CREDIT_SPEC.predictors
CODED = list(CREDIT_SPEC.categorical)
MEASURES = list(CREDIT_SPEC.numeric)

# SQL pieces: the bucket of the reproducible split and the usable-row filter.
BUCKET_42 = "(('0x' || substr(md5('42:' || CAST(application_id AS VARCHAR)), 1, 8))::BIGINT % 10000)"
BUCKET_43 = "(('0x' || substr(md5('43:' || CAST(application_id AS VARCHAR)), 1, 8))::BIGINT % 10000)"

USABLE_CTE = """
usable AS (
  SELECT DISTINCT application_id, creditability AS label, account_balance, payment_status, sex_marital,
         guarantors, concurrent_credits, duration_months, credit_amount, age_years
  FROM loan_applications
  WHERE creditability IS NOT NULL AND account_balance IS NOT NULL AND payment_status IS NOT NULL
    AND sex_marital IS NOT NULL AND guarantors IS NOT NULL AND concurrent_credits IS NOT NULL
    AND duration_months IS NOT NULL AND credit_amount IS NOT NULL AND NOT isnan(credit_amount)
    AND age_years IS NOT NULL
    AND account_balance IN (SELECT code FROM code_book WHERE attribute = 'account_balance')
    AND payment_status IN (SELECT code FROM code_book WHERE attribute = 'payment_status')
    AND sex_marital IN (SELECT code FROM code_book WHERE attribute = 'sex_marital')
    AND guarantors IN (SELECT code FROM code_book WHERE attribute = 'guarantors')
    AND concurrent_credits IN (SELECT code FROM code_book WHERE attribute = 'concurrent_credits')
)
"""

PREPARED_CTES = f"""
{USABLE_CTE},
prepared AS (
  SELECT *, CASE WHEN {BUCKET_42} < 7000 THEN 'train' ELSE 'test' END AS split,
         CASE WHEN {BUCKET_42} < 7000 THEN (CASE WHEN {BUCKET_43} < 8000 THEN 'fit' ELSE 'validation' END) END
           AS "inner"
  FROM usable
)
"""

SELECT_LABEL_FEATURES_SQL = """
SELECT application_id, creditability AS label, account_balance, payment_status, sex_marital, guarantors,
       concurrent_credits, duration_months, credit_amount, age_years
FROM loan_applications
"""


def select_label_features(spark: SparkSession, folder: str) -> DataFrame:
    """Key, label and the eight predictors of every landed row, repeats and gaps kept."""
    return prepare.select_label_features(tables.applications(spark, folder))


DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM ({SELECT_LABEL_FEATURES_SQL}) t
WHERE label IS NOT NULL AND account_balance IS NOT NULL AND payment_status IS NOT NULL
  AND sex_marital IS NOT NULL AND guarantors IS NOT NULL AND concurrent_credits IS NOT NULL
  AND duration_months IS NOT NULL AND credit_amount IS NOT NULL AND NOT isnan(credit_amount)
  AND age_years IS NOT NULL
"""


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Selected rows whose label and predictors are all present (NaN counts as missing)."""
    return prepare.drop_incomplete_rows(select_label_features(spark, folder))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT application_id, {BUCKET_42}::INTEGER AS bucket,
       CASE WHEN {BUCKET_42} < 7000 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN {BUCKET_42} < 7000 THEN (CASE WHEN {BUCKET_43} < 8000 THEN 'fit' ELSE 'validation' END) END
         AS "inner"
FROM (SELECT DISTINCT application_id FROM loan_applications) t
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible split assignment of every application: a salted hash of its key."""
    ids = tables.applications(spark, folder).select("application_id").distinct()
    return prepare.with_split(ids.withColumn("bucket", hash_bucket("application_id", SPLIT_SALT)))


def split_without_key(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows without their key, each drawn into train or test by itself."""
    return prepare.random_split(drop_incomplete_rows(spark, folder).drop("application_id"))


PREPARE_DATASET_SQL = f"""
WITH {PREPARED_CTES}
SELECT * FROM prepared
"""


def prepared_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.prepare_dataset(tables.applications(spark, folder), tables.code_book(spark, folder))


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows, labelled, with their split and inner split: the shared classifier input."""
    return prepared_rows(spark, folder)


SPLIT_BALANCE_REPORT_SQL = f"""
WITH {PREPARED_CTES}
SELECT split, "inner", label, count(*) AS n FROM prepared GROUP BY ALL
"""


def split_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows counted by split, inner split and label."""
    return prepared_rows(spark, folder).groupBy("split", "inner", "label").agg(F.count(F.lit(1)).alias("n"))


CLASS_BALANCE_BASELINE_SQL = f"""
WITH {PREPARED_CTES},
c AS (SELECT label, count(*) AS n FROM prepared WHERE split = 'test' GROUP BY label)
SELECT label, n, n / sum(n) OVER () AS share,
       row_number() OVER (ORDER BY n DESC, label DESC) = 1 AS is_majority
FROM c
"""


def class_balance_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per label, their share, and the majority label (the larger label on a tie)."""
    counts = prepared_rows(spark, folder).where(F.col("split") == "test").groupBy("label").agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per label value: the table is as small as the set of classes.
    everything = counts.agg(
        F.sum("n").alias("total"),
        F.max(F.struct("n", "label")).alias("top"),
        F.collect_list(F.struct("label", "n")).alias("rows"),
    )
    return everything.select(F.explode("rows").alias("r"), "total", "top").select(
        F.col("r.label").alias("label"),
        F.col("r.n").alias("n"),
        (F.col("r.n") / F.col("total")).alias("share"),
        (F.col("r.label") == F.col("top.label")).alias("is_majority"),
    )


FEATURE_SUMMARY_BY_SPLIT_SQL = f"""
WITH {PREPARED_CTES},
long AS (
  UNPIVOT (SELECT split, account_balance::DOUBLE AS account_balance, payment_status::DOUBLE AS payment_status,
                  sex_marital::DOUBLE AS sex_marital, guarantors::DOUBLE AS guarantors,
                  concurrent_credits::DOUBLE AS concurrent_credits, duration_months::DOUBLE AS duration_months,
                  credit_amount::DOUBLE AS credit_amount, age_years::DOUBLE AS age_years FROM prepared)
  ON account_balance, payment_status, sex_marital, guarantors, concurrent_credits, duration_months,
     credit_amount, age_years
  INTO NAME feature VALUE v
)
SELECT split, feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM long GROUP BY split, feature
"""


def feature_summary_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """n, mean, sample deviation, min and max of each predictor in train and test rows.

    One aggregation per split computes all 40 statistics; only that small result is unpivoted.
    """
    rows = prepared_rows(spark, folder)
    aggs = []
    for c in PREDICTORS:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = rows.groupBy("split").agg(*aggs)
    stats = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in PREDICTORS
    ])
    return wide.select("split", F.explode(stats).alias("s")).select("split", "s.*")


def train_widths(prepared: DataFrame, columns: list[str] = CODED) -> dict[str, int]:
    """Indicator width per coded column: its largest code among train rows (one aggregate)."""
    row = prepared.where(F.col("split") == "train").agg(*[F.max(c).alias(c) for c in columns]).first()
    return {c: int(row[c]) if row[c] is not None else 0 for c in columns}


ONE_HOT_ENCODE_SQL = f"""
WITH {PREPARED_CTES},
w AS (SELECT max(account_balance) AS account_balance, max(payment_status) AS payment_status,
             max(sex_marital) AS sex_marital, max(guarantors) AS guarantors,
             max(concurrent_credits) AS concurrent_credits FROM prepared WHERE split = 'train'),
long AS (
  SELECT application_id, 'account_balance' AS attribute, p.account_balance AS code, w.account_balance AS width
  FROM prepared p, w
  UNION ALL SELECT application_id, 'payment_status', p.payment_status, w.payment_status FROM prepared p, w
  UNION ALL SELECT application_id, 'sex_marital', p.sex_marital, w.sex_marital FROM prepared p, w
  UNION ALL SELECT application_id, 'guarantors', p.guarantors, w.guarantors FROM prepared p, w
  UNION ALL SELECT application_id, 'concurrent_credits', p.concurrent_credits, w.concurrent_credits
  FROM prepared p, w
)
SELECT application_id, attribute, code,
       list_transform(range(width), lambda i: CASE WHEN i = code THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS encoding
FROM long
"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable row and coded attribute: the code and its indicator list, width fitted on train rows."""
    rows = prepared_rows(spark, folder)
    widths = train_widths(rows)
    encoded = F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).alias("code"), indicator_array(F.col(c), widths[c]).alias("encoding"))
        for c in CODED
    ])
    return rows.select("application_id", F.explode(encoded).alias("e")).select("application_id", "e.*")


STANDARD_FEATURES_SQL = f"""
WITH {PREPARED_CTES},
w AS (SELECT max(account_balance) AS wa, max(payment_status) AS wp, max(sex_marital) AS ws,
             max(guarantors) AS wg, max(concurrent_credits) AS wc FROM prepared WHERE split = 'train')
SELECT application_id, split,
       (list_transform(range(wa), lambda i: CASE WHEN i = account_balance THEN 1.0 ELSE 0.0 END)
        || list_transform(range(wp), lambda i: CASE WHEN i = payment_status THEN 1.0 ELSE 0.0 END)
        || list_transform(range(ws), lambda i: CASE WHEN i = sex_marital THEN 1.0 ELSE 0.0 END)
        || list_transform(range(wg), lambda i: CASE WHEN i = guarantors THEN 1.0 ELSE 0.0 END)
        || list_transform(range(wc), lambda i: CASE WHEN i = concurrent_credits THEN 1.0 ELSE 0.0 END)
        || [duration_months::DOUBLE, credit_amount::DOUBLE, age_years::DOUBLE])::DOUBLE[] AS features
FROM prepared, w
"""


def standard_feature_array(widths: dict[str, int]):
    return F.concat(
        *[indicator_array(F.col(c), widths[c]) for c in CODED],
        F.array(*[F.col(c).cast("double") for c in MEASURES]),
    )


def standard_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-slot classifier feature list of every usable row, with its split."""
    rows = prepared_rows(spark, folder)
    widths = train_widths(rows)
    return rows.select("application_id", "split", standard_feature_array(widths).alias("features"))


COMPLETE_ROWS_CTE = """
complete AS (
  SELECT DISTINCT application_id, account_balance, payment_status, sex_marital, guarantors, concurrent_credits,
         duration_months, credit_amount, age_years
  FROM loan_applications
  WHERE creditability IS NOT NULL AND account_balance IS NOT NULL AND payment_status IS NOT NULL
    AND sex_marital IS NOT NULL AND guarantors IS NOT NULL AND concurrent_credits IS NOT NULL
    AND duration_months IS NOT NULL AND credit_amount IS NOT NULL AND NOT isnan(credit_amount)
    AND age_years IS NOT NULL
)
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {COMPLETE_ROWS_CTE}
SELECT application_id,
       [account_balance::DOUBLE, payment_status::DOUBLE, sex_marital::DOUBLE, guarantors::DOUBLE,
        concurrent_credits::DOUBLE, duration_months::DOUBLE, credit_amount::DOUBLE, age_years::DOUBLE] AS features
FROM complete
"""

# Order of the raw predictors in assembled lists and principal axes.
RAW_ORDER = [*CODED, *MEASURES]


def complete_rows(applications: DataFrame, spec: prepare.FeatureSpec = CREDIT_SPEC) -> DataFrame:
    """Distinct rows with a label and all predictors present; codes are not checked."""
    selected = one_per_key(prepare.select_label_features(applications, spec), spec.key)
    return selected.where(prepare.complete_condition(["label", *spec.predictors], selected)).drop("label")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight raw predictors of each complete application as one ordered list of doubles."""
    rows = complete_rows(tables.applications(spark, folder))
    return rows.select("application_id", F.array(*[F.col(c).cast("double") for c in RAW_ORDER]).alias("features"))
