"""Principal-component jobs over the eight raw predictors and over shared embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.functions.columns import hash_bucket, SPLIT_SALT, TRAIN_BUCKETS
from creditlab.operators import pca
from creditlab.operators.prepare import CREDIT_SPEC, FeatureSpec
from creditlab.plans.preparation import BUCKET_42, COMPLETE_ROWS_CTE, RAW_ORDER, complete_rows
from creditlab.sources import tables

COMPONENTS = 3
EMBEDDING_DIM = 64


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    return complete_rows(tables.applications(spark, folder))


def pca_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Loadings of the three leading principal axes and the share of variance each explains."""
    axes = pca.fit_axes(_complete(spark, folder), RAW_ORDER, COMPONENTS)
    rows = [
        (k + 1, feature, float(axes.loadings[k][j]), float(axes.explained[k]))
        for k in range(COMPONENTS)
        for j, feature in enumerate(RAW_ORDER)
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained_variance double")


def principal_projection(applications: DataFrame, spec: FeatureSpec = CREDIT_SPEC) -> DataFrame:
    """Complete rows of any table that `spec` describes, projected (uncentred) onto the three
    leading axes of its predictors."""
    rows = complete_rows(applications, spec)
    return pca.project(rows, pca.fit_axes(rows, spec.predictors, COMPONENTS), spec.key)


def pca_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete application projected (uncentred) onto the three leading axes."""
    return principal_projection(tables.applications(spark, folder))


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Test applications projected onto axes fitted on train applications only."""
    rows = _complete(spark, folder).withColumn("_train", hash_bucket("application_id", SPLIT_SALT) < TRAIN_BUCKETS)
    axes = pca.fit_axes(rows.where(F.col("_train")), RAW_ORDER, COMPONENTS)
    return pca.project(rows.where(~F.col("_train")), axes, "application_id")


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first rows of the PCA projection by application_id (a top-k: sort-free per partition)."""
    return pca_workflow(spark, folder).orderBy("application_id").limit(n)


FEATURE_COVARIANCE_SQL = f"""
WITH {COMPLETE_ROWS_CTE},
v AS (SELECT account_balance::DOUBLE AS account_balance, payment_status::DOUBLE AS payment_status,
             sex_marital::DOUBLE AS sex_marital, guarantors::DOUBLE AS guarantors,
             concurrent_credits::DOUBLE AS concurrent_credits, duration_months::DOUBLE AS duration_months,
             credit_amount AS credit_amount, age_years::DOUBLE AS age_years FROM complete)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, covar_samp({a}, {b}) AS covariance, "
    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
    f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS correlation FROM v"
    for a in RAW_ORDER
    for b in RAW_ORDER
)


def feature_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance and correlation of every ordered pair of the eight raw predictors."""
    cov, _ = pca.covariance_matrix(_complete(spark, folder), RAW_ORDER)
    rows = []
    for i, a in enumerate(RAW_ORDER):
        for j, b in enumerate(RAW_ORDER):
            c = float(cov[i, j])
            sa, sb = float(cov[i, i]) ** 0.5, float(cov[j, j]) ** 0.5
            rows.append((a, b, c, c / (sa * sb) if sa > 0 and sb > 0 else None))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, covariance double, correlation double")


FEATURE_COVARIANCE_BY_SPLIT_SQL = f"""
WITH {COMPLETE_ROWS_CTE},
v AS (SELECT *, CASE WHEN {BUCKET_42} < {TRAIN_BUCKETS} THEN 'train' ELSE 'test' END AS split FROM complete)
""" + "\nUNION ALL\n".join(
    f"SELECT split, '{a}' AS feature_a, '{b}' AS feature_b, covar_samp({a}::DOUBLE, {b}::DOUBLE) AS covariance FROM v GROUP BY split"
    for a in RAW_ORDER
    for b in RAW_ORDER
)


def feature_covariance_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance of every ordered pair of raw predictors within train and within test rows."""
    split = F.when(hash_bucket("application_id", SPLIT_SALT) < TRAIN_BUCKETS, "train").otherwise("test")
    pairs = [(a, b) for i, a in enumerate(RAW_ORDER) for b in RAW_ORDER[i:]]
    found = _complete(spark, folder).groupBy(split.alias("split")).agg(
        *(F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs)
    )
    cells = [
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"{first}__{second}").alias("covariance"))
        for first, second in pairs
        for a, b in sorted({(first, second), (second, first)})
    ]
    return found.select("split", F.inline(F.array(*cells)))


def embedding_vectors(spark: SparkSession, folder: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Embeddings of exactly `dim` values, none null or NaN, as array<double>."""
    emb = tables.embeddings(spark, folder).select(F.col("embedding").cast("array<double>").alias("e"))
    ok = (F.size("e") == dim) & F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x))
    return emb.where(F.col("e").isNotNull() & ok)


def embedding_pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Eigenvalues of the three leading axes of the embedding covariance and their variance shares."""
    eigenvalues, trace = pca.embedding_spectrum(embedding_vectors(spark, folder), "e", COMPONENTS)
    rows = [(k + 1, float(v), float(v / trace)) for k, v in enumerate(eigenvalues)]
    return spark.createDataFrame(rows, "component int, eigenvalue double, explained_variance double")
