"""Column expressions shared by the jobs. All are built-in Spark functions (JVM, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salts of the reproducible split: the outer 70/30 train/test split and the inner 80/20
# fit/validation split of train rows.
SPLIT_SALT = 42
INNER_SALT = 43
SPLIT_BUCKETS = 10000
TRAIN_BUCKETS = 7000
FIT_BUCKETS = 8000


def hash_bucket(key: str | Column, salt: int, buckets: int = SPLIT_BUCKETS) -> Column:
    """Bucket of a key: the first 8 hex digits of md5('<salt>:<key>') as an integer, mod buckets.

    Depends only on the key, never on partitioning or row order, so a rerun, a repartition or a
    re-delivered copy lands in the same bucket.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key_col.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def split_columns(key: str = "application_id") -> tuple[Column, Column]:
    """(split, inner) expressions: 'train'/'test' at 70/30, then 'fit'/'validation' at 80/20."""
    is_train = hash_bucket(key, SPLIT_SALT) < TRAIN_BUCKETS
    split = F.when(is_train, F.lit("train")).otherwise(F.lit("test"))
    inner = F.when(
        is_train,
        F.when(hash_bucket(key, INNER_SALT) < FIT_BUCKETS, F.lit("fit")).otherwise(F.lit("validation")),
    )
    return split, inner


def normalized_model(column: str = "model_name") -> Column:
    """Deployed model name as reported: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(column)))


def normalized_source(column: str = "source") -> Column:
    return F.lower(F.trim(F.col(column)))


def utc_date(ts: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_of(ts: str) -> Column:
    """'yyyy-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
