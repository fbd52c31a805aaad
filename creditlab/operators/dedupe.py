"""Removing re-delivered copies of landed applications.

Rows of the application table that share an application_id are copies of one another. Keeping
one row per key by grouping on the key alone (rather than on every column) leaves the result
hash-partitioned by application_id, so the joins and aggregates on application_id that follow
need no further shuffle. The per-column max of identical copies is the copy itself; on
fixed-width columns it also keeps Spark's hash aggregation with map-side combining, so a row
re-delivered many times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str = "application_id") -> DataFrame:
    """One row per `key` of a projection of landed applications, columns in their order."""
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    return df.groupBy(key).agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)
