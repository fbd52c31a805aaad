"""Reading uploaded CSV files directly with Spark's CSV source.

`read_uploads` is the file-based twin of the line parser in `intake.py`: a header row,
optionally inferred column types, and partner header names mapped to application columns.
Prefer an explicit schema for large inputs: inference costs an extra pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.sources.intake import HEADER_COLUMNS


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV files with a header row; types inferred unless `schema` (DDL) is given."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def read_uploads(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Uploaded application files with partner header names renamed to application columns.

    Columns are matched by trimmed header name, so files in any column order map alike.
    Unknown header names are kept as they are.
    """
    df = read_csv(spark, path, schema)
    mapping = {h: c for h, c in HEADER_COLUMNS}
    return df.select(*[F.col(f"`{name}`").alias(mapping.get(name.strip().lstrip("﻿"), name)) for name in df.columns])
