"""Parsing of partner CSV uploads that land as text lines (file_id, file_name, line_no, line).

Files differ in column order, may start with a byte-order mark, may end lines with a carriage
return, repeat their header, contain blank lines, quote fields with commas, and carry padded,
empty or `NA` values. Each record line is matched to its file's header by a join on file_id and
parsed with Spark SQL string functions, so parsing runs in the JVM and scales with the number of
lines; no file is ever read by one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.sources.tables import ATTRIBUTE_COLUMNS

# Header names partners use, and the application column each one fills, in the usual order.
HEADER_COLUMNS = [
    ("Application Id", "application_id"),
    ("Creditability", "creditability"),
    ("Account Balance", "account_balance"),
    ("Duration of Credit (month)", "duration_months"),
    ("Payment Status of Previous Credit", "payment_status"),
    ("Purpose", "purpose"),
    ("Credit Amount", "credit_amount"),
    ("Value Savings/Stocks", "savings"),
    ("Length of current employment", "employment_length"),
    ("Instalment per cent", "installment_pct"),
    ("Sex & Marital Status", "sex_marital"),
    ("Guarantors", "guarantors"),
    ("Duration in Current address", "residence_years"),
    ("Most valuable available asset", "most_valuable_asset"),
    ("Age (years)", "age_years"),
    ("Concurrent Credits", "concurrent_credits"),
    ("Type of apartment", "housing"),
    ("No of Credits at this Bank", "existing_credits"),
    ("Occupation", "occupation"),
    ("No of dependents", "dependents"),
    ("Telephone", "telephone"),
    ("Foreign Worker", "foreign_worker"),
    ("Remarks", "remarks"),
]
FIELD_COUNT = len(HEADER_COLUMNS)

MEASURE_COLUMNS = ["duration_months", "credit_amount", "age_years"]
WHOLE_MEASURES = ["duration_months", "age_years"]
CODED_COLUMNS = [c for c in ATTRIBUTE_COLUMNS if c not in MEASURE_COLUMNS]

# Output columns of a parsed record, typed as the landed application table.
RECORD_COLUMNS = [
    "file_id", "line_no", "application_id", "creditability", *ATTRIBUTE_COLUMNS, "remarks",
]

# Stands for a quoted comma while a line is split: a code point that is no character.
MASK = "\uffff"

# Regular expressions over field text.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
INTEGER = r"^[+-]?[0-9]+$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """Split on commas outside double quotes; a plain split when the line has no quote.

    Every second piece between quotes is quoted text. Its commas are masked while the line is split,
    which takes time in proportion to the line, however many quotes it has.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(
        i % 2 == 1, F.replace(piece, F.lit(","), F.lit(MASK))).otherwise(piece))
    masked = F.split(F.array_join(pieces, '"'), ",", -1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.transform(masked, lambda field: F.replace(field, F.lit(MASK), F.lit(",")))
    )


def unquote(field: Column) -> Column:
    """Text of a double-quoted field with "" turned into ", other fields unchanged."""
    trimmed = F.trim(field)
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) >= 2)
    body = F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def is_blank(line: Column) -> Column:
    return F.regexp_like(line, F.lit(r"^\s*$"))


def with_header_positions(df: DataFrame) -> DataFrame:
    """Add `names` (trimmed field names of the `header` column) and the 1-based position of
    every known column, `pos_<column>` (0 when the header lacks it)."""
    named = df.withColumn("names", F.transform(split_fields(F.col("header")), lambda f: F.trim(unquote(f))))
    return named.select(
        "*",
        *[F.array_position("names", F.lit(h)).cast("int").alias(f"pos_{c}") for h, c in HEADER_COLUMNS],
    )


def header_table(lines: DataFrame) -> DataFrame:
    """(file_id, header, names, pos_<column>...) of every file, resolved once per file so that
    record lines only index into their fields."""
    first = lines.where(F.col("line_no") == 1).select("file_id", clean_line(F.col("line")).alias("header"))
    return with_header_positions(first)


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header with the clean text, before blank and header-repeat checks."""
    return lines.where(F.col("line_no") > 1).withColumn("clean", clean_line(F.col("line")))


def with_headers(lines: DataFrame) -> DataFrame:
    """Record lines joined to their file's header; blank lines and header repeats removed."""
    joined = record_lines(lines).join(header_table(lines), "file_id")
    return joined.where(~is_blank(F.col("clean")) & (F.col("clean") != F.col("header")))


def _texts(fields: Column) -> Column:
    """Field texts trimmed of spaces; null when empty or NA."""
    trimmed = F.transform(fields, lambda f: F.trim(unquote(f)))  # a step of its own, so each field is trimmed once
    return F.transform(trimmed, lambda t: F.when((t != "") & (t != "NA"), t))


def _number(text: Column) -> Column:
    """A finite number, else null."""
    value = F.when(F.regexp_like(text, F.lit(NUMBER)), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def _whole(text: Column) -> Column:
    """A whole number that fits 64 bits, judged by its digits; else null.

    Numbers with an exponent are whole if their value is, up to what a double holds exactly.
    """
    value = _number(text)
    digits = F.when(F.contains(text, F.lit(".")), F.regexp_replace(text, r"\.0*$", "")).otherwise(text)
    exact = F.when((value == F.floor(value)) & (F.abs(value) < 2.0**53), value.try_cast("bigint"))
    return F.when(F.regexp_like(text, F.lit(WHOLE)), digits.try_cast("bigint")).when(
        F.regexp_like(text, F.lit(NUMBER)) & F.regexp_like(text, F.lit("[eE]")), exact
    )


def parse_records(with_header: DataFrame, codes: dict[str, list[int]]) -> DataFrame:
    """Typed record columns plus `reason`, the first failed check (null for valid records).

    The work is staged in projections (fields, then trimmed texts, then numbers, then checks),
    so each field is split, trimmed and converted once; Catalyst keeps expensive expressions
    that are used more than once in their own projection instead of repeating them.
    """
    columns = [column for _, column in HEADER_COLUMNS]
    # Field-wise work is done once per field with array functions, not once per column.
    staged = with_header.withColumn("fields", split_fields(F.col("clean")))
    staged = staged.withColumn("_texts", _texts(F.col("fields")))
    staged = staged.withColumn("_wholes", F.transform("_texts", _whole))

    def pick(array: str, c: str) -> Column:
        position = F.col(f"pos_{c}")
        return F.when(position > 0, F.try_element_at(F.col(array), position))

    staged = staged.select(
        "file_id", "line_no", "line", F.size("fields").alias("_n_fields"),
        pick("fields", "remarks").alias("_raw_remarks"),
        *[pick("_texts", c).alias(f"_txt_{c}") for c in columns],
        *[pick("_wholes", c).alias(f"_num_{c}") for c in columns if c not in ("credit_amount", "remarks")],
        _number(pick("_texts", "credit_amount")).alias("_num_credit_amount"),
    )

    def present(c):
        return F.col(f"_txt_{c}").isNotNull()

    def num(c):
        return F.col(f"_num_{c}")

    bad_id = num("application_id").isNull()
    bad_label = present("creditability") & ~(num("creditability").isNotNull() & num("creditability").isin(0, 1))
    bad_code = F.lit(False)
    for c in CODED_COLUMNS:
        bad_code = bad_code | (present(c) & ~(num(c).isNotNull() & num(c).isin(codes.get(c, []))))
    bad_number = F.lit(False)
    for c in MEASURE_COLUMNS:
        fits = num(c).try_cast("int") if c in WHOLE_MEASURES else num(c)
        bad_number = bad_number | (present(c) & fits.isNull())
    reason = (
        F.when(F.col("_n_fields") != FIELD_COUNT, F.lit("field_count"))
        .when(bad_id, F.lit("bad_id"))
        .when(bad_label, F.lit("bad_label"))
        .when(bad_code, F.lit("bad_code"))
        .when(bad_number, F.lit("bad_number"))
    )
    remarks = F.when(present("remarks"), unquote(F.col("_raw_remarks")))
    typed = {
        "application_id": num("application_id"),
        "creditability": num("creditability").try_cast("int"),
        **{c: num(c).try_cast("int") for c in CODED_COLUMNS},
        "duration_months": num("duration_months").try_cast("int"),
        "credit_amount": num("credit_amount"),
        "age_years": num("age_years").try_cast("int"),
        "remarks": remarks,
    }
    return staged.select(
        "file_id", "line_no", "line", reason.alias("reason"),
        *[typed[c].alias(c) for c in RECORD_COLUMNS[2:]],
    )


def ingest(lines: DataFrame, codes: dict[str, list[int]], output: str) -> tuple[DataFrame, DataFrame]:
    """Parse and write every line once: the valid records typed as applications, and the failing
    lines with their first failed check.

    Both lie below `output`, in partitions by whether the line is valid, so reading one never reads
    the other. Filtering a lazy parse instead would repeat the parse in each filter.
    """
    parsed = parse_records(with_headers(lines), codes).withColumn("valid", F.col("reason").isNull())
    parsed.write.partitionBy("valid").parquet(output)
    written = lines.sparkSession.read.schema(parsed.schema).parquet(output)
    return (
        written.where("valid").select(*RECORD_COLUMNS),
        written.where("not valid").select("file_id", "line_no", "line", "reason"),
    )


def last_records(records: DataFrame) -> DataFrame:
    """One record per application: that of the largest file_id, then the largest line_no, whether
    complete or not. A max over a struct, combined map-side."""
    others = [c for c in records.columns if c not in ("application_id", "file_id", "line_no")]
    last = records.groupBy("application_id").agg(F.max(F.struct("file_id", "line_no", *others)).alias("last"))
    return last.select("application_id", "last.*")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """(column_name, inferred_type, non_null): one type per header name across all files.

    A value counts when its line has exactly as many fields as its file's header. Every value is
    reduced to three flags (fits int, fits bigint, is a decimal number) and combined per column
    by `bool_and`, an aggregate merged map-side, so a column's values are never gathered.
    """
    rows = with_headers(lines).withColumn("fields", split_fields(F.col("clean")))
    rows = rows.where(F.size("fields") == F.size("names"))
    cells = rows.select(F.posexplode("fields").alias("pos", "value"), "names").select(
        F.try_element_at("names", (F.col("pos") + 1).cast("int")).alias("column_name"),
        F.when(F.col("value") != "", F.col("value")).alias("value"),
    )
    v = F.col("value")
    is_int = F.regexp_like(v, F.lit(INTEGER))
    typed = cells.select(
        "column_name",
        v.isNotNull().alias("present"),
        (is_int & v.try_cast("int").isNotNull()).alias("fits_int"),
        (is_int & v.try_cast("bigint").isNotNull()).alias("fits_long"),
        F.regexp_like(v, F.lit(NUMBER)).alias("is_number"),
    )
    present = F.col("present")
    agg = typed.groupBy("column_name").agg(
        F.count(F.when(present, 1)).alias("non_null"),
        F.bool_and(F.when(present, F.col("fits_int"))).alias("all_int"),
        F.bool_and(F.when(present, F.col("fits_long"))).alias("all_long"),
        F.bool_and(F.when(present, F.col("is_number"))).alias("all_number"),
    )
    some = F.col("non_null") > 0
    inferred = (
        F.when(some & F.col("all_int"), "int")
        .when(some & F.col("all_long"), "bigint")
        .when(some & F.col("all_number"), "double")
        .otherwise("string")
    )
    names = header_table(lines).select(F.explode("names").alias("column_name")).distinct()
    return names.join(agg, "column_name", "left").select(
        "column_name", inferred.alias("inferred_type"), F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null")
    )
