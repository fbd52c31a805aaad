"""Spark's CSV source and the line-based type inference agree on the same file."""

from __future__ import annotations

import os

from creditlab.sources import csv_files, intake


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    return path


def test_inferred_types_match_line_inference(spark, scratch):
    lines = ["a,b,c,d,e", "1,1,1,3000000000,", "2,,NA,1,"]
    path = _write(scratch, "upload.csv", lines)
    read = csv_files.read_csv(spark, path)
    types = dict(read.dtypes)
    assert types == {"a": "int", "b": "int", "c": "string", "d": "bigint", "e": "string"}
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "file_id long, line_no int, line string")
    inferred = {r["column_name"]: r["inferred_type"] for r in intake.infer_column_types(df).collect()}
    assert inferred == types


def test_uploads_map_header_names(spark, scratch):
    header = [h for h, _ in intake.HEADER_COLUMNS]
    shuffled = [header[0], *reversed(header[1:-1]), header[-1]]
    values = {"Application Id": "7", "Credit Amount": "1500", "Age (years)": "33", "Remarks": "call back"}
    row = ",".join(values.get(h, "1") for h in shuffled)
    path = _write(scratch, "shuffled.csv", [",".join(shuffled), row])
    got = csv_files.read_uploads(spark, path).first().asDict()
    assert got["application_id"] == 7 and got["credit_amount"] == 1500 and got["age_years"] == 33
    assert got["remarks"] == "call back" and got["account_balance"] == 1
