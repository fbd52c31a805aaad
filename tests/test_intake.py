"""Parsing uploaded CSV lines, checked against a plain-Python reading of the same rules."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from creditlab.operators.prepare import valid_codes
from creditlab.sources import intake, tables

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def split(line):
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def unquote(field):
    t = field.strip(" ")
    if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
        return t[1:-1].replace('""', '"')
    return field


def clean(line):
    if line.startswith("﻿"):
        line = line[1:]
    return line[:-1] if line.endswith("\r") else line


def number(text):
    if text is None or not NUMBER.match(text):
        return None
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def brute_parse(rows, codes):
    """rows: (file_id, line_no, line). Returns ({(file, line_no): record}, {(file, line_no): reason})."""
    headers = {}
    for f, n, line in rows:
        if n == 1:
            text = clean(line)
            headers[f] = (text, [unquote(x).strip(" ") for x in split(text)])
    valid, bad = {}, {}
    for f, n, line in rows:
        if n == 1:
            continue
        text = clean(line)
        header, names = headers[f]
        if re.match(r"^\s*$", text) or text == header:
            continue
        fields = split(text)
        raw = {}
        for h, column in intake.HEADER_COLUMNS:
            pos = names.index(h) if h in names else -1
            raw[column] = fields[pos] if 0 <= pos < len(fields) else None
        txt = {}
        for c, v in raw.items():
            t = None if v is None else unquote(v).strip(" ")
            txt[c] = None if t in (None, "", "NA") else t
        num = {c: number(t) for c, t in txt.items() if c != "remarks"}

        def whole(c):
            return num[c] is not None and num[c] == num[c].to_integral_value()

        if len(fields) != intake.FIELD_COUNT:
            reason = "field_count"
        elif txt["application_id"] is None or not whole("application_id"):
            reason = "bad_id"
        elif txt["creditability"] is not None and not (num["creditability"] is not None and num["creditability"] in (0, 1)):
            reason = "bad_label"
        elif any(txt[c] is not None and not (whole(c) and int(num[c]) in codes[c]) for c in intake.CODED_COLUMNS):
            reason = "bad_code"
        elif any(
            txt[c] is not None and not (whole(c) if c in intake.WHOLE_MEASURES else num[c] is not None)
            for c in intake.MEASURE_COLUMNS
        ):
            reason = "bad_number"
        else:
            reason = None
        if reason:
            bad[(f, n)] = reason
            continue
        record = {
            "application_id": int(num["application_id"]),
            "creditability": None if num["creditability"] is None else int(num["creditability"]),
            "credit_amount": None if num["credit_amount"] is None else float(num["credit_amount"]),
            "remarks": None if txt["remarks"] is None else unquote(raw["remarks"]),
        }
        for c in intake.CODED_COLUMNS + intake.WHOLE_MEASURES:
            record[c] = None if num[c] is None else int(num[c])
        valid[(f, n)] = record
    return valid, bad


HEADER = ",".join(h for h, _ in intake.HEADER_COLUMNS)
SHUFFLED = ",".join(h for h, _ in reversed(intake.HEADER_COLUMNS[1:-1]))
# Made-up upload lines covering the quirks partners produce.
GOOD = "5,1,2,24,3,0,1200,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,"
LINES = [
    (1, 1, "﻿" + HEADER + "\r"),
    (1, 2, GOOD + "\r"),
    (1, 3, "6,,4, 12 ,4.0,3,1949.00,5,3,4,3,2,2,2,30,3,2,2,3,1,1,1,\"said \"\"hi\"\", then, left\"\r"),
    (1, 4, "\r"),
    (1, 5, HEADER + "\r"),
    (1, 6, "7,2,2,24,3,0,1200,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,"),
    (1, 7, "8,yes,2,24,3,0,1200,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,"),
    (1, 8, "9,1,12,24,3,0,1200,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,"),
    (1, 9, "10,1,2,24.5,3,0,1200,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,"),
    (1, 10, "11,1,2,24"),
    (1, 11, GOOD + ",extra"),
    (1, 12, "NA,1,2,24,3,0,1200,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,"),
    (1, 13, "13,0,NA,,3,0,abc,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,  spaced remark\t"),
    (1, 14, "14,1.0,2,24,3,0,1e3,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,NA"),
    (1, 15, "15,0,2,24,3,0,1200,1,3,2,3,1,2,4,36,3,2,1,4,1,1,1,  spaced remark\t"),
    (2, 1, "Application Id," + SHUFFLED + ",Remarks"),
    (2, 3, "21," + ",".join(["1"] * 21) + ",later line"),
    (2, 2, "20,1,1,1,1,1,1,1,24,1,1,1,1,1,1,1,500,1,1,36,2,0,first"),
]
CODES = {c: list(range(0, 11)) for c in intake.CODED_COLUMNS}


def _spark_parse(spark, scratch, rows, codes):
    df = spark.createDataFrame(rows, "file_id long, line_no int, line string")
    valid, bad = intake.ingest(df, codes, f"{scratch}/intake")
    got_valid = {(r["file_id"], r["line_no"]): r.asDict() for r in valid.collect()}
    got_bad = {(r["file_id"], r["line_no"]): r["reason"] for r in bad.collect()}
    return got_valid, got_bad


def _assert_same(got_valid, got_bad, exp_valid, exp_bad):
    assert got_bad == exp_bad
    assert set(got_valid) == set(exp_valid)
    for key, expected in exp_valid.items():
        for column, value in expected.items():
            assert got_valid[key][column] == value, (key, column)


def test_quirky_lines(spark, scratch):
    codes = dict(CODES)
    codes["account_balance"] = [1, 2, 3, 4]
    exp_valid, exp_bad = brute_parse(LINES, codes)
    got_valid, got_bad = _spark_parse(spark, scratch, LINES, codes)
    _assert_same(got_valid, got_bad, exp_valid, exp_bad)
    # Spot checks of the rules themselves.
    assert got_valid[(1, 3)]["remarks"] == 'said "hi", then, left'
    assert got_valid[(1, 3)]["payment_status"] == 4 and got_valid[(1, 3)]["duration_months"] == 12
    assert got_valid[(1, 3)]["creditability"] is None
    assert got_valid[(1, 15)]["remarks"] == "  spaced remark\t"
    assert got_valid[(1, 14)]["remarks"] is None and got_valid[(1, 14)]["credit_amount"] == 1000.0
    assert got_bad[(1, 6)] == "bad_label" and got_bad[(1, 7)] == "bad_label"
    assert got_bad[(1, 8)] == "bad_code" and got_bad[(1, 9)] == "bad_number"
    assert got_bad[(1, 10)] == "field_count" and got_bad[(1, 11)] == "field_count"
    assert got_bad[(1, 12)] == "bad_id" and got_bad[(1, 13)] == "bad_number"
    assert (1, 4) not in got_bad and (1, 5) not in got_bad
    assert got_valid[(2, 2)]["application_id"] == 20 and got_valid[(2, 2)]["age_years"] == 24
    assert got_valid[(2, 2)]["duration_months"] == 36 and got_valid[(2, 2)]["credit_amount"] == 500.0
    assert got_valid[(2, 2)]["account_balance"] == 2 and got_valid[(2, 2)]["creditability"] == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_uploaded_tables(spark, scratch, request, which):
    folder = request.getfixturevalue(which)
    lines = tables.intake_lines(spark, folder)
    codes = valid_codes(tables.code_book(spark, folder), intake.CODED_COLUMNS)
    rows = [(r["file_id"], r["line_no"], r["line"]) for r in lines.collect()]
    exp_valid, exp_bad = brute_parse(rows, {c: set(v) for c, v in codes.items()})
    got_valid, got_bad = _spark_parse(spark, scratch, rows, codes)
    _assert_same(got_valid, got_bad, exp_valid, exp_bad)


def brute_types(rows):
    headers = {}
    for f, n, line in rows:
        if n == 1:
            text = clean(line)
            headers[f] = (text, [x.strip(" ") for x in split(text)])
    values = {}
    for _, names in headers.values():
        for name in names:
            values.setdefault(name, [])
    for f, n, line in rows:
        if n == 1:
            continue
        text = clean(line)
        header, names = headers[f]
        if re.match(r"^\s*$", text) or text == header:
            continue
        fields = split(text)
        if len(fields) != len(names):
            continue
        for name, v in zip(names, fields):
            if v != "":
                values[name].append(v)
    out = {}
    for name, vs in values.items():
        if vs and all(INTEGER.match(v) and -(2**31) <= int(v) < 2**31 for v in vs):
            t = "int"
        elif vs and all(INTEGER.match(v) and -(2**63) <= int(v) < 2**63 for v in vs):
            t = "bigint"
        elif vs and all(NUMBER.match(v) for v in vs):
            t = "double"
        else:
            t = "string"
        out[name] = (t, len(vs))
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_type_inference(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = tables.intake_lines(spark, folder)
    rows = [(r["file_id"], r["line_no"], r["line"]) for r in lines.collect()]
    got = {r["column_name"]: (r["inferred_type"], r["non_null"]) for r in intake.infer_column_types(lines).collect()}
    assert got == brute_types(rows)


def test_type_inference_widths(spark):
    rows = [(1, 1, "a,b,c,d,e"), (1, 2, "1,1,1,3000000000,"), (1, 3, "2,,NA,1,"), (1, 4, "3,2.5,7,4,")]
    df = spark.createDataFrame(rows, "file_id long, line_no int, line string")
    got = {r["column_name"]: r["inferred_type"] for r in intake.infer_column_types(df).collect()}
    assert got == {"a": "int", "b": "double", "c": "string", "d": "bigint", "e": "string"}


def test_many_and_unclosed_quotes(spark):
    doubled = 'a,"' + '""' * 100_000 + ',b",c'
    unclosed = ",".join(["1"] * 22) + ',5" pipe'
    df = spark.createDataFrame([(doubled,), (unclosed,)], "line string")
    first, second = (r["f"] for r in df.select(intake.split_fields(F.col("line")).alias("f")).collect())
    assert len(first) == 3 and first[2] == "c" and len(second) == 23 and second[22] == '5" pipe'


def test_numbers_keep_their_value_or_are_rejected(spark, scratch):
    """Duration, amount and age of a line that is otherwise valid."""
    cases = {
        ("24", "1e40", "36"): (24, 1e40), ("3000000000", "1", "36"): "bad_number", ("24.00000000001", "1", "36"): "bad_number",
        ("24.0", "0.12345678901234", "36"): (24, 0.12345678901234), ("24", "1e999", "36"): "bad_number", ("2e1", "5", "36"): (20, 5.0),
    }
    fields = GOOD.split(",")
    rows = [(1, 1, HEADER)]
    for i, (duration, amount, age) in enumerate(cases):
        fields[3], fields[6], fields[14] = duration, amount, age
        rows.append((1, i + 2, ",".join(fields)))
    valid, bad = _spark_parse(spark, scratch, rows, CODES)
    for i, wanted in enumerate(cases.values()):
        got = valid.get((1, i + 2))
        assert (bad.get((1, i + 2)) if got is None else (got["duration_months"], got["credit_amount"])) == wanted


def test_each_field_is_unquoted_once(spark):
    """Made-up fields; an expression that repeats the unquoting for every check takes most of the time of parsing."""
    fields = F.array(*map(F.lit, [' "a ""b"" c" ', " NA ", "", '"NA"', " 7 ", '"']))
    texts = spark.range(1).select(intake._texts(fields).alias("texts"))
    assert texts._jdf.queryExecution().analyzed().toString().count("regexp_replace") == 1
    assert texts.first()["texts"] == ['a "b" c', None, None, None, "7", '"']
