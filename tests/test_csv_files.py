"""Records of CSV text parse as a character-by-character reader does, and land in the right table."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from salesmart import jobs
from salesmart.plans.csv_files import parse_records
from salesmart.schemas import CSV_RECORDS, EXTRACT_COLUMNS, EXTRACT_FIELDS


def split_record(text):
    """The fields of one record, or None if its quotes or line breaks are misplaced."""
    fields, i = [], 0
    while True:
        value = ""
        if text[i : i + 1] == '"':
            i += 1
            while True:
                end = text.find('"', i)
                if end < 0:
                    return None
                value += text[i:end]
                i = end + 1
                if text[i : i + 1] != '"':
                    break
                value += '"'
                i += 1
        else:
            while i < len(text) and text[i] != ",":
                if text[i] in '"\r\n':
                    return None
                value += text[i]
                i += 1
        fields.append(value or None)
        if i == len(text):
            return fields
        if text[i] != ",":
            return None
        i += 1


def parse(value, kind):
    """The typed value, or None if it doesn't parse."""
    if isinstance(kind, T.StringType):
        return value
    if isinstance(kind, T.DateType):
        try:
            return dt.date.fromisoformat(value) if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value) else None
        except ValueError:
            return None
    if isinstance(kind, T.IntegerType):
        fits = re.fullmatch("-?[0-9]+", value) and -(2**31) <= int(value) < 2**31
        return int(value) if fits else None
    fits = re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", value) and abs(Decimal(value)) < 10 ** (kind.precision - kind.scale)
    return Decimal(value).quantize(Decimal("0.01")) if fits else None


def expected(header, text):
    """(error, 19 fields) of a record."""
    names, fields = header.split(","), split_record(text)
    nothing = [None] * len(EXTRACT_COLUMNS)
    if fields is None or len(fields) != len(names):
        return ("syntax" if fields is None else "fields", *nothing)
    out = []
    for f in EXTRACT_FIELDS.fields:
        if f.name not in names:
            out.append({"quantity": 1, "discount": Decimal("0.00")}.get(f.name))
            continue
        raw = fields[names.index(f.name)]
        out.append(None if raw is None else parse(raw, f.dataType))
        if raw is not None and out[-1] is None:
            return (f.name, *nothing)
    return (None, *out)


def check(rows, got):
    want = {r[0]: expected(r[2], r[3]) for r in rows if r[3] and r[3] != r[2]}
    found = {r.record_id: (r.error, *[r[c] for c in EXTRACT_COLUMNS]) for r in got}
    assert len(got) == len(found) and found == want


def test_given_records(spark, tables_dir, scratch):
    lines, quarantine = os.path.join(scratch, "lines"), os.path.join(scratch, "quarantine")
    got = jobs.ingest_csv_files(spark, tables_dir, lines, quarantine).collect()
    rows = pq.read_table(os.path.join(tables_dir, "csv_records.parquet")).to_pylist()
    check([tuple(r[c] for c in CSV_RECORDS.names) for r in rows], got)
    damaged = {r.record_id: r.text for r in spark.read.parquet(quarantine).collect()}
    assert damaged == {r["record_id"]: r["text"] for r in rows if r["record_id"] in damaged}
    assert spark.read.parquet(lines).count() + len(damaged) == len(got)


HEADER = "order_id,sales,quantity,order_date,order_id"


# Deliberately damaged records, made up for this test.
@pytest.mark.parametrize(
    "header, text",
    [
        (HEADER, '"a,""b""\n",1.5,2,2025-01-31,x'),
        (HEADER, 'a"b,1,2,2025-01-31,x'),
        (HEADER, '"a"b,1,2,2025-01-31,x'),
        (HEADER, '"a,1,2,2025-01-31,x'),
        (HEADER, "a\nb,1,2,2025-01-31,x"),
        (HEADER, "a,1,2,2025-02-30,x"),
        (HEADER, 'a,1,2,"2025-01-31\n",x'),
        (HEADER, "a,1.234,2,2025-01-31,x"),
        (HEADER, "a,12345678901,2,2025-01-31,x"),
        (HEADER, "a,1.,2147483648,2025-01-31,x"),
        (HEADER, "a,-1,2147483648,2025-01-31,x"),
        (HEADER, "a, 1,٣,2025-01-31,x"),
        (HEADER, ",,,,"),
        (HEADER, '"",,-007,,'),
        (HEADER, ",,,"),
        (HEADER, ","),
        ("order_id,other", '"' + 'long ""text"" ' * 20_000 + '",1'),
        ("order_id", "," * 5_000),
        ("other", "x"),
        ("order_id", ""),
        ("order_id", "order_id"),
    ],
)
def test_odd_records(spark, header, text):
    rows = [(1, "f", header, text)]
    check(rows, parse_records(spark.createDataFrame(rows, CSV_RECORDS)).collect())


def test_no_records(spark):
    assert parse_records(spark.createDataFrame([], CSV_RECORDS)).isEmpty()
