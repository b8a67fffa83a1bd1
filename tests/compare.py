"""Compare a Spark result with a DuckDB result of expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "order_lines",
    "extract_files",
    "dw_date",
    "dw_shipment",
    "dw_customer",
    "dw_product",
    "dw_sales",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False, tol: float = 1e-6) -> None:
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        for x, y, c in zip(a, b, scols):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (i, c, a, b)
            else:
                assert x == y, (i, c, a, b)
