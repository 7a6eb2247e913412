"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "operations",
    "accounts",
    "client_register",
    "rates",
    "mask_lists",
    "feed_lines",
    "load_manifest",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits: int):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, float_digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records, float_digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in records)


def spark_rows(df, float_digits: int = 9) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], float_digits)


def duck_rows(con, sql: str, float_digits: int = 9) -> Counter:
    return rows_of(con.execute(sql).fetchall(), float_digits)


def assert_same(df, con, sql: str, float_digits: int = 9) -> None:
    got = spark_rows(df, float_digits)
    want = duck_rows(con, sql, float_digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}"
        )
