"""Comparison helpers: DuckDB views of the test tables, and rows compared as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "sale_details", "client_accounts", "statements", "lot_details", "statement_lines",
    "statement_payments", "statement_changes", "vat_rates", "report_routes",
]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize() if value == value else value)
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, columns=None):
    """The Spark result equals the DuckDB reference result as a multiset of rows."""
    got = spark_df.collect()
    want = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    if columns is not None:
        assert names == columns
    assert spark_df.columns == names, (spark_df.columns, names)
    got_set, want_set = as_multiset(got), as_multiset(want)
    if got_set != want_set:
        extra = list((got_set - want_set).elements())[:5]
        missing = list((want_set - got_set).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in Spark: {extra}\n"
            f"only in reference: {missing}")
