"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("units", "primary_person", "charges", "damages", "restrictions", "endorsements")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone='UTC'")
        for table in TABLES:
            path = os.path.join(data_dir, f"{table}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str) -> None:
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(data_dir, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert [n.lower() for n in s_names] == [n.lower() for n in d_names], (s_names, d_names)
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted), s_sorted[:5], d_sorted[:5])
    assert s_sorted == d_sorted, (s_sorted[:10], d_sorted[:10])
