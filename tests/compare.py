"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(base_dir):
        name, extension = os.path.splitext(file)
        if extension == ".parquet":
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{os.path.join(base_dir, file)}')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, decimal.Decimal):
        return float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value



def spark_rows(df) -> Counter:
    table = df.toArrow()
    return Counter(tuple(norm(v) for v in r.values()) for r in table.to_pylist())


def duck_rows(con, sql: str) -> Counter:
    table = con.sql(sql).to_arrow_table()
    return Counter(tuple(norm(v) for v in r.values()) for r in table.to_pylist())


def split_floats(row: tuple) -> tuple[tuple, tuple]:
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def close_enough(got: Counter, want: Counter) -> bool:
    """Same rows when floats may differ by a relative 1e-9."""
    def grouped(rows: Counter) -> dict:
        out: dict = {}
        for row, n in rows.items():
            exact, floats = split_floats(row)
            out.setdefault(exact, []).extend([floats] * n)
        return out
    g, w = grouped(got), grouped(want)
    if g.keys() != w.keys():
        return False
    for key in g:
        a, b = sorted(g[key]), sorted(w[key])
        if len(a) != len(b):
            return False
        for x, y in zip(a, b):
            if not all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-12) for p, q in zip(x, y)):
                return False
    return True


def assert_same(df, con, sql: str, limit: int = 5) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want and not close_enough(got, want):
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}")
