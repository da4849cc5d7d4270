"""Compare a Spark DataFrame with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("ratings", "members", "titles", "rating_lines", "member_lines", "title_lines",
          "genres", "occupations", "purchases")


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: repr(t))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str, ordered: bool = False):
    con = duck(root)
    expected = con.execute(sql).fetchall()
    got = spark_rows(df)
    if ordered:
        e = [tuple(_norm(x) for x in r) for r in expected]
        g = [tuple(_norm(x) for x in r) for r in got]
        assert g == e, f"order differs: first got {g[:5]} expected {e[:5]}"
    else:
        e, g = normalize(expected), normalize(got)
        if g != e:
            missing = [r for r in e if r not in set(g)][:5]
            extra = [r for r in g if r not in set(e)][:5]
            raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
