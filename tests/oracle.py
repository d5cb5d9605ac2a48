"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duck(tables: str, sql: str):
    """Run ``sql`` in DuckDB with every table of the folder as a view; return (names, rows)."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')"
            )
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, tables: str, sql: str, ordered: bool = False) -> None:
    """Same column names, same rows (as a multiset unless ``ordered``)."""
    names, expected = duck(tables, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df)
    want = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(got)} rows vs {len(want)}; missing {list(missing.items())[:5]}, "
            f"extra {list(extra.items())[:5]}"
        )
