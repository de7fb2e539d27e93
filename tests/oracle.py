"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "bronze_orders",
    "bronze_customers",
    "bronze_products",
    "quality_rules",
    "landing_files",
    "silver_dim_customer",
    "silver_orders",
]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, source_dir: str, places: int = 6, ignore: tuple[str, ...] = ()) -> None:
    cols, expected = duckdb_rows(sql, source_dir)
    assert [c for c in df.columns] == cols, f"columns differ: {df.columns} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    actual = [tuple(r[i] for i in keep) for r in df.collect()]
    expected = [tuple(r[i] for i in keep) for r in expected]
    a, e = normalized(actual, places), normalized(expected, places)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs duckdb {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
