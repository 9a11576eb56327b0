"""Helpers for comparing Spark results with DuckDB results of the same query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from deliverlens.sources.tables import TABLE_NAMES


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_normal(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def values_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    left, right = rows_of(spark_rows), rows_of(duck_rows)
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)} vs duckdb {len(right)}"]
    problems = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(values_equal(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
