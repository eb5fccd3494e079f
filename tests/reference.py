"""Helpers comparing a DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = (
    "circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops", "lap_times", "result_feed",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every delivered table in ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, (tuple, list)):
        return type(value)(_plain(v) for v in value) if isinstance(value, list) else tuple(_plain(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            key.append((1, str(v)))
    return key


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def differences(spark_rows, spark_columns, duck_result, limit: int = 5) -> list[str]:
    """Describe how two row multisets differ (empty when equal)."""
    duck_columns = [d[0] for d in duck_result.description]
    problems = []
    if [c.lower() for c in spark_columns] != [c.lower() for c in duck_columns]:
        problems.append(f"columns differ: {spark_columns} vs {duck_columns}")
        return problems
    left = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_plain(v) for v in r) for r in duck_result.fetchall()), key=_sort_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for a, b in zip(left, right):
        if len(problems) >= limit:
            break
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
    return problems
