"""Compare a Spark result with the DuckDB statement of what it should return."""

from __future__ import annotations

import datetime as dt
import glob
import inspect
import math
import os
from decimal import Decimal
from functools import partial

import duckdb
import pyarrow as pa


def dated(run):
    """The job for the run date that the reference SQL states, if it takes one."""
    return partial(run, as_of="2024-07-01") if "as_of" in inspect.signature(run).parameters else run


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(root)
    rel = con.sql(sql)
    table = rel.to_arrow_table() if hasattr(rel, "to_arrow_table") else rel.fetch_arrow_table()
    if isinstance(table, pa.RecordBatchReader):
        table = table.read_all()
    return list(table.column_names), [tuple(r.values()) for r in table.to_pylist()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return list(table.column_names), [tuple(r.values()) for r in table.to_pylist()]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows: list[tuple], digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def assert_same(spark_df, root: str, sql: str, ordered: bool = False, digits: int = 9) -> int:
    """Assert equal column names and equal multisets of rows (or equal sequences if ordered)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, f"columns differ:\n spark {s_cols}\n duck  {d_cols}"
    a = normalise(s_rows, digits)
    b = normalise(d_rows, digits)
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duck {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            close = all(
                (p == q)
                or (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-7, abs_tol=1e-9))
                for p, q in zip(x, y)
            )
            assert close, f"row {i} differs:\n spark {x}\n duck  {y}"
    return len(a)
