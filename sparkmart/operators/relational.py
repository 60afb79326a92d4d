"""Relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pad_columns(df: DataFrame, layout: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Project ``df`` onto ``layout`` = [(name, type, fill)], in that order.

    Columns present in ``df`` are cast to the layout type; missing ones become ``fill`` (a constant,
    or ``None`` for a typed NULL). Branches padded to one layout can be unioned by name.
    """
    present = set(df.columns)
    cols = []
    for name, dtype, fill in layout:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(fill).cast(dtype).alias(name))
    return df.select(cols)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: stack by column name, then remove duplicate rows."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out.distinct()


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
) -> DataFrame:
    """One row per key: the values of the row that sorts last by ``order``.

    ``max_by`` over a struct of the order keys is one hash aggregate with map-side combine, so a key
    holding a large share of the rows never lands in one task as a whole group. Callers encode NULL
    ordering in ``order`` (for example ``isNull`` first, to make NULL count as the latest).
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    order_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.max_by(packed, order_key).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols if c not in keys])


def count_distinct_composite(*cols: str | Column) -> Column:
    """Distinct count of a multi-column key where NULL is a value of its own.

    A plain multi-column ``count_distinct`` skips rows with any NULL; a struct is never NULL.
    """
    return F.count_distinct(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))


def head_rows(df: DataFrame, order: Sequence[str | Column], n: int = 5) -> DataFrame:
    """First ``n`` rows in an explicit order (files have no inherent order)."""
    return df.orderBy(*order).limit(n)
