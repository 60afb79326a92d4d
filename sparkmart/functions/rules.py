"""Ordered rule tables folded into one ``CASE WHEN`` column.

A rule is ``(condition, value)``; the first matching condition wins and ``default`` applies when
none does. Conditions are plain Column predicates, so the whole table stays a single codegen'd
expression and callers can swap rule sets without touching the jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    if not rules:
        return F.lit(default)
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d)


def is_in(c: Column, values: Sequence[str]) -> Column:
    """Exact-text membership; NULL never matches (the rule falls through)."""
    return F.coalesce(c.isin(*values), F.lit(False))


def contains(c: Column, text: str, fold_case: bool = False) -> Column:
    subject = F.lower(c) if fold_case else c
    return F.coalesce(subject.contains(text), F.lit(False))


def starts_with(c: Column, prefix: str) -> Column:
    return F.coalesce(c.startswith(prefix), F.lit(False))
