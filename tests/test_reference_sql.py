"""Every query with reference SQL beside its code returns the same rows as DuckDB running that
SQL over the same tables, on the standard tables and on a copy with NULLs, repeats and odd keys."""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same, dated
from sparkmart.plans import reference_sql, sql_names

PACKAGES = (
    "sparkmart.plans.fulfillment",
    "sparkmart.plans.lead_times",
    "sparkmart.plans.sales",
    "sparkmart.plans.profiling",
    "sparkmart.plans.reviews",
    "sparkmart.plans.dashboard",
    "sparkmart.plans.pricing",
    "sparkmart.plans.customers",
    "sparkmart.plans.stock",
    "sparkmart.plans.visits",
)
ORDERED = {"fulfillment_report"}

CASES = [(pkg, name) for pkg in PACKAGES for name in sql_names(pkg)]


@pytest.mark.parametrize("pkg,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, pkg, name, tables):
    import os

    root = os.path.join(data_dir, tables)
    if not os.path.isdir(root):
        pytest.skip(f"no {tables} tables")
    run = dated(getattr(importlib.import_module(pkg), f"run_{name}"))
    rows = assert_same(run(spark, root), root, reference_sql(pkg, name), ordered=name in ORDERED)
    assert rows > 0
