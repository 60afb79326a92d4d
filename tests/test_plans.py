"""Physical plans: filters reach the scan, only needed columns are read, and no Python UDF runs."""

from __future__ import annotations

import importlib

import pytest

from oracle import dated
from sparkmart.plans import sql_names

PACKAGES = ("sparkmart.plans.fulfillment", "sparkmart.plans.lead_times", "sparkmart.plans.sales", "sparkmart.plans.profiling", "sparkmart.plans.reviews", "sparkmart.plans.dashboard", "sparkmart.plans.pricing", "sparkmart.plans.customers", "sparkmart.plans.stock")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_window_filter_reaches_the_scan(spark, sf001):
    from sparkmart.plans import fulfillment

    plan = _plan(fulfillment.run_fulfillment_report(spark, sf001, "2024-07-01"))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThan(sale_date" in plan
    assert "ReadSchema: struct<ordr_id:bigint,ordr_item_id:bigint,shipment_date:timestamp_ntz>" in plan


def test_sales_date_and_channel_filters_reach_the_scan(spark, sf001):
    from sparkmart.plans import sales

    plan = _plan(sales.run_sales_actuals(spark, sf001, "2024-07-01"))
    assert "In(order_referrer_grouping" in plan and "GreaterThanOrEqual(order_purchased_on" in plan


@pytest.mark.parametrize("pkg,name", [(p, n) for p in PACKAGES for n in sql_names(p)])
def test_no_python_udf(spark, sf001, pkg, name):
    plan = _plan(dated(getattr(importlib.import_module(pkg), f"run_{name}"))(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _scans(df, column: str) -> int:
    """Number of scans in the physical plan that read the column."""
    return sum("FileScan" in line and column in line for line in _plan(df).splitlines())


def test_sales_lines_are_read_once_for_all_measures(spark, sf001):
    """The amounts are read once. In the report, all branches use the launch dates, whose narrow scan runs once."""
    from sparkmart.plans import sales

    assert _scans(sales.run_customer_metrics(spark, sf001), "order_referrer_grouping") == 1
    report = sales.run_sales_report(spark, sf001, "2024-07-01")
    assert _scans(report, "item_revenue_net") == 1
    report.collect()
    executed = _plan(report).split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "order_referrer_grouping" in line for line in executed.splitlines()) == 2


def test_sales_lines_are_not_copied_for_distinct_counts(spark, sf001):
    """Actuals have small groups, to whose tasks each line moves once."""
    from sparkmart.plans import sales

    assert "Generate explode" not in _plan(sales.run_sales_actuals(spark, sf001, "2024-07-01"))


def test_sales_lines_move_twice_on_their_way_into_the_report(spark, sf001):
    """Once to their product and once to their master and week, also when no table is small enough to be sent around."""
    from sparkmart.plans import sales

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        above = _plan(sales.run_sales_report(spark, sf001, "2024-07-01")).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(above) if "FileScan" in line and "item_revenue_net" in line)
    moves, level = 0, depth(above[at])
    for line in reversed(above[:at]):
        if depth(line) < level:
            level = depth(line)
            moves += line.lstrip(" :+-").startswith("Exchange")
    assert moves == 2


def test_lines_of_an_order_are_summed_up_before_they_are_laid_out(spark, sf001):
    from sparkmart.plans import sales

    above, below = _plan(sales.run_customer_metrics(spark, sf001)).split("Generate explode")
    assert "HashAggregate" in above and "HashAggregate" in below
