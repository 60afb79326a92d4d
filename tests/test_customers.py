"""Baskets, next products, weekly customers and returning customers, on rows made up for the tests and on the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import customers
from sparkmart.plans.customers import baskets

LINES = "order_id bigint, item_variation_id bigint, customer_surrogate_key bigint, order_purchased_on date"
D = dt.date


def _products(spark, n):
    rows = [(i, i % 100) for i in range(n)] + [(10_000, None)]
    return spark.createDataFrame(rows, "item_variation_id bigint, master_id bigint")


def test_sets_of_products_equal_brute_force(spark):
    """Repeated lines, two items of one family, items without a family, and a set at the very border of support."""
    baskets = [[1, 2, 3], [1, 2], [101, 2, 2], [3], [1, 2, 3, 4], [4, 10_000], [5, 6], [7]]
    rows = [(o, i, 1, D(2024, 1, 1)) for o, items in enumerate(baskets) for i in items] + [(50, 10_000, 1, D(2024, 1, 1)), (51, 99_999, 1, D(2024, 1, 1))]
    found = customers.products_bought_together(spark.createDataFrame(rows, LINES), _products(spark, 200), one_in=4).collect()
    sets = [{i % 100 for i in items if i < 10_000} for items in baskets]
    n, counts = len(sets), Counter(c for s in sets for k in range(1, 5) for c in combinations(sorted(s), k))
    want = {}
    for items, orders in counts.items():
        if len(items) > 1 and orders * 4 >= n:
            chance = 1.0
            for i in items:
                chance *= counts[i,] / n
            want[",".join(map(str, items))] = (orders, orders / n, pytest.approx(orders / n / chance))
    assert {r.master_ids: (r.orders, r.order_share, r.lift) for r in found} == want and "1,2,3" in want


def test_pairs_of_products_on_tables(spark, sf001):
    from oracle import duck_rows

    pairs = """WITH held AS (SELECT DISTINCT order_id, master_id FROM dm_fact_sales_b2c JOIN dim_products USING (item_variation_id) WHERE master_id IS NOT NULL)
      SELECT concat(a.master_id, ',', b.master_id), count(*) FROM held a JOIN held b ON a.order_id = b.order_id AND a.master_id < b.master_id
      GROUP BY 1 HAVING count(*) * 1000 >= (SELECT count(DISTINCT order_id) FROM held)"""
    found = customers.run_products_bought_together(spark, sf001).where("master_ids not like '%,%,%'")
    assert {(r.master_ids, r.orders) for r in found.collect()} == set(duck_rows(sf001, pairs)[1])


def test_next_products_are_new_to_their_customer(spark):
    """Customer 1 has bought all but two families; later purchases and rows without customer change nothing."""
    day, later = D(2023, 5, 1), D(2024, 5, 1)
    rows = [(1, i, 1, day) for i in range(8)] + [(2, i, 2, day) for i in range(6, 10)] + [(3, 3, 3, day), (4, 30, 3, later), (5, 31, None, day), (6, 32, 4, later)]
    found = customers.next_product(spark.createDataFrame(rows, LINES), _products(spark, 50), "2024-01-01").collect()
    offers = {(r.customer_surrogate_key, r.rank): r.master_id for r in found}
    assert {k: offers[1, k] for k in (1, 2)}.keys() == {1, 2} and {offers[1, 1], offers[1, 2]} == {8, 9} and (1, 3) not in offers
    assert [len({m for (c, _), m in offers.items() if c == x}) for x in (2, 3, 4)] == [5, 5, 0]
    assert all(m != 3 for (c, _), m in offers.items() if c == 3)


def test_customers_meet_few_of_many_linked_families(spark):
    """Sixty families follow family 0; its customers meet the best of them only, one more for each family they own."""
    latest = spark.createDataFrame([(1, 0, 1), (2, 0, 3), (3, 7, 1)], "customer_surrogate_key bigint, latest bigint, owned bigint")
    popular = spark.createDataFrame([(100 + i, 0.01, i) for i in range(1, 30)], "master_id bigint, share double, place int")
    linked = spark.createDataFrame([(0, i, i / 100) for i in range(1, 61)], "latest bigint, master_id bigint, score double")
    found = {}
    for r in baskets.first_choices(latest, popular, linked, 2).collect():
        found.setdefault(r.customer_surrogate_key, []).append(r.master_id)
    assert {c: sorted(m) for c, m in found.items()} == {1: [58, 59, 60, 101, 102, 103], 2: [56, 57, 58, 59, 60, 101, 102, 103, 104, 105], 3: [101, 102, 103]}


def test_next_products_reach_what_best_sellers_reach(spark, sf001):
    from oracle import duck_rows

    sales = "(SELECT DISTINCT customer_surrogate_key c, master_id m, order_purchased_on >= DATE '2024-01-01' AS later FROM dm_fact_sales_b2c JOIN dim_products USING (item_variation_id) WHERE customer_surrogate_key IS NOT NULL AND master_id IS NOT NULL)"
    bought = {x: set() for x in (False, True)}
    for c, m, later in duck_rows(sf001, f"SELECT * FROM {sales}")[1]:
        bought[later].add((c, m))
    popular = [m for m, _ in Counter(m for _, m in bought[False]).most_common()]
    offers = customers.run_next_product(spark, sf001, "2024-01-01").collect()
    everyone = {c for c, n in Counter(c for c, _ in bought[False]).items() if n < len(popular)}
    plain = sum((c, m) in bought[True] for c in everyone for m in [m for m in popular if (c, m) not in bought[False]][:5])
    assert not {(r.customer_surrogate_key, r.master_id) for r in offers} & bought[False]
    assert {r.customer_surrogate_key for r in offers} == everyone
    assert sum((r.customer_surrogate_key, r.master_id) in bought[True] for r in offers) >= 0.95 * plain


def test_spans_of_weeks_from_the_stored_summary(spark):
    days = [(1, D(2024, 1, 1)), (1, D(2024, 1, 7)), (1, D(2024, 1, 29)), (2, D(2024, 1, 30)), (2, D(2024, 1, 30)), (None, D(2024, 3, 1)), (3, D(2024, 1, 2))]
    sales = spark.createDataFrame([(1, 1, c, d) for c, d in days], LINES)
    summary = customers.weekly_customers(sales)
    assert {(r.previous_week, r.customers) for r in summary.where("week = '2024-01-29'").collect()} == {(D(2024, 1, 1), 1), (None, 1)}
    spans = {(r.first_week, r.last_week): r.customers for r in customers.customers_in_spans(summary).collect()}
    assert spans == {("2024-01-01", "2024-01-01"): 2, ("2024-01-01", "2024-01-29"): 3, ("2024-01-29", "2024-01-29"): 2}


def test_retention_has_months_without_orders(spark):
    rows = [(1, D(2024, 1, 5), 10, 1), (1, D(2024, 4, 5), 20, 1), (2, D(2024, 1, 9), None, 1), (3, D(2024, 4, 1), 7, None), (1, D(2024, 5, 1), 99, 1)]
    sales = spark.createDataFrame(rows, "customer_surrogate_key bigint, order_purchased_on date, item_revenue_net int, shipping_probability int")
    found = customers.customer_retention(sales, "2024-05-01").orderBy("first_month", "months_since").collect()
    assert [(r.first_month, r.months_since, r.new_customers, r.active_customers, r.retained_share, int(r.net_revenue)) for r in found] == [
        ("2024-01", 0, 2, 2, 1.0, 10), ("2024-01", 1, 2, 0, 0.0, 0), ("2024-01", 2, 2, 0, 0.0, 0), ("2024-01", 3, 2, 1, 0.5, 20), ("2024-04", 0, 1, 1, 1.0, 0)
    ]


def test_empty_sales(spark, sf0001):
    sales, products = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("dm_fact_sales_b2c", "dim_products"))
    none = sales.where(F.lit(False))
    assert customers.next_product(none, products).count() == customers.customer_retention(none).count() == 0
    assert customers.products_bought_together(none, products).count() == 0
    assert customers.customers_in_spans(customers.weekly_customers(none)).count() == 0
