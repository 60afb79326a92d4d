"""Customers over time, and what they buy together and next."""

from sparkmart.plans.customers.baskets import next_product, products_bought_together, run_next_product, run_products_bought_together
from sparkmart.plans.customers.history import (
    customer_retention,
    customers_in_spans,
    run_customer_retention,
    run_customer_rollup,
    weekly_customers,
)

__all__ = [
    "customer_retention",
    "customers_in_spans",
    "next_product",
    "products_bought_together",
    "run_customer_retention",
    "run_customer_rollup",
    "run_next_product",
    "run_products_bought_together",
    "weekly_customers",
]
