"""Dashboard extract over a customer / product / date dimensional model."""

from sparkmart.plans.dashboard.forecast import category_forecast, run_category_forecast
from sparkmart.plans.dashboard.jobs import (
    DEFAULT_END,
    DEFAULT_START,
    TABLES,
    customer_dimension,
    dashboard_extract,
    date_dimension,
    internet_sales_vs_forecast,
    product_dimension,
    run_customer_dimension,
    run_dashboard_extract,
    run_date_dimension,
    run_internet_sales_vs_forecast,
    run_product_dimension,
)

__all__ = [
    "DEFAULT_END",
    "DEFAULT_START",
    "TABLES",
    "category_forecast",
    "customer_dimension",
    "dashboard_extract",
    "date_dimension",
    "internet_sales_vs_forecast",
    "product_dimension",
    "run_category_forecast",
    "run_customer_dimension",
    "run_dashboard_extract",
    "run_date_dimension",
    "run_internet_sales_vs_forecast",
    "run_product_dimension",
]
