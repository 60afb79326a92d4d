"""Reviews of sales channels, launches, plans, prices, traffic and fulfilment vendors."""

from sparkmart.plans.reviews.jobs import (
    asin_traffic_conversion,
    channel_new_customer_share,
    channel_profitability,
    launch_performance,
    list_price_realization,
    plan_attainment,
    promise_date_accuracy,
    run_asin_traffic_conversion,
    run_channel_new_customer_share,
    run_channel_profitability,
    run_launch_performance,
    run_list_price_realization,
    run_plan_attainment,
    run_promise_date_accuracy,
    run_vendor_performance_review,
    vendor_performance_review,
)

__all__ = [
    "asin_traffic_conversion",
    "channel_new_customer_share",
    "channel_profitability",
    "launch_performance",
    "list_price_realization",
    "plan_attainment",
    "promise_date_accuracy",
    "run_asin_traffic_conversion",
    "run_channel_new_customer_share",
    "run_channel_profitability",
    "run_launch_performance",
    "run_list_price_realization",
    "run_plan_attainment",
    "run_promise_date_accuracy",
    "run_vendor_performance_review",
    "vendor_performance_review",
]
