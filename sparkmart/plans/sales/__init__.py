"""Sales mart reporting: actuals, marketing attribution, targets and the stacked weekly report."""

from sparkmart.plans.sales.jobs import (
    PRODUCT_COLUMNS,
    REPORT_KEYS,
    REPORT_LAYOUT,
    REPORT_MEASURES,
    SalesConfig,
    TARGET_KEYS,
    ad_asin_bridge,
    calendar_keys,
    classify_sales_channel,
    classify_target_channel,
    cost_measures,
    country_mapping,
    customer_metrics,
    customer_revenue_measures,
    daily_targets,
    daily_stock,
    expected_costs,
    expected_revenue,
    grouped_measures,
    inventory_cover,
    latest_product_per_asin,
    launch_dates,
    marketing_attribution,
    marketing_costs_branch,
    marketing_roi_by_asin,
    overstock_flag,
    product_ad_costs,
    product_group_keys,
    restock_alerts,
    revenue_measures,
    run_ad_asin_bridge,
    run_calendar_keys,
    run_classify_sales_channel,
    run_classify_target_channel,
    run_country_mapping,
    run_customer_metrics,
    run_daily_targets,
    run_expected_costs,
    run_expected_revenue,
    run_inventory_cover,
    run_latest_product_per_asin,
    run_launch_dates,
    run_marketing_attribution,
    run_marketing_roi_by_asin,
    run_overstock_flag,
    run_product_ad_costs,
    run_restock_alerts,
    run_sales_actuals,
    run_sales_report,
    run_sales_targets,
    sales_actuals,
    sales_report,
    sales_targets,
    stock_measures,
    targets_branch,
)

__all__ = [
    "PRODUCT_COLUMNS",
    "REPORT_KEYS",
    "REPORT_LAYOUT",
    "REPORT_MEASURES",
    "SalesConfig",
    "TARGET_KEYS",
    "ad_asin_bridge",
    "calendar_keys",
    "classify_sales_channel",
    "classify_target_channel",
    "cost_measures",
    "country_mapping",
    "customer_metrics",
    "customer_revenue_measures",
    "daily_targets",
    "daily_stock",
    "expected_costs",
    "expected_revenue",
    "grouped_measures",
    "inventory_cover",
    "latest_product_per_asin",
    "launch_dates",
    "marketing_attribution",
    "marketing_costs_branch",
    "marketing_roi_by_asin",
    "overstock_flag",
    "product_ad_costs",
    "product_group_keys",
    "restock_alerts",
    "revenue_measures",
    "run_ad_asin_bridge",
    "run_calendar_keys",
    "run_classify_sales_channel",
    "run_classify_target_channel",
    "run_country_mapping",
    "run_customer_metrics",
    "run_daily_targets",
    "run_expected_costs",
    "run_expected_revenue",
    "run_inventory_cover",
    "run_latest_product_per_asin",
    "run_launch_dates",
    "run_marketing_attribution",
    "run_marketing_roi_by_asin",
    "run_overstock_flag",
    "run_product_ad_costs",
    "run_restock_alerts",
    "run_sales_actuals",
    "run_sales_report",
    "run_sales_targets",
    "sales_actuals",
    "sales_report",
    "sales_targets",
    "stock_measures",
    "targets_branch",
]
