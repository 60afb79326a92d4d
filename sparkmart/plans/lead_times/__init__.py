"""Lead-time recommendations per variant from shipping history, with fixed overrides."""

from sparkmart.plans.lead_times.jobs import (
    LeadTimeConfig,
    apply_lead_time_updates,
    lead_time_update_volume,
    lead_time_change_review,
    lead_time_report,
    made_to_order_lead_times,
    order_ship_history,
    recommend_lead_times,
    run_apply_lead_time_updates,
    run_lead_time_update_volume,
    run_lead_time_change_review,
    run_lead_time_report,
    run_made_to_order_lead_times,
    run_order_ship_history,
    run_recommend_lead_times,
    run_stale_lead_times,
    run_third_party_stock_lead_times,
    run_variant_shipping_metrics,
    stale_lead_times,
    third_party_stock_lead_times,
    variant_shipping_metrics,
)

__all__ = [
    "LeadTimeConfig",
    "apply_lead_time_updates",
    "lead_time_update_volume",
    "lead_time_change_review",
    "lead_time_report",
    "made_to_order_lead_times",
    "order_ship_history",
    "recommend_lead_times",
    "run_apply_lead_time_updates",
    "run_lead_time_update_volume",
    "run_lead_time_change_review",
    "run_lead_time_report",
    "run_made_to_order_lead_times",
    "run_order_ship_history",
    "run_recommend_lead_times",
    "run_stale_lead_times",
    "run_third_party_stock_lead_times",
    "run_variant_shipping_metrics",
    "stale_lead_times",
    "third_party_stock_lead_times",
    "variant_shipping_metrics",
]
