"""Fulfillment performance: business days from purchase order to shipment, by fulfilment source.

Sources: the product's own vendor (OEM), a distributor (WD) or the third-party logistics
warehouse (3PL). The weekly report covers order lines of the trailing window before ``as_of``;
the time trend follows the weekly business days per source over the whole order history.
"""

from sparkmart.plans.fulfillment.jobs import (
    FulfillmentConfig,
    fulfillment_report,
    fulfillment_source_metrics,
    fulfillment_time_trend,
    run_fulfillment_report,
    run_fulfillment_source_metrics,
    run_fulfillment_time_trend,
    run_shipment_business_days,
    run_shipment_details,
    shipment_business_days,
    shipment_details,
)
from sparkmart.plans.fulfillment.waiting import (
    days_to_ship_survival,
    rolling_shipping_times,
    run_days_to_ship_survival,
    run_fulfillment_stream,
    stream_shipping_days,
)

__all__ = [
    "FulfillmentConfig",
    "days_to_ship_survival",
    "fulfillment_report",
    "fulfillment_source_metrics",
    "fulfillment_time_trend",
    "rolling_shipping_times",
    "run_days_to_ship_survival",
    "run_fulfillment_report",
    "run_fulfillment_source_metrics",
    "run_fulfillment_stream",
    "run_fulfillment_time_trend",
    "run_shipment_business_days",
    "run_shipment_details",
    "shipment_business_days",
    "shipment_details",
    "stream_shipping_days",
]
