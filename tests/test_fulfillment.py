"""Fulfilment time trend on hand-built shipped lines."""

from __future__ import annotations

import datetime as dt

from sparkmart.plans import fulfillment

DETAILS_SCHEMA = (
    "variant_id long, fulfillment_vendor_id long, product_vendor_id long, brand_id long, "
    "purchase_ordr_date timestamp_ntz, shipment_date timestamp_ntz, business_days_to_ship int"
)


def test_time_trend_weeks_and_sources(spark):
    mon, sun = dt.datetime(2024, 5, 6, 9), dt.datetime(2024, 5, 12, 18)
    rows = [
        (1, 10, 10, 1, mon, mon, 0),  # OEM
        (1, 10, 10, 1, mon, sun, 5),  # OEM, Sunday belongs to the week of Monday 6 May
        (2, 20, 10, 1, mon, sun, 4),  # distributor
        (3, 2356, 2356, 1, mon, mon, -3),  # the warehouse's own product: OEM and 3PL
        (4, None, 10, 1, mon, mon, 2),  # unknown vendor: no source
        (5, 10, 10, 1, mon, None, None),  # not shipped yet
    ]
    details = spark.createDataFrame(rows, DETAILS_SCHEMA)
    got = {
        (r.week_start, r.source): (r.shipped_lines, r.avg_business_days, r.truncated_avg_business_days)
        for r in fulfillment.fulfillment_time_trend(details).collect()
    }
    week = dt.date(2024, 5, 6)
    assert got == {
        (week, "OEM"): (3, (0 + 5 - 3) / 3, 0),
        (week, "WD"): (1, 4.0, 4),
        (week, "3PL"): (1, -3.0, -3),
    }
