"""The forecast of net sales per category, on rows made up for the tests and on the tables."""

from __future__ import annotations

import datetime as dt

from oracle import duck_rows
from sparkmart.plans import dashboard

SALES = "item_variation_id bigint, order_purchased_on date, item_revenue_net int, shipping_probability int"


def _forecast(spark, rows, as_of, **options):
    products = spark.createDataFrame([(1, " Food"), (2, "food"), (3, None)], "item_variation_id bigint, category_level_1 string")
    sheet = spark.createDataFrame([(dt.date(2024, 1, 1), "FOOD ", 100), (dt.date(2024, 1, 1), "food", 11), (dt.date(2024, 2, 1), "toys", 5)], "ForecastMonth date, Category string, ForecastAmount int")
    found = dashboard.category_forecast(spark.createDataFrame(rows, SALES), products, sheet, as_of, **options)
    return {(r.category, r.month): r for r in found.collect()}


def test_steady_sales_stay_steady(spark):
    """A category that sells 10 a day goes on with it; later sales change nothing; a null category is one of its own."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=k) for k in range(500)]
    found = _forecast(spark, [(1 + k % 2, d, 10 if d.year < 2024 else 999, 1) for k, d in enumerate(days)] + [(3, days[0], 5, 1)], "2024-01-01")
    assert len(found) == 12
    january, june = found["food", dt.date(2024, 1, 1)], found["food", dt.date(2024, 6, 1)]
    assert round(january.predicted_amount, 6) == 310 and round(june.predicted_amount, 6) == 300
    assert january.forecast_amount == 111 and round(january.difference, 6) == 199 and june.forecast_amount == 0
    assert found[None, dt.date(2024, 3, 1)].predicted_amount >= 0


def test_category_that_started_this_month(spark):
    found = _forecast(spark, [(1, dt.date(2024, 1, 3), 10, 1)], "2024-01-15", months=2)
    assert [(m, r.predicted_amount) for (_, m), r in sorted(found.items())] == [(dt.date(2024, 1, 1), 0.0), (dt.date(2024, 2, 1), 0.0)]


def test_forecast_is_close_to_what_was_sold(spark, sf001):
    sold = """SELECT date_trunc('month', order_purchased_on)::DATE, lower(trim(category_level_1)), sum(item_revenue_net * shipping_probability)::DOUBLE
      FROM dm_fact_sales_b2c LEFT JOIN dim_products USING (item_variation_id) WHERE order_purchased_on BETWEEN '2024-01-01' AND '2024-06-30' GROUP BY 1, 2"""
    actual = {(m, c): v or 0 for m, c, v in duck_rows(sf001, sold)[1]}
    found = dashboard.run_category_forecast(spark, sf001, "2024-01-01").collect()
    assert sum(abs(r.predicted_amount - actual.get((r.month, r.category), 0)) for r in found) <= 0.15 * sum(actual.values())
