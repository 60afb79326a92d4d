"""Forecast of net sales per product category by seasonal exponential smoothing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.calendar import date_literal, parse_as_of
from sparkmart.sources import load_tables


@dataclass(frozen=True)
class Smoothing:
    """How much a new month moves the level, the trend and the season of its calendar month."""

    level: float = 0.3
    trend: float = 0.1
    season: float = 0.05


def _fold(series: Column, weights: Smoothing) -> Column:
    """Level, trend and twelve seasonal factors after all months of series (number of the month, sales a day)."""
    start = F.struct(
        F.coalesce(F.get(series, 0)["rate"], F.lit(0.0)).alias("level"), F.lit(0.0).alias("trend"),
        F.transform(F.sequence(F.lit(1), F.lit(12)), lambda _: F.lit(1.0)).alias("season"),
    )

    def step(state: Column, month: Column) -> Column:
        season = F.element_at(state["season"], month["number"])
        expected = state["level"] + state["trend"]
        level = weights.level * F.coalesce(F.try_divide(month["rate"], season), F.lit(0.0)) + (1 - weights.level) * expected
        trend = weights.trend * (level - state["level"]) + (1 - weights.trend) * state["trend"]
        moved = F.when(level > 0, weights.season * F.greatest(month["rate"], F.lit(0.0)) / level + (1 - weights.season) * season).otherwise(season)
        seasons = F.transform(state["season"], lambda old, i: F.when(i + 1 == month["number"], moved).otherwise(old))
        return F.struct(level.alias("level"), trend.alias("trend"), seasons.alias("season"))

    return F.aggregate(series, start, step)


def category_forecast(sales: DataFrame, products: DataFrame, forecast: DataFrame, as_of=None, months: int = 6, weights: Smoothing = Smoothing()) -> DataFrame:
    """Predicted net sales per category for the month of `as_of` and those after it, against the forecast sheet.

    Each category's complete months before `as_of` are folded into a level, a trend and seasonal factors of
    its sales a day; months without sales count as 0. A prediction is never below 0. Categories are compared
    in lower case without outer spaces, and sales without one form their own.
    """
    first = F.trunc(date_literal(parse_as_of(as_of)), "month")
    category = lambda name: F.lower(F.trim(F.col(name))).alias("category")
    days_in = lambda month: F.day(F.last_day(month))
    past = sales.where(F.col("order_purchased_on") < date_literal(parse_as_of(as_of)))
    items = past.groupBy("item_variation_id", F.trunc("order_purchased_on", "month").alias("month")).agg(F.sum(F.col("item_revenue_net") * F.col("shipping_probability")).alias("amount"))
    monthly = items.join(products.select("item_variation_id", "category_level_1"), "item_variation_id", "left")
    monthly = monthly.groupBy(category("category_level_1"), "month").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"))
    by_month = monthly.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias("amounts"), F.min("month").alias("since"))

    last = F.add_months(first, -1)
    known = F.when(F.col("since") <= last, F.sequence("since", last, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))
    series = F.transform(known, lambda m: F.struct(F.month(m).alias("number"), (F.coalesce(F.try_element_at(F.col("amounts"), m), F.lit(0.0)) / days_in(m)).alias("rate")))
    ahead = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months(first, k))).alias("step", "month")
    folded = by_month.select("category", series.alias("series")).select("category", _fold(F.col("series"), weights).alias("now")).select("*", ahead)
    rate = (F.col("now.level") + F.col("now.trend") * (F.col("step") + 1)) * F.element_at("now.season", F.month("month"))
    predicted = folded.select("month", "category", (F.greatest(rate, F.lit(0.0)) * days_in("month")).alias("predicted_amount"))

    sheet = forecast.groupBy(F.trunc("ForecastMonth", "month").alias("_month"), category("Category").alias("_category")).agg(F.sum("ForecastAmount").alias("planned"))
    same = (F.col("month") == F.col("_month")) & F.col("category").eqNullSafe(F.col("_category"))
    planned = F.coalesce("planned", F.lit(0)).cast("decimal(28,2)")
    return predicted.join(sheet, same, "left").select(
        "month", "category", "predicted_amount", planned.alias("forecast_amount"), (F.col("predicted_amount") - planned.cast("double")).alias("difference")
    )


def run_category_forecast(spark: SparkSession, root, as_of=None) -> DataFrame:
    return category_forecast(*load_tables(spark, root, ["dm_fact_sales_b2c", "dim_products", "internet_sales_forecast"]).values(), as_of=as_of)
