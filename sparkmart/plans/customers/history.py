"""Distinct customers of any span of weeks, and how many customers come back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import week_start
from sparkmart.functions.calendar import date_literal, parse_as_of
from sparkmart.session import shared_dir
from sparkmart.sources import scan_table

DAY, CUSTOMER = "order_purchased_on", "customer_surrogate_key"


def weekly_customers(sales: DataFrame) -> DataFrame:
    """Customers of each week by the week they last bought in before it (null for new ones).

    These counts can be added up: in a span, every customer is counted once, in the first week of theirs
    whose previous one lies before the span. The table has at most one row per pair of weeks.
    """
    visits = sales.where(F.col(CUSTOMER).isNotNull()).select(CUSTOMER, week_start(DAY).alias("week")).distinct()
    before = F.lag("week").over(Window.partitionBy(CUSTOMER).orderBy("week"))
    return visits.select("week", before.alias("previous_week")).groupBy("week", "previous_week").agg(F.count("*").alias("customers"))


def customers_in_spans(summary: DataFrame) -> DataFrame:
    """Exact distinct customers of every span of weeks, from the table of `weekly_customers` alone."""
    weeks = summary.select("week").distinct()
    start = F.coalesce(F.date_add("previous_week", 7), weeks.agg(F.min("week")).scalar())
    # A week without anyone new to a span has a row of 0 in it.
    rows = summary.unionByName(weeks.select("week", F.lit(None).cast("date").alias("previous_week"), F.lit(0).cast("bigint").alias("customers")))
    new = rows.select("week", "customers", F.explode(F.sequence(start, "week", F.expr("interval 7 day"))).alias("first"))
    new = new.groupBy("first", "week").agg(F.sum("customers").alias("new")).join(weeks.withColumnRenamed("week", "first"), "first", "left_semi")
    so_far = F.sum("new").over(Window.partitionBy("first").orderBy("week").rowsBetween(Window.unboundedPreceding, 0))
    label = lambda day, name: F.date_format(day, "yyyy-MM-dd").alias(name)
    return new.select(label("first", "first_week"), label("week", "last_week"), so_far.alias("customers"))


def customer_retention(sales: DataFrame, as_of=None) -> DataFrame:
    """How many of each month's new customers buy again in later months, and their expected net revenue.

    Lines are summed up per customer and month first. Months in which nobody of a group bought have a row too.
    """
    end = date_literal(parse_as_of(as_of))
    kept = sales.where((F.col(DAY) < end) & F.col(CUSTOMER).isNotNull())
    monthly = kept.groupBy(CUSTOMER, F.trunc(DAY, "month").alias("month")).agg(F.sum(F.col("item_revenue_net") * F.col("shipping_probability")).alias("net"))
    first = F.min("month").over(Window.partitionBy(CUSTOMER))
    between = lambda a, b: ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")
    groups = monthly.withColumn("first", first).groupBy("first", between("first", "month").alias("months_since")).agg(F.count("*").alias("active"), F.sum("net").alias("net"))
    everyone = groups.where("months_since = 0").select("first", F.col("active").alias("new_customers"))
    grid = everyone.select("*", F.explode(F.sequence(F.lit(0), between("first", F.date_sub(end, 1)))).alias("months_since"))
    active = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(groups, ["first", "months_since"], "left").select(
        F.date_format("first", "yyyy-MM").alias("first_month"), "months_since", "new_customers", active.alias("active_customers"),
        (active / F.col("new_customers")).alias("retained_share"), F.coalesce("net", F.lit(0)).cast("decimal(38,6)").alias("net_revenue"),
    )


def run_customer_rollup(spark: SparkSession, root, path: str | None = None) -> DataFrame:
    """Write the weekly customer summary to `path` (a new shared folder without one) and count the distinct
    customers of every span of weeks from it."""
    path = path or shared_dir(spark, f"weekly-customers-{uuid.uuid4().hex}")
    weekly_customers(scan_table(spark, root, "dm_fact_sales_b2c")).write.mode("overwrite").parquet(path)
    return customers_in_spans(spark.read.parquet(path))


def run_customer_retention(spark: SparkSession, root, as_of=None) -> DataFrame:
    return customer_retention(scan_table(spark, root, "dm_fact_sales_b2c"), as_of)
