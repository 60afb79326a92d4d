"""Dashboard extract: an internet-sales fact flattened with customer, product and date attributes.

The three dimension views are built from a customer/geography pair, a three-level product
hierarchy and a date table; the extract left-joins them to the fact and keeps orders dated
between ``start`` and ``end`` (the end bound is midnight of the last day, as in the original
report). Dimensions are joined on their keys; Spark broadcasts them when the planner's size
check allows and sort-merges otherwise, so a large customer dimension is never shipped whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import date_literal, first_match, ts_literal
from sparkmart.sources import load_tables

DEFAULT_START = "2022-01-01"
DEFAULT_END = "2024-12-31"

TABLES = (
    "FactInternetSales",
    "DimCustomer",
    "DimGeography",
    "DimProduct",
    "DimProductSubcategory",
    "DimProductCategory",
    "DimDate",
)


def customer_dimension(customers: DataFrame, geography: DataFrame) -> DataFrame:
    """Customers with full name (NULL when either part is), gender decoded from M/F (other codes
    give NULL), first purchase date and city."""
    g = F.col("gender")
    return customers.join(geography.select("GeographyKey", "City"), "GeographyKey", "left").select(
        "CustomerKey",
        "FirstName",
        "LastName",
        F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName")).alias("FullName"),
        first_match([(g == "M", "Male"), (g == "F", "Female")], None).cast("string").alias("Gender"),
        "datefirstpurchase",
        "City",
    )


def product_dimension(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products flattened with their subcategory and category names."""
    sub = subcategories.select("ProductSubcategoryKey", "ProductCategoryKey", "EnglishProductSubcategoryName")
    cat = categories.select("ProductCategoryKey", "EnglishProductCategoryName")
    return (
        products.join(sub, "ProductSubcategoryKey", "left")
        .join(cat, "ProductCategoryKey", "left")
        .select(
            "ProductKey",
            "ProductSubcategoryKey",
            "ProductAlternateKey",
            "EnglishProductCategoryName",
            "EnglishProductSubcategoryName",
            "EnglishProductName",
            "EnglishDescription",
            "ProductLine",
        )
    )


def date_dimension(dates: DataFrame) -> DataFrame:
    """Dates with a three-letter month name and an unpadded 'month - year' label such as
    '3 - 2023' (NULL parts read as empty text)."""
    return dates.select(
        "DateKey",
        "EnglishDayNameOfWeek",
        "EnglishMonthName",
        F.left(F.col("EnglishMonthName"), F.lit(3)).alias("MonthShort"),
        "MonthNumberOfYear",
        "CalendarQuarter",
        "CalendarYear",
        F.concat_ws(
            "",
            F.col("MonthNumberOfYear").cast("string"),
            F.lit(" - "),
            F.col("CalendarYear").cast("string"),
        ).alias("Month_Year"),
    )


def dashboard_extract(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Fact rows with OrderDate in [start, end] (``end`` at midnight) and every fact column, plus
    the dimension attributes; the fact's CustomerKey and ProductKey are the only copies kept."""
    kept = fact.where((F.col("OrderDate") >= ts_literal(start)) & (F.col("OrderDate") <= ts_literal(end)))
    cust = customers.withColumnRenamed("CustomerKey", "_ck")
    prod = products.withColumnRenamed("ProductKey", "_pk")
    out = (
        kept.join(cust, F.col("CustomerKey") == F.col("_ck"), "left")
        .join(prod, F.col("ProductKey") == F.col("_pk"), "left")
        .join(dates, F.col("OrderDateKey") == F.col("DateKey"), "left")
    )
    return out.drop("_ck", "_pk")


def internet_sales_vs_forecast(
    sales: DataFrame, products: DataFrame, forecast: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Expected net sales, orders and customers per month and product category, against the forecast.

    Categories are compared in lower case without outer spaces; a sale without one counts under NULL.
    A month and category on one side only has 0 on the other, and no attainment without a forecast.
    """
    def within(day: str) -> Column:
        return F.col(day).between(date_literal(start), date_literal(end))

    def month(day: str) -> Column:
        return F.trunc(day, "month").alias("month")

    def category(name: str) -> Column:
        return F.lower(F.trim(F.col(name))).alias("category")

    sold = (
        sales.where(within("order_purchased_on"))
        .join(products.select("item_variation_id", "category_level_1"), "item_variation_id", "left")
        .groupBy(month("order_purchased_on"), category("category_level_1"))
        .agg(
            F.sum(F.col("item_revenue_net") * F.col("shipping_probability")).alias("sales_amount"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_surrogate_key").alias("customers"),
        )
    )
    planned = (
        forecast.where(within("ForecastMonth"))
        .groupBy(month("ForecastMonth"), category("Category"))
        .agg(F.sum("ForecastAmount").alias("forecast_amount"))
    )
    # Stacked instead of joined, so that NULL categories meet.
    both = sold.unionByName(planned, allowMissingColumns=True).groupBy("month", "category")
    kinds = {"sales_amount": "decimal(38,6)", "orders": "bigint", "customers": "bigint", "forecast_amount": "decimal(28,2)"}
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]).withColumn(
        "attainment", F.try_divide(F.col("sales_amount").cast("double"), F.col("forecast_amount").cast("double"))
    )


def run_internet_sales_vs_forecast(spark: SparkSession, root) -> DataFrame:
    t = load_tables(spark, root, ["dm_fact_sales_b2c", "dim_products", "internet_sales_forecast"])
    return internet_sales_vs_forecast(t["dm_fact_sales_b2c"], t["dim_products"], t["internet_sales_forecast"])


def run_customer_dimension(spark: SparkSession, root) -> DataFrame:
    t = load_tables(spark, root, ["DimCustomer", "DimGeography"])
    return customer_dimension(t["DimCustomer"], t["DimGeography"])


def run_product_dimension(spark: SparkSession, root) -> DataFrame:
    t = load_tables(spark, root, ["DimProduct", "DimProductSubcategory", "DimProductCategory"])
    return product_dimension(t["DimProduct"], t["DimProductSubcategory"], t["DimProductCategory"])


def run_date_dimension(spark: SparkSession, root) -> DataFrame:
    return date_dimension(load_tables(spark, root, ["DimDate"])["DimDate"])


def run_dashboard_extract(spark: SparkSession, root, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    t = load_tables(spark, root, TABLES)
    return dashboard_extract(
        t["FactInternetSales"],
        customer_dimension(t["DimCustomer"], t["DimGeography"]),
        product_dimension(t["DimProduct"], t["DimProductSubcategory"], t["DimProductCategory"]),
        date_dimension(t["DimDate"]),
        start,
        end,
    )
