"""List prices valid on sale days, and how units react to prices.

Lines are reduced to one row per ASIN and day or week before anything is compared, so a best seller is no
larger than its number of days, and windows over one ASIN stay small however many lines it sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import week_start
from sparkmart.plans.sales import latest_product_per_asin
from sparkmart.sources import load_tables

DAY = "order_purchased_on"


def list_price_in_force(sales: DataFrame, products: DataFrame, pricing: DataFrame) -> DataFrame:
    """The last list price known on each sale day of an ASIN, and the day it was set.

    The marketplace and the webshop price are looked up separately: a row with only one of them leaves the
    other one in force. Later prices never apply. Sale days and price days are stacked and read in order of
    time, which needs one shuffle and no join of days with all earlier ones.
    """
    items = sales.select("item_variation_id", DAY).distinct()
    asins = products.where("product_asin is not null").select("item_variation_id", "product_asin")
    prices = ("list_price", "list_price_d2c")
    days = items.join(asins, "item_variation_id").select("product_asin", DAY, F.lit(True).alias("sold"))
    known = pricing.select("product_asin", F.col("pricing_date").alias(DAY), *prices)
    stacked = days.unionByName(known, allowMissingColumns=True).groupBy("product_asin", DAY)
    per_day = stacked.agg(F.max("sold").alias("sold"), *[F.max(p).alias(p) for p in prices])
    so_far = Window.partitionBy("product_asin").orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = [F.last(F.when(F.col(p).isNotNull(), F.struct(F.col(p).alias("price"), F.col(DAY).alias("since"))), True).over(so_far).alias(f"_{p}") for p in prices]
    return per_day.select("product_asin", DAY, "sold", *in_force).where("sold").select(
        "product_asin", DAY, *[c for p in prices for c in (F.col(f"_{p}.price").alias(p), F.col(f"_{p}.since").alias(f"{p}_date"))]
    )


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Slope of log units on log price over the weeks of the same ASIN, per product category.

    Every ASIN has its own intercept: only its deviations from its own means count, so a cheap and an
    expensive ASIN are never compared. Their products are summed per ASIN first. A category in which no
    price ever changes has no slope. -2 means that a 1% higher price goes with about 2% fewer units.
    """
    asins = products.where("product_asin is not null").select("item_variation_id", "product_asin")
    items = sales.where("item_quantity_4er > 0 and item_revenue_gross > 0").groupBy("item_variation_id", week_start(DAY).alias("week"))
    sold = items.agg(F.sum("item_quantity_4er").alias("units"), F.sum("item_revenue_gross").alias("gross")).join(asins, "item_variation_id")
    weekly = sold.groupBy("product_asin", "week").agg(F.sum("units").alias("units"), F.sum("gross").alias("gross"))
    # Divided as decimals, so that equal prices are equal numbers.
    price = F.col("gross").cast("decimal(26,2)") / F.col("units").cast("decimal(20,0)")
    x, y, n = F.ln(price.cast("double")), F.ln(F.col("units").cast("double")), F.count("*")
    per_asin = weekly.groupBy("product_asin").agg(n.alias("weeks"), (F.var_pop(x) * n).alias("xx"), (F.covar_pop(x, y) * n).alias("xy"))
    categories = latest_product_per_asin(products).select("product_asin", "category_level_1")
    return per_asin.join(categories, "product_asin").groupBy("category_level_1").agg(
        F.count("*").alias("asins"), F.sum("weeks").alias("asin_weeks"), F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity")
    )


def run_list_price_in_force(spark: SparkSession, root) -> DataFrame:
    return list_price_in_force(*load_tables(spark, root, ["dm_fact_sales_b2c", "dim_products", "dim_product_pricing"]).values())


def run_price_elasticity(spark: SparkSession, root) -> DataFrame:
    return price_elasticity(*load_tables(spark, root, ["dm_fact_sales_b2c", "dim_products"]).values())
