"""Stock-outs and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.calendar import date_literal, parse_as_of
from sparkmart.sources import load_tables


def stock_out_spells(inventory: DataFrame, sales: DataFrame, products: DataFrame, as_of=None, days_before: int = 28) -> DataFrame:
    """Each stock-out of a product family: its length and the units of sales it probably cost.

    A spell is a run of days with a stock figure, all of them 0 or below; days without a figure neither end
    nor start one. Sales expected in it follow the `days_before` days before it. Units at the three borders
    of a spell are looked up in the family's running total, so a long spell costs no more than a short one.
    """
    end = date_literal(parse_as_of(as_of))
    daily = inventory.where((F.col("inventory_date") < end) & F.col("daily_total_quantity").isNotNull())
    daily = daily.groupBy("master_id", F.col("inventory_date").alias("day")).agg((F.max("daily_total_quantity") <= 0).alias("out"))
    forward, backward = (Window.partitionBy("master_id").orderBy(o) for o in (F.asc("day"), F.desc("day")))
    spells = daily.select(
        "master_id", F.col("day").alias("started_on"),
        (F.col("out") & ~F.lag("out", 1, False).over(forward)).alias("starts"),
        F.last(F.when(~F.col("out"), F.col("day")), True).over(backward.rowsBetween(Window.unboundedPreceding, 0)).alias("restocked_on"),
    ).where("starts").drop("starts")
    spells = spells.withColumn("until", F.coalesce("restocked_on", end))

    borders = F.array(F.date_sub("started_on", days_before), "started_on", "until")
    looked_up = spells.select("*", F.posexplode(borders).alias("border", "day"))
    units = sales.groupBy("item_variation_id", F.col("order_purchased_on").alias("day")).agg(F.sum(F.col("item_quantity_4er") * F.col("shipping_probability")).alias("units"))
    units = units.join(products.select("item_variation_id", "master_id"), "item_variation_id").groupBy("master_id", "day").agg(F.sum("units").alias("units"))
    before = Window.partitionBy("master_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    totals = units.unionByName(looked_up, allowMissingColumns=True).withColumn("total", F.coalesce(F.sum("units").over(before), F.lit(0)))
    at = [F.max(F.when(F.col("border") == i, F.col("total"))) for i in range(3)]
    found = totals.where("border is not null").groupBy("master_id", "started_on", "restocked_on", "until").agg((at[1] - at[0]).alias("earlier"), (at[2] - at[1]).alias("sold"))
    days_out = F.date_diff("until", "started_on")
    expected = F.col("earlier").cast("double") / days_before * days_out
    return found.select(
        "master_id", "started_on", "restocked_on", days_out.alias("days_out"), expected.alias("expected_units"),
        F.col("sold").cast("decimal(38,4)").alias("items_sold"), F.greatest(expected - F.col("sold").cast("double"), F.lit(0.0)).alias("lost_units"),
    )


def run_stock_out_spells(spark: SparkSession, root, as_of=None) -> DataFrame:
    return stock_out_spells(*load_tables(spark, root, ["fact_inventory_history", "dm_fact_sales_b2c", "dim_products"]).values(), as_of=as_of)
