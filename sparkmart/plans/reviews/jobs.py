"""Reviews of sales channels, launches, plans, prices, traffic and fulfilment vendors.

Every sum is taken per item, day or customer before rows meet the catalogue, prices or traffic, so the
joins carry few rows and repeat no sale. Sums leave out unknown terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import week_label
from sparkmart.functions.calendar import business_days, date_literal, parse_as_of, ts_literal
from sparkmart.plans.fulfillment import FulfillmentConfig, shipment_details
from sparkmart.plans.lead_times import LeadTimeConfig
from sparkmart.plans.sales import SalesConfig, cost_measures, daily_targets, product_ad_costs
from sparkmart.plans.sales import channels as ch
from sparkmart.sources import load_tables, scan_table

DAY = "order_purchased_on"


def expected(measure: str) -> Column:
    """A measure of a sales line, weighted by how likely the line ships."""
    return F.col(measure) * F.col("shipping_probability")


def total(x: Column | str, kind: str) -> Column:
    """Sum of the known terms; 0 without any."""
    return F.coalesce(F.sum(x), F.lit(0)).cast(kind)


def share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def channel_new_customer_share(sales: DataFrame) -> DataFrame:
    """New customers and their expected net revenue as a share of all, per month and sales channel.

    Lines are summed up per customer first, which also makes the distinct counts plain counts. Unknown flags
    are not new; lines without a customer count in revenue alone.
    """
    keys = [F.date_format(DAY, "yyyy-MM").alias("year_month"), F.col("order_referrer_grouping")]
    is_new = {"global": ~F.col("is_existing_customer"), "channel": ~F.col("is_existing_customer_channel")}
    money, customer = "decimal(38,6)", F.col("customer_surrogate_key")
    per_customer = sales.groupBy(*keys, customer).agg(
        F.sum(expected("item_revenue_net")).alias("net"),
        *[F.sum(F.when(new, expected("item_revenue_net"))).alias(f"{name}_net") for name, new in is_new.items()],
        *[F.coalesce(F.bool_or(new), F.lit(False)).alias(f"{name}_new") for name, new in is_new.items()],
    )
    out = per_customer.groupBy("year_month", "order_referrer_grouping").agg(
        F.count(customer).alias("customers"),
        total("net", money).alias("net_revenue"),
        *[F.count_if(F.col(f"{name}_new") & customer.isNotNull()).alias(f"{name}_NC") for name in is_new],
        *[total(f"{name}_net", money).alias(f"{name}_NC_net_revenue") for name in is_new],
    )
    return out.select(
        "*",
        *[share(f"{name}_NC", "customers").alias(f"{name}_NC_share") for name in is_new],
        *[share(f"{name}_NC_net_revenue", "net_revenue").alias(f"{name}_NC_revenue_share") for name in is_new],
    )


def channel_profitability(sales: DataFrame, costs: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Expected net revenue, costs, ad spend and contribution per month and sales platform."""
    measures = ["net_revenue", *cost_measures(), "marketing_cost"]
    kept = sales.where((F.col(DAY) >= date_literal(cfg.start_date)) & (F.col(DAY) < date_literal(parse_as_of(as_of))))
    sold = kept.groupBy(F.date_format(DAY, "yyyy-MM").alias("year_month"), ch.sales_main_platform(F.col("order_referrer_grouping")).alias("main_platform"))
    sold = sold.agg(F.sum(expected("item_revenue_net")).alias("net_revenue"), *[c.alias(n) for n, c in cost_measures().items()])
    ads = product_ad_costs(costs, as_of, cfg).groupBy(F.date_format("date", "yyyy-MM").alias("year_month"), "main_platform")
    both = sold.unionByName(ads.agg(F.sum("spend").alias("marketing_cost")), allowMissingColumns=True)
    out = both.groupBy("year_month", "main_platform").agg(*[total(m, "decimal(38,6)").alias(m) for m in measures])
    spent = sum((F.col(m) for m in measures[2:]), F.col(measures[1]))
    out = out.withColumn("contribution", (F.col("net_revenue") - spent).cast("decimal(38,6)"))
    month = F.sum("net_revenue").over(Window.partitionBy("year_month"))
    return out.select(
        "*",
        share("contribution", "net_revenue").alias("contribution_margin"),
        F.try_divide(F.col("net_revenue").cast("double"), month.cast("double")).alias("revenue_share"),
    )


def plan_attainment(plan: DataFrame, sales: DataFrame, products: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Units sold against planned units per week, channel and ASIN, with sales that nobody planned and plans
    without sales. Sales count from the first planned day on."""
    planned = daily_targets(plan, as_of, cfg)
    kept = sales.where(
        F.col("order_referrer_grouping").isin(*cfg.rules.target_channels)
        & (F.col(DAY) < date_literal(parse_as_of(as_of)))
        & (F.col(DAY) >= planned.agg(F.min("date")).scalar())
    )
    sold = kept.groupBy(week_label(DAY).alias("week_ISO"), F.col("order_referrer_grouping").alias("sales_channel"), "item_variation_id").agg(F.sum(expected("item_quantity_4er")).alias("items_sold"))
    sold = sold.join(products.select("item_variation_id", "product_asin"), "item_variation_id", "left").drop("item_variation_id")
    wanted = planned.select(week_label("date").alias("week_ISO"), "sales_channel", F.col("asin").alias("product_asin"), "target_units")
    out = wanted.unionByName(sold, allowMissingColumns=True).groupBy("week_ISO", "sales_channel", "product_asin")
    out = out.agg(total("target_units", "bigint").alias("target_units"), total("items_sold", "decimal(38,4)").alias("items_sold"))
    return out.withColumn("attainment", share("items_sold", "target_units"))


def launch_performance(sales: DataFrame, products: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Sales of every product family in each week since its first sale, weeks without sales included."""
    today = date_literal(parse_as_of(as_of))
    kept = sales.where((F.col(DAY) < today) & F.col("order_referrer_grouping").isin(*cfg.rules.sales_channels))
    daily = kept.groupBy("item_variation_id", DAY).agg(F.sum(expected("item_quantity_4er")).alias("units"), F.sum(expected("item_revenue_net")).alias("net"))
    daily = daily.join(products.where("master_id is not null").select("item_variation_id", F.col("master_id").cast("bigint")), "item_variation_id")
    daily = daily.groupBy("master_id", DAY).agg(F.sum("units").alias("units"), F.sum("net").alias("net"))
    daily = daily.withColumn("launched_on", F.min(DAY).over(Window.partitionBy("master_id")))
    week = lambda day: F.floor(F.datediff(day, "launched_on") / 7).cast("int")
    sold = daily.select("master_id", "launched_on", week(F.col(DAY)).alias("weeks_since_launch"), "units", "net")
    weeks = F.explode(F.sequence(F.lit(0), week(F.date_sub(today, 1)))).alias("weeks_since_launch")
    every = daily.where(F.col(DAY) == F.col("launched_on")).select("master_id", "launched_on", weeks)
    out = every.unionByName(sold, allowMissingColumns=True).groupBy("master_id", "weeks_since_launch", "launched_on")
    out = out.agg(total("units", "decimal(38,4)").alias("items_sold"), total("net", "decimal(38,6)").alias("net_revenue"))
    so_far = Window.partitionBy("master_id").orderBy("weeks_since_launch").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cumulative_net_revenue", F.sum("net_revenue").over(so_far).cast("decimal(38,6)"))


def list_price_realization(sales: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue of each ASIN, week and platform against its worth at that day's list price."""
    platform = ch.sales_main_platform(F.col("order_referrer_grouping"))
    kept = sales.where((F.col("item_quantity_4er") > 0) & F.col("item_revenue_gross").isNotNull() & platform.isin("D2C", "Marketplace"))
    sold = kept.groupBy("item_variation_id", DAY, platform.alias("main_platform")).agg(F.sum("item_quantity_4er").alias("units"), F.sum("item_revenue_gross").alias("gross"))
    sold = sold.join(products.where("product_asin is not null").select("item_variation_id", "product_asin"), "item_variation_id")
    listed = prices.select("product_asin", F.col("pricing_date").alias(DAY), "list_price", "list_price_d2c").distinct()
    price = F.when(F.col("main_platform") == "D2C", F.col("list_price_d2c")).otherwise(F.col("list_price"))
    rows = sold.join(listed, ["product_asin", DAY], "left").withColumn("price", price)
    priced = lambda x: F.when(F.col("price").isNotNull(), x)
    out = rows.groupBy(week_label(DAY).alias("week_ISO"), "product_asin", "main_platform").agg(
        total("units", "bigint").alias("units"),
        total(priced(F.col("units")), "bigint").alias("priced_units"),
        total(F.col("price") * F.col("units"), "decimal(38,2)").alias("list_value"),
        total(priced(F.col("gross")), "decimal(38,2)").alias("gross_revenue"),
    )
    return out.withColumn("realized_share", share("gross_revenue", "list_value"))


def asin_traffic_conversion(traffic: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Page traffic of each ASIN and week, and marketplace units sold per session on the same days."""
    visits = traffic.where("sessions is not null").select("product_asin", F.col("traffic_date").alias(DAY), "sessions", "page_views").distinct()
    kept = sales.where(ch.sales_main_platform(F.col("order_referrer_grouping")) == "Marketplace")
    sold = kept.groupBy("item_variation_id", DAY).agg(F.sum(expected("item_quantity_4er")).alias("units")).join(products.select("item_variation_id", "product_asin"), "item_variation_id")
    rows = visits.join(sold.groupBy("product_asin", DAY).agg(F.sum("units").alias("units")), ["product_asin", DAY], "left")
    out = rows.groupBy(week_label(DAY).alias("week_ISO"), "product_asin").agg(
        total("sessions", "bigint").alias("asin_sessions"), total("page_views", "bigint").alias("asin_page_views"), total("units", "decimal(38,4)").alias("items_sold")
    )
    return out.withColumn("units_per_session", share("items_sold", "asin_sessions"))


def vendor_performance_review(details: DataFrame, slow_days: int = 7) -> DataFrame:
    """Business days to ship of each fulfilment vendor and month, and the change from the month before."""
    days = F.col("business_days_to_ship")
    out = details.where(days.isNotNull()).groupBy("fulfillment_vendor_id", F.date_format("shipment_date", "yyyy-MM").alias("year_month")).agg(
        F.count("*").alias("shipped_lines"), F.avg(days).alias("mean_days"), F.median(days).alias("median_days"), (F.count_if(days > slow_days) / F.count("*")).alias("slow_share")
    )
    earlier = Window.partitionBy("fulfillment_vendor_id").orderBy("year_month")
    month_before = F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), -1), "yyyy-MM")
    change = F.when(F.lag("year_month").over(earlier) == month_before, F.col("mean_days") - F.lag("mean_days").over(earlier))
    return out.withColumn("mean_change", change)


def promise_date_accuracy(order_items: DataFrame, shipment_items: DataFrame, item_suppliers: DataFrame, as_of=None, cfg: LeadTimeConfig = LeadTimeConfig()) -> DataFrame:
    """How many order lines each fulfilment vendor ships within the promised days, per order month.

    A line that has not left counts as late once its promise has passed, and not at all before.
    """
    now = ts_literal(parse_as_of(as_of))
    lines = order_items.where((F.col("sale_date") < now) & (F.col("ordr_type_id") == cfg.order_type) & ~F.col("ordr_item_status_id").isin(*cfg.excluded_line_statuses))
    promises = {name: f"{name}_max_days_until_shipment" for name in ("in_stock", "out_of_stock")}
    settings = item_suppliers.select(F.col("item_id").alias("variant_id"), F.col("supplier_id").alias("fulfillment_vendor_id"), *promises.values())
    left = shipment_items.where(F.col("shipment_date") < now).groupBy("ordr_id", "ordr_item_id").agg(F.min("shipment_date").alias("left_on"))
    rows = lines.join(settings, ["variant_id", "fulfillment_vendor_id"]).join(left, ["ordr_id", "ordr_item_id"], "left")
    rows = rows.withColumn("until", F.coalesce("left_on", now)).withColumn("days", business_days("sale_date", "until"))
    counts = []
    for name, promised in promises.items():
        late = F.col("days") > F.col(promised)
        counts += [F.count_if(~late & F.col("left_on").isNotNull()).alias(f"{name}_kept"), F.count_if(late).alias(f"{name}_late")]
    out = rows.groupBy(F.col("fulfillment_vendor_id").cast("bigint").alias("fulfillment_vendor_id"), F.date_format("sale_date", "yyyy-MM").alias("year_month")).agg(F.count("*").alias("order_lines"), *counts)
    columns = ["fulfillment_vendor_id", "year_month", "order_lines"]
    for name in promises:
        kept, late = f"{name}_kept", f"{name}_late"
        columns += [kept, late, F.try_divide(F.col(kept), F.col(kept) + F.col(late)).alias(f"{name}_kept_share")]
    return out.select(*columns)


def run_channel_new_customer_share(spark: SparkSession, root) -> DataFrame:
    return channel_new_customer_share(scan_table(spark, root, "dm_fact_sales_b2c"))


def run_channel_profitability(spark: SparkSession, root, as_of=None) -> DataFrame:
    return channel_profitability(scan_table(spark, root, "dm_fact_sales_b2c"), scan_table(spark, root, "fact_aggregated_costs"), as_of)


def run_plan_attainment(spark: SparkSession, root, as_of=None) -> DataFrame:
    return plan_attainment(*load_tables(spark, root, ["planned_sold_units", "dm_fact_sales_b2c", "dim_products"]).values(), as_of)


def run_launch_performance(spark: SparkSession, root, as_of=None) -> DataFrame:
    return launch_performance(*load_tables(spark, root, ["dm_fact_sales_b2c", "dim_products"]).values(), as_of)


def run_list_price_realization(spark: SparkSession, root) -> DataFrame:
    return list_price_realization(*load_tables(spark, root, ["dm_fact_sales_b2c", "dim_products", "dim_product_pricing"]).values())


def run_asin_traffic_conversion(spark: SparkSession, root) -> DataFrame:
    return asin_traffic_conversion(*load_tables(spark, root, ["fact_asin_traffic", "dm_fact_sales_b2c", "dim_products"]).values())


def run_vendor_performance_review(spark: SparkSession, root) -> DataFrame:
    tables = load_tables(spark, root, ["ordr_item", "ordr_shipment_item", "purchase_ordr_item", "product_variant"])
    return vendor_performance_review(shipment_details(*tables.values(), cfg=FulfillmentConfig(days=None)))


def run_promise_date_accuracy(spark: SparkSession, root, as_of=None) -> DataFrame:
    return promise_date_accuracy(*load_tables(spark, root, ["ordr_item", "ordr_shipment_item", "item_supplier"]).values(), as_of)
