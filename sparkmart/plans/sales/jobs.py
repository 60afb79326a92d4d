"""Weekly sales, marketing and target reporting over the sales mart.

Three branches are built independently and stacked as 55-column rows: sales actuals (expected
revenue, costs, customers and stock cover), marketing costs attributed to child ASINs, and the
sales plan. They are never joined to each other.

Plan notes for large inputs:
* Every fact scan gets its date range and channel list as pushed-down Parquet filters.
* Aggregations use map-side partial aggregation. Only the actuals bring their lines together as they
  are: a group there is one product's sales in a week through one channel, so groups are many and small,
  and counts of distinct orders and customers need no copies of the lines. Measures of a few large
  groups spread each over many tasks by order and customer before the per-group merge.
* The actuals group by one compact product key instead of eight catalogue columns; the
  attributes are joined back to the aggregated rows.
* Columns that are functions of other grouping keys (calendar labels, launch weeks, the
  overstock flag) are added after the aggregation, which keeps the shuffled rows narrow and joins
  the launch dates to the aggregated rows instead of to every sales line.
* Dimension joins rely on the planner's size check (autoBroadcastJoinThreshold, AQE runtime
  conversion) to broadcast only small sides; otherwise they sort-merge, with AQE splitting skewed
  partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import (
    calendar_columns,
    date_literal,
    parse_as_of,
    round_half_up,
    safe_divide,
    week_label,
    week_start,
)
from sparkmart.operators.relational import latest_per_key, pad_columns, union_distinct
from sparkmart.plans.sales import channels as ch
from sparkmart.sources import scan_table, write_report


@dataclass(frozen=True)
class SalesConfig:
    start_date: str = "2021-04-01"  # first day reported (launch dates use all history)
    rules: ch.ChannelRules = ch.ChannelRules()
    cancelled_units_for_zero_quantity: str = "1.04"  # cancelled units booked for a zero-quantity line


# ---------------------------------------------------------------------------------------------
# Keys and classifiers


def calendar_keys(sales: DataFrame) -> DataFrame:
    """Calendar keys of every distinct sales date."""
    days = sales.select("order_purchased_on").where(F.col("order_purchased_on").isNotNull()).distinct()
    return days.select("order_purchased_on", *[c.alias(n) for n, c in calendar_columns("order_purchased_on").items()])


def _calendar_from_labels(year_month: str = "year_month", week: str = "week_ISO") -> list[Column]:
    """year, month, quarter and ISO week number rebuilt from 'yyyy-MM' and the week's Monday."""
    ym = F.col(year_month)
    return [
        F.substring(ym, 1, 4).alias("year"),
        F.substring(ym, 6, 2).alias("month"),
        F.ceil(F.substring(ym, 6, 2).cast("int") / F.lit(3)).cast("int").alias("quarter"),
        F.weekofyear(F.to_date(F.col(week))).alias("week_number"),
    ]


def launch_dates(sales: DataFrame, products: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Per product master: first sale date in the listed channels before ``as_of`` (all history)
    and the catalogue launch date on that first sale, plus both as week starts.

    Among several rows on the first day, the earliest known catalogue launch date is taken.
    """
    rows = sales.where(
        F.col("order_referrer_grouping").isin(*cfg.rules.sales_channels)
        & (F.col("order_purchased_on") < date_literal(parse_as_of(as_of)))
    )
    per_item = rows.groupBy("item_variation_id").agg(F.min("order_purchased_on").alias("order_purchased_on"))
    joined = per_item.join(products.select("item_variation_id", "master_id", "product_launched_on"), "item_variation_id", "left")
    plo = F.col("product_launched_on")
    firsts = joined.groupBy("master_id").agg(
        F.min("order_purchased_on").alias("calculated_launched_on"),
        F.min_by(plo, F.struct(F.col("order_purchased_on"), plo.isNull(), plo)).alias("product_launched_on"),
    )
    return firsts.select(
        F.col("master_id").cast("bigint"),
        "product_launched_on",
        "calculated_launched_on",
        week_label("product_launched_on").alias("product_launch_week"),
        week_label("calculated_launched_on").alias("calculated_launch_week"),
    )


def country_mapping(sales: DataFrame) -> DataFrame:
    pairs = sales.select("order_referrer_grouping", "order_referrer_name").distinct()
    return pairs.withColumn(
        "country_code", ch.country_code(F.col("order_referrer_grouping"), F.col("order_referrer_name"))
    )


def classify_sales_channel(sales: DataFrame) -> DataFrame:
    pairs = sales.select("order_referrer_grouping", "order_referrer_name").distinct()
    g, n = F.col("order_referrer_grouping"), F.col("order_referrer_name")
    return pairs.select(
        "order_referrer_grouping",
        "order_referrer_name",
        ch.sales_main_platform(g).alias("main_platform"),
        ch.sales_platform_detailed(g).alias("platform_detailed"),
        ch.sales_platform_detailed_country(g, n).alias("platform_detailed_country"),
    )


def classify_target_channel(plan: DataFrame) -> DataFrame:
    c = F.col("sales_channel")
    return plan.select("sales_channel").distinct().select(
        "sales_channel",
        ch.target_main_platform(c).alias("main_platform"),
        ch.target_platform_detailed(c).alias("platform_detailed"),
        ch.target_platform_detailed_country(c).alias("platform_detailed_country"),
    )


def overstock_flag(sales: DataFrame, products: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    pairs = (
        sales.select("item_variation_id", "order_brand_name")
        .distinct()
        .join(products.select("item_variation_id", "product_asin"), "item_variation_id", "left")
        .select("order_brand_name", "product_asin")
        .distinct()
    )
    return pairs.withColumn(
        "overstocked_flag", ch.overstocked(F.col("order_brand_name"), F.col("product_asin"), cfg.rules)
    )


# ---------------------------------------------------------------------------------------------
# Measures


def _p() -> Column:
    return F.col("shipping_probability")


def revenue_measures(cfg: SalesConfig = SalesConfig()) -> dict[str, Column]:
    """Aggregate expressions of expected revenue weighted by the shipping probability."""
    p = _p()
    gross, net, qty = F.col("item_revenue_gross"), F.col("item_revenue_net"), F.col("item_quantity_4er")
    cancelled_units = (
        F.when(qty == 0, F.lit(cfg.cancelled_units_for_zero_quantity).cast("decimal(3,2)"))
        .when(qty.isNull(), F.lit(None))
        .otherwise(qty * (F.lit(1) - p))
    )
    return {
        "gross_revenue": F.sum(gross * p).cast("decimal(38,6)"),
        "net_revenue": F.sum(net * p).cast("decimal(38,6)"),
        "cancelled_net_revenue": F.sum(net * (F.lit(1) - p)).cast("decimal(38,6)"),
        "VAT": F.sum(gross * p - net * p).cast("decimal(38,6)"),
        "items_sold": F.sum(qty * p).cast("decimal(38,4)"),
        "cancelled_items_sold": F.sum(cancelled_units).cast("decimal(38,4)"),
    }


def cost_measures() -> dict[str, Column]:
    p = _p()
    return {
        "product_cost": F.sum(F.col("unit_cost") * F.col("item_quantity_4er") * p).cast("decimal(38,6)"),
        "fulfillment_cost": F.sum(F.col("fulfillment_cost") * p).cast("decimal(38,6)"),
        "sales_fee_cost": F.sum(F.col("referrer_fee") * p).cast("decimal(38,6)"),
    }


def _new_customer_flags() -> tuple[Column, Column]:
    """Whether a line is from a new customer globally and in its channel. A NULL flag is not new."""
    return (
        F.coalesce(F.col("is_existing_customer") == F.lit(False), F.lit(False)),
        F.coalesce(F.col("is_existing_customer_channel") == F.lit(False), F.lit(False)),
    )


def customer_revenue_measures() -> dict[str, Column]:
    """Gross and net revenue of new customers, globally and per channel (plain sums)."""
    p = _p()
    new_global, new_channel = _new_customer_flags()
    gross, net = F.col("item_revenue_gross"), F.col("item_revenue_net")
    zero = F.lit(0).cast("decimal(18,2)")
    return {
        "global_NC_gross_revenue": F.sum(F.when(new_global, gross * p).otherwise(zero)).cast("decimal(38,6)"),
        "channel_NC_gross_revenue": F.sum(F.when(new_channel, gross * p).otherwise(zero)).cast("decimal(38,6)"),
        "global_NC_net_revenue": F.sum(F.when(new_global, net * p).otherwise(zero)).cast("decimal(38,6)"),
        "channel_NC_net_revenue": F.sum(F.when(new_channel, net * p).otherwise(zero)).cast("decimal(38,6)"),
    }


_IDS = ("order_id", "order_external_id", "customer_surrogate_key")


def _any_new(new_global: Column, new_channel: Column) -> list[Column]:
    return [F.bool_or(new_global).alias("_new_global"), F.bool_or(new_channel).alias("_new_channel")]


def measures_of_small_groups(
    rows: DataFrame, keys: Sequence[str], sums: dict[str, Column], labels: Sequence[str] = ()
) -> DataFrame:
    """The same measures as ``grouped_measures``, for groups that are many and small.

    Nothing is saved by summing up such groups before they are brought together, so ``rows`` come as lines that are
    partitioned by some of ``keys`` already and do not move again. A line is marked where it is the first one with
    its order, external order or customer in the group, and the marks are counted. ``labels`` are functions of the
    keys and stay beside them.
    """
    def within(column: str) -> Window:
        return Window.partitionBy(column, *keys).orderBy(column)

    def first(column: str) -> Column:
        return (F.row_number().over(within(column)) == 1) & F.col(column).isNotNull()

    everywhere = within("customer_surrogate_key").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    new_global, new_channel = _new_customer_flags()
    marked = rows.select(
        "*",
        first("order_id").alias("_order"),
        first("order_external_id").alias("_external"),
        first("customer_surrogate_key").alias("_customer"),
        F.bool_or(new_global).over(everywhere).alias("_new_global"),
        F.bool_or(new_channel).over(everywhere).alias("_new_channel"),
    )
    return marked.groupBy(*keys, *labels).agg(
        *[c.alias(n) for n, c in sums.items()],
        F.count_if("_order").alias("orders_plenty_quantity"),
        F.count_if("_external").alias("orders_external_quantity"),
        F.count_if("_customer").alias("customers_quantity"),
        F.count_if(F.col("_customer") & F.col("_new_global")).alias("global_NC"),
        F.count_if(F.col("_customer") & F.col("_new_channel")).alias("channel_NC"),
    )


def grouped_measures(rows: DataFrame, keys: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """``sums`` per group, with its distinct orders, customers and new customers, in one read of the lines.

    For a few large groups. Lines of one order are summed up first. Each of these rows is then laid out four
    times: once with its sums, and once each with only its order id, external order id or customer. The next
    aggregation leaves one row per group and id, with "any line new" flags, and the last counts those rows.
    All but the last spread a group over many tasks. NULL ids are not counted.
    """
    new_global, new_channel = _new_customer_flags()
    part, customer = F.col("_part"), F.col("customer_surrogate_key")
    flags = ("_new_global", "_new_channel")
    per_order = rows.groupBy(*keys, *_IDS).agg(*[c.alias(n) for n, c in sums.items()], *_any_new(new_global, new_channel))
    laid = per_order.withColumn("_part", F.explode(F.array(*[F.lit(i) for i in range(len(_IDS) + 1)]))).select(
        *keys,
        "_part",
        *flags,
        *[F.when(part == i, F.col(c)).alias(c) for i, c in enumerate(_IDS, 1)],
        *[F.when(part == 0, F.col(n)).alias(n) for n in sums],
    )
    per_id = laid.groupBy(*keys, "_part", *_IDS).agg(*[F.sum(n).alias(n) for n in sums], *_any_new(*map(F.col, flags)))
    types = dict(per_order.dtypes)
    return per_id.groupBy(*keys).agg(
        *[F.any_value(F.when(part == 0, F.col(n)), True).cast(types[n]).alias(n) for n in sums],
        F.count("order_id").alias("orders_plenty_quantity"),
        F.count("order_external_id").alias("orders_external_quantity"),
        F.count(customer).alias("customers_quantity"),
        F.count_if(F.col("_new_global") & customer.isNotNull()).alias("global_NC"),
        F.count_if(F.col("_new_channel") & customer.isNotNull()).alias("channel_NC"),
    )


def expected_revenue(sales: DataFrame, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Expected revenue, VAT and units per item and day; every row counts, repeats included."""
    m = revenue_measures(cfg)
    return sales.groupBy("order_purchased_on", "item_variation_id").agg(*[c.alias(n) for n, c in m.items()])


def expected_costs(sales: DataFrame) -> DataFrame:
    m = cost_measures()
    return sales.groupBy("order_purchased_on", "item_variation_id").agg(*[c.alias(n) for n, c in m.items()])


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Order, customer and new-customer measures per month and referrer group, all sales rows.
    Distinct counts cannot be added across rows.
    """
    keyed = sales.withColumn("year_month", F.date_format("order_purchased_on", "yyyy-MM"))
    out = grouped_measures(keyed, ["year_month", "order_referrer_grouping"], customer_revenue_measures())
    return out.select(
        "year_month",
        "order_referrer_grouping",
        "orders_plenty_quantity",
        "orders_external_quantity",
        "customers_quantity",
        "global_NC",
        "channel_NC",
        "global_NC_gross_revenue",
        "channel_NC_gross_revenue",
        "global_NC_net_revenue",
        "channel_NC_net_revenue",
    )


def _with_stock(sales: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales lines with their catalogue row and every same-day stock snapshot of their master
    (duplicate snapshots repeat the line; none leaves the stock NULL)."""
    snaps = inventory.select(
        "master_id", F.col("inventory_date").alias("order_purchased_on"), "daily_total_quantity"
    )
    return sales.join(products, "item_variation_id", "left").join(snaps, ["master_id", "order_purchased_on"], "left")


def daily_stock(inventory: DataFrame) -> DataFrame:
    """One row per master and day: the sum and the number of its known snapshots, so that sales lines can
    take their stock without being repeated."""
    return inventory.groupBy("master_id", F.col("inventory_date").alias("order_purchased_on")).agg(
        F.sum("daily_total_quantity").alias("stock"), F.count("daily_total_quantity").alias("snapshots")
    )


def weekly_stock(inventory: DataFrame) -> DataFrame:
    """``daily_stock`` with the days of a week in one row: ``days`` maps each to its stock and snapshots."""
    day = F.struct("order_purchased_on", F.struct("stock", "snapshots"))
    return daily_stock(inventory).groupBy("master_id", week_label("order_purchased_on").alias("week_ISO")).agg(
        F.map_from_entries(F.collect_list(day)).alias("days")
    )


def stock_measures(mean_stock: Column | None = None, units: Column | None = None) -> dict[str, Column]:
    mean_stock = F.avg("daily_total_quantity") if mean_stock is None else mean_stock
    units = F.sum(F.col("item_quantity_4er") * _p()) if units is None else units
    return {
        "avg_available_qty": round_half_up(mean_stock, 0).cast("double"),
        "weeks_of_inventory": safe_divide(F.nullif(mean_stock, F.lit(0.0)) * F.lit(100), units).cast("double"),
    }


def inventory_cover(sales: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Mean same-day stock and weeks of inventory (100 x mean stock / expected units) per
    master and week. Means weigh each joined sales row once."""
    per_item = sales.groupBy("item_variation_id", "order_purchased_on").agg(
        F.count("*").alias("lines"), F.sum(F.col("item_quantity_4er") * _p()).alias("units")
    )
    joined = _with_stock(per_item, products.select("item_variation_id", "master_id"), inventory)
    stock, units = F.col("daily_total_quantity"), F.sum("units")
    mean_stock = F.try_divide(F.sum(stock * F.col("lines")), F.sum(F.when(stock.isNotNull(), F.col("lines")))).cast("double")
    m = stock_measures(mean_stock, units)
    return joined.groupBy("master_id", week_label("order_purchased_on").alias("week_ISO")).agg(
        m["avg_available_qty"].alias("avg_available_qty"),
        units.cast("decimal(38,4)").alias("items_sold"),
        m["weeks_of_inventory"].alias("weeks_of_inventory"),
    )


# ---------------------------------------------------------------------------------------------
# Catalogue and ads

PRODUCT_COLUMNS = (
    "item_variation_id",
    "brand",
    "product_type",
    "category_level_1",
    "product_corner_type",
    "product_title_quantity",
    "product_title",
    "quantity",
    "master_id",
)


def latest_product_per_asin(products: DataFrame) -> DataFrame:
    """The newest catalogue row of each ASIN (NULL ASIN is one group). A NULL creation time counts
    as newer than any time; ties go to the larger item_variation_id."""
    created = F.col("item_created_at")
    return latest_per_key(
        products, "product_asin", [created.isNull(), created, F.col("item_variation_id")], list(PRODUCT_COLUMNS)
    ).select("product_asin", *PRODUCT_COLUMNS)


def ad_asin_bridge(products: DataFrame) -> DataFrame:
    """Deduplicated bridge from advertised parent ASIN and merchant to child ASINs and brand."""
    return products.select(
        "parent_asin", F.col("product_asin").alias("child_asin"), "brand", "merchant_customer_id"
    ).distinct()


def product_ad_costs(costs: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Positive marketing spend of product campaigns on the four ad platforms in the report range."""
    name = F.lower(F.col("campaign_name"))
    no_excluded_word = F.lit(True)
    for word in cfg.rules.excluded_campaign_words:
        no_excluded_word = no_excluded_word & ~name.contains(word)
    kept = costs.where(
        (F.col("date") >= date_literal(cfg.start_date))
        & (F.col("date") < date_literal(parse_as_of(as_of)))
        & (F.col("cost_type") == "Marketing")
        & (F.col("spend") > 0)
        & F.col("cost_platform").isin(*[p for p, _ in cfg.rules.ad_platforms])
        & F.col("campaign_name").isNotNull()
        & no_excluded_word
    )
    return kept.select(
        "date",
        "asin",
        "merchant_customer_id",
        "cost_platform",
        "campaign_name",
        "clicks",
        "impressions",
        "conversions",
        "spend",
        "conversions_value",
        ch.ad_main_platform(F.col("cost_platform"), cfg.rules).alias("main_platform"),
    )


def _attributed_costs(costs: DataFrame, products: DataFrame, as_of, cfg: SalesConfig) -> DataFrame:
    """Ad costs per month, week and platform, expanded to every child ASIN of the advertised parent
    (spend repeats in full per child), with the child's newest catalogue row. Summed up before the
    expansion, so that a parent with many ads and children multiplies few rows."""
    ads = product_ad_costs(costs, as_of, cfg)
    ads = ads.groupBy(
        "asin",
        "merchant_customer_id",
        "main_platform",
        F.date_format("date", "yyyy-MM").alias("year_month"),
        week_label("date").alias("week_ISO"),
    ).agg(*[F.sum(c).alias(c) for c in ("clicks", "impressions", "spend", "conversions", "conversions_value")])
    bridge = ad_asin_bridge(products).withColumnRenamed("merchant_customer_id", "bridge_merchant")
    latest = latest_product_per_asin(products).select(
        F.col("product_asin").alias("child_asin"),
        *[F.col(c).alias(f"dp_{c}") for c in PRODUCT_COLUMNS if c != "item_variation_id"],
    )
    expanded = ads.join(
        bridge,
        (ads["asin"] == bridge["parent_asin"]) & (ads["merchant_customer_id"] == bridge["bridge_merchant"]),
        "left",
    )
    return expanded.join(latest, "child_asin", "left")


def marketing_attribution(costs: DataFrame, products: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Clicks, impressions, spend and conversions per child ASIN, brand, platform and week.
    A week spanning two months gives two rows; totals can exceed the source (parent repeats)."""
    rows = _attributed_costs(costs, products, as_of, cfg).select(
        "year_month",
        "week_ISO",
        F.col("brand").alias("brand_name"),
        F.col("child_asin").alias("product_asin"),
        F.col("dp_master_id").alias("master_id"),
        "main_platform",
        "clicks",
        "impressions",
        "spend",
        "conversions",
        "conversions_value",
    )
    agg = rows.groupBy("year_month", "week_ISO", "brand_name", "product_asin", "master_id", "main_platform").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("spend").cast("decimal(28,2)").alias("marketing_cost"),
        F.sum("conversions").alias("conversions_pixel"),
        F.sum("conversions_value").cast("decimal(28,2)").alias("conversions_value"),
    )
    return agg.select(
        "year_month",
        "week_ISO",
        "brand_name",
        "product_asin",
        F.col("master_id").cast("bigint"),
        "main_platform",
        ch.overstocked(F.col("brand_name"), F.col("product_asin"), cfg.rules).alias("overstocked_flag"),
        "clicks",
        "impressions",
        "marketing_cost",
        "conversions_pixel",
        "conversions_value",
    )


# ---------------------------------------------------------------------------------------------
# Plan


def daily_targets(plan: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Planned units per day, brand, channel and ASIN for the chosen plan version before as_of."""
    kept = plan.where(
        (F.col("plan_version") == cfg.rules.target_plan_version)
        & (F.col("date") < date_literal(parse_as_of(as_of)))
        & F.col("sales_channel").isin(*cfg.rules.target_channels)
    )
    return kept.groupBy("date", "brand", "sales_channel", "asin").agg(F.sum("sold_units").alias("target_units"))


TARGET_KEYS = (
    "year_month",
    "week_ISO",
    "brand_name",
    "product_type",
    "category_level_1",
    "product_corner_type",
    "product_title_quantity",
    "product_title",
    "product_size_quantity",
    "master_id",
    "product_asin",
    "main_platform",
    "platform_detailed",
    "platform_detailed_country",
)


def _targets_with_products(plan: DataFrame, products: DataFrame, as_of, cfg: SalesConfig) -> DataFrame:
    daily = daily_targets(plan, as_of, cfg)
    dp = products.select(
        F.col("product_asin").alias("asin"),
        F.col("product_asin"),
        "product_type",
        "category_level_1",
        "product_corner_type",
        "product_title_quantity",
        "product_title",
        F.col("quantity").alias("product_size_quantity"),
        "master_id",
    )
    c = F.col("sales_channel")
    return daily.join(dp, "asin", "left").select(
        "date",
        F.date_format("date", "yyyy-MM").alias("year_month"),
        week_label("date").alias("week_ISO"),
        F.col("brand").alias("brand_name"),
        *TARGET_KEYS[3:11],
        ch.target_main_platform(c).alias("main_platform"),
        ch.target_platform_detailed(c).alias("platform_detailed"),
        ch.target_platform_detailed_country(c).alias("platform_detailed_country"),
        "target_units",
    )


def sales_targets(plan: DataFrame, products: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    """Weekly planned units by channel and product; each plan row repeats for every catalogue row
    of its ASIN."""
    rows = _targets_with_products(plan, products, as_of, cfg)
    return rows.groupBy(*TARGET_KEYS).agg(F.sum("target_units").alias("target_units")).select(
        *[F.col(k).cast("bigint").alias(k) if k == "master_id" else F.col(k) for k in TARGET_KEYS], "target_units"
    )


# ---------------------------------------------------------------------------------------------
# The 55-column report

REPORT_KEYS = (
    ("year", "string"),
    ("month", "string"),
    ("year_month", "string"),
    ("quarter", "int"),
    ("week_ISO", "string"),
    ("week_number", "int"),
    ("product_launch_week", "string"),
    ("calculated_launch_week", "string"),
    ("data_source", "string"),
    ("order_status_group", "string"),
    ("brand_name", "string"),
    ("item_group", "string"),
    ("product_type", "string"),
    ("category_level_1", "string"),
    ("product_corner_type", "string"),
    ("product_title_quantity", "string"),
    ("product_title", "string"),
    ("product_size_quantity", "int"),
    ("master_id", "bigint"),
    ("product_asin", "string"),
    ("main_platform", "string"),
    ("platform_detailed", "string"),
    ("platform_detailed_country", "string"),
    ("overstocked_flag", "int"),
)

# (name, type, fill in branches that do not compute it)
REPORT_MEASURES = (
    ("avg_available_qty", "double", None),
    ("weeks_of_inventory", "double", None),
    ("amazon_price", "decimal(38,6)", None),
    ("d2c_price", "decimal(38,6)", None),
    ("gross_revenue", "decimal(38,6)", 0),
    ("net_revenue", "decimal(38,6)", 0),
    ("cancelled_net_revenue", "decimal(38,6)", 0),
    ("VAT", "decimal(38,6)", 0),
    ("items_sold", "decimal(38,4)", 0),
    ("cancelled_items_sold", "decimal(38,4)", 0),
    ("orders_plenty_quantity", "bigint", 0),
    ("orders_external_quantity", "bigint", 0),
    ("global_NC_gross_revenue", "decimal(38,6)", 0),
    ("channel_NC_gross_revenue", "decimal(38,6)", 0),
    ("global_NC_net_revenue", "decimal(38,6)", 0),
    ("channel_NC_net_revenue", "decimal(38,6)", 0),
    ("global_NC", "bigint", 0),
    ("channel_NC", "bigint", 0),
    ("customers_quantity", "bigint", 0),
    ("product_cost", "decimal(38,6)", 0),
    ("fulfillment_cost", "decimal(38,6)", 0),
    ("sales_fee_cost", "decimal(38,6)", 0),
    ("clicks", "bigint", 0),
    ("impressions", "bigint", 0),
    ("marketing_cost", "decimal(38,2)", 0),
    ("conversions_pixel", "bigint", 0),
    ("conversions_value", "decimal(38,2)", 0),
    ("asin_sessions", "bigint", 0),
    ("asin_page_views", "bigint", 0),
    ("target_units", "bigint", 0),
    ("target_net_revenue", "decimal(38,2)", 0),
)

REPORT_LAYOUT = tuple((n, t, None) for n, t in REPORT_KEYS) + REPORT_MEASURES

# Grouping keys computed before the aggregation; calendar labels, launch weeks and the overstock
# flag are functions of these and are attached afterwards.
_AGG_KEYS = (
    "year_month",
    "week_ISO",
    "data_source",
    "order_status_group",
    "brand_name",
    "item_group",
    "product_type",
    "category_level_1",
    "product_corner_type",
    "product_title_quantity",
    "product_title",
    "product_size_quantity",
    "master_id",
    "product_asin",
    "main_platform",
    "platform_detailed",
    "platform_detailed_country",
)


def _finish_branch(agg: DataFrame, launches: DataFrame, cfg: SalesConfig) -> DataFrame:
    """Attach the derived keys to an aggregated branch and pad it to the report layout."""
    return _labelled(agg.join(launches.select("master_id", *_LAUNCH_WEEKS), "master_id", "left"), cfg)


def _labelled(agg: DataFrame, cfg: SalesConfig) -> DataFrame:
    """Keys that follow from those of the row itself, in the report layout."""
    out = agg.select(
        "*",
        *_calendar_from_labels(),
        ch.overstocked(F.col("brand_name"), F.col("product_asin"), cfg.rules).alias("overstocked_flag"),
    )
    return pad_columns(out, REPORT_LAYOUT)


_LAUNCH_WEEKS = ("product_launch_week", "calculated_launch_week")

# Catalogue attributes among the report keys; each is a function of the catalogue row.
_PRODUCT_ATTRS = (
    "product_type",
    "category_level_1",
    "product_corner_type",
    "product_title_quantity",
    "product_title",
    "product_size_quantity",
    "master_id",
    "product_asin",
)

# Grouping keys of the actuals: the report keys with the catalogue attributes replaced by one
# product_key (see product_group_keys) and its master.
_ACTUALS_KEYS = tuple(k for k in _AGG_KEYS if k not in _PRODUCT_ATTRS) + ("product_key", "master_id")


def product_group_keys(products: DataFrame) -> DataFrame:
    """Catalogue rows with their report attributes and a compact ``product_key`` for them.

    ``product_key`` is the smallest item_variation_id among rows with the same eight attributes, and
    NULL when all eight are NULL (the same attributes as a sale without a catalogue row). Grouping
    sales by it is grouping by the attributes, but compares one long instead of eight columns.
    """
    attrs = products.select(
        "item_variation_id",
        "product_type",
        "category_level_1",
        "product_corner_type",
        "product_title_quantity",
        "product_title",
        F.col("quantity").alias("product_size_quantity"),
        "master_id",
        "product_asin",
    )
    # One row per attribute tuple (map-side combined, so a tuple shared by many rows is no hot
    # task), joined back NULL-safely; the planner broadcasts the tuples when they are small.
    firsts = attrs.groupBy(*_PRODUCT_ATTRS).agg(F.min("item_variation_id").alias("product_key")).alias("k")
    rows = attrs.alias("a")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"k.{c}")) for c in _PRODUCT_ATTRS]
    all_null = F.coalesce(*[F.col(f"a.{c}").cast("string") for c in _PRODUCT_ATTRS]).isNull()
    return rows.join(firsts, same, "inner").select(
        "a.*", F.when(all_null, F.lit(None)).otherwise(F.col("k.product_key")).alias("product_key")
    )


def sales_actuals(
    sales: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    as_of=None,
    cfg: SalesConfig = SalesConfig(),
    pricing: DataFrame | None = None,
    launches: DataFrame | None = None,
) -> DataFrame:
    """Weekly sales actuals: 24 calendar, product and channel keys with revenue, cost, customer
    and stock measures, for the listed channels from ``start_date`` up to the day before as_of.

    Every sales line counts once, however often its day's stock or price was loaded. Mean stock is over
    the snapshots of all lines. ``pricing`` (product_asin, pricing_date, list_price, list_price_d2c) adds
    same-day mean list prices; without it the two price columns are NULL.

    Lines get all they need of their product at once. Then they move to the task of their master and week, where
    they meet the week's stock and are grouped, so the wide rows of the report never move.
    """
    if launches is None:
        launches = launch_dates(sales, products, as_of, cfg)
    def in_range(day: str) -> Column:
        return (F.col(day) >= date_literal(cfg.start_date)) & (F.col(day) < date_literal(parse_as_of(as_of)))

    kept = sales.where(F.col("order_referrer_grouping").isin(*cfg.rules.sales_channels) & in_range("order_purchased_on"))
    catalogue = product_group_keys(products).join(launches.select("master_id", *_LAUNCH_WEEKS), "master_id", "left")
    rows = kept.join(catalogue, "item_variation_id", "left")
    if pricing is not None:
        prices = pricing.groupBy("product_asin", F.col("pricing_date").alias("order_purchased_on")).agg(
            F.max("list_price").alias("list_price"), F.max("list_price_d2c").alias("list_price_d2c")
        )
        rows = rows.join(prices, ["product_asin", "order_purchased_on"], "left")
    g, n = F.col("order_referrer_grouping"), F.col("order_referrer_name")
    rows = rows.select(
        "*",
        F.date_format("order_purchased_on", "yyyy-MM").alias("year_month"),
        week_label("order_purchased_on").alias("week_ISO"),
        F.col("order_brand_name").alias("brand_name"),
        ch.sales_main_platform(g).alias("main_platform"),
        ch.sales_platform_detailed(g).alias("platform_detailed"),
        ch.sales_platform_detailed_country(g, n).alias("platform_detailed_country"),
    )
    meeting = ["master_id", "week_ISO"]
    rows = rows.repartition(*meeting).join(weekly_stock(inventory.where(in_range("inventory_date"))), meeting, "left")
    rows = rows.withColumn("_day", F.try_element_at("days", F.col("order_purchased_on"))).select("*", "_day.*")
    sums = stock_measures(F.try_divide(F.sum("stock"), F.sum("snapshots")).cast("double"))
    if pricing is not None:
        sums["amazon_price"] = F.avg("list_price")
        sums["d2c_price"] = F.avg("list_price_d2c")
    sums.update(revenue_measures(cfg))
    sums.update(customer_revenue_measures())
    sums.update(cost_measures())
    labels = [c for c in (*_PRODUCT_ATTRS, *_LAUNCH_WEEKS) if c not in _ACTUALS_KEYS]
    return _labelled(measures_of_small_groups(rows, _ACTUALS_KEYS, sums, labels), cfg)


def marketing_costs_branch(
    costs: DataFrame, products: DataFrame, launches: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()
) -> DataFrame:
    """Ad cost rows in the report layout: tagged 'marketing_costs', detailed platforms fixed to
    'Amazon DE', product keys from the child ASIN's newest catalogue row."""
    rows = _attributed_costs(costs, products, as_of, cfg).select(
        "year_month",
        "week_ISO",
        F.lit("marketing_costs").alias("data_source"),
        F.lit(None).cast("string").alias("order_status_group"),
        F.col("brand").alias("brand_name"),
        F.lit(None).cast("string").alias("item_group"),
        F.col("dp_product_type").alias("product_type"),
        F.col("dp_category_level_1").alias("category_level_1"),
        F.col("dp_product_corner_type").alias("product_corner_type"),
        F.col("dp_product_title_quantity").alias("product_title_quantity"),
        F.col("dp_product_title").alias("product_title"),
        F.col("dp_quantity").alias("product_size_quantity"),
        F.col("dp_master_id").alias("master_id"),
        F.col("child_asin").alias("product_asin"),
        "main_platform",
        F.lit("Amazon DE").alias("platform_detailed"),
        F.lit("Amazon DE").alias("platform_detailed_country"),
        "clicks",
        "impressions",
        "spend",
        "conversions",
        "conversions_value",
    )
    agg = rows.groupBy(*_AGG_KEYS).agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("spend").alias("marketing_cost"),
        F.sum("conversions").alias("conversions_pixel"),
        F.sum("conversions_value").alias("conversions_value"),
    )
    return _finish_branch(agg, launches, cfg)


def targets_branch(
    plan: DataFrame, products: DataFrame, launches: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()
) -> DataFrame:
    """Plan rows in the report layout, tagged 'targets_table'."""
    rows = _targets_with_products(plan, products, as_of, cfg).select(
        "*",
        F.lit("targets_table").alias("data_source"),
        F.lit(None).cast("string").alias("order_status_group"),
        F.lit(None).cast("string").alias("item_group"),
    )
    agg = rows.groupBy(*_AGG_KEYS).agg(F.sum("target_units").alias("target_units"))
    return _finish_branch(agg, launches, cfg)


def sales_report(
    sales: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    costs: DataFrame,
    plan: DataFrame,
    as_of=None,
    cfg: SalesConfig = SalesConfig(),
    pricing: DataFrame | None = None,
) -> DataFrame:
    """Actuals, marketing costs and targets stacked as separate 55-column rows (SQL UNION).

    Actuals are one row per group, and each has an order status, which the others never have. So they have no
    duplicates, and only the others are compared.
    """
    launches = launch_dates(sales, products, as_of, cfg)
    others = union_distinct(
        marketing_costs_branch(costs, products, launches, as_of, cfg),
        targets_branch(plan, products, launches, as_of, cfg),
    )
    return sales_actuals(sales, products, inventory, as_of, cfg, pricing, launches).unionByName(others)


# ---------------------------------------------------------------------------------------------
# Uses of the report


def marketing_roi_by_asin(
    sales: DataFrame, products: DataFrame, costs: DataFrame, as_of=None, cfg: SalesConfig = SalesConfig()
) -> DataFrame:
    """Return on marketing spend per ASIN and week: expected net revenue of the ASIN's sales in
    the report channels over the ad cost attributed to it (child ASIN). An ASIN-week with sales
    but no spend has a NULL ratio; one with spend but no sales returned nothing, a ratio of 0."""
    kept = sales.where(
        F.col("order_referrer_grouping").isin(*cfg.rules.sales_channels)
        & (F.col("order_purchased_on") >= date_literal(cfg.start_date))
        & (F.col("order_purchased_on") < date_literal(parse_as_of(as_of)))
    ).select("item_variation_id", "order_purchased_on", "item_revenue_net", "shipping_probability")
    revenue = (
        kept.join(products.select("item_variation_id", "product_asin"), "item_variation_id", "left")
        .groupBy("product_asin", week_label("order_purchased_on").alias("week_ISO"))
        .agg(F.sum(F.col("item_revenue_net") * _p()).cast("decimal(38,6)").alias("net_revenue"))
    )
    spend = (
        _attributed_costs(costs, products, as_of, cfg)
        .groupBy(F.col("child_asin").alias("product_asin"), "week_ISO")
        .agg(F.sum("spend").cast("decimal(38,2)").alias("marketing_cost"))
    )
    both = (
        revenue.withColumn("marketing_cost", F.lit(None).cast("decimal(38,2)"))
        .unionByName(spend.withColumn("net_revenue", F.lit(None).cast("decimal(38,6)")))
        .groupBy("product_asin", "week_ISO")
        .agg(F.max("net_revenue").alias("net_revenue"), F.max("marketing_cost").alias("marketing_cost"))
    )
    return both.select(
        "product_asin",
        "week_ISO",
        "net_revenue",
        "marketing_cost",
        safe_divide(F.coalesce("net_revenue", F.lit(0)), F.col("marketing_cost")).cast("double").alias("roas"),
    )


def restock_alerts(
    sales: DataFrame, products: DataFrame, inventory: DataFrame, as_of=None, threshold: float = 4.0, weeks: int = 8
) -> DataFrame:
    """Product masters that sell and whose stock lasts less than ``threshold`` weeks.

    Stock is the latest known one before ``as_of`` (of two snapshots of that day, the smaller);
    ``weekly_units`` are the mean expected units sold in the ``weeks`` before it. A sold-out master has
    0 weeks left; one without sales in that time is not listed.
    """
    today = date_literal(parse_as_of(as_of))
    stock = (
        inventory.where((F.col("inventory_date") < today) & F.col("daily_total_quantity").isNotNull())
        .groupBy("master_id")
        .agg(F.max_by(F.struct("inventory_date", "daily_total_quantity"), F.struct("inventory_date", -F.col("daily_total_quantity"))).alias("s"))
    )
    recent = sales.where((F.col("order_purchased_on") < today) & (F.col("order_purchased_on") >= F.date_sub(today, 7 * weeks)))
    sold = recent.groupBy("item_variation_id").agg(F.sum(F.col("item_quantity_4er") * _p()).alias("units"))
    weekly = (
        sold.join(products.select("item_variation_id", "master_id"), "item_variation_id")
        .groupBy("master_id")
        .agg((F.sum("units") / F.lit(weeks)).cast("double").alias("weekly_units"))
        .where(F.col("weekly_units") > 0)
    )
    left = F.greatest(F.col("s.daily_total_quantity"), F.lit(0)) / F.col("weekly_units")
    return (
        stock.join(weekly, "master_id")
        .select("master_id", F.col("s.inventory_date").alias("stock_date"), F.col("s.daily_total_quantity").alias("stock"), "weekly_units", left.alias("weeks_left"))
        .where(F.col("weeks_left") < F.lit(threshold))
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a table root


def _t(spark: SparkSession, root, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def _optional(spark: SparkSession, root, name: str | None) -> DataFrame | None:
    return scan_table(spark, root, name) if name else None


def run_calendar_keys(spark: SparkSession, root) -> DataFrame:
    return calendar_keys(_t(spark, root, "dm_fact_sales_b2c"))


def run_launch_dates(spark: SparkSession, root, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return launch_dates(_t(spark, root, "dm_fact_sales_b2c"), _t(spark, root, "dim_products"), as_of, cfg)


def run_country_mapping(spark: SparkSession, root) -> DataFrame:
    return country_mapping(_t(spark, root, "dm_fact_sales_b2c"))


def run_classify_sales_channel(spark: SparkSession, root) -> DataFrame:
    return classify_sales_channel(_t(spark, root, "dm_fact_sales_b2c"))


def run_classify_target_channel(spark: SparkSession, root) -> DataFrame:
    return classify_target_channel(_t(spark, root, "planned_sold_units"))


def run_overstock_flag(spark: SparkSession, root, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return overstock_flag(_t(spark, root, "dm_fact_sales_b2c"), _t(spark, root, "dim_products"), cfg)


def run_expected_revenue(spark: SparkSession, root, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return expected_revenue(_t(spark, root, "dm_fact_sales_b2c"), cfg)


def run_expected_costs(spark: SparkSession, root) -> DataFrame:
    return expected_costs(_t(spark, root, "dm_fact_sales_b2c"))


def run_customer_metrics(spark: SparkSession, root) -> DataFrame:
    return customer_metrics(_t(spark, root, "dm_fact_sales_b2c"))


def run_inventory_cover(spark: SparkSession, root) -> DataFrame:
    return inventory_cover(
        _t(spark, root, "dm_fact_sales_b2c"), _t(spark, root, "dim_products"), _t(spark, root, "fact_inventory_history")
    )


def run_latest_product_per_asin(spark: SparkSession, root) -> DataFrame:
    return latest_product_per_asin(_t(spark, root, "dim_products"))


def run_ad_asin_bridge(spark: SparkSession, root) -> DataFrame:
    return ad_asin_bridge(_t(spark, root, "dim_products"))


def run_product_ad_costs(spark: SparkSession, root, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return product_ad_costs(_t(spark, root, "fact_aggregated_costs"), as_of, cfg)


def run_marketing_attribution(spark: SparkSession, root, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return marketing_attribution(_t(spark, root, "fact_aggregated_costs"), _t(spark, root, "dim_products"), as_of, cfg)


def run_daily_targets(spark: SparkSession, root, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return daily_targets(_t(spark, root, "planned_sold_units"), as_of, cfg)


def run_sales_targets(spark: SparkSession, root, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return sales_targets(_t(spark, root, "planned_sold_units"), _t(spark, root, "dim_products"), as_of, cfg)


def run_sales_actuals(
    spark: SparkSession, root, as_of=None, cfg: SalesConfig = SalesConfig(), pricing_table: str | None = None
) -> DataFrame:
    """Weekly actuals; ``pricing_table`` names the daily list-price table when one is loaded."""
    return sales_actuals(
        _t(spark, root, "dm_fact_sales_b2c"),
        _t(spark, root, "dim_products"),
        _t(spark, root, "fact_inventory_history"),
        as_of,
        cfg,
        pricing=_optional(spark, root, pricing_table),
    )


def run_sales_report(
    spark: SparkSession,
    root,
    as_of=None,
    cfg: SalesConfig = SalesConfig(),
    output: str | None = None,
    pricing_table: str | None = None,
) -> DataFrame:
    """The dashboard's weekly report; with ``output``, written per as_of (a rerun replaces it)."""
    report = sales_report(
        _t(spark, root, "dm_fact_sales_b2c"),
        _t(spark, root, "dim_products"),
        _t(spark, root, "fact_inventory_history"),
        _t(spark, root, "fact_aggregated_costs"),
        _t(spark, root, "planned_sold_units"),
        as_of,
        cfg,
        pricing=_optional(spark, root, pricing_table),
    )
    if output:
        write_report(report, output, run_key={"as_of": parse_as_of(as_of).date().isoformat()}, partition_by=["data_source"])
    return report


def run_marketing_roi_by_asin(spark: SparkSession, root, as_of=None, cfg: SalesConfig = SalesConfig()) -> DataFrame:
    return marketing_roi_by_asin(
        _t(spark, root, "dm_fact_sales_b2c"), _t(spark, root, "dim_products"), _t(spark, root, "fact_aggregated_costs"), as_of, cfg
    )


def run_restock_alerts(spark: SparkSession, root, as_of=None, threshold: float = 4.0) -> DataFrame:
    return restock_alerts(
        _t(spark, root, "dm_fact_sales_b2c"),
        _t(spark, root, "dim_products"),
        _t(spark, root, "fact_inventory_history"),
        as_of,
        threshold,
    )
