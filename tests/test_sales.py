"""Sales mart measures and report layout on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkmart.plans import sales

SALES_SCHEMA = (
    "order_id long, order_external_id string, order_purchased_on date, item_variation_id long, "
    "customer_surrogate_key long, data_source string, order_status_group string, order_brand_name string, "
    "item_group string, order_referrer_grouping string, order_referrer_name string, item_quantity_4er int, "
    "shipping_probability decimal(5,4), item_revenue_gross decimal(18,2), item_revenue_net decimal(18,2), "
    "unit_cost decimal(18,2), fulfillment_cost decimal(18,2), referrer_fee decimal(18,2), "
    "is_existing_customer boolean, is_existing_customer_channel boolean"
)
PRODUCT_SCHEMA = (
    "item_variation_id long, master_id long, product_asin string, parent_asin string, merchant_customer_id string, "
    "brand string, product_type string, category_level_1 string, product_corner_type string, "
    "product_title_quantity string, product_title string, quantity int, product_launched_on date, "
    "item_created_at timestamp_ntz"
)
DAY = dt.date(2024, 5, 6)


def _sale(qty, gross="119.00", net="100.00", p="0.7500", item=1, day=DAY, order=1, cust=7, new=False):
    return (
        order, f"X{order}", day, item, cust, "shop", "completed", "Brand A", "products", "Webshop Country1",
        "Webshop Country1", qty, Decimal(p), Decimal(gross) if gross else None, Decimal(net) if net else None,
        Decimal("10.00"), Decimal("2.00"), Decimal("1.00"), not new, not new,
    )


def test_expected_revenue_weights_by_probability(spark):
    df = spark.createDataFrame([_sale(2)], SALES_SCHEMA)
    r = sales.expected_revenue(df).first()
    assert r.gross_revenue == Decimal("89.25") and r.net_revenue == Decimal("75")
    assert r.cancelled_net_revenue == Decimal("25") and r.VAT == Decimal("14.25")
    assert r.items_sold == Decimal("1.5") and r.cancelled_items_sold == Decimal("0.5")
    assert r.gross_revenue - r.net_revenue == r.VAT


def test_zero_and_missing_quantity(spark):
    df = spark.createDataFrame([_sale(0, item=1), _sale(None, item=2)], SALES_SCHEMA)
    got = {r.item_variation_id: r.cancelled_items_sold for r in sales.expected_revenue(df).collect()}
    assert got == {1: Decimal("1.04"), 2: None}


def test_new_customer_counts_skip_null_flags(spark):
    rows = [_sale(1, order=1, cust=7, new=True), _sale(1, order=2, cust=8), _sale(1, order=3, cust=None, new=True)]
    flagged = list(rows[1])
    flagged[-2] = None
    rows[1] = tuple(flagged)
    r = sales.customer_metrics(spark.createDataFrame(rows, SALES_SCHEMA)).first()
    assert (r.orders_plenty_quantity, r.customers_quantity, r.global_NC) == (3, 2, 1)
    assert r.global_NC_gross_revenue == Decimal("178.5")


def _product(item, asin, master, created, title="T", parent="P1", merchant="M1", brand="Brand A"):
    return (item, master, asin, parent, merchant, brand, "type", "cat", "corner", "1 kg", title, 500, DAY, created)


def test_inventory_cover_formula(spark):
    products = spark.createDataFrame([_product(1, "A1", 9, None)], PRODUCT_SCHEMA)
    inventory = spark.createDataFrame(
        [(9, DAY, 50), (9, DAY, 10), (9, DAY + dt.timedelta(days=1), 0)], "master_id long, inventory_date date, daily_total_quantity int"
    )
    df = spark.createDataFrame(
        [_sale(2, p="0.5000"), _sale(1, p="1.0000", day=DAY + dt.timedelta(days=1))], SALES_SCHEMA
    )
    r = sales.inventory_cover(df, products, inventory).first()
    # the first line meets two snapshots: mean of 50, 10 and 0 is 20; units 1 + 1 + 1 = 3
    assert r.avg_available_qty == 20.0 and r.items_sold == Decimal("3")
    assert abs(r.weeks_of_inventory - 20 * 100 / 3) < 1e-9
    zero_stock = inventory.where(F.col("daily_total_quantity") == 0)
    assert sales.inventory_cover(df, products, zero_stock).first().weeks_of_inventory is None


def test_latest_product_prefers_unknown_creation_time(spark):
    products = spark.createDataFrame(
        [
            _product(1, "A1", 9, dt.datetime(2023, 1, 1), title="old"),
            _product(2, "A1", 9, dt.datetime(2024, 1, 1), title=None),
            _product(3, "A2", 9, None, title="unknown time"),
            _product(4, "A2", 9, dt.datetime(2024, 1, 1), title="dated"),
        ],
        PRODUCT_SCHEMA,
    )
    got = {r.product_asin: (r.item_variation_id, r.product_title) for r in sales.latest_product_per_asin(products).collect()}
    assert got == {"A1": (2, None), "A2": (3, "unknown time")}


COST_SCHEMA = (
    "date date, asin string, merchant_customer_id string, cost_platform string, cost_type string, campaign_name string, "
    "clicks long, impressions long, conversions long, spend decimal(18,2), conversions_value decimal(18,2)"
)


def test_parent_spend_repeats_for_each_child(spark):
    products = spark.createDataFrame(
        [_product(1, "C1", 9, None, parent="P1"), _product(2, "C2", 8, None, parent="P1")], PRODUCT_SCHEMA
    )
    costs = spark.createDataFrame(
        [
            (DAY, "P1", "M1", "AMAZON", "Marketing", "Sponsored products", 5, 50, 1, Decimal("10.00"), Decimal("30.00")),
            (DAY, "P1", "M1", "AMAZON", "Marketing", "Brand video", 5, 50, 1, Decimal("99.00"), Decimal("30.00")),
            (DAY, "P1", "M1", "TIKTOK", "Marketing", "Sponsored products", 5, 50, 1, Decimal("99.00"), Decimal("30.00")),
            (DAY, "P1", "M1", "AMAZON", "Marketing", None, 5, 50, 1, Decimal("99.00"), Decimal("30.00")),
            (DAY, "P1", "M1", "AMAZON", "Marketing", "refund", 5, 50, 1, Decimal("-4.00"), Decimal("0.00")),
        ],
        COST_SCHEMA,
    )
    rows = sales.marketing_attribution(costs, products, "2024-07-01").collect()
    assert sorted((r.product_asin, r.master_id, r.marketing_cost) for r in rows) == [
        ("C1", 9, Decimal("10.00")),
        ("C2", 8, Decimal("10.00")),
    ]


def test_target_channel_rules(spark):
    plan = spark.createDataFrame([("Amazon ES",), ("Amazon SP",), ("TMALL",), (None,)], "sales_channel string")
    got = {tuple(r)[0]: tuple(r)[1:] for r in sales.classify_target_channel(plan).collect()}
    assert got["Amazon ES"] == ("Marketplace", "Amazon Pan-EU", "Other")
    assert got["Amazon SP"] == ("Other", "Amazon Pan-EU", "Amazon ES")
    assert got["TMALL"] == ("China", "China", "China")
    assert got[None] == ("Other", "Other", "Other")


def test_sales_report_layout(spark, sf001):
    report = sales.run_sales_report(spark, sf001, "2024-07-01")
    assert len(report.columns) == 55
    assert [c for c, _ in sales.REPORT_KEYS] == report.columns[:24]
    by_source = report.groupBy(F.col("data_source").isin("marketing_costs", "targets_table").alias("padded")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("avg_available_qty").alias("stock"),
        F.sum(F.col("gross_revenue")).alias("gross"),
        F.sum("asin_sessions").alias("sessions"),
    )
    got = {r.padded: r for r in by_source.collect()}
    assert got[True].n > 0 and got[False].n > 0
    assert got[True].stock == 0 and got[True].gross == 0 and got[True].sessions == 0
    sources = {r[0] for r in report.select("data_source").distinct().collect()}
    assert {"marketing_costs", "targets_table"} <= sources
    assert report.count() == report.distinct().count()


def test_sales_actuals_match_item_level_measures(spark, sf001):
    """The weekly actuals add up to the per-item measures over the same rows and range."""
    actual = sales.run_sales_actuals(spark, sf001, "2024-07-01").agg(F.sum("gross_revenue"), F.sum("items_sold")).first()
    s = spark.read.parquet(f"{sf001}/dm_fact_sales_b2c.parquet").where(
        F.col("order_referrer_grouping").isin(*sales.SalesConfig().rules.sales_channels)
        & (F.col("order_purchased_on") >= "2021-04-01")
        & (F.col("order_purchased_on") < "2024-07-01")
    )
    item = sales.expected_revenue(s).agg(F.sum("gross_revenue"), F.sum("items_sold")).first()
    assert actual[0] == item[0] and actual[1] == item[1]


def _actuals_one_aggregation(s, p, inv, cfg=sales.SalesConfig()):
    """Straightforward form of the actuals: one aggregation over all 17 report keys."""
    from sparkmart.functions import week_label
    from sparkmart.plans.sales import channels as ch
    from sparkmart.plans.sales.jobs import _AGG_KEYS, _finish_branch

    kept = s.where(
        F.col("order_referrer_grouping").isin(*cfg.rules.sales_channels)
        & (F.col("order_purchased_on") >= "2021-04-01")
        & (F.col("order_purchased_on") < "2024-07-01")
    )
    dp = p.select(
        "item_variation_id", "product_type", "category_level_1", "product_corner_type", "product_title_quantity",
        "product_title", F.col("quantity").alias("product_size_quantity"), "master_id", "product_asin",
    )
    snaps = sales.daily_stock(inv)
    g, n = F.col("order_referrer_grouping"), F.col("order_referrer_name")
    rows = kept.join(dp, "item_variation_id", "left").join(snaps, ["master_id", "order_purchased_on"], "left").select(
        "*",
        F.date_format("order_purchased_on", "yyyy-MM").alias("year_month"),
        week_label("order_purchased_on").alias("week_ISO"),
        F.col("order_brand_name").alias("brand_name"),
        ch.sales_main_platform(g).alias("main_platform"),
        ch.sales_platform_detailed(g).alias("platform_detailed"),
        ch.sales_platform_detailed_country(g, n).alias("platform_detailed_country"),
    )
    new, new_channel = (F.coalesce(~F.col(c), F.lit(False)) for c in ("is_existing_customer", "is_existing_customer_channel"))
    counts = {
        "orders_plenty_quantity": F.count_distinct("order_id"),
        "orders_external_quantity": F.count_distinct("order_external_id"),
        "customers_quantity": F.count_distinct("customer_surrogate_key"),
        "global_NC": F.count_distinct(F.when(new, F.col("customer_surrogate_key"))),
        "channel_NC": F.count_distinct(F.when(new_channel, F.col("customer_surrogate_key"))),
    }
    m = {
        **sales.stock_measures(F.try_divide(F.sum("stock"), F.sum("snapshots")).cast("double")),
        **sales.revenue_measures(cfg),
        **sales.customer_revenue_measures(),
        **sales.cost_measures(),
        **counts,
    }
    agg = rows.groupBy(*_AGG_KEYS).agg(*[c.alias(k) for k, c in m.items()])
    return _finish_branch(agg, sales.launch_dates(s, p, "2024-07-01"), cfg)


def _same_rows(a, b):
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sales_actuals_equal_one_aggregation_on_odd_rows(spark):
    """Split aggregation and compact product key give the same rows as one plain aggregation.

    The rows are made up for the test: a NULL customer, a new customer with a NULL flag, two
    catalogue rows with identical attributes, one with all attributes NULL, and a sale with no
    catalogue row.
    """
    rows = [
        _sale(2, order=1, cust=7),
        _sale(1, order=1, cust=7, item=2),
        _sale(3, order=2, cust=None, item=2),
        _sale(1, order=3, cust=8, new=True, item=3),
        _sale(0, order=4, cust=8, item=4),
        _sale(1, order=5, cust=9, item=99),
        _sale(None, gross=None, net=None, order=6, cust=9, new=True, item=1),
    ]
    odd = list(_sale(1, order=7, cust=10, item=1))
    odd[18] = None  # existing-customer flag unknown
    rows.append(tuple(odd))
    s = spark.createDataFrame(rows, SALES_SCHEMA)
    created = dt.datetime(2024, 1, 1)
    p = spark.createDataFrame(
        [
            (1, 10, "A1", "P1", "M", "Brand A", "t", "c", "x", "1", "Title", 1, dt.date(2024, 1, 1), created),
            (2, 10, "A1", "P1", "M", "Brand A", "t", "c", "x", "1", "Title", 1, dt.date(2024, 1, 1), created),
            (3, 11, "A3", "P1", "M", "Brand A", "t", "c", "x", "1", "Other", 2, dt.date(2024, 1, 1), created),
            (4, None, None, None, None, None, None, None, None, None, None, None, None, None),
        ],
        PRODUCT_SCHEMA,
    )
    inv = spark.createDataFrame(
        [(10, DAY, 5.0), (10, DAY, 7.0), (11, DAY, 0.0)],
        "master_id long, inventory_date date, daily_total_quantity double",
    )
    _same_rows(sales.sales_actuals(s, p, inv, "2024-07-01"), _actuals_one_aggregation(s, p, inv))


def test_sales_actuals_equal_one_aggregation_on_tables(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        s = spark.read.parquet(f"{root}/dm_fact_sales_b2c.parquet")
        p = spark.read.parquet(f"{root}/dim_products.parquet")
        inv = spark.read.parquet(f"{root}/fact_inventory_history.parquet")
        _same_rows(sales.run_sales_actuals(spark, root, "2024-07-01"), _actuals_one_aggregation(s, p, inv))


def test_list_prices_fill_their_columns_only(spark, sf001):
    priced = sales.run_sales_actuals(spark, sf001, "2024-07-01", pricing_table="dim_product_pricing")
    plain = sales.run_sales_actuals(spark, sf001, "2024-07-01")
    assert priced.count() == plain.count()
    assert priced.agg(F.sum("gross_revenue")).first() == plain.agg(F.sum("gross_revenue")).first()
    assert priced.where("amazon_price is not null").count() > 0 == plain.where("amazon_price is not null").count()
