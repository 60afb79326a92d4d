"""Product families that are bought together or one after the other."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.calendar import date_literal, parse_as_of
from sparkmart.session import shared_dir
from sparkmart.sources import load_tables

DAY, CUSTOMER = "order_purchased_on", "customer_surrogate_key"


def products_bought_together(sales: DataFrame, products: DataFrame, one_in: int = 1000) -> DataFrame:
    """Sets of two or more product families that at least one in `one_in` orders holds, with their lift.

    Orders become sets of families, and a frequent-pattern tree counts the sets in them. Lift above 1 means
    together more often than by chance.
    """
    masters = products.where("master_id is not null").select("item_variation_id", "master_id")
    items = sales.join(masters, "item_variation_id").where("order_id is not null")
    orders = items.groupBy("order_id").agg(F.collect_set("master_id").alias("items")).select("items").persist()
    n = orders.count()
    # The support is a fraction; a slightly lower one and an exact filter keep sets at the very border.
    shared_dir(sales.sparkSession)
    found = FPGrowth(itemsCol="items", minSupport=(1 - 1e-6) / one_in).fit(orders).freqItemsets.where(F.col("freq") * one_in >= n).checkpoint()
    orders.unpersist()
    share = lambda c: F.col(c) / F.lit(n)
    singles = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), share("freq").alias("alone"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    together = sets.select("items", "freq", F.explode("items").alias("item")).join(singles, "item").groupBy("items", "freq").agg(F.product("alone").alias("by_chance"))
    return together.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("master_ids"), F.col("freq").alias("orders"),
        share("freq").alias("order_share"), (share("freq") / F.col("by_chance")).alias("lift"),
    )


def first_choices(latest: DataFrame, popular: DataFrame, linked: DataFrame, suggestions: int) -> DataFrame:
    """(customer, master_id, score): the first of the `popular` families and of those `linked` to the customer's latest one.

    Each customer meets `owned` + `suggestions` of both, so that enough are left without those bought already.
    """
    linked = linked.withColumn("place", F.row_number().over(Window.partitionBy("latest").orderBy(F.desc("score"), "master_id")))
    places = latest.select(CUSTOMER, "latest", F.explode(F.sequence(F.lit(1), F.col("owned").cast("int") + suggestions)).alias("place"))
    best_sellers = places.join(popular, "place").select(CUSTOMER, "master_id", F.col("share").alias("score"))
    return best_sellers.unionByName(places.join(linked, ["latest", "place"]).select(CUSTOMER, "master_id", "score"))


def next_product(sales: DataFrame, products: DataFrame, as_of=None, suggestions: int = 5, shrink: float = 50.0, deviations: float = 3.0) -> DataFrame:
    """Product families that each customer is likely to buy next, of those they have not bought yet.

    A family's score is its share of all first purchases. Families that follow the customer's latest one
    clearly more often than chance would have it (by `deviations` standard deviations) get the surplus
    on top, shrunk where that latest one has few followers. Of these families and of the most popular ones, customers
    meet only the first: as many as they can have bought already, plus `suggestions`. So nobody is compared with the
    whole catalogue, however many families follow a well-known one.
    """
    kept = sales.where((F.col(DAY) < date_literal(parse_as_of(as_of))) & F.col(CUSTOMER).isNotNull())
    masters = products.where("master_id is not null").select("item_variation_id", "master_id")
    first_days = kept.groupBy(CUSTOMER, "item_variation_id").agg(F.min(DAY).alias("day")).join(masters, "item_variation_id")
    own = Window.partitionBy(CUSTOMER)
    shared_dir(sales.sparkSession)
    bought = first_days.groupBy(CUSTOMER, "master_id").agg(F.min("day").alias("day")).select(
        "*", F.lead("master_id").over(own.orderBy("day", "master_id")).alias("next"), F.count("*").over(own).alias("owned")
    ).checkpoint()

    buyers = bought.groupBy("master_id").agg(F.count("*").alias("buyers"))
    everyone = F.sum("buyers").over(Window.partitionBy())
    # One row per family of the catalogue.
    popular = buyers.select("master_id", (F.col("buyers") / everyone).alias("share"), F.row_number().over(Window.orderBy(F.desc("buyers"), "master_id")).alias("place"))
    follows = bought.where("next is not null").groupBy("master_id", "next").agg(F.count("*").alias("times"))
    follows = follows.withColumn("all", F.sum("times").over(Window.partitionBy("master_id"))).join(popular.select(F.col("master_id").alias("next"), "share"), "next")
    chance = F.col("all") * F.col("share")
    linked = follows.where(F.col("times") - chance > deviations * F.sqrt(chance)).select(
        F.col("master_id").alias("latest"), F.col("next").alias("master_id"), (F.col("share") + (F.col("times") - chance) / (F.col("all") + shrink)).alias("score")
    )
    latest = bought.where("next is null").select(CUSTOMER, F.col("master_id").alias("latest"), "owned")
    offers = first_choices(latest, popular, linked, suggestions)
    offers = offers.groupBy(CUSTOMER, "master_id").agg(F.max("score").alias("score")).join(bought.select(CUSTOMER, "master_id"), [CUSTOMER, "master_id"], "left_anti")
    rank = F.row_number().over(own.orderBy(F.desc("score"), "master_id"))
    return offers.select(CUSTOMER, rank.alias("rank"), "master_id").where(F.col("rank") <= suggestions)


def run_products_bought_together(spark: SparkSession, root) -> DataFrame:
    return products_bought_together(*load_tables(spark, root, ["dm_fact_sales_b2c", "dim_products"]).values())


def run_next_product(spark: SparkSession, root, as_of=None) -> DataFrame:
    return next_product(*load_tables(spark, root, ["dm_fact_sales_b2c", "dim_products"]).values(), as_of=as_of)
