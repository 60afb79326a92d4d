"""Fulfillment jobs.

Plan shape: the order-line scan is cut to the trailing window by a pushed-down timestamp filter;
shipment lines and purchase-order headers join on order keys (sort-merge at scale, with Spark's
runtime bloom filter pruning the shipment scan to the recent orders); the catalogue side joins by
variant and is broadcast only when the planner's size estimate is under the broadcast threshold.
The metrics are one hash aggregate with map-side combine per variant, and the single distinct
count is pre-grouped on (variant, brand, shipment triple), which spreads a hot variant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import business_days, parse_as_of, truncated_avg, ts_literal, week_start
from sparkmart.operators.relational import count_distinct_composite
from sparkmart.sources import load_tables, write_report


@dataclass(frozen=True)
class FulfillmentConfig:
    days: int | None = 30  # trailing window of order dates; None keeps the whole history
    third_party_id: int = 2356  # the third-party logistics warehouse's vendor id
    purchase_order_statuses: tuple[str, ...] = ("COMPL", "SHIPD")


def shipment_business_days(shipment_items: DataFrame) -> DataFrame:
    """Business days each shipment row spent between creation and dispatch (NULL while pending)."""
    return shipment_items.select(
        "ordr_shipment_id",
        "ordr_item_id",
        "create_date",
        "shipment_date",
        business_days("create_date", "shipment_date").alias("business_days"),
    )


def shipment_details(
    order_items: DataFrame,
    shipment_items: DataFrame,
    purchase_order_items: DataFrame,
    variants: DataFrame,
    as_of: dt.datetime | str | None = None,
    cfg: FulfillmentConfig = FulfillmentConfig(),
) -> DataFrame:
    """Shipped lines of orders dated after ``as_of - days`` (all orders when ``days`` is None), once
    per completed or shipped purchase order of the order, with business days from purchase order to
    shipment."""
    lines = order_items
    if cfg.days is not None:
        start = parse_as_of(as_of) - dt.timedelta(days=cfg.days)
        lines = lines.filter(F.col("sale_date") > ts_literal(start))
    lines = lines.select("ordr_id", "ordr_item_id", "variant_id", "fulfillment_vendor_id")
    shipments = shipment_items.select("ordr_id", "ordr_item_id", "shipment_date")
    purchase_orders = (
        purchase_order_items.filter(F.col("purchase_ordr_status_id").isin(*cfg.purchase_order_statuses))
        .select("purchase_ordr_id", "ordr_id", "purchase_ordr_date", "purchase_ordr_status_id")
        .distinct()
    )
    products = variants.select(
        "variant_id", F.col("vendor_id").alias("product_vendor_id"), "brand_id"
    )
    joined = (
        lines.join(shipments, ["ordr_id", "ordr_item_id"], "inner")
        .join(purchase_orders, "ordr_id", "inner")
        .join(products, "variant_id", "inner")
    )
    return joined.select(
        F.col("variant_id").cast("bigint"),
        F.col("fulfillment_vendor_id").cast("bigint"),
        F.col("product_vendor_id").cast("bigint"),
        F.col("brand_id").cast("bigint"),
        "purchase_ordr_date",
        "shipment_date",
        business_days("purchase_ordr_date", "shipment_date").alias("business_days_to_ship"),
    )


def fulfillment_source_metrics(details: DataFrame, cfg: FulfillmentConfig = FulfillmentConfig()) -> DataFrame:
    """Per variant and brand: distinct shipments, and count and truncated mean business days per
    source. OEM: fulfilment vendor is the product's vendor; WD: neither that nor the 3PL
    warehouse; 3PL: the warehouse. A row can be OEM and 3PL at once; NULL vendors are neither."""
    fv = F.col("fulfillment_vendor_id")
    pv = F.col("product_vendor_id")
    tpl_id = F.lit(cfg.third_party_id)
    oem = fv == pv
    wd = (fv != pv) & (fv != tpl_id)
    tpl = fv == tpl_id
    days = F.col("business_days_to_ship")
    return details.groupBy("variant_id", "brand_id").agg(
        count_distinct_composite("fulfillment_vendor_id", "purchase_ordr_date", "shipment_date").alias(
            "number_of_shipments"
        ),
        F.count_if(oem).alias("OrdrOEM"),
        F.count_if(wd).alias("OrdrWD"),
        F.count_if(tpl).alias("Ordr3PL"),
        truncated_avg(F.when(oem, days)).alias("OEM_total_D2SH"),
        truncated_avg(F.when(wd, days)).alias("WD_total_D2SH"),
        truncated_avg(F.when(tpl, days)).alias("3PL_total_D2SH"),
    )


def fulfillment_time_trend(details: DataFrame, cfg: FulfillmentConfig = FulfillmentConfig()) -> DataFrame:
    """Weekly trend of business days from purchase order to shipment, per fulfilment source.

    Rows of ``details`` with known business days are grouped by the Monday of their shipment date.
    Sources follow fulfillment_source_metrics: a row counts for every source it matches (OEM and
    3PL when the product's vendor is the warehouse itself) and rows with a NULL vendor for none.
    Each row is expanded to its sources inside the scan stage and the (week, source) aggregate is
    combined map-side, so a busy week or a hot variant is never one task's whole input.
    """
    fv = F.col("fulfillment_vendor_id")
    pv = F.col("product_vendor_id")
    tpl_id = F.lit(cfg.third_party_id)
    matched = F.array(
        F.when(fv == pv, F.lit("OEM")),
        F.when((fv != pv) & (fv != tpl_id), F.lit("WD")),
        F.when(fv == tpl_id, F.lit("3PL")),
    )
    days = F.col("business_days_to_ship")
    rows = details.where(days.isNotNull()).select(
        week_start("shipment_date").alias("week_start"),
        F.explode(F.filter(matched, lambda source: source.isNotNull())).alias("source"),
        days,
    )
    return rows.groupBy("week_start", "source").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.avg(days).alias("avg_business_days"),
        truncated_avg(days).alias("truncated_avg_business_days"),
        F.min(days).alias("min_business_days"),
        F.max(days).alias("max_business_days"),
    )


def fulfillment_report(metrics: DataFrame) -> DataFrame:
    """The weekly hand-off: metrics without the brand, deduplicated, ordered by variant."""
    return metrics.drop("brand_id").distinct().orderBy("variant_id")


_TABLES = ("ordr_item", "ordr_shipment_item", "purchase_ordr_item", "product_variant")


def _details_from(spark: SparkSession, root: str | None, as_of, cfg: FulfillmentConfig) -> DataFrame:
    t = load_tables(spark, root, _TABLES)
    return shipment_details(
        t["ordr_item"], t["ordr_shipment_item"], t["purchase_ordr_item"], t["product_variant"], as_of, cfg
    )


def run_shipment_business_days(spark: SparkSession, root: str | None) -> DataFrame:
    return shipment_business_days(load_tables(spark, root, ["ordr_shipment_item"])["ordr_shipment_item"])


def run_shipment_details(
    spark: SparkSession, root: str | None, as_of=None, cfg: FulfillmentConfig = FulfillmentConfig()
) -> DataFrame:
    return _details_from(spark, root, as_of, cfg)


def run_fulfillment_source_metrics(
    spark: SparkSession, root: str | None, as_of=None, cfg: FulfillmentConfig = FulfillmentConfig()
) -> DataFrame:
    return fulfillment_source_metrics(_details_from(spark, root, as_of, cfg), cfg)


def run_fulfillment_report(
    spark: SparkSession,
    root: str | None,
    as_of=None,
    cfg: FulfillmentConfig = FulfillmentConfig(),
    output: str | None = None,
) -> DataFrame:
    """Build the report; with ``output``, also write it (one folder per as_of, replaced on rerun)."""
    report = fulfillment_report(fulfillment_source_metrics(_details_from(spark, root, as_of, cfg), cfg))
    if output:
        stamp = parse_as_of(as_of).date().isoformat()
        write_report(report, output, run_key={"as_of": stamp}, sort_within=["variant_id"])
    return report


def run_fulfillment_time_trend(
    spark: SparkSession, root: str | None, as_of=None, cfg: FulfillmentConfig = FulfillmentConfig(days=None)
) -> DataFrame:
    """The weekly fulfilment-time trend over every order (no trailing window by default)."""
    return fulfillment_time_trend(_details_from(spark, root, as_of, cfg), cfg)
