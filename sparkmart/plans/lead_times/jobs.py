"""Lead-time recommendation jobs.

From the shipping history of recent order lines, each variant gets recommended in-stock and
out-of-stock minimum days. Four independent branches feed the weekly hand-off: history-based
recommendations, same-day settings for stock held at the third-party warehouse, stale wide
settings for review and fixed made-to-order lead times. The branches have no precedence, so a
variant may get several rows; the update step resolves them (``apply_lead_time_updates``).

Plan shape: one filtered scan of order lines (pushed-down date window), fact-to-fact joins on
order keys, dimension joins on variant (broadcast when the planner's size check allows, sort-merge
with AQE skew splitting otherwise), a distinct, then a hash aggregate per variant group whose
partial aggregation runs map-side so a hot variant never arrives in one task whole.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import (
    business_days,
    clamp_min,
    date_literal,
    first_match,
    parse_as_of,
    percent_2dp,
    round_half_up,
    truncated_avg,
    ts_literal,
)
from sparkmart.operators.relational import union_distinct
from sparkmart.sources import load_tables, write_report


@dataclass(frozen=True)
class LeadTimeConfig:
    history_days: int = 45  # trailing window of order dates
    minimum_orders: int = 45  # rows a variant group needs before it gets a recommendation
    majority_threshold: int = 60  # percent share that makes OEM or WD the source to follow
    business_day_factor: Decimal = Decimal("0.714")  # scales mean business days once more (5/7)
    out_of_stock_buffer: int = 15  # days added to the out-of-stock minimum unless ESD
    days_split: int = 0  # in-stock minimum is lowered by days_split div 2
    stale_days: int = 30  # settings older than this are stale
    wide_window_days: int = 5  # in-stock max - min above this is too wide
    third_party_id: int = 2356  # the third-party logistics warehouse
    parked_priority: int = 80  # sort priority from which a supplier is parked
    excluded_line_statuses: tuple[str, ...] = ("CNCL", "AWAIT", "APPR")
    order_type: str = "ordr"
    # Overrides of the history branch, first match wins: (column, value, days for both outputs).
    history_overrides: tuple[tuple[str, int, int], ...] = (
        ("FirstSort", 2356, 0),
        ("variant_id", 3626620, 80),
        ("OEM_Number", 1191, 1),
    )
    # Made-to-order base days, first match wins: (column, value, days); else the default.
    made_to_order_rules: tuple[tuple[str, int, int], ...] = (
        ("variant_id", 7231279, 115),
        ("brand_id", 11173, 5),
        ("brand_id", 10172, 60),
        ("vendor_id", 1895, 20),
    )
    made_to_order_default: int = 10
    made_to_order_excluded_brands: tuple[int, ...] = (10129, 10028)
    made_to_order_fitment: str = "CMTOR"
    review_change_days: int = 30  # a recommendation moving a setting by more than this is reviewed


_OUT = ("variantId", "newIsMin", "NewOssMin")


def _lead_time_rows(df: DataFrame, variant: str, is_min, oos_min) -> DataFrame:
    return df.select(
        F.col(variant).cast("bigint").alias("variantId"),
        (F.col(is_min) if isinstance(is_min, str) else is_min).cast("int").alias("newIsMin"),
        (F.col(oos_min) if isinstance(oos_min, str) else oos_min).cast("int").alias("NewOssMin"),
    )


def order_ship_history(
    order_items: DataFrame,
    shipment_items: DataFrame,
    purchase_order_items: DataFrame,
    variants: DataFrame,
    item_suppliers: DataFrame,
    as_of=None,
    cfg: LeadTimeConfig = LeadTimeConfig(),
) -> DataFrame:
    """Distinct shipped order lines of the trailing window with the current supplier settings,
    the first-priority supplier and business days from completed purchase order to shipment."""
    end = parse_as_of(as_of)
    start = end - dt.timedelta(days=cfg.history_days)
    status = F.col("ordr_item_status_id")
    lines = order_items.filter(
        (F.col("sale_date") > ts_literal(start))
        & (F.col("sale_date") < ts_literal(end))
        & (F.col("ordr_type_id") == cfg.order_type)
        & status.isNotNull()
        & ~status.isin(*cfg.excluded_line_statuses)
    ).select("ordr_id", "ordr_item_id", "variant_id", "vendor_id", "fulfillment_vendor_id")

    settings = item_suppliers.select(
        F.col("item_id").alias("variant_id"),
        F.col("supplier_id").alias("fulfillment_vendor_id"),
        F.col("in_stock_min_days_until_shipment").alias("in_stock_min"),
        F.col("in_stock_max_days_until_shipment").alias("in_stock_max"),
        F.col("out_of_stock_min_days_until_shipment").alias("out_of_stock_min"),
        F.col("out_of_stock_max_days_until_shipment").alias("out_of_stock_max"),
        F.when(F.col("inventory_behavior_type_id") == "ESD", 1).otherwise(0).alias("Out_of_Stock_Behavior"),
    )
    first_choice = item_suppliers.filter(F.col("sort_priority") == 1).select(
        F.col("item_id").alias("variant_id"), F.col("supplier_id").alias("FirstSort")
    )
    catalogue = variants.select(
        "variant_id",
        F.col("vendor_id").alias("OEM_Number"),
        "modified_date",
        "modified_bs_user_id",
        "display_status_id",
    )
    shipments = shipment_items.select("ordr_id", "variant_id", "create_date")
    completed_po = purchase_order_items.filter(F.col("purchase_ordr_item_status_id") == "COMPL").select(
        "ordr_item_id",
        F.when(F.col("purchase_ordr_status_id") == "COMPL", F.col("purchase_ordr_date")).alias(
            "purchase_ordr_date"
        ),
    )
    joined = (
        lines.join(settings, ["variant_id", "fulfillment_vendor_id"], "inner")
        .join(catalogue, "variant_id", "inner")
        .join(shipments, ["ordr_id", "variant_id"], "inner")
        .join(first_choice, "variant_id", "left")
        .join(completed_po, "ordr_item_id", "left")
    )
    return joined.select(
        "ordr_id",
        "variant_id",
        "OEM_Number",
        "modified_date",
        "modified_bs_user_id",
        "display_status_id",
        "vendor_id",
        "fulfillment_vendor_id",
        "FirstSort",
        "purchase_ordr_date",
        "create_date",
        business_days("purchase_ordr_date", "create_date").alias("D2SH"),
        "in_stock_min",
        "in_stock_max",
        "out_of_stock_min",
        "out_of_stock_max",
        F.col("Out_of_Stock_Behavior").cast("int"),
    ).distinct()


GROUP_KEYS = ("variant_id", "OEM_Number", "FirstSort", "display_status_id", "modified_date", "modified_bs_user_id")


def variant_shipping_metrics(history: DataFrame) -> DataFrame:
    """Per variant group: order counts, OEM and distributor shares, truncated mean business days
    and the maxima of the current settings. OEM here means the line's own vendor fulfilled it."""
    oem = F.col("vendor_id") == F.col("fulfillment_vendor_id")
    wd = F.col("vendor_id") != F.col("fulfillment_vendor_id")
    d2sh = F.col("D2SH")
    agg = history.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("ordrs_per_variant"),
        F.count_if(oem).alias("OrdrOEM"),
        F.count_if(wd).alias("OrdrWD"),
        truncated_avg(d2sh).alias("Avg_D2SH_All"),
        truncated_avg(F.when(oem, d2sh)).alias("Avg_D2SH_OEM"),
        truncated_avg(F.when(wd, d2sh)).alias("Avg_D2SH_WD"),
        F.max("in_stock_min").alias("in_stock_min"),
        F.max("in_stock_max").alias("in_stock_max"),
        F.max("out_of_stock_min").alias("out_of_stock_min"),
        F.max("out_of_stock_max").alias("out_of_stock_max"),
        F.max("Out_of_Stock_Behavior").alias("Out_of_Stock_Behavior"),
    )
    return agg.select(
        *GROUP_KEYS,
        "ordrs_per_variant",
        "OrdrOEM",
        "OrdrWD",
        percent_2dp("OrdrOEM", "ordrs_per_variant").alias("PercentOEM"),
        percent_2dp("OrdrWD", "ordrs_per_variant").alias("PercentWD"),
        "Avg_D2SH_All",
        "Avg_D2SH_OEM",
        "Avg_D2SH_WD",
        "in_stock_min",
        "in_stock_max",
        "out_of_stock_min",
        "out_of_stock_max",
        "Out_of_Stock_Behavior",
    )


def recommend_lead_times(metrics: DataFrame, cfg: LeadTimeConfig = LeadTimeConfig()) -> DataFrame:
    """History-based recommendation for groups with enough rows.

    The mean to follow is the OEM mean when OEM's share reaches the threshold, else the WD mean
    likewise, else the overall mean; base = round(mean * factor). Overrides set both outputs.
    Otherwise in-stock = base - split div 2 and out-of-stock = base (+ buffer unless ESD).
    """
    threshold = F.lit(cfg.majority_threshold)
    mean = (
        F.when(F.col("PercentOEM") >= threshold, F.col("Avg_D2SH_OEM"))
        .when(F.col("PercentWD") >= threshold, F.col("Avg_D2SH_WD"))
        .otherwise(F.col("Avg_D2SH_All"))
    )
    base = round_half_up(mean * F.lit(cfg.business_day_factor), 0).cast("int")
    overrides = [(F.col(c) == F.lit(v), F.lit(days)) for c, v, days in cfg.history_overrides]
    in_stock = first_match(overrides, base - F.lit(cfg.days_split // 2))
    out_of_stock = first_match(
        overrides,
        F.when(F.col("Out_of_Stock_Behavior") == 1, base).otherwise(base + F.lit(cfg.out_of_stock_buffer)),
    )
    return (
        metrics.filter(F.col("ordrs_per_variant") >= cfg.minimum_orders)
        .select(
            *GROUP_KEYS,
            "ordrs_per_variant",
            in_stock.cast("int").alias("New_IS_Min"),
            out_of_stock.cast("int").alias("New_OOS_Min"),
        )
        .filter(F.col("New_IS_Min").isNotNull())
    )


def third_party_stock_lead_times(item_suppliers: DataFrame, cfg: LeadTimeConfig = LeadTimeConfig()) -> DataFrame:
    """Items in stock at the third-party warehouse, not parked there: in-stock 0, out-of-stock 1."""
    stocked = item_suppliers.filter(
        (F.col("supplier_id") == cfg.third_party_id)
        & (F.col("quantity_available") > 0)
        & (F.col("sort_priority") < cfg.parked_priority)
    )
    return _lead_time_rows(stocked, "item_id", F.lit(0), F.lit(1)).distinct()


def _stale(modified: str, as_of, days: int):
    return F.datediff(date_literal(parse_as_of(as_of)), F.to_date(F.col(modified))) > F.lit(days)


def stale_lead_times(item_suppliers: DataFrame, as_of=None, cfg: LeadTimeConfig = LeadTimeConfig()) -> DataFrame:
    """Settings unchanged for more than ``stale_days`` whose in-stock window is too wide,
    returned unchanged for review."""
    wide = (
        F.col("in_stock_max_days_until_shipment") - F.col("in_stock_min_days_until_shipment")
    ) > F.lit(cfg.wide_window_days)
    rows = item_suppliers.filter(_stale("modified_date", as_of, cfg.stale_days) & wide)
    return _lead_time_rows(
        rows, "item_id", "in_stock_min_days_until_shipment", "out_of_stock_min_days_until_shipment"
    ).distinct()


def made_to_order_lead_times(
    variants: DataFrame, item_suppliers: DataFrame, as_of=None, cfg: LeadTimeConfig = LeadTimeConfig()
) -> DataFrame:
    """Fixed lead times for made-to-order variants with stale settings.

    Out-of-stock stays at base when the current value is set and differs from base; when it
    equals base (or is unset) it becomes base + buffer.
    """
    mto = variants.filter(
        (F.col("fitment_type_id") == cfg.made_to_order_fitment)
        & F.col("brand_id").isNotNull()
        & ~F.col("brand_id").isin(*cfg.made_to_order_excluded_brands)
    ).select("variant_id", "brand_id", "vendor_id")
    stale = item_suppliers.filter(_stale("modified_date", as_of, cfg.stale_days)).select(
        F.col("item_id").alias("variant_id"), F.col("out_of_stock_min_days_until_shipment").alias("current_oos")
    )
    base = first_match(
        [(F.col(c) == F.lit(v), F.lit(days)) for c, v, days in cfg.made_to_order_rules],
        F.lit(cfg.made_to_order_default),
    )
    joined = mto.join(stale, "variant_id", "inner").withColumn("base", base)
    oos = F.when(
        F.col("current_oos").isNotNull() & (F.col("current_oos") != F.col("base")), F.col("base")
    ).otherwise(F.col("base") + F.lit(cfg.out_of_stock_buffer))
    return _lead_time_rows(joined, "variant_id", "base", oos).distinct()


def lead_time_report(
    recommended: DataFrame, third_party: DataFrame, stale: DataFrame, made_to_order: DataFrame
) -> DataFrame:
    """Union of the four branches; negative out-of-stock minimums become 0 (in-stock is never
    clamped); duplicates removed once, after the clamp."""
    history_rows = _lead_time_rows(recommended, "variant_id", "New_IS_Min", "New_OOS_Min")
    stacked = history_rows.unionByName(third_party).unionByName(stale).unionByName(made_to_order)
    return union_distinct(
        stacked.select("variantId", "newIsMin", clamp_min("NewOssMin", 0).cast("int").alias("NewOssMin"))
    )


def lead_time_change_review(
    recommended: DataFrame,
    third_party: DataFrame,
    made_to_order: DataFrame,
    item_suppliers: DataFrame,
    cfg: LeadTimeConfig = LeadTimeConfig(),
) -> DataFrame:
    """Recommendations that move a supplier setting of the variant by more than
    ``review_change_days`` in either minimum, with the current values, for manual review.

    The setting for the third-party warehouse's stock is compared with the warehouse's own row, the others
    with each supplier row of the variant. Stale settings are reported unchanged, so they have nothing to
    review here. A missing current value is no change.
    """
    history = _lead_time_rows(recommended, "variant_id", "New_IS_Min", "New_OOS_Min")
    report = history.unionByName(made_to_order).withColumn("only_at", F.lit(None).cast("bigint"))
    report = report.unionByName(third_party.withColumn("only_at", F.lit(cfg.third_party_id).cast("bigint")))
    report = report.withColumn("NewOssMin", clamp_min("NewOssMin", 0).cast("int")).distinct()
    current = item_suppliers.select(
        F.col("item_id").alias("variantId"),
        "supplier_id",
        "sort_priority",
        F.col("in_stock_min_days_until_shipment").alias("current_is_min"),
        F.col("out_of_stock_min_days_until_shipment").alias("current_oos_min"),
    )
    limit = F.lit(cfg.review_change_days)
    is_change = F.col("newIsMin") - F.col("current_is_min")
    oos_change = F.col("NewOssMin") - F.col("current_oos_min")
    joined = report.join(current, "variantId").where(F.coalesce("only_at", "supplier_id") == F.col("supplier_id"))
    flagged = joined.filter(
        F.coalesce(F.abs(is_change) > limit, F.lit(False)) | F.coalesce(F.abs(oos_change) > limit, F.lit(False))
    )
    return flagged.select(
        "variantId",
        F.col("supplier_id").cast("bigint"),
        "sort_priority",
        "current_is_min",
        "newIsMin",
        is_change.cast("int").alias("is_min_change"),
        "current_oos_min",
        "NewOssMin",
        oos_change.cast("int").alias("oos_min_change"),
    ).distinct()


def apply_lead_time_updates(
    item_suppliers: DataFrame,
    recommended: DataFrame,
    third_party: DataFrame,
    made_to_order: DataFrame,
    as_of=None,
    third_party_id: int = LeadTimeConfig.third_party_id,
) -> DataFrame:
    """Merge the recommendations into the supplier settings (the update the report feeds).

    The third-party warehouse's own row of a variant gets the setting for its stock. Every other
    supplier row gets the made-to-order minimums, or else those from history. A minimum never goes above
    the row's maximum. Rows that change get ``modified_date = as_of``. All settings rows are returned,
    changed or not, with a flag.
    """
    ranked = (
        third_party.withColumn("_rank", F.lit(1))
        .unionByName(made_to_order.withColumn("_rank", F.lit(2)))
        .unionByName(
            _lead_time_rows(recommended, "variant_id", "New_IS_Min", "New_OOS_Min").withColumn("_rank", F.lit(3))
        )
        .select("variantId", "newIsMin", clamp_min("NewOssMin", 0).cast("int").alias("NewOssMin"), "_rank")
    )
    # One pick per variant for the warehouse and one for the rest: lowest rank, then the smallest
    # values, so reruns agree.
    values, order = F.struct("newIsMin", "NewOssMin"), F.struct("_rank", "newIsMin", "NewOssMin")
    chosen = ranked.groupBy("variantId").agg(
        F.min_by(values, order).alias("_at_warehouse"),
        F.min_by(values, F.when(F.col("_rank") > 1, order)).alias("_elsewhere"),
    )
    joined = item_suppliers.join(
        chosen.withColumnRenamed("variantId", "item_id"), "item_id", "left"
    )
    pick = F.when(F.col("supplier_id") == third_party_id, F.col("_at_warehouse")).otherwise(F.col("_elsewhere"))

    def merged(new: str, stock: str) -> Column:
        capped = F.when(pick[new].isNotNull(), F.least(pick[new], F.col(f"{stock}_max_days_until_shipment")))
        return F.coalesce(capped, F.col(f"{stock}_min_days_until_shipment"))

    new_is, new_oos = merged("newIsMin", "in_stock"), merged("NewOssMin", "out_of_stock")
    changed = ~new_is.eqNullSafe(F.col("in_stock_min_days_until_shipment")) | ~new_oos.eqNullSafe(
        F.col("out_of_stock_min_days_until_shipment")
    )
    cols = []
    for name in item_suppliers.columns:
        if name == "in_stock_min_days_until_shipment":
            cols.append(new_is.cast("int").alias(name))
        elif name == "out_of_stock_min_days_until_shipment":
            cols.append(new_oos.cast("int").alias(name))
        elif name == "modified_date":
            cols.append(F.when(changed, ts_literal(parse_as_of(as_of))).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols, changed.alias("updated"))


def lead_time_update_volume(applied: DataFrame) -> DataFrame:
    """How much one run of the update changes: supplier setting rows and variants in total and
    changed, from the output of ``apply_lead_time_updates``. The changed variants are the manual
    updates the automation replaces. One row; the distinct counts are pre-grouped by variant on
    the executors, so only one small state per task reaches the final merge.
    """
    updated = F.col("updated")
    return applied.agg(
        F.count(F.lit(1)).alias("setting_rows"),
        F.count_if(updated).alias("changed_setting_rows"),
        F.count_distinct("item_id").alias("variants"),
        F.count_distinct(F.when(updated, F.col("item_id"))).alias("changed_variants"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a table root.

_HISTORY_TABLES = ("ordr_item", "ordr_shipment_item", "purchase_ordr_item", "product_variant", "item_supplier")


def _history(spark, root, as_of, cfg):
    t = load_tables(spark, root, _HISTORY_TABLES)
    return order_ship_history(
        t["ordr_item"],
        t["ordr_shipment_item"],
        t["purchase_ordr_item"],
        t["product_variant"],
        t["item_supplier"],
        as_of,
        cfg,
    )


def run_order_ship_history(spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig()) -> DataFrame:
    return _history(spark, root, as_of, cfg)


def run_variant_shipping_metrics(spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig()) -> DataFrame:
    return variant_shipping_metrics(_history(spark, root, as_of, cfg))


def run_recommend_lead_times(spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig()) -> DataFrame:
    return recommend_lead_times(variant_shipping_metrics(_history(spark, root, as_of, cfg)), cfg)


def run_third_party_stock_lead_times(spark: SparkSession, root, cfg=LeadTimeConfig()) -> DataFrame:
    return third_party_stock_lead_times(load_tables(spark, root, ["item_supplier"])["item_supplier"], cfg)


def run_stale_lead_times(spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig()) -> DataFrame:
    return stale_lead_times(load_tables(spark, root, ["item_supplier"])["item_supplier"], as_of, cfg)


def run_made_to_order_lead_times(spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig()) -> DataFrame:
    t = load_tables(spark, root, ["product_variant", "item_supplier"])
    return made_to_order_lead_times(t["product_variant"], t["item_supplier"], as_of, cfg)


def _branches(spark, root, as_of, cfg):
    t = load_tables(spark, root, _HISTORY_TABLES)
    history = order_ship_history(
        t["ordr_item"],
        t["ordr_shipment_item"],
        t["purchase_ordr_item"],
        t["product_variant"],
        t["item_supplier"],
        as_of,
        cfg,
    )
    return (
        t,
        recommend_lead_times(variant_shipping_metrics(history), cfg),
        third_party_stock_lead_times(t["item_supplier"], cfg),
        stale_lead_times(t["item_supplier"], as_of, cfg),
        made_to_order_lead_times(t["product_variant"], t["item_supplier"], as_of, cfg),
    )


def run_lead_time_report(
    spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig(), output: str | None = None
) -> DataFrame:
    """Weekly lead-time hand-off; with ``output``, written per as_of (a rerun replaces it)."""
    _, rec, tpl, stale, mto = _branches(spark, root, as_of, cfg)
    report = lead_time_report(rec, tpl, stale, mto)
    if output:
        write_report(report, output, run_key={"as_of": parse_as_of(as_of).date().isoformat()})
    return report


def run_lead_time_change_review(spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig()) -> DataFrame:
    t, rec, tpl, _, mto = _branches(spark, root, as_of, cfg)
    return lead_time_change_review(rec, tpl, mto, t["item_supplier"], cfg)


def run_apply_lead_time_updates(spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig()) -> DataFrame:
    t, rec, tpl, stale, mto = _branches(spark, root, as_of, cfg)
    return apply_lead_time_updates(t["item_supplier"], rec, tpl, mto, as_of, cfg.third_party_id)


def run_lead_time_update_volume(spark: SparkSession, root, as_of=None, cfg=LeadTimeConfig()) -> DataFrame:
    return lead_time_update_volume(run_apply_lead_time_updates(spark, root, as_of, cfg))
