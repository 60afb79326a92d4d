"""Lead-time rules on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.plans import lead_times as lt

HISTORY_SCHEMA = (
    "ordr_id long, variant_id long, OEM_Number long, modified_date timestamp_ntz, modified_bs_user_id long, "
    "display_status_id string, vendor_id long, fulfillment_vendor_id long, FirstSort long, "
    "purchase_ordr_date timestamp_ntz, create_date timestamp_ntz, D2SH int, in_stock_min int, in_stock_max int, "
    "out_of_stock_min int, out_of_stock_max int, Out_of_Stock_Behavior int"
)
MOD = dt.datetime(2024, 1, 1)


def _history(spark, n_rows, n_oem, oem_days, other_days, oem_number=500, esd=0, first_sort=9):
    rows = []
    for i in range(n_rows):
        oem = i < n_oem
        rows.append(
            (i, 1, oem_number, MOD, 7, "ACTIVE", 100, 100 if oem else 200, first_sort, None, None,
             oem_days if oem else other_days, 1, 3, 5, 9, esd)
        )
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _recommend(spark, **kw):
    metrics = lt.variant_shipping_metrics(_history(spark, **kw))
    return [(r.New_IS_Min, r.New_OOS_Min) for r in lt.recommend_lead_times(metrics).collect()]


def test_oem_majority_uses_oem_mean(spark):
    assert _recommend(spark, n_rows=45, n_oem=27, oem_days=10, other_days=30) == [(7, 22)]


def test_esd_gets_no_buffer(spark):
    assert _recommend(spark, n_rows=45, n_oem=27, oem_days=10, other_days=30, esd=1) == [(7, 7)]


def test_too_few_rows_give_nothing(spark):
    assert _recommend(spark, n_rows=44, n_oem=27, oem_days=10, other_days=30) == []


def test_fast_vendor_override(spark):
    assert _recommend(spark, n_rows=45, n_oem=10, oem_days=10, other_days=30, oem_number=1191) == [(1, 1)]


def test_third_party_first_choice_override(spark):
    assert _recommend(spark, n_rows=45, n_oem=10, oem_days=10, other_days=30, first_sort=2356) == [(0, 0)]


def test_blended_mean_when_no_majority(spark):
    # 20 OEM rows at 10 days, 25 WD rows at 30 days: shares 44.44 / 55.56, overall mean 21 -> 15
    assert _recommend(spark, n_rows=45, n_oem=20, oem_days=10, other_days=30) == [(15, 30)]


SUPPLIER_SCHEMA = (
    "item_id long, supplier_id long, sort_priority int, modified_date timestamp_ntz, inventory_behavior_type_id string, "
    "in_stock_min_days_until_shipment int, in_stock_max_days_until_shipment int, "
    "out_of_stock_min_days_until_shipment int, out_of_stock_max_days_until_shipment int, quantity_available int"
)
VARIANT_SCHEMA = (
    "variant_id long, product_id long, vendor_id long, brand_id long, fitment_type_id string, "
    "modified_date timestamp_ntz, modified_bs_user_id long, display_status_id string"
)
OLD = dt.datetime(2024, 3, 1)


def test_made_to_order_out_of_stock_rule(spark):
    variants = spark.createDataFrame(
        [(v, v, 2, 1, "CMTOR", OLD, 1, "ACTIVE") for v in (11, 12, 13)]
        + [(14, 14, 2, 10129, "CMTOR", OLD, 1, "ACTIVE"), (15, 15, 2, None, "CMTOR", OLD, 1, "ACTIVE")],
        VARIANT_SCHEMA,
    )
    suppliers = spark.createDataFrame(
        [
            (11, 5, 1, OLD, "STD", 3, 5, 7, 9, 0),
            (12, 5, 1, OLD, "STD", 3, 5, 10, 12, 0),
            (13, 5, 1, OLD, "STD", 3, 5, None, 12, 0),
            (14, 5, 1, OLD, "STD", 3, 5, 7, 9, 0),
            (15, 5, 1, OLD, "STD", 3, 5, 7, 9, 0),
        ],
        SUPPLIER_SCHEMA,
    )
    got = sorted(tuple(r) for r in lt.made_to_order_lead_times(variants, suppliers, "2024-07-01").collect())
    assert got == [(11, 10, 10), (12, 10, 25), (13, 10, 25)]


def test_branches_conflict_and_both_rows_are_kept(spark):
    suppliers = spark.createDataFrame(
        [(21, 2356, 1, OLD, "STD", 3, 9, 9, 12, 4)],
        SUPPLIER_SCHEMA,
    )
    empty_reco = spark.createDataFrame([], "variant_id long, New_IS_Min int, New_OOS_Min int")
    report = lt.lead_time_report(
        empty_reco,
        lt.third_party_stock_lead_times(suppliers),
        lt.stale_lead_times(suppliers, "2024-07-01"),
        spark.createDataFrame([], "variantId long, newIsMin int, NewOssMin int"),
    )
    assert sorted(tuple(r) for r in report.collect()) == [(21, 0, 1), (21, 3, 9)]


def test_negative_out_of_stock_is_clamped_in_stock_is_not(spark):
    reco = spark.createDataFrame([(31, -4, -2)], "variant_id long, New_IS_Min int, New_OOS_Min int")
    empty = spark.createDataFrame([], "variantId long, newIsMin int, NewOssMin int")
    report = lt.lead_time_report(reco, empty, empty, empty)
    assert [tuple(r) for r in report.collect()] == [(31, -4, 0)]


def test_apply_updates_prefers_specific_branch_and_flags_changes(spark):
    suppliers = spark.createDataFrame(
        [(21, 2356, 1, OLD, "STD", 3, 9, 9, 12, 4), (22, 5, 1, OLD, "STD", 2, 4, 6, 8, 0)],
        SUPPLIER_SCHEMA,
    )
    empty_reco = spark.createDataFrame([], "variant_id long, New_IS_Min int, New_OOS_Min int")
    empty = spark.createDataFrame([], "variantId long, newIsMin int, NewOssMin int")
    out = lt.apply_lead_time_updates(
        suppliers,
        empty_reco,
        lt.third_party_stock_lead_times(suppliers),
        empty,
        "2024-07-01",
    )
    rows = {r.item_id: r for r in out.collect()}
    assert (rows[21].in_stock_min_days_until_shipment, rows[21].out_of_stock_min_days_until_shipment) == (0, 1)
    assert rows[21].updated and rows[21].modified_date == dt.datetime(2024, 7, 1)
    assert not rows[22].updated and rows[22].in_stock_min_days_until_shipment == 2
    assert out.count() == suppliers.count()


def test_apply_updates_with_two_suppliers_per_variant(spark):
    suppliers = spark.createDataFrame(
        [(21, 2356, 1, OLD, "STD", 3, 9, 9, 12, 4), (21, 5, 2, OLD, "STD", 2, 4, 6, 8, 0), (22, 5, 1, OLD, "STD", 2, 4, 6, 8, 0)],
        SUPPLIER_SCHEMA,
    )
    history = spark.createDataFrame([(22, 7, 7)], "variant_id long, New_IS_Min int, New_OOS_Min int")
    empty = spark.createDataFrame([], "variantId long, newIsMin int, NewOssMin int")
    out = lt.apply_lead_time_updates(suppliers, history, lt.third_party_stock_lead_times(suppliers), empty, "2024-07-01")
    mins = ("in_stock_min_days_until_shipment", "out_of_stock_min_days_until_shipment", "updated")
    assert {(r.item_id, r.supplier_id): tuple(r[m] for m in mins) for r in out.collect()} == {
        (21, 2356): (0, 1, True), (21, 5): (2, 6, False), (22, 5): (4, 7, True)
    }


def test_change_review_lists_large_moves(spark):
    suppliers = spark.createDataFrame([(41, 5, 1, OLD, "STD", 3, 9, 9, 12, 0)], SUPPLIER_SCHEMA)
    report = spark.createDataFrame([(41, 50, 60), (41, 5, 20)], "variantId long, newIsMin int, NewOssMin int")
    history = spark.createDataFrame([], "variant_id long, New_IS_Min int, New_OOS_Min int")
    got = [(r.newIsMin, r.is_min_change, r.oos_min_change) for r in lt.lead_time_change_review(history, report.limit(0), report, suppliers).collect()]
    assert got == [(50, 47, 51)]


def test_report_rerun_replaces_its_own_week(spark, sf001, scratch):
    import os

    out = os.path.join(scratch, "lead_times_out")
    first = lt.run_lead_time_report(spark, sf001, "2024-07-01", output=out)
    lt.run_lead_time_report(spark, sf001, "2024-07-01", output=out)
    lt.run_lead_time_report(spark, sf001, "2024-06-24", output=out)
    written = spark.read.parquet(out)
    week = written.where(F.col("as_of") == "2024-07-01").drop("as_of")
    assert sorted(map(tuple, week.collect())) == sorted(map(tuple, first.collect()))
    assert {str(r[0]) for r in written.select("as_of").distinct().collect()} == {"2024-07-01", "2024-06-24"}


def test_command_line_writes_the_report(spark, sf0001, scratch):
    import os

    from sparkmart import cli

    out = os.path.join(scratch, "cli_fulfillment")
    cli.main(["fulfillment-report", "--tables", sf0001, "--out", out, "--as-of", "2024-07-01"])
    written = spark.read.parquet(out)
    assert written.count() > 0 and "variant_id" in written.columns


def test_update_volume_counts_rows_and_variants(spark):
    applied = spark.createDataFrame(
        [(1, 10, True), (1, 11, False), (2, 10, False), (3, 12, True), (3, 12, True), (None, 13, True)],
        "item_id long, supplier_id long, updated boolean",
    )
    r = lt.lead_time_update_volume(applied).first()
    assert (r.setting_rows, r.changed_setting_rows, r.variants, r.changed_variants) == (6, 4, 3, 2)


def test_update_volume_matches_applied_rows_on_tables(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        rows = lt.run_apply_lead_time_updates(spark, root, "2024-07-01").select("item_id", "updated").collect()
        got = lt.run_lead_time_update_volume(spark, root, "2024-07-01").first()
        want = (
            len(rows),
            sum(1 for r in rows if r.updated),
            len({r.item_id for r in rows if r.item_id is not None}),
            len({r.item_id for r in rows if r.updated and r.item_id is not None}),
        )
        assert (got.setting_rows, got.changed_setting_rows, got.variants, got.changed_variants) == want


def test_change_review_compares_settings_with_their_own_supplier(spark):
    """Made-up rows: the warehouse's stock setting concerns only the warehouse's row of the variant."""
    cfg = lt.LeadTimeConfig()
    suppliers = spark.createDataFrame(
        [(1, cfg.third_party_id, 1, 40, 2), (1, 7, 2, 90, 90), (2, 7, 1, 5, 50), (2, 8, 2, None, 20), (3, 7, 1, 60, 60)],
        "item_id long, supplier_id long, sort_priority int, in_stock_min_days_until_shipment int, out_of_stock_min_days_until_shipment int",
    )
    rows = "variantId long, newIsMin int, NewOssMin int"
    history = spark.createDataFrame([(2, 10, 12), (2, 10, 12)], "variant_id long, New_IS_Min int, New_OOS_Min int")
    stock, none = spark.createDataFrame([(1, 0, 1)], rows), spark.createDataFrame([], rows)
    found = lt.lead_time_change_review(history, stock, none, suppliers, cfg).collect()
    assert sorted((r.variantId, r.supplier_id, r.is_min_change, r.oos_min_change) for r in found) == [(1, cfg.third_party_id, -40, -1), (2, 7, 5, -38)]
