"""The two full modelling studies, with few trees and rounds: every output they write, and their settings."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sparkmart.plans import datasets, house_prices, shop_revenue

SMALL_SHOP = shop_revenue.ShopModelConfig(trees=5, rounds=3, tree_depth=4)
SMALL_HOUSE = house_prices.HouseModelConfig(trees=5, tree_depth=5)


def test_shop_study_writes_every_output(spark, sf0001, scratch):
    out = os.path.join(scratch, "shop_study")
    r2 = shop_revenue.shop_revenue_pipeline(spark, sf0001, out, SMALL_SHOP)

    def read(name):
        return spark.read.parquet(os.path.join(out, name))

    assert sorted(os.listdir(out)) == [
        "correlations", "histograms", "importances", "marketing_curve", "model_r2", "profile", "sample_prediction", "summary",
    ]
    assert sorted(read("model_r2").collect()) == sorted(r2.collect()) and r2.count() == 5
    assert read("marketing_curve").count() == len(shop_revenue.SWEEP_STEPS)
    assert read("sample_prediction").first().predicted_revenue > 0
    assert read("importances").agg(F.sum("importance")).first()[0] == pytest.approx(1)
    shops = spark.read.parquet(os.path.join(sf0001, "shop_days.parquet"))
    assert all(n > 0 for n in (read(name).count() for name in ("profile", "summary", "histograms", "correlations")))
    assert {r.column_name for r in read("profile").collect()} == set(shops.columns)


def test_house_study_writes_every_output_and_the_model(spark, sf0001, scratch):
    out, model = os.path.join(scratch, "house_study"), os.path.join(scratch, "house_study_model")
    r2 = house_prices.house_price_pipeline(spark, sf0001, out, model, SMALL_HOUSE)
    assert sorted(os.listdir(out)) == ["correlations", "histograms", "importances", "profile", "r2"]
    assert all(spark.read.parquet(os.path.join(out, name)).count() > 0 for name in os.listdir(out))
    assert {r.side for r in r2.collect()} == {"train", "test"}
    houses = datasets.load_housing(spark, sf0001)
    assert house_prices.score_houses(spark, houses, model).count() == houses.count()


@pytest.mark.parametrize("study,cfg,key", [(shop_revenue, SMALL_SHOP, "shop_day_id"), (house_prices, SMALL_HOUSE, "block_id")])
def test_seed_and_test_fraction_take_effect(spark, sf0001, study, cfg, key):
    def test_side(**changes):
        rows = study.model_rows(spark, sf0001, replace(cfg, **changes))
        rows = rows[0] if isinstance(rows, tuple) else rows
        return {r[0] for r in rows.where("side = 'test'").select(key).collect()}, rows.count()

    (first, n), (reseeded, _), (half, _) = test_side(), test_side(seed=7), test_side(test_fraction=0.5)
    assert first != reseeded and first < half
    assert len(half) == pytest.approx(n / 2, rel=0.2)


def test_passing_models_are_removed_and_given_paths_stay(spark, sf0001, scratch):
    from sparkmart.session import shared_dir

    def models():
        return [name for name in os.listdir(shared_dir(spark)) if name.startswith("house_price_forest")]

    pairs = house_prices.run_house_price_model_roundtrip(spark, sf0001)
    assert models() == []
    assert pairs.where("prediction_fitted = prediction_loaded").count() == pairs.count() > 0
    given = os.path.join(scratch, "given_model")
    assert house_prices.run_house_price_batch_scoring(spark, sf0001, given).count() > 0
    assert sorted(os.listdir(given)) == ["categories", "model"]
