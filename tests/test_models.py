"""Model fitting, evaluation, persistence and scoring."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from sparkmart.operators import models as ml
from sparkmart.plans import datasets as ds
from sparkmart.plans import house_prices, shop_revenue


def test_linear_fit_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 2))
    y = 3.0 + 2.0 * x[:, 0] - 1.5 * x[:, 1]
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    coef = {r.term: r.coefficient for r in ml.linear_coefficients(spark, ml.fit(df, ["a", "b"], ml.linear("y")), ["a", "b"]).collect()}
    assert math.isclose(coef["intercept"], 3.0, abs_tol=1e-8)
    assert math.isclose(coef["a"], 2.0, abs_tol=1e-8) and math.isclose(coef["b"], -1.5, abs_tol=1e-8)


def test_shop_linear_fit_matches_least_squares(spark, sf001):
    coef = {r.term: r.coefficient for r in shop_revenue.run_shop_revenue_linear_fit(spark, sf001).collect()}
    train = shop_revenue.model_rows(spark, sf001).where(F.col("side") == "train").toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c].to_numpy(float) for c in ds.SHOP_FEATURES])
    beta, *_ = np.linalg.lstsq(x, train[ds.SHOP_LABEL].to_numpy(float), rcond=None)
    for term, b in zip(["intercept", *ds.SHOP_FEATURES], beta):
        assert math.isclose(coef[term], b, rel_tol=1e-6, abs_tol=1e-6)


def test_r2_matches_definition(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.5), (3.0, 3.5)], "y double, prediction double")
    want = 1 - (0.25 + 0.25 + 0.25) / 2.0
    assert math.isclose(ml.r2_score(df, "y").first().r2, want, rel_tol=1e-12)


def test_shop_models_quality(spark, sf001):
    scores = {r.model: r.r2_test for r in shop_revenue.run_shop_revenue_models(spark, sf001).collect()}
    assert set(scores) == {"Linear Regression", "Decision Tree", "Random Forest", "Gradient Boosting", "XGBoost"}
    assert all(v >= 0.7 for v in scores.values()), scores
    assert scores["Linear Regression"] >= 0.9


def test_forest_outputs(spark, sf001):
    imp = {r.feature: r.importance for r in shop_revenue.run_shop_feature_importance(spark, sf001).collect()}
    assert math.isclose(sum(imp.values()), 1.0, rel_tol=1e-9) and min(imp.values()) >= 0
    top2 = sorted(imp, key=imp.get, reverse=True)[:2]
    assert set(top2) == {"Number_of_Customers_Per_Day", "Average_Order_Value"}
    sweep = {r.marketing_change_pct: r.revenue_change_pct for r in shop_revenue.run_shop_marketing_sweep(spark, sf001).collect()}
    assert sorted(sweep) == list(range(-50, 250, 5)) and sweep[0] == 0.0
    predicted = shop_revenue.run_shop_sample_prediction(spark, sf001).first().predicted_revenue
    assert 850 <= predicted <= 1420


def test_test_predictions_cover_the_test_side(spark, sf001):
    preds = shop_revenue.run_shop_test_predictions(spark, sf001)
    test_rows = shop_revenue.model_rows(spark, sf001).where(F.col("side") == "test").count()
    assert preds.count() == test_rows
    assert ml.r2_score(preds, ds.SHOP_LABEL).first().r2 >= 0.7


def test_house_model_quality_and_roundtrip(spark, sf001, scratch):
    path = os.path.join(scratch, "house_model")
    r2 = {r.side: r.r2 for r in house_prices.run_house_price_model(spark, sf001, path).collect()}
    assert r2["test"] >= 0.6 and r2["train"] >= r2["test"]
    rt = house_prices.run_house_price_model_roundtrip(spark, sf001, os.path.join(scratch, "house_model_rt"))
    assert rt.count() > 0
    assert rt.where(~F.col("prediction_fitted").eqNullSafe(F.col("prediction_loaded"))).count() == 0
    imp = {r.feature: r.importance for r in house_prices.run_house_price_feature_importance(spark, sf001).collect()}
    assert max(imp, key=imp.get) == "median_income" and math.isclose(sum(imp.values()), 1.0, rel_tol=1e-9)


def test_batch_scoring_keeps_every_row(spark, odd_dir, scratch):
    path = os.path.join(scratch, "house_model_odd")
    scored = house_prices.run_house_price_batch_scoring(spark, odd_dir, path)
    raw = ds.load_housing(spark, odd_dir)
    assert scored.count() == raw.count()
    nulls = scored.where(F.col("predicted_value").isNull()).count()
    assert 0 < nulls < raw.count()
    rows, _ = house_prices.model_rows(spark, odd_dir)
    lo, hi = rows.where(F.col("side") == "train").agg(F.min("median_house_value"), F.max("median_house_value")).first()
    out = scored.agg(F.min("predicted_value"), F.max("predicted_value")).first()
    assert lo - 1e-6 <= out[0] and out[1] <= hi + 1e-6


def test_same_rows_give_the_same_trees_from_any_files(spark, sf0001, scratch):
    rows = shop_revenue.model_rows(spark, sf0001)
    found = []
    for files in (1, 8):
        path = f"{scratch}/training_rows_{files}"
        rows.repartition(files).write.parquet(path)
        kept = ml.persist_for_training(spark.read.parquet(path), "shop_day_id", partition_rows=10, least=2)
        assert kept.rdd.getNumPartitions() == -(-kept.count() // 10) > 2
        model = ml.fit(kept, ds.SHOP_FEATURES, ml.random_forest(ds.SHOP_LABEL, trees=5, max_depth=4))
        found.append(model.stages[-1].featureImportances.toArray())
        kept.unpersist()
    assert np.allclose(found[0], found[1], atol=1e-9)


def test_boosting_keeps_no_nodes_and_grows_the_same_trees(spark, sf0001):
    estimator = shop_revenue.estimators(spark)["XGBoost"]
    assert not estimator.getCacheNodeIds() and estimator.getCheckpointInterval() == 10
    few = estimator.copy({estimator.maxIter: 12})
    rows = ml.persist_for_training(shop_revenue.model_rows(spark, sf0001), "shop_day_id")
    trees = [ml.fit(rows, ds.SHOP_FEATURES, e).stages[-1].toDebugString for e in (few, few.copy({few.cacheNodeIds: True}))]
    rows.unpersist()
    assert trees[0].split("\n", 1)[1] == trees[1].split("\n", 1)[1]
