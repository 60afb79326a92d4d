"""Shop revenue models: five regressors of daily revenue on five shop features, the forest's
feature importances, a marketing what-if curve and scoring of held-out and literal shops.

The model jobs read shop days with a declared schema, add the derived features, keep rows whose
five features and label are present, and split them reproducibly (20% test, seed 42) by a hash
of the shop-day id.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import models as ml
from sparkmart.operators import profiling as prof
from sparkmart.operators.features import assign_split, non_null_rows, shop_features
from sparkmart.plans import datasets as ds
from sparkmart.session import shared_dir
from sparkmart.sources import inline_rows, write_report

FOREST = "Random Forest"
MARKETING = "Marketing_Spend_Per_Day"
# What-if steps: marketing spend scaled by 1 + k / 20 for k = -10 .. 49 (-50% to +245%).
SWEEP_STEPS = tuple(range(-10, 50))

# The literal what-if shop scored by the forest.
SAMPLE_SHOP = {
    "Number_of_Customers_Per_Day": 200,
    "Average_Order_Value": 5.5,
    "Marketing_Spend_Per_Day": 400.0,
    "Location_Foot_Traffic": 400,
    "Conversion_Rate": 0.06,
}


@dataclass(frozen=True)
class ShopModelConfig:
    seed: int = ds.SPLIT_SEED
    test_fraction: float = ds.SHOP_TEST_FRACTION
    trees: int = 100
    rounds: int = 100
    tree_depth: int = 8
    partition_rows: int = 100_000  # training rows in a partition


def model_rows(spark: SparkSession, root, cfg: ShopModelConfig = ShopModelConfig()) -> DataFrame:
    """Shop days with derived features whose five features and label are present, with side."""
    rows = non_null_rows(shop_features(ds.load_shop_days(spark, root)), [*ds.SHOP_FEATURES, ds.SHOP_LABEL])
    return assign_split(rows, ds.SHOP_TABLE, "shop_day_id", cfg.test_fraction, cfg.seed)


def _sides(spark: SparkSession, root, cfg: ShopModelConfig = ShopModelConfig()) -> tuple[DataFrame, DataFrame]:
    rows = model_rows(spark, root, cfg)
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def estimators(spark: SparkSession, cfg: ShopModelConfig = ShopModelConfig()) -> dict[str, object]:
    shared_dir(spark)  # boosting checkpoints lineage in the session's shared folder
    label = ds.SHOP_LABEL
    return {
        "Linear Regression": ml.linear(label),
        "Decision Tree": ml.decision_tree(label, cfg.seed, max_depth=cfg.tree_depth),
        FOREST: ml.random_forest(label, cfg.seed, cfg.trees, max_depth=cfg.tree_depth),
        "Gradient Boosting": ml.boosted(label, cfg.seed, cfg.rounds, checkpoint=True),
        "XGBoost": ml.boosted_deep(label, cfg.seed, cfg.rounds, checkpoint=True),
    }


def fit_forest(spark: SparkSession, train: DataFrame, cfg: ShopModelConfig = ShopModelConfig()):
    cached = ml.persist_for_training(train, "shop_day_id", cfg.partition_rows)
    model = ml.fit(cached, ds.SHOP_FEATURES, estimators(spark, cfg)[FOREST])
    cached.unpersist()
    return model


def shop_revenue_models(spark: SparkSession, train: DataFrame, test: DataFrame, cfg: ShopModelConfig = ShopModelConfig()):
    """Fit the five regressors on ``train``; returns (r2 table, fitted models by name)."""
    cached = ml.persist_for_training(train, "shop_day_id", cfg.partition_rows)
    fitted = ml.fit_many(cached, ds.SHOP_FEATURES, estimators(spark, cfg))
    cached.unpersist()
    table = None
    for name, model in fitted.items():
        r2 = ml.r2_score(ml.predict(model, test), ds.SHOP_LABEL).select(
            F.lit(name).alias("model"), F.col("r2").alias("r2_test")
        )
        table = r2 if table is None else table.unionByName(r2)
    return table, fitted


def run_shop_revenue_models(spark: SparkSession, root) -> DataFrame:
    train, test = _sides(spark, root)
    return shop_revenue_models(spark, train, test)[0]


def run_shop_revenue_linear_fit(spark: SparkSession, root) -> DataFrame:
    train, _ = _sides(spark, root)
    model = ml.fit(train, ds.SHOP_FEATURES, ml.linear(ds.SHOP_LABEL))
    return ml.linear_coefficients(spark, model, ds.SHOP_FEATURES)


def run_shop_feature_importance(spark: SparkSession, root) -> DataFrame:
    train, _ = _sides(spark, root)
    return ml.feature_importance(spark, fit_forest(spark, train), ds.SHOP_FEATURES)


def run_shop_marketing_sweep(spark: SparkSession, root) -> DataFrame:
    train, test = _sides(spark, root)
    return ml.sensitivity_sweep(fit_forest(spark, train), test, MARKETING, SWEEP_STEPS)


def sample_shop(spark: SparkSession) -> DataFrame:
    return inline_rows(
        spark,
        [tuple(float(v) for v in SAMPLE_SHOP.values())],
        "Number_of_Customers_Per_Day double, Average_Order_Value double, Marketing_Spend_Per_Day double, "
        "Location_Foot_Traffic double, Conversion_Rate double",
    )


def run_shop_sample_prediction(spark: SparkSession, root) -> DataFrame:
    train, _ = _sides(spark, root)
    scored = ml.predict(fit_forest(spark, train), sample_shop(spark))
    return scored.select(F.col(ml.PREDICTION_COL).alias("predicted_revenue"))


def run_shop_test_predictions(spark: SparkSession, root) -> DataFrame:
    train, test = _sides(spark, root)
    return ml.predict(fit_forest(spark, train), test).select("shop_day_id", ds.SHOP_LABEL, ml.PREDICTION_COL)


def shop_revenue_pipeline(spark: SparkSession, root, output: str, cfg: ShopModelConfig = ShopModelConfig()) -> DataFrame:
    """The whole shop study, written under ``output``: column profile, summary statistics,
    correlations with revenue, histograms, model R2, forest importances, the marketing what-if
    curve and the sample shop's prediction. Returns the R2 table."""
    shops = ds.load_shop_days(spark, root)
    featured = shop_features(shops)
    write_report(prof.profile_columns(shops, ds.SHOP_TABLE), os.path.join(output, "profile"))
    write_report(prof.describe_numeric(shops, ds.SHOP_TABLE, ds.SHOP_MEASURES), os.path.join(output, "summary"))
    from sparkmart.plans.profiling.jobs import SHOP_CORRELATION_FEATURES

    write_report(
        prof.target_correlations(featured, ds.SHOP_LABEL, SHOP_CORRELATION_FEATURES), os.path.join(output, "correlations")
    )
    write_report(prof.histogram(shops, ds.SHOP_TABLE, ds.SHOP_MEASURES), os.path.join(output, "histograms"))
    train, test = _sides(spark, root, cfg)
    r2, fitted = shop_revenue_models(spark, train, test, cfg)
    write_report(r2, os.path.join(output, "model_r2"))
    forest = fitted[FOREST]
    write_report(ml.feature_importance(spark, forest, ds.SHOP_FEATURES), os.path.join(output, "importances"))
    write_report(ml.sensitivity_sweep(forest, test, MARKETING, SWEEP_STEPS), os.path.join(output, "marketing_curve"))
    write_report(
        ml.predict(forest, sample_shop(spark)).select(F.col(ml.PREDICTION_COL).alias("predicted_revenue")),
        os.path.join(output, "sample_prediction"),
    )
    return r2
