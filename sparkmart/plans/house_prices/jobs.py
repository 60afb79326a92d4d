"""House price model: a 100-tree forest on log house value from seven prepared features, its
R2 on both sides of the split, feature importances, a saved model and batch scoring of raw rows.

Training rows are the cleaned housing blocks (no missing value in any column), one-hot encoded
on ocean proximity, with the derived features, split 70/30 by a hash of the block id. The saved
model is a folder with the fitted PipelineModel and the training categories of ocean proximity,
so raw rows are encoded for scoring exactly as the training rows were.
"""

from __future__ import annotations

import os
import uuid
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import models as ml
from sparkmart.operators import profiling as prof
from sparkmart.operators.features import assign_split, category_values, drop_missing, housing_features, non_null_rows
from sparkmart.plans import datasets as ds
from sparkmart.session import passing_dir, shared_dir
from sparkmart.sources import write_report


@dataclass(frozen=True)
class HouseModelConfig:
    seed: int = ds.SPLIT_SEED
    test_fraction: float = ds.HOUSING_TEST_FRACTION
    trees: int = 100
    tree_depth: int = 8
    partition_rows: int = 100_000  # training rows in a partition


def model_rows(spark: SparkSession, root, cfg: HouseModelConfig = HouseModelConfig()) -> tuple[DataFrame, list[str]]:
    """Prepared rows with the seven features and the label present, with side; and the training
    categories of ocean proximity."""
    clean = drop_missing(ds.load_housing(spark, root))
    cats = category_values(clean, "ocean_proximity")
    prepared = ds.prepared_housing(clean, cats)
    rows = non_null_rows(prepared, [*ds.HOUSING_FEATURES, ds.HOUSING_LABEL])
    return assign_split(rows, ds.HOUSING_TABLE, "block_id", cfg.test_fraction, cfg.seed), cats


def fit_house_model(train: DataFrame, cfg: HouseModelConfig = HouseModelConfig()):
    cached = ml.persist_for_training(train, "block_id", cfg.partition_rows)
    model = ml.fit(cached, ds.HOUSING_FEATURES, ml.random_forest(ds.HOUSING_LABEL, cfg.seed, cfg.trees, cfg.tree_depth))
    cached.unpersist()
    return model


def save_house_model(spark: SparkSession, model, categories: list[str], path: str) -> str:
    ml.save_model(model, os.path.join(path, "model"))
    spark.createDataFrame([(c,) for c in categories], "ocean_proximity string").write.mode("overwrite").parquet(
        os.path.join(path, "categories")
    )
    return path


def load_house_model(spark: SparkSession, path: str):
    cats = [r[0] for r in spark.read.parquet(os.path.join(path, "categories")).collect()]
    return ml.load_model(os.path.join(path, "model")), sorted(cats)


def default_model_path(spark: SparkSession) -> str:
    """A fresh folder for this run's model under the session's shared folder."""
    return shared_dir(spark, "models", f"house_price_forest-{uuid.uuid4().hex[:12]}")


def _train_and_save(spark: SparkSession, root, model_path: str | None, cfg: HouseModelConfig = HouseModelConfig()):
    rows, cats = model_rows(spark, root, cfg)
    model = fit_house_model(rows.where(F.col("side") == "train"), cfg)
    path = save_house_model(spark, model, cats, model_path or default_model_path(spark))
    return rows, model, path


def _model_folder(spark: SparkSession, model_path: str | None):
    """The caller's folder, which stays, or a passing one."""
    return nullcontext(model_path) if model_path else passing_dir(spark, "house_price_forest")


def r2_by_side(scored: DataFrame) -> DataFrame:
    """r2 in log units per side: 1 - SSE / SST about each side's own mean."""
    y = F.col(ds.HOUSING_LABEL)
    err = y - F.col(ml.PREDICTION_COL)
    return scored.groupBy("side").agg(
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(y) * F.count(y))).alias("r2")
    )


def run_house_price_model(spark: SparkSession, root, model_path: str | None = None) -> DataFrame:
    """Train, save, and report r2 (log units) on the training and test sides."""
    rows, model, _ = _train_and_save(spark, root, model_path)
    return r2_by_side(ml.predict(model, rows))


def run_house_price_feature_importance(spark: SparkSession, root) -> DataFrame:
    rows, _ = model_rows(spark, root)
    model = fit_house_model(rows.where(F.col("side") == "train"))
    return ml.feature_importance(spark, model, ds.HOUSING_FEATURES)


def run_house_price_model_roundtrip(spark: SparkSession, root, model_path: str | None = None) -> DataFrame:
    """Predictions of the fitted and of the saved-and-reloaded model on the test rows. Without a
    ``model_path``, the saved model is removed once it is loaded."""
    with _model_folder(spark, model_path) as path:
        rows, model, _ = _train_and_save(spark, root, path)
        loaded, _ = load_house_model(spark, path)
    test = rows.where(F.col("side") == "test")
    first = ml.predict(model, test).withColumnRenamed(ml.PREDICTION_COL, "prediction_fitted")
    both = ml.predict(loaded, first)
    return both.select("block_id", "prediction_fitted", F.col(ml.PREDICTION_COL).alias("prediction_loaded"))


def score_houses(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Score raw housing rows with a saved model: encode with the training categories, derive the
    features, predict, and return the price (exp(prediction) - 1). Rows with a missing or
    non-numeric input of the seven features, or no ocean proximity, get a NULL price."""
    model, cats = load_house_model(spark, path)
    prepared = housing_features(ds.encode_housing(raw, cats))
    inputs = [*ds.HOUSING_FEATURES]
    usable = F.col("ocean_proximity_INLAND").isNotNull()
    for c in inputs:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    filled = prepared.select(
        "*",
        usable.alias("_usable"),
        *[F.when(usable, F.col(c)).otherwise(F.lit(0.0)).cast("double").alias(f"_in_{c}") for c in inputs],
    )
    # The model reads its own column names; swap in the guarded inputs under those names.
    guarded = filled.drop(*inputs).select(
        "*", *[F.col(f"_in_{c}").alias(c) for c in inputs]
    )
    scored = ml.predict(model, guarded)
    return scored.select(
        "block_id",
        F.when(F.col("_usable"), F.expm1(F.col(ml.PREDICTION_COL))).alias("predicted_value"),
    )


def run_house_price_batch_scoring(spark: SparkSession, root, model_path: str | None = None) -> DataFrame:
    """Train and save the model, then load it from its path and score every housing row. Without a
    ``model_path``, the saved model is removed once it is loaded."""
    with _model_folder(spark, model_path) as path:
        _train_and_save(spark, root, path)
        return score_houses(spark, ds.load_housing(spark, root), path)


def house_price_pipeline(
    spark: SparkSession, root, output: str, model_path: str | None = None, cfg: HouseModelConfig = HouseModelConfig()
) -> DataFrame:
    """The whole housing study, written under ``output``: column profile, histograms and
    correlations of the prepared rows, train and test r2, importances, and the saved model."""
    raw = ds.load_housing(spark, root)
    write_report(prof.profile_columns(raw, ds.HOUSING_TABLE), os.path.join(output, "profile"))
    write_report(prof.histogram(raw, ds.HOUSING_TABLE, ds.HOUSING_MEASURES), os.path.join(output, "histograms"))
    rows, model, path = _train_and_save(spark, root, model_path or os.path.join(output, "model"), cfg)
    cols = [c for c in rows.columns if c not in ("block_id", "side")]
    write_report(prof.correlation_matrix(rows.drop("side"), cols), os.path.join(output, "correlations"))
    write_report(ml.feature_importance(spark, model, ds.HOUSING_FEATURES), os.path.join(output, "importances"))
    r2 = r2_by_side(ml.predict(model, rows))
    write_report(r2, os.path.join(output, "r2"))
    return r2
