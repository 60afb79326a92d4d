"""Regression model fitting, evaluation and scoring with pyspark.ml.

Training is distributed by MLlib (executors aggregate split statistics; the driver only holds the
fitted trees or coefficients). Evaluation, importances and what-if curves are returned as
DataFrames so they can be written like any other report.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES_COL = "features"
PREDICTION_COL = "prediction"


def linear(label: str) -> LinearRegression:
    """Ordinary least squares with intercept (no regularisation)."""
    return LinearRegression(featuresCol=FEATURES_COL, labelCol=label, solver="normal", regParam=0.0, elasticNetParam=0.0)


def decision_tree(label: str, seed: int = 42, max_depth: int = 10, max_bins: int = 32) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol=FEATURES_COL, labelCol=label, maxDepth=max_depth, maxBins=max_bins, seed=seed)


def random_forest(
    label: str, seed: int = 42, trees: int = 100, max_depth: int = 10, max_bins: int = 32
) -> RandomForestRegressor:
    """Bagged trees on all features at each split (the regression default of the usual
    single-machine forests)."""
    return RandomForestRegressor(
        featuresCol=FEATURES_COL,
        labelCol=label,
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        seed=seed,
    )


def boosted(
    label: str, seed: int = 42, rounds: int = 100, max_depth: int = 3, step: float = 0.1, checkpoint: bool = False
) -> GBTRegressor:
    """Gradient-boosted trees on squared error. With ``checkpoint``, lineage is cut every ten
    rounds in the session's checkpoint folder, so a lost executor recomputes at most ten rounds.

    Rows find their node by walking the small tree of the round. Keeping the node of each row instead gives the
    same trees, but stores a new copy of all of them at every level."""
    return GBTRegressor(
        featuresCol=FEATURES_COL,
        labelCol=label,
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=step,
        lossType="squared",
        seed=seed,
        cacheNodeIds=False,
        checkpointInterval=10 if checkpoint else -1,
    )


def boosted_deep(label: str, seed: int = 42, rounds: int = 100, checkpoint: bool = False) -> GBTRegressor:
    """A deeper, faster-learning boosted preset (depth 6, step 0.3)."""
    return boosted(label, seed, rounds, max_depth=6, step=0.3, checkpoint=checkpoint)


def fit(train: DataFrame, features: Sequence[str], estimator) -> PipelineModel:
    """Assemble ``features`` into a vector and fit ``estimator``; rows must have no NULLs there."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="error")
    return Pipeline(stages=[assembler, estimator]).fit(train)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).drop(FEATURES_COL)


def r2_score(scored: DataFrame, label: str, prediction: str = PREDICTION_COL) -> DataFrame:
    """One row with r2 = 1 - SSE / SST over the scored rows (SST about their own mean)."""
    y = F.col(label)
    err = y - F.col(prediction)
    return scored.agg(
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(y) * F.count(y))).alias("r2")
    )


def feature_importance(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """(feature, importance) of a fitted tree ensemble; importances are >= 0 and sum to 1."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(f, float(v)) for f, v in zip(features, importances)], "feature string, importance double"
    )


def linear_coefficients(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [
        (f, float(c)) for f, c in zip(features, lr.coefficients.toArray().tolist())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def sensitivity_sweep(
    model: PipelineModel, df: DataFrame, feature: str, steps: Sequence[int], step_divisor: int = 20
) -> DataFrame:
    """Percent change in mean prediction when ``feature`` is scaled by 1 + k / step_divisor.

    Each row is expanded to one copy per step with ``explode`` (no join), scored in one
    ``transform`` and averaged per step with a map-side partial aggregate. The per-step means
    (one row per step) are then gathered into a single row to read the baseline, the step
    k = 0, so its change is exactly 0.
    """
    ks = F.array(*[F.lit(int(k)) for k in steps])
    expanded = df.select("*", F.explode(ks).alias("_k")).withColumn(
        feature, F.col(feature) * (F.lit(1.0) + F.col("_k") / F.lit(float(step_divisor)))
    )
    means = predict(model, expanded).groupBy("_k").agg(F.avg(PREDICTION_COL).alias("_mean"))
    curve = means.agg(
        F.collect_list(F.struct("_k", "_mean")).alias("_steps"),
        F.max(F.when(F.col("_k") == 0, F.col("_mean"))).alias("_base"),
    )
    return curve.select("_base", F.inline("_steps")).select(
        (F.col("_k") * F.lit(100 // step_divisor)).cast("int").alias("marketing_change_pct"),
        (F.lit(100.0) * (F.col("_mean") - F.col("_base")) / F.col("_base")).alias("revenue_change_pct"),
    )


def persist_for_training(df: DataFrame, row_id: str, partition_rows: int = 100_000, least: int = 8) -> DataFrame:
    """Training rows, laid out by a hash of their id and kept (in memory, spilling to disk), since every
    tree level reads them.

    Bagging draws its samples partition by partition. The number of partitions follows from that of the rows
    alone, about ``partition_rows`` in each, and each has a fixed order. So the same rows and seed give the
    same trees whatever files or machines they come from.
    """
    partitions = max(least, -(-df.count() // partition_rows))
    order = [row_id, *(c for c in df.columns if c != row_id)]
    return df.repartition(partitions, row_id).sortWithinPartitions(*order).persist(StorageLevel.MEMORY_AND_DISK)


def fit_many(
    train: DataFrame, features: Sequence[str], estimators: dict[str, object], parallelism: int | None = None
) -> dict[str, PipelineModel]:
    """Fit several estimators on the same rows at the same time.

    Each fit submits its own Spark jobs from its own thread, so the fits share the free task slots
    instead of waiting for each other (as the ``parallelism`` setting of MLlib's model tuning
    does). ``train`` should be persisted; every fit reads it.
    """
    names = list(estimators)
    with ThreadPoolExecutor(max_workers=parallelism or len(names)) as pool:
        target = inheritable_thread_target(train.sparkSession)(fit)
        running = {n: pool.submit(target, train, features, estimators[n]) for n in names}
        return {n: running[n].result() for n in names}


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
