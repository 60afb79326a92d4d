"""House price forest: training, evaluation, persistence and batch scoring."""

from sparkmart.plans.house_prices.jobs import (
    HouseModelConfig,
    fit_house_model,
    house_price_pipeline,
    load_house_model,
    model_rows,
    r2_by_side,
    run_house_price_batch_scoring,
    run_house_price_feature_importance,
    run_house_price_model,
    run_house_price_model_roundtrip,
    save_house_model,
    score_houses,
)

__all__ = [
    "HouseModelConfig",
    "fit_house_model",
    "house_price_pipeline",
    "load_house_model",
    "model_rows",
    "r2_by_side",
    "run_house_price_batch_scoring",
    "run_house_price_feature_importance",
    "run_house_price_model",
    "run_house_price_model_roundtrip",
    "save_house_model",
    "score_houses",
]
