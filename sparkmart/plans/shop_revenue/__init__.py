"""Shop revenue regressors, importances, what-if curve and scoring."""

from sparkmart.plans.shop_revenue.jobs import (
    SAMPLE_SHOP,
    SWEEP_STEPS,
    ShopModelConfig,
    estimators,
    fit_forest,
    model_rows,
    run_shop_feature_importance,
    run_shop_marketing_sweep,
    run_shop_revenue_linear_fit,
    run_shop_revenue_models,
    run_shop_sample_prediction,
    run_shop_test_predictions,
    shop_revenue_models,
    shop_revenue_pipeline,
)

__all__ = [
    "SAMPLE_SHOP",
    "SWEEP_STEPS",
    "ShopModelConfig",
    "estimators",
    "fit_forest",
    "model_rows",
    "run_shop_feature_importance",
    "run_shop_marketing_sweep",
    "run_shop_revenue_linear_fit",
    "run_shop_revenue_models",
    "run_shop_sample_prediction",
    "run_shop_test_predictions",
    "shop_revenue_models",
    "shop_revenue_pipeline",
]
