"""Profiling and feature preparation of the shop and housing tables."""

from sparkmart.plans.profiling.jobs import (
    SHOP_CORRELATION_FEATURES,
    run_correlation_matrix,
    run_describe_numeric,
    run_drop_missing_housing,
    run_first_shop_days,
    run_histogram,
    run_housing_features,
    run_ocean_proximity_values,
    run_profile_columns,
    run_shop_csv_load,
    run_shop_features,
    run_target_correlations,
    run_train_test_split,
)

__all__ = [
    "SHOP_CORRELATION_FEATURES",
    "run_correlation_matrix",
    "run_describe_numeric",
    "run_drop_missing_housing",
    "run_first_shop_days",
    "run_histogram",
    "run_housing_features",
    "run_ocean_proximity_values",
    "run_profile_columns",
    "run_shop_csv_load",
    "run_shop_features",
    "run_target_correlations",
    "run_train_test_split",
]
