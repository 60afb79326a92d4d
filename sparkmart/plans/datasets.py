"""The two regression inputs - shop days and housing blocks - and their prepared forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators.features import drop_missing, housing_features, one_hot, shop_features
from sparkmart.sources.tables import HOUSING_BLOCKS_SCHEMA, SHOP_DAYS_SCHEMA, scan_with_schema

SHOP_TABLE = "shop_days"
HOUSING_TABLE = "housing_blocks"

# Numeric measures profiled per table (ids excluded).
SHOP_MEASURES = (
    "Number_of_Customers_Per_Day",
    "Average_Order_Value",
    "Operating_Hours_Per_Day",
    "Number_of_Employees",
    "Marketing_Spend_Per_Day",
    "Location_Foot_Traffic",
    "Daily_Revenue",
)
HOUSING_MEASURES = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "median_house_value",
)

# Model inputs. Profit is derived from the label and is never a feature.
SHOP_FEATURES = (
    "Number_of_Customers_Per_Day",
    "Average_Order_Value",
    "Marketing_Spend_Per_Day",
    "Location_Foot_Traffic",
    "Conversion_Rate",
)
SHOP_LABEL = "Daily_Revenue"
SHOP_TEST_FRACTION = 0.2

HOUSING_FEATURES = (
    "longitude",
    "latitude",
    "median_income",
    "ocean_proximity_INLAND",
    "housing_median_age_log",
    "bedrooms_per_room",
    "rooms_per_household",
)
# Ocean proximities with an indicator; any other has 0 in all of them.
OCEAN_INDICATORS = ("INLAND", "ISLAND", "NEAR BAY", "NEAR OCEAN")
HOUSING_LABEL = "median_house_value_log"
HOUSING_TEST_FRACTION = 0.3
SPLIT_SEED = 42


def load_shop_days(spark: SparkSession, root: str | None) -> DataFrame:
    return scan_with_schema(spark, root, SHOP_TABLE, SHOP_DAYS_SCHEMA)


def load_housing(spark: SparkSession, root: str | None) -> DataFrame:
    return scan_with_schema(spark, root, HOUSING_TABLE, HOUSING_BLOCKS_SCHEMA)


def encode_housing(clean: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Ocean proximity as indicators: the same four on any table, or those of a model's training
    ``categories``, the first in sort order dropped."""
    if categories is None:
        return one_hot(clean, "ocean_proximity", OCEAN_INDICATORS, drop_first=False)
    return one_hot(clean, "ocean_proximity", categories, drop_first=True)


def prepared_housing(raw: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Cleaned, encoded housing rows with the derived features."""
    return housing_features(encode_housing(drop_missing(raw), categories))


def prepared_shops(raw: DataFrame) -> DataFrame:
    return shop_features(raw)
