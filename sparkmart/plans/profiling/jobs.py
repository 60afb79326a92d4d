"""Data profiling and feature preparation of the shop and housing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.operators import profiling as prof
from sparkmart.operators.features import assign_split, drop_missing, shop_features
from sparkmart.operators.relational import head_rows
from sparkmart.plans import datasets as ds
from sparkmart.sources import checked_csv, scan_table, write_report
from sparkmart.sources.tables import SHOP_DAYS_SCHEMA


def run_profile_columns(spark: SparkSession, root) -> DataFrame:
    return prof.profile_columns(ds.load_shop_days(spark, root), ds.SHOP_TABLE).unionByName(
        prof.profile_columns(ds.load_housing(spark, root), ds.HOUSING_TABLE)
    )


def run_describe_numeric(spark: SparkSession, root) -> DataFrame:
    shops, housing = ds.load_shop_days(spark, root), ds.load_housing(spark, root)
    return prof.describe_tables([(ds.SHOP_TABLE, shops, ds.SHOP_MEASURES), (ds.HOUSING_TABLE, housing, ds.HOUSING_MEASURES)])


def run_histogram(spark: SparkSession, root, bins: int = 100) -> DataFrame:
    return prof.histogram(ds.load_shop_days(spark, root), ds.SHOP_TABLE, ds.SHOP_MEASURES, bins).unionByName(
        prof.histogram(ds.load_housing(spark, root), ds.HOUSING_TABLE, ds.HOUSING_MEASURES, bins)
    )


def run_shop_features(spark: SparkSession, root) -> DataFrame:
    return shop_features(ds.load_shop_days(spark, root))


SHOP_CORRELATION_FEATURES = (
    "Number_of_Customers_Per_Day",
    "Average_Order_Value",
    "Operating_Hours_Per_Day",
    "Number_of_Employees",
    "Marketing_Spend_Per_Day",
    "Location_Foot_Traffic",
    "Labor_Spend_Per_Day",
    "Profit_Per_Day",
    "Conversion_Rate",
)


def run_target_correlations(spark: SparkSession, root) -> DataFrame:
    return prof.target_correlations(
        shop_features(ds.load_shop_days(spark, root)), ds.SHOP_LABEL, SHOP_CORRELATION_FEATURES
    )


def run_drop_missing_housing(spark: SparkSession, root) -> DataFrame:
    return drop_missing(ds.load_housing(spark, root))


def run_ocean_proximity_values(spark: SparkSession, root) -> DataFrame:
    return drop_missing(ds.load_housing(spark, root)).select("ocean_proximity").distinct()


def run_housing_features(spark: SparkSession, root) -> DataFrame:
    """Every cleaned housing row with ocean proximity as indicators and the derived features."""
    return ds.prepared_housing(ds.load_housing(spark, root))


def run_correlation_matrix(spark: SparkSession, root) -> DataFrame:
    prepared = ds.prepared_housing(ds.load_housing(spark, root))
    cols = [c for c in prepared.columns if c not in ("block_id",)]
    return prof.correlation_matrix(prepared, cols)


def run_train_test_split(spark: SparkSession, root) -> DataFrame:
    """Side of every shop day (20% test) and housing block (30% test)."""
    shops = assign_split(ds.load_shop_days(spark, root), ds.SHOP_TABLE, "shop_day_id", ds.SHOP_TEST_FRACTION, ds.SPLIT_SEED)
    houses = assign_split(ds.load_housing(spark, root), ds.HOUSING_TABLE, "block_id", ds.HOUSING_TEST_FRACTION, ds.SPLIT_SEED)
    return shops.select(
        F.lit(ds.SHOP_TABLE).alias("table_name"), F.col("shop_day_id").alias("row_id"), "side"
    ).unionByName(houses.select(F.lit(ds.HOUSING_TABLE).alias("table_name"), F.col("block_id").alias("row_id"), "side"))


def run_shop_csv_load(spark: SparkSession, root, quarantine: str | None = None) -> DataFrame:
    """Typed shop days of a delivered CSV, with the problem of each malformed line. With ``quarantine``,
    those lines are also written there with their text."""
    loaded = checked_csv(scan_table(spark, root, "shop_csv_lines"), T.StructType(SHOP_DAYS_SCHEMA.fields[1:]))
    if quarantine:
        write_report(loaded.where("problem is not null").select("line_id", "line", "problem"), quarantine)
    return loaded.drop("line")


def run_first_shop_days(spark: SparkSession, root, n: int = 5) -> DataFrame:
    """The first shop days in id order, to look at the data before working on it."""
    return head_rows(ds.load_shop_days(spark, root), ["shop_day_id"], n)
