"""Feature preparation for the regression jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions import safe_divide


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows with no NULL (or NaN) in any column, unchanged; repeated rows kept."""
    return df.na.drop(how="any")


def category_values(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a categorical column (a handful of rows reach the
    driver, bounded by the column's cardinality)."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def one_hot(df: DataFrame, col: str, categories: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Replace ``col`` by ``<col>_<value>`` 0/1 indicators (blanks of a value as underscores), one per
    category in sorted order, the first dropped when ``drop_first``. A NULL category gives NULL indicators; a value outside
    ``categories`` gives all zeros."""
    cats = sorted(categories)
    if drop_first:
        cats = cats[1:]
    c = F.col(col)
    dummies = [F.when(c.isNull(), F.lit(None)).otherwise((c == F.lit(v)).cast("int")).alias(f"{col}_{v.replace(' ', '_')}") for v in cats]
    return df.select(*[x for x in df.columns if x != col], *dummies)


def shop_features(df: DataFrame, cost_per_employee: int = 80) -> DataFrame:
    """Labour cost, profit and conversion rate of each shop day (NULL operands or a zero divisor
    give NULL)."""
    labour = (F.lit(cost_per_employee) * F.col("Number_of_Employees")).cast("int")
    return df.select(
        "*",
        labour.alias("Labor_Spend_Per_Day"),
        (F.col("Daily_Revenue") - labour - F.col("Marketing_Spend_Per_Day")).alias("Profit_Per_Day"),
        safe_divide(
            F.col("Number_of_Customers_Per_Day").cast("double"),
            (F.col("Operating_Hours_Per_Day") * F.col("Location_Foot_Traffic")).cast("double"),
        ).alias("Conversion_Rate"),
    )


def housing_features(df: DataFrame) -> DataFrame:
    """Log value and age, bedrooms per room and rooms per household (zero divisor gives NULL)."""
    return df.select(
        "*",
        F.log1p(F.col("median_house_value")).alias("median_house_value_log"),
        F.log1p(F.col("housing_median_age")).alias("housing_median_age_log"),
        safe_divide(F.col("total_bedrooms"), F.col("total_rooms")).alias("bedrooms_per_room"),
        safe_divide(F.col("total_rooms"), F.col("households")).alias("rooms_per_household"),
    )


def split_bucket(seed: int, table_name: str, row_id: Column) -> Column:
    """A value in [0, 10000) fixed by (seed, table, row id): the first 32 bits of the MD5 of
    'seed:table:id'. It does not depend on partitioning, row order or reruns."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(table_name), row_id.cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(10000))


def assign_split(df: DataFrame, table_name: str, id_col: str, test_fraction: float, seed: int = 42) -> DataFrame:
    """Adds ``side`` = 'test' for a ``test_fraction`` share of row ids, else 'train'."""
    cut = int(round(test_fraction * 10000))
    bucket = split_bucket(seed, table_name, F.col(id_col))
    return df.withColumn("side", F.when(bucket < F.lit(cut), F.lit("test")).otherwise(F.lit("train")))


def non_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose listed columns are all present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & x.isNotNull() & ~F.isnan(x)
        else:
            cond = cond & x.isNotNull()
    return df.where(cond)
