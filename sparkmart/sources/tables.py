"""Reading the commerce tables.

A *root* is a folder that holds one Parquet table per name (``<root>/<name>.parquet``, a file or a
directory of part files). With ``root=None`` the name is looked up in the session catalog, which
also accepts two- and three-part names such as ``reporting.dim_products``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Lazy scan of one table; filters and projections applied later reach the Parquet reader."""
    if root is None:
        return spark.table(name)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, root: str | None, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: scan_table(spark, root, name) for name in names}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header row. A declared schema avoids the extra inference pass over the data;
    without one, types are inferred."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


# A cell: in double quotes, where it may hold commas, or without any at its start.
_CELL = r'( *"[^"]*" *|(?! *")[^,]*)'
_NUMBERS = {"int": r"-?[0-9]+", "bigint": r"-?[0-9]+", "double": r"-?[0-9]+(\.[0-9]+)?"}


def checked_csv(lines: DataFrame, schema: T.StructType, line: str = "line") -> DataFrame:
    """Typed columns of CSV records, one per row of ``lines``, and what is wrong with each: ``problem``.

    Header and blank lines are left out. Spaces around a value do not count, and an empty cell is NULL.
    ``problem`` is 'cells' for an open quote or a wrong number of cells, else the first column whose cell is
    not a plain number of its type, else NULL. A row with a problem has NULL in all columns of ``schema``;
    the other columns of ``lines``, the text included, stay.
    """
    record, header = rf"\A{','.join([_CELL] * len(schema))}\z", ",".join(schema.names)
    kept = lines.where((F.trim(line) != "") & (F.col(line) != header))
    cells = [F.nullif(F.trim(F.regexp_replace(F.trim(F.regexp_extract(line, record, i + 1)), '^"(.*)"$', "$1")), F.lit("")) for i in range(len(schema))]
    kept = kept.withColumn("_cells", F.when(F.col(line).rlike(record), F.array(*cells)))
    values, problem = {}, F.when(F.col("_cells").isNull(), "cells")
    for i, field in enumerate(schema):
        kind, cell = field.dataType.simpleString(), F.col("_cells")[i]
        value = F.when(cell.rlike(rf"\A{_NUMBERS[kind]}\z"), cell.try_cast(kind))
        value = values[field.name] = F.when(F.abs(value.cast("double")) < float("inf"), value)
        problem = problem.when(cell.isNotNull() & value.isNull(), field.name)
    kept = kept.withColumn("problem", problem)
    return kept.select(*lines.columns, *[F.when(F.col("problem").isNull(), v).alias(n) for n, v in values.items()], "problem")


def inline_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A small literal table, such as one what-if row to score."""
    return spark.createDataFrame(list(rows), schema=schema)


# Declared schemas of the two regression inputs; the jobs read them with these, not by inference.
SHOP_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("shop_day_id", T.LongType()),
        T.StructField("Number_of_Customers_Per_Day", T.IntegerType()),
        T.StructField("Average_Order_Value", T.DoubleType()),
        T.StructField("Operating_Hours_Per_Day", T.IntegerType()),
        T.StructField("Number_of_Employees", T.IntegerType()),
        T.StructField("Marketing_Spend_Per_Day", T.DoubleType()),
        T.StructField("Location_Foot_Traffic", T.IntegerType()),
        T.StructField("Daily_Revenue", T.DoubleType()),
    ]
)

HOUSING_BLOCKS_SCHEMA = T.StructType(
    [T.StructField("block_id", T.LongType())]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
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
    ]
    + [T.StructField("ocean_proximity", T.StringType())]
)


def scan_with_schema(spark: SparkSession, root: str | None, name: str, schema: T.StructType) -> DataFrame:
    """Scan a table and hold it to a declared schema: columns in declared order and type."""
    if root is None:
        df = spark.table(name)
    else:
        df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
