"""Cutting lineage in shared storage, and places of rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparkmart.session import shared_dir


def staged(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and kept in the cluster's checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """A column name like `name` that df does not use."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def with_place(df: DataFrame, order: Column, name: str) -> DataFrame:
    """Add each row's place (0, 1, ...) in a global order, without sorting all rows in one task.

    Rows are range-partitioned and sorted within partitions; only the row count of each partition
    is summed up in one place.
    """
    row = F.monotonically_increasing_id()
    laid = staged(df.repartitionByRange(order).sortWithinPartitions(order))
    laid = laid.withColumn("_part", F.shiftright(row, 33)).withColumn("_row", row.bitwiseAND(F.lit((1 << 33) - 1)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = laid.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    return laid.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_row")).drop("_part", "_row", "_offset")
