"""Integer means, exact percentages and clamping."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sparkmart.functions import clamp_min, percent_2dp, truncated_avg


def test_truncated_avg_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -3), (2, -4), (3, None)], "g int, x int")
    got = {r.g: r.m for r in df.groupBy("g").agg(truncated_avg("x").alias("m")).collect()}
    assert got == {1: 1, 2: -3, 3: None}


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 16), (45, 45)], "p long, w long")
    got = [r[0] for r in df.select(percent_2dp("p", "w")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00"), Decimal("6.25"), Decimal("100.00")]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(-3,), (0,), (5,), (None,)], "x int")
    assert [r[0] for r in df.select(clamp_min(F.col("x"), 0)).collect()] == [0, 0, 5, None]
