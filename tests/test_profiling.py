"""Profiles, histograms, correlations, features and the hash split."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from sparkmart.operators import profiling as prof
from sparkmart.operators.features import assign_split, one_hot, shop_features
from sparkmart.plans import profiling


def test_histogram_bins_and_closed_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,), (float("nan"),)], "v double")
    rows = prof.histogram(df, "t", ["v"], bins=2).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = prof.histogram(df, "t", ["v"]).collect()
    assert [(r.bin, r["count"]) for r in rows] == [(1, 2)]


def test_histogram_counts_sum_to_non_null_count(spark, sf001):
    hist = profiling.run_histogram(spark, sf001).groupBy("table_name", "column_name").agg(F.sum("count").alias("n"))
    desc = profiling.run_describe_numeric(spark, sf001).select("table_name", "column_name", "count")
    joined = hist.join(desc, ["table_name", "column_name"])
    assert joined.count() == 16
    assert joined.where(F.col("n") != F.col("count")).count() == 0


def test_profile_counts_add_up(spark, odd_dir):
    p = profiling.run_profile_columns(spark, odd_dir)
    assert p.where(F.col("non_null_count") + F.col("null_count") != F.col("row_count")).count() == 0
    assert p.where(F.col("null_count") > 0).count() > 0


def test_correlation_matrix_is_symmetric_with_unit_diagonal(spark, sf001):
    m = {(r.a, r.b): r.r for r in profiling.run_correlation_matrix(spark, sf001).collect()}
    names = {a for a, _ in m}
    assert len(m) == len(names) ** 2
    assert "ocean_proximity_INLAND" in names and "block_id" not in names
    for (a, b), r in m.items():
        assert m[(b, a)] == r
        if a == b:
            assert r == 1.0


def test_housing_columns_do_not_follow_the_data(spark, sf001, scratch):
    """The same columns with and without islands, in the rows and in their correlations."""
    root = os.path.join(scratch, "no_islands")
    blocks = spark.read.parquet(f"{sf001}/housing_blocks.parquet")
    blocks.where("ocean_proximity <> 'ISLAND'").write.mode("overwrite").parquet(f"{root}/housing_blocks.parquet")
    columns = profiling.run_housing_features(spark, sf001).columns
    assert len(columns) == 18 and profiling.run_housing_features(spark, root).columns == columns
    m = {(r.a, r.b): r.r for r in profiling.run_correlation_matrix(spark, root).collect()}
    assert m.keys() == {(a, b) for a in columns[1:] for b in columns[1:]}
    assert m["ocean_proximity_ISLAND", "latitude"] is None and m["ocean_proximity_NEAR_BAY", "latitude"] is not None


def test_correlation_matches_numpy_on_complete_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 2 * x + rng.normal(size=200)
    rows = [(float(a), float(b) if i % 10 else None, 1.0) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    m = {(r.a, r.b): r.r for r in prof.correlation_matrix(df, ["x", "y", "c"]).collect()}
    keep = [i for i in range(200) if i % 10]
    assert math.isclose(m[("x", "y")], np.corrcoef(x[keep], y[keep])[0, 1], rel_tol=1e-9)
    assert m[("x", "c")] is None and m[("c", "c")] is None


def test_shop_feature_example(spark):
    df = spark.createDataFrame(
        [(1, 200, 5.0, 10, 3, 100.0, 400, 1000.0), (2, 5, 5.0, 0, 1, 10.0, 400, 50.0)],
        "shop_day_id long, Number_of_Customers_Per_Day int, Average_Order_Value double, Operating_Hours_Per_Day int, "
        "Number_of_Employees int, Marketing_Spend_Per_Day double, Location_Foot_Traffic int, Daily_Revenue double",
    )
    rows = shop_features(df).orderBy("shop_day_id").collect()
    assert (rows[0].Labor_Spend_Per_Day, rows[0].Profit_Per_Day, rows[0].Conversion_Rate) == (240, 660.0, 0.05)
    assert rows[1].Conversion_Rate is None


def test_one_hot_drops_first_sorted_category(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "k string")
    out = one_hot(df, "k", ["c", "a", "b"])
    assert out.columns == ["k_b", "k_c"]
    assert [tuple(r) for r in out.collect()] == [(1, 0), (0, 0), (0, 1), (None, None)]


def test_split_is_stable_disjoint_and_sized(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    split = profiling.run_train_test_split(spark, root)
    again = profiling.run_train_test_split(spark, root).repartition(13)
    a = split.groupBy("table_name", "row_id").agg(F.collect_set("side").alias("s"))
    assert a.where(F.size("s") != 1).count() == 0
    diff = split.exceptAll(again).count() + again.exceptAll(split).count()
    assert diff == 0
    shares = {r.table_name: r.share for r in split.groupBy("table_name").agg(F.avg((F.col("side") == "test").cast("double")).alias("share")).collect()}
    assert abs(shares["shop_days"] - 0.2) <= 0.01 and abs(shares["housing_blocks"] - 0.3) <= 0.01


def test_split_depends_on_id_only(spark):
    df = spark.createDataFrame([(i,) for i in range(50)] * 2, "id long")
    out = assign_split(df, "t", "id", 0.5).groupBy("id").agg(F.countDistinct("side").alias("n"))
    assert out.where(F.col("n") != 1).count() == 0


def test_exact_quantiles_match_sorted_positions(spark):
    """Quantiles at q * (n - 1) with linear interpolation, as NumPy's default, on odd values: a
    value repeated on a third of the rows, repeats, NULLs, a key with one value, a key with two."""
    import random

    import numpy as np

    from sparkmart.operators.profiling import exact_quantiles

    rnd = random.Random(7)
    rows = [("hot", 5.0)] * 400 + [("hot", float(rnd.randint(-50, 50))) for _ in range(800)]
    rows += [("spread", rnd.uniform(-1e6, 1e6)) for _ in range(999)] + [("spread", None)] * 5
    rows += [("one", 3.5), ("two", 1.0), ("two", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        for ranges in (2, 8):
            found = exact_quantiles(df, "k", "v", probs, ranges).collect()
            got = {r.k: [r[f"q{i}"] for i in range(len(probs))] for r in found}
            assert set(got) == {"hot", "spread", "one", "two"}
            for key in got:
                values = np.array([v for k, v in rows if k == key and v is not None])
                want = np.percentile(values, [q * 100 for q in probs])
                assert np.allclose(got[key], want, rtol=1e-12, atol=1e-9), (ranges, key, got[key], want)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_exact_quantiles_agree_with_percentile_on_tables(spark, sf001, odd_dir):
    from sparkmart.operators.profiling import _long_values, exact_quantiles
    from sparkmart.plans import datasets as ds

    for root in (sf001, odd_dir):
        long = _long_values(ds.load_housing(spark, root), ds.HOUSING_MEASURES)
        probs = (0.25, 0.5, 0.75)
        one_pass = {r[0]: r[1] for r in long.groupBy("column_name").agg(F.percentile("value", list(probs))).collect()}
        spread = {r[0]: tuple(r[1:]) for r in exact_quantiles(long, "column_name", "value", probs).collect()}
        assert one_pass.keys() == spread.keys() and len(one_pass) == len(ds.HOUSING_MEASURES)
        for name in one_pass:
            assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) for a, b in zip(one_pass[name], spread[name]))
