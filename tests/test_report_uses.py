"""Report reruns, restock alerts, return on ad spend and value bins, on rows made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.operators.profiling import describe_numeric, histogram
from sparkmart.plans.sales import restock_alerts
from sparkmart.sources import write_report


def test_rerun_replaces_everything_of_its_run(spark, scratch):
    path = f"{scratch}/rerun"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "data_source string, n int")
    for day in ("2024-07-01", "2024-06-24"):
        write_report(rows, path, run_key={"as_of": day}, partition_by=["data_source"])
    write_report(rows.where("n = 1"), path, run_key={"as_of": "2024-07-01"}, partition_by=["data_source"])
    found = {(str(r.as_of), r.data_source) for r in spark.read.parquet(path).collect()}
    assert found == {("2024-07-01", "a"), ("2024-06-24", "a"), ("2024-06-24", "b")}


def test_rerun_without_rows_leaves_none(spark, scratch):
    path = f"{scratch}/rerun_empty"
    rows = spark.range(3)
    write_report(rows, path, run_key={"as_of": "2024-07-01"})
    write_report(rows.where("id < 0"), path, run_key={"as_of": "2024-07-01"})
    assert spark.read.parquet(path).count() == 0


def test_restock_alerts_from_current_stock(spark):
    day = dt.date(2024, 6, 28)
    sales = spark.createDataFrame([(i, day, 80, 1.0) for i in (1, 2, 3)] + [(4, dt.date(2024, 7, 2), 80, 1.0)],
                                  "item_variation_id long, order_purchased_on date, item_quantity_4er int, shipping_probability double")
    products = spark.createDataFrame([(i, i * 10) for i in (1, 2, 3, 4)], "item_variation_id long, master_id long")
    stock = spark.createDataFrame([(10, day, 0), (10, dt.date(2024, 6, 1), 900), (20, day, 30), (30, day, 500), (40, day, 0)],
                                  "master_id long, inventory_date date, daily_total_quantity int")
    found = {r.master_id: r.weeks_left for r in restock_alerts(sales, products, stock, "2024-07-01").collect()}
    assert found == {10: 0.0, 20: 3.0}


def test_values_lie_between_the_edges_of_their_bin(spark):
    df = spark.range(0, 101).select((F.lit(1.8) + F.col("id") / 10).alias("x"), F.lit(None).cast("double").alias("none"))
    values = sorted(r.x for r in df.collect())
    for r in histogram(df, "t", ["x"]).collect():
        assert r["count"] == sum(r.lower <= v < r.upper or (r.bin == 100 and v >= r.upper) for v in values)
    assert {r.column_name: r["count"] for r in describe_numeric(df, "t", ["x", "none"]).collect()} == {"x": 101, "none": 0}
