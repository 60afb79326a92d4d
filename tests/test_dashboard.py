"""Dimension views and the date-bounded extract on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from sparkmart.plans import dashboard


def test_customer_dimension_nulls_and_gender(spark):
    customers = spark.createDataFrame(
        [(1, 10, "Ana", None, "F", dt.date(2022, 1, 1)), (2, 11, "Bo", "Li", "X", None), (3, 12, "Cy", "Do", "M", None)],
        "CustomerKey long, GeographyKey long, FirstName string, LastName string, gender string, datefirstpurchase date",
    )
    geography = spark.createDataFrame([(10, "Oslo"), (11, "Lima")], "GeographyKey long, City string")
    rows = {r.CustomerKey: r for r in dashboard.customer_dimension(customers, geography).collect()}
    assert rows[1].FullName is None and rows[1].Gender == "Female" and rows[1].City == "Oslo"
    assert rows[2].FullName == "Bo Li" and rows[2].Gender is None
    assert rows[3].Gender == "Male" and rows[3].City is None


def test_date_dimension_labels(spark):
    dates = spark.createDataFrame(
        [(20230315, "Wednesday", "March", 3, 1, 2023)],
        "DateKey int, EnglishDayNameOfWeek string, EnglishMonthName string, MonthNumberOfYear int, CalendarQuarter int, CalendarYear int",
    )
    r = dashboard.date_dimension(dates).first()
    assert (r.MonthShort, r.Month_Year) == ("Mar", "3 - 2023")


def test_extract_bounds_and_single_key_copies(spark):
    fact = spark.createDataFrame(
        [
            (1, 7, 20221231, dt.datetime(2024, 12, 31, 0, 0)),
            (1, 7, 20241231, dt.datetime(2024, 12, 31, 12, 0)),
            (1, 7, 20211231, dt.datetime(2021, 12, 31, 0, 0)),
            (2, 8, 20220101, dt.datetime(2022, 1, 1, 0, 0)),
        ],
        "CustomerKey long, ProductKey long, OrderDateKey int, OrderDate timestamp_ntz",
    )
    customers = spark.createDataFrame([(1, "Ana")], "CustomerKey long, FullName string")
    products = spark.createDataFrame([(7, "Bar")], "ProductKey long, EnglishProductName string")
    dates = spark.createDataFrame([(20221231, "Dec")], "DateKey int, MonthShort string")
    out = dashboard.dashboard_extract(fact, customers, products, dates)
    assert out.columns.count("CustomerKey") == 1 and out.columns.count("ProductKey") == 1
    rows = sorted((r.CustomerKey, r.FullName, r.EnglishProductName, r.MonthShort) for r in out.collect())
    assert rows == [(1, "Ana", "Bar", "Dec"), (2, None, None, None)]
