"""Waiting times of order lines, on rows made up for the tests and on the tables."""

from __future__ import annotations

import datetime as dt
import os
import random

from oracle import duck_rows, spark_rows
from sparkmart.plans import fulfillment

T = dt.datetime


def test_open_lines_lower_the_share_shipped(spark):
    """Four lines of one vendor: sent after 1 day, twice after 3 days, and one that has waited for 2."""
    lines = [(i, i, T(2024, 6, 24 + (i == 4) * 3), "ordr", "SHIPD", None) for i in range(1, 5)] + [(9, 9, T(2024, 6, 3), "quot", "SHIPD", None)]
    orders = spark.createDataFrame(lines, "ordr_id bigint, ordr_item_id bigint, sale_date timestamp_ntz, ordr_type_id string, ordr_item_status_id string, fulfillment_vendor_id bigint")
    sent = [(1, 1, T(2024, 6, 25, 9)), (2, 2, T(2024, 6, 27)), (2, 2, T(2024, 6, 28)), (3, 3, T(2024, 6, 27)), (4, 4, T(2024, 7, 2)), (4, 4, None)]
    shipments = spark.createDataFrame(sent, "ordr_id bigint, ordr_item_id bigint, shipment_date timestamp_ntz")
    found = fulfillment.days_to_ship_survival(orders, shipments, "2024-07-01").orderBy("days").collect()
    assert [(r.days, r.at_risk, r.shipped, round(r.shipped_share, 9)) for r in found] == [(1, 4, 1, 0.25), (3, 2, 2, 1.0)]


WINDOWS = """
WITH lines AS (SELECT DISTINCT * FROM ordr_shipment_item WHERE shipment_date IS NOT NULL),
days AS (SELECT fulfillment_vendor_id AS vendor, shipment_date::DATE AS day,
  CASE WHEN shipment_date >= create_date THEN 1 ELSE -1 END * (SELECT count(*) FROM range(0, abs(shipment_date::DATE - create_date::DATE)) r(n)
    WHERE isodow(least(create_date, shipment_date)::DATE + n::INT) <= 5) AS days
  FROM lines LEFT JOIN ordr_item USING (ordr_item_id))
SELECT vendor, (day + k::INT)::DATE, count(*), sum(days) / count(*) FROM days, range(7) w(k) GROUP BY 1, 2"""


def test_stream_takes_in_lines_whenever_they_arrive(spark, sf0001, scratch):
    """Lines arrive in random portions, some twice; between two runs more files land. The result is that of all lines."""
    table = spark.read.parquet(f"{sf0001}/ordr_shipment_item.parquet")
    lines = table.toPandas()
    root, path = os.path.join(scratch, "arriving"), os.path.join(scratch, "stream")
    landing = os.path.join(root, "ordr_shipment_item.parquet")
    spark.read.parquet(f"{sf0001}/ordr_item.parquet").write.parquet(f"{root}/ordr_item.parquet")
    order = list(range(len(lines)))
    random.Random(5).shuffle(order)
    cuts = [0, 50, 400, 401, len(lines)]
    for k in range(4):
        rows = lines.iloc[order[max(0, cuts[k] - 30) : cuts[k + 1]]]
        spark.createDataFrame(rows, table.schema).coalesce(1).write.mode("append").parquet(landing)
        if k in (1, 3):
            found = fulfillment.run_fulfillment_stream(spark, root, path, files_at_once=1)
    want = {(v, d): (n, round(m, 9)) for v, d, n, m in duck_rows(sf0001, WINDOWS)[1]}
    assert {(v, d): (n, round(m, 9)) for v, d, n, m in spark_rows(found)[1]} == want
    again = fulfillment.run_fulfillment_stream(spark, root, path)
    assert {(v, d): (n, round(m, 9)) for v, d, n, m in spark_rows(again)[1]} == want
