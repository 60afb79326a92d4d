"""How long order lines wait for dispatch: a survival estimate, and rolling figures from a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import business_days, parse_as_of, ts_literal
from sparkmart.session import shared_dir
from sparkmart.sources import load_tables, scan_table

NOT_TO_SHIP = ("CNCL", "AWAIT", "APPR")


def days_to_ship_survival(order_items: DataFrame, shipment_items: DataFrame, as_of=None) -> DataFrame:
    """Chance that an order line has shipped within so many business days, per fulfilment vendor.

    Lines that still wait count as long as they have waited (product-limit estimator), so a vendor with many
    open lines does not look fast. Lines are counted per vendor and number of days first; what is at risk and
    the product over earlier days come from those few rows.
    """
    now = ts_literal(parse_as_of(as_of))
    lines = order_items.where((F.col("sale_date") < now) & (F.col("ordr_type_id") == "ordr") & ~F.col("ordr_item_status_id").isin(*NOT_TO_SHIP))
    sent = shipment_items.where(F.col("shipment_date") < now).groupBy("ordr_id", "ordr_item_id").agg(F.min("shipment_date").alias("dispatched"))
    waited = F.greatest(business_days("sale_date", F.coalesce("dispatched", now)), F.lit(0))
    per_day = lines.join(sent, ["ordr_id", "ordr_item_id"], "left").groupBy("fulfillment_vendor_id", waited.alias("days")).agg(
        F.count("*").alias("lines"), F.count("dispatched").alias("shipped")
    )
    vendor = Window.partitionBy("fulfillment_vendor_id")
    at_risk = F.sum("lines").over(vendor.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    still_waiting = F.product(1 - F.col("shipped") / F.col("at_risk")).over(vendor.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    out = per_day.withColumn("at_risk", at_risk).withColumn("shipped_share", 1 - still_waiting)
    return out.where("shipped > 0").select("fulfillment_vendor_id", "days", "at_risk", "shipped", "shipped_share")


def stream_shipping_days(shipment_items: DataFrame, order_items: DataFrame, path: str) -> None:
    """Take in all shipment lines that have arrived on the stream, and keep totals per vendor and dispatch day.

    Under `path`, `progress` remembers which lines were read, and `totals` gets one folder per portion with the
    new totals of the days it changed. A portion that is repeated after a failure writes the same folder
    again, so a restart with the same path neither loses nor repeats lines. There is no limit to how late a
    line may come, so the lines seen stay in the stream's state to recognise copies.
    """
    vendors = order_items.select("ordr_item_id", "fulfillment_vendor_id")
    lines = shipment_items.where("shipment_date is not null").dropDuplicates()
    daily = lines.join(vendors, "ordr_item_id", "left").groupBy("fulfillment_vendor_id", F.to_date("shipment_date").alias("day")).agg(
        F.count("*").alias("lines"), F.sum(business_days("create_date", "shipment_date")).alias("days")
    )

    def keep(changed: DataFrame, portion: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/totals/portion={portion}")

    stream = daily.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{path}/progress")
    stream.trigger(availableNow=True).start().awaitTermination()


def rolling_shipping_times(totals: DataFrame, days: int = 7) -> DataFrame:
    """Shipped lines and mean business days per vendor in every window of `days` days, from the totals that
    `stream_shipping_days` keeps."""
    newest = totals.groupBy("fulfillment_vendor_id", "day").agg(F.max_by(F.struct("lines", "days"), "portion").alias("now"))
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("window_end")
    return newest.select("fulfillment_vendor_id", ends, "now.*").groupBy("fulfillment_vendor_id", "window_end").agg(
        F.sum("lines").alias("shipped_lines"), (F.sum("days") / F.sum("lines")).alias("mean_days")
    )


def run_days_to_ship_survival(spark: SparkSession, root, as_of=None) -> DataFrame:
    return days_to_ship_survival(*load_tables(spark, root, ["ordr_item", "ordr_shipment_item"]).values(), as_of=as_of)


def run_fulfillment_stream(spark: SparkSession, root: str, path: str | None = None, files_at_once: int = 100) -> DataFrame:
    """Rolling seven-day shipping times after all shipment lines that have arrived so far.

    Call it again with the same `path` to take in what has arrived since; without one, all lines are read anew.
    """
    path = path or shared_dir(spark, f"fulfillment-stream-{uuid.uuid4().hex}")
    schema = scan_table(spark, root, "ordr_shipment_item").schema
    # The pattern also fits a table that is a single file, which a stream can't take by its plain name.
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).parquet(f"{root.rstrip('/')}/ordr_shipment_item.parquet*")
    stream_shipping_days(arriving, scan_table(spark, root, "ordr_item"), path)
    return rolling_shipping_times(spark.read.parquet(f"{path}/totals"))
