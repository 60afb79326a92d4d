"""Visits to the shop, put together from single events, and how far they get."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.calendar import week_start
from sparkmart.sources import load_tables

#: Steps of a visit towards an order. Other events, such as errors, are none.
STEPS = ("view", "click", "signup", "purchase")


def visit_sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's events without a pause of `pause_minutes` or more between them.

    Events in one slot of that length always belong together. So they are combined to one row per user
    and slot before anything moves, and only slots are compared: a user with a third of all events has no
    more rows than the period has slots. Events without a user or a time are left out.
    """
    pause = pause_minutes * 60_000_000
    step, value = F.col("event_type"), F.col("value").try_cast("decimal(18,2)")
    known = events.where("user_id is not null and ts is not null").withColumn("at", F.unix_micros(F.col("ts").cast("timestamp")))
    slots = known.groupBy("user_id", F.floor(F.col("at") / pause).alias("slot")).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.count("*").alias("events"),
        *[F.count_if(step == s).alias(s) for s in (*STEPS, "error")],
        F.sum(F.when(step == STEPS[-1], value)).alias("value"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= pause, F.lit(True))
    numbered = slots.withColumn("starts", starts).withColumn("visit", F.count_if("starts").over(in_order))
    reached = [F.when(F.sum(s) > 0, s) for s in reversed(STEPS)]
    return numbered.groupBy("user_id", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"),
        F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("error").alias("errors"),
        F.coalesce(*reached).alias("furthest_step"),
        F.sum("purchase").alias("purchases"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("purchase_value"),
    )


def visit_funnel(visits: DataFrame) -> DataFrame:
    """Per week, how many visits got at least as far as each step, how many met an error, and what they bought."""
    far = F.array_position(F.array(*map(F.lit, STEPS)), F.col("furthest_step"))
    got_to = {f"{name}_visits": F.count_if(far >= i) for i, name in enumerate(("viewing", "clicking", "signup", "purchase"), 1)}
    return visits.groupBy(week_start(F.to_date("started_at")).alias("week")).agg(
        F.count("*").alias("visits"),
        *[c.alias(n) for n, c in got_to.items()],
        F.count_if(F.col("errors") > 0).alias("error_visits"),
        F.sum("purchase_value").cast("decimal(38,2)").alias("purchase_value"),
        (got_to["purchase_visits"] / F.count("*")).alias("purchase_share"),
    )


def run_visit_sessions(spark: SparkSession, root) -> DataFrame:
    return visit_sessions(load_tables(spark, root, ["events"])["events"])


def run_visit_funnel(spark: SparkSession, root) -> DataFrame:
    return visit_funnel(run_visit_sessions(spark, root))
