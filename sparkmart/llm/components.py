"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.staging import staged


def connected_components(links: DataFrame, rows_per_task: int = 1 << 18) -> DataFrame:
    """(id, component) of every id in links (a, b); component is the smallest id that can be reached.

    Each step moves links towards smaller ids until every id hangs on its component's smallest. The number
    of steps grows with the logarithm of the longest chain. Links are few next to what they came from, so
    each step runs in as many tasks as their count asks for.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != before:
        before, tasks = now, now[0] // rows_per_task + 1
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).coalesce(tasks).distinct().coalesce(tasks)
        least = larger.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks)
        moved = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks)
        edges = staged(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct().coalesce(tasks))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
