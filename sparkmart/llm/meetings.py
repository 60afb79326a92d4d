"""Bringing members of different components together in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(members: DataFrame, size: int) -> DataFrame:
    """members (key, id, component, weight, ...) with a `block` for each meeting they take part in.

    Any two members of a key that belong to different components share a block; a block weighs up to twice
    `size`. Groups of one component need no meeting. In the others, nearly all members usually belong to one
    component, and those do not need to meet each other: they are dealt over blocks once, and only the
    remaining members are copied into each of them. So a large group of copies costs about one row a member.
    """
    per_component = members.groupBy("key", "component").agg(F.sum("weight").alias("weight"))
    mixed = per_component.groupBy("key").agg(
        F.max_by("component", "weight").alias("_largest"), F.ceil(F.max("weight") / size).alias("_inner"),
        F.greatest(F.ceil((F.sum("weight") - F.max("weight")) / size), F.lit(1)).alias("_outer"), F.count("*").alias("_components"),
    ).where("_components > 1")
    inside = F.col("component") == F.col("_largest")
    own = F.pmod(F.xxhash64("id"), F.when(inside, F.col("_inner")).otherwise(F.col("_outer")))
    each = lambda parts, block: F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1), block)
    with_largest = F.when(inside, each("_outer", lambda i: F.xxhash64("key", F.lit(0), own, i))).otherwise(each("_inner", lambda i: F.xxhash64("key", F.lit(0), i, own)))
    with_others = F.when(~inside & (F.col("_outer") > 1), each("_outer", lambda i: F.xxhash64("key", F.lit(1), F.least(own, i), F.greatest(own, i)))).otherwise(F.array().cast("array<bigint>"))
    return members.join(mixed, "key").select(*members.columns, F.explode(F.concat(with_largest, with_others)).alias("block"))
