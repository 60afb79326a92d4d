"""Mixing sources to target weights.

Documents get hash-random keys. Within each source they are taken in key order until the source's word
budget is used up to the word; whole passes over a source come first when its budget exceeds its size.
Running totals are distributed: equal ranges of the key space are summed first, then each range is added
up on its own, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparkmart.llm.staging import staged, with_place

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float, most_repeats: float) -> DataFrame:
    """Add to (source, source_size) each source's target, by weight, at most most_repeats times its size.

    Sources in code point order, null last, take the weights in turn. What a source can't take is shared
    among the others by weight: the level at which all targets meet the budget rises until it stays.
    """
    ranked = with_place(sources, F.col("source").asc_nulls_last(), "_place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    laid = staged(ranked.select("source", "source_size", weight.cast("double").alias("_weight"), (F.col("source_size") * most_repeats).alias("_most")))
    level, before = 0.0, -1.0
    while level > before:
        full = F.col("_most") <= level * F.col("_weight")
        held, open_weight = laid.agg(F.sum(F.when(full, F.col("_most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        before, level = level, (budget - held) / open_weight if open_weight else level
    return laid.select("source", "source_size", F.least("_most", level * F.col("_weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 20,
    rows_per_range: int = 4096,
) -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken (words, repeats counted).

    The mix has `share` times the words of all sources. A source's taken words equal its target rounded
    to a whole word; the document at the cut gives only part of its words. Null texts have no words, null
    sources form one source, and an empty table gives an empty result. Reruns take the same words.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 1)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), key.alias("_key")))
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(1 << 31, rows // rows_per_range + 1)
    sized = sized.withColumn("_range", F.shiftright(F.shiftright("_key", 32) * F.lit(ranges), 31))

    sums = staged(sized.groupBy("source", "_range").agg(F.sum("size").alias("_sum")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, share * words, most_repeats)
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("_source"), F.col("_range").alias("_at"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    offsets = offsets.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")

    within = Window.partitionBy("source", "_range").orderBy("_key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = sized.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    laid = laid.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at")))
    return laid.select("id", "source", "size", "source_size", "target", _taken(F.col("_offset") + F.col("_before")).alias("taken"))


def _taken(before: Column) -> Column:
    """Words taken of a document that has `before` words of its source ahead of it."""
    words = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    left = words - passes * F.col("source_size") - before
    return (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("bigint")
