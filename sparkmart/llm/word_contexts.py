"""Contexts of whole words in a suffix tree: how far the words before a place change what comes next.

A context is a run of words of any length that stands right before a place of a text. The tree grows from its root: a
context is a state if its suffix, the context without its first word, is one and its next words diverge enough from
those of the suffix. Growing ends with the first length that has no state. A state takes one occurrence off each next
word and gives what this frees, and `prior` occurrences more, to its suffix.

The probability of a word after a state is that after its suffix times a factor. So the score of a text is a sum over
the states and the pairs of a state and its next word in it, which are rows of one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.blocks import SPACE, Words, mix, text_blocks
from sparkmart.llm.staging import staged

#: The token that ends each text, and what stands for all next words of a context.
END, ANY = np.int64(-1), np.uint64(0)
_ROOT = np.uint64(0)
_BITS = 27
_HELD = 1 << 20


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, ASCII letters small, with an end after each text, and the number of tokens of each text."""
    words = Words(data, offsets, ~SPACE, fold=True)
    return np.insert(words.hashes.view(np.int64), words.bounds[1:], END), np.diff(words.bounds) + 1


def pair_keys(context: np.ndarray, following: np.ndarray | np.uint64) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + following)


@dataclass
class KeyFilter:
    """Tells of most keys that are not in a table that they are not; a wrong yes costs a row, not a result."""

    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - _BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def with_keys(self, table: DataFrame) -> KeyFilter:
        at = F.shiftrightunsigned("key", 64 - _BITS)
        bit = F.expr("shiftleft(1, bit)")
        found = table.select(F.shiftright(at, 3).alias("byte"), at.bitwiseAND(F.lit(7)).cast("int").alias("bit")).groupBy("byte").agg(F.bit_or(bit).alias("bits")).toPandas()
        bits = self.bits.copy()
        bits[found["byte"].to_numpy(dtype=np.int64)] |= found["bits"].to_numpy(dtype=np.uint8)
        return KeyFilter(bits)


def contexts(found: np.ndarray, sizes: np.ndarray, states: KeyFilter) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, their contexts and the suffixes of these, for one word, two words and so on, while the suffix may be a state.

    A context whose last word came only once after those before it can't be a state, so it is left out where that is known.
    """
    words = found.view(np.uint64)
    before = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(before > 0)
    suffix, length = np.full(len(at), _ROOT), 1
    while len(at):
        context = pair_keys(suffix, words[at - length])
        yield at, context, suffix
        is_state = states.holds(pair_keys(context, ANY))
        by_place = np.zeros(len(found), dtype=np.uint64)
        by_place[at[is_state]] = context[is_state]
        go_on = np.flatnonzero(is_state & (before[at] > length))
        last = at[go_on] - 1
        go_on = go_on[(by_place[last] == 0) | states.holds(pair_keys(by_place[last], words[last]))]
        at, suffix, length = at[go_on], context[go_on], length + 1


def _counted(texts: DataFrame, length: int, states: KeyFilter) -> DataFrame:
    """(context, next, suffix, n) of all contexts of that length that may be states; next is ANY for the context itself."""
    shared = texts.sparkSession.sparkContext.broadcast(states)

    def summed(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        context, following, suffix = (np.concatenate(x) for x in zip(*held, strict=True))
        # What came once after the suffix comes once after the context.
        again = shared.value.holds(pair_keys(suffix, following)) if length > 1 else np.full(len(context), True)
        for rows in ((context[again], following[again], suffix[again]), (context, np.full(len(context), ANY), suffix)):
            _, first, n = np.unique(pair_keys(*rows[:2]), return_index=True, return_counts=True)
            columns = [x[first].view(np.int64) for x in rows] + [n]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["context", "next", "suffix", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for _, data, offsets in text_blocks(batches):
            found, sizes = tokens(data, offsets)
            for k, (at, context, suffix) in enumerate(contexts(found, sizes, shared.value), 1):
                if k == length:
                    held.append((context, found[at].view(np.uint64), suffix))
                    break
            if sum(len(x[0]) for x in held) > _HELD:
                yield from summed(held)
                held = []
        if held:
            yield from summed(held)

    rows = texts.mapInArrow(count, "context bigint, next bigint, suffix bigint, n bigint")
    return rows.groupBy("context", "next").agg(F.first("suffix").alias("suffix"), F.sum("n").alias("n"))


def _states(counts: DataFrame, below: DataFrame, min_gain: float, prior: float) -> DataFrame:
    """(context, next, n, log_p, factor) of the contexts that diverge from their suffixes; below: (suffix, next, log_below).

    Next words that came once are as likely as those that never came, so only the others need rows.
    """
    whole = F.col("next") == int(ANY)
    own = Window.partitionBy("context")
    rows = counts.where("n > 1").join(below, ["suffix", "next"], "left").where(whole | F.col("log_below").isNotNull())
    rows = rows.withColumn("total", F.max(F.when(whole, F.col("n"))).over(own) + F.lit(prior))
    rows = rows.withColumn("rest", 1 - F.sum(F.when(whole, 0).otherwise(F.col("n") - 1)).over(own) / F.col("total"))
    rows = rows.withColumn("log_p", F.log((F.col("n") - 1) / F.col("total") + F.col("rest") * F.exp("log_below")))
    rows = rows.withColumn("factor", F.when(whole, F.log("rest")).otherwise(F.col("log_p") - F.col("log_below") - F.log("rest")))
    return rows.withColumn("gain", F.sum(F.col("n") * F.col("factor")).over(own)).where(F.col("gain") > min_gain).select("context", "next", "n", "log_p", "factor")


def word_contexts(texts: DataFrame, words: DataFrame, min_gain: float, prior: float) -> tuple[DataFrame, KeyFilter]:
    """(key, n, score) of all states and their next words in `texts`, and a filter of the keys.

    `words` has the log10 probability (score) of each word (key) at the root. What a text's states and pairs add to the
    log10 probability of its words is the sum of their scores.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, following = (batch.column(x).to_numpy().view(np.uint64) for x in ("context", "next"))
            yield pa.RecordBatch.from_arrays([pa.array(pair_keys(context, following).view(np.int64)), batch.column("n"), batch.column("score")], names=["key", "n", "score"])

    known, length, table = KeyFilter(np.zeros(1 << (_BITS - 3), dtype=np.uint8)), 0, None
    below = words.select(F.lit(int(_ROOT)).cast("bigint").alias("suffix"), F.col("key").alias("next"), (F.col("score") * log(10)).alias("log_below"))
    while True:
        length += 1
        states = staged(_states(_counted(texts, length, known), below, min_gain, prior))
        keys = states.select("context", "next", "n", (F.col("factor") / log(10)).alias("score")).mapInArrow(keyed, "key bigint, n bigint, score double")
        table = keys if table is None else table.unionByName(keys)
        if states.isEmpty():
            return table, known
        known = known.with_keys(keys)
        below = states.where(F.col("next") != int(ANY)).select(F.col("context").alias("suffix"), "next", F.col("log_p").alias("log_below"))
