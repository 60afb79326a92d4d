"""Jaccard join of documents on their n-grams as a blocked sparse matrix product.

The matrix of documents by n-grams times its transpose holds the overlap of every two documents. Only blocks
that can hold a link are computed. A document with many n-grams of its own links to nothing and is left out. The
others meet where they share one of their rarest n-grams, and documents that meet are the rows of a block. Within a block the product runs over slices of columns, and
pairs whose overlap can't reach the bound that their sizes set any more are discarded on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import mix, random_words, text_blocks
from sparkmart.llm.components import connected_components
from sparkmart.llm.meetings import meeting_blocks
from sparkmart.llm.near_dedup import groups, set_rows, shingle_sets
from sparkmart.llm.staging import staged

#: Counters that n-grams share to tell how frequent they are.
COUNTERS = 1 << 18
#: Percent of a document's n-grams that are looked at beyond those it can have for itself.
_MORE = 15
#: Places of the bitmap that tells which documents are candidates.
_SLOTS = 1 << 25
_COLUMNS = 2048


def overlap_links(items: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that links lead to, where a link is an overlap of `percent` of the union."""
    sizes = np.array([len(x) for x in items])
    needed = -(-percent * (sizes[:, None] + sizes) // (100 + percent))
    open_pairs = (needed <= np.minimum(sizes[:, None], sizes)) & ~np.eye(len(sizes), dtype=bool)
    values, rows = np.concatenate(items), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    column = np.cumsum(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]) - 1
    shared = np.bincount(column)[column] > 1
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    left = np.bincount(rows, minlength=len(sizes))
    exact = np.float32 if sizes.max() < 1 << 24 else np.float64
    overlap = np.zeros(needed.shape, dtype=exact)
    for start in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        open_pairs &= overlap + np.minimum(left[:, None], left) >= needed
        active = np.flatnonzero(open_pairs.any(axis=1))
        if not len(active):
            break
        here = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        part = np.zeros((len(sizes), min(_COLUMNS, int(column[-1]) + 1 - start)), dtype=exact)
        part[rows[here], column[here] - start] = 1
        overlap[np.ix_(active, active)] += part[active] @ part[active].T
        left -= np.bincount(rows[here], minlength=len(sizes))
    linked = open_pairs & (overlap >= needed) | np.eye(len(sizes), dtype=bool)
    first, before = np.arange(len(sizes)), None
    while before is None or (first != before).any():
        before, first = first, np.where(linked, first, len(sizes)).min(axis=1)
    return first


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """A row per document: id, its number of n-grams and two sums that tell equal sets. And rows (slot, n): how
    many n-grams of all documents fall on each counter."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts, counts = random_words(2, 6), np.zeros(COUNTERS, dtype=np.int64)
        for batch, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, width)
            counts += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            sums = [np.array([mix(s + salt).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64) for salt in salts]
            none = pa.nulls(len(sets), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), none], names=["id", "n", "sum1", "sum2", "slot"])
        slots = np.flatnonzero(counts)
        none = pa.nulls(len(slots), pa.int64())
        yield pa.RecordBatch.from_arrays([none, pa.array(counts[slots]), none, none, pa.array(slots.astype(np.int32))], names=["id", "n", "sum1", "sum2", "slot"])

    return docs.mapInArrow(summarise, "id bigint, n bigint, sum1 bigint, sum2 bigint, slot int")


def _frequency_levels(slots: DataFrame) -> np.ndarray:
    """0 for counters near the mean; for others, how many times more they stand out, as a power of two."""
    mean = (slots.agg(F.sum("n")).first()[0] or 0) / COUNTERS
    usual = 5 * np.sqrt(mean) + 1
    high = slots.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") > mean + usual).toPandas()
    levels = np.zeros(COUNTERS, dtype=np.uint8)
    levels[high["slot"]] = 1 + np.log2((high["n"] - mean) / usual)
    return levels


def rarest(items: np.ndarray, levels: np.ndarray, count: int) -> np.ndarray:
    """The first n-grams of a set in an order of all n-grams that has frequent ones at its end."""
    return items[np.argsort(levels[(items % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")[:count]].view(np.int64)


def _unshared(docs: DataFrame, width: int, percent: int, shared: Broadcast[np.ndarray]) -> DataFrame:
    """(sum1, unshared): how many of the rarest n-grams of a set, named by its first sum, stand in no other set.

    Somewhat more of them are looked at than a linked document can have for itself.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = random_words(2, 6)[0]
        for _, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, width)
            keys = [rarest(s, shared.value, len(s) * (100 - percent) // 100 - len(s) * -_MORE // 100) for s in sets]
            names = np.array([mix(s + salt).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
            rows = np.unique(np.stack([np.concatenate(keys), np.repeat(names, [len(k) for k in keys])], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], names=["key", "name"])

    per_key = docs.mapInArrow(pick, "key bigint, name bigint").groupBy("key").agg(F.min("name").alias("sum1"), F.max("name").alias("last"))
    return per_key.where("sum1 = last").groupBy("sum1").agg(F.count("*").alias("unshared"))


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(id, items, own) of the wanted documents (id, own). A bitmap of fixed size keeps most of the others from being
    read and moved."""
    slot = F.pmod(F.xxhash64("id"), F.lit(_SLOTS))
    parts = wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(_SLOTS // 8 + 4096, dtype=np.uint8)
    for r in parts.collect():
        # Buckets are numbered from 1, slot 0 alone from 0.
        bits[r["part"] * 4096 : (r["part"] + 1) * 4096] = np.frombuffer(r["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, place = (batch.column(c).to_numpy() for c in ("part", "place"))
            yield batch.select(["id", "text"]).filter(pa.array((shared.value[part * 4096 + place // 8] >> (place % 8) & 1).astype(bool)))

    placed = docs.withColumn("slot", slot).select("id", "text", F.bitmap_bucket_number("slot").alias("part"), F.bitmap_bit_position("slot").alias("place"))
    # Choosing and reading in one function keeps one Python process a task, not two.
    sets = placed.where("id is not null").mapInArrow(lambda batches: set_rows(choose(batches), width), "id bigint, items binary")
    return sets.join(wanted, "id")


def _meetings(sets: DataFrame, shared: Broadcast[np.ndarray]) -> DataFrame:
    """(key, id, weight) for the `own` + 1 rarest n-grams of each set, one of which any two linked sets share."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column("items")]
            keys = [rarest(x, shared.value, own + 1) for x, own in zip(items, batch.column("own").to_pylist(), strict=True)]
            sizes = [len(k) for k in keys]
            weights = np.repeat(1 + np.array([len(x) for x in items], dtype=np.int64) // (1 << 14), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), batch.column("id").take(pa.array(np.repeat(np.arange(len(keys)), sizes))), pa.array(weights)], names=["key", "id", "weight"])

    return sets.mapInArrow(pick, "key bigint, id bigint, weight bigint")


def _linked(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the documents (block, id) of each block as their overlaps do."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "block"):
            ids = group.column("id").to_numpy()
            if len(ids) > 1:
                first = overlap_links([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("items")], percent)
                moved = first != np.arange(len(ids))
                if moved.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[first[moved]])], names=["a", "b"])

    laid = blocks.join(sets, "id").select("block", "id", "items").repartition("block").sortWithinPartitions("block", "id")
    return laid.mapInArrow(connect, "a bigint, b bigint")


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5, block: int = 256) -> DataFrame:
    """One row per document: id, n_shingles, component_id, the smallest integer id that links lead to.

    Documents are linked when their sets of `width`-word shingles share at least `percent` of their union. No
    link is left to chance. A text with fewer words is one shingle; one without words, or null, is linked with
    nothing. Rows with the same id count as one document; a row without an id is linked with nothing.

    Equal sets are compared once. Documents that share a rare shingle meet under the smallest id among them.
    Groups of more than `block` documents are dealt over several products, each with that smallest id in it;
    only documents that are still in different components meet again.
    """
    columns = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    summaries = staged(_summaries(columns, width))
    signed = summaries.where("slot is null")
    distinct = staged(signed.where("n > 0 and id is not null").groupBy("sum1", "sum2", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(summaries.where("slot is not null")))

    # A linked document has at most this many n-grams for itself.
    own = F.floor(F.col("n") * (100 - percent) / 100).cast("int")
    candidates = distinct.join(_unshared(columns.where("id is not null"), width, percent, levels), "sum1", "left").select(F.col("first").alias("id"), own.alias("own"), "unshared")
    candidates = staged(candidates.where(F.coalesce("unshared", F.lit(0)) <= F.col("own")).select("id", "own"))
    sets = staged(_sets_of(columns, candidates, width))
    members = staged(_meetings(sets, levels))
    hubs = members.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1").select("key", "hub")
    met = staged(members.join(hubs, "key").select(F.col("hub").alias("key"), "id", "weight").distinct())

    parts = met.groupBy("key").agg(F.ceil(F.sum("weight") / block).alias("parts"))
    dealt = met.where("id <> key").join(parts, "key").select(F.xxhash64("key", F.pmod(F.xxhash64("id"), "parts")).alias("block"), "id")
    hub_rows = parts.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "key").select(F.xxhash64("key", "part").alias("block"), F.col("key").alias("id"))
    known = connected_components(_linked(dealt.unionByName(hub_rows), sets, percent))

    large = met.join(parts.where("parts > 1").select("key"), "key", "left_semi").join(known, "id", "left")
    again = meeting_blocks(large.select("key", "id", F.coalesce("component", "id").alias("component"), "weight"), block)
    more = _linked(again.select("block", "id").distinct(), sets, percent)
    found = connected_components(known.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    joined = distinct.join(found, F.col("first") == F.col("id"), "left").where("copies > 1 or component is not null")
    joined = joined.select("sum1", "sum2", "n", F.coalesce("component", "first").alias("component_id"))
    out = signed.join(joined, ["sum1", "sum2", "n"], "left")
    return out.select("id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
