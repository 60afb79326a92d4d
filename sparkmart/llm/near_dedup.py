"""Near-duplicate detection with MinHash bands and odd sketches.

Each document's MinHash samples give band keys, which bring similar documents together, and are folded
into an odd sketch: a bitmap in which every sample flips one bit. The number of differing bits of two
sketches tells how similar the sets are, so most false candidates fall before their sets are compared.
What remains is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import SPACE, RangeHash, Words, mix, random_words, text_blocks
from sparkmart.llm.components import connected_components
from sparkmart.llm.meetings import meeting_blocks
from sparkmart.llm.staging import staged

BITS = 512


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of `width` words of each text; of a shorter text, the whole one."""
    words = Words(data, offsets, ~SPACE, fold=True)
    hashes = RangeHash(words.hashes)
    windows = hashes.windows(width)
    sets = []
    for s, e in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        sets.append(np.unique(windows[s : e - width + 1]) if e - s >= width else hashes.of(np.array([s]), np.array([e])) if e > s else windows[:0])
    return sets


def min_hashes(items: np.ndarray, samples: int) -> np.ndarray:
    """The least value of `samples` hash functions over the items."""
    seeds = random_words(2 * samples, 3).astype(np.uint32)
    times, plus = (seeds[:samples] | np.uint32(1))[:, None], seeds[samples:, None]
    least = np.full(samples, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(items), 4096):
        np.minimum(least, (times * (items[i : i + 4096] >> np.uint64(32)).astype(np.uint32) + plus).min(axis=1), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """A row of BITS / 64 numbers for each row of samples."""
    n, k = samples.shape
    bits = (mix(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(BITS)).astype(np.int64)
    odd = np.bincount((bits + BITS * np.arange(n)[:, None]).ravel(), minlength=n * BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, BITS), axis=1).view(np.int64)


def widest_distance(samples: int, similarity: float, deviations: float = 4.0) -> int:
    """Differing sketch bits that sets of at least this similarity stay below, but for rare chance."""
    differ = samples * (1 - similarity) + deviations * np.sqrt(samples * similarity * (1 - similarity))
    once, twice = (1 - 2 / BITS) ** (2 * differ), (1 - 4 / BITS) ** (2 * differ)
    spread = BITS / 4 * (1 - once**2) + BITS * (BITS - 1) / 4 * (twice - once**2)
    return int(BITS / 2 * (1 - once) + deviations * np.sqrt(max(spread, 0.0)))


def signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """id, n_shingles, two sums that tell equal sets, band keys and sketch (null for empty sets)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = random_words(bands + 2, 4)
        for batch, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, width)
            samples = np.stack([min_hashes(s, bands * rows) for s in sets])
            keys = np.tile(salts[:bands], (len(sets), 1))
            for r in range(rows):
                keys = mix(keys + samples[:, r::rows])
            sums = [np.array([mix(s + salt).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64) for salt in salts[bands:]]
            empty = np.array([len(s) == 0 for s in sets])
            lists = [pa.array([None if e else x for e, x in zip(empty, m, strict=True)], pa.list_(pa.int64())) for m in (keys.view(np.int64), odd_sketches(samples))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), *lists], names=["id", "n_shingles", "sum1", "sum2", "keys", "sketch"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles bigint, sum1 bigint, sum2 bigint, keys array<bigint>, sketch array<bigint>")


def distance(a: Column, b: Column) -> Column:
    """Differing bits of two sketches."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITS // 64)), F.lit(0))


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of every row of a against every row of b."""
    return np.concatenate([np.bitwise_count(a[i : i + 64, None] ^ b[None]).sum(axis=2, dtype=np.int32) for i in range(0, len(a), 64)])


def is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least this part of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with the same key, from batches sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1]) if len(keys) else None
    if rest is not None:
        yield rest


def _rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def set_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(id, items): the whole shingle set of each document as sorted 64-bit hashes."""
    for batch, data, offsets in text_blocks(batches):
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.tobytes() for s in shingle_sets(data, offsets, width)], pa.binary())], names=["id", "items"])


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """The `set_rows` of all documents."""
    return docs.mapInArrow(lambda batches: set_rows(batches, width), f"id {docs.schema['id'].dataType.simpleString()}, items binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("items_a"), batch.column("items_b"), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([is_similar(*(np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in pair), percent) for pair in both], pa.bool_()))

    with_sets = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
    kind = pairs.schema["a"].dataType.simpleString()
    return with_sets.select("a", "b", "items_a", "items_b").mapInArrow(check, f"a {kind}, b {kind}")


def links_between_groups(inside: DataFrame, known: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int, limit: int, block: int) -> DataFrame:
    """Links (a, b) that still join different components of `known` within a band bucket.

    Documents of different components meet in blocks. There, those whose sketches come close to one of another
    component are picked out, and then joined by confirmed links, most similar pairs first, until no pair of
    different components is left.
    """
    kind = inside.schema["id"].dataType.simpleString()
    labelled = staged(inside.join(known, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"), F.lit(1).alias("weight")))
    placed = meeting_blocks(labelled, block).select(F.col("block").alias("key"), "id", "component").distinct().join(sketches, "id").select("key", "id", "component", "sketch")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "key"):
            labels, sketches = group.column("component").to_numpy(), _rows(group.column("sketch"), BITS // 64)
            if len(labels) > 1 and (labels != labels[0]).any():
                near = ((differing(sketches, sketches) <= limit) & (labels[:, None] != labels)).any(axis=1)
                if near.any():
                    found = group.filter(pa.array(near))
                    # The same documents often meet in several bands: equal groups get equal keys.
                    key = int(mix(found.column("id").to_numpy().astype(np.uint64)).sum(dtype=np.uint64).view(np.int64))
                    yield from found.set_column(0, "key", pa.array(np.full(len(found), key))).combine_chunks().to_batches()

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "key"):
            ids, labels = group.column("id").to_numpy(), group.column("component").to_numpy().copy()
            sketches, items = _rows(group.column("sketch"), BITS // 64), [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("items")]
            apart = differing(sketches, sketches)
            a, b = np.nonzero(np.triu((apart <= limit) & (labels[:, None] != labels)))
            order = np.argsort(apart[a, b], kind="stable")
            links = []
            for i, j in zip(a[order], b[order], strict=True):
                if labels[i] != labels[j] and is_similar(items[i], items[j], percent):
                    links.append((ids[i], ids[j]))
                    labels[labels == labels[j]] = labels[i]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links]), pa.array([x for _, x in links])], names=["a", "b"])

    by_key = lambda df: df.repartition("key").sortWithinPartitions("key", "id")
    picked = by_key(placed).mapInArrow(pick, f"key bigint, id {kind}, component {kind}, sketch array<bigint>").distinct()
    return by_key(picked.join(sets, "id").select("key", "id", "component", "sketch", "items")).mapInArrow(connect, f"a {kind}, b {kind}")


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5, bands: int = 32, rows: int = 4, block: int = 512,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Documents are linked when their sets of `width`-word shingles share at least `percent` of their union;
    component_id is the smallest integer id that links lead to. A text with fewer words is one shingle; one
    without words, or null, is linked with nothing. Pairs at the very threshold share a band with a
    probability of 1 - (1 - s**rows)**bands, over 0.99999 with these settings. Rows with the same id count
    as one document; a row without an id is kept and linked with nothing.
    """
    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = staged(signatures(columns, width, bands, rows))
    distinct = staged(signed.where("keys is not null and id is not null").groupBy("sum1", "sum2", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    sketches = signed.join(distinct.select(F.col("first").alias("id")), "id", "left_semi")

    members = sketches.select("id", F.explode("keys").alias("key"))
    hubs = members.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    inside = staged(members.join(hubs.select("key", "hub"), "key"))
    sets = staged(full_sets(columns.join(inside.select("id").distinct(), "id", "left_semi"), width))

    sketches = sketches.select("id", "sketch")
    limit = widest_distance(bands * rows, percent / 100)
    pairs = inside.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    near = pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a").join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
    links = staged(confirmed(near.where(distance(F.col("sketch_a"), F.col("sketch_b")) <= limit).select("a", "b"), sets, percent))
    known = connected_components(links)
    more = links_between_groups(inside, known, sketches, sets, percent, limit, block)
    found = connected_components(known.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    groups = distinct.join(found, F.col("first") == F.col("id"), "left").where("copies > 1 or component is not null")
    groups = groups.select("sum1", "sum2", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    out = signed.join(groups, ["sum1", "sum2", "n_shingles"], "left").withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
    return out.select("id", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one document of each group of near copies, all columns unchanged."""
    gone = near_groups(docs, id_col, text_col).where(~F.col("kept")).select(F.col("id").alias(id_col))
    return docs.join(gone, id_col, "left_anti").select(docs.columns)
