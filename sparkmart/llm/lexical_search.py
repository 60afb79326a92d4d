"""Ranked lexical search of all documents for a set of queries, with equal bags scored once.

For the queries, a document is its bag: how often it holds each of their words, and its length. Documents
with equal bags get equal scores, so each distinct bag is scored once, and its documents take their ranks in
the order of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.blocks import ALNUM, Words, text_blocks
from sparkmart.llm.staging import staged

_ITEMS, _BAGS = 256, 1024
IMPACT = 1_000_000_000
BAG = np.dtype([("term", "<i4"), ("times", "<i4")])


def item_words(items: DataFrame) -> DataFrame:
    """(item, word, times): hashes of the words of each item; rows with the same id are one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            words = Words(data, offsets, ALNUM, fold=True)
            owner = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owner)), pa.array(words.hashes.view(np.int64))], names=["item", "word"])

    return items.distinct().mapInArrow(split, f"item {items.schema['item'].dataType.simpleString()}, word bigint").groupBy("item", "word").agg(F.count("*").alias("times"))


def bags_of(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, bag): number of words of each document, and its words of the sorted vocabulary with their number (null
    without any). And rows (term, n): how many documents of a task hold each word of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        held = np.zeros(len(known), dtype=np.int64)
        for batch, data, offsets in text_blocks(batches):
            words = Words(data, offsets, ALNUM, fold=True)
            hashes = words.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = known[at] == hashes
            owner = np.repeat(np.arange(len(batch)), np.diff(words.bounds))[found]
            pairs, times = np.unique(owner * len(known) + at[found], return_counts=True)
            held += np.bincount(pairs % len(known), minlength=len(known))
            bag = np.empty(len(pairs), dtype=BAG)
            bag["term"], bag["times"] = pairs % len(known), times
            bounds = np.searchsorted(pairs // len(known), np.arange(len(batch) + 1))
            bags = [bag[s:e].tobytes() if e > s else None for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(words.bounds)), pa.array(bags, pa.binary()), pa.nulls(len(batch), pa.int32())], names=["id", "n", "bag", "term"])
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(terms), pa.int64()), pa.array(held[terms]), pa.nulls(len(terms), pa.binary()), pa.array(terms.astype(np.int32))], names=["id", "n", "bag", "term"])

    return docs.mapInArrow(count, "id bigint, n bigint, bag binary, term int")


@dataclass
class Queries:
    """A slice of items: their words as places in the vocabulary, and weights of words (rows) by items (columns)."""

    first: int
    terms: np.ndarray
    weights: np.ndarray


def item_slices(postings: pd.DataFrame, weights: np.ndarray) -> list[Queries]:
    """Items in slices, each with weight times occurrences of its words. Scores are exact in doubles unless an item is
    so long that they could pass 2**53; then they are integers."""
    value = weights[postings["term"]] * postings["times"].to_numpy()
    longest = np.bincount(postings["item_no"], weights=value.astype(float)).max(initial=0)
    kind = np.float64 if longest * (IMPACT // 1000) < 2**53 else np.int64
    slices = []
    for first in range(0, int(postings["item_no"].max()) + 1, _ITEMS):
        here = (postings["item_no"] // _ITEMS == first // _ITEMS).to_numpy()
        terms, row = np.unique(postings["term"][here], return_inverse=True)
        table = np.zeros((len(terms), _ITEMS), dtype=kind)
        table[row, postings["item_no"][here] - first] = value[here]
        slices.append(Queries(first, terms, table))
    return slices


class Best:
    """The best documents of each item so far, by descending score and ascending id."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, dtype=np.int64)
        self.held: list[tuple[np.ndarray, ...]] = []

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.held.append((items, scores, ids))
        if sum(len(x[0]) for x in self.held) > 1 << 16:
            self.held = [self.result()]

    def result(self) -> tuple[np.ndarray, ...]:
        items, scores, ids = (np.concatenate(x) for x in zip(*self.held, strict=True)) if self.held else (np.zeros(0, dtype=np.int64),) * 3
        order = np.lexsort((ids, -scores, items))
        items, scores, ids = items[order], scores[order], ids[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        last = place == self.top - 1
        self.least[items[last]] = scores[last]
        return items[place < self.top], scores[place < self.top], ids[place < self.top]


def _scored(bags: DataFrame, slices: list[Queries], items: pa.Array, top: int, kind: str) -> DataFrame:
    """(item, id, score): the best documents of each item in every task, from bags (bag, m, ids)."""
    shared = bags.sparkSession.sparkContext.broadcast((slices, items))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, items = shared.value
        best = Best(len(slices) * _ITEMS, top)
        for batch in (b.slice(i, _BAGS) for b in batches for i in range(0, len(b), _BAGS)):
            contents = [np.frombuffer(x.as_buffer(), dtype=BAG) for x in batch.column("bag")]
            row, bag = np.repeat(np.arange(len(batch)), [len(x) for x in contents]), np.concatenate(contents)
            times = bag["times"].astype(np.int64)
            impact = IMPACT * times // (1000 * times + 8 * batch.column("m").to_numpy()[row])
            members = [x.values.to_numpy() for x in batch.column("ids")]
            sizes = np.array([len(x) for x in members])
            starts, members = np.cumsum(sizes) - sizes, np.concatenate(members)
            for queries in slices:
                column = np.minimum(np.searchsorted(queries.terms, bag["term"]), len(queries.terms) - 1)
                own = queries.terms[column] == bag["term"]
                table = np.zeros((len(batch), len(queries.terms)), dtype=queries.weights.dtype)
                table[row[own], column[own]] = impact[own]
                scores = (table @ queries.weights).astype(np.int64)
                least = best.least[queries.first : queries.first + _ITEMS]
                if len(batch) >= top:
                    least = np.maximum(least, np.partition(scores, -top, axis=0)[-top])
                doc, item = np.nonzero(scores >= least)
                again = np.repeat(np.arange(len(doc)), sizes[doc])
                place = np.arange(len(again)) - np.searchsorted(again, again)
                best.add(queries.first + item[again], scores[doc, item][again], members[starts[doc[again]] + place])
        found, scores, ids = best.result()
        yield pa.RecordBatch.from_arrays([items.take(pa.array(found)), pa.array(ids), pa.array(scores)], names=["item", "id", "score"])

    return bags.mapInArrow(score, f"item {kind}, id bigint, score bigint")


def search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    top: int = 10, words_at_once: int = 1 << 16,
) -> DataFrame:
    """The `top` documents of each query item by how well their words fit: item, rank, id, score.

    Words are runs of letters, digits and non-ASCII characters, A-Z small. Rare words weigh more, repeated ones add less
    and less, and long documents need more of them. Only scores above 0 count, equal scores go by ascending integer
    id, and all arithmetic but the logarithm is on integers. A null text has no words. Items with the same id are one;
    one without words, or without a document that holds any, has no row. Rows without an id are not found, but count in
    the corpus figures. Items with more than `words_at_once` different words in all are searched for in several passes.
    """
    columns = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    kind = queries.schema[item_col].dataType.simpleString()
    words = staged(item_words(queries.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")))
    passes = words.count() // words_at_once + 1
    found = [_search_part(columns, words.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k), kind, top) for k in range(passes)]
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= top).select("item", "rank", "id", "score")


def _search_part(docs: DataFrame, words: DataFrame, kind: str, top: int) -> DataFrame:
    rows = words.toArrow().combine_chunks()
    if not len(rows):
        return docs.sparkSession.createDataFrame([], f"item {kind}, id bigint, score bigint")
    items = rows["item"].combine_chunks().dictionary_encode("encode")
    vocabulary, term = np.unique(rows["word"].to_numpy(), return_inverse=True)
    postings = pd.DataFrame({"item_no": items.indices.to_numpy(), "term": term, "times": rows["times"].to_numpy()})

    bags = staged(bags_of(docs, vocabulary))
    n_docs, n_words = bags.where("term is null").agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for r in bags.where("term is not null").groupBy("term").agg(F.sum("n").alias("docs")).toLocalIterator():
        holding[r["term"]] = r["docs"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in holding.tolist()], dtype=np.int64)

    length = F.expr(f"25 + (75 * n * {n_docs}L) div {max(n_words, 1)}L")
    known = bags.where("bag is not null and id is not null").select("id", "bag", length.alias("m"))
    # No more than `top` documents of a bag can be among the best; the limit applies before rows are moved.
    place = F.row_number().over(Window.partitionBy("bag", "m").orderBy("id"))
    classes = known.withColumn("place", place).where(F.col("place") <= top).groupBy("bag", "m").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return _scored(classes, item_slices(postings, weights), items.dictionary, top, kind)
