"""How the sources of each language differ in their words.

Arrow kernels lower, split, encode and count the words of each batch, so that only partial counts leave a
task. Shards of the merged counts, each a table of terms by sources, then give the divergences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm.blocks import text_blocks
from sparkmart.llm.near_dedup import groups
from sparkmart.llm.staging import staged

#: What separates words of small letters and non-ASCII characters.
GAP = r"[\x00-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
_HELD = 1 << 20
_CELLS = 1 << 18


def _merged(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select(["lang", "source", "term", "n", "docs"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): partial counts of words and of the documents with them. Each group also has
    a row with a null term, whether it has words or not."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch, _, _ in text_blocks(batches, limit=1 << 23):
            words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), pattern=GAP)
            table = pa.table({"row": pc.list_parent_indices(words), "term": pc.list_flatten(words).dictionary_encode()})
            table = table.filter(pc.not_equal(table["term"].cast(pa.string()), ""))
            per_doc = table.group_by(["row", "term"]).aggregate([([], "count_all")])
            langs, sources = (batch.column(c).take(per_doc["row"].combine_chunks()) for c in ("lang", "source"))
            counted = pa.table({"lang": langs, "source": sources, "term": per_doc["term"].cast(pa.string()), "n": per_doc["count_all"], "docs": pa.array(np.ones(len(per_doc), dtype=np.int64))})
            zeros = pa.array(np.zeros(len(batch), dtype=np.int64))
            empty = pa.table({"lang": batch.column("lang"), "source": batch.column("source"), "term": pa.nulls(len(batch), pa.string()), "n": zeros, "docs": zeros})
            held.append(_merged([counted, empty]))
            if sum(map(len, held)) > 2 * _HELD:
                held = [_merged(held)]
                if len(held[0]) > _HELD:
                    yield from held.pop().to_batches()
        if held:
            yield from _merged(held).to_batches()

    return docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def scaled_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """floor(SCALE * part / whole) for part <= whole < 2**53, without leaving 64-bit integers."""
    result = np.zeros(np.broadcast_shapes(part.shape, whole.shape), dtype=np.int64)
    for _ in range(3):
        part = part * 1000
        result = result * 1000 + part // whole
        part = part % whole
    return result


def shard_divergences(counts: np.ndarray, sizes: np.ndarray, size: int, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of divergences of every two sources, and each source's divergence from its language by term (-1 where a
    term is not more frequent than there), from counts of terms (rows) by source (columns)."""
    p = 1 + scaled_share(counts + 1, sizes + kept)
    q = 1 + scaled_share(counts.sum(axis=1, keepdims=True) + 1, np.array([[size + kept]]))
    pairs = np.stack([((p[:, [i]] - p) ** 2 // p).sum(axis=0) for i in range(len(sizes))])
    return pairs, np.where((counts > 0) & (p > q), (p - q) ** 2 // q, -1)


def _divergences(shards: DataFrame, top: int) -> DataFrame:
    """(lang, source, part, item, value) of each shard: sums over its terms for every pair, and its first terms."""

    def diverge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches, "shard"):
            for lang in shard["lang"].unique():
                rows = shard.filter(pc.equal(shard["lang"], lang))
                names, words = rows.filter(pc.is_null(rows["term"])), rows.filter(pc.is_valid(rows["term"]))
                sources, sizes = names["source"].combine_chunks(), names["n"].to_numpy()
                size, kept = names["size"][0].as_py(), names["kept"][0].as_py()
                terms = words["term"].combine_chunks().dictionary_encode()
                row, column = terms.indices.to_numpy(), pc.index_in(words["source"], sources).to_numpy()
                pairs, found, step = np.zeros((len(sizes), len(sizes)), dtype=np.int64), [], max(1, _CELLS // len(sizes))
                for start in range(0, len(terms.dictionary), step):
                    here = slice(*np.searchsorted(row, [start, start + step]))
                    counts = np.zeros((min(step, len(terms.dictionary) - start), len(sizes)), dtype=np.int64)
                    counts[row[here] - start, column[here]] = words["n"].to_numpy()[here]
                    sums, own = shard_divergences(counts, sizes, size, kept)
                    pairs += sums
                    at, source = np.nonzero(own >= 0)
                    found.append((source, own[at, source], at + start))
                source, item = np.nonzero(~np.eye(len(sizes), dtype=bool))
                yield _named(lang, sources, source, "pair", sources.take(pa.array(item)), pairs[source, item])
                if found:
                    source, value, at = (np.concatenate(x) for x in zip(*found, strict=True))
                    order = np.lexsort((at, -value, source))
                    source, value, at = source[order], value[order], at[order]
                    first = np.arange(len(source)) - np.searchsorted(source, source) < top
                    yield _named(lang, sources, source[first], "term", terms.dictionary.take(pa.array(at[first])), value[first])

    return shards.mapInArrow(diverge, "lang string, source string, part string, item string, value bigint")


def _named(lang: pa.Scalar, sources: pa.Array, source: np.ndarray, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    fixed = [pa.repeat(x, len(source)) for x in (lang, pa.scalar(part))]
    return pa.RecordBatch.from_arrays([fixed[0], sources.take(pa.array(source)), fixed[1], items, pa.array(values)], names=["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 3, top: int = 200, rows_per_shard: int = 1 << 18) -> DataFrame:
    """How each source of a language differs from its other sources (`pair`) and from the language (`term`).

    Words are runs of letters and non-ASCII characters, A-Z small; each language keeps those in at least
    `min_docs` of its documents. A word's share of a source, p, counts one occurrence more than there are. It is
    set against its share q of another source or of the whole language by (p - q)**2 / q, all in billionths and
    exact integers. `pair` sums over all words; `term` lists the `top` words a source uses more than its language.

    Returns (lang, source, part, item, value, rank), ranked by descending value, then item. Null texts, languages and
    sources count as empty. Every group has its pairs, even without words. Shards hold about `rows_per_shard` counts
    of one language each, and every shard gets its own copy of the language's list of sources, which is no longer
    than the list of pairs of one source.
    """
    columns = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counts = word_counts(columns).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # All sources of a term together: its documents, and one row that stands for it.
    term = Window.partitionBy("lang", "term")
    marked = counts.select("lang", "source", "term", "n", F.sum("docs").over(term).alias("docs"), (F.min("source").over(term) == F.col("source")).alias("first"))
    kept = staged(marked.where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs"))

    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count("term").alias("rows"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("terms"))
    languages = sizes.groupBy("lang").agg(F.sum("n").alias("size"), F.sum("terms").alias("kept"), (F.floor(F.sum("rows") / rows_per_shard) + 1).alias("shards"))
    no_term = F.lit(None).cast("string").alias("term")
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)).alias("number")
    names = sizes.join(languages, "lang").select("lang", "source", no_term, "n", "size", "kept", each)
    words = kept.where("term is not null").join(languages, "lang").select("lang", "source", "term", "n", "size", "kept", F.pmod(F.xxhash64("term"), "shards").alias("number"))
    shards = names.unionByName(words).select(F.xxhash64("lang", "number").alias("shard"), "lang", "source", "term", "n", "size", "kept")
    found = staged(_divergences(shards.repartition("shard").sortWithinPartitions("shard", "lang", "term", "source"), top))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(ranked))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    return pairs.unionByName(terms)
