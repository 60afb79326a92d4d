"""Exact deduplication with a heavy-hitter split.

A Misra-Gries summary finds the texts that may be very frequent. Their exact counts and survivors are a
bounded table that is broadcast, so copies of frequent texts are settled where they are read. All other
texts go through one ordinary shuffle by digest, whose groups are then known to be small.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sparkmart.llm.staging import free_name, staged


def misra_gries(counts: Counter, counters: int) -> Counter:
    """Reduce counts to at most `counters` entries; each loses at most total / (counters + 1)."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({key: n - cut for key, n in counts.items() if n > cut})


def frequent(values: DataFrame, counters: int) -> DataFrame:
    """At most `counters` values of the column `digest`, among them all held by more than a share of
    1 / (counters + 1) of the rows, with the exact count and largest id of each that is."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            seen = pc.value_counts(batch.column(0))
            counts.update(dict(zip(seen.field("values").to_pylist(), seen.field("counts").to_pylist(), strict=True)))
            counts = misra_gries(counts, counters)
        yield pa.RecordBatch.from_pydict({"digest": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})

    likely = (
        values.select("digest").mapInArrow(summarise, "digest binary, n bigint")
        .groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters).select("digest")
    )
    exact = values.join(F.broadcast(likely), "digest").groupBy("digest").agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
    return exact.where(F.col("group_size") * (counters + 1) > values.count())


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 1000) -> DataFrame:
    """One row per document: id, digest (SHA-256 of the text), keep_id, group_size, kept.

    Of equal texts the largest id is kept. A null text equals an empty one. Rows repeated with the same id
    and text get the same answer; a null id is kept only where its whole group has no id.
    """
    digests = staged(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest")))
    heavy = staged(frequent(digests, counters))
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(heavy.select("digest")), "digest", "left_anti").select(
        "id", "digest", F.count("*").over(group).alias("group_size"), F.max("id").over(group).alias("keep_id")
    )
    common = digests.join(F.broadcast(heavy), "digest").select(*rest.columns)
    return rest.unionByName(common).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one row for each distinct text, all columns unchanged."""
    row = free_name(docs, "row")
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    kept = exact_groups(docs, id_col, text_col).where("kept").select(F.concat_ws("|", F.lower(F.hex("digest")), F.col("id").cast("string")).alias(row))
    rows = docs.withColumn(row, F.concat_ws("|", digest, F.col(id_col).cast("string")))
    return rows.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
