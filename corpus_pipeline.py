"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables) and returns the documents that go on, with all columns of `docs`; the
last one adds how many words the mix takes of each. `run` applies them to a table folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.decontamination import find_passages
from sparkmart.llm.exact_dedup import drop_copies
from sparkmart.llm.language_id import identify_language, train_language_model
from sparkmart.llm.mixing import mix_sources
from sparkmart.llm.near_dedup import drop_near_copies
from sparkmart.session import shared_dir
from sparkmart.sources.tables import scan_table

TEXT_KEY = "text_sha256"


def known_language(spark: SparkSession, docs: DataFrame, tables: str, languages: Collection[str] | None = None) -> DataFrame:
    """Documents whose predicted language is one of `languages`, by default any learned from the labelled ones; texts
    that are null or have no letter go."""
    model = train_language_model(docs)
    return _without(docs, lambda texts: identify_language(texts, model, id_col=TEXT_KEY).where(~F.col("lang_pred").isin(*(languages or model.languages))))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the largest doc_id, of each group of equal texts."""
    return drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies."""
    return drop_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    benchmark = scan_table(spark, tables, "benchmark")
    return _without(docs, lambda texts: find_passages(texts, benchmark, id_col=TEXT_KEY).where("n_hit > 0"))


def training_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the mix takes words from, with their number, repeats counted, as `mix_words`."""
    taken = mix_sources(docs).where("taken > 0").groupBy("id").agg(F.max("taken").alias("mix_words"))
    docs = docs.drop("mix_words")
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"])).select(*(docs[c] for c in docs.columns), "mix_words")


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents whose text is not rejected. Such a decision depends on the text alone, so a hash of it names the
    texts to go, and documents without an id or with the same one are told apart. Null counts as empty."""
    key = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    gone = rejected(docs.select(key.alias(TEXT_KEY), "text")).select(F.col("id").alias(TEXT_KEY)).distinct()
    return docs.join(gone, key == gone[TEXT_KEY], "left_anti").select(docs.columns)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("decontamination", free_of_benchmarks),
    ("source_mix", training_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written to the shared checkpoint folder and
    read again; it is removed once the next one is there."""
    docs, before = scan_table(spark, tables, "documents"), None
    for name, stage in STAGES:
        path = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}-{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(written, True)
        before = path
    return docs
