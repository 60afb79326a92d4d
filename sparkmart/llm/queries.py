"""The operators applied to the `documents` of a table folder. Each function takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.byte_repeats import remove_repeated_bytes
from sparkmart.llm.decontamination import find_passages
from sparkmart.llm.exact_dedup import exact_groups
from sparkmart.llm.language_id import identify_language, train_language_model
from sparkmart.llm.lexical_search import search
from sparkmart.llm.licenses import scan_licenses
from sparkmart.llm.line_dedup import drop_repeated_lines
from sparkmart.llm.mixing import mix_sources
from sparkmart.llm.near_dedup import near_groups
from sparkmart.llm.ngram_join import jaccard_groups
from sparkmart.llm.phrase_repeats import remove_repeated_phrases
from sparkmart.llm.source_divergence import audit_sources
from sparkmart.llm.suffix_tree_lm import score_texts
from sparkmart.sources.tables import scan_table


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and detected licenses of each document."""
    words = F.transform("mentions", lambda m: m["word"])
    return scan_licenses(scan_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("mentions", lambda m: m["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_groups(scan_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    found = find_passages(scan_table(spark, root, "documents"), scan_table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a third of the labelled ones is held out of training."""
    docs = scan_table(spark, root, "documents")
    model = train_language_model(docs.where(~held_out_of("doc_id", 3)))
    return identify_language(docs, model).select(F.col("id").alias("doc_id"), held_out_of("id", 3).alias("held_out"), "lang_pred", "score")


def held_out_of(id_col: str, parts: int):
    """Whether the id's checksum puts a document into the held-out part."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == 1


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    return mix_sources(scan_table(spark, root, "documents")).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that a smaller doc_id already has."""
    return drop_repeated_lines(scan_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def run_language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document; a fifth of the documents is held out of training."""
    docs = scan_table(spark, root, "documents")
    scores = score_texts(docs, docs.where(~held_out_of("doc_id", 5)))
    return scores.select(F.col("id").alias("doc_id"), held_out_of("id", 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal documents, of which the smallest doc_id stays."""
    return near_groups(scan_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def run_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without strings of 100 bytes that start earlier in the corpus."""
    return remove_repeated_bytes(scan_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def run_repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 20 words that start earlier in the corpus."""
    return remove_repeated_phrases(scan_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def run_ngram_join(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by an n-gram overlap of 80% of their union."""
    return jaccard_groups(scan_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def run_lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    found = search(scan_table(spark, root, "documents"), scan_table(spark, root, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def run_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ from each other and from the language."""
    return audit_sources(scan_table(spark, root, "documents"))
