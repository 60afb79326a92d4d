"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams per language are summed by Spark into matrices of log probabilities, each for a
bounded number of languages. One matrix after another is broadcast, and each worker scores whole batches in
numpy, keeping the best language so far.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.staging import staged

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")  # also matches other numbers such as ½
_GAP = "  "
_CHARS = 1 << 19


@dataclass
class LanguageModel:
    """Log probabilities of hashed n-grams (languages x buckets, in blocks of languages) and of the languages themselves."""

    languages: list[str]
    languages_at_once: int
    log_probs: list[Broadcast[np.ndarray]]
    priors: np.ndarray
    orders: tuple[int, ...]


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTER.finditer(text or ""))


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts in small letters: first and last index, code points, and n + 1 offsets."""
    low = [(t or "").lower() + _GAP for t in texts]
    ends = np.concatenate([[0], np.cumsum([len(t) for t in low])])
    i = 0
    while i < len(low):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + _CHARS, "right")) - 1)
        yield i, j, np.frombuffer("".join(low[i:j]).encode("utf-32-le", "replace"), dtype=np.uint32), ends[i : j + 1] - ends[i]
        i = j


def ngram_buckets(points: np.ndarray, order: int, buckets: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each code point; the last ones run into blanks."""
    code = points * np.uint32(0x9E3779B1)
    for k in range(1, order):
        code[:-k] = (code[:-k] ^ (code[:-k] >> np.uint32(15))) * np.uint32(0x85EBCA77) + points[k:]
    code *= np.uint32(0xC2B2AE3D)
    return ((code ^ (code >> np.uint32(16))) % np.uint32(buckets)).astype(np.int32)


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
    rows_per_language: int = 4000, languages_at_once: int = 200, buckets: int = 1 << 15, orders: tuple[int, ...] = (2, 3),
) -> LanguageModel:
    """Learn from about `rows_per_language` labelled rows of each language, picked by a hash of the key.

    Rows without text or label are left out. All labels are learned, `languages_at_once` in one pass.
    """
    spark = docs.sparkSession
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.pmod(F.xxhash64(key_col, F.lit(6)), F.lit(1 << 20)).alias("key"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = np.array([sizes[x] for x in languages], dtype=float)
    model = LanguageModel(languages, languages_at_once, [], np.log(share / share.sum()), orders)
    for start in range(0, len(languages), languages_at_once):
        block = languages[start : start + languages_at_once]
        below = F.create_map(*[F.lit(x) for lang in block for x in (lang, min(1 << 20, int(rows_per_language / sizes[lang] * (1 << 20)) + 1))])
        sample = labelled.where(F.col("lang").isin(block)).where(F.col("key") < F.element_at(below, F.col("lang")))
        model.log_probs.append(spark.sparkContext.broadcast(_log_probs(sample, block, buckets, orders)))
    return model


def _log_probs(sample: DataFrame, languages: list[str], buckets: int, orders: tuple[int, ...]) -> np.ndarray:
    place = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), buckets), dtype=np.int64)
        for batch in batches:
            labels = batch.column("lang").to_pylist()
            for i, j, points, ends in _blocks(batch.column("text").to_pylist()):
                row = np.repeat([place[x] for x in labels[i:j]], np.diff(ends))
                for order in orders:
                    total += np.bincount(row * buckets + ngram_buckets(points, order, buckets), minlength=total.size).reshape(total.shape)
        which, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"language": pa.array(which, pa.int32()), "bucket": pa.array(bucket, pa.int32()), "n": pa.array(total[which, bucket], pa.int64())})

    sums = sample.select("text", "lang").mapInArrow(count, "language int, bucket int, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), buckets), 0.5)
    counts[sums["language"], sums["bucket"]] += sums["n"]
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score (posterior probability of that language).

    A text that is null or has no letter is `und` with score 0, as is every text under an empty model.
    """
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(float("-inf")).alias("best"), F.lit(0.0).alias("odds"))
    for k, shared in enumerate(model.log_probs):
        block = slice(k * model.languages_at_once, (k + 1) * model.languages_at_once)
        found = _better(staged(found) if k else found, shared, model.languages[block], model.priors[block], model.orders, k + 1 < len(model.log_probs))
    return found.select("id", "lang_pred", F.when(F.col("odds") > 0, 1 / F.col("odds")).otherwise(0.0).alias("score"))


def _better(found: DataFrame, shared: Broadcast[np.ndarray], languages: list[str], priors: np.ndarray, orders: tuple[int, ...], keep_text: bool) -> DataFrame:
    """Each row with the better of its language so far and the best of these.

    `best` is that language's log score, `odds` the sum of all scores so far as a multiple of it.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probs = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = np.tile(priors, (len(texts), 1))
            for i, j, points, ends in _blocks(texts):
                for order in orders:
                    at = ngram_buckets(points, order, log_probs.shape[1])
                    for k, row in enumerate(log_probs):
                        sums = np.concatenate([[0.0], np.cumsum(row[at], dtype=np.float64)])
                        scores[i:j, k] += sums[ends[1:]] - sums[ends[:-1]]
            known = np.array([has_letter(t) for t in texts], dtype=bool)
            before, odds = (batch.column(c).to_numpy() for c in ("best", "odds"))
            top = scores.max(axis=1)
            best = np.maximum(before, top)
            odds = odds * np.exp(before - best) + np.exp(scores - best[:, None]).sum(axis=1)
            labels = [languages[i] if new else old for i, new, old in zip(scores.argmax(axis=1), known & (top > before), batch.column("lang_pred").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text") if keep_text else pa.nulls(len(batch), pa.string()), pa.array(labels, pa.string()), pa.array(best), pa.array(np.where(known, odds, 0.0))],
                names=["id", "text", "lang_pred", "best", "odds"],
            )

    return found.mapInArrow(predict, f"id {found.schema['id'].dataType.simpleString()}, text string, lang_pred string, best double, odds double")
