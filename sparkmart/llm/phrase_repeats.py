"""Removal of repeated passages with automata of recurring phrases.

Phrases that recur in different surroundings are confirmed first. The documents of each shard that hold any
are streamed through an Aho-Corasick automaton compiled from that shard's phrases, which locates every
occurrence. The word windows around the occurrences then decide which passages start earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import SPACE, RangeHash, Words, covered, text_blocks
from sparkmart.llm.repeats import LOOK, REPEAT, Parts, anchored, joined_runs, repeated, settled, with_repeats
from sparkmart.llm.staging import staged


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(data, offsets, ~SPACE, fold=False)
    return words.hashes, words.bounds


def phrase_occurrences(texts: list[str], phrases: set[str]) -> list[np.ndarray]:
    """For each text of words with a blank around each, the first words of all occurrences of the phrases."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(phrase, phrase.count(" ") - 1)
    automaton.make_automaton()
    found = []
    for text in texts:
        hits = np.array(list(automaton.iter(text)) if phrases else [], dtype=np.int64).reshape(-1, 2)
        blanks = np.flatnonzero(np.frombuffer(text.encode("latin-1"), dtype=np.uint8) == 0x20)
        found.append(np.searchsorted(blanks, hits[:, 0]) - hits[:, 1])
    return found


def located_windows(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """(high, low, id, start): hashes of the word windows around recurring phrases, each once in a block.

    Later ones of a block are settled and have a start below 0: -1 - start.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            values, bounds = word_values(data, offsets)
            parts = Parts(batch.column("parts"), bounds)
            texts = [f" {b' '.join(data[s:e].tobytes().split()).decode('latin-1')} " for s, e in zip(offsets[:-1], offsets[1:], strict=True)]
            words = Words(data, offsets, ~SPACE, fold=False)
            content = data.tobytes()
            look = parts.kind >= LOOK
            firsts = (parts.start + parts.anchor)[look]
            phrases = {f" {b' '.join(content[s:e].split()).decode('latin-1')} " for s, e in zip(words.starts[firsts].tolist(), words.ends[firsts + phrase - 1].tolist(), strict=True)}
            at = [found + b for found, b in zip(phrase_occurrences(texts, phrases), bounds[:-1], strict=True)]
            row, at = np.repeat(np.arange(len(batch)), [len(x) for x in at]), np.concatenate(at)
            low, high = np.maximum(at - window + phrase, bounds[row]), np.minimum(at, bounds[row + 1] - window)
            fits = low <= high
            wanted = covered(len(values), low[fits], high[fits] + 1)
            again = parts.kind == REPEAT
            wanted &= ~covered(len(values), parts.start[again], parts.start[again] + parts.count[again])
            places = np.flatnonzero(wanted)
            owner = np.searchsorted(bounds, places, "right") - 1
            ids, starts = batch.column("id").to_numpy()[owner], places - bounds[owner]
            keys = [RangeHash(values, seed).of(places, places + window).view(np.int64) for seed in (1, 2)]
            order = np.lexsort((starts, ids, keys[1], keys[0]))
            keys, ids, starts = [k[order] for k in keys], ids[order], starts[order]
            later = np.concatenate([[False], (keys[0][1:] == keys[0][:-1]) & (keys[1][1:] == keys[1][:-1])])[: len(order)]
            yield pa.RecordBatch.from_arrays([pa.array(np.where(later, ids ^ starts, keys[0])), pa.array(keys[1]), pa.array(ids), pa.array(np.where(later, -1 - starts, starts))], names=["high", "low", "id", "start"])

    return docs.mapInArrow(locate, "high bigint, low bigint, id bigint, start bigint")


def later_windows(rows: DataFrame) -> DataFrame:
    """(id, part): the windows that start earlier as well."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            high, low, ids, starts = (column.to_numpy() for column in batch.columns)
            if not len(ids):
                continue
            fresh = np.flatnonzero(starts >= 0)
            pairs = np.stack([high[fresh], low[fresh]], axis=1)
            before = np.concatenate([pairs[:1] ^ 1 if last is None else last, pairs])
            again = fresh[(before[1:] == before[:-1]).all(axis=1)]
            last = before[-1:] if len(fresh) else last
            known = np.flatnonzero(starts < 0)
            yield joined_runs(np.concatenate([ids[again], ids[known]]), np.concatenate([starts[again], -1 - starts[known]]))

    laid = rows.repartition("high", "low").sortWithinPartitions("high", "low", "id", "start")
    return laid.mapInArrow(compare, "id bigint, part bigint")


def remove_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, phrase: int = 10) -> DataFrame:
    """One row per document: id, n_words, n_removed, text (the words that stay, joined by one blank).

    A word goes if it lies in a passage of `window` words that also starts earlier: in a document with a
    smaller integer id, or further to the front of the same one. A null text has no words. A document
    without an id keeps all its words; rows with the same id count as one document.
    """
    columns = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = columns.where("id is not null")
    found = staged(settled(anchored(named, word_values, window, phrase)))
    to_look = found.where(F.exists("parts", lambda p: p.bitwiseAND(F.lit(3)) >= LOOK))
    later = later_windows(located_windows(named.join(to_look, "id"), window, phrase))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            words = Words(data, offsets, ~SPACE, fold=False)
            gone = repeated(Parts(batch.column("parts"), words.bounds), len(words.starts), window)
            removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
            dropped = covered(len(data), words.starts[gone], words.ends[gone])
            texts = []
            for i in range(len(batch)):
                text = data[offsets[i] : offsets[i + 1]]
                texts.append(b" ".join((text[~dropped[offsets[i] : offsets[i + 1]]] if removed[i + 1] > removed[i] else text).tobytes().split()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(words.bounds)), pa.array(np.diff(removed)), pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])

    unnamed = columns.where("id is null").withColumn("parts", F.array().cast("array<bigint>"))
    return with_repeats(named, found, later).unionByName(unnamed).mapInArrow(cut, "id bigint, n_words bigint, n_removed bigint, text string")
