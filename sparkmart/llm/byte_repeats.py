"""Removal of repeated byte strings with a sparse, range-partitioned suffix array.

Only stretches that share an anchor phrase with different ones need their suffixes compared. Sampled
splitters range-partition those suffixes by their leading bytes, the anchor, so equal strings meet in one
partition and no partition bound separates them. There, all windows are sorted by multikey quicksort, eight
bytes at a time, and of equal ones the earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import RangeHash, random_words, runs, text_blocks
from sparkmart.llm.repeats import FREQUENT, LOOK, Parts, anchored, joined_runs, repeated, settled, with_repeats
from sparkmart.llm.staging import staged

_WINDOWS = 1 << 18


def byte_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return random_words(256, 11)[data], offsets


def equal_windows(text: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the windows that have an equal one, and a group number for each.

    Multikey quicksort: windows are sorted by their first eight bytes, then only those still equal to a
    neighbour by the next eight.
    """
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(text) + 1,), dtype=">u8", buffer=padded, strides=(1,))
    left, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    for step in range(0, width, 8):
        part = eight[starts[left] + min(step, max(0, width - 8))].astype(np.uint64)
        if width < 8:
            part >>= np.uint64(8 * (8 - width))
        order = np.lexsort((part, group))
        left, group, part = left[order], group[order], part[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (part[1:] != part[:-1])])[: len(left)]
        alone = new & np.append(new[1:], True)[: len(left)]
        left, group = left[~alone], (np.cumsum(new) - 1)[~alone]
    return left, group


def suffixes(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """(lead, id, start, text): stretches to look at, led by their anchor; with a frequent anchor, single
    windows led by themselves, each once in a block. Later ones of a block have no text: they are settled."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            parts = Parts(batch.column("parts"), offsets)
            look, often = np.flatnonzero(parts.kind == LOOK), np.flatnonzero(parts.kind == FREQUENT)
            counts = parts.count[often]
            row = np.repeat(parts.row[often], counts)
            place = np.repeat(parts.start[often] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            ids = batch.column("id").to_numpy()
            order = np.arange(0)
            later = np.zeros(0, dtype=bool)
            if len(place):
                hashes = RangeHash(random_words(256, 12)[data]).of(place, place + window)
                order = np.lexsort((place - offsets[row], ids[row], hashes))
                later = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1]])
            row, place = row[order], place[order]
            content = data.tobytes()
            leads = [content[a : a + phrase] for a in (parts.start + parts.anchor)[look].tolist()]
            texts = [content[s : s + n] for s, n in zip(parts.start[look].tolist(), (parts.count[look] - 1 + window).tolist(), strict=True)]
            singles = [None if x else content[s : s + window] for s, x in zip(place.tolist(), later.tolist(), strict=True)]
            rows, starts = np.concatenate([parts.row[look], row]), np.concatenate([parts.start[look], place])
            spread = [x or int(s).to_bytes(8, "little") for x, s in zip(singles, place, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(leads + spread, pa.binary()), pa.array(ids[rows]), pa.array(starts - offsets[rows]), pa.array(texts + singles, pa.binary())],
                names=["lead", "id", "start", "text"],
            )

    return docs.mapInArrow(take, "lead binary, id bigint, start bigint, text binary")


def later_windows(rows: DataFrame, window: int) -> DataFrame:
    """(id, part): windows of the suffixes that start earlier as well.

    Stretches with the same anchor are held together; there are few of them. Single windows are compared one
    after the other, so any number of equal ones may meet.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, again, last = [], 0, [], None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lead, text = row[0], row[3]
                if text is None or len(text) == len(lead):
                    if text is None or lead == last:
                        again.append(row[1:3])
                    last = last if text is None else lead
                    continue
                if size > _WINDOWS and lead != held[-1][0]:
                    yield judge(held)
                    held, size = [], 0
                held.append(row)
                size += len(text) - window + 1
            if len(again) > _WINDOWS:
                yield joined_runs(*np.array(again, dtype=np.int64).T)
                again = []
        if held:
            yield judge(held)
        if again:
            yield joined_runs(*np.array(again, dtype=np.int64).T)

    def judge(held: list[tuple]) -> pa.RecordBatch:
        texts = [x[3] for x in held]
        sizes = np.array([len(x) for x in texts])
        counts = np.maximum(sizes - window + 1, 0)
        ids, starts = (np.array([x[i] for x in held], dtype=np.int64) for i in (1, 2))
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owner = np.repeat(np.arange(len(held)), counts)
        left, group = equal_windows(np.frombuffer(b"".join(texts), dtype=np.uint8), (np.cumsum(sizes) - sizes)[owner] + within, window)
        doc, place = ids[owner[left]], (starts[owner] + within)[left]
        order = np.lexsort((place, doc, group))
        again = order[np.concatenate([[False], group[order][1:] == group[order][:-1]])[: len(order)]]
        return joined_runs(doc[again], place[again])

    return rows.repartitionByRange("lead").sortWithinPartitions("lead", "id", "start").mapInArrow(compare, "id bigint, part bigint")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100, phrase: int = 36) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept (the bytes that stay).

    A byte goes if it lies in a string of `window` bytes that also starts earlier: in a document with a
    smaller integer id, or further to the front of the same one. A null text is empty. A document without an
    id keeps all its bytes; rows with the same id count as one document.
    """
    columns = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = columns.where("id is not null")
    found = staged(settled(anchored(named, byte_values, window, phrase)))
    to_look = found.where(F.exists("parts", lambda p: p.bitwiseAND(F.lit(3)) >= LOOK))
    later = later_windows(suffixes(named.join(to_look, "id"), window, phrase), window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            gone = repeated(Parts(batch.column("parts"), offsets), len(data), window)
            removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
            spans = np.searchsorted(runs(gone, offsets)[0], offsets)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(offsets - removed), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(np.diff(x)) for x in (offsets, removed, spans)), kept.cast(pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    unnamed = columns.where("id is null").withColumn("parts", F.array().cast("array<bigint>"))
    return with_repeats(named, found, later).unionByName(unnamed).mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
