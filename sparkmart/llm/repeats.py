"""Finding sequences of a fixed length that also start earlier in the corpus.

Hashing every window of every text would shuffle many times the corpus. Instead, each window is represented
by its *anchor*, the phrase inside it with the least hash, so equal windows have equal anchors, and one
anchor serves a whole stretch of neighbouring windows. A stretch whose content occurs earlier is a repeat as
a whole. Only stretches that share their anchor with different ones are looked at window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import RangeHash, covered, flat_lists, mix, text_blocks

#: Turns a block's bytes and offsets into a sequence of 64-bit values and n + 1 bounds of the documents in it.
Sequence = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
_MARKER = np.iinfo(np.int64).min
_MANY, _LARGE = 8, 4096
STRETCHES = "key bigint, content bigint, id bigint, start bigint, rest int"
#: Kinds of stretches: not settled yet; repeats an earlier one; to be looked at; the same, with a frequent anchor.
OPEN, REPEAT, LOOK, FREQUENT = range(4)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values."""
    size, count = 1, len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size : width - size + count])


def stretches(values: np.ndarray, bounds: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: first start, end of starts, place and hash of the anchor, hash of the content."""
    sizes = np.maximum(np.diff(bounds) - window + 1, 0)
    begins = np.repeat(bounds[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    if not len(begins):
        return begins, begins, begins, begins.view(np.uint64), begins.view(np.uint64)
    phrases = RangeHash(values, 1).windows(phrase)
    bits = np.uint64(max(24, len(values).bit_length()))
    places = np.arange(len(phrases), dtype=np.uint64)
    anchors = sliding_least((phrases >> bits << bits) | places, window - phrase + 1)[begins] & ((np.uint64(1) << bits) - np.uint64(1))
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (begins[1:] != begins[:-1] + 1)]))
    starts, ends = begins[new], begins[np.append(new[1:], len(begins)) - 1] + 1
    at = anchors[new].astype(np.int64)
    return starts, ends, at, phrases[at], RangeHash(values, 2).of(starts, ends - 1 + window)


def anchored(docs: DataFrame, sequence: Sequence, window: int, phrase: int) -> DataFrame:
    """Stretches of all documents, those settled within a block marked so, ready to be sorted by anchor.

    Of equal stretches in a block only the earliest goes on; an anchor with many different stretches is
    represented by a marker. So each block adds few rows to any anchor, however frequent it is.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            values, bounds = sequence(data, offsets)
            starts, ends, at, keys, contents = stretches(values, bounds, window, phrase)
            owner = np.searchsorted(bounds, starts, "right") - 1
            ids = batch.column("id").to_numpy()[owner]
            order = np.lexsort((starts, ids, contents, keys))
            starts, ends, at, keys, contents, ids, base = (x[order] for x in (starts, ends, at, keys, contents, ids, bounds[owner]))
            new_key = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
            first = new_key | np.concatenate([[True], contents[1:] != contents[:-1]])[: len(keys)]
            run = np.cumsum(new_key) - 1
            many = (np.bincount(run, weights=first) > _MANY)[run] if len(run) else first
            kind = np.where(~first, REPEAT, np.where(many, FREQUENT, OPEN))
            spread = mix(keys + starts.astype(np.uint64))
            table = [np.where(kind == OPEN, keys, spread).view(np.int64), contents.view(np.int64), ids, starts - base, _pack(at - starts, ends - starts, kind)]
            marks = np.flatnonzero(new_key & many)
            markers = [keys[marks].view(np.int64), np.full(len(marks), _MARKER), ids[marks], marks * 0, marks * 0]
            yield _stretch_rows([np.concatenate(x) for x in zip(table, markers, strict=True)])

    return docs.mapInArrow(cut, STRETCHES)


def _stretch_rows(columns: list[np.ndarray]) -> pa.RecordBatch:
    arrays = [pa.array(x.astype(np.int64)) for x in columns[:4]] + [pa.array(columns[4].astype(np.int32))]
    return pa.RecordBatch.from_arrays(arrays, names=["key", "content", "id", "start", "rest"])


def _pack(anchor: np.ndarray, count: np.ndarray, kind: np.ndarray) -> np.ndarray:
    return anchor << 17 | count << 2 | kind


class Parts:
    """Stretches of a block's documents from packed numbers: row, kind, first start in the block, starts, anchor."""

    def __init__(self, column: pa.Array, bounds: np.ndarray):
        self.row, packed = flat_lists(column)
        self.kind, self.count, self.anchor = packed & 3, packed >> 2 & 0x7FFF, packed >> 17 & 0x7FFF
        self.start = (packed >> 32) + bounds[self.row]


def settle(batches: Iterator[pa.RecordBatch], large: int = _LARGE) -> Iterator[pa.RecordBatch]:
    """(id, part) from stretches sorted by key, content, id and start: all but the unique ones, with their kind.

    A stretch with the content of an earlier one repeats it. Any other waits for the end of its key, as its kind
    depends on whether the key has different ones; with more than `large`, the key is known to be frequent and
    nothing waits but the last. So memory stays bounded, however many blocks share a passage.
    """
    waiting = None
    for batch in chain(batches, [None]):
        columns = [np.zeros(0, dtype=np.int64)] * 5 if batch is None else [column.to_numpy() for column in batch.columns]
        keys, contents, ids, starts, rest = columns if waiting is None else [np.concatenate(x) for x in zip(waiting, columns, strict=True)]
        if not len(keys):
            continue
        new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = new_key | np.concatenate([[True], contents[1:] != contents[:-1]])
        run = np.cumsum(new_key) - 1
        different = np.bincount(run, weights=first)[run]
        frequent = (contents[new_key] == _MARKER)[run] | (different > large)
        found = np.where(~first, REPEAT, np.where(different > 1, np.where(frequent, FREQUENT, LOOK), OPEN))
        kind = np.where((rest & 3) == OPEN, rest | found, rest)
        out = ((kind & 3) != OPEN) & (kind > 3)
        if batch is not None:
            wait = np.flatnonzero(first & (run == run[-1]))
            known = frequent[-1] and len(wait) > 2
            waiting = [x[wait[[0, -1]] if known else wait] for x in (keys, contents, ids, starts, rest)]
            if known:
                waiting[1][0], waiting[4][0] = _MARKER, 0
            out[wait[-1:] if known else wait] = False
        yield pa.RecordBatch.from_arrays([pa.array(ids[out]), pa.array(starts[out] << 32 | kind[out])], names=["id", "part"])


def settled(rows: DataFrame) -> DataFrame:
    """(id, parts): the stretches of each document that repeat an earlier one or must be looked at, packed."""
    laid = rows.repartition("key").sortWithinPartitions("key", "content", "id", "start")
    return laid.mapInArrow(lambda batches: settle(batches), "id bigint, part bigint").groupBy("id").agg(F.collect_list("part").alias("parts"))


def joined_runs(ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Starts of repeated windows as packed stretches, neighbours together."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)])[: len(ids)]
    new |= (starts - starts[new][np.cumsum(new) - 1]) % 0x4000 == 0
    first = np.flatnonzero(new)
    last = np.append(first, len(ids))[1:] - 1
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(starts[first] << 32 | (starts[last] - starts[first] + 1) << 2 | REPEAT)], names=["id", "part"])


def repeated(parts: Parts, size: int, window: int) -> np.ndarray:
    """Which places of a block lie in a window that starts earlier."""
    again = parts.kind == REPEAT
    return covered(size, parts.start[again], parts.start[again] + parts.count[again] - 1 + window)


def with_repeats(docs: DataFrame, settled_parts: DataFrame, later: DataFrame) -> DataFrame:
    """Add to each document the list `parts` of all its stretches, `later` (id, part) being those found last."""
    found = later.groupBy("id").agg(F.collect_list("part").alias("more"))
    both = F.concat(*(F.coalesce(c, F.array().cast("array<bigint>")) for c in ("parts", "more")))
    return docs.join(settled_parts, "id", "left").join(found, "id", "left").select("id", "text", both.alias("parts"))
