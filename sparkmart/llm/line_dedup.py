"""Line deduplication against levelled sorted runs of line hashes.

Documents are taken in batches, smallest ids first. A batch's line keys are anti-joined with the runs of
all earlier batches; what is new becomes a run of its own. When a level holds `fanout` runs, they are merged
into one run of the next level, so a batch meets few runs however many came before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import LOWER, SPACE, RangeHash, flat_lists, mix, random_words, text_blocks
from sparkmart.llm.staging import staged

KEY = ["high", "low"]


class Lines:
    """The lines of a block: byte ranges, owner, two hashes of the key and whether it is long enough.

    A line's key is the line without white space at its ends, ASCII letters small.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, shortest: int):
        breaks = np.flatnonzero(data == 0x0A)
        self.starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        self.ends = np.sort(np.concatenate([offsets[1:], breaks]))
        solid = np.flatnonzero(~SPACE[data])
        first, last = np.searchsorted(solid, self.starts), np.searchsorted(solid, self.ends) - 1
        filled = first <= last
        s = np.where(filled, solid[np.minimum(first, len(solid) - 1)] if len(solid) else 0, 0)
        e = np.where(filled, solid[np.maximum(last, 0)] + 1 if len(solid) else 0, 0)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.long = points[e] - points[s] >= shortest
        values = random_words(256, 7)[LOWER][data]
        self.high, self.low = (RangeHash(values, seed).of(s, e).view(np.int64) for seed in (1, 2))
        self.counts = np.diff(np.searchsorted(breaks, offsets)) + 1
        self.owner = np.repeat(np.arange(len(offsets) - 1), self.counts)


def line_keys(docs: DataFrame, shortest: int) -> DataFrame:
    """(id, high, low) of the line keys of each document that have at least `shortest` characters."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_blocks(batches):
            lines = Lines(data, offsets, shortest)
            rows = np.unique(np.stack([lines.owner, lines.high, lines.low], axis=1)[lines.long], axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows[:, 0])), pa.array(rows[:, 1]), pa.array(rows[:, 2])], names=["id", *KEY])

    return docs.mapInArrow(keys, f"id {docs.schema['id'].dataType.simpleString()}, high bigint, low bigint")


class LineRuns:
    """Keys seen so far, as runs sorted by key in levels."""

    def __init__(self, fanout: int = 3):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Rows (id, high, low) of the batch whose line goes: the key is in a run, or a smaller id of the batch has it."""
        new = batch.groupBy(*KEY).agg(F.min("id").alias("id"))
        for run in (run for level in self.levels for run in level):
            new = new.join(run, KEY, "left_anti")
        new = staged(new.sortWithinPartitions(*KEY))
        self._store(new.select(*KEY), 0)
        return batch.join(new, ["id", *KEY], "left_anti")

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.unionByName(other)
            self.levels[level] = []
            self._store(staged(merged.repartition(*KEY).sortWithinPartitions(*KEY)), level + 1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """One row per document: id, n_lines, n_dropped, text (the lines that stay, joined by line feeds).

    A line whose key has at least `shortest` characters stays only in the smallest numeric id that has it,
    there as often as it occurs. A null or empty text is one empty line. Documents without an id keep all
    lines and take part in nothing; rows with the same id count as one document.
    """
    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keys = staged(line_keys(columns.where("id is not null"), shortest))
    cuts = keys.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 10_000)).first()[0] if batches > 1 else None
    runs, dropped = LineRuns(fanout), []
    bounds = [None, *sorted(set(cuts or [])), None]
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        above = F.lit(True) if low is None else F.col("id") > low
        below = F.lit(True) if high is None else F.col("id") <= high
        dropped.append(runs.add(keys.where(above & below)))
    gone = dropped[0]
    for other in dropped[1:]:
        gone = gone.unionByName(other)
    gone = gone.distinct().groupBy("id").agg(F.collect_list("high").alias("high"), F.collect_list("low").alias("low"))
    return columns.join(gone, "id", "left").mapInArrow(_without_lines(shortest), f"id {columns.schema['id'].dataType.simpleString()}, n_lines bigint, n_dropped bigint, text string")


def _without_lines(shortest: int):
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = [np.uint64(x) for x in random_words(2, 9)]
        for batch, data, offsets in text_blocks(batches):
            lines = Lines(data, offsets, shortest)
            (owner, high), low = flat_lists(batch.column("high")), flat_lists(batch.column("low"))[1]
            sign = lambda o, h, low: mix(h ^ mix(low + salt[0]) ^ mix(o.astype(np.uint64) + salt[1]))
            gone = lines.long & np.isin(sign(lines.owner, lines.high.view(np.uint64), lines.low.view(np.uint64)), sign(owner, high.view(np.uint64), low.view(np.uint64)))
            n_dropped = np.bincount(lines.owner[gone], minlength=len(batch))
            last = np.cumsum(lines.counts)
            texts = []
            for i in range(len(batch)):
                if n_dropped[i]:
                    places = np.arange(last[i] - lines.counts[i], last[i])
                    texts.append(b"\n".join(data[lines.starts[k] : lines.ends[k]].tobytes() for k in places[~gone[places]]))
                else:
                    texts.append(data[offsets[i] : offsets[i + 1]].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lines.counts), pa.array(n_dropped), pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_lines", "n_dropped", "text"])

    return rewrite
