"""Finding benchmark passages in documents with an Aho-Corasick automaton.

Every window of consecutive words of a benchmark item is one pattern over normalised text (ASCII letters
small, words joined by one blank). Each document is normalised and scanned once; word places found there
lead back to byte ranges of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import ALNUM, LOWER, covered, text_blocks

#: Small letters for capitals, a blank for every byte that is in no word.
NORMAL = np.where(ALNUM, LOWER, 0x20).astype(np.uint8).tobytes()
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(WORD.encode())
SCHEMA = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>"


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def window_patterns(items: list[tuple[str | None, str]], width: int) -> dict[str, tuple[int, list[str | None]]]:
    """Each window as text between blanks: how many words it has, and the items that hold it."""
    found: dict[str, tuple[int, list[str | None]]] = {}
    for item, text in items:
        words = [w.decode("latin-1") for w in normal_words(text.encode())]
        for i in range(max(1, len(words) - width + 1) if words else 0):
            window = words[i : i + width]
            found.setdefault(f" {' '.join(window)} ", (len(window), []))[1].append(item)
    return found


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", width: int = 10, words_per_automaton: int = 50_000,
) -> DataFrame:
    """One row per document: id, n_words, n_hit (words inside a benchmark window), items, spans.

    `items` are the distinct ids whose windows occur; `spans` are the hit passages as byte ranges of the
    original text. An item shorter than `width` words is one window; one without words has none. A null
    text has no words. Items without an id are searched for like all others, but not listed. A benchmark too large for one automaton of `words_per_automaton` words is dealt
    over several, and documents pass through them one after the other.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    n_words = items.agg(F.coalesce(F.sum(F.regexp_count("text", F.lit(WORD))), F.lit(0))).first()[0]
    shards = int(n_words // words_per_automaton) + 1
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard)
        patterns = window_patterns([(r["item"], r["text"]) for r in part.collect()], width)
        shared = docs.sparkSession.sparkContext.broadcast(patterns)
        columns = ["id"] if shard == shards - 1 else ["id", "text"]
        kept = ", ".join(f"`{c}` {found.schema[c].dataType.simpleString()}" for c in columns)
        found = found.mapInArrow(_scanner(shared, columns), f"{kept}, {SCHEMA}")
    return found


def _scanner(shared, columns: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = shared.value
        automaton = ahocorasick.Automaton()
        for window, value in patterns.items():
            automaton.add_word(window, value)
        automaton.make_automaton()
        for batch, data, offsets in text_blocks(batches):
            earlier = batch.column("items").to_pylist() if "items" in batch.schema.names else None
            spans = batch.column("spans").to_pylist() if earlier else None
            out: dict[str, list] = defaultdict(list)
            for i in range(len(batch)):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                words = normal_words(text)
                line = f" {b' '.join(words).decode('latin-1')} "
                hits = [(end, n, held) for end, (n, held) in automaton.iter(line)] if patterns else []
                items = {item for _, _, held in hits for item in held if item is not None} | set(earlier[i] if earlier else ())
                ranges = np.zeros((0, 2), dtype=np.int64)
                if hits or (spans and spans[i]):
                    places = np.array([m.span() for m in _WORD.finditer(text)])
                    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 0x20)
                    lasts = np.searchsorted(blanks, np.array([end for end, _, _ in hits], dtype=int))
                    inside = covered(len(words), lasts - np.array([n for _, n, _ in hits], dtype=int), lasts)
                    for span in spans[i] if spans else ():
                        inside |= (places[:, 0] >= span["start"]) & (places[:, 1] <= span["end"])
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
                    ranges = np.stack([places[edges[::2], 0], places[edges[1::2] - 1, 1]], axis=1)
                    out["n_hit"].append(int(inside.sum()))
                else:
                    out["n_hit"].append(0)
                out["n_words"].append(len(words))
                out["items"].append(sorted(items))
                out["spans"].append([{"start": int(s), "end": int(e)} for s, e in ranges])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns]
                + [pa.array(out["n_words"], pa.int64()), pa.array(out["n_hit"], pa.int64()), pa.array(out["items"], pa.list_(pa.string())),
                   pa.array(out["spans"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=[*columns, "n_words", "n_hit", "items", "spans"],
            )

    return scan
