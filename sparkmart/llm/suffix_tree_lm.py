"""Language-model scoring with a probabilistic suffix tree, and a word unigram baseline.

The tree has contexts of any number of whole words (see word_contexts). Its root gives each word, known or not, the
probability of its spelling: that of a tree over bytes, whose contexts are the one or two bytes before a place, or all
of the word so far, however long. In both, a context is a state only if what comes next diverges enough from what
follows its suffix, and each state's distribution is smoothed towards its suffix's. A text is the sequence of its
words and an end.

The spelling of a word does not depend on its neighbours. So the tree over bytes is counted and applied on the table
of distinct words: words with the same beginning lie together in one task, which finds the states of that branch and
scores its words with them. Both trees grow with the texts, and only short or frequent contexts are ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.blocks import LOWER, SPACE, Words, mix, text_blocks
from sparkmart.llm.staging import staged
from sparkmart.llm.word_contexts import ANY, END, contexts, pair_keys, tokens, word_contexts

#: Bytes that UTF-8 never uses: the end of a word, and the end of a text, which also stands before each word.
WORD_END, EDGE = 0xFE, 0xFF
STEM = 3
_HELD = 1 << 19
_WORDS_AT_ONCE = 1 << 16


def distinct_words(data: np.ndarray, offsets: np.ndarray, learn: bool) -> pa.Table:
    """(key, word, n): the different words of a block and the end of texts; n is 0 unless they are to be learned."""
    words = Words(data, offsets, ~SPACE, fold=True)
    keys, first, n = np.unique(words.hashes.view(np.int64), return_index=True, return_counts=True)
    letters = LOWER[data[~SPACE[data]]]
    bounds = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    every = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    content = pa.concat_arrays([every.take(pa.array(first)).cast(pa.binary()), pa.array([bytes([EDGE])], pa.binary())])
    times = np.append(n, len(offsets) - 1) if learn else np.zeros(len(keys) + 1, dtype=np.int64)
    return pa.table({"key": np.append(keys, END), "word": content, "n": times})


def vocabulary_of(docs: DataFrame, learn: bool) -> DataFrame:
    """(key, word, n) of all texts, summed up in the tasks first."""

    def merged(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by(["key", "word"]).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(["key", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for _, data, offsets in text_blocks(batches):
            held.append(distinct_words(data, offsets, learn))
            if sum(map(len, held)) > 2 * _HELD:
                held = [merged(held)]
                if len(held[0]) > _HELD:
                    yield from held.pop().to_batches()
        if held:
            yield from merged(held).to_batches()

    return docs.select("text").mapInArrow(count, "key bigint, word binary, n bigint")


def flat_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each with its end, and n + 1 bounds. The end of a text has none of its own."""
    contents = [x if x == bytes([EDGE]) else x + bytes([WORD_END]) for x in column.to_pylist()]
    return np.frombuffer(b"".join(contents), dtype=np.uint8), np.cumsum([0] + [len(x) for x in contents])


def bytes_before(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The two bytes before each byte of a word as one number, EDGE where the word has not begun."""
    padded = np.concatenate([[EDGE, EDGE], data]).astype(np.int64)
    before = padded[:-2] << 8 | padded[1:-1]
    before[bounds[:-1]] = EDGE << 8 | EDGE
    second = bounds[:-1][np.diff(bounds) > 1] + 1
    before[second] = EDGE << 8 | padded[second + 1]
    return before


@dataclass
class ShortContexts:
    """probs: a row of 256 next-byte probabilities for each state of up to two bytes; state: that of every two bytes."""

    probs: np.ndarray
    state: np.ndarray

    def of(self, data: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self.probs[self.state[before], data]


def short_contexts(vocabulary: DataFrame, min_gain: float, prior: float) -> ShortContexts:
    """States of up to two bytes. There can't be more than 65,793 of them, whatever the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 24, dtype=np.int64)
        for batch in batches:
            data, bounds = flat_words(batch.column("word"))
            np.add.at(total, bytes_before(data, bounds) << 8 | data, np.repeat(batch.column("n").to_numpy(), np.diff(bounds)))
        codes = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(total[codes])], names=["code", "n"])

    sums = vocabulary.where("n > 0").select("word", "n").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    return _short_states(sums["code"].to_numpy(dtype=np.int64), sums["n"].to_numpy(dtype=float), min_gain, prior)


def _short_states(codes: np.ndarray, n: np.ndarray, min_gain: float, prior: float) -> ShortContexts:
    levels = []
    for width in (1, 1 << 8, 1 << 16):
        contexts, row = np.unique((codes >> 8) % width, return_inverse=True)
        counts = np.zeros((len(contexts), 256))
        np.add.at(counts, (row, codes & 0xFF), n)
        levels.append((contexts, counts))
    probs = [(levels[0][1].sum(axis=0, keepdims=True) + prior / 256) / (n.sum() + prior)]
    state = np.zeros(1 << 16, dtype=np.int32)
    for depth, (contexts, counts) in enumerate(levels[1:], 1):
        below = np.concatenate(probs)
        suffix = below[state[contexts]]
        keep = gains(counts, counts.sum(axis=1, keepdims=True), suffix).sum(axis=1) > min_gain
        probs.append((counts[keep] + prior * suffix[keep]) / (counts[keep].sum(axis=1, keepdims=True) + prior))
        places = len(below) + np.arange(keep.sum())
        if depth == 1:
            state.reshape(256, 256)[:, contexts[keep]] = places
        else:
            state[contexts[keep]] = places
    return ShortContexts(np.concatenate(probs), state)


def gains(times: np.ndarray, total: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """What a context tells about each next byte: its count times the log of its share over the expected one."""
    share = times / np.maximum(total, 1)
    return times * np.log(np.where(times > 0, share / expected, 1.0))


def word_scores(column: pa.Array, n: np.ndarray, short: ShortContexts, min_gain: float, prior: float) -> np.ndarray:
    """log10 probability of each of some sorted words, which hold all words with their first STEM bytes.

    In sorted order the words with the same beginning are neighbours, so the counts of a context and of each
    next byte are sums over runs. Words that share their beginning with no other one any more are finished together.
    """
    data, bounds = flat_words(column)
    expected = short.of(data, bytes_before(data, bounds))
    probs, sizes = expected.copy(), np.diff(bounds)
    alone_from = sizes.copy()
    here = np.flatnonzero(sizes > STEM)
    run = np.zeros(len(here), dtype=np.int64)
    for k in range(STEM):
        letter = data[bounds[here] + k]
        run = np.cumsum(np.concatenate([[0], (run[1:] != run[:-1]) | (letter[1:] != letter[:-1])]))[: len(here)]
    depth = STEM
    while len(here):
        letter = data[bounds[here] + depth]
        changes = (run[1:] != run[:-1]) | (letter[1:] != letter[:-1])
        following = np.cumsum(np.concatenate([[0], changes]))[: len(here)]
        run = np.unique(run, return_inverse=True)[1]
        total, times = np.bincount(run, weights=n[here]), np.bincount(following, weights=n[here])
        first = np.searchsorted(following, np.arange(len(times)))
        at = bounds[here] + depth
        gain = np.bincount(run[first], weights=gains(times, total[run[first]], expected[at[first]]))
        states = gain[run] > min_gain
        probs[at[states]] = (times[following] + prior * expected[at])[states] / (total[run] + prior)[states]
        depth += 1
        lone = np.bincount(following)[following] == 1
        alone_from[here[lone]] = depth
        go_on = ~lone & (sizes[here] > depth)
        here, run = here[go_on], following[go_on]
    word = np.repeat(np.arange(len(sizes)), sizes)
    rest = np.arange(len(data)) - bounds[word] >= alone_from[word]
    times = n[word].astype(float)
    rest &= -times * np.log(expected) > min_gain
    probs[rest] = ((times + prior * expected) / (times + prior))[rest]
    return np.add.reduceat(np.log10(probs), bounds[:-1]) if len(sizes) else np.zeros(0)


def scored_words(vocabulary: DataFrame, min_gain: float, prior: float) -> DataFrame:
    """(key, n, score): the log10 probability of each word under the tree learned from all words and their n."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(short_contexts(vocabulary, min_gain, prior))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            stems = table["stem"].to_numpy()
            cut = int(np.searchsorted(stems, stems[-1])) if len(table) > _WORDS_AT_ONCE else 0
            if cut:
                yield scored(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and len(rest):
            yield scored(rest)

    def scored(table: pa.Table) -> pa.RecordBatch:
        scores = word_scores(table["word"].combine_chunks(), table["n"].to_numpy(), shared.value, min_gain, prior)
        return pa.RecordBatch.from_arrays([table["key"].combine_chunks(), table["n"].combine_chunks(), pa.array(scores)], names=["key", "n", "score"])

    stem = F.xxhash64(F.substring("word", 1, STEM)).alias("stem")
    laid = vocabulary.select(stem, "key", "word", "n").repartition("stem").sortWithinPartitions("stem", "word")
    return laid.mapInArrow(score, "key bigint, n bigint, score double")


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", common_words: int = 1 << 18, min_gain: float = 20.0, prior: float = 8.0) -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score, score.

    `score` is the log10 probability of the text's words and its end under a suffix tree learned from all texts of
    `training`; `base_score` that under add-half word frequencies of the same texts. A null text is empty. Words and
    contexts that make up more than one in `common_words` of all places, of which there can't be more than that for each
    length, are broadcast with their scores; all others are joined with theirs.
    """
    texts, learned = docs.select(F.col(text_col).alias("text")), training.select(F.col(text_col).alias("text"))
    both = vocabulary_of(learned, True).unionByName(vocabulary_of(texts, False))
    vocabulary = staged(both.groupBy("key", "word").agg(F.sum("n").alias("n")))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    words = staged(scored_words(vocabulary, min_gain, prior))
    phrases, states = word_contexts(learned, words, min_gain, prior)
    base = F.log10((F.col("n") + 0.5) / F.lit(float(total + 0.5 * (distinct + 1))))
    entries = words.select("key", "n", (F.col("n") > 0).cast("bigint").alias("known"), base.alias("base"), F.col("score").alias("gain"))
    entries = entries.unionByName(phrases.select("key", "n", F.lit(0).cast("bigint").alias("known"), F.lit(0.0).alias("base"), F.col("score").alias("gain")))
    common = entries.where(F.col("n") * common_words > total).toPandas().sort_values("key")
    values = [np.append(common[c].to_numpy(dtype=np.float64), 0.0) for c in ("known", "base", "gain")]
    shared = docs.sparkSession.sparkContext.broadcast((common["key"].to_numpy(dtype=np.int64), values, states))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, states = shared.value
        for batch, data, offsets in text_blocks(batches):
            own = np.arange(len(batch))
            found, sizes = tokens(data, offsets)
            owner = np.repeat(own, sizes)
            parts = [(owner, found)]
            for places, context, _ in contexts(found, sizes, states):
                for following in (ANY, found[places].view(np.uint64)):
                    pairs = pair_keys(context, following)
                    held = states.holds(pairs)
                    parts.append((owner[places[held]], pairs[held].view(np.int64)))
            owner, found = (np.concatenate(x) for x in zip(*parts, strict=True))
            at = np.searchsorted(keys, found)
            here = (np.append(keys, 0)[at] == found) & (at < len(keys))
            at = np.where(here, at, len(keys))
            pairs, times = np.unique(np.stack([owner[~here], found[~here]], axis=1), axis=0, return_counts=True)
            rows = pa.array(np.concatenate([own, pairs[:, 0]]))
            # The rows of the documents themselves count no word; their keys only spread them.
            spread = mix(batch.column("row").to_numpy()).view(np.int64)
            none = np.zeros(len(times), dtype=np.int64)
            known, base, gain = (np.concatenate([np.bincount(owner, weights=x[at], minlength=len(batch)), none]) for x in values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(rows), batch.column("id").take(rows), pa.array(np.concatenate([spread, pairs[:, 1]])), pa.array(np.concatenate([own * 0, times])),
                 pa.array(np.concatenate([sizes, none])), pa.array(known.astype(np.int64)), pa.array(base), pa.array(gain)],
                names=["row", "id", "key", "times", "n_tokens", "n_known", "base_score", "score"],
            )

    columns = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    parts = columns.mapInArrow(scan, f"row bigint, id {kind}, key bigint, times bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    seen = parts.join(entries.drop("n"), "key", "left")
    added = lambda column, value: F.sum(F.col(column) + F.col("times") * F.coalesce(value, F.lit(0))).alias(column)
    return seen.groupBy("row", "id").agg(
        F.sum("n_tokens").alias("n_tokens"), added("n_known", "known"), F.lit(total).cast("bigint").alias("train_tokens"), added("base_score", "base"), added("score", "gain"),
    ).drop("row")
