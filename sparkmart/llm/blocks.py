"""Texts of Arrow batches as flat byte arrays: word bounds, line bounds and rolling hashes in numpy.

Python workers get document batches from Spark and work on *blocks*: runs of whole documents whose
texts together stay near BLOCK_BYTES, so memory follows the block size or, beyond it, the longest
single text. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Bytes of white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of alphanumeric words: ASCII digits and letters, and all bytes of non-ASCII characters.
ALNUM = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
#: ASCII capitals to small letters, everything else unchanged.
LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """n reproducible 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


#: Numbers handled at once, so that they stay in the processor's cache.
_STEP = 1 << 14
_PRIME = np.uint64((1 << 31) - 1)
_POWERS: dict[int, np.ndarray] = {}


def _fold(x: np.ndarray) -> np.ndarray:
    """Change x to smaller numbers with the same remainder by the prime: sum of its low 31 bits and the rest."""
    high = x >> np.uint64(31)
    x &= _PRIME
    x += high
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo the prime; the longest list so far of each base is kept."""
    known = _POWERS.get(base, np.ones(1, dtype=np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), int(_PRIME))) % _PRIME])
    _POWERS[base] = known
    return known[:n]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit values, equal for equal content at any place.

    Two polynomials modulo a prime, each over half of the bits and with a base of its own. Modulo a power of
    two, some patterned sequences would collide whatever the base.
    """

    def __init__(self, values: np.ndarray, seed: int = 1):
        bases = [int(x) % (int(_PRIME) - 2) + 2 for x in random_words(2, 77 + seed)]
        self.inverses = [pow(base, -1, int(_PRIME)) for base in bases]
        self.sums = [np.zeros(len(values) + 1, dtype=np.uint64) for _ in bases]
        for base, sums, shift in zip(bases, self.sums, (np.uint64(0), np.uint64(33)), strict=True):
            factors = powers(base, len(values))
            for i in range(0, len(values), _STEP):
                sums[i + 1 : i + 1 + _STEP] = _fold((values[i : i + _STEP] >> shift & _PRIME) * factors[i : i + _STEP])
            np.cumsum(sums, out=sums)

    def _joined(self, first: slice | np.ndarray, last: slice | np.ndarray, lengths: np.ndarray | np.uint64) -> np.ndarray:
        halves = []
        for sums, inverse in zip(self.sums, self.inverses, strict=True):
            half = _fold(sums[last] - sums[first])
            half *= powers(inverse, len(sums))[first]
            half = _fold(_fold(half))
            half -= (half >= _PRIME) * _PRIME
            halves.append(half)
        halves[0] <<= np.uint64(32)
        halves[0] |= halves[1]
        halves[0] += lengths * np.uint64(0x9E3779B97F4A7C15)
        return mix(halves[0])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._joined(starts, ends, (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash of the window of that width at every start."""
        n = len(self.sums[0]) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        found = np.empty(n, dtype=np.uint64)
        for i in range(0, n, _STEP):
            j = min(i + _STEP, n)
            found[i:j] = self._joined(slice(i, j), slice(i + width, j + width), np.array([width], dtype=np.uint64))
        return found


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of whole documents: their rows, the bytes of their texts in a row, and n + 1 offsets into them."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        if not len(texts):
            continue
        wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, bounds, data = texts.buffers()
        offsets = np.frombuffer(bounds, dtype=wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        content = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
            yield batch.slice(i, j - i), content[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            i = j


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, broken at document bounds."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Words:
    """The words of a block: starts and ends in bytes, a hash of each, and n + 1 bounds by document."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: bool):
        self.starts, self.ends = runs(word_bytes[data], offsets)
        self.bounds = np.searchsorted(self.starts, offsets)
        self._data, self._fold = data, fold

    @property
    def hashes(self) -> np.ndarray:
        values = random_words(256, 5)
        return RangeHash((values[LOWER] if self._fold else values)[self._data]).of(self.starts, self.ends)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of size places lie in any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All items of a column of lists of numbers, and the row of each. Null lists are empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy(zero_copy_only=False)
