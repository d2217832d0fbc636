"""Words of whole text columns as 64-bit fingerprints, computed batch-wise with NumPy.

Separators are always ASCII characters, so words can be cut on the UTF-8 bytes of an
Arrow string column without decoding it. A-Z count as a-z in fingerprints unless asked
otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words `[^\x20\x09-\x0D]+`: everything between ASCII white space.
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False

#: Words `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+` of lower-cased text: digits, letters, non-ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first:_last + 1] = True

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20
#: Text handled at once, so that intermediate arrays stay small beside a batch.
MAX_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit bijection that spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CASED = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CASED.copy()
_FOLDED[0x41:0x5B] = _CASED[0x61:0x7B]
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n, grown on demand."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, _BLOCK)
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                      for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers[0], _powers[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, max_bytes: int = MAX_BYTES) -> Iterator[pa.Array]:
    """Slices of the column of about ``max_bytes`` of text each, in order.

    When they are done, memory that Arrow keeps for later goes back to the system: a worker
    process may wait for long, next to others, until it gets more to do.
    """
    _, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield texts.slice(at, end - at)
        at = end
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of n rows: fingerprints, byte ranges, and each row's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """For each word, the row that it stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def _fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = max(int(np.searchsorted(ends, starts[at] + _BLOCK, "right")), at + 1)
        low, high = int(starts[at]), int(ends[end - 1])
        power, inverse = _power_tables(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * power[:high - low], out=sums[1:])
        first, last = starts[at:end] - low, ends[at:end] - low
        out[at:end] = (sums[last] - sums[first]) * inverse[first]
        at = end
    return mix(out)


def split_words(texts: pa.Array, letters: np.ndarray = BETWEEN_SPACES, fold_case: bool = True) -> Words:
    """Cut every row into its maximal runs of ``letters`` (a flag for each byte value)."""
    data, offsets = utf8(texts)
    inside = letters[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = _fingerprints(data, starts, ends, _FOLDED if fold_case else _CASED)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` consecutive words, by first word, whatever rows they cross."""
    count = max(len(hashes) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i:count + i]
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words, row by row, and each row's range of them.

    A row with fewer words, but not none, has its whole sequence as the only one.
    """
    h, n = words.hashes, words.counts()
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(int(bounds[-1]), np.uint64)
    if len(h) >= size:
        every = runs(h, size)
        at = np.arange(len(out)) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
        out = every[np.minimum(at, len(every) - 1)]
    for row in np.flatnonzero((n > 0) & (n < size)):
        value = 0
        for x in h[words.bounds[row]:words.bounds[row + 1]].tolist():
            value = (value * _BASE + x) % (1 << 64)
        out[bounds[row]] = value ^ int(n[row])
    return mix(out), bounds
