"""Letter n-grams of words, packed into integers, and back-off lookups over them.

A word is read as UTF-8 bytes with a space before and after it. The last eight bytes up to
a position fit into one 64-bit integer, so the n-grams that end there are masks of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclens.llm.words import ALPHANUMERIC, blocks, split_words
from doclens.session import broadcast_if_small

ORDER = 6
_SPACE = np.uint64(0x20)


def _key(packed: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes with their number on top, so n-grams of all lengths share one table."""
    return (packed & np.uint64((1 << (8 * length)) - 1)) | np.uint64(length << 56)


def packed_letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter of each word, and its end: packed bytes, how many of them belong to the word, the word's number."""
    n = ends - starts + 1
    first = np.concatenate([[0], np.cumsum(n)])
    word = np.repeat(np.arange(len(n)), n)
    place = np.arange(first[-1]) - first[word]
    at = starts[word] + place
    letters = np.where(place < n[word] - 1, data[np.minimum(at, len(data) - 1)], 0x20).astype(np.uint64)
    capital = (letters >= 0x41) & (letters <= 0x5A)
    letters[capital] |= np.uint64(0x20)
    packed = letters.copy()
    for back in range(1, ORDER):
        moved = np.full(len(letters), _SPACE)
        moved[back:] = letters[:-back]
        packed |= np.where(place >= back, moved, np.where(place == back - 1, _SPACE, np.uint64(0))) << np.uint64(8 * back)
    return packed, np.minimum(place + 2, ORDER), word


@dataclass
class Table:
    """Sorted n-gram keys with a row of values for each."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the keys, -1 where absent."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


def count_grams(packed: np.ndarray, lengths: np.ndarray, weights: np.ndarray) -> Table:
    """Summed weights (n rows, any number of columns) of all n-grams of 1 to ORDER letters."""
    keys, sums = [], []
    for length in range(1, ORDER + 1):
        has = lengths >= length
        found, inverse = np.unique(_key(packed[has], length), return_inverse=True)
        keys.append(found)
        sums.append(np.stack([np.bincount(inverse, column[has], minlength=len(found)) for column in weights.T], axis=1))
    order = np.argsort(keys := np.concatenate(keys))
    return Table(keys[order], np.concatenate(sums)[order])


@dataclass
class BackoffModel:
    """Interpolated letter probabilities of one or more classes that share their lowest level.

    ``grams`` holds the log-probability of each known n-gram's last letter after the ones
    before it, ``contexts`` the log of what a context leaves to letters not seen after it.
    """

    grams: Table
    contexts: Table
    unseen: float

    def log_probabilities(self, packed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-probability of each letter, one column for each class."""
        out = np.zeros((len(packed), self.grams.values.shape[1]))
        open_ = np.arange(len(packed))
        for length in range(ORDER, 0, -1):
            has = lengths[open_] >= length
            at = np.full(len(open_), -1)
            at[has] = self.grams.find(_key(packed[open_[has]], length))
            hit = at >= 0
            out[open_[hit]] += self.grams.values[at[hit]]
            miss = has & ~hit
            if length > 1:
                context = self.contexts.find(_key(packed[open_[miss]] >> np.uint64(8), length - 1))
                left = open_[miss][context >= 0]
                out[left] += self.contexts.values[context[context >= 0]]
            open_ = open_[~hit]
        out[open_] += self.unseen
        return out


def _continuations(counts: Table) -> np.ndarray:
    """For each n-gram, how many different letters precede it in any class; 0 where none can."""
    lengths = counts.keys >> np.uint64(56)
    out = np.zeros(len(counts.keys))
    for length in range(1, ORDER):
        longer = counts.keys[lengths == length + 1]
        found, n = np.unique(_key(longer, length), return_counts=True)
        out[counts.find(found)] = n
    return out


def fit_kneser_ney(counts: Table, discount: float = 0.75) -> BackoffModel:
    """Class-conditional Kneser-Ney models over shared back-off counts.

    N-grams that nothing precedes in their word, or that have the full length, keep the
    counts of each class. All shorter ones count the different letters before them, over
    the classes together.
    """
    shared = _continuations(counts)[:, None]
    return fit_backoff(Table(counts.keys, np.where(shared > 0, shared, counts.values)), np.where(shared > 0, 0.75, discount))


def fit_backoff(counts: Table, discount: float | np.ndarray = 0.75, pruned: bool = False) -> BackoffModel:
    """Kneser-Ney style absolute discounting from class-wise n-gram counts.

    Each class keeps its own counts for two letters and more and backs off to its shorter
    context; single letters, at the bottom, are counted over all classes together. In a
    ``pruned`` table, which lacks rare n-grams, a context's own count says how often it was
    followed, so what the missing ones had goes to its shorter context.
    """
    classes = counts.values.shape[1]
    lengths = (counts.keys >> np.uint64(56)).astype(int)
    logs = np.empty_like(counts.values)
    single = lengths == 1
    shared = counts.values[single].sum(axis=1)
    unseen = 1.0 / (shared.sum() + 256.0)
    logs[single] = np.log((shared + unseen) / (shared.sum() + 256 * unseen))[:, None]
    context_keys, context_logs = [], []
    for length in range(2, ORDER + 1):
        rows = np.flatnonzero(lengths == length)
        if not len(rows):
            continue
        n = counts.values[rows]
        letters = counts.keys[rows] & np.uint64((1 << 56) - 1)
        contexts, inverse = np.unique(_key(letters >> np.uint64(8), length - 1), return_inverse=True)
        total = np.stack([np.bincount(inverse, n[:, c], minlength=len(contexts)) for c in range(classes)], axis=1)
        if pruned:
            total = counts.values[counts.find(contexts)]
        kept = np.maximum(n - (discount[rows] if isinstance(discount, np.ndarray) else discount), 0)
        left = total - np.stack([np.bincount(inverse, kept[:, c], minlength=len(contexts)) for c in range(classes)], axis=1)
        # A class that never saw a context leaves everything to the shorter one.
        left = np.where(total > 0, left / np.maximum(total, 1e-300), 1.0)
        shorter = Table(counts.keys, logs).find(_key(letters, length - 1))
        logs[rows] = np.log(kept / np.maximum(total[inverse], 1e-300) + left[inverse] * np.exp(logs[shorter]))
        context_keys.append(contexts)
        context_logs.append(np.log(np.maximum(left, 1e-12)))
    keys = np.concatenate(context_keys) if context_keys else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    values = np.concatenate(context_logs)[order] if context_keys else np.zeros((0, classes))
    return BackoffModel(Table(counts.keys, logs), Table(keys[order], values), float(np.log(unseen)))


COUNT_SCHEMA = "class int, key long, n double"


def class_counts(labelled: DataFrame, words: bool = False, letters: np.ndarray = ALPHANUMERIC,
                 types: bool = False) -> DataFrame:
    """class, key, n: how often each letter n-gram, or each whole word, occurs in each class.

    ``labelled`` has text and class (int, not null). Tasks count their own batches before
    anything is shuffled. Keys are packed n-grams, or word fingerprints if ``words``. With
    ``types`` a word counts once for each block of text, however often it occurs there.
    """
    def count(batches):
        for batch in batches:
            classes = batch.column("class").to_numpy(zero_copy_only=False)
            for number in np.unique(classes):
                texts = batch.column("text").filter(pa.array(classes == number))
                for part in blocks(texts):
                    found = split_words(part, letters)
                    keys, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
                    if types:
                        n = np.ones_like(n)
                    if not words:
                        packed, lengths, word = packed_letters(found.data, found.starts[first], found.ends[first])
                        table = count_grams(packed, lengths, n[word][:, None].astype(float))
                        keys, n = table.keys, table.values[:, 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), number, np.int32)), pa.array(keys.view(np.int64)),
                         pa.array(n.astype(float))], ["class", "key", "n"])

    counts = labelled.select("text", F.col("class").cast("int")).mapInArrow(count, COUNT_SCHEMA)
    return counts.groupBy("class", "key").agg(F.sum("n").alias("n"))


def collect_table(counts: DataFrame, classes: int, fewest: int = 1) -> Table:
    """Counts of a bounded sample as one row of class columns for each key seen ``fewest`` times or more."""
    columns = [F.sum(F.when(F.col("class") == c, F.col("n")).otherwise(0.0)).alias(f"n{c}") for c in range(classes)]
    rows = counts.groupBy("key").agg(*columns, F.sum("n").alias("n")).filter(F.col("n") >= fewest).toArrow()
    keys = rows["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    values = np.zeros((len(keys), classes))
    for c in range(classes):
        values[:, c] = rows[f"n{c}"].to_numpy()
    return Table(keys[order], values[order])


def sample_by_class(labelled: DataFrame, label: str, most: int, seed: int = 11) -> DataFrame:
    """About ``most`` rows of each label at the most, chosen by a hash of doc_id."""
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).filter(F.col(label).isNotNull())
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    joined = labelled.join(broadcast_if_small(sizes, sizes.count() * 100), label)
    return joined.filter(draw * F.col("_n") < most).drop("_n")
