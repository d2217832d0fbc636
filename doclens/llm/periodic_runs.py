r"""Find runs in texts: stretches of words that repeat with a short period.

A stretch of period q is the same string of words at two places q apart. If neither the
words before the two places nor those behind them agree, the pair is maximal, and so is
the stretch. So runs are read off the maximal pairs whose distance is small enough beside
their length; nothing has to be extended.

Maximal pairs come from the tree of LCP intervals over the sorted suffixes of a document,
built bottom-up. An interval holds the places of one repeated string in order, each with
the class of its left word. When two intervals merge, each place of the smaller one meets
its neighbours in the larger one: places further off belong to the same run or are too
distant. Work is about n log n for any text, with no list of all pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclens.llm.words import Words, blocks, mix, runs, split_words, utf8

#: Text handled at once, so that its words and results stay small beside a batch.
BLOCK_BYTES = 1 << 20
#: Fewest words of a run, and fewest periods.
SHORTEST = 6
PERIODS = 4

RUNS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
    T.StructField("collapsed", T.StringType())])
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def least_overlap(shortest: int = SHORTEST, periods: int = PERIODS) -> int:
    """How many words the two places of any run's maximal pair have in common at least."""
    return min(max(shortest - q, (periods - 1) * q) for q in range(1, shortest + 1))


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Rank of each suffix in an order that puts equal beginnings together, by prefix doubling.

    A suffix's rank is the start of its group of equal beginnings; only groups that still
    hold several suffixes are sorted on.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    starts = np.concatenate([[True], symbols[order][1:] != symbols[order][:-1]]) if n else np.zeros(0, bool)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    open_, step = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1), 1
    while len(open_):
        behind = np.where(open_ + step < n, rank[np.minimum(open_ + step, n - 1)] + 1, 0)
        group = rank[open_]
        order = np.lexsort((behind, group))
        open_, group, behind = open_[order], group[order], behind[order]
        at = np.arange(len(open_))
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new_part = new_group.copy()
        new_part[1:] |= behind[1:] != behind[:-1]
        first = np.maximum.accumulate(np.where(new_part, at, 0))
        rank[open_] = group + first - np.maximum.accumulate(np.where(new_group, at, 0))
        open_ = open_[np.bincount(first, minlength=len(open_))[first] > 1]
        step *= 2
    return rank


def _same_length(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from a[i] and b[i] on. The last symbol must occur once."""
    out = np.zeros(len(a), np.int64)
    open_, length = np.arange(len(a)), 0
    while len(open_) > 64:
        open_ = open_[symbols[a[open_] + length] == symbols[b[open_] + length]]
        length += 1
        out[open_] = length
    for i in open_.tolist():
        x, y, size = int(a[i]) + length, int(b[i]) + length, 64
        while True:
            size = min(size, len(symbols) - max(x, y))
            differ = np.flatnonzero(symbols[x:x + size] != symbols[y:y + size])
            if len(differ):
                out[i] = x + int(differ[0]) - int(a[i])
                break
            x, y, size = x + size, y + size, 4 * size
    return out


def neighbour_overlaps(symbols: np.ndarray, sorted_suffixes: np.ndarray) -> np.ndarray:
    """For each place in the order, how long a beginning it shares with the place before it.

    Where the left symbols of both agree as well, the length is one less than that of the
    suffix one to the left, so only the others are compared.
    """
    n = len(sorted_suffixes)
    before = np.full(n, -1)
    before[sorted_suffixes[1:]] = sorted_suffixes[:-1]
    place = np.arange(n)
    follows = (place > 0) & (before > 0)
    follows[follows] = symbols[place[follows] - 1] == symbols[before[follows] - 1]
    compared = np.flatnonzero(~follows & (before >= 0))
    lengths = np.zeros(n, np.int64)
    lengths[compared] = _same_length(symbols, compared, before[compared])
    source = np.maximum.accumulate(np.where(follows, 0, place))
    return (lengths[source] - (place - source))[sorted_suffixes]


class _Interval:
    """Places of a repeated string: negated, so that the usual order of arrival appends."""

    __slots__ = ("length", "places")

    def __init__(self, length: int, places: list[int]):
        self.length, self.places = length, places

    def merge(self, other: list[int], left: list[int], shortest: int, periods: int, found: dict) -> None:
        large, small = self.places, other
        if len(large) < len(small):
            large, small = small, large
        length = self.length
        for a in small:
            at = bisect_left(large, a)
            for b in large[max(at - 1, 0):at + 1]:
                distance = abs(a - b)
                if distance * (periods - 1) <= length and length + distance >= shortest and left[-a] != left[-b]:
                    run = (min(-a, -b), length + distance)
                    found[run] = min(distance, found.get(run, distance))
        if small[0] > large[-1]:
            large += small
        else:
            for a in small:
                insort(large, a)
        self.places = large


def _pairs_of_tree(places: list[int], overlaps: list[int], left: list[int], shortest: int, periods: int, found: dict) -> None:
    """Walk the intervals over ``places`` bottom-up; overlaps[i] is between places i - 1 and i."""
    stack: list[_Interval] = []
    last = [-places[0]]
    for place, overlap in zip(places[1:], overlaps[1:]):
        while stack and stack[-1].length > overlap:
            top = stack.pop()
            top.merge(last, left, shortest, periods, found)
            last = top.places
        if stack and stack[-1].length == overlap:
            stack[-1].merge(last, left, shortest, periods, found)
        else:
            stack.append(_Interval(overlap, last))
        last = [-place]
    while stack:
        top = stack.pop()
        top.merge(last, left, shortest, periods, found)
        last = top.places


def find_runs(symbols: np.ndarray, shortest: int = SHORTEST, periods: int = PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period, with the smallest period of each."""
    if len(symbols) < shortest:
        return []
    rank = sort_suffixes(symbols)
    order = np.empty(len(rank), np.int64)
    order[rank] = np.arange(len(rank))
    symbols = np.append(symbols, -1)
    overlaps = neighbour_overlaps(symbols, order)
    # Only trees of strings that are long enough matter, and only if two of their places are near each other.
    tree = np.cumsum(overlaps < least_overlap(shortest, periods)) - 1
    by_place = np.lexsort((order, tree))
    near = np.full(tree[-1] + 1, len(symbols))
    same = tree[by_place][1:] == tree[by_place][:-1]
    np.minimum.at(near, tree[by_place][1:][same], np.diff(order[by_place])[same])
    longest = np.zeros(tree[-1] + 1, np.int64)
    np.maximum.at(longest, tree, overlaps)
    starts = np.searchsorted(tree, np.flatnonzero(near * (periods - 1) <= longest))
    ends = np.searchsorted(tree, tree[starts], "right")
    found: dict = {}
    left = np.concatenate([[-1], symbols[:-1]]).tolist() if len(starts) else []
    for a, b in zip(starts.tolist(), ends.tolist()):
        _pairs_of_tree(order[a:b].tolist(), overlaps[a:b].tolist(), left, shortest, periods, found)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def _repeats(words: Words, size: int) -> np.ndarray:
    """For each row, whether some string of ``size`` words occurs twice in it; only such rows have intervals."""
    strings = runs(words.hashes, size)
    rows = words.rows()
    inside = rows[:len(strings)] == rows[size - 1:]
    strings, rows = strings[inside], rows[:len(inside)][inside]
    keys = mix(strings ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    out = np.zeros(len(words.bounds) - 1, bool)
    out[rows[order[again]]] = True
    return out


def _collapse(text: bytes, found: list[tuple[int, int, int]]) -> bytes:
    """The text's words but those that only repeat a run's first period, joined by single spaces."""
    words = text.split()
    if found:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _judge(texts: pa.Array) -> pa.Array:
    words = split_words(texts, fold_case=False)
    data, offsets = utf8(texts)
    data = data.tobytes()
    repeats = _repeats(words, least_overlap())
    every, collapsed = [], []
    for row in range(len(texts)):
        a, b = words.bounds[row], words.bounds[row + 1]
        found = find_runs(np.unique(words.hashes[a:b], return_inverse=True)[1]) if repeats[row] else []
        every.append([{"start": s, "length": n, "period": p} for s, n, p in found])
        collapsed.append(_collapse(data[offsets[row]:offsets[row + 1]], found))
    return pa.StructArray.from_arrays([pa.array(words.counts(), pa.int64()), pa.array(every, _RUN_TYPE),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], RUNS.fieldNames())


@F.arrow_udf(RUNS)
def _runs(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_judge(part) for part in blocks(texts, BLOCK_BYTES)] or [_judge(texts)])


def periodic_runs(text: Column) -> Column:
    r"""n_words, runs and collapsed for each text, as a struct.

    Words are ``[^\x20\x09-\x0D]+``, compared as they stand and numbered from 0. A run is a
    stretch of at least six words and four periods that no neighbouring word extends; its
    period is the smallest one. ``collapsed`` keeps a run's first period and drops the rest
    of it. Null and empty texts have no words, no runs and an empty ``collapsed``.
    """
    return _runs(text)
