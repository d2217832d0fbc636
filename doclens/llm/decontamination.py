"""Find passages of benchmark items in documents by a prefix-filtered set join.

An item is cut into windows of its words, and a window into shingles. A document that
contains a window contains all its shingles, so it is enough to look for one of them: the
one that the fewest documents' words make up. That one is the window's prefix token.
Documents and windows meet on it in an equi-join; the window must then fit between the
document's ends, and all its words must agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclens.llm.words import ALPHANUMERIC, Words, blocks, runs, split_words
from doclens.session import broadcast_if_small

#: Consecutive item words that count as a leak; a shorter item counts as a whole.
WINDOW = 10
SHINGLE = 5
#: Slots of the filter that spares the join most document shingles. Its size never depends on the data.
SLOTS = 1 << 24

_CANDIDATES = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("shingles", T.ArrayType(T.StructType([
    T.StructField("at", T.IntegerType()), T.StructField("shingle", T.LongType()),
    T.StructField("before", T.IntegerType()), T.StructField("around", T.ArrayType(T.LongType()))])))])
_WINDOWS = "item_id string, words array<long>, shingles array<struct<shingle:long,place:int>>"


def _windows(items: DataFrame, window: int) -> DataFrame:
    """item_id, words (fingerprints) and shingles of every distinct window of the items (item_id, text)."""
    def cut(batches):
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                words = split_words(part.column("text"), ALPHANUMERIC)
                ids, found, tokens = [], [], []
                for row, item in enumerate(part.column("item_id").to_pylist()):
                    h = words.hashes[words.bounds[row]:words.bounds[row + 1]]
                    length = min(window, len(h))
                    every = runs(h, min(SHINGLE, length)).view(np.int64).tolist()
                    for start in range(len(h) - length + 1 if length else 0):
                        ids.append(item)
                        found.append(h[start:start + length].view(np.int64).tolist())
                        last = start + length - min(SHINGLE, length)
                        tokens.append([{"shingle": every[i], "place": i - start} for i in range(start, last + 1)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.string()), pa.array(found, pa.list_(pa.int64())),
                     pa.array(tokens, pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int32())])))],
                    ["item_id", "words", "shingles"])

    ids = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    return items.select(ids.alias("item_id"), "text").mapInArrow(cut, _WINDOWS).distinct()


def _filter(shingles: DataFrame) -> np.ndarray:
    """A flag for each slot that some shingle falls into."""
    slots = shingles.select(F.pmod("shingle", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toArrow()
    flags = np.zeros(SLOTS, bool)
    flags[slots["slot"].to_numpy()] = True
    return np.packbits(flags)


def _matches(words: Words, sizes: list[int], flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the batch and fingerprint of the shingles that pass the filter."""
    rows = words.rows()
    found = []
    for size in sizes:
        every = runs(words.hashes, size)
        slot = (every & np.uint64(SLOTS - 1)).astype(np.int64)
        at = np.flatnonzero((flags[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
        at = at[rows[at] == rows[at + size - 1]]
        found.append((rows[at], at, every[at]))
    row, at, shingle = (np.concatenate([f[i] for f in found]) for i in range(3))
    order = np.argsort(row, kind="stable")
    return row[order], at[order], shingle[order]


def _shingle_sizes(windows: DataFrame) -> list[int]:
    """At most SHINGLE different sizes, as only windows shorter than a shingle have one of their own."""
    found = windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()
    return sorted(row[0] for row in found) or [SHINGLE]


def _frequencies(texts: DataFrame, sizes: list[int], flags) -> DataFrame:
    """shingle, n: how often shingles that pass the filter occur in all texts."""
    def count(batches):
        for batch in batches:
            for part in blocks(batch.column("text")):
                _, _, shingle = _matches(split_words(part, ALPHANUMERIC), sizes, flags.value)
                keys, n = np.unique(shingle, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    return texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_contamination(documents: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                       window: int = WINDOW) -> DataFrame:
    r"""Columns ``keep``, n_words, n_hit and items for each row of documents.

    Words are ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` of the text with A-Z lower-cased.
    ``documents`` needs text, ``items`` item_id and text. n_hit counts the document's words
    inside any occurrence of an item's window; ``items`` is the sorted array of the item_ids,
    as strings, that have one. Null and empty texts have no words; repeated rows are judged
    each on its own; items that repeat an id count once.
    """
    spark = documents.sparkSession
    windows = _windows(items, window).persist()
    try:
        n_windows, sizes = windows.count(), _shingle_sizes(windows)
        tokens = windows.select("item_id", "words", F.explode("shingles").alias("t")).select("item_id", "words", "t.*")
        wanted = spark.sparkContext.broadcast(_filter(tokens))
        frequency = _frequencies(documents, sizes, wanted)
        rarest = F.min_by(F.struct("shingle", "place"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "place"))
        prefix = (tokens.join(frequency, "shingle", "left").groupBy("item_id", "words").agg(rarest.alias("t"))
                        .select("item_id", F.col("words").alias("window"), "t.*").persist())
        chosen = spark.sparkContext.broadcast(_filter(prefix))
    finally:
        windows.unpersist()

    @F.arrow_udf(_CANDIDATES)
    def candidates(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_candidates(part, sizes, chosen.value, window) for part in blocks(texts)]
                                or [_candidates(texts, sizes, chosen.value, window)])

    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.struct(*keep).alias("_keep"),
                            candidates(F.col("text")).alias("_found"))
    found = rows.select("_row", "_keep", F.col("_found.n_words").alias("n_words"), F.explode_outer("_found.shingles").alias("c")) \
                .select("_row", "_keep", "n_words", "c.*")
    met = found.join(broadcast_if_small(prefix, n_windows * 200), "shingle", "left")
    # Where the window would start in the document, and the same place among the words around the shingle.
    start = F.col("at") - F.col("place")
    there = F.slice("around", F.greatest(F.col("before") - F.col("place") + 1, F.lit(1)), F.greatest(F.size("window"), F.lit(0)))
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    same = F.when(fits & (there == F.col("window")), F.struct(start.alias("start"), (start + F.size("window")).alias("end")))
    hits = (met.withColumn("hit", same).groupBy("_row")
               .agg(F.first("_keep").alias("_keep"), F.first("n_words").alias("n_words"),
                    F.sort_array(F.collect_set("hit")).alias("hits"),
                    F.sort_array(F.collect_set(F.when(F.col("hit").isNotNull(), F.col("item_id")))).alias("items")))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("hits", none, lambda sofar, hit: F.struct(
        F.greatest(sofar["end"], hit["end"]).alias("end"),
        (sofar["n"] + F.greatest(hit["end"] - F.greatest(sofar["end"], hit["start"]), F.lit(0))).alias("n")))
    return hits.select("_keep.*", "n_words", covered["n"].alias("n_hit"), "items")


def _candidates(texts: pa.Array, sizes: list[int], flags: np.ndarray, window: int) -> pa.Array:
    """Number of words, and the shingles that pass the filter with the words around each of them."""
    words = split_words(texts, ALPHANUMERIC)
    row, at, shingle = _matches(words, sizes, flags)
    low = np.maximum(words.bounds[row], at - window + 1)
    high = np.minimum(words.bounds[row + 1], at + window)
    around = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(high - low)]).astype(np.int32),
        np.concatenate([words.hashes[a:b] for a, b in zip(low, high)] or [np.zeros(0, np.uint64)]).view(np.int64))
    found = pa.StructArray.from_arrays(
        [pa.array((at - words.bounds[row]).astype(np.int32)), pa.array(shingle.view(np.int64)),
         pa.array((at - low).astype(np.int32)), around], ["at", "shingle", "before", "around"])
    per_row = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(words.counts(), pa.int64()), pa.ListArray.from_arrays(per_row, found)],
                                      ["n_words", "shingles"])
