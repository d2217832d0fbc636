"""Near-duplicate documents by MinHash with tensored banding.

A table key needs several minhashes to agree. Instead of drawing new ones for every table,
two small collections of sub-keys are drawn, and each pair of one sub-key from either forms
a table key: m * m tables cost the minhashes of 2 * m sub-keys. Sub-keys that no other
document has are dropped before pairs are formed, which ends the work for most documents.

Equal shingle sets are merged first. Documents that share a table key are candidates, and
links are confirmed on the full sets, which only move for pairs whose short digests don't
rule a link out. Only components are wanted, so a table entry compares its members with a
few of them, and goes on only while it holds several components.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclens.llm.components import merge_components
from doclens.llm.words import blocks, mix, shingles, split_words
from doclens.session import broadcast_if_small, cut_lineage, free_finished

SHINGLE = 5
#: Minhashes that agree in a sub-key.
ROWS = 4
#: Chance to miss a link of just the required similarity.
MISS = 1e-4
#: Members from which a table entry is dealt out anew.
LARGE = 32
#: Bytes of shingle sets or parities up to which they are broadcast.
MOST_BROADCAST = 16 << 20
#: Bits of a set's parities.
PARITIES = 2048

_SKETCH = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
                        T.StructField("keys", T.ArrayType(T.LongType()))])


def sub_keys(percent: int) -> int:
    """Sub-keys for each of the two collections, so that either misses half of ``MISS`` at the most."""
    return max(1, math.ceil(math.log(MISS / 2) / math.log(1 - min(percent / 100, 0.99) ** ROWS)))


def _sketch(texts: pa.Array, groups: int) -> pa.Array:
    """Set size, set fingerprint and sub-keys of each text."""
    found, bounds = shingles(split_words(texts), SHINGLE)
    counts, ids = np.diff(bounds), np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(counts):
        distinct = np.unique(found[bounds[row]:bounds[row + 1]])
        counts[row] = len(distinct)
        ids[row] = int.from_bytes(hashlib.blake2b(distinct.tobytes(), digest_size=8).digest(), "little", signed=True)
    some = np.flatnonzero(counts)
    keys = np.zeros((len(some), groups), np.uint64)
    if len(some):
        starts = bounds[:-1][some]
        factors = mix(np.arange(1, groups * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for i, factor in enumerate(factors):
            # A product with an odd number permutes the 64-bit values.
            least = np.minimum.reduceat(found * factor, starts)
            keys[:, i // ROWS] = mix(keys[:, i // ROWS] ^ least) + np.uint64(i // ROWS)
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts > 0)]).astype(np.int32) * groups,
                                     pa.array(keys.reshape(-1).view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, mask=counts == 0), lists], _SKETCH.fieldNames())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingle_set(texts: pa.Array) -> pa.Array:
    sets = []
    for part in blocks(texts):
        found, bounds = shingles(split_words(part), SHINGLE)
        sets += [np.unique(found[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(sets, pa.list_(pa.int64()))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _parities(sets: pa.Array) -> pa.Array:
    """Whether an odd number of a set's shingles falls into each of ``PARITIES`` places, as bits."""
    row = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    place = mix(sets.flatten().to_numpy().view(np.uint64)) % np.uint64(PARITIES)
    places, n = np.unique(row * PARITIES + place.astype(np.int64), return_counts=True)
    odd = np.zeros(len(sets) * PARITIES, bool)
    odd[places[n % 2 == 1]] = True
    return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (PARITIES // 64), pa.array(np.packbits(odd).view(np.int64)))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once. While those keys are few, only they are moved."""
    again = cut_lineage(rows.groupBy(key).count().filter("count > 1").select(key))
    return rows.join(broadcast_if_small(again, again.count() * 32), key, "left_semi")


def _table_entries(sets: DataFrame, groups: int) -> DataFrame:
    """key, set_id, n_shingles for all table keys that several sets share."""
    single = sets.select("set_id", "n_shingles", F.posexplode("keys").alias("place", "sub_key"))
    shared = cut_lineage(_shared(single, "sub_key").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"),
        F.collect_list(F.when(F.col("place") < groups, F.col("sub_key"))).alias("first"),
        F.collect_list(F.when(F.col("place") >= groups, F.col("sub_key"))).alias("second")))
    pairs = shared.select("set_id", "n_shingles", "second", F.explode("first").alias("a")) \
                  .select("set_id", "n_shingles", "a", F.explode("second").alias("b"))
    return cut_lineage(_shared(pairs.select("set_id", "n_shingles", F.xxhash64("a", "b").alias("key")), "key"))


def _split_large(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The entries, with large ones dealt out anew by rare shingles.

    Many documents may share a long passage and nothing else. Sets that are similar enough
    have a shingle in common even among the rarest few of each, as too little is left
    without them. So the members of large entries meet on those shingles instead, which
    loses no link and parts documents that only share what is frequent.

    ``most`` is how many shingles a set can share with others that it first meets in an
    entry: those from the entry's shingle on. All of them in an entry that stays as it was.
    """
    large = entries.groupBy("key").count().filter(F.col("count") > LARGE).select("key")
    members = cut_lineage(entries.join(large, "key", "left_semi").select("set_id").distinct())
    single = sets.join(broadcast_if_small(members, members.count() * 32), "set_id", "left_semi").select("set_id", F.explode("shingles").alias("shingle"))
    ranked = single.join(single.groupBy("shingle").count(), "shingle").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
    size = F.size("ranked")
    needed = size - F.ceil(size * percent / 100).cast("int") + 1
    rare = ranked.select(F.posexplode(F.slice("ranked", F.lit(1), needed)).alias("place", "r"), "set_id", size.cast("long").alias("n_shingles"))
    rare = rare.filter("r.count > 1").select(F.col("r.shingle").alias("key"), "set_id", "n_shingles", (F.col("n_shingles") - F.col("place")).alias("most"))
    kept = entries.join(large, "key", "left_anti").select("key", "set_id", "n_shingles", F.col("n_shingles").alias("most"))
    return cut_lineage(kept.unionByName(_shared(rare, "key")))


def _can_link(most: Column, size: Column, other_size: Column, percent: int) -> Column:
    """Whether sets of these sizes that share at most ``most`` shingles can be similar enough."""
    return (100 + percent) * most >= percent * (size + other_size)


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (set_id, centre) whose parities allow a link, with centre_size.

    A shingle that only one of two sets has changes one parity. So the sets differ in at least
    as many shingles as parities, and no link is lost.
    """
    n, n_pairs = pairs.agg(F.count_distinct("centre"), F.count(F.lit(1))).first()
    ids = pairs.select("centre").distinct()
    own = sets.select("set_id", "parities", F.size("shingles").alias("size"))
    centres = own.toDF("centre", "of_centre", "centre_size").join(broadcast_if_small(ids, n * 32), "centre", "left_semi")
    met = own.join(broadcast_if_small(pairs, n_pairs * 48), "set_id") \
             .join(broadcast_if_small(centres, n * (PARITIES // 8 + 32), MOST_BROADCAST), "centre")
    differ = F.aggregate(F.zip_with("parities", "of_centre", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    return met.filter((100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("centre_size"))) \
              .select(*pairs.columns, "centre_size")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between the roots of the pairs (set_id, centre) whose full sets are similar enough.

    The pairs and the sets of the centres go to every task while they are small, so no set
    goes through a shuffle.
    """
    pairs = cut_lineage(_not_ruled_out(pairs, sets, percent))
    ids = pairs.groupBy("centre").agg(F.first("centre_size").alias("size"), F.count(F.lit(1)).alias("n"))
    n, shingles, n_pairs = ids.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("size", "n")]).first()
    centres = sets.select(F.col("set_id").alias("centre"), F.col("shingles").alias("of_centre")) \
                  .join(broadcast_if_small(ids.select("centre"), n * 32), "centre", "left_semi")
    met = sets.select("set_id", "shingles").join(broadcast_if_small(pairs, n_pairs * 48), "set_id") \
              .join(broadcast_if_small(centres, 8 * shingles, MOST_BROADCAST), "centre")
    both = F.size(F.array_intersect("shingles", "of_centre"))
    return met.filter(100 * both >= percent * (F.size("shingles") + F.size("of_centre") - both)) \
              .select(F.col("root").alias("a"), F.col("centre_root").alias("b")).distinct()


def _link_sets(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, root) of all candidate pairs that are confirmed.

    In each round, a table entry that holds several components compares a few members, those
    of its smallest components first, with all members of other components. Compared
    members leave the entry. Their number grows fourfold, so few rounds are needed even
    where nothing is similar, and every candidate pair is either compared or connected.
    The smaller set of a link can always link to one of its own size too, so only such
    members are picked for comparison, and an entry is done when none is left.
    Set ids are digests, so the lowest one is a random pick, and the one that components hang on.

    Rows are narrowed to given keys by semi-joins. Spark takes an inner join to be as large as the
    product of its sides and keeps that estimate in checkpoints, so its numbers would get longer
    from round to round, until they take most of the time and memory of the driver.
    """
    equal = _can_link(F.col("most"), F.col("n_shingles"), F.col("n_shingles"), percent)
    components = None
    centres = 1
    while True:
        free_finished(entries.sparkSession)
        if components is None:
            state = entries.withColumn("root", F.col("set_id")).withColumn("size", F.lit(1).cast("long"))
        else:
            sizes = components.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("size"))
            state = entries.join(components.withColumnRenamed("node", "set_id"), "set_id", "left") \
                           .withColumn("root", F.coalesce("root", "set_id")).join(sizes, "root", "left") \
                           .withColumn("size", F.coalesce("size", F.lit(1)))
        several = state.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max(equal).alias("open")) \
                       .filter("low <> high AND open").select("key")
        state = cut_lineage(state.join(several, "key", "left_semi"))
        if state.isEmpty():
            return components
        order = Window.partitionBy("key").orderBy("size", "set_id")
        chosen = cut_lineage(state.filter(equal).withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= centres)
                                  .select("key", F.col("set_id").alias("centre"), F.col("root").alias("centre_root"),
                                          F.col("n_shingles").alias("centre_size"), F.col("most").alias("centre_most")))
        linkable = _can_link(F.least("most", "centre_most"), F.col("n_shingles"), F.col("centre_size"), percent)
        pairs = state.join(chosen, "key").filter((F.col("root") != F.col("centre_root")) & linkable) \
                     .select("set_id", "centre", "root", "centre_root").distinct()
        links = cut_lineage(_confirm(cut_lineage(pairs), sets, percent))
        if not links.isEmpty():
            components = merge_components(components, links)
        entries = state.select("key", "set_id", "n_shingles", "most").join(
            chosen.select("key", F.col("centre").alias("set_id")), ["key", "set_id"], "left_anti")
        centres *= 4


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    r"""doc_id, n_shingles, component_id, kept and text_key for each row of documents (doc_id, text).

    Words are ``[^\x20\x09-\x0D]+`` with A-Z lower-cased; a document's set holds its distinct
    runs of five words, or its whole sequence if it is shorter. Two documents are linked if
    their sets' Jaccard similarity is ``percent`` / 100 or more. component_id is the smallest
    doc_id that links lead to, and ``kept`` marks the document that has it. Null and empty
    texts have no set and are linked with nothing. text_key, a hash of the text, tells apart
    different texts that share a doc_id.
    """
    groups = sub_keys(percent)

    @F.arrow_udf(_SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_sketch(part, 2 * groups) for part in blocks(texts)] or [_sketch(texts, 2 * groups)])

    first = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    rows = cut_lineage(documents.select("doc_id", first.alias("first"), sketch(F.col("text")).alias("s"))
                                .select("doc_id", "first", "s.*"))
    # doc_id comes first in the struct, so the lowest document stands for its set.
    sets = rows.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("first").alias("first"), F.min("doc_id").alias("lowest"), F.first("n_shingles").alias("n_shingles"))
    keys = rows.filter("set_id IS NOT NULL").join(sets.select("set_id", "first"), ["set_id", "first"]) \
               .dropDuplicates(["set_id"]).select("set_id", "n_shingles", "keys")
    entries = _table_entries(keys, groups)
    wanted = cut_lineage(sets.join(entries.select("set_id").distinct(), "set_id")
                             .select("set_id", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")))
    texts = documents.select("doc_id", "text").join(
        broadcast_if_small(wanted, wanted.count() * 64), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")))
    full = cut_lineage(texts.select("set_id", _shingle_set(F.col("text")).alias("shingles")).dropDuplicates(["set_id"])
                            .select("set_id", "shingles", _parities("shingles").alias("parities")))
    components = _link_sets(_split_large(entries, full, percent), full, percent)
    labelled = sets.select("set_id", "lowest")
    if components is not None:
        labelled = labelled.join(components.withColumnRenamed("node", "set_id"), "set_id", "left") \
                           .withColumn("root", F.coalesce("root", "set_id"))
        lowest = labelled.groupBy("root").agg(F.min("lowest").alias("component_id"))
        labelled = labelled.join(lowest, "root")
    else:
        labelled = labelled.withColumnRenamed("lowest", "component_id")
    return (rows.select("doc_id", "n_shingles", "set_id", F.col("first.text_key").alias("text_key")).join(labelled.select("set_id", "component_id"), "set_id", "left")
                .withColumn("component_id", F.coalesce("component_id", "doc_id"))
                .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"))
