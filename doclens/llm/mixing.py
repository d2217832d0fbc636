"""Mix sources to target weights by pivotal dependent rounding.

Every document gets a fractional number of copies, so that each source meets its target
in expectation. Rounding pairs documents: the words of one are moved to the other, in a
random direction that keeps both expectations, until one of the two copies is whole. The
document left over goes on to the next pair. Small groups do this side by side, and their
left-over documents meet on the next level of a reduction tree, so a source misses its
target by less than one document. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclens.session import broadcast_if_small, cut_lineage

#: Documents that one group of the reduction tree rounds together, on average.
GROUP = 32
DEFAULT_WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    r"""Number of words ``[^\x20\x09-\x0D]+``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS,
                   share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """source, source_size, n_items, target for each source of (source, size).

    Sources, ordered by code point with null last, take ``weights`` in turn and share
    ``share`` times all words. No target is above ``most_copies`` times its source; what is
    over goes to the others by weight. That is the level L at which the sum of
    min(cap, L * weight) is the total. It equals the largest (total - caps) / (other
    weights) over all ways to cap the sources that fill first.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_items"))
    # One row per source from here on, so these windows over all rows stay small.
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most_copies)
    by_filling = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(by_filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
                   .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
                   .select("source", "source_size", "n_items", "target"))


def _pair(left: Column, item: Column) -> Column:
    """Move words between the left-over document and the next until one copy is whole.

    Both are structs with ``words`` taken of ``size``; the result is (left-over, settled).
    """
    give = F.least(left["size"] - left["words"], item["words"])  # words that the left-over one can take up
    take = F.least(left["words"], item["size"] - item["words"])  # words that it can hand over
    fills = item["draw"] * (give + take) < take
    # The exact bounds 0 and size are set, not computed, so rounding errors can't add up.
    left_whole = F.when(fills, left["size"] - left["words"] <= item["words"]).otherwise(
        left["words"] <= item["size"] - item["words"])
    both = left["words"] + item["words"]

    def with_words(row: Column, words: Column) -> Column:
        return row.withField("words", words)

    whole_left = F.when(fills, left["size"]).otherwise(F.lit(0.0))
    whole_item = F.when(fills, F.lit(0.0)).otherwise(item["size"])
    return F.when(left_whole, F.struct(with_words(item, both - whole_left).alias("left"),
                                       with_words(left, whole_left).alias("settled"))) \
            .otherwise(F.struct(with_words(left, both - whole_item).alias("left"),
                                with_words(item, whole_item).alias("settled")))


def _round_groups(items: DataFrame) -> DataFrame:
    """source, left (struct), settled (array of structs) for each (source, part).

    Long documents come first: they then settle against many shorter ones, and the one left
    over, by which a source can miss its target, is short.
    """
    rows = items.groupBy("source", "part").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
    first = F.struct(F.element_at("items", 1).alias("left"), F.slice("items", 1, 0).alias("settled"))

    def step(state: Column, item: Column) -> Column:
        return F.transform(F.array(_pair(state["left"], item)), lambda pair: F.struct(
            pair["left"].alias("left"), F.array_append(state["settled"], pair["settled"]).alias("settled")))[0]

    state = F.aggregate(F.slice("items", 2, F.size("items")), first, step)
    return rows.select("source", "part", state.alias("state")).select("source", "part", "state.*")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, share: float = 1.5,
                most_copies: int = 2, seed: int = 7) -> DataFrame:
    """doc_id, source, size, source_size, target, copies, taken for each document.

    Needs doc_id, text and source. ``copies`` is how often the mix takes the document and
    ``taken`` the words it takes. The draws are hashes of ``seed`` and the document, so
    reruns agree however rows are partitioned. Documents without words are never taken;
    repeated rows are drawn each on its own; an empty table gives an empty result.
    """
    sizes = cut_lineage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes, weights, share, most_copies)
    n_sources, largest = targets.agg(F.count(F.lit(1)), F.max("n_items")).first()
    # Equal rows are counted first, so that a much repeated one can't fill a group.
    rows = (sizes.groupBy("doc_id", "source", "size").count()
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count")))).alias("d")
                 .join(broadcast_if_small(targets, n_sources * 100).alias("t"),
                       F.col("d.source").eqNullSafe(F.col("t.source")), "left")
                 .select("d.doc_id", "d.source", "d.size", "d.copy", "t.source_size", "t.n_items", "t.target"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.xxhash64(F.lit(seed), "doc_id", "size", "copy")
    rows = (rows.withColumn("whole", F.floor(ratio)).withColumn("part_words", (ratio - F.floor(ratio)) * F.col("size"))
                .withColumn("key", draw))
    out = ["doc_id", "source", "size", "source_size", "target"]
    copies = F.col("whole").cast("long")
    done = rows.filter("part_words <= 0").select(*out, F.when(F.col("size") > 0, copies).otherwise(F.lit(0)).alias("copies"))
    item = F.struct(F.col("size").cast("double").alias("size"), "key", "doc_id", "copy",
                    F.col("part_words").alias("words"), "whole",
                    (F.pmod(F.xxhash64(F.lit(seed + 1), "key"), F.lit(1 << 40)) / float(1 << 40)).alias("draw"),
                    "source_size", "target")
    level = rows.filter("part_words > 0").select("source", item.alias("item"), "n_items")
    parts = F.ceil(F.col("n_items") / GROUP)
    settled = []
    groups = max(-(-(largest or 0) // GROUP), 1)
    while True:
        level = level.withColumn("part", F.pmod(F.col("item.key"), parts))
        rounded = cut_lineage(_round_groups(level))
        settled.append(rounded.select("source", F.explode("settled").alias("item")))
        if groups == 1:
            break
        # The left-over documents of the groups are the items of the next level.
        groups = -(-groups // GROUP)
        parts = F.ceil(parts / GROUP)
        rest = rounded.join(broadcast_if_small(targets.select(F.col("source").alias("_s"), "n_items"), n_sources * 100),
                            F.col("source").eqNullSafe(F.col("_s")))
        # A new key deals them out afresh.
        level = rest.select("source", F.col("left").withField("key", F.xxhash64("left.key", F.lit(seed))).alias("item"), "n_items")
    last = F.col("left")
    settled.append(rounded.select("source", last.withField(
        "words", F.when(last["draw"] * last["size"] < last["words"], last["size"]).otherwise(F.lit(0.0))).alias("item")))
    for frame in settled:
        done = done.unionByName(frame.select(
            F.col("item.doc_id").alias("doc_id"), "source", F.col("item.size").cast("long").alias("size"),
            F.col("item.source_size").alias("source_size"), F.col("item.target").alias("target"),
            (F.col("item.whole") + (F.col("item.words") > 0).cast("long")).cast("long").alias("copies")))
    return done.withColumn("taken", F.col("copies") * F.col("size"))


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, all columns kept, with their number of ``copies``.

    A column of that name in the input is replaced. Rows that share a doc_id, source and
    size share their copies as evenly as possible.
    """
    keys = ["doc_id", "source", "size"]
    mixed = (mix_sources(documents, **options).groupBy(*keys)
             .agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).filter("_copies > 0")
             .select(*[F.col(c).alias(f"_{c}") for c in keys], "_copies", "_rows"))
    rows = documents.drop("copies").withColumn("_words", word_count(F.col("text")))
    met = rows.join(mixed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
                    & (F.col("_words") == F.col("_size")))
    turn = F.row_number().over(Window.partitionBy("_doc_id", "_source", "_size").orderBy(F.col("_doc_id")))
    copies = F.floor(F.col("_copies") / F.col("_rows")) + (turn <= F.col("_copies") % F.col("_rows")).cast("long")
    return (met.withColumn("copies", copies.cast("long")).filter("copies > 0")
               .drop("_doc_id", "_source", "_size", "_copies", "_rows", "_words"))
