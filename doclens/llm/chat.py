"""Format reply trees as conversations for chat training.

Messages point to the message they answer. Root-to-leaf paths come from iterative
self-joins that double the length of the known jumps, so a thread of n messages needs
about log2(n) of them. Branches are ranked by score, and each chosen path becomes one
conversation. Only DataFrame functions are used.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break. Inside texts a backslash
is put after the ``<`` of anything that looks like such a mark, so marks never occur in
texts and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclens.session import cut_lineage

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<turn`` and ``</turn``, however many it has already."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def format_turn(role: Column, text: Column) -> Column:
    """One turn; null roles and texts count as empty."""
    return F.concat(F.lit("<turn "), F.url_encode(F.coalesce(role, F.lit(""))), F.lit(">"),
                    escape(F.coalesce(text, F.lit(""))), F.lit(TURN_END))


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs of a formatted conversation."""
    pieces = F.split(formatted, TURN_END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        F.url_decode(F.substring_index(F.substring(piece, 7, 1 << 30), ">", 1)).alias("role"),
        unescape(F.substring(piece, F.locate(">", piece) + 1, F.lit((1 << 31) - 1))).alias("text")))


def thread_messages(turns: DataFrame) -> DataFrame:
    """Reply-tree messages of linear conversations (conv_id, turn, role, text).

    Each row answers the one before it by turn; null turns come first, and rows with equal
    turns are ordered by role and text. Adds tree_id, message_id, parent_id and score.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    position = F.row_number().over(order).cast("long")
    return (turns.select("conv_id", "turn", "role", "text").withColumn("message_id", position)
                 .select(F.col("conv_id").alias("tree_id"), "message_id",
                         F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                         "role", "text", F.lit(0.0).alias("score")))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jumps of 1, 2, 4, ... messages towards the root, and each message's path score.

    Both come from joining the jumps with themselves until none is left.
    """
    jump = cut_lineage(nodes.select("tree_id", "message_id", F.col("parent_id").alias("above"),
                                    F.col("score").alias("total"), F.lit(1).cast("long").alias("length")))
    jumps = []
    while not (open_jumps := jump.filter("above IS NOT NULL").select("tree_id", "message_id", "above")).isEmpty():
        jumps.append(open_jumps)
        if len(jumps) > 62:
            raise ValueError("the messages answer each other in a circle")
        upper = jump.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_at"), F.col("above").alias("_above"),
                            F.col("total").alias("_total"), F.col("length").alias("_length"))
        # Messages whose jump has reached the root are done and take no part in further joins.
        met = jump.filter("above IS NOT NULL").join(upper, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("above") == F.col("_at")), "left")
        jump = cut_lineage(jump.filter("above IS NULL").unionByName(met.select("tree_id", "message_id", F.col("_above").alias("above"),
                                      (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
                                      (F.col("length") + F.coalesce("_length", F.lit(0))).alias("length"))))
    return jumps, jump.select("tree_id", "message_id", "total", "length")


def format_trees(messages: DataFrame, branches: int | None = None, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen branch of each tree.

    ``messages``: tree_id, message_id (unique in its tree), parent_id (null at a root; an
    answer to a missing message starts a path of its own), role, text, score (null counts
    as 0). Branches are ranked by their messages' mean score, ties by the leaf's
    message_id; ``branches`` keeps the best ones of each tree, None all.

    Returns tree_id, branch (rank from 1), score, n_turns, formatted, and loss: a flag for
    each turn, true where training learns from its text. A message that several chosen
    branches share is learned from in the best of them only. A null tree_id is a tree too.
    """
    nodes = messages.withColumn("score", F.coalesce(F.col("score").cast("double"), F.lit(0.0)))
    jumps, paths = _climb(nodes)
    answered = nodes.filter("parent_id IS NOT NULL").select(F.col("tree_id").alias("_tree"), F.col("parent_id").alias("_at")).distinct()
    leaves = paths.join(answered, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_at")), "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "message_id"))
    leaves = leaves.withColumn("mean", F.col("total") / F.col("length")).withColumn("branch", rank)
    if branches is not None:
        leaves = leaves.filter(F.col("branch") <= branches)
    # Every message of a path lies a sum of distinct powers of two above its leaf.
    steps = leaves.select("tree_id", "branch", F.col("mean").alias("branch_score"), F.col("message_id").alias("at"),
                          F.lit(0).cast("long").alias("above_leaf"))
    for k, jump in reversed(list(enumerate(jumps))):
        j = jump.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_at"), F.col("above").alias("_above"))
        higher = steps.join(j, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_at"))) \
                      .select("tree_id", "branch", "branch_score", F.col("_above").alias("at"),
                              (F.col("above_leaf") + (1 << k)).alias("above_leaf"))
        steps = cut_lineage(steps.unionByName(higher))
    first = F.row_number().over(Window.partitionBy("tree_id", "at").orderBy("branch")) == 1
    texts = nodes.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_at"), "role", "text")
    turns = steps.withColumn("first", first).join(
        texts, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_at")))
    turn = F.struct((-F.col("above_leaf")).alias("place"), format_turn(F.col("role"), F.col("text")).alias("turn"),
                    (F.col("first") & F.coalesce(F.col("role") == trained_role, F.lit(False))).alias("loss"))
    path = turns.groupBy("tree_id", "branch").agg(F.first("branch_score").alias("score"),
                                                  F.sort_array(F.collect_list(turn)).alias("turns"))
    return path.select("tree_id", "branch", "score", F.size("turns").cast("long").alias("n_turns"),
                       F.array_join("turns.turn", "").alias("formatted"), F.col("turns.loss").alias("loss"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading the formatted conversations back gives, as lengths and SHA-256 digests."""
    read = formatted.select("tree_id", "loss", F.char_length("formatted").cast("long").alias("formatted_chars"),
                            read_turns(F.col("formatted")).alias("turns"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter(F.arrays_zip("turns", "loss"), lambda t: t["loss"]),
                                       lambda t: t["turns"]["text"]), "")
    return (read.select("tree_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
                        learned.alias("learned"), "formatted_chars")
                .select(F.col("tree_id").alias("conv_id"), "n_turns", "turns_sha256",
                        F.char_length("learned").cast("long").alias("loss_chars"),
                        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
