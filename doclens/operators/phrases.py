"""Find word pairs that belong together and join them into one term.

Pairs and single tokens are counted in the same pass: a token's count is the sum over the
tokens that follow it, the end of a title or text being one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclens.operators.corpus import with_token_array
from doclens.session import broadcast_if_small, cut_lineage

#: Occurrences taken off every pair, so that rare ones don't pass by chance.
DISCOUNT = 5
#: How many times more often than chance the tokens of a phrase stand together.
THRESHOLD = 100
#: Estimated bytes of a phrase in a join.
PHRASE_BYTES = 100


def successive_tokens(corpus: DataFrame) -> DataFrame:
    """doc_id, pos, part, token and ``after``, the next token of the same part, or null at its end.

    ``corpus`` holds one row per doc_id.
    """
    at = F.transform("tokens", lambda token, i: F.struct(
        token.alias("token"), F.when(i + 1 != F.col("n_title"), F.get("tokens", i + 1)).alias("after")))
    rows = with_token_array(corpus, ["doc_id"]).select("doc_id", "n_title", F.posexplode_outer(at).alias("pos", "t"))
    return rows.filter(F.col("t").isNotNull()).select(
        "doc_id", "pos", F.when(F.col("pos") < F.col("n_title"), "title").otherwise("text").alias("part"), "t.token", "t.after")


def find_phrases(tokens: DataFrame, discount: int = DISCOUNT, threshold: float = THRESHOLD) -> DataFrame:
    """first, second, n, n_first, n_second of pairs with (n - discount) * N > threshold * n_first * n_second.

    ``tokens`` comes from ``successive_tokens``; N is their number.
    """
    pairs = cut_lineage(tokens.groupBy(F.col("token").alias("first"), F.col("after").alias("second")).agg(F.count(F.lit(1)).alias("n")))
    words = pairs.groupBy("first").agg(F.sum("n").alias("n_first"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    frequent = pairs.filter(F.col("second").isNotNull() & (F.col("n") > discount))
    counted = frequent.join(words, "first").join(words.toDF("second", "n_second"), "second")
    # As doubles: the products of large counts don't fit into a long.
    chance = F.lit(float(threshold)) * F.col("n_first") * F.col("n_second")
    return counted.filter((F.col("n") - discount) * F.lit(float(total)) > chance).select("first", "second", "n", "n_first", "n_second")


def join_phrases(tokens: DataFrame, phrases: DataFrame, n_phrases: int) -> DataFrame:
    """doc_id, pos, term, part: every article's terms, phrases joined by a space from left to right.

    A token belongs to the phrase before it if an odd number of phrases end there in an
    unbroken chain: of "a b c", with both pairs phrases, the first takes b and leaves c.
    """
    links = broadcast_if_small(phrases.select(F.col("first").alias("token"), F.col("second").alias("after"), F.lit(True).alias("linked")),
                               n_phrases * PHRASE_BYTES)
    rows = tokens.join(links, ["token", "after"], "left")
    article = Window.partitionBy("doc_id").orderBy("pos")
    unlinked = F.max(F.when(F.col("linked").isNull(), F.col("pos"))).over(article.rowsBetween(Window.unboundedPreceding, -1))
    chain = F.col("pos") - 1 - F.coalesce(unlinked, F.lit(-1))
    terms = rows.withColumn("chain", chain).filter(F.col("chain") % 2 == 0)
    term = F.when(F.col("linked"), F.concat_ws(" ", "token", "after")).otherwise(F.col("token"))
    return terms.select("doc_id", (F.row_number().over(article) - 1).alias("pos"), term.alias("term"), "part")
