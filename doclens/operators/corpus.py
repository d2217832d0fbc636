"""The article corpus: distinct articles, their tokens and per-article term counts.

Articles arrive with exact repeats (same doc_id, same values). Every operator
works on one row per doc_id; the de-duplication is a single shuffle on doc_id.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclens.functions.text import word_tokens

# A word and its repeats right after it, in words joined by spaces.
REPEATS = r"([a-z_]++)(?: \1(?![a-z_]))*+"


def distinct_articles(articles: DataFrame) -> DataFrame:
    """One row per doc_id (repeated rows are identical copies).

    Rows are dealt out first. Otherwise each task would sort all texts it reads, however
    large its part of a file is, just to drop the few copies among them.
    """
    return articles.repartition("doc_id").dropDuplicates(["doc_id"])


def labeled_corpus(articles: DataFrame) -> DataFrame:
    """Distinct articles with a non-null category. The filter runs before the
    de-duplication, so it is pushed into the scan."""
    return distinct_articles(articles.filter(F.col("category").isNotNull()))


def unlabeled_articles(articles: DataFrame) -> DataFrame:
    """Distinct articles with a null category."""
    return distinct_articles(articles.filter(F.col("category").isNull()))


def _explode_positions(df: DataFrame, array_col: str, keep: list[str]) -> DataFrame:
    # posexplode_outer keeps a single copy of the computed array in the plan;
    # the inner explode would make the optimizer re-evaluate it in inferred
    # size and null filters. Empty arrays give a null row, removed here.
    return (df.select(*keep, F.posexplode_outer(array_col).alias("pos", "token"))
              .filter(F.col("token").isNotNull()))


def text_tokens(articles: DataFrame) -> DataFrame:
    """doc_id, pos, token of each distinct article's text."""
    docs = distinct_articles(articles).select("doc_id", word_tokens("text").alias("tokens"))
    return _explode_positions(docs, "tokens", ["doc_id"])


def with_token_array(corpus: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``tokens``: title tokens followed by text tokens, and ``n_title``."""
    keep = keep if keep is not None else [c for c in corpus.columns if c not in ("title", "text")]
    title = F.coalesce(word_tokens("title"), F.array().cast("array<string>"))
    return (corpus.select(*keep, title.alias("_t"), word_tokens("text").alias("_b"))
                  .select(*keep, F.concat("_t", F.coalesce("_b", F.array().cast("array<string>"))).alias("tokens"),
                          F.size("_t").alias("n_title")))


def article_token_rows(corpus: DataFrame) -> DataFrame:
    """doc_id, pos, token, part for an already distinct corpus."""
    arr = with_token_array(corpus, ["doc_id"])
    rows = arr.select("doc_id", "n_title", F.posexplode_outer("tokens").alias("pos", "token"))
    return (rows.filter(F.col("token").isNotNull())
                .select("doc_id", "pos", "token",
                        F.when(F.col("pos") < F.col("n_title"), "title").otherwise("text").alias("part")))


def article_tokens(articles: DataFrame) -> DataFrame:
    """Title tokens then text tokens of every distinct article, labeled or not."""
    return article_token_rows(distinct_articles(articles))


def doc_term_counts(corpus: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(doc_id, *keep, term, tf): occurrences of each term in each article's
    article tokens. ``corpus`` must already hold one row per doc_id.

    Each article's tokens are sorted and counted inside its row, so a task holds one
    article at a time, however many its partition has.
    """
    keep = keep or []
    arr = with_token_array(corpus, ["doc_id", *keep])
    repeats = F.regexp_extract_all(F.array_join(F.sort_array("tokens"), " "), F.lit(REPEATS), 0)
    rows = arr.select("doc_id", *keep, F.explode_outer(repeats).alias("_r")).filter(F.col("_r").isNotNull()) \
              .select("doc_id", *keep, "_r", F.substring_index("_r", " ", 1).alias("term"))
    return rows.select("doc_id", *keep, "term", F.expr("(length(_r) + 1) div (length(term) + 1)").alias("tf"))


def whitespace_tokens(articles: DataFrame) -> DataFrame:
    """Lower-case text split at every whitespace character, one row per token.

    Uses the ``Tokenizer`` transformer: full Unicode lower-casing, leading and
    inner empty tokens kept, trailing ones dropped, an empty text one empty token.
    """
    docs = distinct_articles(articles).select("doc_id", "text")
    tok = Tokenizer(inputCol="text", outputCol="tokens").transform(docs)
    return _explode_positions(tok, "tokens", ["doc_id"])


def english_stopwords() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def without_english_stopwords(articles: DataFrame) -> DataFrame:
    """Whitespace tokens with the English stop list removed, order and repeats kept.

    One row per remaining token: doc_id, pos (position after removal), token.
    """
    docs = distinct_articles(articles).select("doc_id", "text")
    tok = Tokenizer(inputCol="text", outputCol="raw").transform(docs)
    kept = StopWordsRemover(inputCol="raw", outputCol="tokens").transform(tok)
    return _explode_positions(kept, "tokens", ["doc_id"])
