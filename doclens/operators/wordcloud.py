"""Section counts, label dictionaries and per-section word clouds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_counts(corpus: DataFrame) -> DataFrame:
    """category, n_docs, rank: distinct articles per category, largest first,
    ties by category. The window runs over one row per category."""
    counts = corpus.groupBy("category").agg(F.count(F.lit(1)).alias("n_docs"))
    w = Window.orderBy(F.desc("n_docs"), F.asc("category"))
    return counts.withColumn("rank", F.row_number().over(w))


def label_index(corpus: DataFrame) -> DataFrame:
    """category, label, n_docs: categories numbered from 0 by falling count."""
    return category_counts(corpus).select(
        "category", (F.col("rank") - 1).cast("int").alias("label"), "n_docs")


def category_term_counts(doc_terms: DataFrame) -> DataFrame:
    """category, term, n from (doc_id, category, term, tf) rows."""
    return doc_terms.groupBy("category", "term").agg(F.sum("tf").cast("bigint").alias("n"))


def top_words(cat_terms: DataFrame, informative: DataFrame, k: int = 100,
              by: tuple[str, ...] = ("category",)) -> DataFrame:
    """category, term, n, rank: the k most frequent informative terms per category, or per ``by``.

    The semi-join filters before the limit. A term occurs at most once per
    category, so the join on term cannot be skewed by a common term; the
    ``row_number() <= k`` filter becomes a per-partition group limit before the
    shuffle, so even the largest section ships only k rows per task.
    """
    kept = cat_terms.join(informative.select("term"), "term", "left_semi")
    w = Window.partitionBy(*by).orderBy(F.desc("n"), F.asc("term"))
    return (kept.withColumn("rank", F.row_number().over(w))
                .filter(F.col("rank") <= k)
                .select(*by, "term", "n", "rank"))


def cloud_weights(top: DataFrame, by: tuple[str, ...] = ("category",)) -> DataFrame:
    """Adds weight = 10 + 90 * (n - lo) / (hi - lo) within each category, or ``by``; 10
    when all counts are equal."""
    w = Window.partitionBy(*by)
    lo, hi = F.min("n").over(w), F.max("n").over(w)
    weight = F.when(hi == lo, F.lit(10.0)).otherwise(
        F.lit(10.0) + F.lit(90.0) * (F.col("n") - lo) / (hi - lo))
    return top.withColumn("weight", weight.cast("double"))


def cloud_json(top: DataFrame, counts: DataFrame) -> DataFrame:
    """category, json: {category, count, words: [{text, size}]} in rank order."""
    words = (top.groupBy("category")
                .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("term").alias("text"),
                                                          F.col("n").alias("size")))).alias("w")))
    joined = words.join(counts.select("category", "n_docs"), "category", "left")
    doc = F.struct(F.col("category"), F.col("n_docs").alias("count"),
                   F.transform("w", lambda x: F.struct(x["text"].alias("text"),
                                                       x["size"].alias("size"))).alias("words"))
    return joined.select("category", F.to_json(doc).alias("json"))
