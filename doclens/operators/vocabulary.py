"""Vocabulary, document frequencies, IDF, term numbering and corpus stop words.

The central input is the per-article term-count table (doc_id, term, tf) of
the labeled corpus; every fitted dictionary is a DataFrame, never a driver-side
map, because the vocabulary grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclens.operators.ranking import ordered_index

# Characters of a term used for the finest ranking buckets: terms sharing a
# document frequency (half of them occur in one article only) are split by
# their first letters, so no bucket holds a large share of the vocabulary.
PREFIX_LEN = 3


def vocabulary(term_counts: DataFrame) -> DataFrame:
    """Distinct terms with v_size, the number of distinct terms."""
    terms = term_counts.select("term").distinct()
    v_size = terms.count()
    return terms.withColumn("v_size", F.lit(v_size).cast("bigint"))


def document_frequencies(term_counts: DataFrame) -> DataFrame:
    """term, df: the number of articles containing each term.

    (doc_id, term) is unique in the input, so a count is the distinct count;
    partial aggregation keeps a term found in every article cheap to shuffle.
    """
    return term_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_column(n_docs: int, min_doc_freq: int = 0):
    """ln((N + 1) / (df + 1)), and 0 when df < min_doc_freq."""
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))
    return F.when(F.col("df") < min_doc_freq, F.lit(0.0)).otherwise(idf)


def inverse_document_frequency(term_counts: DataFrame, n_docs: int,
                               min_doc_freq: int = 0) -> DataFrame:
    """term, df, idf for every term of the corpus."""
    return document_frequencies(term_counts).withColumn("idf", idf_column(n_docs, min_doc_freq))


def ranked_vocabulary(term_counts: DataFrame, n_docs: int) -> DataFrame:
    """term, term_id, df, idf: terms numbered 0..V-1 by df ascending, then term.

    The rarest term gets 0. The numbering is a distributed global rank: buckets
    by df, then by term prefix, each numbered locally and offset by the sizes of
    the buckets before it. The order never depends on a floating-point value.
    """
    freq = document_frequencies(term_counts)
    numbered = ordered_index(
        freq,
        levels=[F.col("df"), F.substring("term", 1, PREFIX_LEN)],
        order=[F.col("term")],
        name="term_id",
    )
    return numbered.select("term", F.col("term_id").cast("int"), "df",
                           idf_column(n_docs).alias("idf"))


def corpus_stopwords(ranked: DataFrame, v_size: int, p: float = 0.03) -> DataFrame:
    """The floor(V * p) most common terms: term_id >= V - floor(V * p)."""
    cut = v_size - int(v_size * p)
    return ranked.filter(F.col("term_id") >= cut).select("term", "term_id", "df")


def informative_terms(ranked: DataFrame, v_size: int, n_docs: int,
                      ratio: float = 0.02) -> DataFrame:
    """Terms with term_id < V - floor(V * ratio) that are not in every article."""
    cut = v_size - int(v_size * ratio)
    return (ranked.filter((F.col("term_id") < cut) & (F.col("df") < n_docs))
                  .select("term", "term_id", "df"))
