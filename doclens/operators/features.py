"""Feature tables in long form, and packing them into vectors where a model needs one.

Long form (doc_id, feature_id, value) joins, aggregates and checks in SQL; a
per-article array pair (indices, values) or a ``VectorUDT`` is built only at the
edge, and only from one article's own rows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclens.functions.text import hash_bucket
from doclens.operators import corpus as C
from doclens.operators import vocabulary as V
from doclens.session import broadcast_if_small


# Rough in-memory size of one vocabulary row, for the broadcast size check.
BYTES_PER_TERM = 64


def _vocab_side(vocab: DataFrame, v_size: int | None) -> DataFrame:
    """The vocabulary as a join side: broadcast while its known size is small;
    otherwise a shuffle join whose hot terms adaptive execution splits."""
    if v_size is None:
        return vocab
    return broadcast_if_small(vocab, v_size * BYTES_PER_TERM)


def known_term_counts(doc_terms: DataFrame, vocab: DataFrame, v_size: int | None = None) -> DataFrame:
    """doc_id, term_id, tf of the terms found in ``vocab`` (term, term_id)."""
    side = _vocab_side(vocab.select("term", "term_id"), v_size)
    return doc_terms.join(side, "term").select("doc_id", "term_id", "tf")


def unseen_term_counts(articles: DataFrame, vocab: DataFrame, v_size: int | None = None) -> DataFrame:
    """Counts of unlabeled articles' tokens against a fitted vocabulary;
    unknown terms are dropped."""
    return known_term_counts(C.doc_term_counts(C.unlabeled_articles(articles)), vocab, v_size)


def sparse_rows(features: DataFrame, docs: DataFrame, key: str = "term_id",
                value: str = "tf") -> DataFrame:
    """doc_id plus ascending ``indices`` and their ``values`` (doubles) for every
    row of ``docs``; an article without features gets empty arrays.

    Each article's own rows are gathered, so a group is bounded by one
    article's distinct terms.
    """
    packed = features.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col(key).alias("i"),
                                             F.col(value).cast("double").alias("v")))).alias("_p"))
    out = docs.join(packed, "doc_id", "left")
    empty_i = F.array().cast("array<int>")
    empty_v = F.array().cast("array<double>")
    return out.select(*docs.columns,
                      F.coalesce(F.transform("_p", lambda s: s["i"]), empty_i).alias("indices"),
                      F.coalesce(F.transform("_p", lambda s: s["v"]), empty_v).alias("values"))


def hashed_term_counts(doc_terms: DataFrame, width: int = 1000) -> DataFrame:
    """doc_id, bucket, tf: term counts folded into ``width`` hash buckets.

    The hash is computed on the per-article (doc_id, term) rows, which are
    already partitioned by doc_id, so neither the hashing nor the sum shuffles
    on term.
    """
    return (doc_terms.withColumn("bucket", hash_bucket("term", width))
                     .groupBy("doc_id", "bucket").agg(F.sum("tf").cast("bigint").alias("tf")))


def tfidf(doc_terms: DataFrame, ranked: DataFrame, n_docs: int, min_doc_freq: int = 3,
          v_size: int | None = None) -> DataFrame:
    """doc_id, term_id, value = tf * idf with idf 0 below ``min_doc_freq``."""
    weights = _vocab_side(ranked.select("term", "term_id", V.idf_column(n_docs, min_doc_freq).alias("idf")), v_size)
    return (doc_terms.join(weights, "term")
                     .select("doc_id", "term_id", (F.col("tf") * F.col("idf")).alias("value")))


def dense_vectors(features: DataFrame, docs: DataFrame, width: int, key: str, value: str,
                  out: str = "features") -> DataFrame:
    """``docs`` plus a dense ``VectorUDT`` column of ``width`` built from long
    form rows. For narrow feature sets (word bags, a few hundred buckets)."""
    rows = sparse_rows(features, docs, key, value)
    dense = F.aggregate(
        F.arrays_zip("indices", "values"),
        F.array_repeat(F.lit(0.0), width),
        lambda acc, x: F.transform(acc, lambda a, i: F.when(i == x["indices"], x["values"]).otherwise(a)))
    return rows.withColumn(out, array_to_vector(dense)).drop("indices", "values")
