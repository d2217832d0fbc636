"""Queries for feature tables, sampling and one-vs-rest targets of the labeled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.operators import corpus as C
from doclens.operators import features as FT
from doclens.operators import sampling as SM
from doclens.plans.tables import LabeledCorpus, corpus_of, read_table
from doclens.plans.text import _TOKS, SQL_LABELED_TERMS


def term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, term_id, tf of every labeled article."""
    return corpus_of(spark, base_dir).term_features()


TERM_FREQUENCIES_SQL = f"WITH {SQL_LABELED_TERMS} SELECT doc_id, term_id, tf FROM dt JOIN ranked USING (term)"


def labeled_vector_rows(lc: LabeledCorpus) -> DataFrame:
    docs = (lc.doc_labels().select("doc_id", F.col("label").cast("double").alias("label"),
                                   F.lit(lc.v_size).cast("int").alias("width")))
    return FT.sparse_rows(lc.term_features(), docs)


def labeled_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, label, width, indices, values: sparse TF vectors as wide as the vocabulary."""
    return labeled_vector_rows(corpus_of(spark, base_dir))


LABELED_VECTORS_SQL = f"""WITH {SQL_LABELED_TERMS},
vec AS (SELECT doc_id, list(term_id ORDER BY term_id) AS indices, list(tf::DOUBLE ORDER BY term_id) AS vals
        FROM dt JOIN ranked USING (term) GROUP BY doc_id)
SELECT l.doc_id, b.label::DOUBLE AS label, (SELECT v FROM vsize)::INT AS width,
       coalesce(indices, []::INT[]) AS indices, coalesce(vals, []::DOUBLE[]) AS "values"
FROM lab l JOIN labels b USING (category) LEFT JOIN vec USING (doc_id)"""


def vectorize_unseen(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, term_id, tf of unlabeled articles over the labeled vocabulary."""
    lc = corpus_of(spark, base_dir)
    return FT.unseen_term_counts(lc.articles, lc.ranked, lc.v_size)


SQL_UNSEEN = f"""
unl AS (SELECT DISTINCT doc_id, title, text FROM articles WHERE category IS NULL),
utok AS (SELECT doc_id, list_concat(coalesce({_TOKS.format(x='title')}, []),
                                    coalesce({_TOKS.format(x='text')}, [])) AS tokens FROM unl),
uterms AS (SELECT doc_id, unnest(tokens) AS term FROM utok),
udt AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM uterms GROUP BY ALL),
unseen AS (SELECT doc_id, term_id, tf FROM udt JOIN ranked USING (term))
"""

VECTORIZE_UNSEEN_SQL = f"WITH {SQL_LABELED_TERMS}, {SQL_UNSEEN} SELECT * FROM unseen"


def hashing_tf(spark: SparkSession, base_dir: str, width: int = 1000) -> DataFrame:
    """doc_id, label, bucket, tf: term counts in 1,000 hash buckets."""
    lc = corpus_of(spark, base_dir)
    hashed = FT.hashed_term_counts(lc.doc_terms, width)
    return (hashed.join(lc.doc_labels(), "doc_id")
                  .select("doc_id", F.col("label").cast("double"), "bucket", "tf"))


HASHING_TF_SQL = f"""WITH {SQL_LABELED_TERMS},
h AS (SELECT term, list_reduce(list_transform(string_split(term, ''), lambda c: unicode(c)::BIGINT),
                               lambda acc, c: (acc * 31 + c) % 4294967296, 0::BIGINT) AS u FROM freq),
b AS (SELECT term, (((CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) % 1000 + 1000) % 1000)::INT AS bucket FROM h)
SELECT doc_id, l.label::DOUBLE AS label, bucket, sum(tf)::BIGINT AS tf
FROM dt JOIN b USING (term) JOIN labels l USING (category) GROUP BY ALL"""


def tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, term_id, value = tf * idf, idf 0 for terms in fewer than 3 articles."""
    lc = corpus_of(spark, base_dir)
    return FT.tfidf(lc.doc_terms, lc.ranked, lc.n_docs, 3, lc.v_size)


TFIDF_SQL = f"""WITH {SQL_LABELED_TERMS}
SELECT doc_id, term_id, tf * (CASE WHEN df >= 3 THEN idf ELSE 0 END) AS value FROM dt JOIN ranked USING (term)"""


def binarize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, class, target: one binary target per class for every labeled article."""
    lc = corpus_of(spark, base_dir)
    return SM.binarize(lc.doc_labels(), lc.n_classes)


BINARIZE_LABELS_SQL = f"""WITH {SQL_LABELED_TERMS}
SELECT doc_id, c.class::INT AS class, (label = c.class)::INT AS target
FROM lab JOIN labels USING (category),
     (SELECT range AS class FROM range((SELECT max(label) + 1 FROM labels))) c"""


def sample_with_replacement(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                            seed: int = 1) -> DataFrame:
    """doc_id, copy_no, title, text, category: each article Poisson(fraction) times."""
    docs = C.distinct_articles(read_table(spark, base_dir, "articles"))
    return SM.sample_with_replacement(docs, fraction, seed).select(
        "doc_id", F.col("copy_no").cast("int"), "title", "text", "category")


def train_test_split(spark: SparkSession, base_dir: str, weights: tuple[float, float] = (0.7, 0.3),
                     seed: int = 7) -> DataFrame:
    """doc_id, side: a reproducible 70/30 split of the labeled articles."""
    corpus = C.labeled_corpus(read_table(spark, base_dir, "articles")).select("doc_id")
    return SM.split_sides(corpus, weights, seed)


def sample_covering_groups(spark: SparkSession, base_dir: str, fraction: float = 0.05,
                           seed: int = 1) -> DataFrame:
    """origin, doc_id, copy_no, category: one article per category plus a sample."""
    corpus = C.labeled_corpus(read_table(spark, base_dir, "articles")).select("doc_id", "category")
    cover = SM.cover_groups(corpus).select(F.lit("cover").alias("origin"), "doc_id",
                                          F.lit(1).alias("copy_no"), "category")
    sample = SM.sample_with_replacement(corpus, fraction, seed).select(
        F.lit("sample").alias("origin"), "doc_id", F.col("copy_no").cast("int"), "category")
    return cover.unionByName(sample)
