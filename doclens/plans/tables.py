"""Reading the input tables of a data folder, and the shared fitted corpus state."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.operators import corpus as C
from doclens.operators import features as FT
from doclens.operators import vocabulary as V
from doclens.operators import wordcloud as W

TABLES = ("articles", "feed_lines", "section_codes", "prediction_sets", "svm_scores",
          "word_vectors", "sparse_points")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class LabeledCorpus:
    """The labeled corpus of an article table and what is fitted on it.

    Scalars (N, V) are computed once; every table stays a lazy DataFrame.
    """

    def __init__(self, articles: DataFrame):
        self.articles = articles
        self.corpus = C.labeled_corpus(articles)

    @cached_property
    def doc_terms(self) -> DataFrame:
        """doc_id, category, term, tf, persisted: every fitted table and feature
        is derived from it, so the articles are tokenized once."""
        return C.doc_term_counts(self.corpus, keep=["category"]).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def n_docs(self) -> int:
        return self.corpus.select("doc_id").count()

    @cached_property
    def ranked(self) -> DataFrame:
        """term, term_id, df, idf."""
        return V.ranked_vocabulary(self.doc_terms, self.n_docs).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def v_size(self) -> int:
        return self.ranked.count()

    @cached_property
    def labels(self) -> DataFrame:
        """category, label, n_docs."""
        return W.label_index(self.corpus)

    @cached_property
    def n_classes(self) -> int:
        row = self.labels.agg(F.max("label")).first()
        return 0 if row[0] is None else int(row[0]) + 1

    @cached_property
    def counts(self) -> DataFrame:
        return W.category_counts(self.corpus)

    def term_features(self) -> DataFrame:
        """doc_id, term_id, tf for labeled articles (the vocabulary join is
        broadcast while the vocabulary is small)."""
        return FT.known_term_counts(self.doc_terms, self.ranked, self.v_size)

    @cached_property
    def saved_features(self) -> DataFrame:
        """``term_features``, persisted for jobs that read them in every step."""
        return self.term_features().persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Free what the corpus has persisted."""
        for name in ("saved_features", "doc_terms", "ranked"):
            if name in self.__dict__:
                self.__dict__.pop(name).unpersist()

    def subset(self, ids: DataFrame) -> "LabeledCorpus":
        """The articles in ``ids`` (doc_id) with this corpus's fitted label
        dictionary and vocabulary, e.g. the training side of a split. Article
        counts (N) are those of the subset."""
        sub = LabeledCorpus(self.articles)
        sub.corpus = self.corpus.join(ids.select("doc_id"), "doc_id", "left_semi")
        fitted = {"doc_terms": self.doc_terms.join(ids.select("doc_id"), "doc_id", "left_semi"),
                  "ranked": self.ranked, "v_size": self.v_size, "labels": self.labels,
                  "n_classes": self.n_classes}
        # Setting a cached property's value stores it in place of computing it.
        sub.__dict__.update(fitted)
        return sub

    def doc_labels(self) -> DataFrame:
        """doc_id, label (int) of every distinct labeled article."""
        return (self.corpus.select("doc_id", "category")
                    .join(F.broadcast(self.labels.select("category", "label")), "category")
                    .select("doc_id", "label"))


def corpus_of(spark: SparkSession, base_dir: str) -> LabeledCorpus:
    """The corpus of a folder as its files are now: results persisted for older files are dropped."""
    spark.catalog.refreshByPath(os.path.join(base_dir, "articles.parquet"))
    return LabeledCorpus(read_table(spark, base_dir, "articles"))
