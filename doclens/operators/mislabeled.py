"""Find articles that probably carry the wrong section, by cross-fitted naive Bayes.

Every article is scored by a classifier trained on the other folds only. Terms are counted
once, by fold; what a fold's classifier knows is the total less the fold's own counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclens.functions.text import trim_control
from doclens.operators.corpus import doc_term_counts, labeled_corpus
from doclens.operators.products import TABLE_BYTES
from doclens.operators.sampling import uniform
from doclens.session import cut_lineage

FOLDS = 5
SEED = 3
#: Scores this close, relative to their size, are tied.
TIED = 1e-9


def unknown_sections(articles: DataFrame, sections: DataFrame) -> DataFrame:
    """doc_id, category of labeled articles whose trimmed category isn't in ``sections``."""
    known = F.broadcast(sections.select(F.col("category").alias("_section")))
    return labeled_corpus(articles).select("doc_id", "category").join(known, trim_control("category") == F.col("_section"), "left_anti")


def suspicious_labels(articles: DataFrame, sections: DataFrame) -> DataFrame:
    """doc_id, section, suggested, gain of articles whose own section isn't the likeliest.

    ``sections``: category, label (a dictionary, so its size is bounded). ``gain`` is the
    suggested section's log score less the own section's. On a tie the own section wins,
    else the lowest label. Articles without a term that the other folds know are left out,
    and so are those whose section the other folds lack.
    """
    spark = articles.sparkSession
    names = [r.category for r in sections.select("category", "label").distinct().orderBy("label", "category").collect()]
    if not names:
        return spark.createDataFrame([], "doc_id long, section string, suggested string, gain double")
    places = range(len(names))
    numbered = F.broadcast(spark.createDataFrame(list(enumerate(names)), "k int, section string"))
    corpus = labeled_corpus(articles).withColumn("section", trim_control("category")).join(numbered, "section") \
        .select("doc_id", "title", "text", "k", F.floor(uniform("doc_id", SEED) * FOLDS).cast("int").alias("fold"))
    terms = cut_lineage(doc_term_counts(corpus, keep=["k", "fold"]))

    # Added up and dealt out by term while rows are narrow; those with a column for each section stay where they are.
    narrow = terms.groupBy("term", "fold", "k").agg(F.sum("tf").alias("tf")).repartition("term")
    own = narrow.groupBy("term", "fold").agg(*[F.sum(F.when(F.col("k") == k, F.col("tf")).otherwise(0)).alias(f"n{k}") for k in places])
    everywhere = Window.partitionBy("term")
    others = cut_lineage(own.select("term", "fold", *[(F.sum(f"n{k}").over(everywhere) - F.col(f"n{k}")).alias(f"n{k}") for k in places]))
    is_known = sum((F.col(f"n{k}") for k in places), F.lit(0)) > 0
    total = sum((F.col(f"n{k}") for k in places), F.lit(0))
    logs = others.filter(is_known).select("term", "fold", total.alias("total"), *[F.log(F.col(f"n{k}") + 1.0).alias(f"n{k}") for k in places])

    fits = F.broadcast(spark.createDataFrame(_fold_constants(corpus, terms, others, is_known, len(names)),
                                             "fold int, prior array<double>, total array<double>"))
    summed = _with_logs(terms, logs, TABLE_BYTES // (8 * len(names) + 40)).groupBy("doc_id", "k", "fold").agg(
        F.sum("tf").alias("size"), *[F.sum(F.col("tf") * F.col(f"n{k}")).alias(f"s{k}") for k in places])
    scored = summed.join(fits, "fold").select(
        "doc_id", "k", *[(F.col("prior")[k] + F.col(f"s{k}") - F.col("size") * F.col("total")[k]).alias(f"s{k}") for k in places])
    scores = F.array(*[f"s{k}" for k in places])
    best = scored.select("doc_id", "k", scores.alias("scores"), F.array_max(scores).alias("best")).select("*", F.col("scores")[F.col("k")].alias("own"))
    near = F.col("best") - TIED * F.abs("best")
    suggested = F.array_position(F.transform("scores", lambda s: F.coalesce(s >= near, F.lit(False))), True).cast("int") - 1
    section = F.array(*[F.lit(name) for name in names])
    return best.filter(F.col("own") < near).withColumn("other", suggested).select(
        "doc_id", section[F.col("k")].alias("section"), section[F.col("other")].alias("suggested"),
        (F.col("scores")[F.col("other")] - F.col("own")).alias("gain"))


def _with_logs(terms: DataFrame, logs: DataFrame, n_frequent: int) -> DataFrame:
    """``terms`` joined with their ``logs`` on term and fold.

    The logs of the most frequent terms, ``n_frequent`` rows at most, are broadcast. So only the few
    occurrences of the others are shuffled.
    """
    keys = ["term", "fold"]
    # How many rows have each total: far fewer than terms.
    fewest, so_far = None, 0
    for total, n in logs.groupBy("total").count().orderBy(F.desc("total")).toLocalIterator():
        so_far += n
        if so_far > n_frequent:
            break
        fewest = total
    else:
        return terms.join(F.broadcast(logs), keys)
    if fewest is None:
        return terms.join(logs, keys)
    frequent, rare = logs.filter(F.col("total") >= fewest), logs.filter(F.col("total") < fewest)
    others = terms.join(F.broadcast(frequent.select(*keys)), keys, "left_anti")
    return terms.join(F.broadcast(frequent), keys).unionByName(others.join(rare, keys))


def _fold_constants(corpus: DataFrame, terms: DataFrame, others: DataFrame, is_known, n: int) -> list[tuple]:
    """For each fold, what its classifier adds to every score: log priors (null where a section has no article), and the logs
    that each token costs. From counts by fold and section, which are few."""
    docs = {(r.fold, r.k): r["count"] for r in corpus.groupBy("fold", "k").count().collect()}
    tokens = {(r.fold, r.k): r.n for r in terms.groupBy("fold", "k").agg(F.sum("tf").alias("n")).collect()}
    # Terms that only one fold has are unknown to its classifier.
    alone = {r.fold: r["count"] for r in others.filter(~is_known).groupBy("fold").count().collect()}
    n_terms = others.select("term").distinct().count()
    out = []
    for fold in range(FOLDS):
        articles = [sum(docs.get((f, k), 0) for f in range(FOLDS) if f != fold) for k in range(n)]
        n_sections, width = sum(a > 0 for a in articles), n_terms - alone.get(fold, 0)
        sizes = [sum(tokens.get((f, k), 0) for f in range(FOLDS) if f != fold) for k in range(n)]
        out.append((fold, [math.log((a + 1) / (sum(articles) + n_sections)) if a else None for a in articles],
                    [math.log(size + width) if size + width else None for size in sizes]))
    return out
