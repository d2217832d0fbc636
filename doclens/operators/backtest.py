"""Test a section classifier on each month with what was known before it.

A term's counts before a month are a running sum over the months it occurs in. As every
article to be classified is in the corpus, each of its terms has such a row for its month,
so one pass over the counts gives all months' classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclens.operators.clustering import nearest
from doclens.operators.corpus import doc_term_counts
from doclens.session import cut_lineage

REPORT = "month date, n_train long, n_articles long, n_correct long, accuracy double"


def backtest_by_month(corpus: DataFrame) -> DataFrame:
    """month, n_train, n_articles, n_correct, accuracy for every month but the first.

    ``corpus``: doc_id, title, text, section, month; one row per doc_id, nothing null but
    titles and texts. Multinomial naive Bayes with add-one smoothing, trained on all earlier
    months; terms they lack are dropped. On a tie the section first in code-point order wins.
    """
    spark = corpus.sparkSession
    names = sorted(r.section for r in corpus.select("section").distinct().collect())
    if not names:
        return spark.createDataFrame([], REPORT)
    places = range(len(names))
    numbered = F.broadcast(spark.createDataFrame(list(enumerate(names)), "k int, section string"))
    corpus = corpus.join(numbered, "section")
    docs = corpus.select("doc_id", "month", "k")
    terms = cut_lineage(doc_term_counts(corpus, keep=["month", "k"]))

    def by_section(value, name):
        return [F.sum(F.when(F.col("k") == k, value).otherwise(0)).alias(f"{name}{k}") for k in places]

    counts = cut_lineage(terms.groupBy("term", "month").agg(*by_section(F.col("tf"), "c")))
    known = _known_before(docs.groupBy("month").agg(F.count(F.lit(1)).alias("n_articles"), *by_section(F.lit(1), "d")), counts, places)

    earlier = Window.partitionBy("term").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    learned = counts.select("term", "month", *[F.log1p(F.sum(f"c{k}").over(earlier)).alias(f"w{k}") for k in places]).filter("w0 IS NOT NULL")
    evidence = terms.join(learned, ["term", "month"]).groupBy("doc_id").agg(
        F.sum("tf").alias("length"), *[F.sum(F.col("tf") * F.col(f"w{k}")).alias(f"w{k}") for k in places])
    scored = docs.join(evidence, "doc_id", "left").join(F.broadcast(known), "month").fillna(0, ["length", *[f"w{k}" for k in places]])
    # Sections without earlier articles have a null prior and can't win.
    costs = {k: F.col("length") * F.col(f"size{k}") - F.col(f"w{k}") - F.col(f"prior{k}") for k in places}
    best = nearest(scored, costs, ["month", "n_train", "k"])
    right = F.count_if(F.col("cluster") == F.col("k"))
    return best.groupBy("month", "n_train").agg(
        F.count(F.lit(1)).alias("n_articles"), right.alias("n_correct"), (right / F.count(F.lit(1))).alias("accuracy"))


def _known_before(months: DataFrame, counts: DataFrame, places: range) -> DataFrame:
    """month, n_train and each section's log prior and log size, as known before each month but the first.

    There is one row per calendar month, so a window over all of them is safe.
    """
    tokens = counts.groupBy("month").agg(*[F.sum(f"c{k}").alias(f"c{k}") for k in places])
    new_terms = counts.groupBy("term").agg(F.min("month").alias("month")).groupBy("month").agg(F.count(F.lit(1)).alias("new_terms"))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"n_train": "n_articles", "n_terms": "new_terms", **{f"{x}{k}": f"{x}{k}" for x in "dc" for k in places}}
    past = months.join(tokens, "month", "left").join(new_terms, "month", "left").fillna(0).select(
        "month", *[F.sum(old).over(earlier).alias(new) for new, old in sums.items()]).filter("n_train IS NOT NULL")
    n_sections = sum((F.col(f"d{k}") > 0).cast("int") for k in places)
    priors = [F.when(F.col(f"d{k}") > 0, F.log((F.col(f"d{k}") + 1) / (F.col("n_train") + n_sections))).alias(f"prior{k}") for k in places]
    # Without any earlier term there is nothing to divide by, and no term is known either.
    sizes = [F.log(F.greatest(F.col(f"c{k}") + F.col("n_terms"), F.lit(1))).alias(f"size{k}") for k in places]
    return past.select("month", "n_train", *priors, *sizes)
