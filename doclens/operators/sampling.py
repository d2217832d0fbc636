"""Reproducible sampling and splitting keyed on doc_id.

Spark's own samplers depend on how rows are partitioned. Here every article
draws a uniform number from a hash of (seed, doc_id), so a sample or a split
is the same however the input is split into files or partitions, and copies
of one article always share a fate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(doc_id: Column | str, seed: int) -> Column:
    """A number in [0, 1): the first 8 hex digits of md5("seed:doc_id") / 2^32."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def poisson_draw(u: Column, mean: float) -> Column:
    """The Poisson(mean) quantile of u: the smallest m with CDF(m) > u.

    The CDF is tabulated until the next probability is below 1e-17, so the
    expression is a short, flat CASE over constants.
    """
    if mean <= 0:
        return F.lit(0)
    cdf, pmf, total, m = [], math.exp(-mean), 0.0, 0
    while True:
        total += pmf
        cdf.append(total)
        m += 1
        pmf *= mean / m
        if m > mean and pmf < 1e-17:
            break
    expr = F.when(u < F.lit(cdf[0]), F.lit(0))
    for k in range(1, len(cdf)):
        expr = expr.when(u < F.lit(cdf[k]), F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))


def sample_with_replacement(docs: DataFrame, fraction: float, seed: int = 1) -> DataFrame:
    """Each row repeated m ~ Poisson(fraction) times, with copy_no 1..m."""
    m = poisson_draw(uniform("doc_id", seed), fraction)
    drawn = docs.withColumn("_m", m).filter(F.col("_m") > 0)
    return (drawn.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_m"))))
                 .drop("_m"))


def split_sides(docs: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 7,
                names: tuple[str, str] = ("train", "test")) -> DataFrame:
    """Adds ``side``: the first name when u < w0 / (w0 + w1)."""
    cut = weights[0] / float(sum(weights))
    return docs.withColumn("side", F.when(uniform("doc_id", seed) < F.lit(cut), names[0])
                                    .otherwise(names[1]))


def cover_groups(docs: DataFrame, key: str = "category") -> DataFrame:
    """One row per group: the row with the lowest doc_id."""
    first = docs.groupBy(key).agg(F.min("doc_id").alias("doc_id"))
    return first.select("doc_id", key)


def binarize(doc_labels: DataFrame, n_classes: int) -> DataFrame:
    """doc_id, class, target for every class 0..n_classes-1 (no join: each row
    generates its classes)."""
    return (doc_labels.select("doc_id", "label",
                              F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("class"))
                      .select("doc_id", F.col("class").cast("int"),
                              (F.col("label") == F.col("class")).cast("int").alias("target")))
