"""Score toxicity with class-conditional Kneser-Ney models.

Two letter models, one of toxic and one of ordinary documents, judge every word. Both back
off to shorter contexts and at last to counts that they share, so a rare or inflected
expression is judged by the part of it that is known. What speaks clearly for the toxic
model is summed up and normalised by the square root of the text's length, as that is how
chance evidence grows: a few insults in a long text still count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclens.llm.letters import BackoffModel, Table, class_counts, collect_table, fit_kneser_ney, packed_letters, sample_by_class
from doclens.llm.words import ALPHANUMERIC, blocks, split_words
from doclens.session import broadcast_if_small

#: Bound of the fitting sample: about so many labelled documents of each class.
MOST_LABELLED = 5000
#: Counts up to this are left to the shared, shorter contexts.
DISCOUNT = 3.0
#: Log-likelihood ratio up to which a word is taken for chance.
CHANCE = 3.0
TOXIC_FROM = 0.3
#: Texts handled at once. Each distinct word in them is judged once.
BLOCK_BYTES = 1 << 20


@dataclass
class ToxicityModel:
    """A letter model with columns (ordinary, toxic), and the logistic curve from evidence to score."""

    letters: BackoffModel
    slope: float = 1.0
    middle: float = 0.0
    #: Documents of the rarer label that it was fitted on.
    fitted_on: int = 0


def toxic_evidence(texts: pa.Array, letters: BackoffModel) -> np.ndarray:
    """For each text, the logarithm of its length-normalised evidence; texts without words have the least."""
    parts = []
    for part in blocks(texts, BLOCK_BYTES):
        words = split_words(part, ALPHANUMERIC)
        _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        packed, lengths, word = packed_letters(words.data, words.starts[first], words.ends[first])
        logs = letters.log_probabilities(packed, lengths)
        ratio = np.bincount(word, logs[:, 1] - logs[:, 0], minlength=len(first))
        total = np.bincount(words.rows(), np.maximum(ratio - CHANCE, 0)[inverse], minlength=len(part))
        parts.append(np.log(0.02 + total / np.sqrt(np.maximum(words.counts(), 1))))
    return np.concatenate(parts) if parts else np.zeros(0)


def evidence(text: Column, shared: Broadcast) -> Column:
    """The evidence in a text column by a letter model that every executor has."""
    @F.arrow_udf(T.DoubleType())
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(toxic_evidence(texts, shared.value))

    return measure(text)


def _fit_curve(x: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic regression on one variable, with a small penalty on the slope.

    ``share`` is how many of all labelled documents are toxic. With one class only, the
    curve sets that class's own side of the middle.
    """
    if not toxic.any():
        return 1.0, float(np.max(x, initial=0.0)) + 3.0
    if toxic.all():
        return 1.0, float(np.min(x)) - 3.0
    weight = np.where(toxic, share / toxic.sum(), (1 - share) / (~toxic).sum())
    scale = float(x.std()) or 1.0
    z = (x - x.mean()) / scale
    a, b = 1.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        g = np.array([np.sum(weight * (p - toxic) * z) + 1e-4 * a, np.sum(weight * (p - toxic))])
        h = weight * p * (1 - p)
        hessian = np.array([[np.sum(h * z * z) + 1e-4, np.sum(h * z)], [np.sum(h * z), np.sum(h) + 1e-9]])
        step = np.linalg.solve(hessian, g)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-8:
            break
    slope = a / scale
    return float(slope), float(x.mean() - b / slope) if slope > 0 else float(x.mean())


def fit_toxicity(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on a sample of about ``most`` documents of each label.

    ``documents``: doc_id, text; ``labels``: doc_id, toxic (rows with null are left out; of
    several labels of a document the highest counts). The curve is fitted on evidence that
    each half of the sample gets from a model of the other half.
    """
    spark = documents.sparkSession
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    half = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(2))
    chosen = sample_by_class(known, "toxic", most).withColumn("half", half)
    sample = documents.select("doc_id", "text").join(broadcast_if_small(chosen, 3 * most * 40), "doc_id").drop("doc_id").persist()
    try:
        counts = collect_table(class_counts(sample.withColumn("class", 2 * F.col("half") + F.col("toxic"))), 4)
        halves = [fit_kneser_ney(Table(counts.keys, counts.values[:, 2 * h:2 * h + 2]), DISCOUNT) for h in (0, 1)]
        shared = [spark.sparkContext.broadcast(model) for model in halves]
        # Each half's texts are judged by the other half's model.
        judged = pa.concat_tables(sample.filter(F.col("half") == 1 - h).select("toxic", evidence(F.col("text"), shared[h]).alias("x")).toArrow()
                                  for h in (0, 1))
        for model in shared:
            model.destroy()
    finally:
        sample.unpersist()
    slope, middle = _fit_curve(judged["x"].to_numpy(), judged["toxic"].to_numpy() > 0, share)
    both = Table(counts.keys, counts.values[:, :2] + counts.values[:, 2:])
    toxic = int((judged["toxic"].to_numpy() > 0).sum())
    return ToxicityModel(fit_kneser_ney(both, DISCOUNT), slope, middle, min(toxic, len(judged) - toxic))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1, higher where toxic is likelier; null and empty texts get a low one."""
    shared = spark.sparkContext.broadcast(model.letters)
    return 1 / (1 + F.exp(-(evidence(text, shared) - model.middle) * model.slope))
