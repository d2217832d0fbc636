"""Related articles, suspicious labels and the jobs that report held-out results."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from doclens.operators import mislabeled
from doclens.operators.mislabeled import suspicious_labels, unknown_sections
from doclens.operators.sampling import uniform

ARTICLES = "doc_id long, title string, text string, category string"


def separately_trained(articles, folds):
    """What five classifiers say, each trained from scratch on the other folds."""
    out = {}
    for fold in range(5):
        train = [a for a in articles if folds[a[0]] != fold]
        sections = sorted({s for _, _, s in train})
        terms = {s: Counter(t for _, words, section in train if section == s for t in words) for s in sections}
        vocabulary = {t for counts in terms.values() for t in counts}
        for i, words, section in articles:
            known = [w for w in words if w in vocabulary]
            if folds[i] != fold or not known or section not in sections:
                continue
            scores = {s: math.log((sum(x == s for _, _, x in train) + 1) / (len(train) + len(sections)))
                      + sum(math.log((terms[s][w] + 1) / (sum(terms[s].values()) + len(vocabulary))) for w in known) for s in sections}
            best = max(scores.values())
            if scores[section] < best - 1e-9 * abs(best):
                suggested = next(s for s in sections if scores[s] >= best - 1e-9 * abs(best))
                out[i] = (section, suggested, scores[suggested] - scores[section])
    return out


def test_suspicious_labels_equal_separate_classifiers(spark):
    # Made-up articles of three sections with words of their own; some carry a wrong section, and "rare" has one article.
    draw = random.Random(8)
    words = {s: [f"{s}{c}" for c in "abcdefgh"] for s in ("art", "car", "sea")}
    articles = []
    for i in range(160):
        true = draw.choice(list(words))
        tokens = draw.choices(words[true] + ["common", "word"], k=draw.randint(1, 12))
        articles.append((i, tokens, draw.choice(list(words)) if i % 9 == 0 else true))
    articles += [(500, ["arta", "carb"], "rare"), (501, ["unheard"], "art"), (502, [], "sea")]
    rows = [(i, None, " ".join(tokens), f" {section}\r") for i, tokens, section in articles]
    rows += [rows[4], (900, "t", "arta", None), (901, "t", "arta", "unlisted")]
    table = spark.createDataFrame(rows, ARTICLES)
    sections = spark.createDataFrame([("art", 0), ("car", 1), ("rare", 2), ("sea", 3), ("unused", 4)], "category string, label int")
    ids = spark.createDataFrame([(i,) for i, _, _ in articles], "doc_id long")
    folds = {r.doc_id: int(r.u * 5) for r in ids.select("doc_id", uniform("doc_id", 3).alias("u")).collect()}
    expected = separately_trained(articles, folds)
    found = {r.doc_id: r for r in suspicious_labels(table, sections).collect()}
    assert len(expected) > 10 and set(found) == set(expected)
    for i, (section, suggested, gain) in expected.items():
        assert (found[i].section, found[i].suggested) == (section, suggested) and found[i].gain == pytest.approx(gain)
    assert [(r.doc_id, r.category) for r in unknown_sections(table, sections).collect()] == [(901, "unlisted")]
    assert suspicious_labels(table, sections.limit(0)).collect() == []


@pytest.mark.parametrize("n_frequent", [0, 1, 3, 9])
def test_logs_of_frequent_terms_need_no_shuffle(spark, n_frequent):
    terms = spark.createDataFrame([(d, t, d % 2) for d in range(6) for t in "abcd"], "doc_id long, term string, fold int")
    logs = spark.createDataFrame([("a", 0, 9, 0.1), ("a", 1, 5, 0.2), ("b", 0, 5, 0.3), ("c", 1, 1, 0.4)], "term string, fold int, total long, n0 double")
    joined = mislabeled._with_logs(terms, logs, n_frequent)
    key = lambda r: (r.doc_id, r.term, r.fold, r.n0)
    assert sorted(map(key, joined.collect())) == sorted(map(key, terms.join(logs, ["term", "fold"]).collect()))
    assert ("strategy=broadcast" in joined._jdf.queryExecution().analyzed().toString()) == (n_frequent > 0)
