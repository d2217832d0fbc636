"""Trained models and samplers whose results SQL can't state: plain Python versions, laws and accuracy floors."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from doclens.operators import corpus as C
from doclens.operators import products as P

# Made-up articles of three sections, an empty one, and four unlabeled ones.
ROWS = [(1, "ball goal", "team ball goal", "Sport"), (2, "goal", "team team match", "Sport"), (3, None, "ball match", "Sport"),
        (4, "vote law", "state vote", "Politics"), (5, "law", "vote party state", "Politics"), (6, "film", "actor film stage", "Arts"),
        (7, "", "", "Arts"), (10, "ball", "match", None), (11, "party", "law zebra", None), (12, "film", "team", None), (13, "zebra", "", None)]


@pytest.fixture()
def articles(spark):
    return spark.createDataFrame(ROWS, "doc_id long, title string, text string, category string")


def _counts(row) -> collections.Counter:
    return collections.Counter(f"{row[1] or ''} {row[2]}".split())


def test_english_stopwords_leave_order_and_repeats(spark):
    rows = [(1, None, "The cat and  THE Cat sat, and", None), (2, None, "the and", None)]
    docs = spark.createDataFrame(rows, "doc_id long, title string, text string, category string")
    got = [tuple(r) for r in C.without_english_stopwords(docs).orderBy("doc_id", "pos").collect()]
    assert got == [(1, 0, "cat"), (1, 1, ""), (1, 2, "cat"), (1, 3, "sat,")]


@pytest.mark.parametrize("table_bytes", [0, 10 * 24, 1 << 20])
def test_products_with_any_share_of_the_weights_broadcast(spark, monkeypatch, table_bytes):
    monkeypatch.setattr(P, "TABLE_BYTES", table_bytes)
    rng = np.random.default_rng(2)
    rows = [(int(d), int(f), float(d + f)) for d in range(20) for f in rng.choice(40, 9, replace=False)]
    weights = [(f, f * 0.5, -1.0) for f in range(40) if f % 7]
    got = P.products(spark.createDataFrame(rows, "doc_id long, fid int, x double"), spark.createDataFrame(weights, "fid int, a double, b double"),
                     "fid", {"a": F.col("x") * F.col("a"), "b": F.col("x") * F.col("b")}, 40)
    want = collections.defaultdict(lambda: np.zeros(2))
    for d, f, x in rows:
        if f % 7:
            want[d] += [x * f * 0.5, -x]
    found = {r.doc_id: [r.a, r.b] for r in got.collect()}
    assert found.keys() == want.keys() and all(np.allclose(found[d], want[d]) for d in want)
    if 0 < table_bytes < 40 * 24:
        assert "ResolvedHint (strategy=broadcast)" in got._jdf.queryExecution().analyzed().toString()
