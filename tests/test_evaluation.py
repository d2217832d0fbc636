"""Metrics and ROC curves against DuckDB and small hand-computed cases."""

from __future__ import annotations

import json

import pytest
from doclens.plans import evaluation as P
from oracle import assert_same

QUERIES = ["collect_model_predictions", "confusion_matrix", "metrics_table", "roc_from_predictions",
           "rmse", "roc_from_scores", "roc_auc_per_class", "evaluate_prediction_sets"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, sf001, odd, name):
    for base in (sf001, odd):
        assert_same(getattr(P, name)(spark, base), base, getattr(P, name.upper() + "_SQL"))


def test_roc_json_shape(spark, sf001):
    names = {r.label: r.category for r in spark.read.parquet(sf001 + "/section_codes.parquet").collect()}
    curves = {}
    for r in P.roc_from_scores(spark, sf001).collect():
        curves.setdefault((r.model, r["class"]), []).append((r.point, [r.fpr, r.tpr]))
    for r in P.roc_json(spark, sf001).collect():
        doc = json.loads(r.json)
        assert doc["desc"] == r.model and len(doc["roc"]) == 25
        for c, entry in enumerate(doc["roc"]):
            assert entry["name"] == names[c]
            assert entry["values"] == [xy for _, xy in sorted(curves[(r.model, c)])]


def test_evaluation_json_names_sets(spark, sf001):
    sets = spark.read.parquet(sf001 + "/prediction_sets.parquet")
    names = spark.read.parquet(sf001 + "/section_codes.parquet")
    metrics, docs = P.evaluate_sets(sets, names)
    assert metrics.count() == 7
    for r in docs.collect():
        doc = json.loads(r.json)
        assert doc["desc"] == str(r.set_no) and all(v["values"][0] == [0.0, 0.0] for v in doc["roc"])
