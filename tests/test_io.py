"""Sources and sinks: round trips through fresh folders, and the feature tables."""

from __future__ import annotations

import os

import pytest

from doclens.plans import features as PF
from doclens.plans import io as P
from doclens.sources import textfiles as TF
from oracle import assert_same

IO_QUERIES = ["read_libsvm", "read_prediction_pairs", "feature_store_roundtrip", "write_report"]
FEATURE_QUERIES = ["term_frequencies", "labeled_vectors", "vectorize_unseen", "hashing_tf", "tfidf",
                   "binarize_labels"]


@pytest.mark.parametrize("name", IO_QUERIES)
def test_io_matches_sql(spark, sf001, name):
    assert_same(getattr(P, name)(spark, sf001), sf001, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", FEATURE_QUERIES)
def test_features_match_sql(spark, sf001, name):
    assert_same(getattr(PF, name)(spark, sf001), sf001, getattr(PF, name.upper() + "_SQL"))


def test_double_format():
    cases = {12.0: "12.0", -3.5e249: "-3.5E249", 1e-4: "1.0E-4", 0.001: "0.001", 1e7: "1.0E7",
             9999999.5: "9999999.5", -0.0: "-0.0", 0.1: "0.1", 123.456: "123.456"}
    assert {x: TF.java_double_string(x) for x in cases} == cases


def test_prediction_pairs_round_trip_exactly(spark, sf001):
    lines = {(r.set_no, r.line_number): r.line for r in P.write_prediction_pairs(spark, sf001).collect()}
    back = {(r.set_no, r.line_number): (r.first, r.second) for r in P.read_prediction_pairs(spark, sf001).collect()}
    assert lines.keys() == back.keys()
    for key, line in lines.items():
        a, b = line.split("\t")
        assert (float(a), float(b)) == back[key]
    assert any("E249" in line for line in lines.values())


def test_bad_pair_line_fails(spark, tmp_dir):
    path = os.path.join(tmp_dir, "set_no=1")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("1.0\t2.0\nnot a pair")
    with pytest.raises(Exception):
        TF.read_pair_files(spark, tmp_dir).collect()


def test_libsvm_small_case(spark):
    lines = spark.createDataFrame([(1, "0 1:2 3:1"), (2, "1 2:5 "), (3, "")], "line_no long, line string")
    rows = sorted((r.line_no, r.feature_id, r.value, r.width) for r in TF.with_width(TF.parse_libsvm(lines)).collect())
    assert rows == [(1, 0, 2.0, 3), (1, 2, 1.0, 3), (2, 1, 5.0, 3)]


def test_report_modes(spark, tmp_dir):
    lines = spark.createDataFrame([(1, "A: 3"), (2, "B: 1")], "line_number int, line string")
    path = os.path.join(tmp_dir, "report")
    TF.write_text_report(lines, path)
    TF.write_text_report(lines, path)
    assert [r.line for r in TF.read_text_report(spark, path).orderBy("line_number").collect()] == ["A: 3", "B: 1"]
    TF.write_text_report(lines, path, mode="append")
    assert TF.read_text_report(spark, path).count() == 4


def test_sampling_properties(spark, sf001):
    a = PF.sample_with_replacement(spark, sf001)
    b = PF.sample_with_replacement(spark, sf001).repartition(7)
    assert sorted(a.select("doc_id", "copy_no").collect()) == sorted(b.select("doc_id", "copy_no").collect())
    n = spark.read.parquet(sf001 + "/articles.parquet").select("doc_id").distinct().count()
    assert abs(a.count() - 0.1 * n) <= 4 * (0.1 * n) ** 0.5
    split = PF.train_test_split(spark, sf001)
    share = split.filter("side = 'train'").count() / split.count()
    assert abs(share - 0.7) <= 4 * (0.21 / split.count()) ** 0.5
    cover = PF.sample_covering_groups(spark, sf001)
    cats = spark.read.parquet(sf001 + "/articles.parquet").where("category is not null").select("category").distinct()
    assert cover.filter("origin = 'cover'").count() == cats.count()
