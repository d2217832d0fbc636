"""The stand-alone jobs, run end to end through their command lines."""

from __future__ import annotations

import json
import os

from doclens.jobs import (build_wordclouds, evaluate_prediction_sets,
                          )


def test_cloud_and_evaluation_jobs(spark, sf0001, tmp_dir):
    build_wordclouds.main(["--articles", f"{sf0001}/articles.parquet", "--output", tmp_dir])
    lines = [json.loads(r.value) for r in spark.read.text(os.path.join(tmp_dir, "clouds.json")).collect()]
    assert lines and all({"category", "count", "words"} <= set(d) for d in lines)
    ev = os.path.join(tmp_dir, "eval")
    evaluate_prediction_sets.main(["--predictions", f"{sf0001}/prediction_sets.parquet",
                                   "--sections", f"{sf0001}/section_codes.parquet", "--output", ev])
    assert spark.read.parquet(os.path.join(ev, "metrics")).count() > 0
    assert spark.read.text(os.path.join(ev, "roc.json")).count() > 0


ARTICLES = "doc_id long, title string, text string, category string"


def test_results_follow_new_files(spark, tmp_dir):
    from doclens.plans.text import category_term_counts
    path = os.path.join(tmp_dir, "articles.parquet")
    spark.createDataFrame([(1, "old", "word", "A")], ARTICLES).write.parquet(path)
    assert {r.term for r in category_term_counts(spark, tmp_dir).collect()} == {"old", "word"}
    spark.createDataFrame([(2, "new", "word", "A")], ARTICLES).write.mode("append").parquet(path)
    assert {r.term for r in category_term_counts(spark, tmp_dir).collect()} == {"old", "new", "word"}


def test_trimming_keeps_spaces_before_line_separators(spark):
    from pyspark.sql import functions as F
    from doclens.functions.text import trim_control
    row = spark.createDataFrame([(" Sport \u0085",)], "s string").select(trim_control(F.col("s")).alias("s")).first()
    assert row.s == "Sport \u0085"


def test_monthly_wordclouds_job(spark, sf0001, tmp_dir):
    from doclens.jobs import build_monthly_wordclouds
    build_monthly_wordclouds.main(["--articles", f"{sf0001}/articles.parquet",
                                   "--publications", f"{sf0001}/publications.parquet", "--output", tmp_dir])
    clouds = spark.read.parquet(os.path.join(tmp_dir, "clouds"))
    records = [json.loads(r.value) for r in spark.read.text(os.path.join(tmp_dir, "clouds.json")).collect()]
    assert len(records) == clouds.select("month", "category").distinct().count() > 0
    assert sum(len(r["words"]) for r in records) == clouds.count()
