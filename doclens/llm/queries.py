"""The operators applied to whole tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.llm import decontamination, language, mixing, near_duplicates, near_vectors, personal_data, quality, toxicity, url_filter

#: Crawl rules: no English pages of example.com but those of its main host, no Spanish or French pages of .net.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    basic = ("email", "ip", "card", "phone")
    counts = [F.size(F.filter("found.kind", F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in basic]
    base = personal_data.joined_spans(F.filter("found", lambda s: s["kind"].isin(*basic)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        personal_data.joined_spans(F.col("found")).alias("spans"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether line cleaning keeps it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", quality.line_quality(F.col("text")).alias("q"))
    return docs.select("doc_id", *[f"q.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                       quality.fails_statistics(F.col("q")).alias("base_failed"),
                       quality.is_kept(F.col("q"), F.col("text")).alias("kept"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; every fourth fold is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every fourth fold is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, F.col("text"), model).alias("score")) \
               .withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    docs = read_table(spark, folder, "documents")
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, at a similarity of 85 %, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), percent=85).drop("text_key")


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's group of near copies within its label, and whether it is the one to keep."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))
