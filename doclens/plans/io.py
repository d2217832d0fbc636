"""Queries for sources and sinks: LIBSVM lines, prediction-pair files, the
feature store and text reports. Writers use a fresh folder under the session's
checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.plans.tables import LabeledCorpus, corpus_of, read_table
from doclens.plans.text import SQL_LABELED_TERMS
from doclens.session import scratch_path
from doclens.sources import textfiles as TF


def read_libsvm(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_no, label, feature_id, value, width of the sparse labeled points."""
    return TF.with_width(TF.parse_libsvm(read_table(spark, base_dir, "sparse_points")))


READ_LIBSVM_SQL = """
WITH l AS (SELECT line_no, string_split(rtrim(line, ' '), ' ') AS p FROM sparse_points WHERE rtrim(line, ' ') <> ''),
pairs AS (SELECT line_no, p[1]::DOUBLE AS label, unnest(p[2:]) AS kv FROM l),
r AS (SELECT line_no, label, split_part(kv, ':', 1)::INT - 1 AS feature_id,
             split_part(kv, ':', 2)::DOUBLE AS value FROM pairs)
SELECT line_no, label, feature_id, value, (SELECT max(feature_id) + 1 FROM r)::INT AS width FROM r"""


def prediction_pair_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    sets = read_table(spark, base_dir, "prediction_sets")
    return TF.pair_lines(sets)


def write_prediction_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes one label/prediction text file per prediction set and returns
    set_no, line_number, line as written."""
    lines = prediction_pair_lines(spark, base_dir)
    out = scratch_path(spark, "prediction-pairs")
    TF.write_pair_files(lines, out)
    return spark.read.text(out, wholetext=True).select(
        F.col("set_no").cast("int"),
        F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n")).alias("pos", "line")
    ).select("set_no", (F.col("pos") + 1).cast("long").alias("line_number"), "line")


def read_prediction_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the prediction sets as pair files, then parses them back:
    set_no, line_number, first, second."""
    out = scratch_path(spark, "prediction-pairs")
    TF.write_pair_files(prediction_pair_lines(spark, base_dir), out)
    return TF.read_pair_files(spark, out)


READ_PREDICTION_PAIRS_SQL = """
SELECT set_no::INT AS set_no, row_number() OVER (PARTITION BY set_no ORDER BY doc_id)::BIGINT AS line_number,
       label AS first, prediction AS second FROM prediction_sets"""


def save_features(lc: LabeledCorpus, folder: str) -> None:
    """Saves the label dictionary and the long-form labeled vectors, replacing
    an earlier save."""
    lc.labels.write.mode("overwrite").parquet(os.path.join(folder, "labels"))
    features = lc.term_features().join(lc.doc_labels(), "doc_id").select("doc_id", "label", "term_id", "tf")
    features.write.mode("overwrite").parquet(os.path.join(folder, "features"))


def load_features(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.parquet(os.path.join(folder, "labels")),
            spark.read.parquet(os.path.join(folder, "features")))


def feature_store_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves labels and features, then loads them in a new session:
    doc_id, label, term_id, tf as loaded."""
    folder = scratch_path(spark, "feature-store")
    save_features(corpus_of(spark, base_dir), folder)
    _, features = load_features(spark.newSession(), folder)
    return features


FEATURE_STORE_ROUNDTRIP_SQL = f"""WITH {SQL_LABELED_TERMS}
SELECT doc_id, label, term_id, tf FROM dt JOIN ranked USING (term) JOIN labels USING (category)"""


def report_lines(lc: LabeledCorpus) -> DataFrame:
    """line_number, line: 'category: n' in falling n, then category order."""
    return lc.counts.select(F.col("rank").cast("int").alias("line_number"),
                            F.concat("category", F.lit(": "), F.col("n_docs").cast("string")).alias("line"))


def write_report(spark: SparkSession, base_dir: str, mode: str = "overwrite") -> DataFrame:
    """Writes the category-count report and returns it as read back."""
    folder = scratch_path(spark, "report")
    TF.write_text_report(report_lines(corpus_of(spark, base_dir)), folder, mode)
    return TF.read_text_report(spark, folder)


WRITE_REPORT_SQL = f"""WITH {SQL_LABELED_TERMS}
SELECT rank::INT AS line_number, category || ': ' || n_docs AS line FROM counts"""
