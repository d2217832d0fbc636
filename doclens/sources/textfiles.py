"""Plain-text formats: LIBSVM lines, prediction-pair files and text reports."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------------------
# LIBSVM: "label index:value ..." with 1-based ascending indices.

def parse_libsvm(lines: DataFrame, line_col: str = "line", id_col: str = "line_no") -> DataFrame:
    """line_no, label, feature_id (0-based), value for every pair of every
    non-empty line. A trailing space is ignored."""
    body = F.regexp_replace(F.col(line_col), " +\\z", "")
    parts = lines.select(id_col, F.split(body, " ").alias("_p")).filter(F.col("_p")[0] != "")
    pairs = parts.select(id_col, F.col("_p")[0].cast("double").alias("label"),
                         F.explode(F.slice("_p", 2, 1 << 30)).alias("_kv"))
    kv = F.split("_kv", ":")
    return pairs.select(id_col, "label", (kv[0].cast("int") - 1).alias("feature_id"),
                        kv[1].cast("double").alias("value"))


def with_width(points: DataFrame) -> DataFrame:
    """Adds width, the largest 1-based index of the whole input (a scalar)."""
    width = points.agg(F.max("feature_id")).first()[0]
    return points.withColumn("width", F.lit(0 if width is None else width + 1).cast("int"))


def read_libsvm_files(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files through Spark's own reader: label, features (sparse vector)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


# ---------------------------------------------------------------------------
# Prediction pairs: "label TAB prediction" lines, one file per prediction set.

def java_double_string(x: float) -> str:
    """A double as the JVM prints it: the shortest decimal that reads back to
    the same value, at least one digit after the point, scientific d.dddEn
    when the magnitude is below 1e-3 or at least 1e7."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exp = _shortest_digits(abs(x))
    if 1e-3 <= abs(x) < 1e7:
        point = exp + 1
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{sign}{digits}{'0' * (point - len(digits))}.0"
        return f"{sign}{digits[:point]}.{digits[point:]}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exp}"


def _shortest_digits(x: float) -> tuple[str, int]:
    """Significant digits of the shortest round-trip form of x > 0, and the
    decimal exponent of the first digit (x = d.ddd * 10^exp)."""
    sign, digits, exponent = Decimal(repr(x)).normalize().as_tuple()
    text = "".join(map(str, digits))
    return text, len(text) + exponent - 1


@F.pandas_udf(T.StringType())
def _format_doubles(s: pd.Series) -> pd.Series:
    return s.map(java_double_string)


def pair_lines(pairs: DataFrame, set_col: str = "set_no", order_col: str = "doc_id") -> DataFrame:
    """set_no, line_number, line: 'label TAB prediction' in doc_id order per set.

    Line numbers come from a window per set; a set is one file, so its rows are
    numbered in one task, as writing the file sequentially requires anyway.
    """
    from pyspark.sql import Window
    lines = pairs.select(set_col, order_col,
                         F.concat(_format_doubles("label"), F.lit("\t"),
                                  _format_doubles("prediction")).alias("line"))
    w = Window.partitionBy(set_col).orderBy(order_col)
    return lines.select(set_col, F.row_number().over(w).cast("long").alias("line_number"), "line")


def write_pair_files(lines: DataFrame, path: str, set_col: str = "set_no") -> None:
    """One headerless text file per set under ``path/<set_col>=<n>/``, lines in
    line-number order."""
    (lines.repartition(set_col).sortWithinPartitions(set_col, "line_number")
          .select(set_col, "line").write.partitionBy(set_col).text(path))


def read_pair_files(spark: SparkSession, path: str, set_col: str = "set_no") -> DataFrame:
    """set_no, line_number, first, second from files written by
    :func:`write_pair_files`. Each file is read whole so that line numbers are
    exact; a line that is not two tab-separated numbers fails the read."""
    files = spark.read.text(path, wholetext=True)
    lines = files.select(set_col, F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n"))
                                   .alias("pos", "line"))
    parts = F.split("line", "\t")
    first, second = parts[0].try_cast("double"), parts[1].try_cast("double")
    bad = (F.size(parts) != 2) | first.isNull() | second.isNull()
    checked = F.when(bad, F.raise_error(F.concat(F.lit("not a prediction pair: "), F.col("line"))))
    return lines.select(F.col(set_col).cast("int"), (F.col("pos") + 1).cast("long").alias("line_number"),
                        F.coalesce(checked.cast("double"), first).alias("first"), second.alias("second"))


# ---------------------------------------------------------------------------
# Text reports

def write_text_report(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes report lines (a ``line`` column, in ``line_number`` order) as
    text, replacing or appending to an earlier report. Reports are small
    (one line per category), so they are written by one task."""
    (lines.orderBy("line_number").select("line").coalesce(1)
          .write.mode(mode).text(path))


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """line_number, line of a report written by :func:`write_text_report`
    (appended runs follow each other in file order)."""
    files = spark.read.text(path, wholetext=True).withColumn("_f", F.input_file_name())
    lines = files.select("_f", F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n"))
                         .alias("pos", "line"))
    from pyspark.sql import Window
    w = Window.orderBy("_f", "pos")
    return lines.select(F.row_number().over(w).cast("int").alias("line_number"), "line")
