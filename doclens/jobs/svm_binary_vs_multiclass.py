"""Compare a binary SVM with a two-class one-vs-rest SVM on sparse labeled points.

Reads a table of LIBSVM text lines (line_no, line), trains both models on a
reproducible 60% of the points and writes their held-out accuracy, weighted
precision and weighted recall.

    python -m doclens.jobs.svm_binary_vs_multiclass --points SPARSE_POINTS.parquet --output OUT_DIR \
        [--iterations 100 --seed 11]
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

from doclens.jobs import cli
from doclens.plans.models import binary_vs_multiclass
from doclens.sources import textfiles as TF


def run(spark, lines, output: str, iterations: int = 100, seed: int = 11):
    pairs = TF.with_width(TF.parse_libsvm(lines))
    width = pairs.select("width").first()
    width = 0 if width is None else int(width[0])
    body = F.regexp_replace("line", " +\\z", "")
    labels = lines.filter(body != "").select(F.col("line_no").alias("doc_id"),
                                             F.split(body, " ")[0].cast("double").alias("label"))
    feats = pairs.select(F.col("line_no").alias("doc_id"), F.col("feature_id").alias("fid"), F.col("value").alias("x"))
    out = binary_vs_multiclass(labels, feats, width, iterations, seed)
    out.write.mode("overwrite").parquet(os.path.join(output, "comparison"))
    return spark.read.parquet(os.path.join(output, "comparison"))


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--points", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--iterations", type=int, default=100)
    p.add_argument("--seed", type=int, default=11)
    args = p.parse_args(argv)
    spark = cli.session(args, "svm_binary_vs_multiclass")
    run(spark, spark.read.parquet(args.points), args.output, args.iterations, args.seed).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
