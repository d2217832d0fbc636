"""Cluster labeled articles by term frequency, seeded by their sections.

Reads term_features (doc_id, label, term_id, tf) and labels from a folder
written by prepare_features, runs the given number of k-means steps from the
labels, recomputes centres once more and writes each cluster's section
composition (cluster, label, share) under the output folder.

    python -m doclens.jobs.kmeans_clustering_job --features FEATURES_DIR --output OUT_DIR [--steps 1]
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

from doclens.jobs import cli
from doclens.operators import clustering as K


def run(spark, features_dir: str, output: str, steps: int = 1):
    feats = spark.read.parquet(os.path.join(features_dir, "term_features"))
    labels = spark.read.parquet(os.path.join(features_dir, "labels"))
    v_size = spark.read.parquet(os.path.join(features_dir, "vocabulary")).count()
    n_labels = int(labels.agg(F.max("label")).first()[0]) + 1
    # The list also has the articles without tokens, which have no term rows.
    keys = spark.read.parquet(os.path.join(features_dir, "article_labels")).select("doc_id", F.col("label").alias("cluster"))
    tf = feats.select("doc_id", "term_id", "tf")
    assigned = K.iterate(tf, keys, steps, v_size)
    nxt = K.step(tf, assigned.select("doc_id", "cluster"), v_size)
    comp = K.composition(nxt, keys.select("doc_id", F.col("cluster").alias("label")), n_labels)
    comp.write.mode("overwrite").parquet(os.path.join(output, "composition"))
    return spark.read.parquet(os.path.join(output, "composition"))


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--features", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--steps", type=int, default=1)
    args = p.parse_args(argv)
    spark = cli.session(args, "kmeans_clustering_job")
    run(spark, args.features, args.output, args.steps).orderBy("cluster", "label").show(100)
    return 0


if __name__ == "__main__":
    sys.exit(main())
