"""Tune the text decision tree by cross-validation, save it and classify held-out articles.

Writes ``model`` (the tree refitted on all training articles), ``widths`` (the F1 of each
hash width), ``predictions``, made by the model as read back, and ``rmse`` between true and
predicted label.

    python -m doclens.jobs.classify_by_tuned_tree --articles ARTICLES.parquet --output OUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.jobs import cli
from doclens.plans.learners import tree_predictions, tuned_tree
from doclens.plans.tables import LabeledCorpus


def run(spark: SparkSession, articles: DataFrame, output: str) -> DataFrame:
    """doc_id, category, label, predicted_category, predicted_label of every held-out article."""
    corpus = LabeledCorpus(articles)
    widths, model, test = tuned_tree(corpus)
    widths.write.mode("overwrite").parquet(os.path.join(output, "widths"))
    model.write().overwrite().save(os.path.join(output, "model"))
    saved = PipelineModel.load(os.path.join(output, "model"))
    tree_predictions(corpus, saved, test).write.mode("overwrite").parquet(os.path.join(output, "predictions"))
    predictions = spark.read.parquet(os.path.join(output, "predictions"))
    off = F.col("predicted_label") - F.col("label")
    predictions.agg(F.sqrt(F.avg(off * off)).alias("rmse")).write.mode("overwrite").parquet(os.path.join(output, "rmse"))
    return predictions


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--articles", required=True)
    p.add_argument("--output", required=True)
    args = p.parse_args(argv)
    spark = cli.session(args, "classify_by_tuned_tree")
    print(f"predictions: {run(spark, spark.read.parquet(args.articles), args.output).count()}")
    spark.read.parquet(os.path.join(args.output, "widths")).show()
    spark.read.parquet(os.path.join(args.output, "rmse")).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
