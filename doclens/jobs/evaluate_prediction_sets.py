"""Evaluate stored prediction sets: a metrics table and ROC curves as JSON.

Writes metrics (Parquet), metrics.tsv (with a header) and roc.json (one
{desc, roc: [{name, values}]} record per prediction set, section names from
the section dictionary).

    python -m doclens.jobs.evaluate_prediction_sets --predictions PREDICTION_SETS.parquet \
        --sections SECTION_CODES.parquet --output OUT_DIR
"""

from __future__ import annotations

import os
import sys

from doclens.jobs import cli
from doclens.plans.evaluation import evaluate_sets


def run(spark, sets, sections, output: str):
    metrics, docs = evaluate_sets(sets, sections)
    metrics.write.mode("overwrite").parquet(os.path.join(output, "metrics"))
    saved = spark.read.parquet(os.path.join(output, "metrics")).orderBy("set_no")
    saved.coalesce(1).write.mode("overwrite").option("header", True).option("sep", "\t").csv(
        os.path.join(output, "metrics.tsv"))
    docs.select("json").write.mode("overwrite").text(os.path.join(output, "roc.json"))
    return saved


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--predictions", required=True)
    p.add_argument("--sections", required=True)
    p.add_argument("--output", required=True)
    args = p.parse_args(argv)
    spark = cli.session(args, "evaluate_prediction_sets")
    run(spark, spark.read.parquet(args.predictions), spark.read.parquet(args.sections), args.output).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
