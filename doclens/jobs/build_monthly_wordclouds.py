"""Word clouds per month and section, one JSON record each.

Writes clouds (month, category, term, n, rank, weight as Parquet) and clouds.json
(one {month, category, words: [{text, size}]} record per line).

    python -m doclens.jobs.build_monthly_wordclouds --articles ARTICLES.parquet \
        --publications PUBLICATIONS.parquet --output OUT_DIR [--words 100 --ratio 0.02]
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

from doclens.jobs import cli
from doclens.plans.tables import LabeledCorpus
from doclens.plans.text import build_monthly_clouds


def run(spark, articles, publications, output: str, words: int = 100, ratio: float = 0.02):
    lc = LabeledCorpus(articles)
    try:
        build_monthly_clouds(lc, publications, words, ratio).write.mode("overwrite").parquet(os.path.join(output, "clouds"))
    finally:
        lc.release()
    saved = spark.read.parquet(os.path.join(output, "clouds"))
    ranked = F.array_sort(F.collect_list(F.struct("rank", F.col("term").alias("text"), F.col("n").alias("size"))))
    records = saved.groupBy("month", "category").agg(F.transform(ranked, lambda x: x.dropFields("rank")).alias("words"))
    records.select(F.to_json(F.struct("month", "category", "words"))).write.mode("overwrite").text(os.path.join(output, "clouds.json"))
    return saved


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--articles", required=True)
    p.add_argument("--publications", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--words", type=int, default=100)
    p.add_argument("--ratio", type=float, default=0.02)
    args = p.parse_args(argv)
    spark = cli.session(args, "build_monthly_wordclouds")
    saved = run(spark, spark.read.parquet(args.articles), spark.read.parquet(args.publications), args.output, args.words, args.ratio)
    print(f"cloud rows: {saved.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
