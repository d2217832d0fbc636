"""Word clouds of the labeled corpus, one JSON record per section.

Writes clouds (category, n_docs, term, n, rank, weight as Parquet) and
clouds.json (one {category, count, words: [{text, size}]} record per line).

    python -m doclens.jobs.build_wordclouds --articles ARTICLES.parquet --output OUT_DIR \
        [--words 100 --ratio 0.5]
"""

from __future__ import annotations

import os
import sys

from doclens.jobs import cli
from doclens.operators import wordcloud as W
from doclens.plans.tables import LabeledCorpus
from doclens.plans.text import build_clouds


def run(spark, articles, output: str, words: int = 100, ratio: float = 0.5):
    lc = LabeledCorpus(articles)
    clouds = build_clouds(lc, words, ratio)
    clouds.write.mode("overwrite").parquet(os.path.join(output, "clouds"))
    saved = spark.read.parquet(os.path.join(output, "clouds"))
    W.cloud_json(saved, lc.counts).select("json").write.mode("overwrite").text(os.path.join(output, "clouds.json"))
    return saved


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--articles", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--words", type=int, default=100)
    p.add_argument("--ratio", type=float, default=0.5)
    args = p.parse_args(argv)
    spark = cli.session(args, "build_wordclouds")
    print(f"cloud rows: {run(spark, spark.read.parquet(args.articles), args.output, args.words, args.ratio).count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
