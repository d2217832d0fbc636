"""Find the weeks in which a section suddenly uses a word far more than usual.

Writes bursts (section, term, first_week, last_week, n_articles, strength) as Parquet.

    python -m doclens.jobs.word_bursts --articles ARTICLES.parquet --publications PUBLICATIONS.parquet --output OUT_DIR
"""

from __future__ import annotations

import os
import sys

from doclens.jobs import cli
from doclens.operators.bursts import word_bursts
from doclens.plans.text import dated_sections


def run(spark, articles, publications, output: str):
    path = os.path.join(output, "bursts")
    word_bursts(dated_sections(articles, publications, "week")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    for name in ("articles", "publications", "output"):
        p.add_argument(f"--{name}", required=True)
    args = p.parse_args(argv)
    spark = cli.session(args, "word_bursts")
    found = run(spark, spark.read.parquet(args.articles), spark.read.parquet(args.publications), args.output)
    print(f"bursts: {found.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
