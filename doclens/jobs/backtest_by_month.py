"""Test a section classifier on each month's articles, trained on all earlier months.

Writes report (month, n_train, n_articles, n_correct, accuracy) as Parquet.

    python -m doclens.jobs.backtest_by_month --articles ARTICLES.parquet --publications PUBLICATIONS.parquet --output OUT_DIR
"""

from __future__ import annotations

import os
import sys

from doclens.jobs import cli
from doclens.operators.backtest import backtest_by_month
from doclens.plans.text import dated_sections


def run(spark, articles, publications, output: str):
    path = os.path.join(output, "report")
    backtest_by_month(dated_sections(articles, publications, "month")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    for name in ("articles", "publications", "output"):
        p.add_argument(f"--{name}", required=True)
    args = p.parse_args(argv)
    spark = cli.session(args, "backtest_by_month")
    found = run(spark, spark.read.parquet(args.articles), spark.read.parquet(args.publications), args.output)
    print(f"months: {found.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
