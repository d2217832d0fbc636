"""Merge feed drops into the article store and keep its term statistics current.

Each merge is followed by an update that counts only the articles it touched. A stopped
run goes on where it was: at the next merge, or at the update that is missing.

    python -m doclens.jobs.maintain_term_statistics --feed FEED.parquet --articles ARTICLES.parquet \
        --store STORE_DIR --statistics STATISTICS_DIR [--drops-per-merge N]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.jobs import cli
from doclens.sources.store import ArticleStore
from doclens.sources.term_statistics import TermStatistics


def run(spark: SparkSession, feed: DataFrame, articles: DataFrame, store_dir: str, statistics_dir: str,
        drops_per_merge: int | None = None) -> DataFrame:
    """category, term, n, df of the store after all drops."""
    store, statistics = ArticleStore(spark, store_dir), TermStatistics(spark, statistics_dir)
    statistics.update(store, articles)
    while True:
        pending = store.pending_lines(feed)
        drops = pending.select("drop_file").distinct().orderBy("drop_file")
        names = [r.drop_file for r in drops.limit(drops_per_merge or 1).collect()]
        if not names:
            return statistics.table()
        store.apply(pending if drops_per_merge is None else pending.filter(F.col("drop_file").isin(names)), initial=articles)
        statistics.update(store, articles)


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--feed", required=True, help="feed lines table (Parquet)")
    p.add_argument("--articles", required=True, help="initial article store (Parquet)")
    p.add_argument("--store", required=True, help="store folder")
    p.add_argument("--statistics", required=True, help="folder of the statistics")
    p.add_argument("--drops-per-merge", type=int, default=None)
    args = p.parse_args(argv)
    spark = cli.session(args, "maintain_term_statistics")
    out = run(spark, spark.read.parquet(args.feed), spark.read.parquet(args.articles), args.store, args.statistics, args.drops_per_merge)
    print(f"pairs of category and term: {out.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
