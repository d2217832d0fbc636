"""Run the feed ingest as a streaming job.

Feed files arriving under the source folder are read by the file stream
source; each micro-batch is upserted into the store and its invalid lines
quarantined. Progress is kept in the checkpoint folder, so a restarted job
continues after its last committed micro-batch. Without --continuous the job
processes what is available and stops.

    python -m doclens.jobs.stream_article_feed --source FEED_DIR --articles ARTICLES.parquet \
        --store STORE_DIR --checkpoint CHECKPOINT_DIR [--max-files-per-trigger N] [--continuous]
"""

from __future__ import annotations

import sys

from doclens.jobs import cli
from doclens.sources.store import ArticleStore
from doclens.streaming import feed_stream as S


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--source", required=True)
    p.add_argument("--articles", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--continuous", action="store_true")
    args = p.parse_args(argv)
    spark = cli.session(args, "stream_article_feed")
    articles = spark.read.parquet(args.articles)
    query = S.stream_article_feed(spark, args.source, articles, args.store, args.checkpoint,
                                  args.max_files_per_trigger, available_now=not args.continuous)
    if args.continuous:
        query.awaitTermination()
    print(f"store rows: {ArticleStore(spark, args.store).articles(articles).count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
