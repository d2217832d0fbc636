"""Find phrases in the articles and join them into single terms.

Writes phrases (first, second, n, n_first, n_second) and terms (doc_id, pos, term, part) as Parquet.

    python -m doclens.jobs.join_phrases --articles ARTICLES.parquet --output OUT_DIR [--discount 5 --threshold 100]
"""

from __future__ import annotations

import os
import sys

from pyspark import StorageLevel

from doclens.jobs import cli
from doclens.operators import phrases as P
from doclens.operators.corpus import distinct_articles


def run(spark, articles, output: str, discount: int = P.DISCOUNT, threshold: float = P.THRESHOLD):
    tokens = P.successive_tokens(distinct_articles(articles)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = os.path.join(output, "phrases")
        P.find_phrases(tokens, discount, threshold).write.mode("overwrite").parquet(path)
        phrases = spark.read.parquet(path)
        P.join_phrases(tokens, phrases, phrases.count()).write.mode("overwrite").parquet(os.path.join(output, "terms"))
    finally:
        tokens.unpersist()
    return spark.read.parquet(os.path.join(output, "terms"))


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--articles", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--discount", type=int, default=P.DISCOUNT)
    p.add_argument("--threshold", type=float, default=P.THRESHOLD)
    args = p.parse_args(argv)
    spark = cli.session(args, "join_phrases")
    terms = run(spark, spark.read.parquet(args.articles), args.output, args.discount, args.threshold)
    print(f"terms: {terms.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
