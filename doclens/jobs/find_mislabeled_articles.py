"""List labeled articles that probably carry the wrong section.

Writes ``suspicious`` (doc_id, section, suggested, gain) and ``unknown_sections``, the
articles whose category isn't in the section dictionary.

    python -m doclens.jobs.find_mislabeled_articles --articles ARTICLES.parquet --sections SECTIONS.parquet --output OUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from doclens.jobs import cli
from doclens.operators.mislabeled import suspicious_labels, unknown_sections


def run(spark: SparkSession, articles: DataFrame, sections: DataFrame, output: str) -> DataFrame:
    unknown_sections(articles, sections).write.mode("overwrite").parquet(os.path.join(output, "unknown_sections"))
    suspicious_labels(articles, sections).write.mode("overwrite").parquet(os.path.join(output, "suspicious"))
    return spark.read.parquet(os.path.join(output, "suspicious"))


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    for name in ("--articles", "--sections", "--output"):
        p.add_argument(name, required=True)
    args = p.parse_args(argv)
    spark = cli.session(args, "find_mislabeled_articles")
    found = run(spark, spark.read.parquet(args.articles), spark.read.parquet(args.sections), args.output)
    print(f"suspicious articles: {found.count()}")
    print(f"articles of unknown sections: {spark.read.parquet(os.path.join(args.output, 'unknown_sections')).count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
