"""Queries over raw feed drops: reading, validation, the typed view and the merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from doclens.plans.tables import read_table
from doclens.session import scratch_path
from doclens.sources import feed as FD
from doclens.sources.store import ArticleStore
from doclens.streaming import feed_stream as S

VIEW_NAME = "articles_view"

# Shared DuckDB fragment: distinct feed lines with their fields and outcome.
SQL_PARSED = r"""
lines AS (SELECT DISTINCT ON (drop_file, line_no) drop_file, line_no, received_at, line FROM feed_lines),
parsed AS (SELECT *, len(fields) AS n_fields,
                  CASE WHEN regexp_full_match(fields[1], '[0-9]{1,18}') THEN fields[1]::BIGINT END AS doc_id
           FROM (SELECT *, string_split(regexp_replace(line, chr(9) || '+$', ''), chr(9)) AS fields FROM lines)),
judged AS (SELECT *, CASE WHEN n_fields NOT IN (3, 4) THEN 'bad_fields'
                          WHEN doc_id IS NULL THEN 'bad_id'
                          WHEN n_fields = 4 THEN 'labeled' ELSE 'unlabeled' END AS outcome FROM parsed)
"""


def read_labeled_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-field feed lines: drop_file, line_no, doc_id, title, text, category."""
    return FD.labeled_lines(read_table(spark, base_dir, "feed_lines"))


READ_LABELED_ARTICLES_SQL = f"""WITH {SQL_PARSED}
SELECT drop_file, line_no, doc_id, fields[2] AS title, fields[3] AS text, fields[4] AS category
FROM parsed WHERE n_fields = 4"""


def read_unlabeled_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-field feed lines: drop_file, line_no, doc_id, title, text."""
    return FD.unlabeled_lines(read_table(spark, base_dir, "feed_lines"))


READ_UNLABELED_ARTICLES_SQL = f"""WITH {SQL_PARSED}
SELECT drop_file, line_no, doc_id, fields[2] AS title, fields[3] AS text FROM parsed WHERE n_fields = 3"""


def validate_articles(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Lines that are not 3- or 4-field records. Lenient by default, so the
    rejected lines are returned; strict mode fails on any."""
    return FD.validate(read_table(spark, base_dir, "feed_lines"), strict=strict)


VALIDATE_ARTICLES_SQL = f"""WITH {SQL_PARSED}
SELECT drop_file, line_no, n_fields::INT AS n_fields, line FROM parsed WHERE n_fields NOT IN (3, 4)"""


def articles_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed article rows of the castable feed lines, registered as the
    temporary view ``articles_view`` and read back through SQL."""
    typed = FD.typed_articles(read_table(spark, base_dir, "feed_lines"))
    typed.createOrReplaceTempView(VIEW_NAME)
    return spark.sql(f"SELECT drop_file, line_no, doc_id, title, text, category FROM {VIEW_NAME}")


ARTICLES_VIEW_SQL = f"""WITH {SQL_PARSED}
SELECT drop_file, line_no, doc_id, fields[2] AS title, fields[3] AS text, fields[4] AS category
FROM parsed WHERE n_fields >= 4 AND doc_id IS NOT NULL"""


def feed_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per drop file and parse outcome, with first and last arrival."""
    return FD.outcome_report(read_table(spark, base_dir, "feed_lines"))


FEED_VALIDATION_REPORT_SQL = f"""WITH {SQL_PARSED}
SELECT drop_file, outcome, count(*)::BIGINT AS n_lines, min(received_at) AS first_received,
       max(received_at) AS last_received FROM judged GROUP BY ALL"""


INGEST_ARTICLE_FEED_SQL = f"""WITH {SQL_PARSED},
valid AS (SELECT doc_id, fields[2] AS title, fields[3] AS text,
                 CASE WHEN n_fields = 4 THEN fields[4] END AS category, received_at, drop_file, line_no
          FROM judged WHERE outcome IN ('labeled', 'unlabeled')),
win AS (SELECT * FROM valid QUALIFY row_number() OVER
          (PARTITION BY doc_id ORDER BY received_at DESC, drop_file DESC, line_no DESC) = 1),
old AS (SELECT DISTINCT doc_id, title, text, category FROM articles)
SELECT doc_id, title, text, category FROM win
UNION ALL
SELECT * FROM old WHERE doc_id NOT IN (SELECT doc_id FROM win)"""


def _feed_source(base_dir: str) -> str:
    # The file stream source takes a folder or a glob; this glob matches the
    # one feed-lines file of the folder.
    return os.path.join(base_dir, "feed_lines.parque[t]")


def stream_article_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the streaming upsert over the whole feed (until no input is left)
    into a fresh store folder and returns the final store's articles."""
    work = scratch_path(spark, "stream-article-feed")
    articles = read_table(spark, base_dir, "articles")
    S.stream_article_feed(spark, _feed_source(base_dir), articles, os.path.join(work, "store"),
                          os.path.join(work, "checkpoint"))
    return ArticleStore(spark, os.path.join(work, "store")).articles(articles)


STREAM_ARTICLE_FEED_SQL = INGEST_ARTICLE_FEED_SQL


def stream_feed_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the streaming count of valid labeled lines over the whole feed and
    returns the final counts: category, n_lines, last_received."""
    work = scratch_path(spark, "stream-feed-counts")
    S.stream_feed_category_counts(spark, _feed_source(base_dir), os.path.join(work, "counts"),
                                  os.path.join(work, "checkpoint"))
    return S.published_counts(spark, os.path.join(work, "counts"))


STREAM_FEED_CATEGORY_COUNTS_SQL = f"""WITH {SQL_PARSED}
SELECT fields[4] AS category, count(*)::BIGINT AS n_lines, max(received_at) AS last_received
FROM judged WHERE outcome = 'labeled' GROUP BY 1"""
