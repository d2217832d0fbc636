"""Feed parsing, validation, the store merge and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from doclens.plans import feed as P
from oracle import assert_same

QUERIES = ["read_labeled_articles", "read_unlabeled_articles", "validate_articles", "articles_view",
           "feed_validation_report"]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, sf001, odd, name):
    for base in (sf001, odd):
        assert_same(getattr(P, name)(spark, base), base, getattr(P, name.upper() + "_SQL"))


def _lines(spark, rows):
    return spark.createDataFrame(rows, FD_SCHEMA)


FD_SCHEMA = "drop_file string, line_no long, received_at timestamp, line string"
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def _write_drops(spark, folder, rows, name):
    _lines(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))
