"""Term statistics of the article store, kept current from its changes.

For each category and term: ``n``, the term's occurrences in the category's labeled
articles, and ``df``, the number of those articles that contain it. After each merge only
the articles that it touched are counted, once as they were (with a minus) and once as they
are. The differences are appended to a log, whose commits name the store version that they
lead to. An update that stops before its commit counts for nothing; of two at the same
time one wins, and the other starts again from there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.operators.corpus import doc_term_counts
from doclens.session import broadcast_if_small
from doclens.sources.commits import CommitLog
from doclens.sources.store import ArticleStore

STATISTICS = "category string, term string, n long, df long"


def term_statistics(articles: DataFrame) -> DataFrame:
    """category, term, n and df of articles that have one row for each doc_id."""
    terms = doc_term_counts(articles.filter(F.col("category").isNotNull()), keep=["category"])
    return terms.groupBy("category", "term").agg(F.sum("tf").alias("n"), F.count(F.lit(1)).alias("df"))


def _summed(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy("category", "term").agg(F.sum("n").alias("n"), F.sum("df").alias("df"))
    return sums.filter("n <> 0 OR df <> 0")


class TermStatistics:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._log = CommitLog(spark, os.path.join(root, "log"), "data string, version long, whole boolean, n_rows long")

    def _parts(self) -> list:
        """Commits from the last whole table on."""
        entries = self._log.entries()
        whole = [i for i, e in enumerate(entries) if e.whole]
        return entries[whole[-1]:] if whole else []

    def _read(self, parts: list) -> DataFrame:
        return self.spark.read.schema(STATISTICS).parquet(*[os.path.join(self.root, "data", p.data) for p in parts])

    def version(self) -> int | None:
        """The store version that the statistics belong to; None before the first update."""
        parts = self._parts()
        return parts[-1].version if parts else None

    def table(self) -> DataFrame:
        """category, term, n, df of every pair that occurs."""
        parts = self._parts()
        return _summed(self._read(parts)) if parts else self.spark.createDataFrame([], STATISTICS)

    def update(self, store: ArticleStore, initial: DataFrame | None = None) -> int:
        """Bring the statistics up to the store's last merge; returns its number.

        ``initial``: the articles of a store that nothing has been merged into yet.
        """
        while True:
            parts = self._parts()
            version, _ = store.latest()
            if parts and parts[-1].version == version:
                return version
            number = parts[-1].number + 1 if parts else 1
            if not parts:
                found, whole = term_statistics(store.snapshot(initial, version)), True
            else:
                found, whole = self._difference(store, parts[-1].version, version, initial), False
            name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
            path = os.path.join(self.root, "data", name)
            found.write.parquet(path)
            n = self.spark.read.parquet(path).count()
            if not whole and sum(p.n_rows for p in parts[1:]) + n > parts[0].n_rows:
                # Differences outweigh the table: sum them up once, so reading stays cheap.
                everything = self._read(parts).unionByName(self.spark.read.schema(STATISTICS).parquet(path))
                name, whole = f"{name}-whole", True
                path = os.path.join(self.root, "data", name)
                _summed(everything).write.parquet(path)
                n = self.spark.read.parquet(path).count()
            if self._log.publish(number, data=name, version=version, whole=whole, n_rows=n):
                return version

    def _difference(self, store: ArticleStore, before: int, after: int, initial: DataFrame | None) -> DataFrame:
        """What the merges between two store versions change, from the articles that they touched."""
        ids = store.changes(before, after).select("doc_id").distinct()
        ids = broadcast_if_small(ids, 16 * sum(m.n_changes for m in store.merges() if before < m.number <= after))
        old, new = (term_statistics(store.snapshot(initial, v).join(ids, "doc_id", "left_semi")) for v in (before, after))
        return _summed(new.unionByName(old.select("category", "term", (-F.col("n")).alias("n"), (-F.col("df")).alias("df"))))
