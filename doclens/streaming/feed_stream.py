"""Feed drops as a continuous job.

Both jobs read feed lines with the file stream source and keep their progress
in a streaming checkpoint folder, so a stopped job restarts from its last
committed micro-batch:

* :func:`stream_article_feed` upserts every micro-batch into the article store
  (:class:`doclens.sources.store.ArticleStore`). A replayed batch is skipped by
  the store's log and the merge is idempotent, so no line is lost or applied twice.
  No line is dropped for lateness: the winner rule does not depend on order.
* :func:`stream_feed_category_counts` keeps running counts of valid labeled
  lines per category. Repeated lines are removed by streaming deduplication on
  (drop_file, line_no); its state lives in the checkpoint, so a restart
  neither loses nor double-counts. ``dedupe_horizon`` optionally bounds that
  state with a watermark on received_at when copies are known to arrive within
  that delay; by default no row is ever dropped as late.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doclens.sources import feed as FD
from doclens.sources.store import ArticleStore

FEED_SCHEMA = T.StructType([
    T.StructField("drop_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_article_feed(spark: SparkSession, source: str, articles: DataFrame, store_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Upsert each micro-batch of feed lines into the store; returns the query."""
    store = ArticleStore(spark, store_dir)

    def stream_id() -> str:
        # Spark names each stream in its checkpoint, before the first batch.
        return spark.read.text(os.path.join(checkpoint, "metadata")).first()[0]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three writes (changes, quarantine, line keys): keep it once.
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                store.apply(batch, initial=articles, stream=stream_id(), batch=batch_id)
        finally:
            batch.unpersist()

    writer = feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert)
    return _run(writer, checkpoint, available_now)


def _latest_output(spark: SparkSession, folder: str) -> str | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = [s.getPath() for s in fs.listStatus(path)
            if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    if not done:
        return None
    return max(done, key=lambda p: p.getName()).toString()


def labeled_line_counts(lines: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Streaming aggregation: category, n_lines, last_received of valid labeled lines."""
    parsed = FD.parse_lines(lines).filter(F.col("outcome") == "labeled")
    rows = parsed.select("drop_file", "line_no", "received_at", F.col("fields")[3].alias("category"))
    if dedupe_horizon:
        rows = rows.withWatermark("received_at", dedupe_horizon).dropDuplicatesWithinWatermark(FD.LINE_KEY)
    else:
        rows = rows.dropDuplicates(FD.LINE_KEY)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"),
                                          F.max("received_at").alias("last_received"))


def stream_feed_category_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                dedupe_horizon: str | None = None, available_now: bool = True):
    """Running counts, written after every micro-batch as a complete table
    under ``out_dir/<batch>-<attempt>``; returns the query."""
    counts = labeled_line_counts(feed_stream(spark, source, max_files_per_trigger), dedupe_horizon)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(os.path.join(out_dir, f"{batch_id:08d}-{uuid.uuid4().hex[:12]}"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, available_now)


def published_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts table of the last completed micro-batch."""
    latest = _latest_output(spark, out_dir)
    if latest is None:
        return spark.createDataFrame([], "category string, n_lines long, last_received timestamp")
    return spark.read.parquet(latest)
