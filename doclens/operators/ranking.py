"""A global row number without funnelling all rows through one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single partition. Here the rows are numbered inside coarse, order-preserving
buckets, and each bucket gets an offset from the (much smaller) table of bucket
sizes, one level at a time. Each window then sees one bucket, or one coarse
level of bucket counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_index(df: DataFrame, levels: list[Column], order: list[Column],
                  name: str = "idx", group: list[str] | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row, within ``group``, when
    rows are sorted by ``order``.

    ``levels`` are bucket expressions, from coarse to fine, whose lexicographic
    order never contradicts ``order`` (e.g. a document frequency, then the first
    letters of a term). Ties in ``order`` must not exist.
    """
    group = group or []
    keys = [f"_lvl{i}" for i in range(len(levels))]
    data = df.select("*", *[lvl.alias(k) for lvl, k in zip(levels, keys)])
    offsets = None
    for depth in range(len(keys)):
        part = group + keys[:depth]
        sizes = data.groupBy(*part, keys[depth]).agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy(*part).orderBy(keys[depth]) if part else Window.orderBy(keys[depth])
        start = (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        level = sizes.select(*part, keys[depth], start.alias(f"_off{depth}"))
        offsets = level if offsets is None else level.join(offsets, part, "left")
    within = Window.partitionBy(*group, *keys).orderBy(*order)
    numbered = data.withColumn("_rn", F.row_number().over(within) - 1)
    joined = numbered.join(offsets, group + keys, "left")
    total = F.col("_rn")
    for depth in range(len(keys)):
        total = total + F.col(f"_off{depth}")
    return joined.withColumn(name, total).drop(*keys, "_rn", *[f"_off{d}" for d in range(len(keys))])
