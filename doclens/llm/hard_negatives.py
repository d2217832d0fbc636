"""Mine hard negatives by threshold joins with suffix-norm bounds.

The rows are dealt into blocks. A block is an inverted index: for each dimension, strongest
first, the values of all its rows. An anchor walks the dimensions and adds up partial
scores. The norms of what remains, of the anchor and of each row, bound what can still
come, so the last dimensions are left out for rows that can't reach the threshold, and the
exact score is worked out for the few others only.

An anchor looks for the best rows in windows of scores. Its threshold starts near the top
of its windows and is lowered until each window is full or searched to its end. Each
block returns as many rows as a window wants at most, and the best of all blocks win.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclens.llm.vectors import is_usable, one_for_each_id
from doclens.operators.blocks import deal_out, matrix, meetings
from doclens.session import broadcast_if_small, cut_lineage

#: Rows of a block, and anchors that meet it at once.
BLOCK = 8192
ANCHORS = 256
#: How far the threshold has come from the top of an anchor's windows to their end, step by step.
STEPS = (0.1, 0.2, 0.3, 0.4, 0.6, 1.0)
FOUND = "anchor_id long, window long, vec_id long, score double"


class BlockIndex:
    """Values of a block's rows by dimension, and the norms of what is left of each row from a dimension on."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.ids = ids
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self.lists = np.ascontiguousarray(vectors[:, self.order].T)
        self.left = _remaining_norms(self.lists)
        self.most_left = self.left.max(axis=1)

    def best(self, anchors: np.ndarray, allowed: np.ndarray, low: list[np.ndarray], high: list[np.ndarray], want: int):
        """(anchor, window, row, score) of the ``want`` best allowed rows in each window of each anchor."""
        anchors = np.ascontiguousarray(anchors[:, self.order])
        left = _remaining_norms(anchors.T)
        # No score lies beyond the product of the norms.
        most = left[0] * self.most_left[0]
        start = np.minimum([h.min() for h in high], most)
        end = np.maximum([w.min() for w in low], -most)
        partial, done = np.zeros(allowed.shape), 0
        open_ = np.arange(len(anchors))
        for step in STEPS:
            if not len(open_):
                return
            threshold = start[open_] - step * np.maximum(start[open_] - end[open_], 0)
            # Dimensions that can't reach any threshold by themselves aren't walked.
            walked = int(np.argmax([*(left[:, open_] * self.most_left[:, None] < threshold).all(axis=1), True]))
            walked = min(walked, len(self.lists))
            if walked > done:
                partial += anchors[open_, done:walked] @ self.lists[done:walked]
                done = walked
            slack = 1e-9 * most[open_]
            reached = partial + left[done, open_][:, None] * self.left[done] >= (threshold - slack)[:, None]
            anchor, row = np.nonzero(reached & allowed[open_])
            score = partial[anchor, row]
            if done < len(self.lists):
                score = score + np.einsum("ij,ji->i", anchors[open_[anchor], done:], self.lists[done:, row])
            order = np.lexsort((self.ids[row], -score, anchor))
            anchor, row, score = anchor[order], row[order], score[order]
            bounds = np.searchsorted(anchor, np.arange(len(open_) + 1))
            unfilled = np.zeros(len(open_), bool)
            for i, number in enumerate(open_.tolist()):
                a, b = bounds[i], bounds[i + 1]
                falling = -score[a:b]
                floor = np.maximum(low[number], threshold[i]) if step < 1 else low[number]
                first = np.searchsorted(falling, -high[number], "left")
                last = np.minimum(np.searchsorted(falling, -floor, "right"), first + want)
                if ((last - first < want) & (floor > low[number])).any():
                    unfilled[i] = True
                    continue
                for window in np.flatnonzero(last > first).tolist():
                    for k in range(a + first[window], a + last[window]):
                        yield number, window, row[k], score[k]
            open_, partial = open_[unfilled], partial[unfilled]


def _remaining_norms(lists: np.ndarray) -> np.ndarray:
    """norms[d, i]: the norm of column i's values from dimension d on; the last row is 0."""
    squares = np.cumsum(np.square(lists[::-1]), axis=0)[::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((1, lists.shape[1]))]))


def fill_windows(blocks: DataFrame, want: int, same_label: bool) -> DataFrame:
    """The ``want`` best rows of each block in each window of each anchor that meets it.

    ``blocks``: block, probe (an anchor), vec_id, label, vector, and for anchors the equally
    long arrays windows, low and high. An anchor never finds itself.
    """
    def search(batches):
        for members, anchors in meetings(batches):
            if anchors is None:
                index = BlockIndex(matrix(members["vector"]), members["vec_id"].to_numpy())
                labels = members["label"].to_numpy()
                continue
            for at in range(0, len(anchors), ANCHORS):
                part = anchors.slice(at, ANCHORS)
                ids = part.column("vec_id").to_numpy()
                allowed = index.ids != ids[:, None]
                if not same_label:
                    allowed &= labels != part.column("label").to_numpy()[:, None]
                windows, low, high = (([np.array(x, float if c != "windows" else np.int64) for x in part.column(c).to_pylist()])
                                      for c in ("windows", "low", "high"))
                rows = list(index.best(matrix(part.column("vector")), allowed, low, high, want))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[a] for a, _, _, _ in rows], pa.int64()), pa.array([windows[a][w] for a, w, _, _ in rows], pa.int64()),
                     pa.array([index.ids[r] for _, _, r, _ in rows], pa.int64()), pa.array([s for *_, s in rows], pa.float64())],
                    ["anchor_id", "window", "vec_id", "score"])

    return deal_out(blocks).mapInArrow(search, FOUND)


def _best_of_blocks(found: DataFrame, want: int) -> DataFrame:
    """rank and the ``want`` best rows of each window, ties by vec_id."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= want)


def _dealt(rows: DataFrame, anchors: DataFrame, group: list[str]) -> DataFrame:
    """Rows in blocks of their group, and each anchor once for every block of its group."""
    sizes = cut_lineage(rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")))
    sizes = broadcast_if_small(sizes, sizes.count() * 40)
    window = [F.array().cast("array<bigint>").alias("windows"), *[F.array().cast("array<double>").alias(c) for c in ("low", "high")]]
    members = rows.join(sizes, group).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")) \
                  .select(F.xxhash64(*group, "part").alias("block"), F.lit(False).alias("probe"), "vec_id", "label", "vector", *window)
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    probes = anchors.join(sizes, group).select("*", every.alias("part")) \
                    .select(F.xxhash64(*group, "part").alias("block"), F.lit(True).alias("probe"), "vec_id", "label", "vector", "windows", "low", "high")
    return members.unionByName(probes)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors``: vec_id, label (a whole number), embedding; ``is_anchor`` is a condition on
    vec_id. A score is an inner product in double precision. An anchor's positives are the
    ``positives`` best other rows of its label. For each, the ``negatives`` best rows of
    other labels are returned whose score is from ``least`` to ``most`` percent of the
    positive's; a positive without such rows has none, and so has one of negative score. Ties go to the smaller vec_id.
    Rows without vec_id or label, and those whose vector is null, empty or holds null or
    non-finite components, take no part. Vectors only meet others of their length. Rows
    that share a vec_id count as one.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding"))
    rows = cut_lineage(one_for_each_id(vectors.filter(usable)).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("size")))
    anchors = rows.filter(is_anchor)
    everywhere = {"windows": F.array(F.lit(0).cast("long")), "low": F.array(F.lit(-math.inf)), "high": F.array(F.lit(math.inf))}
    close = cut_lineage(_best_of_blocks(fill_windows(_dealt(rows, anchors.withColumns(everywhere), ["label", "size"]), positives, True), positives)
                        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    wanted = close.withColumns({"low": F.col("positive_score") * least / 100, "high": F.col("positive_score") * most / 100}) \
                  .filter("low <= high").groupBy(F.col("anchor_id").alias("vec_id")) \
                  .agg(F.collect_list(F.struct("positive_id", "low", "high")).alias("w")) \
                  .select("vec_id", F.col("w.positive_id").alias("windows"), F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = _best_of_blocks(fill_windows(_dealt(rows, anchors.join(wanted, "vec_id"), ["size"]), negatives, False), negatives)
    return found.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")) \
                .join(close, ["anchor_id", "positive_id"]) \
                .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
