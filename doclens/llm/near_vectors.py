"""Near-duplicate vectors: spherical k-means cells, and blocked cosine products within them.

Each vector lives in the cell of its nearest centre. A linked vector may live across a
border, so a vector also visits those cells of lower number whose border is within the
reach of a link. Every link is then found exactly once, in the lower cell of its two ends.

Vectors within half a link's angle of their centre are all linked with each other, by the
triangle inequality. They are counted, not compared, so a large group of near copies costs
no more than its number of rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclens.llm.components import connected_components
from doclens.llm.vectors import is_usable, one_for_each_id
from doclens.operators.blocks import as_lists, deal_out, matrix, meetings, unit_rows
from doclens.session import broadcast_if_small, cut_lineage

#: Vectors for each cell on average, and the most cells; the centres go to every task.
PER_CELL = 2000
MOST_CELLS = 1024
#: Centres nearer to each other than this share a cell, so that a dense group isn't cut up.
CLOSE_CENTRES = 0.9
STEPS = 5
#: Members of a block and probes that meet them at once.
BLOCK = 2048
PROBES = 1024


def fit_cells(vectors: DataFrame, size: int, cells: int) -> np.ndarray:
    """Centres (rows, length 1) of about ``cells`` cells, from all vectors with ``size`` components."""
    points = vectors.filter(F.size("vector") == size).select(array_to_vector("vector").alias("features"))
    model = KMeans(k=max(cells, 2), distanceMeasure="cosine", initMode="random", maxIter=STEPS, seed=7).fit(points)
    kept: list[np.ndarray] = []
    for centre in model.clusterCenters():
        centre = centre / (np.linalg.norm(centre) or 1.0)
        if not kept or np.max(np.stack(kept) @ centre) < CLOSE_CENTRES:
            kept.append(centre)
    return np.stack(kept)


def _place(vectors: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """vec_id, label, unit (the vector with length 1), its cell, the lower cells that it visits, and whether it is at the cell's core.

    For its cell, a vector is cut or filled up with zeros to the centres' size. That moves no two vectors apart.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    # A link is at most this long, so it can't cross a border that is further away.
    reach = math.sqrt(2 * (1 - cosine)) + 1e-9
    core = math.sqrt((1 + cosine) / 2) + 1e-12

    def place(batches):
        centres = shared.value
        apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                units = unit_rows(matrix(part.column("vector")))
                width = min(length, centres.shape[1])
                near = units[:, :width] @ centres[:, :width].T
                cell = near.argmax(axis=1)
                best = near[np.arange(len(near)), cell]
                visits = (best[:, None] - near <= reach * apart[cell]) & (np.arange(len(centres)) < cell[:, None])
                bounds = np.concatenate([[0], np.cumsum(visits.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("label"), as_lists(units), pa.array(cell.astype(np.int32)),
                     pa.array((best >= core) & bool(length == centres.shape[1])),
                     pa.ListArray.from_arrays(bounds, pa.array(np.nonzero(visits)[1].astype(np.int32)))],
                    ["vec_id", "label", "unit", "cell", "core", "visits"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(
        place, f"vec_id long, label {label}, unit array<double>, cell int, core boolean, visits array<int>")


def _lowest(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node, the lowest id that the links a[i] - b[i] lead to."""
    while True:
        least = np.minimum(ids[a], ids[b])
        lower = ids.copy()
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        if (lower == ids).all():
            return ids
        ids = lower


def _compare(blocks: DataFrame, cosine: float) -> DataFrame:
    """vec_id, root, n_links, low for each vector and each meeting in which it has links."""
    def found(vec_ids, roots, a, b):
        n = np.bincount(np.concatenate([a, b]), minlength=len(vec_ids))
        low, some = _lowest(a, b, roots), np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (vec_ids, roots, n, low)], ["vec_id", "root", "n_links", "low"])

    def compare(batches):
        for members, probes in meetings(batches):
            vectors = matrix(members["unit"])
            ids, roots = members["vec_id"].to_numpy(), members["root"].to_numpy()
            if probes is None:
                # Members at the core are linked, and are counted elsewhere.
                if not members["core"][0].as_py():
                    for at in range(0, len(ids), PROBES):
                        a, b = np.nonzero(vectors[at:at + PROBES] @ vectors.T >= cosine)
                        a += at
                        yield found(ids, roots, a[a < b], b[a < b])
                continue
            for at in range(0, len(probes), PROBES):
                part = probes.slice(at, PROBES)
                a, b = np.nonzero(matrix(part.column("unit")) @ vectors.T >= cosine)
                yield found(np.concatenate([part.column("vec_id").to_numpy(), ids]),
                            np.concatenate([part.column("root").to_numpy(), roots]), a, b + len(part))

    return deal_out(blocks).mapInArrow(compare, "vec_id long, root long, n_links long, low long")


def _blocks_of(core: bool, first: Column, count: Column) -> Column:
    """Numbers of a cell's blocks from ``first`` on; core and other members have blocks of their own."""
    every = F.transform(F.sequence(first, F.greatest(count - 1, first)),
                        lambda part: F.xxhash64("label", "size", "cell", F.lit(core), part))
    return F.when(count > first, every).otherwise(F.array().cast("array<bigint>"))


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for each vector of (vec_id, label, embedding).

    Two vectors are linked if their labels are equal and their cosine is ``cosine`` (above 0)
    or more; no link is missed. component_id is the lowest vec_id that links lead to, and
    ``kept`` marks the vector that has it. Vectors that are null, empty or zero, hold null
    or non-finite components, or have no label or vec_id, are linked with nothing; so are
    vectors of different length. Rows that share a vec_id count as one vector.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = cut_lineage(one_for_each_id(vectors).select("vec_id", "label", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector")))
    known = rows.filter("vector IS NOT NULL")
    sizes = known.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size, count = sizes[0]
    centres = fit_cells(known, size, min(math.ceil(count / PER_CELL), MOST_CELLS))
    placed = cut_lineage(_place(known, centres, cosine).withColumn("size", F.size("unit")))

    group = ["label", "size", "cell"]
    parts = [F.ceil(F.count(F.when(which, 1)) / BLOCK).cast("int") for which in (F.col("core"), ~F.col("core"))]
    groups = cut_lineage(placed.groupBy(group).agg(
        parts[0].alias("core_blocks"), parts[1].alias("other_blocks"), F.count(F.when(F.col("core"), 1)).alias("n_core"),
        F.min(F.when(F.col("core"), F.col("vec_id"))).alias("low_core")))
    groups = broadcast_if_small(groups, groups.count() * 100)
    home = placed.join(groups, group).withColumn("root", F.when(F.col("core"), F.col("low_core")).otherwise(F.col("vec_id"))) \
                 .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.when(F.col("core"), F.col("core_blocks")).otherwise(F.col("other_blocks"))).cast("int"))
    carried = ["vec_id", "root", "core", "unit"]
    members = home.select(F.xxhash64(*group, "core", "part").alias("block"), F.lit(False).alias("probe"), *carried)
    met = F.concat(_blocks_of(True, F.lit(0), F.col("core_blocks")), _blocks_of(False, F.col("part") + 1, F.col("other_blocks")))
    probes = home.filter("NOT core").select(F.explode(met).alias("block"), F.lit(True).alias("probe"), *carried)
    visited = F.concat(_blocks_of(True, F.lit(0), F.col("core_blocks")), _blocks_of(False, F.lit(0), F.col("other_blocks")))
    visits = home.select("label", "size", F.explode("visits").alias("cell"), *carried).join(groups, group) \
                 .select(F.explode(visited).alias("block"), F.lit(True).alias("probe"), *carried)
    found = cut_lineage(_compare(members.unionByName(probes).unionByName(visits), cosine))

    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("met"))
    hung = connected_components(found.select(F.col("root").alias("a"), F.col("low").alias("b"))).select(F.col("node").alias("root"), F.col("root").alias("lowest"))
    counted = home.select("vec_id", "root", F.when(F.col("core"), F.col("n_core") - 1).otherwise(0).alias("at_core")) \
                  .join(links, "vec_id", "left").join(broadcast_if_small(hung, hung.count() * 32), "root", "left") \
                  .select("vec_id", (F.col("at_core") + F.coalesce("met", F.lit(0))).alias("n_links"), F.coalesce("lowest", "root").alias("component_id"))
    alone = rows.filter("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return counted.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
