"""Class-seeded k-means over sparse term frequencies, and nearest centres of dense vectors.

Centres are kept wide: one row per term with one column per cluster. A step is
then one join of the article-term rows with the centre rows on term_id and one
aggregation per article that sums tf * centre for every cluster at once: no
fan-out by the number of clusters, and every expression is built in. The
number of clusters is the number of classes, a small, known count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclens.operators.products import products
from doclens.session import cut_lineage

TIE_TOLERANCE = 1e-9


def _col(k: int) -> str:
    return f"c{k}"


def cluster_sizes(keys: DataFrame) -> dict[int, int]:
    """Articles per cluster id (one row per cluster, collected)."""
    return {int(r.cluster): int(r.n) for r in keys.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}


def wide_centres(features: DataFrame, keys: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """term_id, c<k> for every cluster k: the mean tf over the cluster's articles
    (tokenless articles count in the size)."""
    ids = sorted(sizes)
    rows = features.join(keys, "doc_id")
    aggs = [(F.sum(F.when(F.col("cluster") == k, F.col("tf")).otherwise(0)) / F.lit(float(sizes[k])))
            .alias(_col(k)) for k in ids]
    return rows.groupBy("term_id").agg(*aggs)


def long_centres(wide: DataFrame, ids: list[int]) -> DataFrame:
    """cluster, term_id, value rows with a non-zero value."""
    stacked = wide.select("term_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("cluster"), F.col(_col(k)).alias("value")) for k in ids])).alias("s"))
    return (stacked.select(F.col("s.cluster").cast("int").alias("cluster"), F.col("term_id").cast("int"),
                           F.col("s.value").cast("double").alias("value"))
                   .filter(F.col("value") != 0))


def nearest(df: DataFrame, dist: dict[int, Column], keep: list[str]) -> DataFrame:
    """``keep`` plus (cluster, distance) of the least of ``dist``; distances
    equal within 1e-9 relative are tied and the lowest id wins.

    The candidate distances become one array column, computed once; the
    minimum and the tie test then read that column, so no distance expression
    is repeated in the plan.
    """
    ids = sorted(dist)
    cand = F.array(*[F.struct(F.lit(k).alias("k"), dist[k].cast("double").alias("d")) for k in ids])
    step1 = df.select(*keep, cand.alias("_c"))
    step2 = step1.select(*keep, "_c", F.array_min(F.transform("_c", lambda x: x["d"])).alias("_b"))
    tied = F.filter("_c", lambda x: F.abs(x["d"] - F.col("_b")) <=
                    F.lit(TIE_TOLERANCE) * F.greatest(F.abs(x["d"]), F.abs(F.col("_b"))))
    step3 = step2.select(*keep, F.element_at(tied, 1).alias("_w"))
    return step3.select(*keep, F.col("_w.k").cast("int").alias("cluster"), F.col("_w.d").alias("distance"))


def assign(features: DataFrame, docs: DataFrame, wide: DataFrame, ids: list[int],
           v_size: int | None = None) -> DataFrame:
    """doc_id, cluster, distance: each article to its nearest centre by
    |x|^2 - 2 x.c + |c|^2, a term missing on either side counting 0."""
    sq = wide.agg(*[F.sum(F.col(_col(k)) * F.col(_col(k))).alias(_col(k)) for k in ids]).first()
    norms = {k: float(sq[_col(k)] or 0.0) for k in ids}
    sums = {"x2": (F.col("tf") * F.col("tf")).cast("double"), **{_col(k): F.col("tf") * F.col(_col(k)) for k in ids}}
    dots = products(features, wide, "term_id", sums, v_size)
    per = docs.select("doc_id").join(dots, "doc_id", "left")
    x2 = F.coalesce(F.col("x2"), F.lit(0.0))
    dist = {k: x2 - 2.0 * F.coalesce(F.col(_col(k)), F.lit(0.0)) + F.lit(norms[k]) for k in ids}
    return nearest(per, dist, ["doc_id"])


def step(features: DataFrame, keys: DataFrame, v_size: int | None = None) -> DataFrame:
    """One Lloyd step: centres from the current keys, then every article of
    ``keys`` (doc_id, cluster) reassigned."""
    sizes = cluster_sizes(keys)
    # Checkpointed once: the centre norms and the assignment join both read it.
    wide = cut_lineage(wide_centres(features, keys, sizes))
    return assign(features, keys, wide, sorted(sizes), v_size)


def sampled_step(features: DataFrame, keys: DataFrame, sample: DataFrame,
                 v_size: int | None = None) -> DataFrame:
    """A step whose centres come from ``sample`` (doc_id, copy rows; copies of
    one article count separately); every article of ``keys`` is reassigned."""
    sample_keys = sample.join(keys, "doc_id").select("doc_id", "cluster", "copy")
    sizes = {int(r.cluster): int(r.n) for r in
             sample_keys.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    ids = sorted(sizes)
    rows = features.join(sample_keys, "doc_id")
    aggs = [(F.sum(F.when(F.col("cluster") == k, F.col("tf")).otherwise(0)) / F.lit(float(sizes[k])))
            .alias(_col(k)) for k in ids]
    wide = cut_lineage(rows.groupBy("term_id").agg(*aggs))
    return assign(features, keys, wide, ids, v_size)


def iterate(features: DataFrame, keys: DataFrame, n_steps: int, v_size: int | None = None,
            on_step=None) -> DataFrame:
    """``n_steps`` Lloyd steps from ``keys``; the assignment is checkpointed
    after every step so the plan does not grow. ``on_step(t, assignment)`` is
    called after step t."""
    current = keys
    for t in range(1, n_steps + 1):
        current = cut_lineage(step(features, current.select("doc_id", "cluster"), v_size))
        if on_step is not None:
            on_step(t, current)
    return current


def composition(assignment: DataFrame, labels: DataFrame, n_labels: int) -> DataFrame:
    """cluster, label, share: each label's share of each cluster, zero-filled,
    rounded as floor(x * 100 + 0.5) / 100."""
    counts = assignment.join(labels, "doc_id").groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("total"))
    grid = totals.select("cluster", "total", F.explode(F.sequence(F.lit(0), F.lit(n_labels - 1))).alias("label"))
    joined = grid.join(counts, ["cluster", "label"], "left")
    share = F.floor(F.coalesce(F.col("n"), F.lit(0)) / F.col("total") * 100.0 + 0.5) / 100.0
    return joined.select(F.col("cluster").cast("int"), F.col("label").cast("int"), share.alias("share"))


def dense_nearest(vectors: DataFrame, key: str = "label", vec: str = "embedding",
                  id_col: str = "vec_id") -> DataFrame:
    """id, cluster, distance: each dense vector to the nearest per-key mean
    vector by squared Euclidean distance (ties within 1e-9 relative to the
    lowest key). The means are class-sized (keys x dimensions) and are
    collected to become constants of the distance expressions."""
    arr = F.transform(F.col(vec), lambda x: x.cast("double"))
    rows = (vectors.filter(F.col(key).isNotNull() & F.col(vec).isNotNull())
                   .filter(~F.exists(F.col(vec), lambda x: x.isNull()))
                   .select(id_col, F.col(key).cast("int").alias("_k"), arr.alias("_v")))
    exploded = rows.select("_k", F.posexplode("_v").alias("d", "x"))
    means = exploded.groupBy("_k", "d").agg(F.avg("x").alias("m")).collect()
    centres: dict[int, dict[int, float]] = {}
    for r in means:
        centres.setdefault(int(r["_k"]), {})[int(r.d)] = float(r.m)
    dist = {}
    for k, comp in centres.items():
        c = F.array(*[F.lit(comp[d]) for d in sorted(comp)])
        dist[k] = F.aggregate(F.zip_with("_v", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    return nearest(rows, dist, [id_col])


def total_distance(assignment: DataFrame) -> float:
    return float(assignment.agg(F.sum("distance")).first()[0] or 0.0)


def changed(previous: DataFrame, current: DataFrame) -> int:
    """Articles whose cluster differs between two assignments."""
    j = previous.select("doc_id", F.col("cluster").alias("_p")).join(current.select("doc_id", "cluster"), "doc_id")
    return j.filter(F.col("_p") != F.col("cluster")).count()
