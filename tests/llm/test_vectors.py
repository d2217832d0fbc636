"""Near-duplicate vectors and hard negatives against brute force on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from doclens.llm import hard_negatives, near_vectors
from doclens.llm.queries import find_near_vectors

VECTORS = "vec_id long, label int, embedding array<float>"
NAN = float("nan")


def made_up_vectors(groups=30, size=12, seed=1):
    """Groups of near copies at many distances, one large group, exact copies, and odd rows."""
    draw = np.random.default_rng(seed)
    rows = []
    for group in range(groups):
        centre = draw.normal(size=size)
        for _ in range(120 if group == 0 else 8):
            noise = draw.normal(size=size) * draw.choice([0.02, 0.15, 0.3])
            rows.append(((centre + noise) * draw.uniform(0.5, 3)).tolist())
    rows += rows[-5:]
    labels = draw.integers(0, 3, len(rows)).tolist()
    table = [(1000 - i, label, row) for i, (label, row) in enumerate(zip(labels, rows))]
    odd = [None, [], [0.0] * size, [NAN] + [1.0] * (size - 1), [math.inf] * size, [None] + [1.0] * (size - 1), [1.0, 0.0], [1.0, 0.01]]
    table += [(-1 - i, 1, row) for i, row in enumerate(odd)]
    return table + [(-20, None, rows[0]), table[3], table[3]]


def usable(table):
    whole = {i: (label, np.array(v, np.float32).astype(float)) for i, label, v in table
             if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    return whole


def components(table, cosine):
    rows = {i: (label, v / np.linalg.norm(v)) for i, (label, v) in usable(table).items() if np.any(v)}
    linked = {i: {j for j, (other, w) in rows.items() if i != j and other == label and len(v) == len(w) and v @ w >= cosine}
              for i, (label, v) in rows.items()}
    out = {}
    for i, _, _ in table:
        reached, open_ = {i}, [i]
        while open_:
            new = linked.get(open_.pop(), set()) - reached
            reached |= new
            open_ += new
        out[i] = (len(linked.get(i, ())), min(reached), i == min(reached))
    return out


@pytest.mark.parametrize("per_cell, block", [(2000, 2048), (20, 16)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, per_cell, block):
    monkeypatch.setattr(near_vectors, "PER_CELL", per_cell)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    table = made_up_vectors()
    found = near_vectors.near_vectors(spark.createDataFrame(table, VECTORS).repartition(7)).collect()
    assert len(found) == len({i for i, _, _ in table})
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == components(table, 0.93)


def test_near_vectors_of_a_folder(spark, tmp_dir):
    table = [row for row in made_up_vectors(4)]
    spark.createDataFrame(table, VECTORS).withColumn("cell", F.lit("own")).write.parquet(f"{tmp_dir}/embeddings.parquet")
    found = find_near_vectors(spark, tmp_dir)
    assert found.dtypes == [("vec_id", "bigint"), ("n_links", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == components(table, 0.93)


@pytest.mark.parametrize("rows", [[], [(1, 0, None), (2, None, [1.0])], [(5, 0, [1.0, 2.0])]])
def test_vectors_without_links(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    assert sorted(tuple(r) for r in near_vectors.near_vectors(table).collect()) == [(i, 0, i, True) for i, _, _ in rows]
    assert hard_negatives.hard_negatives(table, F.lit(True)).collect() == []


def negatives_by_search(table, is_anchor):
    rows = usable(table)
    out = set()
    for anchor, (label, v) in rows.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-float(v @ w), i, other) for i, (other, w) in rows.items() if i != anchor and len(w) == len(v))
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scores if other != label and -50 * score <= -100 * s <= -95 * score]
            out |= {(anchor, positive, rank + 1, i, -score, s) for rank, (i, s) in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("block, anchors", [(8192, 256), (16, 3)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    # Whole components give many ties.
    table = [(i, label, v and [x if x is None or not math.isfinite(x) else float(math.floor(4 * x)) for x in v])
             for i, label, v in made_up_vectors(20)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(table, VECTORS).repartition(5), F.col("vec_id") % 10 == 0)
    expected = negatives_by_search(table, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert {tuple(r) for r in found.collect()} == expected
