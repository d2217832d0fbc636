"""Products of sparse articles with a wide table of weights or centres: one row per feature, one column per class.

Vocabularies are numbered by rising frequency. So when the whole table is too large to be
broadcast, the rows of its highest feature ids still are, and only the few occurrences of
the rarer features are shuffled to their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclens.session import broadcast_if_small

#: Most bytes of weights that are broadcast.
TABLE_BYTES = 64 * 1024 * 1024


def products(features: DataFrame, weights: DataFrame, key: str, sums: dict[str, Column], n_features: int | None) -> DataFrame:
    """doc_id and ``sums``, added up over the rows of ``features`` joined with their ``weights`` on ``key``.

    Keys are below ``n_features``; without it, the planner chooses the join.
    """
    row_bytes = 8 * len(weights.columns)
    size = (n_features or 10**9) * row_bytes
    if n_features is None or size <= TABLE_BYTES:
        rows = features.join(broadcast_if_small(weights, size, TABLE_BYTES), key)
    else:
        frequent = F.col(key) >= n_features - TABLE_BYTES // row_bytes
        rows = features.filter(frequent).join(F.broadcast(weights.filter(frequent)), key) \
                       .unionByName(features.filter(~frequent).join(weights.filter(~frequent), key))
    return rows.groupBy("doc_id").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
