"""Blocks of vectors that meet other rows inside tasks.

A table with the columns ``block`` (long) and ``probe`` is dealt out so that each block's
members come first and the rows that are to meet them follow. A task holds one block's
members at a time; the number of probes isn't bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def as_lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(bounds, pa.array(np.ascontiguousarray(rows, float).reshape(-1)))


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; none may be zero. They are divided by their largest part first, so squares stay in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def deal_out(rows: DataFrame) -> DataFrame:
    """Bring the rows of each ``block`` together, its members first and its probes after them."""
    return rows.repartition("block").sortWithinPartitions("block", "probe")


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch | None]]:
    """What ``deal_out`` brought together: each block's members alone, then with each batch of its probes.

    Blocks without members are passed over.
    """
    now, members, whole = None, [], None
    for batch in batches:
        blocks = batch.column("block").to_numpy(zero_copy_only=False)
        probe = batch.column("probe").to_numpy(zero_copy_only=False)
        edges = (np.flatnonzero((blocks[1:] != blocks[:-1]) | (probe[1:] != probe[:-1])) + 1).tolist()
        for at, end in zip([0, *edges], [*edges, len(blocks)]):
            if at == end:
                continue
            if blocks[at] != now:
                if members and whole is None:
                    yield pa.Table.from_batches(members), None
                now, members, whole = blocks[at], [], None
            if not probe[at]:
                members.append(batch.slice(at, end - at))
            elif members:
                if whole is None:
                    whole = pa.Table.from_batches(members)
                    yield whole, None
                yield whole, batch.slice(at, end - at)
    if members and whole is None:
        yield pa.Table.from_batches(members), None
