"""Keys that several members share, read in sorted order so that no group is ever held in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def pair_batch(keys: list[np.ndarray], members: list[np.ndarray], **more: list[np.ndarray]) -> pa.RecordBatch:
    """Rows (key, member and any others) of lists of 64-bit arrays."""
    columns = {"key": keys, "member": members, **more}
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in columns.values()], [*columns])


def shared_keys(rows: DataFrame) -> DataFrame:
    """Of rows (key and the columns that name a member), those whose key has several members, once each.

    All columns are 64-bit integers. Adds leads: whether the member is the smallest one of its key. Rows are dealt out
    by key and sorted; a task then needs only the last row it has seen, however many members a key has.
    """
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, joined = np.empty((0, len(names)), np.int64), False
        for batch in batches:
            if not batch.num_rows:
                continue
            found = np.concatenate([last, np.column_stack([column.to_numpy() for column in batch.columns])])
            found = found[np.r_[True, (found[1:] != found[:-1]).any(axis=1)]]
            opens = np.r_[not joined, found[1:, 0] != found[:-1, 0]]  # an earlier batch may have opened the first group
            shared = ~opens | np.r_[~opens[1:], False]
            shared[-1] = False  # it waits for its successor
            last, joined = found[-1:], not opens[-1]
            yield batch_of(found[shared], opens[shared])
        if joined:
            yield batch_of(last, np.array([False]))

    def batch_of(found: np.ndarray, leads: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(column) for column in found.T), pa.array(leads)], [*names, "leads"])

    return (rows.repartition("key").sortWithinPartitions(*names)
            .mapInArrow(run, ", ".join(f"{name} long" for name in names) + ", leads boolean"))
