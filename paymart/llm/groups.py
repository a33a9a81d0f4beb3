"""Reading sorted rows group by group inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_starts(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Positions at which a new value begins in a sorted column without nulls."""
    if len(keys) == 0:
        return np.zeros(0, np.int64)
    changed = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1))
    return np.concatenate([[0], np.flatnonzero(np.asarray(changed)) + 1])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows in the order they come, cut only between groups of equal ``key``.

    A task holds one batch and the group that its end cuts off, so memory is
    bounded by the largest group.
    """
    open_group: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        own = table[key].combine_chunks()
        last = int(group_starts(own)[-1])
        if last == 0 and (not open_group or open_group[0][key][0] == own[0]):
            open_group.append(table)
            continue
        yield pa.concat_tables([*open_group, table.slice(0, last)]).combine_chunks()
        open_group = [table.slice(last)]
    if open_group:
        yield pa.concat_tables(open_group).combine_chunks()
