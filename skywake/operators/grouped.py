"""Vectorised processing of many small groups per Arrow batch.

``applyInPandas`` incurs a Python call and an Arrow stream per group, which dominates the runtime
when a group is one second of traffic. Sorting by group and passing whole batches avoids that
overhead. Callers are responsible for bounding group sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

GroupsFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupsFunction,
    schema: StructType | str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition by ``keys``, sort within partitions, and apply :func:`map_adjacent_groups`."""
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_adjacent_groups(sorted_df, keys, func, schema)


def map_adjacent_groups(
    df: DataFrame, keys: Sequence[str], func: GroupsFunction, schema: StructType | str
) -> DataFrame:
    """Call ``func(batch, offsets)`` on batches that contain only complete groups.

    A group is a run of consecutive rows with equal, non-null keys; group ``i`` of a batch spans
    the rows from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            starts = _find_group_starts(batch, keys)
            if starts[-1] > 0:
                yield func(batch.slice(0, starts[-1]), starts)
            pending_group = batch.slice(starts[-1])
        if pending_group is not None and pending_group.num_rows:
            yield func(pending_group, np.array([0, pending_group.num_rows]))

    return df.mapInArrow(process_partition, schema)


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
    key_changed = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])
