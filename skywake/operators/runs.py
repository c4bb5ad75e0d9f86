"""Merges nearby time intervals into sessions, such as flights, visits or episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_subtract, when


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregates: Sequence[Column] = (),
    start: str = "start_ms",
    end: str = "end_ms",
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart into one row per session.

    Intervals may overlap or contain each other. ``aggregates`` are computed per session.

    Callers pre-aggregate their rows to one interval per key and time slot of length ``max_gap``.
    This bounds the size of each window partition by the time range rather than the event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = try_subtract(start, previous_max_end) <= max_gap
    return (
        intervals.withColumn(
            "_opens", when(continues_session, None).otherwise(col(start))
        )
        .withColumn("_run", F.max("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_run")
    )
