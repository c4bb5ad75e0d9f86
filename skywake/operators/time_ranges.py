"""Pushdown predicates that let a scan skip data outside a batch's time ranges."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skywake.functions.clock import truncating_divide

_MAX_SLOTS = 4096
_MAX_RANGES = 64

Ranges = list[tuple[int, int]]


def compute_covering_ranges(
    df: DataFrame, start: Column, end: Column, granularity: int
) -> Ranges:
    """Return a bounded number of closed ranges covering every row's ``[start, end]`` interval.

    One bad timestamp could make a single min-to-max range span decades, so these ranges exclude
    the widest gaps between the intervals.
    """
    slots = df.groupBy(truncating_divide(start, granularity)).agg(
        F.min(start), F.max(end)
    )
    intervals = sorted(row[1:] for row in slots.orderBy(1).take(_MAX_SLOTS + 1))
    if len(intervals) > _MAX_SLOTS:
        return compute_covering_ranges(df, start, end, granularity * _MAX_RANGES)
    if not intervals:
        return []
    gaps, max_end = [], intervals[0][1]
    for lower, upper in intervals[1:]:
        if lower > max_end + 1:
            gaps.append((max_end, lower))
        max_end = max(max_end, upper)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        intervals[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        max_end,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def overlaps_any(ranges: Ranges, start: Column, end: Column) -> Column:
    """Build a predicate that is true if ``[start, end]`` overlaps any of the ranges."""
    predicates = [(start <= upper) & (end >= lower) for lower, upper in ranges]
    return reduce(operator.or_, predicates, lit(False))
