"""As-of join: match each row to the latest record for its key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, last, lit, struct

from skywake.functions.clock import truncating_divide
from skywake.operators.skew import SALT_COLUMN, HotKeys
from skywake.session import Limits


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Add the latest matching ``right`` record as the struct column ``name``, or null if none.

    Both sides must have ``keys`` and ``time_col``, in milliseconds. Lookback is unbounded. The
    struct holds the record's timestamp and value columns; ties on time go to the greatest values.

    The sides are unioned and sorted within time slices, each seeded with the latest record from
    earlier slices. A slice has at most one right record per millisecond, and the left rows of
    large slices are salted, so that a hot key never ends up in a single task.
    """
    time_slice = truncating_divide(
        time_col, Limits.of(left.sparkSession).slice_ms
    ).alias("_slice")
    slice_keys = [*keys, "_slice"]
    value_cols = [column for column in right.columns if column not in (*keys, time_col)]
    record = struct(time_col, *value_cols)
    probes = left.select("*", time_slice, lit(True).alias("_seeks"))

    slices = right.select(*keys, time_slice, record.alias(name))
    slices = slices.unionByName(
        probes.select(*slice_keys).distinct(), allowMissingColumns=True
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = slices.groupBy(*slice_keys).agg(F.max(name).alias(name))
    carried_forward = carried_forward.withColumn(name, F.max(name).over(prior_window))

    deduplicated = (
        right.groupBy(*keys, time_col)
        .agg(F.max(record).alias(name))
        .select("*", time_slice)
    )
    candidates = deduplicated.unionByName(carried_forward, allowMissingColumns=True)
    hot_keys = HotKeys.find(probes, slice_keys)
    fill_window = (
        Window.partitionBy(*slice_keys, SALT_COLUMN)
        .orderBy(asc_nulls_first(time_col), asc_nulls_first("_seeks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        hot_keys.scatter(probes)
        .unionByName(hot_keys.replicate(candidates), allowMissingColumns=True)
        .withColumn(name, last(name, ignorenulls=True).over(fill_window))
        .filter("_seeks")
        .select(*left.columns, name)
    )
