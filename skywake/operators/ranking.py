"""Top-N rows and exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id, when

from skywake.functions.clock import truncating_divide
from skywake.operators.skew import HotKeys
from skywake.sources.workspace import checkpoint_reliably


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles at most
    ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with a map-side limit as in :func:`top_n_per_group`."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics: one row per group, with its ``size`` and a column per rank.

    Each function in ``rank_fns`` maps the group's non-null count to a 1-based rank. The distinct
    values are range-partitioned, so a large group spans many tasks, and ranks in each partition
    are offset by the group's row count in the preceding partitions.
    """
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    partitioned = checkpoint_reliably(
        histogram.repartitionByRange(*keys, value_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("count").alias("_rows"))
        .select(
            *keys,
            "_range",
            (F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")).alias(
                "_before"
            ),
            F.sum("_rows").over(group_window).alias("size"),
        )
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(value_col)
    ranked = partitioned.join(offsets, [*keys, "_range"]).withColumn(
        "_last_rank", col("_before") + F.sum("count").over(range_window)
    )
    aggregates = [
        F.min(when(col("_last_rank") >= rank_fn(col("size")), col(value_col))).alias(
            name
        )
        for name, rank_fn in rank_fns.items()
    ]
    return ranked.groupBy(*keys, "size").agg(*aggregates)


def with_group_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each group's exact ``median`` and ``size`` to its rows. Values must not be null."""
    median_rank_fns = {
        "_lower": lambda n: truncating_divide(n + 1, 2),
        "_upper": lambda n: truncating_divide(n, 2) + 1,
    }
    hot_keys = HotKeys.find(df, keys)
    regular_df, skewed_df = hot_keys.split(df)

    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_values = {
        name: F.max(when(col("_rank") == rank_fn(col("size")), col(value_col))).over(
            full_window
        )
        for name, rank_fn in median_rank_fns.items()
    }
    rank_columns = {
        "_rank": row_number().over(ordered_window),
        "size": count("*").over(full_window),
    }
    result = (
        regular_df.withColumns(rank_columns).withColumns(middle_values).drop("_rank")
    )
    if hot_keys:
        result = result.unionByName(
            hot_keys.join(
                skewed_df,
                compute_order_statistics(skewed_df, keys, value_col, median_rank_fns),
            )
        )
    return result.withColumn("median", col("_lower") / 2 + col("_upper") / 2).drop(
        *median_rank_fns
    )
