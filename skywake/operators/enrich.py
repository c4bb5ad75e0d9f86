"""Velocity, nearest-plane and address enrichments, shared by the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, get

from skywake.functions.address import rule_address
from skywake.functions.clock import SECOND_MS, bucket
from skywake.functions.velocity import velocity_aggregates
from skywake.operators.nearest import Search, find_crowds, with_neighbours
from skywake.operators.skew import (
    OversizedGroups,
    with_window_aggregates,
    estimate_num_partitions,
    with_group_aggregates,
)
from skywake.sources.workspace import checkpoint_reliably

NEIGHBOUR_COUNT = 5


def with_velocity_statistics(
    events: DataFrame, group: Sequence[str] = ("bucket",)
) -> DataFrame:
    """Add the mean, maximum and minimum velocity of the event's plane within its group."""
    return with_group_aggregates(events, [*group, "plane_id"], velocity_aggregates())


def with_nearest_planes(
    events: DataFrame,
    group: Sequence[str] = ("bucket",),
    k: int = NEIGHBOUR_COUNT,
    crowds: OversizedGroups | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Add ``nearest_planes``: the ``k`` nearest events of other planes in the event's group.

    The array holds distinct (distance, plane) pairs. It is deduplicated after taking the top ``k``,
    so it may be shorter even when more candidates exist. A plane may appear more than once.
    """
    neighbours_df = with_neighbours(events, Search(k, tuple(group)), crowds, gathered)
    return neighbours_df.select(
        *events.columns, array_distinct("neighbours").alias("nearest_planes")
    )


def with_separation(events: DataFrame) -> DataFrame:
    """Add ``separation``: the distance to the nearest other plane in the bucket, or null if none."""
    neighbours_df = with_neighbours(events, Search(k=1))
    return neighbours_df.select(
        *events.columns, get("neighbours", 0)["distance"].alias("separation")
    )


def enriched(
    events: DataFrame,
    width_ms: int = SECOND_MS,
    k: int = NEIGHBOUR_COUNT,
    period: str | None = None,
) -> DataFrame:
    """Add velocity statistics, nearest planes and the rule-based address to every event.

    ``period`` names a time-derived column, such as the date. If set, events are range-partitioned
    by time into about ``task_rows`` events per task, so that the result can be written to few
    files per period without shuffling the wide output rows.
    """
    bucketed = events.withColumn("bucket", bucket(width_ms=width_ms))
    dense_buckets = find_crowds(bucketed, ["bucket"])

    def enrich_in_single_shuffle(df: DataFrame) -> DataFrame:
        if period:
            partitioned = df.repartitionByRange(estimate_num_partitions(df), "bucket")
        else:
            partitioned = df.repartition("bucket")
        stats_df = with_window_aggregates(
            partitioned, ["bucket", "plane_id"], velocity_aggregates()
        )
        no_dense_buckets = OversizedGroups(["bucket"], sizes_by_hash={})
        return with_nearest_planes(
            stats_df, k=k, crowds=no_dense_buckets, gathered=True
        )

    def enrich_dense_buckets(df: DataFrame) -> DataFrame:
        stats_df = with_velocity_statistics(checkpoint_reliably(df))
        neighbours_df = with_nearest_planes(stats_df, k=k, crowds=dense_buckets)
        return neighbours_df.hint("rebalance", period) if period else neighbours_df

    enriched_df = dense_buckets.apply(
        bucketed, ordinary=enrich_in_single_shuffle, crowded=enrich_dense_buckets
    )
    return enriched_df.withColumn("address", rule_address())
