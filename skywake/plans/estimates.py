"""Approximate reports computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from skywake.functions.address import fill_unknown_address, rule_address
from skywake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    arrival_ms,
    ms_to_utc_date,
    window_start,
)
from skywake.functions.geometry import AXES
from skywake.operators.enrich import NEIGHBOUR_COUNT, with_separation
from skywake.plans.neighbours import rank_neighbours
from skywake.sources.tables import read_events, read_table
from skywake.sources.workspace import new_run_folder, materialize_to_parquet

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Enough counters to keep the error in a plane's row count below 0.1% of the daily total.
_HEAVY_COUNTERS = 3000
HEAVY_SHARE = 0.0075


def _percentile_columns(name: str, *percentiles: int) -> list[Column]:
    estimates = percentile_approx(
        name, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]


def build_hourly_plane_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of plane IDs per address and hour."""
    hour = window_start("event_ms", HOUR_MS).alias("hour_start_ms")
    return events.groupBy(
        hour, fill_unknown_address(rule_address()).alias("address")
    ).agg(
        count("*").alias("events"),
        hll_sketch_agg("plane_id", _REGISTER_BITS).alias("planes"),
    )


def distinct_planes_from_sketches(
    sketches: DataFrame, widths_ms: list[int]
) -> DataFrame:
    """Estimate distinct planes per address over windows of whole hours, without rescanning events."""
    width = explode(lit(widths_ms).cast("array<bigint>"))
    window = window_start("hour_start_ms", col("width_ms")).alias("window_start_ms")
    return (
        sketches.withColumn("width_ms", width)
        .groupBy("width_ms", window, "address")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("planes")).alias("planes_estimate"),
        )
    )


def approx_distinct_planes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hourly and daily distinct planes per address from stored hourly sketches."""
    sketches = build_hourly_plane_sketches(read_events(spark, sf_dir))
    sketches = materialize_to_parquet(sketches, new_run_folder(spark, "plane-sketches"))
    return distinct_planes_from_sketches(sketches, [HOUR_MS, DAY_MS])


def approx_velocity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 velocity per plane and day, with the exact minimum and maximum."""
    day = window_start("event_ms", DAY_MS).alias("day_start_ms")
    per_plane_day = read_events(spark, sf_dir).groupBy("plane_id", day)
    return per_plane_day.agg(
        count("*").alias("events"),
        F.min("velocity").alias("min_velocity"),
        F.max("velocity").alias("max_velocity"),
        *_percentile_columns("velocity", 50, 90, 99),
    )


def approx_heavy_planes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: all planes with at least 1% of a day's rows, and none below 0.5%."""
    top_k = lit(int(1 / HEAVY_SHARE) + 1)
    top_planes = call_function(
        "approx_top_k", col("plane_id"), top_k, lit(_HEAVY_COUNTERS)
    )
    return (
        read_table(spark, sf_dir, "plane_positions")
        .filter(col("plane_id").isNotNull())
        .groupBy(ms_to_utc_date(arrival_ms()).alias("arrival_date"))
        .agg(count("*").alias("day_rows"), top_planes.alias("frequent"))
        .select(
            "arrival_date",
            "day_rows",
            inline("frequent").alias("plane_id", "rows_estimate"),
        )
        .filter(col("rows_estimate") >= HEAVY_SHARE * col("day_rows"))
        .select("arrival_date", "plane_id", "day_rows", "rows_estimate")
    )


def approx_nearest_five(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each event's five nearest events from other planes.

    Intended for traffic too dense for an all-pairs comparison. Despite the name, the result is
    exact: the tiled search already limits each event to a few dozen candidates. Further pruning
    saves no measurable time, and a missed neighbour would affect every duplicate of the event.
    Events without candidates are omitted.
    """
    return rank_neighbours(read_events(spark, sf_dir), NEIGHBOUR_COUNT).filter(
        col("place") > 0
    )


def approx_separation_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the distance to the nearest other plane."""
    hour = window_start("event_ms", HOUR_MS).alias("hour_start_ms")
    events = read_events(spark, sf_dir).select(
        "position_id", "bucket", "plane_id", *AXES, hour
    )
    return (
        with_separation(events)
        .filter(col("separation").isNotNull())
        .groupBy("hour_start_ms")
        .agg(count("*").alias("events"), *_percentile_columns("separation", 10, 50, 90))
    )
