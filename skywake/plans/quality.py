"""Data quality checks on the feed: clock faults, inconsistent message values and offset gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    array_size,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    try_subtract,
    when,
)

from skywake.functions.clock import (
    DAY_MS,
    SECOND_MS,
    arrival_ms,
    truncating_divide,
    ms_to_utc_date,
)
from skywake.operators.enrich import NEIGHBOUR_COUNT
from skywake.operators.skew import repartition_small_scan
from skywake.sources.messages import TOPIC_FORMATS, NEIGHBOUR_FORMAT, accepted, decode
from skywake.sources.tables import MESSAGE_KEY, has_plane_id_and_time, read_table

CLOCK_FAULTS = ("at_epoch", "in_seconds", "ahead")
# Offsets are unique within a partition, so the block size bounds the rows sorted per window.
_OFFSETS_PER_BLOCK = 2**18


def plane_clock_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return planes that report faulty timestamps, with a count for each fault type.

    A report is ``at_epoch`` if its timestamp is within a day of the Unix epoch, ``in_seconds`` if
    the timestamp read as seconds is within a day of its arrival, and ``ahead`` if the timestamp is
    later than its arrival. Only the first matching fault is counted.
    """
    event_ms = col("event_ms")
    arrival_bounds_s = (
        truncating_divide(arrival_ms() + shift, SECOND_MS)
        for shift in (-DAY_MS, DAY_MS)
    )
    fault = (
        when(event_ms.between(-DAY_MS, DAY_MS), "at_epoch")
        .when(event_ms.between(*arrival_bounds_s), "in_seconds")
        .when(event_ms > arrival_ms(), "ahead")
    )
    ahead_ms = when(col("fault") == "ahead", try_subtract(event_ms, arrival_ms()))
    return (
        read_table(spark, sf_dir, "plane_positions")
        .filter(has_plane_id_and_time())
        .withColumn("fault", fault)
        .groupBy("plane_id")
        .agg(
            count("*").alias("reports"),
            *(count_if(col("fault") == name).alias(name) for name in CLOCK_FAULTS),
            F.max(ahead_ms).alias("max_ahead_ms"),
        )
        .filter(greatest(*CLOCK_FAULTS) > 0)
    )


def published_claims_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count consistency violations in schema-valid neighbour messages per day and partition.

    Decoding only validates types. These checks catch values that indicate a faulty producer:
    velocities outside the message's own min/max, and lists that violate neighbour search invariants.
    """
    topic = repartition_small_scan(
        read_table(spark, sf_dir, "neighbour_messages"), *MESSAGE_KEY
    )
    bounds = (col("min_velocity"), col("max_velocity"))
    neighbours = col("nearest_planes")
    violations = {
        "velocity_out_of_bounds": ~col("velocity").between(*bounds),
        "mean_out_of_bounds": ~col("avg_velocity").between(*bounds),
        "too_many_neighbours": array_size(neighbours) > NEIGHBOUR_COUNT,
        "lists_itself": array_contains(neighbours["plane_id"], col("plane_id")),
        "negative_distance": array_min(neighbours["distance"]) < 0,
        "repeated_pair": array_size(array_distinct(neighbours))
        < array_size(neighbours),
    }
    violation_counts = [
        count_if(condition).alias(name) for name, condition in violations.items()
    ]
    return (
        accepted(decode(topic, NEIGHBOUR_FORMAT))
        .groupBy(ms_to_utc_date(arrival_ms()).alias("arrival_date"), "topic_partition")
        .agg(count("*").alias("messages"), *violation_counts)
    )


def find_offset_gaps(
    messages: DataFrame, offsets_per_block: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find the missing offset ranges within each ``topic`` and partition.

    A skewed partition may hold much of a topic, so offsets are sorted within blocks, and gaps
    between blocks are derived from each block's first and last offset.
    """
    partition_key = ["topic", "topic_partition"]
    offsets = messages.select(*partition_key, col("topic_offset").alias("resumed"))
    offsets = offsets.withColumn(
        "block", truncating_divide("resumed", offsets_per_block)
    )
    block_bounds = offsets.groupBy(*partition_key, "block").agg(
        F.min("resumed").alias("resumed"), F.max("resumed").alias("last")
    )
    prev_offset = lag("resumed").over(
        Window.partitionBy(*partition_key, "block").orderBy("resumed")
    )
    prev_block_end = lag("last").over(
        Window.partitionBy(*partition_key).orderBy("block")
    )
    offset_pairs = offsets.select(
        *partition_key, prev_offset.alias("stopped"), "resumed"
    ).unionByName(
        block_bounds.select(*partition_key, prev_block_end.alias("stopped"), "resumed")
    )
    gap_start = col("stopped") + 1
    gap_end = col("resumed") - 1
    return offset_pairs.filter(gap_start <= gap_end).select(
        *partition_key,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing"),
    )


def topic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the offset ranges missing from the three captured topics, so they can be backfilled."""
    topics = [
        read_table(spark, sf_dir, name).withColumn("topic", lit(name))
        for name in TOPIC_FORMATS
    ]
    return find_offset_gaps(reduce(DataFrame.unionByName, topics))
