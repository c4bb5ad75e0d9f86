"""Event distribution across buckets and batches, for sizing and tuning the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from skywake.functions.clock import (
    BATCH_MS,
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    batch_no,
    ms_to_timestamp,
    is_not_future_event,
    truncating_divide,
    window_start,
)
from skywake.functions.geometry import AXES
from skywake.functions.velocity import mean_velocity, partial_velocity_aggregates
from skywake.operators.enrich import with_nearest_planes
from skywake.operators.proximity import PROXIMITY_RADIUS
from skywake.operators.skew import lookup_join
from skywake.sources.tables import read_events
from skywake.sources.workspace import checkpoint_reliably

WATERMARK_DELAYS_MS = (0, 2_000, 10_000, 60_000, 600_000)


def bucket_load_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the neighbour search workload per second, counting pairs without materializing them.

    ``candidate_pairs`` is the number of ordered pairs of events from different planes.
    """
    per_plane = read_events(spark, sf_dir).groupBy("bucket", "plane_id")
    per_plane = per_plane.agg(
        count("*").alias("own"), F.min("event_ms").alias("first_ms")
    )
    plane_events = F.col("own").cast("decimal(19)")
    total = F.sum("own").cast("decimal(19)")
    return per_plane.groupBy("bucket").agg(
        ms_to_timestamp(F.min("first_ms")).alias("first_event_time"),
        F.sum("own").alias("events"),
        count("*").alias("planes"),
        F.max("own").alias("busiest_plane_events"),
        (total * total - F.sum(plane_events * plane_events))
        .try_cast("bigint")
        .alias("candidate_pairs"),
    )


def batch_split_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare overall and per-batch mean velocity for each plane and second split across batches."""
    per_batch = read_events(spark, sf_dir).groupBy(
        "plane_id", "bucket", batch_no().alias("batch_no")
    )
    return (
        per_batch.agg(*partial_velocity_aggregates())
        .withColumn("share_avg", mean_velocity())
        .groupBy("plane_id", "bucket")
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("batches"),
            (F.sum("velocity_sum") / F.sum("events")).alias("avg_velocity"),
            min_by("share_avg", "batch_no").alias("first_batch_avg"),
            F.min("share_avg").alias("lowest_batch_avg"),
            F.max("share_avg").alias("highest_batch_avg"),
        )
        .filter(F.col("batches") > 1)
    )


def batch_split_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hourly nearest-plane errors caused by processing each batch in isolation.

    ``wrong_lists`` counts events whose neighbour list differs from the one computed over the full
    second, and ``wrong_nearest`` counts those whose first entry differs. ``missed_close`` counts
    events that have another plane within 5 km but no such plane in their per-batch list.
    """
    hour = window_start("event_ms", HOUR_MS).alias("hour_start_ms")
    events = read_events(spark, sf_dir).withColumn("batch_no", batch_no())
    events = events.select("position_id", "bucket", "batch_no", "plane_id", *AXES, hour)
    baseline = checkpoint_reliably(
        with_nearest_planes(events).withColumnRenamed("nearest_planes", "whole")
    )
    expected = F.col("whole")
    actual = F.col("nearest_planes")
    expected_close, actual_close = (
        get(col, 0)["distance"] <= PROXIMITY_RADIUS for col in (expected, actual)
    )
    return (
        with_nearest_planes(baseline, ["batch_no", "bucket"])
        .groupBy("hour_start_ms")
        .agg(
            count("*").alias("events"),
            count_if(actual != expected).alias("wrong_lists"),
            count_if(~get(actual, 0).eqNullSafe(get(expected, 0))).alias(
                "wrong_nearest"
            ),
            (count_if(expected_close) - count_if(actual_close)).alias("missed_close"),
        )
    )


def watermark_delay_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count dropped events and affected planes per watermark delay, using one-second windows.

    A batch's watermark is the maximum event time of all earlier batches minus the delay. An event
    is dropped if its window ends at or before the watermark. Events timestamped after their arrival
    are excluded because they would advance the watermark prematurely.
    """
    events = read_events(spark, sf_dir).filter(is_not_future_event())
    events = events.select(
        "position_id", "plane_id", "event_ms", batch_no().alias("batch_no")
    )
    lateness_ms = F.col("clock_ms") - (window_start("event_ms", SECOND_MS) + SECOND_MS)
    per_plane = (
        lookup_join(
            events,
            checkpoint_reliably(_max_event_time_before_batch(events)),
            ["batch_no"],
        )
        .groupBy("plane_id")
        .agg(
            count("*").alias("events"),
            *(
                count_if(lateness_ms >= delay).alias(f"lost_{delay}")
                for delay in WATERMARK_DELAYS_MS
            ),
        )
    )
    delay_metrics = [
        struct(
            lit(delay).cast("long").alias("delay_ms"),
            zeroifnull(F.sum("events")).alias("events"),
            zeroifnull(F.sum(f"lost_{delay}")).alias("dropped_events"),
            count_if(F.col(f"lost_{delay}") > 0).alias("dropped_planes"),
        )
        for delay in WATERMARK_DELAYS_MS
    ]
    return per_plane.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )


def _max_event_time_before_batch(events: DataFrame) -> DataFrame:
    """Compute the running maximum event time of earlier batches, within and then across days."""
    batches = events.groupBy("batch_no").agg(F.max("event_ms").alias("latest"))
    batches = batches.withColumn(
        "day", truncating_divide("batch_no", DAY_MS // BATCH_MS)
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = batches.groupBy("day").agg(F.max("latest").alias("latest"))
    days = days.select(
        "day", F.max("latest").over(preceding_rows.orderBy("day")).alias("carried")
    )
    same_day_max = F.max("latest").over(
        preceding_rows.partitionBy("day").orderBy("batch_no")
    )
    max_event_ms = greatest(same_day_max, "carried").alias("clock_ms")
    return batches.join(days, "day").select("batch_no", max_event_ms)
