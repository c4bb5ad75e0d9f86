"""Streaming fleet views: windowed velocity aggregates and each plane's latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, try_add
from pyspark.sql.streaming import StreamingQuery

from skywake.functions.address import rule_address
from skywake.functions.clock import (
    MINUTE_MS,
    WATERMARK_DELAY_MS,
    subtract_duration,
    is_not_future_event,
    on_time,
    window_start,
)
from skywake.functions.velocity import (
    merge_velocity_aggregates,
    finalize_velocity_aggregates,
    partial_velocity_aggregates,
)
from skywake.session import run_concurrently
from skywake.sources.batch_table import BatchTable
from skywake.sources.tables import SCHEMAS, is_valid_event
from skywake.sources.workspace import checkpoint_reliably
from skywake.streaming.holding import WINDOW_CLOSE_COLUMN, WindowBuffer
from skywake.streaming.journal import ResultStore, BatchChanges
from skywake.streaming.runner import (
    DRAIN,
    LIVE,
    Locations,
    Pace,
    await_all,
    start_batch_query,
    stream_positions,
)

WINDOW_KEY = ("plane_id", "window_start_ms")
WINDOW_SCHEMA = (
    "plane_id bigint, window_start_ms bigint, events bigint, "
    "avg_velocity double, max_velocity double, min_velocity double"
)


def closed_minute_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of velocity statistics per plane and closed one-minute window."""
    return BatchTable(spark, path, WINDOW_SCHEMA)


def start_closed_minutes(
    spark: SparkSession,
    at: Locations,
    pace: Pace = LIVE,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> StreamingQuery:
    """Start a query that appends velocity statistics per plane and one-minute window.

    Each window is emitted once, when the watermark closes it, and its state is then evicted.

    An event is on time if it arrives between 0 and ``delay_ms`` after its event time. Only on-time
    events advance the watermark, so a single skewed clock cannot close windows early. Late and
    future-dated events are quarantined, as are events whose window closed before they were read.
    """
    table = closed_minute_table(spark, at.sink)
    window_buffer = WindowBuffer(spark, at, pace, delay_ms)
    quarantine_table = BatchTable(spark, at.quarantine, SCHEMAS["plane_positions"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_buffer.watch(batch_df, batch_id)
        valid_df = batch_df.filter(is_valid_event())
        minute_start = window_start("event_ms", MINUTE_MS)
        is_open = try_add(
            minute_start, lit(MINUTE_MS)
        ) > window_buffer.watermark_before(batch_id)
        is_accepted = on_time(delay_ms) & is_open

        def append_closed_windows() -> None:
            grouped_events = valid_df.filter(is_accepted).groupBy(
                "plane_id", minute_start.alias("window_start_ms")
            )
            partials_df = grouped_events.agg(
                *partial_velocity_aggregates(), F.max("event_ms").alias("latest_ms")
            )
            partials_df = checkpoint_reliably(
                partials_df.withColumn(
                    WINDOW_CLOSE_COLUMN, col("window_start_ms") + MINUTE_MS
                )
            )
            closed_df = window_buffer.release(partials_df, col("latest_ms"), batch_id)
            table.append(_select_velocity_stats(_merged(closed_df)), batch_id)

        run_concurrently(
            spark,
            append_closed_windows,
            lambda: quarantine_table.append(valid_df.filter(~is_accepted), batch_id),
        )

    positions_df = stream_positions(spark, at.source, pace, with_files=True)
    return start_batch_query(positions_df, process_batch, "closed-minutes", at, pace)


def _merged(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*WINDOW_KEY).agg(*merge_velocity_aggregates())


def _select_velocity_stats(totals: DataFrame) -> DataFrame:
    return totals.select(*WINDOW_KEY, "events", *finalize_velocity_aggregates())


def stream_closed_minutes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-plane velocity statistics for one-minute windows closed by a two-minute watermark.

    Only events that arrive within two minutes after their event time are included. The most recent
    windows are still open at the end of the input and are not emitted.
    """
    paths = Locations.for_table(spark, sf_dir, "plane_positions")
    await_all(start_closed_minutes(spark, paths, DRAIN))
    return closed_minute_table(spark, paths.sink).all_rows()


def sliding_velocity_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of velocity statistics per plane and sliding window."""
    return BatchTable(spark, path, WINDOW_SCHEMA, WINDOW_KEY)


def start_sliding_velocity(
    spark: SparkSession,
    at: Locations,
    pace: Pace = LIVE,
    slide_ms: int = 10_000,
    slides: int = 6,
) -> StreamingQuery:
    """Start a query that upserts velocity statistics per plane and sliding window.

    Windows start every ``slide_ms`` and span ``slides`` slide intervals. Events are pre-aggregated
    per interval, so only the partial aggregates are replicated across overlapping windows.
    """
    table = sliding_velocity_table(spark, at.sink)
    result_store = ResultStore(spark, at.checkpoint, WINDOW_KEY, col("window_start_ms"))

    def upsert_changes(changes: BatchChanges, batch_id: int) -> None:
        table.upsert(_select_velocity_stats(changes.changed), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slide_start = window_start("event_ms", slide_ms).alias("slide")
        window_starts = sequence(
            subtract_duration("slide", (slides - 1) * slide_ms), "slide", lit(slide_ms)
        )
        partials_df = batch_df.groupBy("plane_id", slide_start).agg(
            *partial_velocity_aggregates()
        )
        windows_df = checkpoint_reliably(
            _merged(partials_df.withColumn("window_start_ms", explode(window_starts)))
        )
        result_store.revise(windows_df, batch_id, upsert_changes, combine=_merged)

    valid_df = stream_positions(spark, at.source, pace).filter(is_valid_event())
    velocity_df = valid_df.select("plane_id", "event_ms", "velocity")
    return start_batch_query(velocity_df, process_batch, "sliding-velocity", at, pace)


def stream_sliding_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-plane velocity statistics for one-minute windows sliding every ten seconds.

    Each event belongs to six windows and updates them no matter how late it arrives.
    """
    paths = Locations.for_table(spark, sf_dir, "plane_positions")
    await_all(start_sliding_velocity(spark, paths, DRAIN))
    return sliding_velocity_table(spark, paths.sink).latest_rows()


def plane_state_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of each plane's latest event, address and event count."""
    schema = (
        "plane_id bigint, position_id bigint, event_ms bigint, x double, y double, z double, "
        "velocity double, address string, events bigint"
    )
    return BatchTable(spark, path, schema, ["plane_id"])


def start_plane_states(
    spark: SparkSession, at: Locations, pace: Pace = LIVE
) -> StreamingQuery:
    """Start a query that upserts the planes in each micro-batch, keeping one state row per plane."""
    table = plane_state_table(spark, at.sink)
    latest_event = F.max(struct("event_ms", "position_id", "x", "y", "z", "velocity"))
    states_df = (
        stream_positions(spark, at.source, pace)
        .filter(is_valid_event() & is_not_future_event())
        .groupBy("plane_id")
        .agg(latest_event.alias("latest"), count("*").alias("events"))
        .select("plane_id", "latest.*", "events")
        .withColumn("address", rule_address())
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The state store commits a replayed batch only if its rows are consumed.
            updates_df.count()
        table.upsert(updates_df, batch_id)

    return start_batch_query(
        states_df, process_batch, "plane-states", at, pace, mode="update"
    )


def stream_latest_plane_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest position, velocity and address of each plane.

    The latest event is selected by ``event_ms``, with ``position_id`` as the tiebreaker, so an
    older event that arrives late only increments the event count. Events whose event time is after
    their arrival time are ignored.
    """
    paths = Locations.for_table(spark, sf_dir, "plane_positions")
    await_all(start_plane_states(spark, paths, DRAIN))
    return plane_state_table(spark, paths.sink).latest_rows()
