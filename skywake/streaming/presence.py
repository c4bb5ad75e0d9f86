"""Streaming sessionization of plane events: address visits and signal loss alerts.

The output table also serves as the job's state. Each batch aggregates its events into short spans,
merges them with stored sessions within the session gap, and writes the changes. A late event can
therefore extend a session, or merge two and retract one of them. Sessions are stored in time order,
and the batch's time ranges are pushed down into the scan to skip the rest of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, try_add, try_subtract
from pyspark.sql.streaming import StreamingQuery

from skywake.functions.clock import (
    MINUTE_MS,
    subtract_duration,
    is_not_future_event,
    window_index,
)
from skywake.functions.velocity import mean_velocity
from skywake.operators.geocode import get_latest_cells, join_cell_entries
from skywake.operators.runs import merge_intervals
from skywake.operators.time_ranges import compute_covering_ranges, overlaps_any
from skywake.sources.batch_table import WITHDRAWN, BatchTable, compute_changeset
from skywake.sources.tables import is_valid_event, has_plane_id_and_time, read_table
from skywake.sources.workspace import checkpoint_reliably
from skywake.streaming.runner import (
    DRAIN,
    LIVE,
    Locations,
    Pace,
    await_all,
    start_batch_query,
    stream_positions,
)

_SILENCE_COLUMNS = ("plane_id", "last_heard_ms", "resumed_ms")


def _aggregate_time_spans(
    events: DataFrame, keys: list[str], gap_ms: int, *agg_exprs: Column
) -> DataFrame:
    windows = events.groupBy(*keys, window_index("event_ms", gap_ms).alias("_slot"))
    bounds = F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms")
    return checkpoint_reliably(windows.agg(*bounds, *agg_exprs).drop("_slot"))


def _within_session_gap(
    spans: DataFrame, gap_ms: int, start_col: str, end_col: str
) -> Column:
    """Build a predicate matching stored intervals that are within ``gap_ms`` of any span."""
    padded_end = coalesce(try_add("end_ms", lit(gap_ms)), lit(2**63 - 1))
    ranges = compute_covering_ranges(
        spans, subtract_duration("start_ms", gap_ms), padded_end, MINUTE_MS
    )
    return overlaps_any(ranges, col(start_col), col(end_col))


def visit_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of visits per plane and address."""
    schema = (
        "plane_id bigint, address string, start_ms bigint, end_ms bigint, events bigint, "
        f"velocity_sum double, {WITHDRAWN} boolean"
    )
    return BatchTable(
        spark, path, schema, ["plane_id", "address", "start_ms"], sort_by="end_ms"
    )


def current_visits(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest version of each visit, with its average velocity."""
    visits = visit_table(spark, path).latest_rows()
    return visits.withColumn("avg_velocity", mean_velocity()).drop("velocity_sum")


def start_address_visits(
    spark: SparkSession,
    at: Locations,
    cells: DataFrame,
    pace: Pace = LIVE,
    gap_ms: int = MINUTE_MS,
) -> StreamingQuery:
    """Look up each event's address in ``cells`` and upsert the resulting visits."""
    table = visit_table(spark, at.sink)
    keys = ["plane_id", "address"]
    addresses = checkpoint_reliably(
        get_latest_cells(cells).select("lat_cell", "lon_cell", "address")
    )
    merge_exprs = [F.sum(name).alias(name) for name in ("events", "velocity_sum")]

    def process_batch(events: DataFrame, batch_id: int) -> None:
        geocoded_events = join_cell_entries(events, addresses).filter(
            col("address").isNotNull()
        )
        agg_exprs = count("*").alias("events"), F.sum("velocity").alias("velocity_sum")
        spans = _aggregate_time_spans(geocoded_events, keys, gap_ms, *agg_exprs)
        # Visits only grow, so if any version matches the time filter, the latest version does too.
        candidate_visits = table.latest_rows(
            _within_session_gap(spans, gap_ms, "start_ms", "end_ms"), batch_id
        )
        existing_visits = checkpoint_reliably(
            candidate_visits.join(spans, keys, "left_semi")
        )
        merged_visits = merge_intervals(
            existing_visits.unionByName(spans), keys, gap_ms, merge_exprs
        )
        table.upsert(
            compute_changeset(existing_visits, merged_visits, table.key), batch_id
        )

    events = stream_positions(spark, at.source, pace).filter(is_valid_event())
    projected_events = events.select(
        "position_id", "plane_id", "event_ms", "x", "y", "velocity"
    )
    return start_batch_query(
        projected_events, process_batch, "address-visits", at, pace
    )


def stream_address_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return visits per plane and address, sessionized with a one-minute inactivity gap.

    Intervening events at other addresses do not end a visit. Events without an address are ignored.
    """
    paths = Locations.for_table(spark, sf_dir, "plane_positions")
    await_all(
        start_address_visits(
            spark, paths, read_table(spark, sf_dir, "geocode_cells"), DRAIN
        )
    )
    return current_visits(spark, paths.sink)


def silence_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of signal loss alerts. Alerts are retracted and replaced, never updated."""
    schema = (
        f"plane_id bigint, last_heard_ms bigint, resumed_ms bigint, {WITHDRAWN} boolean"
    )
    return BatchTable(spark, path, schema, _SILENCE_COLUMNS, sort_by="resumed_ms")


def current_signal_losses(spark: SparkSession, path: str) -> DataFrame:
    """Return the current alerts; ``resumed_ms`` is null while the signal loss is ongoing."""
    alerts = silence_table(spark, path).latest_rows()
    return alerts.withColumn("silence_ms", try_subtract("resumed_ms", "last_heard_ms"))


def _get_open_alerts(plane_spans: DataFrame, silence_ms: int) -> DataFrame:
    """Return open alerts for planes last seen more than ``silence_ms`` before the latest event."""
    max_event_ms = lit(plane_spans.agg(F.max("end_ms")).first()[0]).cast("long")
    silent_planes = plane_spans.filter(col("end_ms") + silence_ms < max_event_ms)
    return silent_planes.select("plane_id", "end_ms", lit(None).cast("long")).toDF(
        *_SILENCE_COLUMNS
    )


def _get_contact_intervals(plane_spans: DataFrame, gaps: DataFrame) -> DataFrame:
    """Split each plane's time span into contact intervals by removing the given signal gaps."""
    span_starts = plane_spans.select(
        "plane_id", lit(None).cast("long"), "start_ms"
    ).toDF(*_SILENCE_COLUMNS)
    window_spec = Window.partitionBy("plane_id").orderBy("resumed_ms")
    interval_end = coalesce(lead("last_heard_ms").over(window_spec), "end_ms").alias(
        "end_ms"
    )
    interval_starts = gaps.unionByName(span_starts).join(
        plane_spans.drop("start_ms"), "plane_id"
    )
    return interval_starts.select(
        "plane_id", col("resumed_ms").alias("start_ms"), interval_end
    )


def start_signal_loss(
    spark: SparkSession, at: Locations, pace: Pace = LIVE, silence_ms: int = 10_000
) -> StreamingQuery:
    """Start a query that maintains the signal loss alerts.

    The current time is the maximum event time across all planes. The job stores each plane's first
    and last event times under its checkpoint directory, so a plane that never reports again still
    triggers an alert. A batch reads only the closed alerts that its events may split.
    """
    alert_table = silence_table(spark, at.sink)
    keys = ["plane_id"]
    schema = "plane_id bigint, start_ms bigint, end_ms bigint"
    span_table = BatchTable(spark, f"{at.checkpoint}/planes", schema, keys)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        spans = _aggregate_time_spans(events, keys, silence_ms)
        plane_spans = checkpoint_reliably(span_table.latest_rows(before=batch_id))
        candidate_alerts = alert_table.latest_rows(
            _within_session_gap(spans, 0, "last_heard_ms", "resumed_ms"), batch_id
        )
        closed_alerts = checkpoint_reliably(
            candidate_alerts.join(spans, keys, "left_semi")
        )
        existing_contacts = _get_contact_intervals(
            plane_spans.join(spans, keys, "left_semi"), closed_alerts
        )
        contacts = checkpoint_reliably(
            merge_intervals(existing_contacts.unionByName(spans), keys, silence_ms)
        )
        bounds = F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
        span_table.upsert(contacts.groupBy(*keys).agg(*bounds), batch_id)

        next_start_ms = lead("start_ms").over(
            Window.partitionBy(*keys).orderBy("start_ms")
        )
        gaps = (
            contacts.select("plane_id", "end_ms", next_start_ms)
            .toDF(*_SILENCE_COLUMNS)
            .dropna()
        )
        old_alerts = closed_alerts.union(_get_open_alerts(plane_spans, silence_ms))
        new_alerts = gaps.union(
            _get_open_alerts(span_table.latest_rows(before=batch_id + 1), silence_ms)
        )
        alert_table.upsert(
            compute_changeset(old_alerts, new_alerts, _SILENCE_COLUMNS), batch_id
        )

    events = stream_positions(spark, at.source, pace).filter(
        has_plane_id_and_time() & is_not_future_event()
    )
    return start_batch_query(
        events.select("plane_id", "event_ms"), process_batch, "signal-loss", at, pace
    )


def stream_signal_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plane's signal losses longer than ten seconds, and when they ended.

    Any report with a plane ID and event time counts as contact, unless timestamped after its arrival.
    """
    paths = Locations.for_table(spark, sf_dir, "plane_positions")
    await_all(start_signal_loss(spark, paths, DRAIN))
    return current_signal_losses(spark, paths.sink)
