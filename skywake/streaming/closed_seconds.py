"""Combined velocity and nearest-planes enrichment with bounded state and no corrections.

Events are buffered until the watermark closes their time bucket. The whole bucket is then emitted
in one micro-batch, enriched by the batch operators and published exactly once, so the output also
suits a broker topic. Late events are quarantined and can be backfilled into a directory sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    timestamp_millis,
    try_multiply,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from skywake.functions.clock import (
    VALID_TIME_RANGE_MS,
    MINUTE_MS,
    SECOND_MS,
    WATERMARK_DELAY_MS,
    bucket,
    on_time,
)
from skywake.operators.enrich import NEIGHBOUR_COUNT, enriched
from skywake.operators.skew import lookup_join, repartition_small_scan
from skywake.operators.time_ranges import compute_covering_ranges, overlaps_any
from skywake.session import run_concurrently
from skywake.sources import messages
from skywake.sources.batch_table import BATCH
from skywake.sources.messages import POSITION_FORMAT, NEIGHBOUR_FORMAT
from skywake.sources.tables import MESSAGE_KEY
from skywake.sources.topics import FolderTopic, resolve_topic
from skywake.sources.workspace import checkpoint_reliably
from skywake.streaming.holding import WINDOW_CLOSE_COLUMN, WindowBuffer
from skywake.streaming.runner import (
    DRAIN,
    LIVE,
    Locations,
    Pace,
    await_all,
    quarantine_table,
    start_batch_query,
)

UNTIMELY = "untimely"
_ENVELOPE_COLUMNS = (*MESSAGE_KEY, "arrived_at")


def _bucket_end(width_ms: int) -> Column:
    return try_multiply(bucket(width_ms=width_ms) + 1, lit(width_ms))


def _to_enriched_messages(events: DataFrame, width_ms: int, k: int) -> DataFrame:
    enriched_events = enriched(
        events.select(*_ENVELOPE_COLUMNS, *POSITION_FORMAT.columns), width_ms, k
    )
    return enriched_events.select(*_ENVELOPE_COLUMNS, messages.encode(NEIGHBOUR_FORMAT))


def start_closed_seconds(
    spark: SparkSession,
    at: Locations,
    pace: Pace = LIVE,
    delay_ms: int = WATERMARK_DELAY_MS,
    width_ms: int = SECOND_MS,
    k: int = NEIGHBOUR_COUNT,
) -> StreamingQuery:
    """Start a query that enriches position messages into neighbour messages as buckets close.

    Only on-time events advance the watermark, so one skewed clock cannot close buckets early.
    Other events are quarantined as ``untimely``, as are those read after their bucket has closed.
    Every message is therefore published, quarantined or still buffered.
    """
    sink = resolve_topic(at.sink)
    quarantine = quarantine_table(spark, at.quarantine)
    window_buffer = WindowBuffer(spark, at, pace, delay_ms)
    if isinstance(sink, FolderTopic):
        sink.allow_corrections(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_buffer.watch(batch_df, batch_id)
        is_open = _bucket_end(width_ms) > window_buffer.watermark_before(batch_id)
        reason = coalesce("reason", when(~(on_time(delay_ms) & is_open), UNTIMELY))
        raw = repartition_small_scan(
            batch_df.select(*_ENVELOPE_COLUMNS, "payload"), *MESSAGE_KEY
        )
        decoded = messages.decode(raw, POSITION_FORMAT).withColumn("reason", reason)
        decoded = checkpoint_reliably(messages.drop_valid_payloads(decoded))
        events = messages.accepted(decoded).withColumn(
            WINDOW_CLOSE_COLUMN, _bucket_end(width_ms)
        )
        finalized_events = window_buffer.release(events, col("event_ms"), batch_id)
        run_concurrently(
            spark,
            lambda: sink.publish(
                _to_enriched_messages(finalized_events, width_ms, k), batch_id
            ),
            lambda: quarantine.append(
                messages.filter_invalid(decoded).hint("rebalance"), batch_id
            ),
        )

    stream = resolve_topic(at.source).read_stream(
        spark, pace.files_per_batch, with_files=True
    )
    return start_batch_query(stream, process_batch, "closed-seconds", at, pace)


def merge_untimely(
    spark: SparkSession,
    at: Locations,
    delay_ms: int = WATERMARK_DELAY_MS,
    width_ms: int = SECOND_MS,
    k: int = NEIGHBOUR_COUNT,
) -> None:
    """Backfill ``untimely`` events into the output directory of :func:`start_closed_seconds`.

    Pass the same paths and settings as the streaming job. Only affected buckets are recomputed,
    and only changed messages are corrected. Events in open buckets are deferred to a later merge.
    The merge is idempotent, and rerunning it completes an interrupted run.
    """
    topic = FolderTopic(at.sink)
    table = topic.table(spark)
    # Merge batch IDs count down from -1 to avoid collisions with those of the running job.
    merge_batch_id = min([0, *table.batches()]) - 1
    watermark = WindowBuffer(spark, at, DRAIN).watermark_before(table.next_batch())
    published = table.numbered_rows()
    was_merged = col(BATCH) < 0

    quarantined = (
        quarantine_table(spark, at.quarantine)
        .all_rows()
        .filter(col("reason") == UNTIMELY)
    )
    unmerged = quarantined.join(
        published.filter(was_merged), list(MESSAGE_KEY), "left_anti"
    )
    late_events = messages.decode(
        unmerged.select(*_ENVELOPE_COLUMNS, "payload"), POSITION_FORMAT
    )
    late_events = checkpoint_reliably(
        messages.accepted(late_events).filter(_bucket_end(width_ms) <= watermark)
    )
    if late_events.isEmpty():
        return

    # The streaming job's messages arrived within the delay, so the scan can prune by arrival time.
    clamped_ms = least(
        greatest("event_ms", lit(VALID_TIME_RANGE_MS[0])), lit(VALID_TIME_RANGE_MS[1])
    )
    ranges = compute_covering_ranges(
        late_events,
        clamped_ms - 2 * width_ms,
        clamped_ms + 2 * width_ms + delay_ms,
        MINUTE_MS,
    )
    timestamp_ranges = [
        tuple(timestamp_millis(lit(ms)) for ms in bounds) for bounds in ranges
    ]
    in_range = published.filter(
        ~was_merged & overlaps_any(timestamp_ranges, *[col("arrived_at")] * 2)
    )
    candidates = messages.decode_trusted(
        in_range.union(published.filter(was_merged)), POSITION_FORMAT
    )
    event_bucket = bucket(width_ms=width_ms).alias("bucket")
    affected_buckets = late_events.select(event_bucket).distinct()
    existing = checkpoint_reliably(
        lookup_join(
            candidates.select("*", event_bucket), affected_buckets, ["bucket"], "inner"
        )
    )
    recomputed = _to_enriched_messages(
        late_events.unionByName(existing.select(*late_events.columns)), width_ms, k
    )
    topic.publish(
        recomputed.join(existing, [*MESSAGE_KEY, "payload"], "left_anti"),
        merge_batch_id,
        existing,
    )


def stream_closed_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich on-time positions in closed buckets with velocity statistics and nearest planes.

    A message is on time if it arrives within two minutes after its event time. One-second buckets
    within two minutes of the latest on-time event remain open when the input ends and emit no rows.
    """
    paths = Locations.for_table(spark, sf_dir, "position_messages")
    await_all(start_closed_seconds(spark, paths, DRAIN))
    events = messages.decode_trusted(
        FolderTopic(paths.sink).messages(spark), NEIGHBOUR_FORMAT
    )
    return events.select(*MESSAGE_KEY, *NEIGHBOUR_FORMAT.columns)
