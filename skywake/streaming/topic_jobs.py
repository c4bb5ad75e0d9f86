"""Streaming jobs on raw topics: archiving, deduplication, proximity alerts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from skywake.functions.clock import (
    BATCH_MS,
    SECOND_MS,
    arrival_ms,
    batch_no,
    bucket,
    ms_to_utc_date,
)
from skywake.functions.geometry import AXES
from skywake.operators.proximity import PROXIMITY_RADIUS, close_planes
from skywake.operators.ranking import first_per_group, top_n_per_group
from skywake.sources.batch_table import BatchTable
from skywake.sources.messages import POSITION_FORMAT, encode, decode_trusted
from skywake.sources.tables import (
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    MESSAGE_KEY,
    MESSAGE_KEY_SCHEMA,
)
from skywake.sources.topics import FolderTopic, resolve_topic
from skywake.sources.workspace import checkpoint_reliably
from skywake.streaming.journal import ResultStore, BatchChanges
from skywake.streaming.runner import (
    DRAIN,
    LIVE,
    Locations,
    Pace,
    await_all,
    start_batch_query,
    start_message_job,
)

PREVIEW_ROWS = 10
_MAX_PRINTED_ROWS = 100 * PREVIEW_ROWS


def archive_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of typed position messages, partitioned by UTC arrival date."""
    schema = f"{MESSAGE_KEY_SCHEMA}, {EVENT_SCHEMA}, arrival_date date"
    return BatchTable(spark, path, schema, partition_by="arrival_date")


def start_archive(
    spark: SparkSession, at: Locations, pace: Pace = LIVE
) -> StreamingQuery:
    """Write each position message exactly once, to the archive or, if invalid, to quarantine."""
    archive = archive_table(spark, at.sink)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        archive.append(
            events.withColumn("arrival_date", ms_to_utc_date(arrival_ms())), batch_id
        )

    return start_message_job(spark, POSITION_FORMAT, process_batch, "archive", at, pace)


def topic_archive_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest valid position messages into a typed, date-partitioned archive and return its rows.

    Identical payloads at different offsets each produce a row. Partitions use the UTC arrival date.
    """
    paths = Locations.for_table(spark, sf_dir, "position_messages")
    await_all(start_archive(spark, paths, DRAIN))
    return archive_table(spark, paths.sink).all_rows()


def start_deduplication(
    spark: SparkSession, at: Locations, pace: Pace = LIVE
) -> StreamingQuery:
    """Publish each distinct position event once, no matter how late its duplicates arrive."""
    sink = resolve_topic(at.sink)
    result_store = ResultStore(spark, at.checkpoint, EVENT_COLUMNS, col("event_ms"))

    def deduplicate_events(events: DataFrame) -> DataFrame:
        return first_per_group(
            events, EVENT_COLUMNS, ["first_batch", "arrived_at", *MESSAGE_KEY]
        )

    def publish(changes: BatchChanges, batch_id: int) -> None:
        sink.publish(
            changes.changed.select(*MESSAGE_KEY, "arrived_at", encode(POSITION_FORMAT)),
            batch_id,
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        events = events.withColumn("first_batch", lit(batch_id).cast("long"))
        distinct_events = checkpoint_reliably(deduplicate_events(events))
        result_store.revise(
            distinct_events, batch_id, publish, combine=deduplicate_events
        )

    return start_message_job(
        spark, POSITION_FORMAT, process_batch, "deduplication", at, pace
    )


def stream_drop_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated position events, as redeliveries would distort averages and neighbours.

    Messages are duplicates if their six event values are numerically equal, regardless of number
    formatting, extra fields or offsets.
    """
    paths = Locations.for_table(spark, sf_dir, "position_messages")
    await_all(start_deduplication(spark, paths, DRAIN))
    published = FolderTopic(paths.sink).messages(spark)
    return decode_trusted(published, POSITION_FORMAT).select(*EVENT_COLUMNS)


def proximity_alert_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the proximity alert table, keyed by one-second bucket and plane pair."""
    schema = "bucket bigint, plane_a bigint, plane_b bigint, min_distance double, event_pairs bigint"
    return BatchTable(spark, path, schema, ["bucket", "plane_a", "plane_b"])


def start_proximity_alerts(
    spark: SparkSession,
    at: Locations,
    pace: Pace = LIVE,
    radius: float = PROXIMITY_RADIUS,
) -> StreamingQuery:
    """Emit an alert as soon as both events of a close pair arrive; update it on later events."""
    alerts = proximity_alert_table(spark, at.sink)
    result_store = ResultStore(
        spark, at.checkpoint, ["bucket"], col("bucket") * SECOND_MS
    )

    def upsert_alerts(changes: BatchChanges, batch_id: int) -> None:
        pairs = close_planes(changes.groups, radius)
        if changes.replaced is not None:
            pairs_by_plane = pairs.withColumn(
                "plane_id", explode(array("plane_a", "plane_b"))
            )
            affected_pairs = pairs_by_plane.join(
                changes.changed, ["bucket", "plane_id"], "left_semi"
            )
            pairs = affected_pairs.drop("plane_id").distinct()
        alerts.upsert(pairs, batch_id)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        events = events.select(
            *MESSAGE_KEY, bucket().alias("bucket"), "plane_id", *AXES
        )
        result_store.revise(events, batch_id, upsert_alerts)

    return start_message_job(
        spark, POSITION_FORMAT, process_batch, "proximity-alerts", at, pace
    )


def stream_proximity_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each second in which two planes on the position topic came within 5 km.

    ``event_pairs`` counts the two planes' event pairs within that distance, including duplicates.
    """
    paths = Locations.for_table(spark, sf_dir, "position_messages")
    await_all(start_proximity_alerts(spark, paths, DRAIN))
    return proximity_alert_table(spark, paths.sink).latest_rows()


def preview_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table holding the first messages and message count of each 5-second batch."""
    schema = f"batch_no bigint, place int, {MESSAGE_KEY_SCHEMA}, payload string, batch_size bigint"
    return BatchTable(spark, path, schema, ["batch_no", "place"])


def start_preview(
    spark: SparkSession, at: Locations, pace: Pace = LIVE, console: bool = True
) -> StreamingQuery:
    """Stream previews of a topic to a table. With ``console``, also print them untruncated.

    When processing a backlog, the table gets all previews but only the last 1,000 rows are printed.
    """
    previews = preview_table(spark, at.sink)
    result_store = ResultStore(
        spark, at.checkpoint, ["batch_no"], col("batch_no") * BATCH_MS
    )

    def build_previews(weighted_messages: DataFrame) -> DataFrame:
        batch_sizes = weighted_messages.groupBy("batch_no").agg(
            F.sum("counts_for").alias("batch_size")
        )
        first_messages = top_n_per_group(
            weighted_messages, ["batch_no"], MESSAGE_KEY, PREVIEW_ROWS
        )
        return first_messages.join(batch_sizes, "batch_no").select(
            *previews.schema.names
        )

    def merge_previews(partial_previews: DataFrame) -> DataFrame:
        size_on_first_row = when(col("place") == 1, col("batch_size"))
        return build_previews(
            partial_previews.withColumn("counts_for", size_on_first_row).drop(
                "batch_size"
            )
        )

    def upsert_previews(changes: BatchChanges, batch_id: int) -> None:
        previews.upsert(changes.changed, batch_id)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        new_previews = build_previews(
            messages.withColumns({"batch_no": batch_no(), "counts_for": lit(1)})
        )
        result_store.revise(
            checkpoint_reliably(new_previews),
            batch_id,
            upsert_previews,
            combine=merge_previews,
        )
        if console:
            newest_first = previews.batch_rows(batch_id).orderBy(
                *map(desc, previews.key)
            )
            for row in reversed(newest_first.take(_MAX_PRINTED_ROWS)):
                print(*row, sep="\t")

    stream = resolve_topic(at.source).read_stream(spark, pace.files_per_batch)
    return start_batch_query(stream, process_batch, "preview", at, pace)


def batch_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten neighbour messages of each 5-second batch, untruncated.

    Messages are ordered by partition and offset. Invalid messages are included.
    """
    paths = Locations.for_table(spark, sf_dir, "neighbour_messages")
    await_all(start_preview(spark, paths, DRAIN, console=False))
    return preview_table(spark, paths.sink).latest_rows()
