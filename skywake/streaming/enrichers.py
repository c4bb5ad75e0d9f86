"""Velocity and nearest-planes enrichment jobs, each reading one topic and writing another."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skywake.functions.clock import BATCH_MS, SECOND_MS, batch_no, bucket
from skywake.operators.enrich import (
    NEIGHBOUR_COUNT,
    with_nearest_planes,
    with_velocity_statistics,
)
from skywake.sources import messages
from skywake.sources.messages import MessageFormat
from skywake.sources.tables import MESSAGE_KEY
from skywake.sources.topics import KafkaTopic, FolderTopic, resolve_topic
from skywake.sources.workspace import checkpoint_reliably
from skywake.streaming.holding import WINDOW_CLOSE_COLUMN, WindowBuffer
from skywake.streaming.journal import ResultStore, BatchChanges
from skywake.streaming.runner import (
    DRAIN,
    LIVE,
    Intake,
    Locations,
    Pace,
    await_all,
    get_latest_revisions,
    start_message_job,
)


class Scope(Enum):
    """Which events in the same time bucket are used to enrich an event."""

    EVENT_TIME = "event-time"
    """All events, regardless of arrival time. Late events trigger corrections to affected messages."""

    DELIVERY = "delivery"
    """Events in the same 5-second arrival window. Results are deterministic on replay.

    Each window is published once, when it closes or a drain ends, and its state is then evicted.
    Messages read after their window closed are enriched only from each other and also published.
    """

    MICRO_BATCH = "micro-batch"
    """Events in the same Spark micro-batch. Stateless, with no corrections."""


@dataclass(frozen=True)
class EnrichmentJob:
    """A streaming job that enriches each event using the other events in its time bucket.

    Attributes:
        enrich: Takes the events and grouping columns, and adds the enrichment columns.
        also_by: Additional grouping columns that must match for events to affect each other.
    """

    name: str
    reads: MessageFormat
    writes: MessageFormat
    enrich: Callable[[DataFrame, Sequence[str]], DataFrame]
    also_by: tuple[str, ...] = ()

    def start(
        self,
        spark: SparkSession,
        at: Locations,
        pace: Pace = LIVE,
        scope: Scope = Scope.EVENT_TIME,
        width_ms: int = SECOND_MS,
        intake: Intake = Intake.TOLERANT,
    ) -> StreamingQuery:
        """Start the job, or restart it from its checkpoint."""
        sink = resolve_topic(at.sink)
        group_cols = ["batch_no", "bucket"] if scope is Scope.DELIVERY else ["bucket"]

        def with_group_columns(events: DataFrame) -> DataFrame:
            group_exprs = {"bucket": bucket(width_ms=width_ms), "batch_no": batch_no()}
            return events.withColumns({name: group_exprs[name] for name in group_cols})

        def encode_messages(enriched: DataFrame) -> DataFrame:
            return enriched.select(
                *MESSAGE_KEY, "arrived_at", messages.encode(self.writes)
            )

        def publish(events: DataFrame, batch_id: int) -> None:
            sink.publish(
                encode_messages(self.enrich(with_group_columns(events), group_cols)),
                batch_id,
            )

        start_job = partial(
            start_message_job, spark, self.reads, name=self.name, at=at, pace=pace
        )
        if scope is Scope.MICRO_BATCH:
            return start_job(publish, intake=intake)

        if scope is Scope.DELIVERY:
            buffer = WindowBuffer(spark, at, pace)

            def publish_closed_windows(events: DataFrame, batch_id: int) -> None:
                events = events.withColumn(
                    WINDOW_CLOSE_COLUMN, (batch_no() + 1) * BATCH_MS
                )
                publish(
                    buffer.release(events, col(WINDOW_CLOSE_COLUMN), batch_id).drop(
                        WINDOW_CLOSE_COLUMN
                    ),
                    batch_id,
                )

            return start_job(publish_closed_windows, intake=intake, before=buffer.watch)

        if isinstance(sink, KafkaTopic):
            raise ValueError(
                f"keyless messages cannot be corrected, as {scope.value} scope needs"
            )
        if isinstance(sink, FolderTopic):
            sink.allow_corrections(spark)
        result_store = ResultStore(
            spark, at.checkpoint, [*group_cols, *self.also_by], col("bucket") * width_ms
        )

        def publish_changes(changes: BatchChanges, batch_id: int) -> None:
            sink.publish(encode_messages(changes.changed), batch_id, changes.replaced)

        def deduplicate_revisions(events: DataFrame) -> DataFrame:
            return checkpoint_reliably(get_latest_revisions(events))

        def update_results(events: DataFrame, batch_id: int) -> None:
            enrich = partial(self.enrich, group=group_cols)
            result_store.revise(
                with_group_columns(events),
                batch_id,
                publish_changes,
                enrich,
                deduplicate_revisions,
            )

        return start_job(update_results, intake=intake, corrections=True)

    def published(self, spark: SparkSession, sink_path: str) -> DataFrame:
        """Read and decode the current messages in the job's output folder."""
        current_messages = FolderTopic(sink_path).messages(spark)
        return messages.decode_trusted(current_messages, self.writes).withColumn(
            "batch_no", batch_no()
        )


def create_velocity_job() -> EnrichmentJob:
    """Create a job that adds the average, maximum and minimum velocity per plane and bucket."""
    formats = messages.POSITION_FORMAT, messages.VELOCITY_FORMAT
    return EnrichmentJob(
        "velocity", *formats, with_velocity_statistics, also_by=("plane_id",)
    )


def create_nearest_planes_job(k: int = NEIGHBOUR_COUNT) -> EnrichmentJob:
    """Create a job that adds the ``k`` nearest events from other planes in the same bucket."""
    formats = messages.VELOCITY_FORMAT, messages.NEIGHBOUR_FORMAT
    return EnrichmentJob("nearest-planes", *formats, partial(with_nearest_planes, k=k))


def _run_to_completion(
    spark: SparkSession, sf_dir: str, table_name: str, job: EnrichmentJob, scope: Scope
) -> DataFrame:
    paths = Locations.for_table(spark, sf_dir, table_name)
    await_all(job.start(spark, paths, DRAIN, scope))
    return job.published(spark, paths.sink)


def velocity_enricher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each valid position message with its plane's velocity statistics for that second.

    Duplicates are kept and included in the statistics. Invalid messages are quarantined. Results
    are read back from the output topic and do not depend on lateness or micro-batch boundaries.
    """
    events = _run_to_completion(
        spark, sf_dir, "position_messages", create_velocity_job(), Scope.EVENT_TIME
    )
    return events.select(*messages.VELOCITY_FORMAT.columns)


def nearest_planes_enricher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each valid velocity message with other planes' five nearest events in that second.

    Neighbours are ordered by distance and then by plane, with no distance limit. An event with no
    neighbours in its second gets an empty list. Results are read back from the output topic.
    """
    events = _run_to_completion(
        spark,
        sf_dir,
        "velocity_messages",
        create_nearest_planes_job(),
        Scope.EVENT_TIME,
    )
    return events.select(*messages.NEIGHBOUR_FORMAT.columns)


def velocity_enricher_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add velocity statistics per 5-second arrival window, without waiting for late events.

    A second whose events span several arrival windows gets separate statistics in each. Windows
    depend only on arrival time, so a replay gives the same rows regardless of micro-batch boundaries.
    """
    events = _run_to_completion(
        spark, sf_dir, "position_messages", create_velocity_job(), Scope.DELIVERY
    )
    return events.select(*MESSAGE_KEY, "batch_no", *messages.VELOCITY_FORMAT.columns)


def nearest_planes_enricher_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the nearest planes per 5-second arrival window, without waiting for late events.

    Published rows are never updated, at the cost of missing neighbours that arrive in a later
    window.
    """
    events = _run_to_completion(
        spark, sf_dir, "velocity_messages", create_nearest_planes_job(), Scope.DELIVERY
    )
    return events.select(
        *MESSAGE_KEY, "batch_no", "plane_id", "event_ms", "nearest_planes"
    )
