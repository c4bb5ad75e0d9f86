"""The address enrichment job and the pipeline that chains all three enrichment jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from skywake.functions.clock import SECOND_MS
from skywake.operators.enrich import NEIGHBOUR_COUNT
from skywake.operators.geocode import with_geocoded_address
from skywake.session import run_concurrently
from skywake.sources.batch_table import BatchTable
from skywake.sources.geocoder import STUB_GEOCODING_SERVICE, GeocodingService
from skywake.sources.messages import NEIGHBOUR_FORMAT, distinct_neighbours
from skywake.sources.tables import MESSAGE_KEY, MESSAGE_KEY_SCHEMA, table_path
from skywake.sources.workspace import new_run_folder
from skywake.streaming.commit_log import ADDRESS_CONSUMER_GROUP, CommitLog
from skywake.streaming.enrichers import (
    Scope,
    create_nearest_planes_job,
    create_velocity_job,
)
from skywake.streaming.runner import (
    DRAIN,
    LIVE,
    Intake,
    Locations,
    Pace,
    await_all,
    start_message_job,
    start_queries,
)

logger = logging.getLogger(__name__)

ADDRESS_OUTPUT_COLUMNS = (*NEIGHBOUR_FORMAT.columns, "address")
PRINTED_ROWS = 10
# Broker input topics for the velocity, nearest-planes and address jobs, in that order.
BROKER_TOPICS = (
    "plane_data",
    "plane_data_with_velocities",
    "plane_data_with_addresses",
)


def addressed_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the address job's output table, whose latest rows are the fully enriched events."""
    schema = f"{MESSAGE_KEY_SCHEMA}, revision bigint, {NEIGHBOUR_FORMAT.schema}, address string"
    return BatchTable(spark, path, schema, MESSAGE_KEY, version="revision")


def with_address(
    events: DataFrame, geocoder: GeocodingService, cached: DataFrame | None = None
) -> DataFrame:
    """Deduplicate each event's neighbours and add ``address``, which is null if geocoding fails."""
    events = events.withColumn("nearest_planes", distinct_neighbours())
    return with_geocoded_address(events, geocoder, cached)


def get_commit_log(
    spark: SparkSession, at: Locations, group: str = ADDRESS_CONSUMER_GROUP
) -> CommitLog:
    """Return the address job's commit log, stored in ``offset_commits`` under its checkpoint path."""
    return CommitLog(spark, f"{at.checkpoint}/offset_commits", group)


def start_address_job(
    spark: SparkSession,
    at: Locations,
    pace: Pace = LIVE,
    geocoder: GeocodingService = STUB_GEOCODING_SERVICE,
    intake: Intake = Intake.TOLERANT,
    printed_rows: int = PRINTED_ROWS,
    group: str = ADDRESS_CONSUMER_GROUP,
    cached: DataFrame | None = None,
) -> StreamingQuery:
    """Start the address job, or restart it from its checkpoint.

    Each batch calls the geocoder once per location missing from ``cached`` and writes all events.
    Only after the write does it commit offsets, print a sample and log the failed lookup count.
    """
    table = addressed_table(spark, at.sink)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        table.append(with_address(events, geocoder, cached), batch_id)

    def log_batch_summary(batch_id: int) -> None:
        written = table.batch_rows(batch_id).select(*ADDRESS_OUTPUT_COLUMNS)
        event_count, geocoded_count = written.agg(count("*"), count("address")).first()
        logger.info(
            "batch %d: %d events, lookups failed for %d",
            batch_id,
            event_count,
            event_count - geocoded_count,
        )
        if printed_rows:
            written.show(printed_rows, truncate=False)

    def finalize_batch(decoded: DataFrame, batch_id: int) -> None:
        commit_offsets = partial(
            get_commit_log(spark, at, group).commit, decoded, batch_id
        )
        run_concurrently(spark, commit_offsets, partial(log_batch_summary, batch_id))

    return start_message_job(
        spark,
        NEIGHBOUR_FORMAT,
        process_batch,
        "address",
        at,
        pace,
        intake,
        corrections=True,
        after=finalize_batch,
    )


@dataclass(frozen=True)
class Chain:
    """A pipeline of the velocity, nearest-planes and address jobs, connected by topics.

    Each stage has its own checkpoint, so it can be stopped and restarted independently.
    ``later_intake`` holds the ingest options for the second and third stages.
    """

    velocity: Locations
    nearest: Locations
    address: Locations
    scope: Scope = Scope.EVENT_TIME
    geocoder: GeocodingService = STUB_GEOCODING_SERVICE
    width_ms: int = SECOND_MS
    k: int = NEIGHBOUR_COUNT
    later_intake: Intake = Intake.TOLERANT

    @classmethod
    def under(cls, folder: str, source: str, **options) -> Chain:
        """Create a pipeline that stores its topics, checkpoints and output under ``folder``."""
        velocity = Locations.under(f"{folder}/velocity", source)
        nearest = Locations.under(f"{folder}/nearest", velocity.sink)
        address = Locations.under(f"{folder}/address", nearest.sink)
        return cls(velocity, nearest, address, later_intake=Intake.TRUSTING, **options)

    @classmethod
    def on_broker(cls, broker: str, folder: str, geocoder: GeocodingService) -> Chain:
        """Create a pipeline on broker topics; ``broker`` is ``kafka://host:port`` or a directory.

        Broker messages are keyless and cannot be corrected, so enrichment is scoped to each
        micro-batch. Any producer may write to the topics, so every job validates its input.
        """
        position_topic, velocity_topic, neighbour_topic = (
            f"{broker}/{name}" for name in BROKER_TOPICS
        )
        velocity = replace(
            Locations.under(f"{folder}/velocity", position_topic), sink=velocity_topic
        )
        nearest = replace(
            Locations.under(f"{folder}/nearest", velocity_topic), sink=neighbour_topic
        )
        address = Locations.under(f"{folder}/address", neighbour_topic)
        return cls(velocity, nearest, address, Scope.MICRO_BATCH, geocoder)

    def stages(
        self, spark: SparkSession, pace: Pace
    ) -> list[Callable[[], StreamingQuery]]:
        """Return one callable per stage that starts its streaming query."""
        common_args = (pace, self.scope, self.width_ms)
        ingest_options = self.later_intake
        return [
            partial(create_velocity_job().start, spark, self.velocity, *common_args),
            partial(
                create_nearest_planes_job(self.k).start,
                spark,
                self.nearest,
                *common_args,
                ingest_options,
            ),
            partial(
                start_address_job,
                spark,
                self.address,
                pace,
                self.geocoder,
                ingest_options,
            ),
        ]

    @contextmanager
    def running(
        self, spark: SparkSession, pace: Pace = LIVE
    ) -> Iterator[Sequence[StreamingQuery]]:
        """Keep all stages running for the duration of a ``with`` block."""
        queries = start_queries(*self.stages(spark, pace))
        try:
            yield queries
        finally:
            for query in queries:
                query.stop()

    def run(self, spark: SparkSession, pace: Pace = LIVE) -> None:
        """Run until interrupted, or drain the stages sequentially if no trigger interval is set."""
        if pace.interval:
            await_all(*start_queries(*self.stages(spark, pace)))
        else:
            for start_stage in self.stages(spark, pace):
                await_all(start_stage())

    def enriched(self, spark: SparkSession) -> DataFrame:
        """Return the fully enriched events from the final stage."""
        return (
            addressed_table(spark, self.address.sink)
            .latest_rows()
            .select(*ADDRESS_OUTPUT_COLUMNS)
        )


def address_enricher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each valid neighbour message with its geocoded address, or null if the lookup fails.

    Upstream metrics pass through unchanged, and the neighbour list is sorted and deduplicated.
    Invalid messages are quarantined.
    """
    paths = Locations.for_table(spark, sf_dir, "neighbour_messages")
    await_all(start_address_job(spark, paths, DRAIN))
    return (
        addressed_table(spark, paths.sink).latest_rows().select(*ADDRESS_OUTPUT_COLUMNS)
    )


def address_enricher_commits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the address job and return its offset commits per 5-second arrival window and partition.

    ``written`` counts valid messages and ``set_aside`` counts invalid ones. ``next_offset`` is one
    past the highest offset seen in the partition so far, so it never decreases.
    """
    paths = Locations.for_table(spark, sf_dir, "neighbour_messages")
    await_all(start_address_job(spark, paths, DRAIN, printed_rows=0))
    return get_commit_log(spark, paths).deliveries()


def chained_enrichers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each valid position message through all three jobs, connected by JSON topics."""
    pipeline = Chain.under(
        new_run_folder(spark, "chain"), table_path(sf_dir, "position_messages")
    )
    pipeline.run(spark, DRAIN)
    return pipeline.enriched(spark)
