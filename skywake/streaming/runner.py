"""Shared utilities for streaming jobs: paths, trigger configuration and message ingestion."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skywake.operators.ranking import first_per_group
from skywake.operators.skew import repartition_small_scan
from skywake.session import run_concurrently
from skywake.sources.batch_table import BatchTable
from skywake.sources.folders import Folder
from skywake.sources.messages import (
    MessageFormat,
    accepted,
    decode,
    decode_trusted,
    filter_invalid,
    require_valid,
    drop_valid_payloads,
)
from skywake.sources.tables import MESSAGE_KEY, MESSAGE_SCHEMA, SCHEMAS, table_path
from skywake.sources.topics import (
    SOURCE_FILE_COLUMN,
    FolderTopic,
    is_original_message,
    stream_parquet,
    resolve_topic,
)
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, bad_fields array<string>"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Locations:
    """The source, sink, checkpoint and quarantine locations of a job."""

    source: str
    sink: str
    checkpoint: str
    quarantine: str

    @classmethod
    def under(cls, folder: str, source: str) -> Locations:
        """Build paths with the sink, checkpoint and quarantine under ``folder``."""
        return cls(
            source, f"{folder}/output", f"{folder}/checkpoint", f"{folder}/quarantine"
        )

    @classmethod
    def for_table(cls, spark: SparkSession, folder: str, table_name: str) -> Locations:
        """Build paths for a new run over an input table, with outputs in the shared folder."""
        return cls.under(
            new_run_folder(spark, table_name), table_path(folder, table_name)
        )


@dataclass(frozen=True)
class Pace:
    """A job's trigger interval and file limit per micro-batch.

    With an ``interval``, the job runs until stopped. Without one, it drains the input and stops.
    """

    interval: str | None = "5 seconds"
    files_per_batch: int | None = None


LIVE = Pace()
DRAIN = Pace(interval=None)


class Intake(Enum):
    """How a job validates incoming messages."""

    TOLERANT = "tolerant"
    """Write invalid messages to the quarantine table."""

    STRICT = "strict"
    """Fail the job on the first invalid message."""

    TRUSTING = "trusting"
    """Skip validation, for topics written only by the upstream job."""


def start(
    writer: DataStreamWriter, name: str, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Start a streaming query, resuming from the given checkpoint if it exists."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = writer.queryName(f"{name} ({checkpoint})").option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def start_batch_query(
    stream: DataFrame,
    step: BatchHandler,
    name: str,
    at: Locations,
    pace: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``step`` on each micro-batch. Progress is committed only after ``step`` returns.

    Using a new checkpoint with a populated sink raises ``ValueError``: batch IDs would restart at 0,
    and the sink would skip those batches as replays.
    """
    spark = stream.sparkSession
    if isinstance(resolve_topic(at.sink), FolderTopic):
        sink = Folder(spark, at.sink)
        if not Folder(spark, at.checkpoint).has("offsets") and sink.matching("batch=*"):
            raise ValueError(
                f"{at.sink} was not written from the checkpoint {at.checkpoint}"
            )
        sink.create()
    return start(
        stream.writeStream.outputMode(mode).foreachBatch(step),
        name,
        at.checkpoint,
        pace,
    )


def start_message_job(
    spark: SparkSession,
    message_format: MessageFormat,
    step: BatchHandler,
    name: str,
    at: Locations,
    pace: Pace,
    intake: Intake = Intake.TOLERANT,
    corrections: bool = False,
    before: BatchHandler | None = None,
    after: BatchHandler | None = None,
) -> StreamingQuery:
    """Decode each micro-batch into typed rows and run ``step`` on the valid messages.

    Args:
        corrections: Whether ``step`` also receives corrections published by the producer.
        before: Hook called before ``step`` with the raw batch, including source file metadata.
        after: Hook called with the new messages and their ``reason`` after outputs are written.
    """
    quarantine = quarantine_table(spark, at.quarantine)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        if before:
            before(messages, batch_id)
        messages = repartition_small_scan(
            messages.drop(SOURCE_FILE_COLUMN), *MESSAGE_KEY
        )
        decoded = checkpoint_reliably(
            _decode_messages(messages, message_format, intake)
        )
        invalid_count, max_revision = decoded.agg(
            count("reason"), F.max("revision")
        ).first()
        if invalid_count and intake is Intake.STRICT:
            require_valid(decoded)
        events = (
            get_latest_revisions(accepted(decoded))
            if max_revision
            else accepted(decoded)
        )
        new_messages = decoded.filter(is_original_message())
        write_tasks = [lambda: step(events, batch_id)]
        if invalid_count:
            write_tasks.append(
                lambda: quarantine.append(
                    filter_invalid(new_messages).hint("rebalance"), batch_id
                )
            )
        run_concurrently(spark, *write_tasks)
        if after:
            after(new_messages, batch_id)

    source = resolve_topic(at.source)
    stream = source.read_stream(
        spark, pace.files_per_batch, corrections, with_files=bool(before)
    )
    return start_batch_query(stream, process_batch, name, at, pace)


def _decode_messages(
    messages: DataFrame, message_format: MessageFormat, intake: Intake
) -> DataFrame:
    """Decode message fields and add ``reason``, keeping the payload only for invalid messages."""
    if intake is Intake.TRUSTING:
        null_reason = lit(None).cast("string")
        return (
            decode_trusted(messages, message_format)
            .drop("payload")
            .withColumn("reason", null_reason)
        )
    return drop_valid_payloads(decode(messages, message_format))


def stream_positions(
    spark: SparkSession, path: str, pace: Pace, with_files: bool = False
) -> DataFrame:
    """Read the position archive as a stream."""
    return stream_parquet(
        spark, path, SCHEMAS["plane_positions"], pace.files_per_batch, with_files
    )


def quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of a job's invalid messages, each with its payload and rejection reason."""
    return BatchTable(spark, path, QUARANTINE_SCHEMA)


def get_latest_revisions(events: DataFrame) -> DataFrame:
    """Deduplicate by message key, keeping the latest revision."""
    return first_per_group(events, MESSAGE_KEY, [desc("revision")])


def start_queries(
    *start_fns: Callable[[], StreamingQuery]
) -> tuple[StreamingQuery, ...]:
    """Start several queries. If one fails to start, stop those that have already started."""
    with ExitStack() as cleanup:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn())
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return tuple(queries)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
