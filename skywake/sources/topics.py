"""JSON message topics backed by a Parquet directory, a Kafka broker or the console.

Topics are read as ``topic_partition``, ``topic_offset``, ``arrived_at``, ``payload`` and
``revision``. A message published to a directory keeps the partition, offset and arrival time of
its source message. Its revision is 0 for an original message and positive for a correction.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)

from skywake.functions.clock import arrival_ms
from skywake.sources.batch_table import BATCH, BatchTable
from skywake.sources.folders import Folder
from skywake.sources.tables import MESSAGE_KEY, MESSAGE_SCHEMA

TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, revision bigint"
CONSOLE = "console"
SOURCE_FILE_COLUMN = "source_file"
_CHANGES = "_changes"
_RETAINED = "_retained"
_MESSAGE_COLUMNS = (*MESSAGE_KEY, "arrived_at", "payload")


def _source_file() -> Column:
    path = regexp_replace("_metadata.file_path", "^[^/]*/+", "").alias("path")
    return struct(
        path, unix_millis("_metadata.file_modification_time").alias("modified_ms")
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    with_files: bool = False,
) -> DataFrame:
    """Stream a Parquet file or directory without skipping old files.

    ``with_files`` adds a ``source_file`` column with the file's path and modification time.
    """
    if not Folder(spark, path).has(""):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file when it is given as a glob pattern.
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    df = reader.parquet(f"{parent}{slash}{{{name}}}")
    return df.withColumn(SOURCE_FILE_COLUMN, _source_file()) if with_files else df


def get_earliest_unread_arrival(
    spark: SparkSession, path: str, modified_ms: int, processed_paths: Collection[str]
) -> int | None:
    """Return the earliest arrival time in the files a stream has not yet read, if any.

    Spark reads files in order of modification time. ``modified_ms`` is the latest time the stream
    has reached, and ``processed_paths`` lists the files already read with that exact timestamp.
    Older files are not opened.
    """
    reader = spark.read.schema("arrived_at timestamp, revision bigint")
    originals = reader.parquet(path, recursiveFileLookup=True).filter(
        is_original_message()
    )
    is_newer = col("_metadata.file_modification_time") >= timestamp_millis(
        lit(modified_ms)
    )
    unread = originals.filter(
        is_newer & ~_source_file()["path"].isin(list(processed_paths))
    )
    return unread.agg(F.min(arrival_ms())).first()[0]


def is_original_message() -> Column:
    """Return a predicate that is true for original messages and false for corrections."""
    return zeroifnull("revision") == 0


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one message per event and exactly-once publishing.

    With corrections enabled, the directory holds the latest version of each message and a hidden
    changelog holds every version. Streams read the changelog so that they see each change once.
    """

    path: str

    def read_stream(
        self,
        spark: SparkSession,
        files_per_batch: int | None = None,
        corrections: bool = False,
        with_files: bool = False,
    ) -> DataFrame:
        """Stream all messages from the beginning of the topic.

        Only the original version of each message is emitted unless ``corrections`` is true.
        """
        path = self.stream_path(spark)
        changes = stream_parquet(spark, path, TOPIC_SCHEMA, files_per_batch, with_files)
        return changes if corrections else changes.filter(is_original_message())

    def stream_path(self, spark: SparkSession) -> str:
        """Return the path to stream from: the changelog if it exists, otherwise the topic root."""
        folder = Folder(spark, self.path)
        return folder.child(_CHANGES) if folder.has(_CHANGES) else self.path

    def messages(self, spark: SparkSession, batches: range | None = None) -> DataFrame:
        """Return the latest version of each unexpired message, optionally filtered by batch."""
        published = spark.read.schema(f"{MESSAGE_SCHEMA}, {BATCH} bigint").parquet(
            self.path
        )
        if batches is not None:
            published = published.filter(_in_batch_range(batches))
        generation, compacted_batches = self._newest_generation(spark)
        if not compacted_batches:
            return published.select(*_MESSAGE_COLUMNS)
        retained = self._retained(spark, generation, compacted_batches).all_rows()
        uncompacted = published.filter(~_in_batch_range(compacted_batches)).select(
            *_MESSAGE_COLUMNS
        )
        return retained.join(uncompacted, list(MESSAGE_KEY), "left_anti").union(
            uncompacted
        )

    def batches(self, spark: SparkSession) -> range:
        """Return the range of batch IDs. The directory must contain only :meth:`publish` output."""
        table = self.table(spark)
        if {name.partition("=")[0] for name in table.folder.matching("[^_.]*")} != {
            BATCH
        }:
            raise ValueError(f"{self.path} does not consist of published batches")
        return range(min([0, *table.batches()]), table.next_batch())

    def table(self, spark: SparkSession) -> BatchTable:
        """The published batches."""
        return BatchTable(spark, self.path, TOPIC_SCHEMA, MESSAGE_KEY)

    def allow_corrections(self, spark: SparkSession) -> None:
        """Enable the changelog. Must be called before the topic is first written or read."""
        Folder(spark, self.path).create(_CHANGES)

    def publish(
        self, messages: DataFrame, batch: int, existing: DataFrame | None = None
    ) -> None:
        """Append a batch of messages idempotently.

        ``existing`` holds the key and ``batch`` of previously published messages. A new message
        with a matching key replaces the existing one.
        """
        spark = messages.sparkSession
        table = self.table(spark)
        changelog_path = self.stream_path(spark)
        if existing is None:
            changes = messages.withColumn("replaces", lit(None).cast("long"))
        else:
            existing_batches = existing.select(
                *MESSAGE_KEY, col(BATCH).alias("replaces")
            )
            changes = messages.join(existing_batches, list(MESSAGE_KEY), "left")
        revision = when(isnull("replaces"), 0).otherwise(abs(batch)).cast("long")
        changes = changes.withColumn("revision", revision)
        if changelog_path != self.path:
            changelog = BatchTable(
                spark, changelog_path, f"{TOPIC_SCHEMA}, replaces bigint"
            )
            changelog.append(changes, batch)
            changes = changelog.batch_rows(batch)
        elif existing is not None:
            raise ValueError(f"{self.path} was not set up for corrections")
        if existing is not None:
            corrections = changes.filter(~is_original_message())
            table.retract(
                corrections.select(*MESSAGE_KEY, col("replaces").alias(BATCH)), batch
            )
        table.append(changes, batch)

    def retain(self, messages: DataFrame, batches: range) -> None:
        """Compact the retained ``messages`` into a few files that supersede ``batches``.

        The files form a new generation, which becomes visible to :meth:`messages` atomically.
        Superseded batches and generations are left in place, since a stream may be reading them.
        """
        spark = messages.sparkSession
        generation = self._newest_generation(spark)[0] + 1
        self._retained(spark, generation, batches).append(
            messages.hint("rebalance"), batches.stop
        )

    def _newest_generation(self, spark: SparkSession) -> tuple[int, range]:
        """Parse the latest generation's number and batch range from its path."""
        paths = Folder(spark, self.path).matching(f"{_RETAINED}/*/from=*/{BATCH}=*")
        generations = (tuple(map(int, re.findall(r"-?\d+", path))) for path in paths)
        generation, start_batch, end_batch = max(generations, default=(-1, 0, 0))
        return generation, range(start_batch, end_batch)

    def _retained(
        self, spark: SparkSession, generation: int, batches: range
    ) -> BatchTable:
        path = f"{self.path}/{_RETAINED}/{generation}/from={batches.start}"
        return BatchTable(spark, path, MESSAGE_SCHEMA)


def _in_batch_range(batches: range) -> Column:
    return col(BATCH).between(batches.start, batches.stop - 1)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyless messages with at-least-once publishing.

    Requires Spark's ``spark-sql-kafka-0-10`` connector, to which ``options`` are forwarded.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options.

        New queries default to the latest offsets; restarted queries resume from their checkpoint.
        """
        subscription = {"subscribe": self.name, "startingOffsets": "latest"}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options, forwarding only the ``kafka.*`` client options."""
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }

    def read_stream(
        self,
        spark: SparkSession,
        files_per_batch: int | None = None,
        corrections: bool = False,
        with_files: bool = False,
    ) -> DataFrame:
        """Stream new messages from the topic.

        The file and correction arguments are ignored; limit batches with ``maxOffsetsPerTrigger``.
        """
        reader = spark.readStream.format("kafka").options(**self.reader_options())
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame, batch: int) -> None:
        """Publish each payload as the value of a Kafka record."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()


@dataclass(frozen=True)
class ConsoleTopic:
    """A debugging sink that prints the first messages of each batch without truncation."""

    printed_rows: int = 20

    def publish(
        self, messages: DataFrame, batch: int, existing: DataFrame | None = None
    ) -> None:
        """Print the batch ID and its first payloads, including corrections."""
        messages.select(col("payload").alias(f"batch {batch}")).show(
            self.printed_rows, False
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the topic schema."""
    return records.select(
        col("partition").cast("long").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("arrived_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
        lit(None).cast("long").alias("revision"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless Kafka records."""
    return messages.select(col("payload").alias("value"))


def resolve_topic(location: str) -> FolderTopic | KafkaTopic | ConsoleTopic:
    """Resolve ``kafka://host:port/name?option=value``, ``console`` or a directory to a topic."""
    if location == CONSOLE:
        return ConsoleTopic()
    parts = urlsplit(str(location))
    if parts.scheme == "kafka":
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(str(location))
