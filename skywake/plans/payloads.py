"""Decode, validate, profile and encode topic messages."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    inline,
    json_object_keys,
    lit,
    map_entries,
    pmod,
    posexplode_outer,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skywake.functions import json_tokens
from skywake.functions.clock import batch_no
from skywake.operators.pagerank import pagerank
from skywake.operators.skew import lookup_join, repartition_small_scan
from skywake.sources import messages
from skywake.sources.messages import (
    POSITION_FORMAT,
    TOPIC_FORMATS,
    NEIGHBOUR_FORMAT,
    MessageFormat,
    decode,
)
from skywake.sources.tables import MESSAGE_KEY, read_table
from skywake.sources.topics import FolderTopic
from skywake.sources.workspace import (
    checkpoint_reliably,
    new_run_folder,
    materialize_to_parquet,
)

logger = logging.getLogger(__name__)

REPUBLISHED_PARTITIONS = 8


def _read_topic(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, sf_dir, name), *MESSAGE_KEY)


def _read_neighbour_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return messages.accepted(
        decode(_read_topic(spark, sf_dir, "neighbour_messages"), NEIGHBOUR_FORMAT)
    )


def decode_permissive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every position message, keeping whichever fields can be parsed.

    A field of the wrong type becomes null without affecting the others. If the payload is not a
    single complete JSON object, all fields are null.
    """
    decoded = decode(_read_topic(spark, sf_dir, "position_messages"), POSITION_FORMAT)
    return decoded.select(*MESSAGE_KEY, *POSITION_FORMAT.columns)


def decode_valid_batches(
    topic: DataFrame, output_path: str, stop_at_invalid: bool = False
) -> DataFrame:
    """Write neighbour events from fully valid 5-second batches and return per-batch validation results.

    With ``stop_at_invalid``, any invalid message raises an error before output is written. The
    error identifies the first invalid message in the earliest failed batch.
    """
    decoded = (
        decode(topic, NEIGHBOUR_FORMAT)
        .withColumn("batch_no", batch_no())
        .drop("payload")
    )
    decoded = checkpoint_reliably(decoded)
    is_invalid = col("reason").isNotNull()
    first_invalid_key = F.min(when(is_invalid, struct(*MESSAGE_KEY)))
    batch_results = checkpoint_reliably(
        decoded.groupBy("batch_no").agg(
            count("*").alias("messages"),
            count_if(is_invalid).alias("invalid_messages"),
            first_invalid_key.isNull().alias("passed"),
            first_invalid_key["topic_partition"].alias("bad_partition"),
            first_invalid_key["topic_offset"].alias("bad_offset"),
        )
    )
    if stop_at_invalid:
        first_failed_batch = (
            batch_results.filter(~col("passed")).agg(F.min("batch_no")).first()[0]
        )
        messages.require_valid(decoded.filter(col("batch_no") == first_failed_batch))
    valid_batches = batch_results.filter("passed").select("batch_no")
    valid = lookup_join(decoded, valid_batches, ["batch_no"], "inner")
    materialize_to_parquet(
        messages.accepted(valid).withColumn(
            "nearest_planes", messages.distinct_neighbours()
        ),
        output_path,
    )
    return batch_results


def decode_strict_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strictly decode neighbour messages and report each batch's status and first invalid message."""
    topic = _read_topic(spark, sf_dir, "neighbour_messages")
    return decode_valid_batches(topic, new_run_folder(spark, "strictly-decoded"))


@dataclass(frozen=True)
class TopicCounts:
    """Number of messages read, accepted and quarantined for a topic."""

    read: int
    accepted: int
    quarantined: int


def quarantine_invalid_messages(
    topics: Mapping[str, DataFrame], output_path: str
) -> tuple[DataFrame, dict[str, TopicCounts]]:
    """Write invalid messages to one quarantine table, collecting per-topic counts in the same pass."""
    observations = {name: Observation() for name in topics}
    metrics = (
        count("*").alias("read"),
        count_if(col("reason").isNull()).alias("accepted"),
        count("reason").alias("quarantined"),
    )
    invalid_dfs = []
    for name, topic in topics.items():
        decoded = decode(topic, TOPIC_FORMATS[name]).observe(
            observations[name], *metrics
        )
        columns = (
            lit(name).alias("topic"),
            *MESSAGE_KEY,
            "payload",
            "reason",
            "bad_fields",
        )
        invalid_dfs.append(messages.filter_invalid(decoded).select(*columns))
    quarantined = materialize_to_parquet(
        reduce(DataFrame.unionByName, invalid_dfs), output_path
    )
    counts = {
        name: TopicCounts(**observation.get)
        for name, observation in observations.items()
    }
    for name, topic_counts in counts.items():
        logger.info("%s: %s", name, topic_counts)
    return quarantined, counts


def quarantine_bad_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid position and velocity messages and return them with the reason and bad fields."""
    topic_names = "position_messages", "velocity_messages"
    topics = {name: _read_topic(spark, sf_dir, name) for name in topic_names}
    return quarantine_invalid_messages(topics, new_run_folder(spark, "quarantine"))[0]


def decode_neighbour_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the published neighbour lists into one row per distinct entry.

    ``place`` ranks entries by distance, then neighbour id. A message with no neighbours gets a
    single row with ``place`` 0. Invalid messages are dropped.
    """
    events = _read_neighbour_events(spark, sf_dir)
    return events.select("*", posexplode_outer(messages.distinct_neighbours())).select(
        *MESSAGE_KEY,
        zeroifnull(col("pos") + 1).alias("place"),
        "plane_id",
        col("col.plane_id").alias("neighbour_id"),
        "col.distance",
    )


def neighbour_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each plane's weighted PageRank over the published neighbour lists.

    An edge's weight is the number of valid messages from the source plane that list the target
    plane. The scores sum to 1.
    """
    target = explode(array_distinct("nearest_planes.plane_id")).alias("target")
    edges = (
        _read_neighbour_events(spark, sf_dir)
        .select(col("plane_id").alias("source"), target)
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges).toDF("plane_id", "score", "listed_by")


def republish(positions: DataFrame, topic: FolderTopic) -> None:
    """Publish archive rows as position messages, with ``position_id`` as the offset."""
    partition = pmod(xxhash64("position_id"), lit(REPUBLISHED_PARTITIONS))
    keys = partition.alias("topic_partition"), col("position_id").alias("topic_offset")
    encoded = positions.select(*keys, "arrived_at", messages.encode(POSITION_FORMAT))
    topic.publish(encoded, topic.table(positions.sparkSession).next_batch())


def encode_position_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish the archive as JSON messages and return each payload with its round-tripped values."""
    topic = FolderTopic(new_run_folder(spark, "republished"))
    republish(
        repartition_small_scan(
            read_table(spark, sf_dir, "plane_positions"), "position_id"
        ),
        topic,
    )
    return messages.decode_trusted(topic.messages(spark), POSITION_FORMAT).select(
        col("topic_offset").alias("position_id"),
        "payload",
        size(json_object_keys("payload")).alias("field_count"),
        *POSITION_FORMAT.columns,
    )


def profile_fields(topic: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Return the message count and first and last arrival time per top-level field and JSON type.

    Payloads that match ``plain_pattern`` and differ only in their digits are pre-aggregated before
    parsing. Identical lists of fields and types are aggregated again before they are exploded.
    """
    profile_aggs = (
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    arrived_at = col("arrived_at")
    topic = topic.withColumns(
        {"messages": lit(1), "first_seen": arrived_at, "last_seen": arrived_at}
    )
    is_plain = col("payload").rlike(message_format.plain_pattern)
    masked_payload = regexp_replace("payload", r"(?<=[-:. ])\d++", "1")
    normalized_payload = (
        when(is_plain, masked_payload).otherwise(col("payload")).alias("payload")
    )
    payload_stats = topic.groupBy(normalized_payload).agg(*profile_aggs)

    def to_typed_field(entry: Column) -> Column:
        json_type = json_tokens.infer_token_type(entry["value"])
        return struct(entry["key"].alias("name"), json_type.alias("kind"))

    parsed = json_tokens.parse_object(col("payload"), json_tokens.TOKEN_MAP_TYPE)
    payload_schema = transform(reverse(map_entries(parsed)), to_typed_field)
    schema_stats = payload_stats.groupBy(payload_schema.alias("shape")).agg(
        *profile_aggs
    )
    deduplicated_fields = F.filter(
        "shape", lambda field, i: array_position("shape.name", field["name"]) == i + 1
    )
    return (
        schema_stats.select("*", inline(deduplicated_fields))
        .groupBy(
            substr("name", lit(len(json_tokens.TOKEN_MARKER) + 1)).alias("field_name"),
            "kind",
        )
        .agg(*profile_aggs)
    )


def topic_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each of the three topics to detect schema drift.

    Only top-level keys of complete JSON objects count. For duplicate keys, the last value is used.
    """
    profiles = [
        profile_fields(_read_topic(spark, sf_dir, name), message_format).select(
            lit(name).alias("topic"), "*"
        )
        for name, message_format in TOPIC_FORMATS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
