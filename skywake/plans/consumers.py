"""Consumer lag reporting and backlog processing for the neighbour topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from skywake.operators.skew import explode_salts, lookup_join, repartition_small_scan
from skywake.sources.batch_table import BatchTable
from skywake.sources.geocoder import STUB_GEOCODING_SERVICE, GeocodingService
from skywake.sources.messages import NEIGHBOUR_FORMAT, accepted, decode, filter_invalid
from skywake.sources.tables import MESSAGE_KEY, SCHEMAS, read_table
from skywake.sources.workspace import checkpoint_reliably, new_run_folder
from skywake.streaming.address_job import addressed_table, with_address
from skywake.streaming.commit_log import ADDRESS_CONSUMER_GROUP
from skywake.streaming.runner import quarantine_table

_CONSUMER_KEY = ("consumer_group", "topic_partition")
_REPORT_SHARDS = 16


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if it rewinds the offset."""
    latest_commit = F.max(struct("committed_at", "next_offset")).alias("last")
    return (
        commits.groupBy(*_CONSUMER_KEY)
        .agg(latest_commit)
        .select(*_CONSUMER_KEY, "last.*")
    )


def _get_end_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("end_offset")
    )


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pending messages per consumer group and partition.

    Offset gaps are not counted. A group without a commit would start at the end offset, so its lag
    is zero.
    """
    messages = read_table(spark, sf_dir, "neighbour_messages")
    return build_lag_report(messages, read_table(spark, sf_dir, "offset_commits"))


def build_lag_report(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute :func:`consumer_lag` for any messages and commits, such as those of a running job."""
    commits = get_latest_commits(commits).withColumnRenamed(
        "next_offset", "committed_offset"
    )
    commits = checkpoint_reliably(commits)
    backlog = (
        lookup_join(messages, commits, ["topic_partition"], "inner")
        .filter(col("topic_offset") >= col("committed_offset"))
        .groupBy(*_CONSUMER_KEY)
        .agg(
            count("*").alias("pending"), F.min("arrived_at").alias("oldest_pending_at")
        )
    )
    # The report has one row per group and partition; shard the groups to parallelise the cross join.
    num_shards = lit(_REPORT_SHARDS)
    groups = commits.select("consumer_group").distinct()
    groups = groups.withColumn("shard", pmod(xxhash64("consumer_group"), num_shards))
    return (
        groups.join(
            _get_end_offsets(messages).withColumn("shard", explode_salts(num_shards)),
            "shard",
        )
        .join(commits, list(_CONSUMER_KEY), "left")
        .join(backlog, list(_CONSUMER_KEY), "left")
        .fillna(0, ["pending"])
        .select(
            *_CONSUMER_KEY,
            "committed_offset",
            "end_offset",
            "pending",
            "oldest_pending_at",
        )
    )


class AddressConsumer:
    """Address enrichment job that resumes from a consumer group's committed offsets.

    Each run records its offset ranges, writes the events in them, and only then commits. An
    interrupted run is retried with the same ranges even if new messages have arrived, so each
    message is written exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group: str = ADDRESS_CONSUMER_GROUP,
        geocoder: GeocodingService = STUB_GEOCODING_SERVICE,
    ) -> None:
        commit_schema = SCHEMAS["offset_commits"]
        self.ranges = BatchTable(
            spark, f"{path}/ranges", f"{commit_schema}, end_offset bigint"
        )
        self.events = addressed_table(spark, f"{path}/events")
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")
        self.commits = BatchTable(spark, f"{path}/commits", commit_schema)
        self.group = group
        self.geocoder = geocoder

    def catch_up(self, messages: DataFrame, commits: DataFrame) -> None:
        """Enrich pending messages, resuming from ``commits`` and this consumer's own commits.

        A partition without a commit starts at its end offset.
        """
        batch_id = self.commits.next_batch()
        self.ranges.append(self._due_ranges(messages, commits), batch_id)
        ranges = self.ranges.batch_rows(batch_id)
        offset = col("topic_offset")
        in_range = (offset >= col("next_offset")) & (offset < col("end_offset"))
        pending = lookup_join(messages, ranges, ["topic_partition"], "inner").filter(
            in_range
        )
        decoded = checkpoint_reliably(
            decode(pending.select(*messages.columns), NEIGHBOUR_FORMAT)
        )
        self.quarantine.append(filter_invalid(decoded), batch_id)
        events = accepted(decoded).withColumn("revision", lit(batch_id).cast("long"))
        self.events.append(with_address(events, self.geocoder), batch_id)

        # The new commit must sort last even if the previous committer's clock was ahead.
        min_commit_time = timestamp_micros(unix_micros("committed_at") + 1)
        commit_columns = {
            "next_offset": greatest("next_offset", "end_offset"),
            "committed_at": greatest(current_timestamp(), min_commit_time),
        }
        self.commits.append(ranges.withColumns(commit_columns), batch_id)

    def _due_ranges(self, messages: DataFrame, commits: DataFrame) -> DataFrame:
        all_commits = commits.unionByName(self.commits.all_rows())
        latest_commits = get_latest_commits(
            all_commits.filter(col("consumer_group") == self.group)
        )
        ranges = _get_end_offsets(messages).join(
            latest_commits, "topic_partition", "left"
        )
        start_offset = coalesce("next_offset", "end_offset")
        return ranges.withColumns(
            {"consumer_group": lit(self.group), "next_offset": start_offset}
        )


def address_enricher_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume the address job from its committed offsets and return the newly enriched messages."""
    consumer = AddressConsumer(spark, new_run_folder(spark, "address-consumer"))
    messages = repartition_small_scan(
        read_table(spark, sf_dir, "neighbour_messages"), *MESSAGE_KEY
    )
    consumer.catch_up(messages, read_table(spark, sf_dir, "offset_commits"))
    return consumer.events.latest_rows().select(
        *MESSAGE_KEY, "plane_id", "event_ms", "address"
    )
