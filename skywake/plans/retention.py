"""Retention for topic folders: expire old messages that every consumer has processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, unix_micros

from skywake.functions.clock import DAY_MS
from skywake.operators.skew import lookup_join
from skywake.plans.consumers import get_latest_commits
from skywake.sources.tables import MESSAGE_KEY, read_table
from skywake.sources.topics import FolderTopic
from skywake.sources.workspace import checkpoint_reliably, new_run_folder


def expire_messages(
    topic: FolderTopic, commits: DataFrame, retention_ms: int = DAY_MS
) -> DataFrame:
    """Delete a topic's expired messages and compact the rest into a few files.

    A message is retained if a consumer group with a commit in its partition has yet to process it,
    if it arrived within ``retention_ms`` of the topic's latest message, or if it is the last in its
    partition, which preserves the end offset. Consumer lag reports are therefore unaffected.
    The cutoff does not depend on wall-clock time, so the operation is idempotent.

    Returns the ``kept`` and ``expired`` counts per ``topic_partition``.
    """
    spark = commits.sparkSession
    arrival_us = unix_micros("arrived_at")
    batches = topic.batches(spark)
    messages = topic.messages(spark, batches)
    commits_by_partition = get_latest_commits(commits).groupBy("topic_partition")
    partition_stats = checkpoint_reliably(
        messages.groupBy("topic_partition")
        .agg(F.max("topic_offset").alias("last"), F.max(arrival_us).alias("newest"))
        .join(
            commits_by_partition.agg(F.min("next_offset").alias("slowest")),
            "topic_partition",
            "left",
        )
    )
    latest_arrival_us = partition_stats.agg(F.max("newest")).first()[0] or 0
    cutoff_offsets = partition_stats.select(
        "topic_partition", least("last", "slowest").alias("needed_from")
    )
    is_recent = arrival_us >= latest_arrival_us - 1000 * retention_ms
    is_retained = is_recent | (col("topic_offset") >= col("needed_from"))

    with_cutoffs = lookup_join(messages, cutoff_offsets, ["topic_partition"])
    counts = count_if(is_retained).alias("kept"), count_if(~is_retained).alias(
        "expired"
    )
    report = checkpoint_reliably(with_cutoffs.groupBy("topic_partition").agg(*counts))
    topic.retain(with_cutoffs.filter(is_retained), batches)
    return report


def topic_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the neighbour messages left in a topic folder after applying one-day retention."""
    topic = FolderTopic(new_run_folder(spark, "neighbour-topic"))
    num_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    messages = read_table(spark, sf_dir, "neighbour_messages")
    topic.publish(messages.repartition(num_files, *MESSAGE_KEY), batch=0)
    expire_messages(topic, read_table(spark, sf_dir, "offset_commits"))
    return topic.messages(spark)
