"""Track the offsets that a streaming job commits for its consumer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    lit,
)

from skywake.functions.clock import batch_no
from skywake.sources.batch_table import BatchTable
from skywake.sources.tables import SCHEMAS

ADDRESS_CONSUMER_GROUP = "address_enricher"
_DELIVERY_KEY = ("consumer_group", "batch_no", "topic_partition")
_SCHEMA = (
    f"{SCHEMAS['offset_commits']}, batch_no bigint, from_offset bigint, end_offset bigint, "
    "written bigint, set_aside bigint"
)


class CommitLog:
    """A Parquet log with the ``offset_commits`` columns, used for lag reporting and recovery.

    Each micro-batch appends one row per topic partition and 5-second arrival window that it reads.
    """

    def __init__(
        self, spark: SparkSession, path: str, group: str = ADDRESS_CONSUMER_GROUP
    ) -> None:
        self.group = group
        self.table = BatchTable(
            spark, path, _SCHEMA, ["topic_partition"], version="next_offset"
        )

    def commit(self, decoded: DataFrame, batch_id: int) -> None:
        """Commit a batch's offsets idempotently. Call this after the batch's output is written."""
        batch_stats = decoded.groupBy(
            batch_no().alias("batch_no"), "topic_partition"
        ).agg(
            F.min("topic_offset").alias("from_offset"),
            (F.max("topic_offset") + 1).alias("end_offset"),
            count_if(isnull("reason")).alias("written"),
            count("reason").alias("set_aside"),
        )
        previous_commits = self.table.latest_rows(before=batch_id).groupBy(
            "topic_partition"
        )
        committed_offsets = previous_commits.agg(F.max("next_offset").alias("reached"))
        running_max_offset = F.max("end_offset").over(
            Window.partitionBy("topic_partition").orderBy("batch_no")
        )
        commit_columns = {
            "consumer_group": lit(self.group),
            "next_offset": greatest(running_max_offset, "reached"),
            "committed_at": current_timestamp(),
        }
        commits = batch_stats.join(
            committed_offsets, "topic_partition", "left"
        ).withColumns(commit_columns)
        self.table.upsert(commits, batch_id)

    def deliveries(self) -> DataFrame:
        """Aggregate commits by arrival window and partition, across micro-batch boundaries."""
        commits = self.table.all_rows().groupBy(*_DELIVERY_KEY)
        commits = commits.agg(
            F.min("from_offset").alias("from_offset"),
            F.max("end_offset").alias("next_offset"),
            *(F.sum(name).alias(name) for name in ("written", "set_aside")),
        )
        partition_window = Window.partitionBy(
            "consumer_group", "topic_partition"
        ).orderBy("batch_no")
        return commits.withColumn(
            "next_offset", F.max("next_offset").over(partition_window)
        )
