"""A Parquet-backed result store that keeps streaming results exact under unbounded lateness.

Without a lateness bound, state can never be evicted, and a state store would have to hold the full
history, with each hot key in a single task. Results are instead stored as Parquet on shared storage,
sharded by second and group key hash. A batch fully rewrites every shard it touches, so each shard's
current rows live in exactly one batch, tracked by a small index. A batch therefore reads only its
own shards, regardless of the age of the stream, and computes each affected group once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, pmod, struct, xxhash64

from skywake.functions.clock import bucket
from skywake.operators.skew import Transform, make_lookup_join
from skywake.operators.time_ranges import compute_covering_ranges, overlaps_any
from skywake.session import run_concurrently
from skywake.sources.batch_table import BATCH, BatchTable
from skywake.sources.workspace import checkpoint_reliably

_SHARD_KEY = ["second", "shard"]
_NUM_SHARDS = 16


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class BatchChanges:
    """The changes that one batch made to the results.

    Attributes:
        groups: All result rows in the groups affected by the batch.
        changed: The inserted or updated rows in those groups.
        replaced: The superseded rows, each with the ``batch`` that produced it. None if the
            batch touched no previously stored shard.
    """

    groups: DataFrame
    changed: DataFrame
    replaced: DataFrame | None


class ResultStore:
    """Stores a job's result rows under its checkpoint directory.

    Args:
        group: Grouping columns. Each result row must depend only on the rows of one group.
        time_ms: A timestamp that is the same for all rows in a group.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        group: Sequence[str],
        time_ms: Column,
    ) -> None:
        self.spark = spark
        self.path = f"{checkpoint}/journal"
        self.group = list(group)
        self.cell = dict(
            zip(_SHARD_KEY, [bucket(time_ms), pmod(xxhash64(*group), lit(_NUM_SHARDS))])
        )
        schema = "second bigint, shard bigint, holder bigint"
        self.index = BatchTable(
            spark, f"{self.path}/seconds", schema, _SHARD_KEY, sort_by="second"
        )

    def revise(
        self,
        rows: DataFrame,
        batch_id: int,
        write_changes: Callable[[BatchChanges, int], None],
        compute: Transform = _identity,
        combine: Transform = _identity,
    ) -> None:
        """Recompute the groups affected by a batch and pass the changes to ``write_changes``.

        ``compute`` takes complete groups and must return distinct rows that retain the input columns.
        If a group spans several batches, ``combine`` first merges its rows as if they had arrived
        in one. ``rows`` is read several times, so it should be checkpointed.
        """
        batch_id_col = lit(batch_id).cast("long")
        stored_rows = self._stored_cells(rows, batch_id) if batch_id > 0 else None
        if stored_rows is None:
            new_results = compute(rows)
            entries = new_results.withColumns(
                {"since": batch_id_col, "touched": lit(True)}
            )
        else:
            old_results = stored_rows.filter("touched")
            new_results = compute(
                combine(old_results.select(*rows.columns).unionByName(rows))
            )
            row_struct = struct(*new_results.columns).alias("row")
            versioned_rows = new_results.select(row_struct).join(
                old_results.select(row_struct, "since"), "row", "left"
            )
            entries = versioned_rows.select(
                "row.*", coalesce("since", batch_id_col).alias("since")
            )
            entries = entries.withColumn("touched", lit(True))
            entries = entries.unionByName(stored_rows.filter("NOT touched"))

        entries = entries.withColumns(self.cell)
        schema = entries.schema.toDDL()
        table = BatchTable(self.spark, f"{self.path}/rows", schema, sort_by="second")
        table.append(entries, batch_id)
        written_rows = table.batch_rows(batch_id)
        group_rows = written_rows.filter("touched").select(*new_results.columns)
        changed = written_rows.filter(col("since") == batch_id).select(
            *new_results.columns
        )
        replaced = None
        if stored_rows is not None:
            stale_rows = old_results.select(row_struct, "since").join(
                group_rows.select(row_struct), "row", "left_anti"
            )
            replaced = stale_rows.select("row.*", col("since").alias(BATCH))
        index_updates = (
            written_rows.select(*_SHARD_KEY)
            .distinct()
            .withColumn("holder", batch_id_col)
        )
        run_concurrently(
            self.spark,
            lambda: self.index.upsert(index_updates, batch_id),
            lambda: write_changes(
                BatchChanges(group_rows, changed, replaced), batch_id
            ),
        )

    def _stored_cells(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """Read the stored shards for ``rows``, if any; ``touched`` flags the groups in ``rows``."""
        groups = rows.select(*self.group).withColumns(self.cell)
        second = col("second")
        time_filter = overlaps_any(
            compute_covering_ranges(groups, second, second, 1), second, second
        )
        index = self.index.latest_rows(time_filter, before=batch_id)
        group_locations = checkpoint_reliably(groups.distinct().join(index, _SHARD_KEY))
        owner_batch_ids = group_locations.select("holder").distinct().collect()
        if not owner_batch_ids:
            return None
        batch_paths = [
            f"{self.path}/rows/{BATCH}={owner_batch_id}"
            for (owner_batch_id,) in owner_batch_ids
        ]
        candidate_rows = self.spark.read.option(
            "basePath", f"{self.path}/rows"
        ).parquet(*batch_paths)
        candidate_rows = candidate_rows.filter(time_filter).withColumn(
            "holder", col(BATCH).cast("long")
        )
        join_locations = make_lookup_join(group_locations)
        location_cols = [*_SHARD_KEY, "holder"]
        current_rows = join_locations(candidate_rows, location_cols, "left_semi").drop(
            *location_cols, BATCH
        )
        flagged_rows = join_locations(current_rows, self.group).withColumn(
            "touched", isnotnull("holder")
        )
        return checkpoint_reliably(flagged_rows.drop(*location_cols))
