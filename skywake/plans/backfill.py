"""Backfill the enriched history from the archive and upsert late-arriving events."""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    isnull,
    lit,
    try_add,
    when,
    zeroifnull,
)

from skywake.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    arrival_ms,
    bucket,
    ms_to_utc_date,
)
from skywake.operators.enrich import NEIGHBOUR_COUNT, enriched
from skywake.operators.skew import fits_broadcast, lookup_join, salted_join
from skywake.session import run_concurrently
from skywake.sources.batch_table import BATCH, BatchTable
from skywake.sources.messages import NEIGHBOUR_FORMAT
from skywake.sources.tables import EVENT_COLUMNS, SCHEMAS, is_valid_event, read_table
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

LATE_AFTER_MS = MINUTE_MS
_REPORT_COLUMNS = ("position_id", *EVENT_COLUMNS)
_EPOCH = date(1970, 1, 1)


class EnrichedHistory:
    """Archived events with all three enrichments, partitioned by UTC event date.

    A backfill appends a batch that supersedes entire date partitions. A merge appends a batch that
    supersedes only the rows in the affected buckets. Batches are committed atomically, so an
    interrupted run is safe to retry. ``merge_action`` records the action of the last merge that
    affected a row and defaults to ``kept``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width_ms: int = SECOND_MS,
        k: int = NEIGHBOUR_COUNT,
    ) -> None:
        if not 0 < width_ms <= DAY_MS:
            raise ValueError(
                f"a bucket must be from a millisecond to a day wide: {width_ms}"
            )

        def create_partitioned_table(
            name: str, schema: str, rebalance: bool = True
        ) -> BatchTable:
            table_schema = f"{schema}, event_date date"
            return BatchTable(
                spark,
                f"{path}/{name}",
                table_schema,
                partition_by="event_date",
                rebalance=rebalance,
            )

        extra_fields = "address string, merge_action string"
        schema = f"position_id bigint, {NEIGHBOUR_FORMAT.schema}, {extra_fields}"
        self.events = create_partitioned_table("events", schema, rebalance=False)
        # ``backfills`` is the number of backfills committed before a merge.
        merge_schema = f"{schema}, event_date date, backfills bigint"
        self.merges = BatchTable(spark, f"{path}/merges", merge_schema, ["position_id"])
        self.quarantine = create_partitioned_table(
            "quarantine", SCHEMAS["plane_positions"]
        )
        self.width_ms = width_ms
        self.k = k

    def read(self) -> DataFrame:
        """Return the current snapshot of the enriched events."""
        backfilled = self.events.latest_partitions()
        if not self.merges.has_batch(0):
            return backfilled.drop(BATCH)
        merged = self.merges.latest_rows()
        unmerged = _drop_superseded_rows(
            backfilled, merged.select("position_id", "backfills")
        ).drop(BATCH)
        latest_batches = {
            day or "": batch for day, batch in self.events.partition_batches().items()
        }
        date_key = coalesce(col("event_date").cast("string"), lit(""))
        backfill_batch = from_json(lit(json.dumps(latest_batches)), "map<string, int>")[
            date_key
        ]
        current_merged = merged.filter(
            coalesce(backfill_batch, lit(-1)) < col("backfills")
        )
        return unmerged.unionByName(current_merged.drop("backfills"))

    def backfill(self, positions: DataFrame, dates: Sequence[date] = ()) -> None:
        """Enrich valid archive rows and quarantine invalid ones.

        If ``dates`` is given, only those partitions are recomputed and replaced.
        """
        positions = positions.withColumn("event_date", ms_to_utc_date("event_ms"))
        date_filter = _matches_event_dates(dates) if dates else lit(True)
        if dates:
            # A bucket can span midnight, so include its events from adjacent dates.
            margin_ms = 2 * self.width_ms
            starts = [(day - _EPOCH).days * DAY_MS for day in dates]
            range_filters = [
                col("event_ms").between(s - margin_ms, s + DAY_MS + margin_ms)
                for s in starts
            ]
            positions = positions.filter(reduce(operator.or_, range_filters))

        def write_quarantine() -> None:
            invalid_rows = positions.filter(
                date_filter & ~is_valid_event().eqNullSafe(True)
            )
            self.quarantine.append(invalid_rows, self.quarantine.next_batch(), dates)

        def write_events() -> None:
            events = positions.filter(is_valid_event()).select(
                *_REPORT_COLUMNS, "event_date"
            )
            enriched_events = enriched(
                events, self.width_ms, self.k, period="event_date"
            )
            enriched_events = enriched_events.withColumn("merge_action", lit("kept"))
            self.events.append(
                enriched_events.filter(date_filter), self.events.next_batch(), dates
            )

        run_concurrently(positions.sparkSession, write_quarantine, write_events)

    def merge(self, positions: DataFrame) -> None:
        """Upsert events by ``position_id``, recomputing only the affected buckets.

        The merge is idempotent: events already stored with the same values are ignored, so
        repeating it writes nothing.
        """
        target = self.read()
        bucket_id = bucket(width_ms=self.width_ms)
        source = checkpoint_reliably(
            positions.filter(is_valid_event()).select(*_REPORT_COLUMNS)
        )
        source_ids = source.select("position_id")
        # IDs are assigned in arrival order, so filtering on the ID range prunes most of the scan.
        min_id, max_id = source_ids.agg(
            F.min("position_id"), F.max("position_id")
        ).first()
        candidates = target.filter(col("position_id").between(min_id, max_id)).select(
            *_REPORT_COLUMNS
        )
        matched = checkpoint_reliably(
            lookup_join(candidates, source_ids, ["position_id"], "inner")
        )
        upserts = checkpoint_reliably(
            source.join(matched, list(_REPORT_COLUMNS), "left_anti")
        )
        if upserts.isEmpty():
            return

        # Correcting an event's time also affects its previous bucket.
        changed = upserts.unionByName(matched.join(upserts, "position_id", "left_semi"))
        affected_buckets = checkpoint_reliably(
            changed.select(bucket_id.alias("bucket")).distinct()
        )
        pruned = target.filter(
            _matches_event_dates(self._dates_of(affected_buckets))
        ).withColumn("bucket", bucket_id)
        rows_to_refresh = lookup_join(
            pruned, affected_buckets, ["bucket"], "inner"
        ).select(*_REPORT_COLUMNS)
        rows_to_refresh = lookup_join(
            rows_to_refresh, upserts.select("position_id"), ["position_id"], "left_anti"
        )
        affected_events = checkpoint_reliably(
            rows_to_refresh.withColumn("merge_action", lit("refreshed"))
            .unionByName(upserts.withColumn("merge_action", lit("inserted")))
            .withColumn("event_date", ms_to_utc_date("event_ms"))
        )
        backfill_count = lit(self.events.next_batch()).cast("long")
        enriched_events = enriched(
            affected_events, self.width_ms, self.k, period="event_date"
        )
        self.merges.upsert(
            enriched_events.withColumn("backfills", backfill_count),
            self.merges.next_batch(),
        )

    def _dates_of(self, buckets: DataFrame) -> list[date | None]:
        """Return the distinct start and end dates of the buckets, with None for out-of-range times."""
        bucket_id = col("bucket")
        max_offset_ms = self.width_ms - 1
        # Bucket IDs truncate toward zero, so a bucket extends away from the epoch from ID * width.
        offsets = when(bucket_id <= 0, -max_offset_ms).otherwise(0), when(
            bucket_id >= 0, max_offset_ms
        ).otherwise(0)
        bounds = array(
            *(
                ms_to_utc_date(try_add(bucket_id * self.width_ms, offset))
                for offset in offsets
            )
        )
        return [day for (day,) in buckets.select(explode(bounds)).distinct().collect()]


def _drop_superseded_rows(backfilled: DataFrame, merged_ids: DataFrame) -> DataFrame:
    """Drop backfilled rows whose ``position_id`` was written by a later merge.

    In dense traffic, a few late events refresh most rows, leaving too many IDs to broadcast. Since
    merges replace whole buckets, a narrow join on the IDs identifies fully superseded seconds. Full
    rows are then shuffled only for partially superseded seconds.
    """
    is_current = zeroifnull("backfills") <= col(BATCH)
    columns = backfilled.columns
    if fits_broadcast(merged_ids):
        joined = backfilled.join(broadcast(merged_ids), "position_id", "left")
        return joined.filter(is_current).select(columns)

    def flag_current_rows(df: DataFrame) -> DataFrame:
        return salted_join(df, merged_ids, ["position_id"], "left").withColumn(
            "stays", is_current
        )

    bucketed = backfilled.withColumn("second", bucket())
    per_second = flag_current_rows(
        bucketed.select("position_id", "second", BATCH)
    ).groupBy("second")
    per_second = per_second.agg(
        bool_and("stays").alias("whole"), bool_or("stays").alias("in_part")
    )
    affected_seconds = checkpoint_reliably(
        per_second.filter(~col("whole")).drop("whole")
    )
    if not fits_broadcast(affected_seconds):
        return flag_current_rows(backfilled).filter("stays").select(columns)
    joined = bucketed.join(broadcast(affected_seconds), "second", "left")
    unaffected = joined.filter(isnull("in_part")).select(columns)
    if affected_seconds.filter("in_part").isEmpty():
        return unaffected
    return unaffected.unionByName(
        flag_current_rows(joined.filter("in_part")).filter("stays").select(columns)
    )


def _matches_event_dates(dates: Sequence[date | None]) -> Column:
    in_dates = col("event_date").isin([day for day in dates if day])
    return in_dates | col("event_date").isNull() if None in dates else in_dates


def enrichment_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every archived event with velocity statistics, its five nearest planes and an address.

    Invalid rows are quarantined. The result is read back from the history table.
    """
    history = EnrichedHistory(spark, new_run_folder(spark, "history"))
    history.backfill(read_table(spark, sf_dir, "plane_positions"))
    return history.read().drop("merge_action", "event_date")


def late_event_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the enriched history after upserting events that arrived over a minute late.

    All metrics match those of a full load. ``merge_action`` is ``inserted`` for a late event,
    ``refreshed`` for other events in the same second, and ``kept`` for the rest.
    """
    positions = read_table(spark, sf_dir, "plane_positions")
    is_late = (col("event_ms") < arrival_ms() - LATE_AFTER_MS).eqNullSafe(True)
    history = EnrichedHistory(spark, new_run_folder(spark, "history"))
    history.backfill(positions.filter(~is_late))
    history.merge(positions.filter(is_late))
    metric_columns = "avg_velocity", "max_velocity", "min_velocity", "nearest_planes"
    return history.read().select("position_id", *metric_columns, "merge_action")
