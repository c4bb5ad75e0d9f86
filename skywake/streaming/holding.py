"""Buffer rows until their window closes, so that each is published exactly once.

Spark's built-in watermark tracks the newest row across all partitions and silently drops late rows.
Limiting the batch size can therefore lose events: it only takes one partition's file being read
before an older file from another. The watermark here never passes the *frontier*, the earliest
arrival time that may still be read, and late rows are returned to the job instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from skywake.functions.clock import MINUTE_MS, arrival_ms
from skywake.sources.batch_table import BATCH, BatchTable
from skywake.sources.folders import Folder
from skywake.sources.topics import (
    SOURCE_FILE_COLUMN,
    KafkaTopic,
    get_earliest_unread_arrival,
    resolve_topic,
)
from skywake.streaming.runner import Locations, Pace

WINDOW_CLOSE_COLUMN = "closes_ms"
# An idle partition that lags this far behind the others no longer holds back the watermark.
IDLE_TIMEOUT_MS = MINUTE_MS
_BEGINNING, _END = -(2**63), 2**63 - 1


class WindowBuffer:
    """Buffers the rows of a job's open windows under its checkpoint directory.

    Each batch calls :meth:`watch` and then :meth:`release`. Both persist their state per batch, so
    a replayed batch produces the same result.
    """

    def __init__(
        self, spark: SparkSession, at: Locations, pace: Pace, delay_ms: int = 0
    ) -> None:
        self.spark = spark
        self.source = resolve_topic(at.source)
        self.pace = pace
        self.delay_ms = delay_ms
        self.folder = Folder(spark, f"{at.checkpoint}/holding")
        self._rows: BatchTable | None = None

    def watch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compute and persist the frontier from all rows in a batch, including invalid ones.

        With a file limit per batch, the frontier is the earliest arrival time in the unread files.
        While more input is expected, it is capped at the slowest partition's latest arrival time.
        It is unbounded once a drain has read all input.
        """

        def compute_frontier(prev_state: dict) -> dict:
            read_files, last_arrivals, upper_bounds = (
                prev_state.get("read", {}),
                prev_state.get("heard", {}),
                [_END],
            )
            if self.pace.files_per_batch and SOURCE_FILE_COLUMN in batch_df.columns:
                read_files |= dict(
                    batch_df.select(f"{SOURCE_FILE_COLUMN}.*").distinct().collect()
                )
                max_mtime = max(read_files.values(), default=0)
                read_files = {
                    file: mtime
                    for file, mtime in read_files.items()
                    if mtime == max_mtime
                }
                path = self.source.stream_path(self.spark)
                upper_bounds.append(
                    get_earliest_unread_arrival(self.spark, path, max_mtime, read_files)
                )
            if self._expects_more():
                partition = (
                    "topic_partition"
                    if "topic_partition" in batch_df.columns
                    else lit(0)
                )
                batch_arrivals = (
                    batch_df.groupBy(concat(partition))
                    .agg(F.max(arrival_ms()))
                    .collect()
                )
                max_arrival_ms = max(
                    [*last_arrivals.values(), *(ms for _, ms in batch_arrivals)],
                    default=0,
                )
                last_arrivals = {
                    name: ms
                    for name, ms in last_arrivals.items()
                    if ms > max_arrival_ms - IDLE_TIMEOUT_MS
                }
                last_arrivals.update(batch_arrivals)
                upper_bounds.append(min(last_arrivals.values(), default=_BEGINNING))
            frontier = min(bound for bound in upper_bounds if bound is not None)
            return {"read": read_files, "heard": last_arrivals, "frontier": frontier}

        self._decided("arrivals", batch_id, compute_frontier)

    def watermark_before(self, batch_id: int) -> int:
        """Return the previous batch's watermark. Windows closing at or before it were released."""
        return self._note("windows", batch_id - 1).get("watermark", _BEGINNING)

    def release(self, rows: DataFrame, time_col: Column, batch_id: int) -> DataFrame:
        """Buffer a batch's rows and return all rows whose ``closes_ms`` the watermark has reached.

        The watermark is the lesser of the frontier and the maximum ``time_col`` seen so far, minus
        the delay. Input rows that are already behind it are returned immediately.
        """
        frontier = self._note("arrivals", batch_id)["frontier"]

        def advance_watermark(prev_state: dict) -> dict:
            max_time_ms, max_close_ms = (
                rows.agg(F.max(time_col), F.max(WINDOW_CLOSE_COLUMN))
                .fillna(_BEGINNING)
                .first()
            )
            max_time_ms = max(max_time_ms, prev_state.get("clock", _BEGINNING))
            watermark = max(
                min(max_time_ms, frontier) - self.delay_ms,
                self.watermark_before(batch_id),
            )
            close_ms_by_batch = prev_state.get("held", {}) | {
                str(batch_id): max_close_ms
            }
            open_batches = {
                batch_key: close_ms
                for batch_key, close_ms in close_ms_by_batch.items()
                if close_ms > watermark
            }
            return {"clock": max_time_ms, "watermark": watermark, "held": open_batches}

        state = self._decided("windows", batch_id, advance_watermark)
        if self._rows is None:
            self._rows = BatchTable(
                self.spark, self.folder.child("rows"), rows.schema.toDDL()
            )
        if str(batch_id) in state["held"]:
            self._rows.append(
                rows.filter(col(WINDOW_CLOSE_COLUMN) > state["watermark"]), batch_id
            )
        buffered_batch_ids = list(
            map(int, self._note("windows", batch_id - 1).get("held", {}))
        )
        self._rows.forget_all_but([*buffered_batch_ids, batch_id])
        was_open = col(WINDOW_CLOSE_COLUMN) > self.watermark_before(batch_id)
        buffered_rows = self._rows.batch_rows(*buffered_batch_ids).filter(was_open)
        return rows.unionByName(buffered_rows).filter(
            col(WINDOW_CLOSE_COLUMN) <= state["watermark"]
        )

    def open_rows(self) -> DataFrame | None:
        """Return the rows still buffered after the last batch, or None if there are none."""
        batch_ids = [
            int(name.rpartition("/")[2])
            for name in self.folder.matching("windows/[0-9]*")
        ]
        state = self._note("windows", max(batch_ids, default=0))
        batch_paths = [
            self.folder.child(f"rows/{BATCH}={batch_id}")
            for batch_id in state.get("held", ())
        ]
        if not batch_paths:
            return None
        return self.spark.read.parquet(*batch_paths).filter(
            col(WINDOW_CLOSE_COLUMN) > state["watermark"]
        )

    def _expects_more(self) -> bool:
        is_kafka = isinstance(self.source, KafkaTopic)
        is_rate_limited = is_kafka and "maxoffsetspertrigger" in map(
            str.lower, self.source.options
        )
        return bool(self.pace.interval) or is_rate_limited

    def _note(self, kind: str, batch_id: int) -> dict:
        state_file = f"{kind}/{batch_id}"
        return self.folder.read_json(state_file) if self.folder.has(state_file) else {}

    def _decided(
        self, kind: str, batch_id: int, compute_state: Callable[[dict], dict]
    ) -> dict:
        if not self.folder.has(f"{kind}/{batch_id}"):
            self.folder.write_json(
                f"{kind}/{batch_id}", compute_state(self._note(kind, batch_id - 1))
            )
        return self._note(kind, batch_id)
