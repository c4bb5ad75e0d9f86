"""SparkSession setup, concurrent writes, and size thresholds for choosing operator strategies."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.skywake."
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Limits:
    """Size thresholds that control how work is partitioned. They never affect results.

    Each can be configured per session as ``spark.skywake.<name>``.

    Attributes:
        task_rows: Maximum rows per key processed by a single task; larger keys are split.
        broadcast_bytes: Maximum measured size of a broadcast table.
        crowd_rows: Maximum points in a grid cell that are paired without splitting the cell.
        search_rows: Maximum points per group for a single-task neighbour search.
        tile_rows: Points per tile when a dense group is spatially partitioned.
        fan_out: Children per node in the tile hierarchy.
        slice_ms: Duration of the time slices that tracks are split into; must be whole minutes.
    """

    task_rows: int = 200_000
    broadcast_bytes: int = 32 * 1024 * 1024
    crowd_rows: int = 2048
    search_rows: int = 65_536
    tile_rows: int = 4096
    fan_out: int = 64
    slice_ms: int = 600_000

    def __post_init__(self) -> None:
        if (
            min(
                self.task_rows,
                self.crowd_rows,
                self.search_rows,
                self.tile_rows,
                self.fan_out,
            )
            < 2
        ):
            raise ValueError(f"row limits and fan_out must be at least 2: {self}")
        if self.slice_ms <= 0 or self.slice_ms % 60_000:
            raise ValueError(
                f"slice_ms must be a whole number of minutes: {self.slice_ms}"
            )

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, falling back to the defaults."""
        settings = {
            field.name: int(
                spark.conf.get(SETTING_PREFIX + field.name, str(field.default))
            )
            for field in fields(cls)
        }
        return cls(**settings)


def build_session(
    name: str = "skywake",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create the SparkSession for jobs. ``master`` defaults to the spark-submit setting."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Auto-broadcast only on AQE runtime statistics, never on static size estimates.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(name).config(map=defaults | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *write_fns: Callable[[], None]) -> None:
    """Run independent writes concurrently to make use of otherwise idle cores.

    Waits for all writes to finish before returning or raising. They inherit the caller's job
    group, so stopping a streaming query cancels them.
    """
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    for future in futures:
        future.result()
