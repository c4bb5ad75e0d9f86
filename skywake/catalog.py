"""Registry of named queries and job output readers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skywake import learning, plans, streaming
from skywake.plans.backfill import EnrichedHistory
from skywake.plans.geocoder_log import GeocodeCache
from skywake.sources.batch_table import BatchTable
from skywake.sources.topics import FolderTopic
from skywake.streaming import address_job, fleet, presence, topic_jobs

Reader = Callable[[SparkSession, str], DataFrame]


def _latest_rows_reader(
    table_factory: Callable[[SparkSession, str], BatchTable],
) -> Reader:
    return lambda spark, path: table_factory(spark, path).latest_rows()


# Readers for the current snapshot of outputs in which later batches supersede earlier ones.
OUTPUT_READERS: dict[str, Reader] = {
    "messages": lambda spark, path: FolderTopic(path).messages(spark),
    "address": _latest_rows_reader(address_job.addressed_table),
    "proximity-alerts": _latest_rows_reader(topic_jobs.proximity_alert_table),
    "preview": _latest_rows_reader(topic_jobs.preview_table),
    "sliding-velocity": _latest_rows_reader(fleet.sliding_velocity_table),
    "plane-states": _latest_rows_reader(fleet.plane_state_table),
    "address-visits": presence.current_visits,
    "signal-loss": presence.current_signal_losses,
    "history": lambda spark, path: EnrichedHistory(spark, path).read(),
    "cache": lambda spark, path: GeocodeCache(spark, path).read(),
}


def discover_queries() -> dict[str, Reader]:
    """Return the library's public functions with signature ``(spark, sf_dir)``, keyed by name."""
    queries = {}
    for package in (streaming, plans, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return queries


def _is_query(member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not member.__name__.startswith(
        "_"
    )
    return is_public_function and list(inspect.signature(member).parameters) == [
        "spark",
        "sf_dir",
    ]
