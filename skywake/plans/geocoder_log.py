"""Queries over the geocoder call log: a response cache, as-of address lookups and a health report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from skywake.functions.clock import DAY_MS, HOUR_MS, window_index, window_start
from skywake.functions.geometry import all_finite, is_valid_lat_lon
from skywake.operators.as_of import as_of_join
from skywake.operators.geocode import TILE_KEY, compute_tile_key
from skywake.operators.ranking import compute_order_statistics
from skywake.operators.skew import with_group_aggregates
from skywake.sources.batch_table import BatchTable
from skywake.sources.tables import call_succeeded, read_geolocated_events, read_table
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

MAX_RESPONSE_AGE_MS = DAY_MS


def _get_successful_responses(calls: DataFrame) -> DataFrame:
    is_valid = (
        call_succeeded()
        & col("body").isNotNull()
        & is_valid_lat_lon("latitude", "longitude")
    )
    return calls.filter(is_valid).select(
        *compute_tile_key("latitude", "longitude"),
        "called_at",
        "call_id",
        col("body").alias("address"),
    )


def get_latest_daily_responses(calls: DataFrame) -> DataFrame:
    """Return the latest successful response and count of successful ``calls`` per UTC ``day`` and tile."""
    day = window_index(unix_millis("called_at"), DAY_MS).alias("day")
    latest = F.max(struct("called_at", "call_id", "address")).alias("latest")
    daily = (
        _get_successful_responses(calls)
        .distinct()
        .groupBy(day, *TILE_KEY)
        .agg(latest, count("*").alias("calls"))
    )
    return daily.select("day", *TILE_KEY, "calls", "latest.*")


class GeocodeCache:
    """Cache of the latest response per tile, bounded by the map's roughly one million tiles.

    Call counts are stored per tile and day, so merging a day again overwrites its count. Merges are
    therefore idempotent, and days can be merged in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "lat_tile int, lon_tile int, address string, call_id bigint, called_at timestamp, "
            "calls_by_day array<struct<day: bigint, calls: bigint>>"
        )
        self.table = BatchTable(spark, path, schema, TILE_KEY)

    def merge_calls(self, calls: DataFrame) -> None:
        """Merge a call log into the cache one day at a time. The log must consist of complete days."""
        responses = checkpoint_reliably(get_latest_daily_responses(calls))
        for (day,) in sorted(responses.select("day").distinct().collect()):
            self.merge_day(responses.filter(col("day") == day))

    def merge_day(self, responses: DataFrame) -> None:
        """Upsert one day of :func:`get_latest_daily_responses` output by tile."""
        response = struct("called_at", "call_id", "address")
        cached = self.table.latest_rows().select(
            *TILE_KEY, response.alias("cached"), "calls_by_day"
        )
        other_days = F.filter("calls_by_day", lambda entry: entry["day"] != col("day"))
        daily_counts = array_append(
            coalesce(other_days, array()), struct("day", "calls")
        )
        merged = responses.join(cached, list(TILE_KEY), "left").select(
            *TILE_KEY,
            greatest(response, "cached").alias("latest"),
            daily_counts.alias("calls_by_day"),
        )
        self.table.upsert(merged.select("*", "latest.*"), self.table.next_batch())

    def read(self) -> DataFrame:
        """Return one row per tile with its latest response and total number of successful calls."""
        total_calls = aggregate(
            "calls_by_day.calls", lit(0).cast("long"), lambda acc, x: acc + x
        )
        return (
            self.table.latest_rows()
            .withColumn("calls", total_calls)
            .drop("calls_by_day")
        )


def geocode_cache_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each day's geocoder responses into a new cache and return its contents.

    Tiles are 0.25 units wide. Failed calls are ignored, and duplicate log entries count once.
    """
    cache = GeocodeCache(spark, new_run_folder(spark, "geocode-cache"))
    cache.merge_calls(read_table(spark, sf_dir, "geocode_calls"))
    return cache.read()


def address_as_of_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each event to its tile's latest response and flag missing or stale responses.

    Only successful calls at or before the event time match, with ties broken by highest call id.
    A response is stale if it is more than a day old.
    """
    events = read_geolocated_events(spark, sf_dir).select(
        "position_id", *compute_tile_key("x", "y"), "event_ms"
    )
    responses = _get_successful_responses(read_table(spark, sf_dir, "geocode_calls"))
    responses = responses.withColumn("event_ms", unix_millis("called_at")).drop(
        "called_at"
    )
    age_ms = col("event_ms") - col("answer.event_ms")
    return as_of_join(events, responses, TILE_KEY, "event_ms", "answer").select(
        "position_id",
        "answer.call_id",
        "answer.address",
        age_ms.alias("age_ms"),
        coalesce(age_ms > MAX_RESPONSE_AGE_MS, lit(True)).alias("needs_lookup"),
    )


def geocoder_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report hourly geocoder failures, latency and calls that a cache would have avoided.

    A call is avoidable if any earlier call for the exact same coordinates succeeded, in any hour.
    The 95th percentile is exact. Duplicate log entries count once.
    """
    hour = timestamp_millis(window_start(unix_millis("called_at"), HOUR_MS))
    calls = read_table(spark, sf_dir, "geocode_calls").drop("body").distinct()
    calls = checkpoint_reliably(calls.withColumn("hour_start", hour))
    hourly_stats = calls.groupBy("hour_start").agg(
        count("*").alias("calls"),
        count_if(call_succeeded()).alias("succeeded"),
        count_if(col("http_status").isNull()).alias("no_connection"),
        count_if(~call_succeeded()).alias("error_responses"),
        avg("latency_ms").alias("avg_latency_ms"),
    )
    ranks = {"p95_latency_ms": lambda n: window_index(95 * n + 99, 100)}
    p95_latency = compute_order_statistics(
        calls, ["hour_start"], "latency_ms", ranks
    ).drop("size")
    location_key = ["latitude", "longitude"]
    first_success = {"answered_at": F.min(when(call_succeeded(), col("called_at")))}
    avoidable_counts = (
        with_group_aggregates(
            calls.filter(all_finite(*location_key)), location_key, first_success
        )
        .groupBy("hour_start")
        .agg(count_if(col("answered_at") < col("called_at")).alias("avoidable"))
    )
    report = hourly_stats.join(p95_latency, "hour_start", "left").join(
        avoidable_counts, "hour_start", "left"
    )
    return report.fillna(0, ["avoidable"])
