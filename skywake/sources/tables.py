"""Schemas and readers for the input tables, and validation rules for position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skywake.functions.clock import bucket
from skywake.functions.geometry import all_finite, is_valid_lat_lon

EVENT_COLUMNS = ("plane_id", "x", "y", "z", "event_ms", "velocity")
EVENT_SCHEMA = (
    "plane_id bigint, x double, y double, z double, event_ms bigint, velocity double"
)
MESSAGE_KEY = ("topic_partition", "topic_offset")
MESSAGE_KEY_SCHEMA = "topic_partition bigint, topic_offset bigint"
MESSAGE_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, arrived_at timestamp, payload string"

SCHEMAS = {
    "plane_positions": f"position_id bigint, {EVENT_SCHEMA}, arrived_at timestamp",
    "position_messages": MESSAGE_SCHEMA,
    "velocity_messages": MESSAGE_SCHEMA,
    "neighbour_messages": MESSAGE_SCHEMA,
    "offset_commits": (
        "consumer_group string, topic_partition bigint, next_offset bigint, committed_at timestamp"
    ),
    "geocode_calls": (
        "call_id bigint, called_at timestamp, latitude double, longitude double, "
        "http_status int, latency_ms int, body string"
    ),
    "geocode_cells": (
        "entry_id bigint, lat_cell int, lon_cell int, address string, "
        "components array<struct<long_name: string, short_name: string, types: array<string>>>"
    ),
    "geocode_zones": (
        "zone_id bigint, zone_level int, address string, "
        "outline array<struct<lat: double, lon: double>>"
    ),
    "plane_labels": "plane_id bigint, plane_class string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_with_schema_check(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a user-supplied path with :func:`read_with_schema` after validating its columns.

    Missing columns raise ``ValueError`` instead of being read as nulls.
    """
    expected_cols = StructType.fromDDL(SCHEMAS[name]).names
    actual_cols = spark.read.parquet(path).columns
    if missing_cols := [
        column for column in expected_cols if column not in actual_cols
    ]:
        raise ValueError(f"{path} holds no {name}: it lacks {', '.join(missing_cols)}")
    return read_with_schema(spark, path, name).select(*expected_cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def has_plane_id_and_time() -> Column:
    """True for a report with a non-null plane ID and event time."""
    return col("plane_id").isNotNull() & col("event_ms").isNotNull()


def is_valid_event() -> Column:
    """True for a report with a plane ID, an event time, and a finite position and velocity.

    Evaluates to false or null otherwise.
    """
    return has_plane_id_and_time() & all_finite("x", "y", "z", "velocity")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's valid reports, including duplicates, and add a one-second ``bucket``."""
    positions_df = read_table(spark, data_dir, "plane_positions")
    return positions_df.filter(is_valid_event()).withColumn("bucket", bucket())


def read_geolocated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events whose ``x`` and ``y`` are a valid latitude and longitude."""
    return read_table(spark, data_dir, "plane_positions").filter(
        is_valid_event() & is_valid_lat_lon()
    )


def call_succeeded() -> Column:
    """True for a geocoder call with a 2xx status; null if no connection was made."""
    return col("http_status").between(200, 299)
