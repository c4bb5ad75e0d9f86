"""Command-line interface with one subcommand per job, plus ``report`` for running queries.

Each subcommand's options are derived from its handler's parameters. All options are defined once
in :data:`OPTIONS`.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from skywake.catalog import OUTPUT_READERS, discover_queries
from skywake.functions.clock import DAY_MS, SECOND_MS, WATERMARK_DELAY_MS
from skywake.operators.enrich import NEIGHBOUR_COUNT
from skywake.operators.proximity import PROXIMITY_RADIUS
from skywake.plans.addresses import geocode_archive
from skywake.plans.backfill import EnrichedHistory
from skywake.plans.consumers import AddressConsumer, build_lag_report
from skywake.plans.geocoder_log import GeocodeCache
from skywake.plans.ghosts import repair_ghosts
from skywake.plans.payloads import decode_valid_batches, republish
from skywake.plans.retention import expire_messages
from skywake.session import build_session
from skywake.sources.geocoder import HTTP_CLIENTS, HTTP_CONNECTIONS, GeocodingService
from skywake.sources.tables import read_with_schema_check
from skywake.sources.topics import FolderTopic
from skywake.streaming import fleet, presence, topic_jobs
from skywake.streaming.address_job import Chain, start_address_job
from skywake.streaming.closed_seconds import merge_untimely, start_closed_seconds
from skywake.streaming.commit_log import ADDRESS_CONSUMER_GROUP
from skywake.streaming.enrichers import (
    Scope,
    create_nearest_planes_job,
    create_velocity_job,
)
from skywake.streaming.runner import LIVE, Intake, Locations, Pace, await_all

OPTIONS = {
    "source": dict(
        required=True, help="input: a Parquet folder, or kafka://host:port/topic"
    ),
    "sink": dict(
        required=True, help="output folder; for messages also kafka://... or console"
    ),
    "checkpoint": dict(
        required=True, help="folder for the job's progress; reuse it to restart"
    ),
    "quarantine": dict(
        help="folder for unusable input (default: quarantine in the checkpoint)"
    ),
    "folder": dict(required=True, help="folder for the topics, checkpoints and output"),
    "interval": dict(
        default=LIVE.interval, help="time between batches (default: %(default)s)"
    ),
    "drain": dict(action="store_true", help="take what is there, then stop"),
    "files_per_batch": dict(type=int, help="most input files to take in one batch"),
    "scope": dict(
        type=Scope,
        default=Scope.EVENT_TIME,
        metavar="|".join(scope.value for scope in Scope),
        help="which events of a bucket enrich each other (default: event-time)",
    ),
    "width_ms": dict(
        type=int, default=SECOND_MS, help="bucket width (default: %(default)s)"
    ),
    "neighbours": dict(
        type=int, default=NEIGHBOUR_COUNT, help="per event (default: %(default)s)"
    ),
    "delay_ms": dict(
        type=int, default=WATERMARK_DELAY_MS, help="lateness (default: %(default)s)"
    ),
    "radius": dict(
        type=float,
        default=PROXIMITY_RADIUS,
        help="in units of 100 km (default: %(default)s)",
    ),
    "strict": dict(action="store_true", help="stop at the first invalid message"),
    "geocoder_url": dict(help="the geocoding service (default: the built-in rule)"),
    "retries": dict(type=int, default=0, help="further attempts after a failed lookup"),
    "clients": dict(
        type=int, default=HTTP_CLIENTS, help="tasks that ask (default: %(default)s)"
    ),
    "connections": dict(
        type=int, default=HTTP_CONNECTIONS, help="per task (default: %(default)s)"
    ),
    "cache": dict(help="folder of cache-answers; its tiles are not asked about again"),
    "retention_ms": dict(
        type=int, default=DAY_MS, help="age to keep (default: %(default)s)"
    ),
    "broker": dict(required=True, help="kafka://host:port"),
    "cells": dict(required=True, help="Parquet table of addresses by map cell"),
    "commits": dict(required=True, help="Parquet table of committed offsets"),
    "group": dict(
        default=ADDRESS_CONSUMER_GROUP, help="consumer group (default: %(default)s)"
    ),
    "dates": dict(
        type=date.fromisoformat, nargs="+", default=(), help="UTC dates to replace"
    ),
    "kind": dict(required=True, choices=OUTPUT_READERS, help="what the source holds"),
    "name": dict(required=True, help="the query; the list command shows them"),
    "tables": dict(required=True, help="folder of the input tables"),
    "output": dict(
        help="new Parquet folder for the result (default: print its first rows)"
    ),
}
# Handler parameters that are built from a group of CLI options.
_OPTION_GROUPS = {
    "spark": (),
    "at": ("source", "sink", "checkpoint", "quarantine"),
    "pace": ("interval", "drain", "files_per_batch"),
    "geocoder": ("geocoder_url", "retries", "clients", "connections"),
    "intake": ("strict",),
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register ``run_some_job`` as the subcommand ``some-job``."""
    COMMANDS[function.__name__.removeprefix("run_").replace("_", "-")] = function
    return function


@command
def run_velocity(spark, at, pace, scope, width_ms, intake) -> None:
    """Stream position messages and enrich them with per-plane velocity statistics."""
    await_all(create_velocity_job().start(spark, at, pace, scope, width_ms, intake))


@command
def run_nearest(spark, at, pace, scope, width_ms, neighbours, intake) -> None:
    """Stream velocity messages and enrich them with the nearest events from other planes."""
    await_all(
        create_nearest_planes_job(neighbours).start(
            spark, at, pace, scope, width_ms, intake
        )
    )


@command
def run_address(spark, at, pace, geocoder, intake, group, cache) -> None:
    """Stream neighbour messages, reverse geocode them and commit their offsets."""
    cache_df = GeocodeCache(spark, cache).read() if cache else None
    await_all(
        start_address_job(
            spark, at, pace, geocoder, intake, group=group, cached=cache_df
        )
    )


@command
def run_chain(
    spark, source, folder, pace, scope, width_ms, neighbours, geocoder
) -> None:
    """Run the three-job enrichment pipeline on file-based topics."""
    settings = dict(scope=scope, width_ms=width_ms, k=neighbours, geocoder=geocoder)
    Chain.under(folder, source, **settings).run(spark, pace)


@command
def run_broker_chain(spark, broker, folder, pace, geocoder) -> None:
    """Run the three-job enrichment pipeline on Kafka topics."""
    Chain.on_broker(broker, folder, geocoder).run(spark, pace)


@command
def run_closed_seconds(spark, at, pace, delay_ms, width_ms, neighbours) -> None:
    """Stream position messages and enrich each one-second window once the watermark passes it."""
    await_all(start_closed_seconds(spark, at, pace, delay_ms, width_ms, neighbours))


@command
def run_merge_untimely(spark, at, delay_ms, width_ms, neighbours) -> None:
    """Merge the events that closed-seconds set aside into its output; takes that job's options."""
    merge_untimely(spark, at, delay_ms, width_ms, neighbours)


@command
def run_archive(spark, at, pace) -> None:
    """Stream position messages into a typed archive, partitioned by date."""
    await_all(topic_jobs.start_archive(spark, at, pace))


@command
def run_deduplicate(spark, at, pace) -> None:
    """Stream position messages and drop duplicate deliveries."""
    await_all(topic_jobs.start_deduplication(spark, at, pace))


@command
def run_proximity_alerts(spark, at, pace, radius) -> None:
    """Stream position messages and emit alerts for planes within the proximity radius."""
    await_all(topic_jobs.start_proximity_alerts(spark, at, pace, radius))


@command
def run_preview(spark, at, pace) -> None:
    """Print the first ten messages of each 5-second delivery batch in a topic."""
    await_all(topic_jobs.start_preview(spark, at, pace))


@command
def run_closed_minutes(spark, at, pace, delay_ms) -> None:
    """Stream positions and append each plane's one-minute window once the watermark passes it."""
    await_all(fleet.start_closed_minutes(spark, at, pace, delay_ms))


@command
def run_sliding_velocity(spark, at, pace) -> None:
    """Stream positions and maintain sliding-window velocity statistics per plane."""
    await_all(fleet.start_sliding_velocity(spark, at, pace))


@command
def run_plane_states(spark, at, pace) -> None:
    """Stream positions and maintain a table of each plane's latest position."""
    await_all(fleet.start_plane_states(spark, at, pace))


@command
def run_address_visits(spark, at, pace, cells) -> None:
    """Stream positions and track each plane's address visits."""
    cells_df = read_with_schema_check(spark, cells, "geocode_cells")
    await_all(presence.start_address_visits(spark, at, cells_df, pace))


@command
def run_signal_loss(spark, at, pace) -> None:
    """Stream positions and emit alerts for planes that stop reporting."""
    await_all(presence.start_signal_loss(spark, at, pace))


@command
def run_backfill(spark, source, sink, width_ms, neighbours, dates) -> None:
    """Backfill the date-partitioned enriched history table from archived positions."""
    history = EnrichedHistory(spark, sink, width_ms, neighbours)
    history.backfill(read_with_schema_check(spark, source, "plane_positions"), dates)


@command
def run_merge_late(spark, source, sink, width_ms, neighbours) -> None:
    """Merge late-arriving positions into the history table and recompute affected time buckets."""
    history = EnrichedHistory(spark, sink, width_ms, neighbours)
    history.merge(read_with_schema_check(spark, source, "plane_positions"))


@command
def run_resume(spark, source, commits, sink, group, geocoder) -> None:
    """Reverse geocode neighbour messages, resuming from a consumer group's committed offsets."""
    consumer = AddressConsumer(spark, sink, group, geocoder)
    messages_df = FolderTopic(source).messages(spark)
    consumer.catch_up(
        messages_df, read_with_schema_check(spark, commits, "offset_commits")
    )


@command
def run_lag(spark, source, commits, output) -> None:
    """Report consumer group lag for a file-based topic."""
    messages_df = FolderTopic(source).messages(spark)
    _write_or_show(
        build_lag_report(
            messages_df, read_with_schema_check(spark, commits, "offset_commits")
        ),
        output,
    )


@command
def run_expire(spark, source, commits, retention_ms, output) -> None:
    """Expire and count a file-based topic's consumed messages that are past retention."""
    commits_df = read_with_schema_check(spark, commits, "offset_commits")
    _write_or_show(
        expire_messages(FolderTopic(source), commits_df, retention_ms), output
    )


@command
def run_repair_ghosts(spark, source, sink) -> None:
    """Reassign archived positions with corrupted plane ids to the planes they match."""
    repair_ghosts(read_with_schema_check(spark, source, "plane_positions"), sink)


@command
def run_geocode(spark, source, sink, geocoder) -> None:
    """Reverse geocode archived positions with one lookup per distinct location."""
    positions_df = read_with_schema_check(spark, source, "plane_positions")
    geocode_archive(positions_df, sink, geocoder)


@command
def run_cache_answers(spark, source, sink) -> None:
    """Merge complete days of the geocoder call log into the response cache."""
    GeocodeCache(spark, sink).merge_calls(
        read_with_schema_check(spark, source, "geocode_calls")
    )


@command
def run_decode(spark, source, sink, strict) -> None:
    """Decode neighbour messages and write the events from fully valid 5-second delivery batches."""
    decode_valid_batches(FolderTopic(source).messages(spark), sink, strict)


@command
def run_republish(spark, source, sink) -> None:
    """Publish archived positions as messages to a file-based topic."""
    republish(
        read_with_schema_check(spark, source, "plane_positions"), FolderTopic(sink)
    )


@command
def run_export(spark, kind, source, sink) -> None:
    """Export a snapshot of a job's output to a new Parquet table, excluding superseded rows."""
    OUTPUT_READERS[kind](spark, source).write.parquet(sink)


@command
def run_report(spark, name, tables, output) -> None:
    """Run a query against a directory of input tables."""
    query = discover_queries().get(name)
    if query is None:
        raise SystemExit(f"there is no query named {name}; the list command shows them")
    _write_or_show(query(spark, tables), output)


@command
def run_list() -> None:
    """List the queries available to the report command."""
    for name, query in discover_queries().items():
        print(f"{name:34} {_get_docstring_summary(query)}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        "skywake", description="Jobs on plane position reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for parameter in _get_parameter_names(handler):
            for option in _OPTION_GROUPS.get(parameter, [parameter]):
                subparser.add_argument(
                    "--" + option.replace("_", "-"), **OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skywake").setLevel(logging.INFO)
    handler = COMMANDS[options.command]
    handler(
        *(
            _resolve_argument(parameter, options)
            for parameter in _get_parameter_names(handler)
        )
    )


def _resolve_argument(parameter: str, options: argparse.Namespace) -> object:
    if parameter == "spark":
        return build_session(f"skywake {options.command}")
    if parameter == "at":
        quarantine_path = options.quarantine or f"{options.checkpoint}/quarantine"
        return Locations(
            options.source, options.sink, options.checkpoint, quarantine_path
        )
    if parameter == "pace":
        return Pace(
            None if options.drain else options.interval, options.files_per_batch
        )
    if parameter == "geocoder":
        return GeocodingService.at(
            *(getattr(options, name) for name in _OPTION_GROUPS[parameter])
        )
    if parameter == "intake":
        return Intake.STRICT if options.strict else Intake.TOLERANT
    return getattr(options, parameter)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
