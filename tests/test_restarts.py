"""Test that streaming results are unaffected by micro-batch boundaries, restarts or crashes.

Each job receives its input in several parts and is stopped after each. One batch's commit is also
deleted to simulate a crash between writing the output and committing, so that batch is replayed.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from skywake.functions.clock import batch_no
from skywake.sources.folders import Folder
from skywake.sources.messages import POSITION_FORMAT, NEIGHBOUR_FORMAT, decode_trusted
from skywake.sources.tables import read_table
from skywake.streaming import (
    address_job,
    address_job_sql,
    closed_seconds,
    closed_seconds_sql,
    enrichers_sql,
    fleet,
    fleet_sql,
    presence,
    presence_sql,
    topic_jobs,
    topic_jobs_sql,
)
from skywake.streaming.commit_log import CommitLog
from skywake.streaming.enrichers import (
    Scope,
    create_nearest_planes_job,
    create_velocity_job,
)
from skywake.streaming.runner import DRAIN, Locations, await_all, quarantine_table
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.overlap import overlapping

NUM_PARTS = 3


@dataclass(frozen=True)
class JobSpec:
    table: str
    start: Callable
    read: Callable
    sql: str
    needs_arrival_order: bool = False
    needs_cells: bool = False


def latest(table_factory: Callable) -> Callable:
    return lambda spark, path: table_factory(spark, path).latest_rows()


def make_message_reader(message_format) -> Callable:
    def read_messages(spark, path: str):
        raw_df = spark.read.parquet(path).withColumn("batch_no", batch_no())
        return decode_trusted(raw_df, message_format)

    return read_messages


def make_enricher_spec(table_name: str, job, scope: Scope, sql: str) -> JobSpec:
    """Build the job spec for an enricher.

    Draining closes the last delivery, so with DELIVERY scope each input part must contain
    only complete deliveries.
    """
    start_job = partial(job.start, scope=scope)
    return JobSpec(
        table_name,
        start_job,
        make_message_reader(job.writes),
        sql,
        scope is Scope.DELIVERY,
    )


JOBS = {
    "velocity": make_enricher_spec(
        "position_messages",
        create_velocity_job(),
        Scope.EVENT_TIME,
        enrichers_sql.VELOCITY_ENRICHER,
    ),
    "velocity-per-delivery": make_enricher_spec(
        "position_messages",
        create_velocity_job(),
        Scope.DELIVERY,
        enrichers_sql.VELOCITY_ENRICHER_PER_BATCH,
    ),
    "nearest": make_enricher_spec(
        "velocity_messages",
        create_nearest_planes_job(),
        Scope.EVENT_TIME,
        enrichers_sql.NEAREST_PLANES_ENRICHER,
    ),
    "nearest-per-delivery": make_enricher_spec(
        "velocity_messages",
        create_nearest_planes_job(),
        Scope.DELIVERY,
        enrichers_sql.NEAREST_PLANES_ENRICHER_PER_BATCH,
    ),
    "address": JobSpec(
        "neighbour_messages",
        partial(address_job.start_address_job, printed_rows=0),
        lambda spark, path: address_job.addressed_table(spark, path).all_rows(),
        address_job_sql.ADDRESS_ENRICHER,
    ),
    "address-commits": JobSpec(
        "neighbour_messages",
        partial(address_job.start_address_job, printed_rows=0),
        lambda spark, path: CommitLog(
            spark, f"{path}/../checkpoint/offset_commits"
        ).deliveries(),
        address_job_sql.ADDRESS_ENRICHER_COMMITS,
    ),
    "closed-seconds": JobSpec(
        "position_messages",
        closed_seconds.start_closed_seconds,
        make_message_reader(NEIGHBOUR_FORMAT),
        closed_seconds_sql.STREAM_CLOSED_SECONDS,
        needs_arrival_order=True,
    ),
    "archive": JobSpec(
        "position_messages",
        topic_jobs.start_archive,
        lambda spark, path: topic_jobs.archive_table(spark, path).all_rows(),
        topic_jobs_sql.TOPIC_ARCHIVE_INGEST,
    ),
    "deduplication": JobSpec(
        "position_messages",
        topic_jobs.start_deduplication,
        make_message_reader(POSITION_FORMAT),
        topic_jobs_sql.STREAM_DROP_REDELIVERIES,
    ),
    "proximity-alerts": JobSpec(
        "position_messages",
        topic_jobs.start_proximity_alerts,
        latest(topic_jobs.proximity_alert_table),
        topic_jobs_sql.STREAM_PROXIMITY_ALERTS,
    ),
    "preview": JobSpec(
        "neighbour_messages",
        partial(topic_jobs.start_preview, console=False),
        latest(topic_jobs.preview_table),
        topic_jobs_sql.BATCH_PREVIEW,
    ),
    "closed-minutes": JobSpec(
        "plane_positions",
        fleet.start_closed_minutes,
        lambda spark, path: spark.read.parquet(path),
        fleet_sql.STREAM_CLOSED_MINUTES,
        needs_arrival_order=True,
    ),
    "sliding-velocity": JobSpec(
        "plane_positions",
        fleet.start_sliding_velocity,
        latest(fleet.sliding_velocity_table),
        fleet_sql.STREAM_SLIDING_VELOCITY,
    ),
    "plane-states": JobSpec(
        "plane_positions",
        fleet.start_plane_states,
        latest(fleet.plane_state_table),
        fleet_sql.STREAM_LATEST_PLANE_STATE,
    ),
    "address-visits": JobSpec(
        "plane_positions",
        presence.start_address_visits,
        presence.current_visits,
        presence_sql.STREAM_ADDRESS_VISITS,
        needs_cells=True,
    ),
    "signal-loss": JobSpec(
        "plane_positions",
        presence.start_signal_loss,
        presence.current_signal_losses,
        presence_sql.STREAM_SIGNAL_LOSS,
    ),
}


def split_into_parts(table_name: str, in_order: bool) -> list[list[tuple]]:
    rows = made_up.make_edge_case_rows()[table_name]
    if in_order:
        arrival_index = list(made_up.TABLE_SCHEMAS[table_name]).index("arrived_at")
        rows.sort(key=lambda row: row[arrival_index])
        groups = [
            list(group)
            for _, group in groupby(
                rows, lambda row: row[arrival_index].timestamp() // 5
            )
        ]
    else:
        groups = [[row] for row in random.Random(3).sample(rows, len(rows))]
    groups_per_part = -(-len(groups) // NUM_PARTS)
    return [
        sum(groups[start : start + groups_per_part], [])
        for start in range(0, len(groups), groups_per_part)
    ]


def delete_last_commits(checkpoint_dir: Path) -> None:
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda entry: int(entry.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_in_parts(spark, job: JobSpec, job_dir: Path, tables_dir: str):
    paths = Locations.under(str(job_dir), str(job_dir / "input"))
    job_kwargs = (
        {"cells": read_table(spark, tables_dir, "geocode_cells")}
        if job.needs_cells
        else {}
    )
    for part_index, rows in enumerate(
        split_into_parts(job.table, job.needs_arrival_order)
    ):
        made_up.write_rows(job_dir / "input" / f"{part_index}.parquet", job.table, rows)
        queries = job.start(spark, paths, pace=DRAIN, **job_kwargs)
        await_all(*queries if isinstance(queries, tuple) else [queries])
        if part_index == NUM_PARTS - 2:
            delete_last_commits(Path(paths.checkpoint))
    return job.read(spark, paths.sink).toArrow()


@pytest.fixture(scope="module")
def outputs(request, spark, tmp_path_factory, awkward_tables):
    root_dir = tmp_path_factory.mktemp("restarts")

    def run_job(name: str):
        return run_in_parts(spark, JOBS[name], root_dir / name, awkward_tables)

    with overlapping(request, "name", run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_restarts_do_not_lose_or_duplicate_rows(outputs, awkward_tables, name):
    expected = run_sql(JOBS[name].sql, awkward_tables)
    assert expected.num_rows > 0
    assert_same_rows(outputs[name].result().select(expected.column_names), expected)


def test_pipeline_stages_restart_independently(spark, tmp_path, awkward_tables):
    pipeline = address_job.Chain.under(str(tmp_path), str(tmp_path / "input"))
    start_velocity, start_nearest, start_address = pipeline.stages(spark, DRAIN)
    # Downstream stages lag, so they read a message and its corrections in the same batch.
    schedule = [
        (start_velocity, start_nearest),
        (start_velocity,),
        (start_velocity, start_nearest, start_address),
    ]
    for part_index, rows in enumerate(
        split_into_parts("position_messages", in_order=False)
    ):
        made_up.write_rows(
            tmp_path / "input" / f"{part_index}.parquet", "position_messages", rows
        )
        for start_stage in schedule[part_index]:
            await_all(start_stage())
        delete_last_commits(Path(pipeline.velocity.checkpoint))
    expected = run_sql(address_job_sql.CHAINED_ENRICHERS, awkward_tables)
    assert_same_rows(pipeline.enriched(spark), expected)


@pytest.mark.parametrize(
    "lost", ["output", "_changes", "rows", "seconds", "quarantine"]
)
def test_restart_completes_batch_after_any_write_failure(spark, tmp_path, lost):
    paths = Locations.under(str(tmp_path), str(tmp_path / "input"))
    original_rename = Folder.rename

    def write_and_process(part_index: int, *payloads: str) -> None:
        rows = made_up.make_message_rows(list(payloads), first_offset=10 * part_index)
        made_up.write_rows(
            tmp_path / "input" / f"{part_index}.parquet", "position_messages", rows
        )
        await_all(create_velocity_job().start(spark, paths, DRAIN))

    def rename_or_fail(folder: Folder, *names: str) -> None:
        if folder.path.endswith(f"/{lost}"):
            raise OSError("made-up outage")
        original_rename(folder, *names)

    with patch.object(Folder, "rename", rename_or_fail):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            write_and_process(
                0, made_up.payload(1, 100, velocity=100.0), "deliberately not JSON"
            )
    write_and_process(1, made_up.payload(1, 900, velocity=300.0))

    published_df = create_velocity_job().published(spark, paths.sink)
    assert_same_rows(
        published_df.select("event_ms", "avg_velocity"), [(100, 200.0), (900, 200.0)]
    )
    assert quarantine_table(spark, paths.quarantine).all_rows().count() == 1
