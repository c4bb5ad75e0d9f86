"""Streams of many micro-batches: no data loss, no duplicates, and no reprocessing of old batches."""

from __future__ import annotations

import os
import random
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from skywake import cli
from skywake.functions.clock import batch_no
from skywake.operators.time_ranges import compute_covering_ranges
from skywake.sources.folders import Folder
from skywake.sources.messages import NEIGHBOUR_FORMAT, VELOCITY_FORMAT, decode_trusted
from skywake.sources.tables_sql import ARRIVAL_MS, EVENTS
from skywake.streaming import enrichers_sql, fleet, fleet_sql, topic_jobs
from skywake.streaming.address_job_sql import CHAINED_ENRICHERS
from skywake.streaming.closed_seconds import merge_untimely, start_closed_seconds
from skywake.streaming.closed_seconds_sql import STREAM_CLOSED_SECONDS
from skywake.streaming.enrichers import (
    Scope,
    create_nearest_planes_job,
    create_velocity_job,
)
from skywake.streaming.holding import WINDOW_CLOSE_COLUMN, WindowBuffer
from skywake.streaming.journal import ResultStore
from skywake.streaming.runner import (
    DRAIN,
    LIVE,
    Locations,
    Pace,
    await_all,
    quarantine_table,
)
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import MIDNIGHT_MS, make_message_rows, to_utc_datetime, payload

ONE_FILE_PER_BATCH = Pace(interval=None, files_per_batch=1)
MESSAGE_KEY = "topic_partition", "topic_offset"


@pytest.fixture
def at(tmp_path) -> Locations:
    return Locations.under(str(tmp_path), str(tmp_path / "input"))


def write_source_files(at: Locations, table: str, *chunks: list[tuple]) -> None:
    """Write one source file per chunk. Each pair of files shares a modification time."""
    for rows in chunks:
        file_index = len(list(Path(at.source).glob("*")))
        made_up.write_rows(
            path := Path(at.source, f"{file_index}.parquet"), table, rows
        )
        os.utime(path, (1e9 + file_index // 2,) * 2)


def assert_equals_sql(df, sql: str, tables_dir: str) -> None:
    expected = run_sql(sql, tables_dir)
    assert expected.num_rows > 0
    assert_same_rows(df.select(expected.column_names), expected)


def inject_rename_failures(should_fail):
    """Patch ``Folder.rename`` to raise when ``should_fail(folder_path, new_name)`` is true."""
    original_rename = Folder.rename

    def rename_or_fail(folder: Folder, name: str, new_name: str) -> None:
        if should_fail(folder.path, new_name):
            raise OSError("made-up outage")
        original_rename(folder, name, new_name)

    return patch.object(Folder, "rename", rename_or_fail)


def test_closed_seconds_loses_no_rows_and_merges_untimely_events(
    spark, at, awkward_tables
):
    rows = made_up.make_edge_case_rows()["position_messages"]
    partitions = sorted({row[0] for row in rows})
    by_partition = [
        [row for row in rows if row[0] == partition] for partition in partitions
    ]
    write_source_files(
        at,
        "position_messages",
        *by_partition[1:],
        by_partition[0][:90],
        by_partition[0][90:],
    )
    await_all(start_closed_seconds(spark, at, ONE_FILE_PER_BATCH))

    published_df = decode_trusted(spark.read.parquet(at.sink), NEIGHBOUR_FORMAT)
    assert_equals_sql(published_df, STREAM_CLOSED_SECONDS, awkward_tables)
    buffer = WindowBuffer(spark, at, DRAIN)
    output_dfs = (
        published_df,
        quarantine_table(spark, at.quarantine).all_rows(),
        buffer.open_rows(),
    )
    keys = [key for df in output_dfs for key in df.select(*MESSAGE_KEY).collect()]
    assert_same_rows(keys, [row[:2] for row in rows])

    with inject_rename_failures(
        lambda path, name: (path, name) == (at.sink, "batch=-1")
    ):
        with pytest.raises(OSError):
            merge_untimely(spark, at)
    for _ in range(2):
        merge_untimely(spark, at)
    watermark = buffer.watermark_before(len(partitions) + 1)
    closed_sql = (
        f"FROM ({CHAINED_ENRICHERS}) WHERE (event_ms // 1000 + 1) * 1000 <= {watermark}"
    )
    merged_df = decode_trusted(spark.read.parquet(at.sink), NEIGHBOUR_FORMAT)
    assert_equals_sql(
        merged_df, f"SELECT * EXCLUDE (address) {closed_sql}", awkward_tables
    )


def test_closed_minutes_loses_no_rows_with_out_of_order_files(
    spark, at, awkward_tables
):
    rows = made_up.make_edge_case_rows()["plane_positions"]
    write_source_files(at, "plane_positions", *(rows[start::4] for start in range(4)))
    await_all(fleet.start_closed_minutes(spark, at, ONE_FILE_PER_BATCH))
    assert_equals_sql(
        spark.read.parquet(at.sink), fleet_sql.STREAM_CLOSED_MINUTES, awkward_tables
    )

    # On time according to its arrival timestamp, but read after its window has closed.
    late_row = (
        -1,
        1,
        MIDNIGHT_MS - 10**7,
        0.0,
        0.0,
        0.0,
        1.0,
        to_utc_datetime(MIDNIGHT_MS - 10**7),
    )
    write_source_files(at, "plane_positions", [late_row])
    await_all(fleet.start_closed_minutes(spark, at, DRAIN))
    untimely_sql = f"""WITH {EVENTS} SELECT position_id FROM events
        WHERE {ARRIVAL_MS} - event_ms NOT BETWEEN 0 AND 120000 UNION ALL SELECT -1"""
    quarantined_df = spark.read.parquet(at.quarantine)
    assert_equals_sql(quarantined_df, untimely_sql, awkward_tables)
    output_dfs = spark.read.parquet(at.sink), WindowBuffer(spark, at, DRAIN).open_rows()
    aggregated_count = sum(df.agg(F.sum("events")).first()[0] for df in output_dfs)
    event_count = run_sql(f"WITH {EVENTS} FROM events", awkward_tables).num_rows
    assert aggregated_count + quarantined_df.count() == event_count + 1


def test_live_watermark_waits_for_slowest_partition_until_idle(spark, at):
    buffer = WindowBuffer(spark, at, LIVE)

    def process_batch(batch_id: int, arrivals: dict[int, int]) -> list[int]:
        rows = [
            (partition, ms, to_utc_datetime(ms), None)
            for partition, ms in arrivals.items()
        ]
        messages_df = made_up.to_dataframe(spark, "position_messages", rows).coalesce(1)
        buffer.watch(messages_df, batch_id)
        windowed_df = messages_df.withColumn(WINDOW_CLOSE_COLUMN, col("topic_offset"))
        return sorted(
            row[WINDOW_CLOSE_COLUMN]
            for row in buffer.release(
                windowed_df, col(WINDOW_CLOSE_COLUMN), batch_id
            ).collect()
        )

    assert process_batch(0, {0: 9000, 1: 1000}) == [1000]
    assert process_batch(1, {0: 20_000}) == []
    assert (
        process_batch(2, {1: 10_000}) == process_batch(2, {1: 10_000}) == [9000, 10_000]
    )
    assert process_batch(3, {0: 99_000}) == [20_000, 99_000]
    assert process_batch(4, {}) == []
    assert not list(Path(at.checkpoint).rglob("*.parquet"))


def test_split_deliveries_are_published_once_and_evicted_from_state(
    spark, at, awkward_tables
):
    rows = made_up.make_edge_case_rows()["position_messages"]
    size = len(rows) // 4 + 1
    write_source_files(
        at,
        "position_messages",
        *(rows[n : n + size] for n in range(0, len(rows), size)),
    )

    def run_job() -> None:
        await_all(
            create_velocity_job().start(spark, at, ONE_FILE_PER_BATCH, Scope.DELIVERY)
        )

    with inject_rename_failures(
        lambda path, name: (path, name) == (at.sink, "batch=2")
    ):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run_job()
    run_job()
    published_df = decode_trusted(
        spark.read.parquet(at.sink), VELOCITY_FORMAT
    ).withColumn("batch_no", batch_no())
    assert_equals_sql(
        published_df, enrichers_sql.VELOCITY_ENRICHER_PER_BATCH, awkward_tables
    )
    assert WindowBuffer(spark, at, DRAIN).open_rows() is None

    rows_before = published_df.select(*MESSAGE_KEY, "payload").collect()
    write_source_files(
        at, "position_messages", make_message_rows([payload(1, MIDNIGHT_MS)], -1)
    )
    run_job()
    velocity_stats = dict(avgVelocity=100.0, maxVelocity=100.0, minVelocity=100.0)
    late_row = (0, -1, payload(1, MIDNIGHT_MS, **velocity_stats))
    assert_same_rows(
        spark.read.parquet(at.sink).select(*MESSAGE_KEY, "payload"),
        [*rows_before, late_row],
    )


def test_corrected_sink_has_one_message_per_event_for_all_readers(
    spark, at, tmp_path, awkward_tables
):
    rows = made_up.make_edge_case_rows()["velocity_messages"]
    random.Random(5).shuffle(rows)
    write_source_files(at, "velocity_messages", *(rows[start::8] for start in range(8)))
    # Fail after a file has been superseded but before its replacement is in place.
    with inject_rename_failures(lambda path, name: name.startswith("batch=2/part-")):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            await_all(create_nearest_planes_job().start(spark, at, ONE_FILE_PER_BATCH))
    await_all(create_nearest_planes_job().start(spark, at, ONE_FILE_PER_BATCH))
    sink_df = decode_trusted(spark.read.parquet(at.sink), NEIGHBOUR_FORMAT)
    assert_equals_sql(sink_df, enrichers_sql.NEAREST_PLANES_ENRICHER, awkward_tables)

    commits = [
        ("address_enricher", n, 0, to_utc_datetime(0)) for n in {row[0] for row in rows}
    ]
    made_up.write_rows(tmp_path / "commits.parquet", "offset_commits", commits)
    resume_command = (
        f"resume --sink {tmp_path}/resumed --commits {tmp_path}/commits.parquet"
    )
    for line in (resume_command, f"decode --sink {tmp_path}/decoded"):
        cli.main([*line.split(), "--source", at.sink])
    preview_paths = Locations.under(str(tmp_path / "preview"), at.sink)
    await_all(topic_jobs.start_preview(spark, preview_paths, DRAIN, console=False))
    total_df = (
        spark.read.parquet(preview_paths.sink)
        .filter("place = 1")
        .agg(F.sum("batch_size"))
    )
    counts = [
        spark.read.parquet(f"{tmp_path}/{n}").count()
        for n in ("resumed/events", "decoded")
    ]
    assert [*counts, total_df.first()[0]] == [sink_df.count()] * 3


def test_result_store_reads_only_cells_affected_by_batch(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path), ["ms"], col("ms"))
    mock_compute = Mock(
        side_effect=lambda df: df.groupBy("ms").agg(F.sum("n").alias("n"))
    )
    for batch_id in range(20):
        # An event from 1970, a late event for the window from two batches ago, and a new window.
        times = [0, MIDNIGHT_MS + 1000 * (batch_id - 2), MIDNIGHT_MS + 1000 * batch_id]
        batch_df = spark.range(1, 2, numPartitions=1).select(explode(lit(times)), "id")
        mock_write = Mock()
        store.revise(
            batch_df.toDF("ms", "n"), batch_id, mock_write, compute=mock_compute
        )
        changed_df = mock_write.call_args.args[0].changed
        assert_same_rows(
            changed_df, list(zip(times, [batch_id + 1, 1 + (batch_id > 1), 1]))
        )
        assert mock_compute.call_count == batch_id + 1
        for file in (tmp_path / "journal" / "rows" / f"batch={batch_id - 2}").glob(
            "*.parquet"
        ):
            file.write_text("made unreadable for the test")
    batch_dirs = {
        Path(file).parent for file in store.index.latest_rows(before=20).inputFiles()
    }
    assert len(batch_dirs) == 5


def test_covering_ranges_exclude_widest_gaps(spark):
    time_col = col("id")
    times_df = spark.range(3).union(spark.range(MIDNIGHT_MS, MIDNIGHT_MS + 2))
    assert compute_covering_ranges(times_df, time_col, time_col + 5, 1) == [
        (0, 7),
        (MIDNIGHT_MS, MIDNIGHT_MS + 6),
    ]
    ranges = compute_covering_ranges(
        spark.range(0, 10**6, 100).union(times_df), time_col, time_col, 1
    )
    assert len(ranges) <= 64 and ranges[-1] == (MIDNIGHT_MS, MIDNIGHT_MS + 1)
    assert all(
        any(start <= ms <= end for start, end in ranges) for ms in range(0, 10**6, 100)
    )
    assert compute_covering_ranges(times_df.limit(0), time_col, time_col, 1) == []


def test_each_message_is_archived_or_quarantined_but_never_both(spark, at):
    rows = made_up.make_edge_case_rows()["position_messages"]
    write_source_files(at, "position_messages", rows[::2], rows[1::2])
    await_all(topic_jobs.start_archive(spark, at, ONE_FILE_PER_BATCH))
    archived_df, quarantined_df = (
        spark.read.parquet(p).select(*MESSAGE_KEY) for p in (at.sink, at.quarantine)
    )
    assert not quarantined_df.isEmpty()
    assert_same_rows(archived_df.union(quarantined_df), [row[:2] for row in rows])


def test_preview_prints_ten_untruncated_messages_per_delivery(spark, at, capfd):
    payloads = [f"{n} {'long ' * 40}" for n in range(12)]
    write_source_files(at, "neighbour_messages", make_message_rows(payloads, ms=10_000))
    await_all(topic_jobs.start_preview(spark, at, DRAIN))
    expected = [f"2\t{n + 1}\t0\t{n}\t{payloads[n]}\t12" for n in range(10)]
    assert capfd.readouterr().out.splitlines() == expected
