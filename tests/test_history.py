"""Tests for backfills and merges of the enriched history, and for its underlying batch tables."""

from __future__ import annotations

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from skywake.operators.enrich import enriched
from skywake.plans.backfill import EnrichedHistory
from skywake.sources import batch_table
from skywake.sources.batch_table import BatchTable
from skywake.sources.folders import Folder
from tests.comparison import assert_same_rows
from tests.made_up import MIDNIGHT_MS, make_archive_rows, to_dataframe

DAY_MS = 86_400_000


def positions(spark, reports: list[tuple], first_id: int = 1):
    """Build an archive DataFrame from (plane ID, time, velocity), using the plane ID as x."""
    full_reports = [
        (plane_id, ms, float(plane_id), 0.0, 0.0, velocity)
        for plane_id, ms, velocity in reports
    ]
    return to_dataframe(
        spark, "plane_positions", make_archive_rows(full_reports, first_id)
    )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    history = EnrichedHistory(spark, str(tmp_path), width_ms=60_000, k=1)
    old_reports = [
        (1, MIDNIGHT_MS - 1, 1.0),
        (1, MIDNIGHT_MS, 1.0),
        (1, MIDNIGHT_MS + DAY_MS, 1.0),
    ]
    history.backfill(
        positions(spark, [*old_reports, (1, MIDNIGHT_MS, None), (1, None, 1.0)])
    )
    new_reports = [(1, MIDNIGHT_MS - 1, 2.0)] + [
        (n, MIDNIGHT_MS + 9000 * n, 2.0) for n in (1, 2, 4)
    ]
    history.backfill(
        positions(spark, new_reports), [date(2025, 3, 2), date(2025, 3, 3)]
    )

    assert_same_rows(
        history.read().select(
            "position_id", "velocity", "nearest_planes", "event_date"
        ),
        [
            (1, 1.0, [], date(2025, 3, 1)),
            (2, 2.0, [(1.0, 2)], date(2025, 3, 2)),
            (3, 2.0, [(1.0, 1)], date(2025, 3, 2)),
            (4, 2.0, [(2.0, 2)], date(2025, 3, 2)),
        ],
    )
    assert_same_rows(
        history.quarantine.latest_partitions().select("position_id"), [(5,)]
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    history = EnrichedHistory(spark, str(tmp_path))
    base_reports = [(1, MIDNIGHT_MS, 1.0), (2, MIDNIGHT_MS + 5000, 1.0)]
    base_reports += [(3, MIDNIGHT_MS - DAY_MS, 1.0), (4, -5, 1.0)]
    history.backfill(positions(spark, [*base_reports, (5, MIDNIGHT_MS + DAY_MS, 1.0)]))
    # The first report corrects record 5's timestamp; the last is in a bucket that spans two dates.
    late_reports = [(5, MIDNIGHT_MS + 1, 1.0), (1, MIDNIGHT_MS + 2, 3.0), (6, 5, 1.0)]
    snapshot = history.read().toArrow()

    with patch.object(Folder, "rename", side_effect=OSError), pytest.raises(OSError):
        history.merge(positions(spark, late_reports, first_id=5))
    assert_same_rows(history.read(), snapshot)

    for _ in range(2):
        history.merge(positions(spark, late_reports, first_id=5))
    assert (history.events.next_batch(), history.merges.next_batch()) == (1, 1)
    expected_df = enriched(positions(spark, base_reports + late_reports)).drop(
        "arrived_at", "bucket"
    )
    assert_same_rows(history.read().select(*expected_df.columns), expected_df)
    actions = [
        row.merge_action for row in history.read().orderBy("position_id").collect()
    ]
    assert actions == ["refreshed", "kept", "kept", "refreshed"] + ["inserted"] * 3


def test_merge_writes_only_affected_buckets_and_is_superseded_by_backfill(
    spark, tmp_path
):
    history = EnrichedHistory(spark, str(tmp_path))
    reports = [(n % 2, MIDNIGHT_MS + 500 * n, 1.0) for n in range(200)]
    history.backfill(positions(spark, reports))
    history.merge(
        positions(spark, [(7, MIDNIGHT_MS + 3001, 1.0), (7, 5, 1.0)], first_id=900)
    )
    assert_same_rows(
        history.merges.all_rows().select("position_id"), [(7,), (8,), (900,), (901,)]
    )
    assert (history.events.all_rows().count(), history.read().count()) == (200, 202)

    history.backfill(positions(spark, reports[:10]), [date(2025, 3, 2)])
    expected = [(n, "kept") for n in range(1, 11)] + [(901, "inserted")]
    assert_same_rows(history.read().select("position_id", "merge_action"), expected)


def get_shuffled_columns(df, capsys) -> set[str]:
    capsys.readouterr()
    df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_backfill_writes_few_files_without_shuffling_enriched_rows(
    spark, tmp_path, capsys
):
    history = EnrichedHistory(spark, str(tmp_path))
    shuffled_columns = set()
    events_df = positions(
        spark, [(n % 3, MIDNIGHT_MS + n * DAY_MS // 50, 1.0) for n in range(500)]
    )
    written_dfs = []
    original_write = type(events_df).write.fget
    write_spy = property(lambda df: written_dfs.append(df) or original_write(df))
    with patch.object(type(events_df), "write", write_spy):
        history.backfill(events_df)
    for df in written_dfs:
        shuffled_columns |= get_shuffled_columns(df, capsys)
    assert "velocity" in shuffled_columns and "nearest_planes" not in shuffled_columns
    assert len(history.read().inputFiles()) < 10 + spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "width_ms, broadcast_bytes", [(1000, 500), (300, 500), (1000, 1)]
)
def test_merge_when_refreshed_rows_exceed_broadcast_threshold(
    spark, tmp_path, capsys, width_ms, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.skywake.broadcast_bytes", broadcast_bytes)
    history = EnrichedHistory(session, str(tmp_path), width_ms)
    base_reports = [(n % 7, MIDNIGHT_MS + 20 * n, float(n)) for n in range(200)]
    history.backfill(positions(session, [*base_reports, (8, MIDNIGHT_MS + 9000, 1.0)]))
    # The first report corrects record 201's timestamp, leaving its previous bucket empty.
    late_reports = [(8, MIDNIGHT_MS + 1, 1.0), (9, MIDNIGHT_MS + 2001, 2.0)]
    history.merge(positions(session, late_reports, first_id=201))

    actual_df = EnrichedHistory(session, str(tmp_path)).read()
    expected_df = enriched(
        positions(session, base_reports + late_reports), width_ms
    ).drop("arrived_at", "bucket")
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)
    if (width_ms, broadcast_bytes) == (1000, 500):
        assert "nearest_planes" not in get_shuffled_columns(actual_df, capsys)


def test_later_batches_update_and_delete_rows_across_compacted_runs(spark, tmp_path):
    schema = "id int, value string, withdrawn boolean"
    table = BatchTable(spark, str(tmp_path), schema, ["id"], sort_by="id")
    assert table.latest_rows().isEmpty()

    def upsert(batch_id: int, *rows: tuple) -> None:
        table.upsert(spark.createDataFrame(rows, schema).coalesce(1), batch_id)

    with patch.object(batch_table, "RUN_BATCHES", 2):
        upsert(0, (1, "a", False), (2, "a", False), (3, "a", False))
        upsert(1, (1, "b", False), (2, None, True))
        upsert(1, (1, "written twice", False))
        assert_same_rows(table.latest_rows(), [(1, "b"), (3, "a")])
        upsert(2, (2, "c", False))
        upsert(3, (3, None, True))
        upsert(4, (4, "d", False))
        assert_same_rows(table.latest_rows(), [(1, "b"), (2, "c"), (4, "d")])
        assert_same_rows(
            table.latest_rows(col("id") > 1, before=3), [(2, "c"), (3, "a")]
        )
        batch_dirs = {path.split("/")[-2] for path in table.latest_rows().inputFiles()}
    assert batch_dirs == {"batch=3", "batch=4"}
    compacted_df = spark.read.parquet(str(tmp_path / "_runs-of-2" / "batch=3"))
    assert_same_rows(compacted_df.select("id"), [(2,), (3,)])
