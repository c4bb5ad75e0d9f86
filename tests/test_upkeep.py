"""Tests for maintenance jobs: topic retention and ghost plane repair."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from skywake.plans.consumers import build_lag_report
from skywake.plans.ghosts import repair_ghosts
from skywake.plans.retention import expire_messages
from skywake.sources.folders import Folder
from skywake.sources.topics import FolderTopic
from tests.comparison import assert_same_rows
from tests.made_up import make_archive_rows, to_dataframe, to_utc_datetime

DAY_MS = 86_400_000


def test_retention_keeps_unconsumed_recent_and_last_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    old_rows = [
        (partition, offset, to_utc_datetime(0), None)
        for partition in (0, 1)
        for offset in range(4)
    ]
    new_rows = [
        (2, offset, to_utc_datetime(ms), "x")
        for offset, ms in enumerate([DAY_MS - 1, DAY_MS, 2 * DAY_MS])
    ]
    for batch_id, rows in enumerate([old_rows, new_rows]):
        topic.publish(
            to_dataframe(spark, "neighbour_messages", rows).repartition(3), batch_id
        )
    # Consumer group "a" has rewound to offset 2, and partition 1 has no committed offsets.
    commits = [
        ("a", 0, 4, to_utc_datetime(1)),
        ("a", 0, 2, to_utc_datetime(2)),
        ("b", 0, 3, to_utc_datetime(3)),
    ]
    commits = to_dataframe(spark, "offset_commits", commits)
    initial_lag = build_lag_report(topic.messages(spark), commits).toArrow()

    with patch.object(Folder, "rename", side_effect=OSError), pytest.raises(OSError):
        expire_messages(topic, commits)
    assert_same_rows(topic.messages(spark), old_rows + new_rows)

    retained_rows = [old_rows[2], old_rows[3], old_rows[7], *new_rows[1:]]
    for expired_counts in ([2, 3, 1], [0, 0, 0]):
        report_df = expire_messages(topic, commits)
        assert_same_rows(report_df, list(zip([0, 1, 2], [2, 1, 2], expired_counts)))
        assert_same_rows(topic.messages(spark), retained_rows)
    assert len(list(tmp_path.glob("_retained/1/*/*/*.parquet"))) == 1
    assert_same_rows(build_lag_report(topic.messages(spark), commits), initial_lag)

    appended_rows = [(0, 9, to_utc_datetime(2 * DAY_MS), "y")]
    topic.publish(to_dataframe(spark, "neighbour_messages", appended_rows), 2)
    assert_same_rows(topic.messages(spark), retained_rows + appended_rows)


def test_retention_rejects_files_outside_published_batches(spark, awkward_tables):
    with pytest.raises(ValueError, match="published batches"):
        expire_messages(
            FolderTopic(awkward_tables), to_dataframe(spark, "offset_commits", [])
        )


def test_ghost_repair_writes_each_row_once_with_resolved_plane_id(
    either_spark, tmp_path
):
    reports = [(1, ms, 0.0, 0.0, 0.0, 5.0) for ms in (0, 1)]
    reports += [(ghost_id, 0, 0.0, 0.0, 0.0, 5.0) for ghost_id in range(100, 200)]
    reports += [(100, 7, None, 0.0, 0.0, 5.0), (None, 0, 0.0, 0.0, 0.0, 5.0)]
    positions_df = to_dataframe(
        either_spark, "plane_positions", make_archive_rows(reports)
    )
    assert repair_ghosts(positions_df, str(tmp_path)).count() == 100
    repaired_df = either_spark.read.parquet(str(tmp_path / "positions"))
    expected = [
        (position_id, row[0] and 1, row[0])
        for position_id, row in enumerate(reports, 1)
    ]
    assert_same_rows(
        repaired_df.select("position_id", "plane_id", "reported_plane_id"), expected
    )
