"""Tests for topics and streaming jobs. Kafka options and records are checked without a broker."""

from __future__ import annotations

import json
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skywake.sources.topics import (
    KafkaTopic,
    FolderTopic,
    from_kafka_records,
    to_kafka_records,
    resolve_topic,
)
from skywake.streaming.address_job_sql import CHAINED_ENRICHERS
from skywake.streaming.broker import BROKER_SETTING, broker_topic_enrichers
from skywake.streaming.enrichers import (
    Scope,
    create_nearest_planes_job,
    create_velocity_job,
)
from skywake.streaming.journal import ResultStore
from skywake.streaming.runner import DRAIN, Locations, Pace, await_all
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    MIDNIGHT_MS,
    make_message_rows,
    to_utc_datetime,
    make_neighbour_payload,
    payload,
    write_rows,
)

ONE_FILE_PER_BATCH = Pace(interval=None, files_per_batch=1)


@pytest.fixture
def split_second(tmp_path) -> Locations:
    """Return job paths whose input splits one second of a plane's events across two files."""
    first_batch = make_message_rows(
        [payload(1, 100, velocity=100.0), payload(1, 300, velocity=300.0)]
    )
    second_batch = make_message_rows(
        [payload(1, 900, velocity=500.0)], 2, MIDNIGHT_MS + 5000
    )
    for file_index, rows in enumerate([first_batch, second_batch]):
        write_rows(
            tmp_path / "input" / f"{file_index}.parquet", "position_messages", rows
        )
    return Locations.under(str(tmp_path), str(tmp_path / "input"))


def read_mean_velocities(spark, at: Locations, scope: Scope) -> list[float]:
    await_all(create_velocity_job().start(spark, at, ONE_FILE_PER_BATCH, scope))
    events_df = create_velocity_job().published(spark, at.sink).orderBy("event_ms")
    return [event.avg_velocity for event in events_df.collect()]


def test_micro_batch_scope_aggregates_within_each_batch(spark, split_second):
    assert read_mean_velocities(spark, split_second, Scope.MICRO_BATCH) == [
        200,
        200,
        500,
    ]


def test_event_time_scope_updates_published_results(spark, split_second):
    assert read_mean_velocities(spark, split_second, Scope.EVENT_TIME) == [
        300,
        300,
        300,
    ]


def test_result_store_reads_only_batches_with_overlapping_seconds(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path), ["ms"], col("ms"))

    def aggregate_max(df):
        return df.groupBy("ms").agg(F.max("value").alias("value"))

    def process_batch(batch_id: int, *rows: tuple) -> list:
        batch_df = spark.createDataFrame(rows, "ms bigint, value bigint").coalesce(1)
        mock_write = Mock()
        store.revise(batch_df, batch_id, mock_write, aggregate_max)
        return mock_write.call_args.args[0].changed.collect()

    assert sorted(process_batch(0, (1000, 5), (1001, 5))) == [(1000, 5), (1001, 5)]
    assert process_batch(1, (2000, 5)) == [(2000, 5)]
    for file in (tmp_path / "journal" / "rows" / "batch=1").glob("*.parquet"):
        file.write_text("made unreadable for the test")
    assert process_batch(2, (1000, 4), (1001, 6)) == [(1001, 6)]


def test_rejects_existing_sink_with_new_checkpoint(spark, split_second, tmp_path):
    await_all(create_velocity_job().start(spark, split_second, DRAIN))
    with pytest.raises(ValueError, match="was not written from the checkpoint"):
        create_velocity_job().start(
            spark, replace(split_second, checkpoint=str(tmp_path / "new")), DRAIN
        )


def test_console_sink_prints_untruncated_payloads(spark, split_second, capfd):
    await_all(
        create_velocity_job().start(spark, replace(split_second, sink="console"), DRAIN)
    )
    velocity_stats = dict(avgVelocity=300.0, maxVelocity=500.0, minVelocity=100.0)
    assert payload(1, 900, velocity=500.0, **velocity_stats) in capfd.readouterr().out


def test_published_neighbours_use_wire_format_field_names(spark, tmp_path):
    rows = make_message_rows(
        [make_neighbour_payload(1, 0), make_neighbour_payload(2, 0, x=3.0, y=4.0)]
    )
    write_rows(tmp_path / "input.parquet", "velocity_messages", rows)
    at = Locations.under(str(tmp_path), str(tmp_path / "input.parquet"))
    await_all(create_nearest_planes_job().start(spark, at, DRAIN))
    first_message = (
        FolderTopic(at.sink).table(spark).all_rows().orderBy("topic_offset").first()
    )
    assert json.loads(first_message.payload) == json.loads(
        make_neighbour_payload(1, 0, pairs=[(5.0, 2)])
    )


def test_streaming_chain_matches_sql_and_stops_all_queries(spark, awkward_tables):
    result_df = broker_topic_enrichers(spark, awkward_tables)
    assert not spark.streams.active
    assert_matches_sql(result_df, CHAINED_ENRICHERS, awkward_tables)


def test_does_not_replay_into_configured_broker_by_default(
    spark, awkward_tables, tmp_path
):
    session = spark.newSession()
    session.conf.set(BROKER_SETTING, str(tmp_path))
    assert broker_topic_enrichers(session, awkward_tables).isEmpty()
    assert not list(tmp_path.rglob("*.parquet"))


def test_parses_kafka_options_from_url():
    topic = resolve_topic(
        "kafka://a.invalid:9092,b.invalid:9092/in?maxOffsetsPerTrigger=9&kafka.acks=1"
    )
    client_options = {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "kafka.acks": "1",
    }
    subscription_options = {
        "subscribe": "in",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }
    assert isinstance(topic, KafkaTopic)
    assert topic.reader_options() == client_options | subscription_options
    assert topic.writer_options() == client_options | {"topic": "in"}


def test_kafka_records_convert_to_messages_and_back_without_key(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    # The second value is deliberately not UTF-8.
    values = {"{}": b"{}", "\ufffd": b"\xff", None: None}
    records = [
        (b"key", value, 1, offset, to_utc_datetime(0))
        for offset, value in enumerate(values.values())
    ]
    messages_df = from_kafka_records(spark.createDataFrame(records, schema))
    assert_same_rows(
        messages_df,
        [
            (1, offset, to_utc_datetime(0), text, None)
            for offset, text in enumerate(values)
        ],
    )
    assert to_kafka_records(messages_df).columns == ["value"]


def test_rejects_kafka_sink_when_job_emits_corrections(spark, split_second):
    with pytest.raises(ValueError, match="cannot be corrected"):
        create_velocity_job().start(
            spark, replace(split_second, sink="kafka://broker.invalid:9092/out")
        )
