"""Tests for geocoder clients and the jobs that call them. No test opens a network connection."""

from __future__ import annotations

import math
import sys
import threading
import uuid
from collections import Counter
from contextlib import closing
from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from skywake.functions.address import rule_address
from skywake.operators.geocode import with_geocoded_address
from skywake.plans.addresses import geocode_archive
from skywake.plans.consumers import AddressConsumer, build_lag_report
from skywake.plans.geocoder_log import GeocodeCache
from skywake.plans.geocoder_log_sql import GEOCODE_CACHE_UPSERT
from skywake.sources.geocoder import (
    STUB_GEOCODING_SERVICE,
    ClientPool,
    GeocodingService,
    HttpGeocoder,
    NoAddressError,
    RuleGeocoder,
)
from skywake.sources.messages import NEIGHBOUR_FORMAT, decode
from skywake.sources.tables import read_with_schema_check, read_table
from skywake.streaming.address_job import (
    addressed_table,
    get_commit_log,
    start_address_job,
    with_address,
)
from skywake.streaming.runner import (
    DRAIN,
    Intake,
    Locations,
    await_all,
    quarantine_table,
)
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    MIDNIGHT_MS,
    to_dataframe,
    make_message_rows,
    to_utc_datetime,
    make_neighbour_payload,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPECTED_COUNTRIES = {
    0.3: "USA",
    -0.5: "USA",
    -7.0: "USA",
    1.99: "Ukraine",
    8.0: "Ukraine",
    6.5: "UK",
}
EXPECTED_COUNTRIES |= dict.fromkeys([-1.0, -8.2, 2.0**31, 3e12, math.inf, math.nan])


class FlakyGeocoder:
    """Fake geocoder that logs its calls. Fails once at latitude 1 and always at latitude 2."""

    def __init__(self, log_dir: Path) -> None:
        self.log = log_dir / uuid.uuid4().hex
        self.calls = []

    def lookup(self, latitude: float, longitude: float) -> str:
        self.calls.append(latitude)
        if latitude == 2 or latitude == 1 and self.calls.count(1) == 1:
            raise ConnectionError
        if latitude == 3:
            raise NoAddressError
        return f"{latitude:.0f}/{longitude:.0f}"

    def close(self) -> None:
        self.log.write_text(" ".join(map(str, self.calls)))


def unavailable_geocoder():
    raise RuntimeError("no client can be made")


class FailingCloseClient(RuleGeocoder):
    def close(self) -> None:
        raise ConnectionError


class FlakyClientFactory:
    """Client factory that fails on the first attempt and succeeds afterwards."""

    attempts = 0

    def __call__(self) -> RuleGeocoder:
        self.attempts += 1
        return RuleGeocoder() if self.attempts > 1 else unavailable_geocoder()


def make_mock_http_client(status: int, body: bytes = b"") -> tuple[HttpGeocoder, Mock]:
    connection = Mock()
    connection.getresponse.return_value = Mock(status=status, read=lambda: body)
    url = "http://geocoder.invalid:8080/geocode"
    return HttpGeocoder(url, connect=Mock(return_value=connection)), connection


def test_rule_geocoder_matches_column_expression(spark):
    coords_df = spark.createDataFrame(
        [(coord_sum, 0.0) for coord_sum in EXPECTED_COUNTRIES], "x double, y double"
    )
    assert [row[0] for row in coords_df.select(rule_address()).collect()] == list(
        EXPECTED_COUNTRIES.values()
    )
    for coord_sum, address in EXPECTED_COUNTRIES.items():
        if address:
            assert RuleGeocoder().lookup(0.0, coord_sum) == address
        else:
            with pytest.raises(NoAddressError):
                RuleGeocoder().lookup(0.0, coord_sum)


def test_http_client_sends_coordinates_and_returns_body():
    client, connection = make_mock_http_client(200, "Ærø".encode())
    assert client.lookup(1.5, -2e30) == "Ærø"
    connection.request.assert_called_once_with(
        "GET", "/geocode?latitude=1.5&longitude=-2e%2B30"
    )


@pytest.mark.parametrize(
    "status, error",
    [(404, NoAddressError), (429, ConnectionError), (503, ConnectionError)],
)
def test_http_client_distinguishes_permanent_from_transient_errors(status, error):
    with pytest.raises(error):
        make_mock_http_client(status)[0].lookup(0.0, 0.0)


def test_http_client_closes_broken_connection():
    client, connection = make_mock_http_client(200)
    connection.request.side_effect = TimeoutError
    with pytest.raises(TimeoutError):
        client.lookup(0.0, 0.0)
    connection.close.assert_called_once()


def test_lookups_are_deduplicated_by_coordinates(either_spark, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("calls")
    output_dir = tmp_path_factory.mktemp("geocoded")
    latitudes = (
        [0.0, -0.0] * 60 + [float(n) for n in range(1, 50)] * 2 + [None, math.nan]
    )
    rows = made_up.make_archive_rows(
        [(1, MIDNIGHT_MS, x, 7.0, None, None) for x in latitudes]
    )
    positions_df = to_dataframe(either_spark, "plane_positions", rows)
    service = GeocodingService(partial(FlakyGeocoder, log_dir), retries=2, clients=3)
    result = geocode_archive(positions_df, str(output_dir), service)

    client_logs = [log.read_text().split() for log in log_dir.iterdir()]
    call_counts = Counter(
        float(latitude) for calls in client_logs for latitude in calls
    )
    assert call_counts == dict.fromkeys(range(50), 1) | {1: 2, 2: 3}
    assert len(client_logs) == 3
    assert (result.lookups, result.failures) == (50, 2)
    addresses = {n: f"{n}/7" for n in range(50) if n not in (2, 3)}
    expected = [(row[0], addresses.get(row[3])) for row in rows]
    assert_same_rows(result.positions.select("position_id", "address"), expected)


@pytest.mark.parametrize(
    "connect, failures",
    [(unavailable_geocoder, 2), (FlakyClientFactory(), 0), (FailingCloseClient, 0)],
)
def test_connect_or_close_failure_does_not_drop_events(
    spark, tmp_path, connect, failures
):
    rows = made_up.make_archive_rows(
        [(1, MIDNIGHT_MS, x, 0.0, None, None) for x in (0.0, 0.5, 0.5)]
    )
    service = GeocodingService(connect, retries=1, clients=1)
    result = geocode_archive(
        to_dataframe(spark, "plane_positions", rows), str(tmp_path), service
    )
    assert (result.lookups, result.failures) == (2, failures)
    assert_same_rows(
        result.positions.select("address"), [(None if failures else "USA",)] * 3
    )


def test_client_pool_runs_one_concurrent_lookup_per_connection():
    barrier = threading.Barrier(4, timeout=20)
    connections = []

    def stub_connection(host: str, timeout: float) -> Mock:
        connection = Mock()
        connection.request.side_effect = lambda *_: barrier.wait()
        echo_response = Mock(
            status=200, read=lambda: connection.request.call_args.args[1].encode()
        )
        connection.getresponse.return_value = echo_response
        connections.append(connection)
        return connection

    connect = partial(HttpGeocoder, "http://geocoder.invalid/", connect=stub_connection)
    with closing(ClientPool(GeocodingService(connect, connections=4))) as pool:
        responses = pool.answers(range(12), range(12))
    assert responses == [f"/?latitude={n}&longitude={n}" for n in range(12)]
    assert [connection.close.call_count for connection in connections] == [1] * 4


def test_stub_geocoder_plan_has_no_python_udf_or_shuffle(spark, awkward_tables):
    events_df = decode(
        read_table(spark, awkward_tables, "neighbour_messages"), NEIGHBOUR_FORMAT
    )
    plan = (
        with_address(events_df, STUB_GEOCODING_SERVICE)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Arrow", "Python", "Exchange"))


def test_cached_tiles_skip_lookup(spark):
    coords_df = spark.createDataFrame(
        [(0.1, 0.1), (0.3, 0.1), (None, 0.1)], "x double, y double"
    )
    cache_df = spark.createDataFrame(
        [(0, 0, "Known")], "lat_tile int, lon_tile int, address string"
    )
    geocoded_df = with_geocoded_address(coords_df, GeocodingService(), cache_df)
    assert_same_rows(
        geocoded_df, [(0.1, 0.1, "Known"), (0.3, 0.1, "USA"), (None, 0.1, None)]
    )


def test_failed_batch_commits_no_output_or_offsets(spark, tmp_path, capfd, caplog):
    caplog.set_level("INFO", "skywake")
    paths = Locations.under(str(tmp_path), str(tmp_path / "input"))
    rows = make_message_rows(
        [make_neighbour_payload(n, 0, x=-1.0 * (n % 2)) for n in range(14)] + ["oops"]
    )
    made_up.write_rows(tmp_path / "input" / "0.parquet", "neighbour_messages", rows)
    with pytest.raises(StreamingQueryException, match="offset 14: malformed"):
        await_all(start_address_job(spark, paths, DRAIN, intake=Intake.STRICT))
    assert addressed_table(spark, paths.sink).all_rows().isEmpty()
    assert get_commit_log(spark, paths).deliveries().isEmpty()

    await_all(start_address_job(spark, paths, DRAIN))
    output_df = (
        addressed_table(spark, paths.sink).all_rows().select("plane_id", "address")
    )
    assert_same_rows(output_df, [(n, None if n % 2 else "USA") for n in range(14)])
    quarantined_df = quarantine_table(spark, paths.quarantine).all_rows()
    assert_same_rows(quarantined_df, [(*rows[-1], "malformed", [])])
    assert capfd.readouterr().out.count("|[] ") == 10
    assert "14 events, lookups failed for 7" in caplog.text

    topic_df = to_dataframe(
        spark, "neighbour_messages", rows + make_message_rows([None] * 2, 20)
    )
    commits_df = read_with_schema_check(
        spark, f"{paths.checkpoint}/offset_commits", "offset_commits"
    )
    expected_lag = [("address_enricher", 0, 15, 22, 2, to_utc_datetime(MIDNIGHT_MS))]
    assert_same_rows(build_lag_report(topic_df, commits_df), expected_lag)


def test_consumer_recovers_interrupted_run_then_reads_only_new_messages(
    spark, tmp_path
):
    rows = make_message_rows(
        [make_neighbour_payload(n, 0) if n != 3 else "oops" for n in range(8)]
    )
    initial_df, full_df = (
        to_dataframe(spark, "neighbour_messages", chunk) for chunk in (rows[:6], rows)
    )
    commits_df = to_dataframe(
        spark,
        "offset_commits",
        [("address_enricher", 0, 2, to_utc_datetime(4 * 10**12))],
    )
    failing_consumer = AddressConsumer(spark, str(tmp_path))
    with patch.object(
        failing_consumer.events, "append", side_effect=OSError
    ), pytest.raises(OSError):
        failing_consumer.catch_up(initial_df, commits_df)
    assert failing_consumer.commits.all_rows().isEmpty()

    consumer = AddressConsumer(spark, str(tmp_path))
    for offsets in ([2, 4, 5], [2, 4, 5, 6, 7], [2, 4, 5, 6, 7]):
        consumer.catch_up(full_df, commits_df)
        assert (
            sorted(row.topic_offset for row in consumer.events.all_rows().collect())
            == offsets
        )
    quarantined_df = consumer.quarantine.all_rows()
    assert_same_rows(quarantined_df.select("topic_offset", "payload"), [(3, "oops")])


def test_cache_merge_is_idempotent_and_order_independent(
    spark, awkward_tables, tmp_path
):
    calls_df = read_table(spark, awkward_tables, "geocode_calls")
    cache = GeocodeCache(spark, tmp_path)
    cache.merge_calls(
        calls_df.filter(calls_df.called_at >= to_utc_datetime(MIDNIGHT_MS))
    )
    cache.merge_calls(calls_df)
    assert_matches_sql(cache.read(), GEOCODE_CACHE_UPSERT, awkward_tables)
