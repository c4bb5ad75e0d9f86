"""Builders for small test tables. All planes, locations and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Midnight UTC at the start of 2 March 2025.
MIDNIGHT_MS = 1_740_873_600_000
HOT_PLANE_ID = 5_000_000_007

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIMESTAMP = pa.timestamp("us", "UTC")
_MESSAGE_FIELDS = dict(
    topic_partition=_LONG, topic_offset=_LONG, arrived_at=_TIMESTAMP, payload=_TEXT
)
_ADDRESS_COMPONENT = pa.struct(
    dict(long_name=_TEXT, short_name=_TEXT, types=pa.list_(_TEXT))
)
_VERTEX = pa.struct(dict(lat=_DOUBLE, lon=_DOUBLE))
TABLE_SCHEMAS = {
    "plane_positions": dict(
        position_id=_LONG,
        plane_id=_LONG,
        event_ms=_LONG,
        x=_DOUBLE,
        y=_DOUBLE,
        z=_DOUBLE,
        velocity=_DOUBLE,
        arrived_at=_TIMESTAMP,
    ),
    "position_messages": _MESSAGE_FIELDS,
    "velocity_messages": _MESSAGE_FIELDS,
    "neighbour_messages": _MESSAGE_FIELDS,
    "offset_commits": dict(
        consumer_group=_TEXT,
        topic_partition=_LONG,
        next_offset=_LONG,
        committed_at=_TIMESTAMP,
    ),
    "geocode_calls": dict(
        call_id=_LONG,
        called_at=_TIMESTAMP,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        http_status=_INT,
        latency_ms=_INT,
        body=_TEXT,
    ),
    "geocode_cells": dict(
        entry_id=_LONG,
        lat_cell=_INT,
        lon_cell=_INT,
        address=_TEXT,
        components=pa.list_(_ADDRESS_COMPONENT),
    ),
    "geocode_zones": dict(
        zone_id=_LONG, zone_level=_INT, address=_TEXT, outline=pa.list_(_VERTEX)
    ),
    "plane_labels": dict(plane_id=_LONG, plane_class=_TEXT),
}


def to_utc_datetime(ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in the column order of the named input table."""
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def to_dataframe(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table_name, rows), path)


def make_archive_rows(reports: list[tuple], first_id: int = 1) -> list[tuple]:
    """Build archive rows from (plane_id, event_ms, x, y, z, velocity) reports."""
    return [
        (n, *report, to_utc_datetime(MIDNIGHT_MS))
        for n, report in enumerate(reports, first_id)
    ]


def make_message_rows(
    payloads: list[str | None], first_offset: int = 0, ms: int = MIDNIGHT_MS
) -> list[tuple]:
    """Build message rows in partition 0 with consecutive offsets and the same arrival time."""
    return [
        (0, offset, to_utc_datetime(ms), text)
        for offset, text in enumerate(payloads, first_offset)
    ]


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all input tables to Parquet. Tables that are not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)


def payload(plane_id, ms, x=0.0, y=0.0, z=0.0, velocity=100.0, **more) -> str:
    """Serialize a position message in the producers' JSON format."""
    fields = dict(
        planeId=plane_id, x=x, y=y, z=z, timestamp=ms, velocity=velocity, **more
    )
    return json.dumps(fields, separators=(",", ":"))


def make_neighbour_payload(plane_id, ms, x=0.0, y=0.0, pairs=()) -> str:
    """Serialize a neighbour message with the given (distance, plane_id) pairs."""
    velocity_stats = dict(avgVelocity=100.0, maxVelocity=100.0, minVelocity=100.0)
    neighbours = [
        {"_1": distance, "_2": neighbour_id} for distance, neighbour_id in pairs
    ]
    return payload(plane_id, ms, x, y, **velocity_stats, nearestPlanes=neighbours)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build rows for all tables, covering hot keys, ties, duplicates, bad timestamps and nulls."""
    rng = random.Random(7)
    positions = _make_positions(rng)
    plane_ids = sorted({row[1] for row in positions} - {None})
    velocity_stats = dict(avgVelocity=2.5, maxVelocity=4.0, minVelocity=1.0)

    def make_neighbour_fields() -> dict:
        pairs = [
            {"_1": rng.randrange(4) / 8, "_2": rng.choice(plane_ids)} for _ in range(4)
        ]
        variants = [
            pairs,
            pairs[:1] * 6,
            [{"_1": -1.5, "_2": 404}],
            [],
            None,
            [3],
            [{"_1": 0.5}],
        ]
        return velocity_stats | {
            "nearestPlanes": rng.choices(variants, [30, 3, 3, 3, 1, 1, 1])[0]
        }

    return {
        "plane_positions": positions,
        "position_messages": _make_messages(rng, positions, dict),
        "velocity_messages": _make_messages(rng, positions, lambda: velocity_stats),
        "neighbour_messages": _make_messages(rng, positions, make_neighbour_fields),
        "offset_commits": _make_offset_commits(),
        "geocode_calls": _make_geocoder_calls(rng),
        "geocode_cells": _make_address_cells(rng),
        "geocode_zones": _make_zones(rng),
        "plane_labels": [
            (plane_id, rng.choice(["jet", "rotor", None])) for plane_id in plane_ids[3:]
        ],
    }


def _make_positions(rng: random.Random) -> list[tuple]:
    reports = []
    # A hot-key plane on a sinusoidal path spanning midnight, with gaps at and just over the thresholds.
    ms = MIDNIGHT_MS - 200_000
    for step in range(260):
        ms += {60: 10_000, 90: 10_001, 200: 60_000, 230: 60_001}.get(
            step, rng.randint(1, 1500)
        )
        x_offset = (ms - MIDNIGHT_MS) / 400_000
        velocity = rng.choice([700.0, 701.0, 705.0, 710.0, 9999.0])
        reports.append(
            (
                HOT_PLANE_ID,
                ms,
                1 + x_offset,
                1 + math.sin(step / 9) / 300,
                0.1,
                velocity,
            )
        )
    # Planes flying in trail (the last is missing one report), plus crossing traffic.
    for second in range(-6, 7):
        ms = MIDNIGHT_MS + 1000 * second
        for plane_id in range(1, 4 if second == 2 else 5):
            reports.append(
                (
                    plane_id,
                    ms + plane_id - 1,
                    plane_id / 25 + second / 500,
                    0.0,
                    0.05,
                    720.0,
                )
            )
        reports.append((-8, ms + 499, 0.17, 0.06 - second / 700, 0.051, 500.0 + second))
    # A dense one-second window: distance ties, a Gaussian cluster, a hot key, duplicates and co-located planes.
    dense_points = [(100 + i, i % 6 / 32, i // 6 / 32, 0.0) for i in range(36)]
    dense_points += [
        (rng.randint(200, 230), *(rng.gauss(0, 0.4) for _ in "xyz")) for _ in range(90)
    ]
    dense_points += [(300, 2 + rng.random() / 50, -1.5, 0.01) for _ in range(70)]
    dense_points += [
        (400 + i % 20, -0.0 if i % 2 else 0.0, 0.0, 0.0) for i in range(40)
    ]
    ms = MIDNIGHT_MS + 30_000
    reports += [
        (plane_id, ms + rng.randrange(1000), *coords, float(plane_id))
        for plane_id, *coords in dense_points
    ]
    reports += [(301, ms + 5, 2.01, -1.51, 0.0, 0.0)] * 150
    # A one-second window where duplicates have only two neighbour candidates, both from one other plane.
    ms = MIDNIGHT_MS + 500_000
    reports += [(301, ms, 3.0, 3.0, 0.0, 5.0)] * 70 + [
        (302, ms + 501, -3.0, -4.0, 0.0, 5.0)
    ] * 2
    # Near-epoch, far-future and out-of-range timestamps, followed by invalid sensor readings.
    timestamps = [
        -60_001,
        -1500,
        -1000,
        -999,
        -1,
        0,
        999,
        1000,
        MIDNIGHT_MS + 10**10,
        10**17,
        -(10**17),
    ]
    reports += [
        (plane_id, ms, plane_id / 100, -0.5, 0.0, 10.0)
        for ms in timestamps
        for plane_id in (11, 12)
    ]
    valid_report = (13, MIDNIGHT_MS + 30_100, 0.5, 0.5, 0.1, 300.0)
    reports += [(None, *valid_report[1:]), (13, None, *valid_report[2:])]
    for col_index in range(2, 6):
        for bad_value in (None, math.nan, math.inf, -math.inf, -999.0, 3e12, -1.0):
            reports.append(
                (*valid_report[:col_index], bad_value, *valid_report[col_index + 1 :])
            )

    def sample_arrival_ms(ms: int | None) -> int:
        delay_ms = rng.choices(
            [80, 4000, 60_000, 60_001, 200_000, -5000], [80, 8, 2, 2, 3, 2]
        )[0]
        return (ms if ms and abs(ms - MIDNIGHT_MS) < 10**7 else MIDNIGHT_MS) + delay_ms

    arrivals = sorted(
        ((sample_arrival_ms(report[1]), report) for report in reports),
        key=lambda r: r[0],
    )
    return [
        (position_id, *report, to_utc_datetime(arrival_ms))
        for position_id, (arrival_ms, report) in enumerate(arrivals, 1)
    ]


def _make_messages(
    rng: random.Random, positions: list[tuple], make_extra_fields
) -> list[tuple]:
    rows = []
    for position_id, *report, arrived_at in positions:
        text = payload(*report, **make_extra_fields())
        for literal in ("NaN", "Infinity", "-Infinity"):
            text = text.replace(f":{literal}", f':"{literal}"')
        # Deliberately malformed payloads, followed by unusual but valid ones.
        variants = [
            None,
            " \n",
            "hello",
            text[:-1],
            f"[{text}]",
            "{}",
            "17",
            text + " 1",
        ]
        variants += [
            text.replace("planeId", "planeID"),
            text.replace('"x":', '"x":"1","w":'),
        ]
        variants += [text.replace(",", " ,\n"), '{"inner":{"x":"é}"},' + text[1:]]
        if rng.random() < 0.08:
            text = rng.choice(variants)
        rows.append(
            (rng.choice([0, 0, 0, 1, 2, 3]), 2**33 + 3 * position_id, arrived_at, text)
        )
    return rows


def _make_offset_commits() -> list[tuple]:
    earlier = to_utc_datetime(MIDNIGHT_MS)
    later = to_utc_datetime(MIDNIGHT_MS + 1)
    commits = [
        ("address_enricher", 0, 2000, earlier),
        ("address_enricher", 0, 700, later),
        ("address_enricher", 0, 700, later),
        ("address_enricher", 1, 900, later),
        ("address_enricher", 1, 1500, later),
        ("address_enricher", 2, 10**6, later),
        ("address_enricher", 9, 0, later),
        ("Address_Enricher", 3, 0, later),
    ]
    return [
        (group, partition, 2**33 + offset, committed_at)
        for group, partition, offset, committed_at in commits
    ]


def _make_geocoder_calls(rng: random.Random) -> list[tuple]:
    coords = [(2.01, -1.51)] * 6 + [
        (0.0, 0.0),
        (-0.0, 0.0),
        (None, 1.0),
        (math.nan, 1.0),
    ]
    coords += [(91.0, 0.0), (1.1, 1.1), (0.8, 0.99), (-0.1, -0.2)]
    calls = []
    for call_id in range(400):
        ms = (
            MIDNIGHT_MS
            + rng.choice([-90_000_000, -7_200_000, 0, 0])
            + rng.randrange(9) * 6001
        )
        status = rng.choice([200, 200, 200, 299, 300, 503, None])
        latency_ms = rng.randrange(90) if status else None
        body = rng.choice(["Alder", "Birch", "", None])
        calls.append(
            (
                call_id,
                to_utc_datetime(ms),
                *rng.choice(coords),
                status,
                latency_ms,
                body,
            )
        )
    return (
        calls
        + calls[:30]
        + [(400, to_utc_datetime(MIDNIGHT_MS + 10**8), 1.0, 1.0, None, None, None)]
    )


def _make_address_cells(rng: random.Random) -> list[tuple]:
    components = [
        ("Alder", "AL", ["town", "town"]),
        (None, None, ["town"]),
        ("Moor", "MO", [None, "province"]),
        ("Elm", "EL", ["Country"]),
        ("Ærø", "AE", ["country"]),
        ("Fir", "FI", None),
        None,
    ]
    cells = [(x, y) for x in range(-2, 3) for y in range(-2, 3)] * 2
    addresses = ["Alder", " ALDER ", "Ærø", "Birch", None]
    return [
        (
            entry_id,
            *cell,
            rng.choice(addresses),
            rng.choice([rng.sample(components, 5), None, []]),
        )
        for entry_id, cell in enumerate(rng.sample(cells, 40))
    ]


def _make_zones(rng: random.Random) -> list[tuple]:
    def make_star_polygon(num_vertices: int, radius: float) -> list[tuple]:
        x, y = rng.uniform(-1, 2), rng.uniform(-2, 1)
        polar_coords = [
            (i / num_vertices * math.tau, radius * rng.uniform(0.2, 1))
            for i in range(num_vertices)
        ]
        return [
            (x + r * math.cos(angle), y + r * math.sin(angle))
            for angle, r in polar_coords
        ]

    polygons = [
        make_star_polygon(num_vertices, radius)
        for num_vertices in (3, 7, 60)
        for radius in (0.5, 2, 6)
    ]
    polygons += [
        polygons[4][::-1],
        polygons[5] + polygons[5][:1],
        None,
        [],
        polygons[8][:2],
    ]
    polygons += [
        polygons[8] + [vertex] for vertex in (None, (None, 0.0), (math.nan, 0.0))
    ]
    polygons.append([(-2000.5, -7.5), (-2000.5, 7.5), (-0.25, 0.125)])
    return [
        (i, i % 3 + 1, f"Zone {i % 5}", polygon) for i, polygon in enumerate(polygons)
    ]
