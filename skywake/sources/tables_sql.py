"""Shared DuckDB SQL fragments for building the reference queries.

They favour obvious correctness over scalability: they compare all pairs and sort entire tracks.
"""

from __future__ import annotations

ADDRESS = """
CASE WHEN abs(x + y) < 2147483648 AND trunc(x + y) % 7 >= 0
     THEN ['USA', 'Ukraine', 'Russia', 'Belarus', 'France', 'Egypt', 'UK']
          [(trunc(x + y) % 7)::INT + 1]
END"""

DISTANCE = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))"

ARRIVAL_MS = "(epoch_us(arrived_at) // 1000)"

VELOCITY_AGGREGATES = """
avg(velocity) AS avg_velocity, max(velocity) AS max_velocity, min(velocity) AS min_velocity"""

EVENTS = f"""
events AS (
    SELECT *, position_id AS id, event_ms // 1000 AS bucket, {ARRIVAL_MS} AS arrival_ms,
           {ARRIVAL_MS} // 5000 AS batch_no
    FROM plane_positions
    WHERE plane_id IS NOT NULL AND event_ms IS NOT NULL
      AND isfinite(x) AND isfinite(y) AND isfinite(z) AND isfinite(velocity)
)"""

GEOLOCATED_EVENTS = f"""{EVENTS},
mapped AS (SELECT * FROM events WHERE abs(x) <= 90 AND abs(y) <= 180)"""

POINTS = f"""{GEOLOCATED_EVENTS},
points AS (
    SELECT * FROM mapped
    QUALIFY position_id = min(position_id) OVER (PARTITION BY plane_id, event_ms)
),
legs AS (
    SELECT *, event_ms - lag(event_ms) OVER track AS gap_ms, lag(velocity) OVER track AS velocity0,
           lag(x) OVER track AS x0, lag(y) OVER track AS y0, lag(z) OVER track AS z0,
           sqrt((x - x0) * (x - x0) + (y - y0) * (y - y0) + (z - z0) * (z - z0)) AS leg
    FROM points WINDOW track AS (PARTITION BY plane_id ORDER BY event_ms)
),
flown AS (
    SELECT *, max(CASE WHEN gap_ms <= 60000 THEN NULL ELSE event_ms END)
              OVER (PARTITION BY plane_id ORDER BY event_ms) AS start_ms
    FROM legs
)"""

CELLS = """
cells AS (
    SELECT * FROM geocode_cells
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY lat_cell, lon_cell)
)"""

PAIRS = f"""
pairs AS (
    SELECT a.bucket, a.id, a.plane_id, b.id AS other_id, b.plane_id AS other_plane_id,
           a.batch_no = b.batch_no AS same_batch, {DISTANCE} AS distance
    FROM events a JOIN events b ON a.bucket = b.bucket AND a.plane_id <> b.plane_id
),
close_planes AS (
    SELECT bucket, plane_id AS plane_a, other_plane_id AS plane_b,
           min(distance) AS min_distance, count(*) AS event_pairs
    FROM pairs WHERE distance <= 0.05 AND plane_id < other_plane_id GROUP BY ALL
)"""

POSITION_NUMERIC_FIELDS = {"x": "x", "y": "y", "z": "z", "velocity": "velocity"}
VELOCITY_NUMERIC_FIELDS = POSITION_NUMERIC_FIELDS | {
    "avgVelocity": "avg_velocity",
    "maxVelocity": "max_velocity",
    "minVelocity": "min_velocity",
}


def floor_time_sql(time_ms: str, width: int | str) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``width``."""
    return f"({time_ms} - ({time_ms} % {width} + {width}) % {width})"


def velocity_window_sql(group: str, velocity: str = "velocity") -> str:
    """Return window expressions for avg, max and min velocity per plane and ``group``."""
    over_clause = f"OVER (PARTITION BY plane_id, {group})"
    return ", ".join(
        f"{agg}({velocity}) {over_clause} AS {agg}_velocity"
        for agg in ("avg", "max", "min")
    )


def nearest_lists_sql(condition: str = "true") -> str:
    """Build the ``nearest`` CTE: each event's five nearest neighbours, deduplicated.

    Only pairs that match ``condition`` are considered.
    """
    return f"""{PAIRS},
first_five AS (
    SELECT DISTINCT id, distance, other_plane_id FROM pairs WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, other_plane_id) <= 5
),
nearest AS (
    SELECT id, coalesce(list_sort(list({{distance: distance, plane_id: other_plane_id}})
                                  FILTER (distance IS NOT NULL)), []) AS nearest_planes
    FROM events LEFT JOIN first_five USING (id) GROUP BY id
)"""


def _json_integer_sql(value: str) -> str:
    is_integer = rf"regexp_full_match({value}, '-?\d+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({value}::TEXT AS BIGINT) END"


def _json_number_sql(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR {value}::TEXT IN ('"NaN"', '"Infinity"', '"-Infinity"')
                    THEN ({value} ->> '$')::DOUBLE END"""


def decoded(
    table: str,
    numeric_fields: dict[str, str],
    neighbours: bool = False,
    wanted: str = "true",
) -> str:
    """Build CTEs that parse a table's JSON messages.

    ``decoded`` contains every message; ``events`` contains the valid ones that match ``wanted``.
    """
    numeric_exprs = ", ".join(
        _json_number_sql(f"(doc -> '{name}')") + f" AS {column}"
        for name, column in numeric_fields.items()
    )
    all_finite = " AND ".join(
        f"isfinite({column})" for column in numeric_fields.values()
    )
    neighbours_json = "(doc -> 'nearestPlanes')" if neighbours else "'[]'::JSON"
    plane_id = _json_integer_sql("(doc -> 'planeId')")
    event_ms = _json_integer_sql("(doc -> 'timestamp')")
    distance = _json_number_sql("(p -> '_1')")
    neighbour_id = _json_integer_sql("(p -> '_2')")
    return f"""
documents AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
                   THEN payload::JSON END AS doc
    FROM {table}
),
fields AS (
    SELECT *, {plane_id} AS plane_id, {event_ms} AS event_ms, {numeric_exprs},
           coalesce(json_type({neighbours_json}), 'NULL') AS list_kind,
           list_transform(coalesce(json_extract({neighbours_json}, '$[*]'), []),
                          lambda p: {{distance: {distance}, plane_id: {neighbour_id}}}) AS listed
    FROM documents
),
decoded AS (
    SELECT *, {ARRIVAL_MS} // 5000 AS batch_no, event_ms // 1000 AS bucket,
           topic_partition || ':' || topic_offset AS id,
           coalesce(plane_id IS NOT NULL AND event_ms IS NOT NULL AND {all_finite}
                    AND list_kind IN ('NULL', 'ARRAY')
                    AND len(listed) = len(list_filter(
                        listed, lambda p: isfinite(p.distance) AND p.plane_id IS NOT NULL)),
                    false) AS valid
    FROM fields
),
events AS (SELECT * FROM decoded WHERE valid AND {wanted})"""


POSITION_MESSAGES = decoded("position_messages", POSITION_NUMERIC_FIELDS)
VELOCITY_MESSAGES = decoded("velocity_messages", VELOCITY_NUMERIC_FIELDS)
NEIGHBOUR_MESSAGES = decoded(
    "neighbour_messages", VELOCITY_NUMERIC_FIELDS, neighbours=True
)
