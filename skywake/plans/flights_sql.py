"""DuckDB SQL equivalents of the queries in :mod:`.flights`."""

from skywake.sources.tables_sql import (
    ADDRESS,
    CELLS,
    EVENTS,
    POINTS,
    VELOCITY_AGGREGATES,
    floor_time_sql,
)

REPORT_DEDUPLICATION = f"""
WITH {EVENTS},
moments AS (
    SELECT min(position_id) AS position_id, count(*) AS copies,
           count(DISTINCT (x, y, z, velocity)) AS variants
    FROM events GROUP BY plane_id, event_ms
)
SELECT position_id, plane_id, x, y, z, event_ms, velocity, copies, variants
FROM moments JOIN events USING (position_id)
"""

FLIGHT_SESSIONS = f"""
WITH {POINTS}
SELECT plane_id, start_ms, max(event_ms) AS end_ms, count(*) AS points,
       sum(if(gap_ms <= 60000, leg, 0)) AS path_length, {VELOCITY_AGGREGATES}
FROM flown GROUP BY ALL
"""

TRACK_LEGS = f"""
WITH {POINTS}
SELECT position_id, plane_id, velocity, gap_ms, leg AS distance,
       leg * 360000000 / gap_ms AS implied_velocity,
       (velocity - velocity0) * 1000 / gap_ms AS acceleration, implied_velocity > 2000 AS is_jump
FROM legs WHERE gap_ms <= 60000
"""

TRACK_RESAMPLING = f"""
WITH {POINTS},
ticks AS (
    SELECT *,
           unnest(range({floor_time_sql("(event_ms - gap_ms)", 1000)} + 1000, event_ms, 1000)) AS tick_ms
    FROM legs WHERE gap_ms <= 10000
),
shares AS (SELECT *, (tick_ms - event_ms + gap_ms) / gap_ms AS f FROM ticks)
SELECT plane_id, event_ms AS tick_ms, x, y, z, velocity, false AS interpolated
FROM points WHERE event_ms % 1000 = 0
UNION ALL
SELECT plane_id, tick_ms, x0 + (x - x0) * f, y0 + (y - y0) * f, z0 + (z - z0) * f,
       velocity0 + (velocity - velocity0) * f, true
FROM shares
"""

ADDRESS_CROSSINGS = f"""
WITH {POINTS},
located AS (SELECT *, {ADDRESS} AS address FROM points WHERE address IS NOT NULL)
SELECT position_id, plane_id, event_ms, velocity, lag(address) OVER track AS from_address,
       address AS to_address, event_ms - lag(event_ms) OVER track AS gap_ms
FROM located WINDOW track AS (PARTITION BY plane_id ORDER BY event_ms)
QUALIFY from_address <> to_address AND gap_ms <= 60000
"""

ORIGIN_DESTINATION_FLOWS = f"""
WITH {POINTS}, {CELLS},
flights AS (
    SELECT plane_id, max(event_ms) - start_ms AS duration_ms,
           arg_min(coalesce(address, 'unknown'), event_ms) AS origin,
           arg_max(coalesce(address, 'unknown'), event_ms) AS destination
    FROM flown LEFT JOIN cells ON lat_cell = floor(x) AND lon_cell = floor(y)
    GROUP BY plane_id, start_ms HAVING count(*) > 1
)
SELECT origin, destination, count(*) AS flights, count(DISTINCT plane_id) AS planes,
       avg(duration_ms) AS avg_duration_ms
FROM flights GROUP BY ALL
"""
