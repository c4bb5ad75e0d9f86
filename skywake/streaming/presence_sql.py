"""DuckDB SQL queries that reproduce the final results of :mod:`.presence`."""

from skywake.sources.tables_sql import ARRIVAL_MS, CELLS, EVENTS

STREAM_ADDRESS_VISITS = f"""
WITH {EVENTS}, {CELLS},
located AS (
    SELECT *,
           event_ms - lag(event_ms) OVER (PARTITION BY plane_id, address ORDER BY event_ms) AS gap
    FROM events JOIN cells ON lat_cell = floor(x) AND lon_cell = floor(y) WHERE address IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000)
              OVER (PARTITION BY plane_id, address ORDER BY event_ms) AS visit
    FROM located
)
SELECT plane_id, address, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS events,
       avg(velocity) AS avg_velocity
FROM numbered GROUP BY plane_id, address, visit
"""

STREAM_SIGNAL_LOSS = f"""
WITH heard AS (
    SELECT DISTINCT plane_id, event_ms FROM plane_positions
    WHERE plane_id IS NOT NULL AND event_ms <= {ARRIVAL_MS}
)
SELECT plane_id, event_ms AS last_heard_ms,
       lead(event_ms) OVER (PARTITION BY plane_id ORDER BY event_ms) AS resumed_ms,
       resumed_ms - event_ms AS silence_ms
FROM heard QUALIFY coalesce(resumed_ms, max(event_ms) OVER ()) > event_ms + 10000
"""
