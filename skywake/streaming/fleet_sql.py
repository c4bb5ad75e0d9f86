"""DuckDB SQL queries that reproduce the final results of :mod:`.fleet`."""

from skywake.sources.tables_sql import (
    ADDRESS,
    EVENTS,
    VELOCITY_AGGREGATES,
    floor_time_sql,
)

STREAM_CLOSED_MINUTES = f"""
WITH {EVENTS},
on_time AS (SELECT * FROM events WHERE arrival_ms - event_ms BETWEEN 0 AND 120000)
SELECT plane_id, {floor_time_sql("event_ms", 60000)} AS window_start_ms, count(*) AS events,
       {VELOCITY_AGGREGATES}
FROM on_time WHERE window_start_ms + 60000 <= (SELECT max(event_ms) - 120000 FROM on_time)
GROUP BY ALL
"""

STREAM_SLIDING_VELOCITY = f"""
WITH {EVENTS},
windows AS (
    SELECT *, {floor_time_sql("event_ms", 10000)} - 10000 * unnest(range(6)) AS window_start_ms FROM events
)
SELECT plane_id, window_start_ms, count(*) AS events, {VELOCITY_AGGREGATES} FROM windows GROUP BY ALL
"""

STREAM_LATEST_PLANE_STATE = f"""
WITH {EVENTS}
SELECT plane_id, position_id, event_ms, x, y, z, velocity, {ADDRESS} AS address,
       count(*) OVER (PARTITION BY plane_id) AS events
FROM events WHERE event_ms <= arrival_ms
QUALIFY row_number() OVER (PARTITION BY plane_id ORDER BY event_ms DESC, position_id DESC) = 1
"""
