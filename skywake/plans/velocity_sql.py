"""DuckDB SQL equivalents of the queries in :mod:`.velocity`."""

from skywake.sources.tables_sql import (
    EVENTS,
    POINTS,
    VELOCITY_AGGREGATES,
    floor_time_sql,
    velocity_window_sql,
)

VELOCITY_STATS_PER_SECOND = f"""
WITH {EVENTS}
SELECT plane_id, bucket, count(*) AS events, {VELOCITY_AGGREGATES} FROM events GROUP BY ALL
"""

VELOCITY_MINUTE_WINDOW = f"""
SELECT position_id, plane_id, {floor_time_sql("event_ms", 60000)} AS window_start_ms, velocity,
       {velocity_window_sql("window_start_ms", "CASE WHEN isfinite(velocity) THEN velocity END")}
FROM plane_positions WHERE plane_id IS NOT NULL AND event_ms IS NOT NULL
"""

VELOCITY_ROLLUP = f"""
WITH {EVENTS},
widths AS (SELECT *, unnest([60000, 3600000, 86400000])::BIGINT AS width_ms FROM events),
windows AS (SELECT *, {floor_time_sql("event_ms", "width_ms")} AS window_start_ms FROM widths)
SELECT width_ms, window_start_ms, plane_id, count(*) AS events, {VELOCITY_AGGREGATES}
FROM windows GROUP BY width_ms, window_start_ms, ROLLUP (plane_id)
"""

VELOCITY_OUTLIERS = f"""
WITH {EVENTS}
SELECT position_id, plane_id, event_ms, velocity,
       median(velocity) OVER w AS median_velocity, count(*) OVER w AS events
FROM events WINDOW w AS (PARTITION BY plane_id, {floor_time_sql("event_ms", 60000)})
QUALIFY count(*) OVER w >= 5 AND abs(velocity - median_velocity) > 100
"""

VELOCITY_SMOOTHING = f"""
WITH {POINTS}
SELECT position_id, plane_id, event_ms, velocity,
       list_reduce(list(velocity) OVER (PARTITION BY plane_id, start_ms ORDER BY event_ms),
                   lambda smoothed, v: 0.2 * v + 0.8 * smoothed) AS smoothed_velocity
FROM flown
"""
