"""DuckDB SQL equivalents of the queries in :mod:`.quality`."""

from skywake.sources.tables_sql import ARRIVAL_MS, NEIGHBOUR_MESSAGES

PLANE_CLOCK_FAULTS = f"""
WITH reports AS (
    SELECT plane_id, event_ms, {ARRIVAL_MS} AS arrival_ms,
           CASE WHEN event_ms BETWEEN -86400000 AND 86400000 THEN 'at_epoch'
                WHEN abs(event_ms::HUGEINT - arrival_ms // 1000) <= 86400 THEN 'in_seconds'
                WHEN event_ms > arrival_ms THEN 'ahead' END AS fault
    FROM plane_positions WHERE plane_id IS NOT NULL AND event_ms IS NOT NULL
)
SELECT plane_id, count(*) AS reports, count(*) FILTER (fault = 'at_epoch') AS at_epoch,
       count(*) FILTER (fault = 'in_seconds') AS in_seconds,
       count(*) FILTER (fault = 'ahead') AS ahead,
       max(CASE WHEN fault = 'ahead' THEN event_ms - arrival_ms END) AS max_ahead_ms
FROM reports GROUP BY plane_id HAVING count(fault) > 0"""

PUBLISHED_CLAIMS_AUDIT = f"""
WITH {NEIGHBOUR_MESSAGES}
SELECT DATE '1970-01-01' + ({ARRIVAL_MS} // 86400000)::INT AS arrival_date, topic_partition,
       count(*) AS messages,
       count(*) FILTER (velocity NOT BETWEEN min_velocity AND max_velocity)
           AS velocity_out_of_bounds,
       count(*) FILTER (avg_velocity NOT BETWEEN min_velocity AND max_velocity)
           AS mean_out_of_bounds,
       count(*) FILTER (len(listed) > 5) AS too_many_neighbours,
       count(*) FILTER (list_contains([p.plane_id FOR p IN listed], plane_id)) AS lists_itself,
       count(*) FILTER (list_min([p.distance FOR p IN listed]) < 0) AS negative_distance,
       count(*) FILTER (list_unique(listed) < len(listed)) AS repeated_pair
FROM events GROUP BY ALL"""

TOPIC_OFFSET_GAPS = """
WITH messages AS (
    SELECT 'position_messages' AS topic, * FROM position_messages
    UNION ALL SELECT 'velocity_messages', * FROM velocity_messages
    UNION ALL SELECT 'neighbour_messages', * FROM neighbour_messages
)
SELECT topic, topic_partition,
       lag(topic_offset) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) + 1
           AS first_missing,
       topic_offset - 1 AS last_missing, topic_offset - first_missing AS missing
FROM messages QUALIFY missing > 0"""
