"""DuckDB reference queries for the final output of :mod:`.address_job`."""

from skywake.sources.tables_sql import (
    ADDRESS,
    NEIGHBOUR_MESSAGES,
    POSITION_MESSAGES,
    nearest_lists_sql,
    velocity_window_sql,
)

ADDRESS_ENRICHER = f"""
WITH {NEIGHBOUR_MESSAGES}
SELECT plane_id, x, y, z, event_ms, velocity, avg_velocity, max_velocity, min_velocity,
       list_sort(list_distinct(listed)) AS nearest_planes, {ADDRESS} AS address
FROM events
"""

CHAINED_ENRICHERS = f"""
WITH {POSITION_MESSAGES}, {nearest_lists_sql()}
SELECT plane_id, x, y, z, event_ms, velocity, {velocity_window_sql("bucket")}, nearest_planes,
       {ADDRESS} AS address
FROM events JOIN nearest USING (id)
"""

ADDRESS_ENRICHER_COMMITS = f"""
WITH {NEIGHBOUR_MESSAGES}
SELECT 'address_enricher' AS consumer_group, batch_no, topic_partition,
       min(topic_offset) AS from_offset,
       1 + max(max(topic_offset)) OVER (PARTITION BY topic_partition ORDER BY batch_no)
       AS next_offset,
       count(*) FILTER (valid) AS written, count(*) FILTER (NOT valid) AS set_aside
FROM decoded GROUP BY batch_no, topic_partition
"""
