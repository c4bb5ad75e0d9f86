"""DuckDB SQL queries that reproduce the final results of :mod:`.enrichers`."""

from skywake.sources.tables_sql import (
    POSITION_MESSAGES,
    VELOCITY_MESSAGES,
    nearest_lists_sql,
    velocity_window_sql,
)

VELOCITY_ENRICHER = f"""
WITH {POSITION_MESSAGES}
SELECT plane_id, x, y, z, event_ms, velocity, {velocity_window_sql("bucket")} FROM events
"""

NEAREST_PLANES_ENRICHER = f"""
WITH {VELOCITY_MESSAGES}, {nearest_lists_sql()}
SELECT plane_id, x, y, z, event_ms, velocity, avg_velocity, max_velocity, min_velocity,
       nearest_planes
FROM events JOIN nearest USING (id)
"""

VELOCITY_ENRICHER_PER_BATCH = f"""
WITH {POSITION_MESSAGES}
SELECT topic_partition, topic_offset, batch_no, plane_id, x, y, z, event_ms, velocity,
       {velocity_window_sql("bucket, batch_no")}
FROM events
"""

NEAREST_PLANES_ENRICHER_PER_BATCH = f"""
WITH {VELOCITY_MESSAGES}, {nearest_lists_sql("same_batch")}
SELECT topic_partition, topic_offset, batch_no, plane_id, event_ms, nearest_planes
FROM events JOIN nearest USING (id)
"""
