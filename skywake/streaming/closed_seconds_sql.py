"""DuckDB reference query for the final output of :mod:`.closed_seconds`."""

from skywake.sources.tables_sql import (
    ARRIVAL_MS,
    POSITION_NUMERIC_FIELDS,
    decoded,
    nearest_lists_sql,
    velocity_window_sql,
)

_ON_TIME = f"event_ms BETWEEN {ARRIVAL_MS} - 120000 AND {ARRIVAL_MS}"

STREAM_CLOSED_SECONDS = f"""
WITH {decoded("position_messages", POSITION_NUMERIC_FIELDS, wanted=_ON_TIME)}, {nearest_lists_sql()}
SELECT topic_partition, topic_offset, plane_id, x, y, z, event_ms, velocity,
       {velocity_window_sql("bucket")}, nearest_planes
FROM events JOIN nearest USING (id)
WHERE (bucket + 1) * 1000 <= (SELECT max(event_ms) - 120000 FROM events)"""
