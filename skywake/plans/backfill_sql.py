"""DuckDB SQL equivalents of the queries in :mod:`.backfill`."""

from skywake.sources.tables_sql import (
    ADDRESS,
    EVENTS,
    nearest_lists_sql,
    velocity_window_sql,
)

ENRICHMENT_BACKFILL = f"""
WITH {EVENTS}, {nearest_lists_sql()}
SELECT position_id, plane_id, x, y, z, event_ms, velocity, {velocity_window_sql("bucket")},
       nearest_planes, {ADDRESS} AS address
FROM events JOIN nearest USING (id)
"""

LATE_EVENT_UPSERT = f"""
WITH {EVENTS}, {nearest_lists_sql()}
SELECT position_id, {velocity_window_sql("bucket")}, nearest_planes,
       CASE WHEN arrival_ms - event_ms > 60000 THEN 'inserted'
            WHEN max(arrival_ms - event_ms) OVER (PARTITION BY bucket) > 60000 THEN 'refreshed'
            ELSE 'kept' END AS merge_action
FROM events JOIN nearest USING (id)
"""
