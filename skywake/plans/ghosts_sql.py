"""DuckDB SQL equivalent of the query in :mod:`.ghosts`."""

from skywake.sources.tables_sql import EVENTS

GHOST_PLANE_REPAIR = f"""
WITH {EVENTS},
counted AS (SELECT plane_id, event_ms, x, y, z, velocity, count(*) AS n FROM events GROUP BY ALL),
sized AS (
    SELECT *, count(*) OVER plane AS reports, (sum(n) OVER plane)::BIGINT AS events
    FROM counted WINDOW plane AS (PARTITION BY plane_id)
),
shares AS (
    SELECT a.plane_id AS ghost_plane_id, b.plane_id AS owner_plane_id, a.reports,
           count(*) AS shared_reports, a.events
    FROM sized a JOIN sized b USING (event_ms, x, y, z, velocity)
    WHERE b.reports > a.reports GROUP BY ALL
)
SELECT * FROM shares WHERE 2 * shared_reports > reports
QUALIFY 1 = row_number() OVER (
    PARTITION BY ghost_plane_id ORDER BY shared_reports DESC, owner_plane_id
)
"""
