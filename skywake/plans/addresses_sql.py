"""DuckDB reference queries for :mod:`.addresses`."""

from skywake.sources.tables_sql import ADDRESS, CELLS, EVENTS, PAIRS, floor_time_sql

ADDRESS_BY_RULE = f"SELECT position_id, x, y, {ADDRESS} AS address FROM plane_positions"

ADDRESS_BY_RESOLVER = f"""
WITH places AS (
    SELECT x, y, count(*) AS events FROM plane_positions
    WHERE isfinite(x) AND isfinite(y) GROUP BY ALL
)
SELECT x AS latitude, y AS longitude, events, {ADDRESS} AS address, address IS NULL AS failed
FROM places
"""

ADDRESS_BY_CELL_LOOKUP = f"""
WITH {CELLS}
SELECT position_id, entry_id, address
FROM plane_positions LEFT JOIN cells ON lat_cell = floor(x) AND lon_cell = floor(y)
"""

ADDRESS_COMPONENTS = f"""
WITH {CELLS},
parts AS (
    SELECT lat_cell, lon_cell,
           list_filter(components, lambda c: list_contains(c.types, 'town'))[1] AS small,
           list_filter(components, lambda c: list_contains(c.types, 'province'))[1] AS middle,
           list_filter(components, lambda c: list_contains(c.types, 'country'))[1] AS large
    FROM cells
)
SELECT position_id, small.long_name AS town, middle.long_name AS province,
       large.long_name AS country, large.short_name AS country_code
FROM plane_positions LEFT JOIN parts ON lat_cell = floor(x) AND lon_cell = floor(y)
"""

ADDRESS_BY_ZONE = """
WITH edges AS (
    SELECT zone_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM geocode_zones
    WHERE len(outline) >= 3
      AND len(outline) = len(list_filter(outline, lambda c: isfinite(c.lat) AND isfinite(c.lon)))
),
holders AS (
    SELECT position_id, zone_id
    FROM plane_positions JOIN edges ON x >= least(a.lat, b.lat) AND x < greatest(a.lat, b.lat)
    WHERE isfinite(y)
    GROUP BY ALL
    HAVING count_if(y < (b.lon - a.lon) * (x - a.lat) / (b.lat - a.lat) + a.lon) % 2 = 1
)
SELECT position_id, count(zone_id) OVER (PARTITION BY position_id)::INT AS zones, zone_id, address
FROM plane_positions LEFT JOIN holders USING (position_id) LEFT JOIN geocode_zones USING (zone_id)
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY zone_level DESC, zone_id) = 1
"""

ADDRESS_TRAFFIC_PER_MINUTE = f"""
WITH {EVENTS}, {PAIRS},
gaps AS (SELECT id, min(distance) AS separation FROM pairs GROUP BY id)
SELECT coalesce({ADDRESS}, 'unknown') AS address, {floor_time_sql("event_ms", 60000)} AS minute_start_ms,
       count(*) AS events, count(DISTINCT plane_id) AS planes, avg(velocity) AS avg_velocity,
       max(velocity) AS max_velocity, min(separation) AS min_separation,
       count(*) FILTER (separation <= 0.05) AS crowded_events
FROM events LEFT JOIN gaps USING (id) GROUP BY ALL
"""

FASTEST_PLANES_PER_ADDRESS = f"""
WITH {EVENTS},
planes AS (
    SELECT {ADDRESS} AS address, {floor_time_sql("event_ms", 3600000)} AS hour_start_ms, plane_id,
           count(*) AS events, max(velocity) AS max_velocity, avg(velocity) AS avg_velocity
    FROM events WHERE velocity BETWEEN 0 AND 899 AND address IS NOT NULL GROUP BY ALL
)
SELECT address, hour_start_ms,
       row_number() OVER (PARTITION BY address, hour_start_ms
                          ORDER BY max_velocity DESC, plane_id)::INT AS place,
       plane_id, events, max_velocity, avg_velocity
FROM planes QUALIFY place <= 5
"""
