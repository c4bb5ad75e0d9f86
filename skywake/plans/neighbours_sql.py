"""DuckDB SQL equivalents of the queries in :mod:`.neighbours`."""

from skywake.sources.tables_sql import ADDRESS, DISTANCE, EVENTS, PAIRS, floor_time_sql

_PLANE_RANKS = f"""{EVENTS}, {PAIRS},
gaps AS (
    SELECT bucket, plane_id, other_plane_id AS neighbour_id, min(distance) AS distance
    FROM pairs GROUP BY ALL
),
ranks AS (
    SELECT bucket, plane_id,
           row_number() OVER (PARTITION BY bucket, plane_id ORDER BY distance, neighbour_id)::INT
           AS place, neighbour_id, distance
    FROM gaps
)"""

NEAREST_FIVE_RANKED = f"""
WITH {EVENTS}, {PAIRS},
ranks AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, other_plane_id, other_id) AS n
    FROM pairs QUALIFY n <= 5
)
SELECT position_id, coalesce(n, 0)::INT AS place, other_id AS neighbour_position_id,
       other_plane_id AS neighbour_plane_id, distance
FROM events LEFT JOIN ranks USING (id)
"""

NEAREST_DISTINCT_PLANES = f"WITH {_PLANE_RANKS} SELECT * FROM ranks WHERE place <= 5"

NEAREST_PLANES_FIVE_MINUTES = f"""
WITH {EVENTS},
standing AS (
    SELECT *, {floor_time_sql("event_ms", 300000)} AS window_start_ms FROM events
    QUALIFY row_number() OVER (PARTITION BY window_start_ms, plane_id
                               ORDER BY event_ms DESC, position_id DESC) = 1
)
SELECT a.window_start_ms, a.plane_id, a.position_id,
       coalesce(list_sort(list({{distance: {DISTANCE}, plane_id: b.plane_id}})
                          FILTER (b.plane_id IS NOT NULL))[:5], []) AS nearest_planes
FROM standing a LEFT JOIN standing b
  ON a.window_start_ms = b.window_start_ms AND a.plane_id <> b.plane_id
GROUP BY 1, 2, 3
"""

NEAREST_ACROSS_SECONDS = f"""
WITH {EVENTS},
entered AS (SELECT *, bucket + unnest([-1, 0, 1]) AS near_bucket FROM events)
SELECT a.position_id, b.position_id AS neighbour_position_id, b.plane_id AS neighbour_plane_id,
       {DISTANCE} AS distance, a.bucket <> b.bucket AS other_bucket
FROM events a LEFT JOIN entered b
  ON a.bucket = b.near_bucket AND a.plane_id <> b.plane_id AND abs(a.event_ms - b.event_ms) <= 500
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance, b.plane_id, b.position_id) = 1
"""

MUTUAL_NEAREST_PLANES = f"""
WITH {_PLANE_RANKS}
SELECT a.plane_id AS plane_a, b.plane_id AS plane_b, count(*) AS buckets,
       min(a.bucket) AS first_bucket, max(a.bucket) AS last_bucket, min(a.distance) AS min_distance
FROM ranks a JOIN ranks b
  ON a.bucket = b.bucket AND a.neighbour_id = b.plane_id AND b.neighbour_id = a.plane_id
WHERE a.place = 1 AND b.place = 1 AND a.plane_id < b.plane_id
GROUP BY ALL
"""

CLOSEST_APPROACH_PER_PLANE = f"""
WITH {EVENTS},
own AS (SELECT *, {floor_time_sql("event_ms", 86400000)} AS day_start_ms, {ADDRESS} AS address FROM events)
SELECT a.plane_id, a.day_start_ms, a.event_ms, a.velocity, a.address,
       b.plane_id AS other_plane_id, b.velocity AS other_velocity, {DISTANCE} AS distance
FROM own a JOIN events b ON a.bucket = b.bucket AND a.plane_id <> b.plane_id
QUALIFY row_number() OVER (PARTITION BY a.plane_id, a.day_start_ms
                           ORDER BY distance, a.id, b.id) = 1
"""
