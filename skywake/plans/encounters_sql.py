"""DuckDB SQL equivalents of the queries in :mod:`.encounters`."""

from skywake.sources.tables_sql import EVENTS, GEOLOCATED_EVENTS, PAIRS, POINTS

# Label each of ``nodes(graph, node)`` with the lowest node ID reachable via ``links(graph, a, b)``.
_COMPONENTS = """
arcs AS (SELECT graph, a, b FROM links UNION SELECT graph, b, a FROM links),
reached(graph, node, origin) AS (
    SELECT graph, node, node FROM nodes
    UNION
    SELECT r.graph, b, origin FROM reached r JOIN arcs ON r.graph = arcs.graph AND node = a
    WHERE origin < b
),
labels AS (SELECT graph, node, min(origin) AS component FROM reached GROUP BY ALL),
components AS (SELECT *, count(*) OVER (PARTITION BY graph, component) AS size FROM labels)"""

_CLUSTERS = f"""RECURSIVE {EVENTS}, {PAIRS},
nodes AS (SELECT DISTINCT bucket AS graph, plane_id AS node FROM events),
links AS (SELECT bucket AS graph, plane_a AS a, plane_b AS b FROM close_planes),
{_COMPONENTS}"""

CLOSE_EVENT_PAIRS = f"""
WITH {EVENTS}, {PAIRS}
SELECT id AS position_a, other_id AS position_b, bucket, plane_id AS plane_a,
       other_plane_id AS plane_b, distance
FROM pairs WHERE plane_id < other_plane_id AND distance <= 0.05
"""

ENCOUNTER_EPISODES = f"""
WITH {EVENTS}, {PAIRS},
gaps AS (
    SELECT *, bucket - lag(bucket) OVER (PARTITION BY plane_a, plane_b ORDER BY bucket) AS gap
    FROM close_planes
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 5) OVER (PARTITION BY plane_a, plane_b ORDER BY bucket) AS n
    FROM gaps
)
SELECT plane_a, plane_b, min(bucket) AS first_bucket, max(bucket) AS last_bucket,
       count(*) AS close_buckets, min(min_distance) AS min_distance,
       first(bucket ORDER BY min_distance, bucket) AS closest_bucket
FROM numbered GROUP BY plane_a, plane_b, n
"""

PREDICTED_CONFLICTS = f"""
WITH {POINTS},
speeds AS (
    SELECT *, (x - x0) / (gap_ms / 1000) AS u, (y - y0) / (gap_ms / 1000) AS v,
           (z - z0) / (gap_ms / 1000) AS w, ((bucket + 1) * 1000 - event_ms) / 1000 AS remaining
    FROM legs QUALIFY event_ms = max(event_ms) OVER (PARTITION BY plane_id, bucket)
),
courses AS (
    SELECT bucket, plane_id, u, v, w,
           x + u * remaining AS x, y + v * remaining AS y, z + w * remaining AS z
    FROM speeds WHERE gap_ms <= 10000 AND sqrt(u * u + v * v + w * w) <= 0.01
),
relative AS (
    SELECT a.bucket, a.plane_id AS plane_a, b.plane_id AS plane_b, a.x - b.x AS x, a.y - b.y AS y,
           a.z - b.z AS z, a.u - b.u AS u, a.v - b.v AS v, a.w - b.w AS w
    FROM courses a JOIN courses b ON a.bucket = b.bucket AND a.plane_id < b.plane_id
),
closest AS (
    SELECT *, u * u + v * v + w * w AS closing,
           if(closing = 0, 0, greatest(0, least(60, -(x * u + y * v + z * w) / closing))) AS t,
           sqrt((x + u * t) ^ 2 + (y + v * t) ^ 2 + (z + w * t) ^ 2) AS d
    FROM relative
)
SELECT bucket, plane_a, plane_b, if(d < 1e-9, 0, d) AS min_distance,
       if(t < 1e-9, 0, t) AS seconds_ahead
FROM closest WHERE d <= 0.02
"""

PROXIMITY_CLUSTERS = f"""
WITH {_CLUSTERS}
SELECT graph AS bucket, node AS plane_id, component AS cluster_id, size AS cluster_size
FROM components
"""

CONVOY_DETECTION = f"""
WITH {_CLUSTERS},
clusters AS (
    SELECT graph AS bucket, list(node ORDER BY node) AS members
    FROM components WHERE size >= 3 GROUP BY graph, component
),
runs AS (
    SELECT *, bucket - row_number() OVER (PARTITION BY members ORDER BY bucket) AS run FROM clusters
)
SELECT members[1] AS lead_plane_id, min(bucket) AS first_bucket, max(bucket) AS last_bucket, members
FROM runs GROUP BY members, run HAVING count(*) >= 3
"""

ENCOUNTER_GROUPS = f"""
WITH RECURSIVE {EVENTS}, {PAIRS},
nodes AS (SELECT DISTINCT 0 AS graph, plane_id AS node FROM events),
links AS (SELECT DISTINCT 0 AS graph, plane_a AS a, plane_b AS b FROM close_planes),
{_COMPONENTS}
SELECT node AS plane_id, component AS group_id, size AS group_size, count(b) AS partners
FROM components LEFT JOIN arcs ON node = a GROUP BY ALL
"""

DENSITY_HOTSPOTS = f"""
WITH RECURSIVE {GEOLOCATED_EVENTS},
busy AS (
    SELECT floor(x * 16)::INT AS square_x, floor(y * 16)::INT AS square_y, count(*) AS events,
           count(DISTINCT plane_id) AS planes
    FROM mapped GROUP BY ALL HAVING planes >= 2
),
nodes AS (SELECT *, 0 AS graph, row_number() OVER (ORDER BY square_x, square_y) AS node FROM busy),
links AS (
    SELECT 0 AS graph, p.node AS a, q.node AS b FROM nodes p JOIN nodes q
      ON q.square_x BETWEEN p.square_x - 1 AND p.square_x + 1 AND abs(p.square_y - q.square_y) <= 1
),
{_COMPONENTS}
SELECT own.square_x, own.square_y, own.events, own.planes, head.square_x AS hotspot_x,
       head.square_y AS hotspot_y, size AS hotspot_squares
FROM components c JOIN nodes own ON c.node = own.node JOIN nodes head ON c.component = head.node
"""
