"""DuckDB SQL equivalents of the queries in :mod:`.payloads`."""

from skywake.sources.tables_sql import (
    NEIGHBOUR_MESSAGES,
    POSITION_MESSAGES,
    POSITION_NUMERIC_FIELDS,
    VELOCITY_NUMERIC_FIELDS,
    decoded,
)


def _invalid_messages_sql(table: str, numeric_fields: dict[str, str]) -> str:
    columns = {"planeId": "plane_id", "timestamp": "event_ms", **numeric_fields}
    bad_field_exprs = ", ".join(
        f"if(isfinite({c}), NULL, '{name}')" for name, c in sorted(columns.items())
    )
    has_missing_field = " OR ".join(f"(doc ->> '{name}') IS NULL" for name in columns)
    return rf"""(
    WITH {decoded(table, numeric_fields)}
    SELECT '{table}' AS topic, topic_partition, topic_offset, payload,
           CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
                WHEN doc IS NULL THEN 'malformed'
                WHEN {has_missing_field} THEN 'missing_field'
                ELSE 'bad_value' END AS reason,
           list_filter([{bad_field_exprs}], lambda name: name IS NOT NULL AND doc IS NOT NULL) AS bad_fields
    FROM decoded WHERE NOT valid
)"""


DECODE_PERMISSIVE = f"""
WITH {POSITION_MESSAGES}
SELECT topic_partition, topic_offset, plane_id, x, y, z, event_ms, velocity FROM decoded
"""

DECODE_STRICT_BATCHES = f"""
WITH {NEIGHBOUR_MESSAGES}
SELECT batch_no, count(*) AS messages, count(*) FILTER (NOT valid) AS invalid_messages,
       bool_and(valid) AS passed, min(topic_partition) FILTER (NOT valid) AS bad_partition,
       first(topic_offset ORDER BY topic_partition, topic_offset) FILTER (NOT valid) AS bad_offset
FROM decoded GROUP BY batch_no
"""

QUARANTINE_BAD_MESSAGES = f"""
{_invalid_messages_sql("position_messages", POSITION_NUMERIC_FIELDS)}
UNION ALL
{_invalid_messages_sql("velocity_messages", VELOCITY_NUMERIC_FIELDS)}
"""

DECODE_NEIGHBOUR_LISTS = f"""
WITH {NEIGHBOUR_MESSAGES},
pairs AS (SELECT DISTINCT id, unnest(listed) AS pair FROM events)
SELECT topic_partition, topic_offset,
       count(pair) OVER (PARTITION BY id ORDER BY pair.distance, pair.plane_id)::INT AS place,
       plane_id, pair.plane_id AS neighbour_id, pair.distance AS distance
FROM events LEFT JOIN pairs USING (id)
"""

NEIGHBOUR_PAGERANK = f"""
WITH RECURSIVE {NEIGHBOUR_MESSAGES},
mentions AS (SELECT DISTINCT id, plane_id AS source, unnest(listed).plane_id AS target FROM events),
links AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM mentions WHERE source <> target GROUP BY source, target
),
planes AS (SELECT source AS plane_id FROM links UNION SELECT target FROM links),
scores(step, plane_id, score) AS (
    SELECT 0, plane_id, 1 / count(*) OVER () FROM planes
    UNION ALL
    SELECT step + 1, plane_id,
           0.15 / count(*) OVER () + 0.85 * (coalesce(inflow, 0)
               + avg(if(plane_id IN (SELECT source FROM links), 0, score)) OVER ())
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS inflow FROM scores JOIN links ON plane_id = source
        GROUP BY target
    ) ON plane_id = target
    WHERE step < 20
)
SELECT plane_id, score, (SELECT count(*) FROM links WHERE target = plane_id) AS listed_by
FROM scores WHERE step = 20
"""

TOPIC_FIELD_PROFILE = r"""
WITH topics AS (
    SELECT 'position_messages' AS topic, * FROM position_messages
    UNION ALL SELECT 'velocity_messages', * FROM velocity_messages
    UNION ALL SELECT 'neighbour_messages', * FROM neighbour_messages
),
documents AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM topics),
fields AS (
    SELECT topic, arrived_at, unnest(json_keys(doc)) AS field_name,
           unnest(json_extract(doc, '$.*')) AS value
    FROM documents WHERE json_type(doc) = 'OBJECT'
)
SELECT topic, field_name,
       CASE WHEN regexp_full_match(value, '-?\d+') THEN 'integer'
            WHEN json_type(value) = 'DOUBLE' THEN 'decimal'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(value)) END AS kind,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM fields GROUP BY ALL
"""
