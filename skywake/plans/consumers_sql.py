"""DuckDB SQL equivalents of the queries in :mod:`.consumers`."""

from skywake.sources.tables_sql import ADDRESS, NEIGHBOUR_MESSAGES

LATEST_COMMITS = """
commits AS (
    SELECT consumer_group, topic_partition,
           last(next_offset ORDER BY committed_at, next_offset) AS committed_offset
    FROM offset_commits GROUP BY ALL
)"""

CONSUMER_LAG = f"""
WITH {LATEST_COMMITS},
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM commits)) AS consumer_group
    FROM neighbour_messages
)
SELECT consumer_group, topic_partition, committed_offset, max(topic_offset) + 1 AS end_offset,
       count(*) FILTER (topic_offset >= committed_offset) AS pending,
       min(arrived_at) FILTER (topic_offset >= committed_offset) AS oldest_pending_at
FROM offered LEFT JOIN commits USING (consumer_group, topic_partition) GROUP BY ALL
"""

ADDRESS_ENRICHER_RESUME = f"""
WITH {NEIGHBOUR_MESSAGES}, {LATEST_COMMITS}
SELECT topic_partition, topic_offset, plane_id, event_ms, {ADDRESS} AS address
FROM events JOIN commits USING (topic_partition)
WHERE consumer_group = 'address_enricher' AND topic_offset >= committed_offset
"""
