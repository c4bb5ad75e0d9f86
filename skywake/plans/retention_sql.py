"""DuckDB SQL equivalent of the query in :mod:`.retention`."""

from skywake.plans.consumers_sql import LATEST_COMMITS

TOPIC_RETENTION = f"""
WITH {LATEST_COMMITS}
SELECT topic_partition, topic_offset, arrived_at, payload
FROM neighbour_messages m
QUALIFY topic_offset = max(topic_offset) OVER (PARTITION BY topic_partition)
     OR arrived_at >= max(arrived_at) OVER () - INTERVAL 24 HOURS
     OR EXISTS (FROM commits c
                WHERE c.topic_partition = m.topic_partition AND committed_offset <= m.topic_offset)
"""
