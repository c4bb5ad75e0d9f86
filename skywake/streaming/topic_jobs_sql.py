"""DuckDB reference queries for the final results of :mod:`.topic_jobs`."""

from skywake.sources.tables_sql import ARRIVAL_MS, PAIRS, POSITION_MESSAGES

TOPIC_ARCHIVE_INGEST = f"""
WITH {POSITION_MESSAGES}
SELECT topic_partition, topic_offset, plane_id, x, y, z, event_ms, velocity,
       make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date
FROM events
"""

STREAM_DROP_REDELIVERIES = f"""
WITH {POSITION_MESSAGES} SELECT DISTINCT plane_id, x, y, z, event_ms, velocity FROM events
"""

STREAM_PROXIMITY_ALERTS = (
    f"WITH {POSITION_MESSAGES}, {PAIRS} SELECT * FROM close_planes"
)

BATCH_PREVIEW = f"""
SELECT {ARRIVAL_MS} // 5000 AS batch_no,
       row_number() OVER (PARTITION BY batch_no ORDER BY topic_partition, topic_offset)::INT
       AS place, topic_partition, topic_offset, payload,
       count(*) OVER (PARTITION BY batch_no) AS batch_size
FROM neighbour_messages QUALIFY place <= 10
"""
