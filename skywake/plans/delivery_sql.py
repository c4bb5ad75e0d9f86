"""DuckDB SQL equivalents of the queries in :mod:`.delivery`."""

from skywake.sources.tables_sql import EVENTS, PAIRS, floor_time_sql

BUCKET_LOAD_PROFILE = f"""
WITH {EVENTS},
planes AS (SELECT bucket, plane_id, count(*) AS n, min(event_ms) AS first FROM events GROUP BY ALL)
SELECT bucket,
       CASE WHEN min(first) BETWEEN -2208988800000 AND 253402300799999
            THEN make_timestamptz(min(first) * 1000) END AS first_event_time,
       sum(n)::BIGINT AS events, count(*) AS planes, max(n) AS busiest_plane_events,
       (sum(n) * sum(n) - sum(n * n))::BIGINT AS candidate_pairs
FROM planes GROUP BY bucket
"""

BATCH_SPLIT_ERROR = f"""
WITH {EVENTS},
shares AS (
    SELECT *, avg(velocity) OVER (PARTITION BY plane_id, bucket, batch_no) AS own FROM events
)
SELECT plane_id, bucket, count(*) AS events, count(DISTINCT batch_no) AS batches,
       avg(velocity) AS avg_velocity, arg_min(own, batch_no) AS first_batch_avg,
       min(own) AS lowest_batch_avg, max(own) AS highest_batch_avg
FROM shares GROUP BY ALL HAVING batches > 1
"""

BATCH_SPLIT_NEIGHBOURS = f"""
WITH {EVENTS}, {PAIRS},
lists AS (
    SELECT id, list_sort(list({{d: distance, p: other_plane_id}}))[:5] AS whole,
           coalesce(list_sort(list({{d: distance, p: other_plane_id}}) FILTER (same_batch))[:5], [])
               AS seen
    FROM pairs GROUP BY id
)
SELECT {floor_time_sql("event_ms", 3600000)} AS hour_start_ms, count(*) AS events,
       count(*) FILTER (list_sort(list_distinct(whole)) <> list_sort(list_distinct(seen)))
           AS wrong_lists,
       count(*) FILTER (whole[1] IS DISTINCT FROM seen[1]) AS wrong_nearest,
       count(*) FILTER (whole[1].d <= 0.05 AND coalesce(seen[1].d > 0.05, true)) AS missed_close
FROM events LEFT JOIN lists USING (id) GROUP BY ALL"""

WATERMARK_DELAY_LOSS = f"""
WITH {EVENTS},
timed AS (
    SELECT plane_id, {floor_time_sql("event_ms", 1000)} + 1000 AS second_end,
           max(event_ms) OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS clock
    FROM events WHERE event_ms <= arrival_ms
)
SELECT delay_ms, count(plane_id) AS events,
       count(*) FILTER (second_end <= clock - delay_ms) AS dropped_events,
       count(DISTINCT plane_id) FILTER (second_end <= clock - delay_ms) AS dropped_planes
FROM (SELECT unnest([0, 2000, 10000, 60000, 600000])::BIGINT AS delay_ms) LEFT JOIN timed ON true
GROUP BY delay_ms
"""
