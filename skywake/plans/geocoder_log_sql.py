"""DuckDB SQL equivalents of the queries in :mod:`.geocoder_log`."""

from skywake.sources.tables_sql import GEOLOCATED_EVENTS, floor_time_sql

_RESPONSES = """
answers AS (
    SELECT DISTINCT floor(latitude * 4)::INT AS lat_tile, floor(longitude * 4)::INT AS lon_tile,
           body AS address, call_id, called_at
    FROM geocode_calls
    WHERE http_status BETWEEN 200 AND 299 AND body IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
)"""

GEOCODE_CACHE_UPSERT = f"""
WITH {_RESPONSES}
SELECT *, count(*) OVER tile AS calls FROM answers WINDOW tile AS (PARTITION BY lat_tile, lon_tile)
QUALIFY row_number() OVER (tile ORDER BY called_at DESC, call_id DESC) = 1
"""

ADDRESS_AS_OF_CACHE = f"""
WITH {GEOLOCATED_EVENTS}, {_RESPONSES}
SELECT position_id, call_id, address, event_ms - epoch_us(called_at) // 1000 AS age_ms,
       coalesce(age_ms > 86400000, true) AS needs_lookup
FROM mapped LEFT JOIN answers
  ON lat_tile = floor(x * 4) AND lon_tile = floor(y * 4) AND epoch_us(called_at) // 1000 <= event_ms
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY age_ms, call_id DESC) = 1
"""

GEOCODER_HEALTH = f"""
WITH calls AS (
    SELECT *, http_status BETWEEN 200 AND 299 AS ok,
           min(called_at) FILTER (ok AND isfinite(latitude) AND isfinite(longitude))
           OVER (PARTITION BY latitude, longitude) AS answered_at
    FROM (SELECT DISTINCT * FROM geocode_calls)
)
SELECT make_timestamptz({floor_time_sql("epoch_us(called_at)", 3_600_000_000)}) AS hour_start,
       count(*) AS calls, count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (ok IS NULL) AS no_connection, count(*) FILTER (NOT ok) AS error_responses,
       avg(latency_ms) AS avg_latency_ms,
       list(latency_ms ORDER BY latency_ms)[(95 * count(latency_ms) + 99) // 100] AS p95_latency_ms,
       count(*) FILTER (answered_at < called_at) AS avoidable
FROM calls GROUP BY 1
"""
