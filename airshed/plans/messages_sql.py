"""DuckDB SQL equivalents of the queries in `messages`."""

from airshed.plans.shared_sql import (
    DECODED_MESSAGES_CTE,
    MEASURE_LIST,
    USABLE_MESSAGES_CTE,
    date_of,
    json_value,
)

PARSE_READINGS = f"WITH {DECODED_MESSAGES_CTE} SELECT message_id, city, ts, {MEASURE_LIST} FROM decoded"

REJECTED_READINGS = f"""WITH {DECODED_MESSAGES_CTE}
SELECT message_id,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN city IS NULL THEN 'no_city'
        ELSE 'no_timestamp' END AS reason,
    coalesce(octet_length(payload), 0)::INT AS payload_bytes
FROM decoded WHERE city IS NULL OR ts IS NULL"""

MESSAGE_LATENESS = f"""WITH {USABLE_MESSAGES_CTE},
lags AS (
    SELECT city, max(ts) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - ts AS lag FROM usable)
SELECT allowed_seconds, (SELECT count(*) FROM lags) AS message_count,
    (SELECT count(*) FROM lags WHERE lag > allowed_seconds) AS late_count,
    (SELECT count(DISTINCT city) FROM lags WHERE lag > allowed_seconds) AS late_cities
FROM (SELECT unnest([0, 120, 600, 3600, 7200, 21600, 86400]) AS allowed_seconds)"""

MEASUREMENT_STALENESS = f"""WITH {DECODED_MESSAGES_CTE},
timed AS (SELECT city, ts, {json_value("doc", "air_quality.dt", "BIGINT")} AS dt FROM decoded)
SELECT city, {date_of("ts")} AS reading_date, count(*) AS message_count,
    count(DISTINCT dt) AS measurement_count, count(*) FILTER (ts - dt > 3600) AS stale_count,
    avg(ts - dt) AS mean_age_seconds, max(ts - dt) AS max_age_seconds
FROM timed WHERE city IS NOT NULL AND ts - dt IS NOT NULL GROUP BY ALL"""

MESSAGE_SCHEMA_DRIFT = f"""WITH RECURSIVE {DECODED_MESSAGES_CTE},
fields AS (
    SELECT message_id, received_at, NULL::VARCHAR AS field_path, doc::JSON AS value
    FROM decoded WHERE doc IS NOT NULL
    UNION ALL
    SELECT message_id, received_at, concat_ws('.', field_path, key),
        json_extract(value, '/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM fields))
SELECT field_path,
    CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal'
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        ELSE lower(json_type(value)) END AS json_type,
    count(DISTINCT message_id) AS message_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields WHERE field_path IS NOT NULL GROUP BY ALL"""
