"""DuckDB statements for the final tables of the queries in `streams`."""

from airshed.model import MEASURES, POLLUTANTS
from airshed.plans.shared_sql import (
    AVERAGES,
    CONCENTRATIONS_CTE,
    MEASURE_LIST,
    STATISTICS,
    USABLE_MESSAGES_CTE,
    date_of,
    expand_template,
    hour_of,
    explode_windows,
    seconds,
    window_correlations,
    window_thresholds,
)

_INSIGHTS = f"{window_correlations('OVER w')}, {window_thresholds('OVER w')}"

_LIVE_CONCENTRATIONS_CTE = f"""{USABLE_MESSAGES_CTE},
live AS (UNPIVOT usable ON {expand_template("@", POLLUTANTS)} INTO NAME pollutant VALUE concentration)"""

RAW_ARCHIVE = f"""WITH {USABLE_MESSAGES_CTE}
SELECT message_id, {date_of("ts")} AS reading_date, city, ts, {MEASURE_LIST} FROM usable"""

STREAM_DEDUPLICATE = f"""WITH {USABLE_MESSAGES_CTE}
SELECT message_id, city, ts, {MEASURE_LIST} FROM usable
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY received_at, message_id) = 1"""

STREAM_MESSAGE_STATS = f"""WITH {USABLE_MESSAGES_CTE}
SELECT message_id, city, {STATISTICS} FROM usable GROUP BY message_id, city"""

STREAM_START_AT_LATEST = f"""WITH {USABLE_MESSAGES_CTE}
SELECT message_id, city, ts,
    CASE sign({date_of(seconds("received_at"))} - DATE '2024-03-05')
        WHEN -1 THEN 'backfill' WHEN 0 THEN 'live' ELSE 'resumed' END AS loaded_by,
    {expand_template("@::DOUBLE AS @_mean", MEASURES)}
FROM usable"""

STREAM_CITY_STATS = f"""WITH {USABLE_MESSAGES_CTE}
SELECT city, {hour_of("received_at")} AS hour_start, {STATISTICS}
FROM usable GROUP BY city, hour_start"""

STREAM_LATEST_CONDITIONS = f"""WITH {USABLE_MESSAGES_CTE}
SELECT message_id, city, ts, {MEASURE_LIST}, lat, lon FROM usable LEFT JOIN cities USING (city)
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY ts DESC, received_at DESC, message_id DESC) = 1"""

STREAM_SLIDING_AVERAGES = f"""WITH {USABLE_MESSAGES_CTE}
SELECT city, window_start, count(*) AS message_count, {AVERAGES}
FROM {explode_windows("usable")} GROUP BY ALL"""

STREAM_WINDOW_RESULTS = f"""
SELECT city, window_start, window_start + 86400 AS window_end,
    * EXCLUDE (city, window_start, message_count), {_INSIGHTS}
FROM ({STREAM_SLIDING_AVERAGES}) WINDOW w AS (PARTITION BY city)"""

STREAM_WINDOW_VERSION_LOG = f"""WITH {USABLE_MESSAGES_CTE},
windowed AS (SELECT *, {date_of(seconds("received_at"))} AS arrival FROM {explode_windows("usable")}),
touched AS (SELECT DISTINCT arrival AS batch_date, city, window_start FROM windowed),
versions AS (
    SELECT batch_date, city, window_start, {AVERAGES}
    FROM touched JOIN windowed USING (city, window_start) WHERE arrival <= batch_date GROUP BY ALL)
SELECT *, {_INSIGHTS} FROM versions WINDOW w AS (PARTITION BY batch_date, city)"""

STREAM_CLOSED_WINDOWS = f"""WITH {USABLE_MESSAGES_CTE},
on_time AS (SELECT * FROM usable WHERE {seconds("received_at")} - ts BETWEEN 0 AND 7200)
SELECT city, window_start, count(*) AS message_count, {AVERAGES} FROM {explode_windows("on_time")}
WHERE window_start + 86400 <= (SELECT max(ts) FROM on_time) - 7200 GROUP BY ALL"""

STREAM_ALL_CONSUMERS = f"""WITH {USABLE_MESSAGES_CTE}
SELECT city, count(DISTINCT message_id) AS archive_rows, count(DISTINCT message_id) AS stats_rows,
    count(DISTINCT message_id) FILTER (aqi >= 4) AS high_aqi_rows,
    count(DISTINCT window_start) AS window_rows, count(*) AS window_messages
FROM {explode_windows("usable")} GROUP BY city"""

STREAM_AQI_ALERTS = f"""WITH {USABLE_MESSAGES_CTE},
accepted AS (
    SELECT * FROM usable WHERE aqi IS NOT NULL
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY city ORDER BY received_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
turns AS (
    SELECT * FROM accepted
    QUALIFY (aqi >= 4) <> lag(aqi >= 4, 1, false) OVER (PARTITION BY city ORDER BY ts))
SELECT message_id, city, ts, aqi, if(aqi >= 4, 'raised', 'cleared') AS alert,
    if(aqi >= 4, NULL, ts - lag(ts) OVER (PARTITION BY city ORDER BY ts)) AS raised_seconds
FROM turns"""

STREAM_LIMIT_BREACHES = f"""WITH {_LIVE_CONCENTRATIONS_CTE}
SELECT city, {date_of("ts")} AS reading_date, rule_id, pollutant, avg(concentration) AS mean_value,
    count(*) AS value_count
FROM live JOIN limit_rules USING (pollutant)
GROUP BY city, reading_date, rule_id, pollutant, threshold HAVING mean_value >= threshold"""

STREAM_REPORTING_SESSIONS = f"""WITH {USABLE_MESSAGES_CTE},
steps AS (SELECT city, ts, ts - lag(ts) OVER (PARTITION BY city ORDER BY ts) AS gap FROM usable),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7200) OVER (PARTITION BY city ORDER BY ts) AS number
    FROM steps)
SELECT city, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS message_count,
    CASE WHEN number < max(number) OVER (PARTITION BY city) THEN 'ended'
        WHEN max(ts) < (SELECT max(ts) FROM usable) - 7200 THEN 'silent'
        ELSE 'active' END AS session_state
FROM numbered GROUP BY city, number"""

STREAM_UNUSUAL_READINGS = f"""WITH {CONCENTRATIONS_CTE}, {_LIVE_CONCENTRATIONS_CTE},
baselines AS (
    SELECT city, pollutant, ts // 3600 % 24 AS hour_of_day, avg(concentration) AS baseline_mean,
        stddev_samp(concentration) AS deviation
    FROM concentrations GROUP BY city, pollutant, hour_of_day
    HAVING count(*) >= 10 AND min(concentration) < max(concentration))
SELECT message_id, pollutant, city, ts, concentration, baseline_mean,
    (concentration - baseline_mean) / deviation AS z_score
FROM (SELECT *, ts // 3600 % 24 AS hour_of_day FROM live)
JOIN baselines USING (city, pollutant, hour_of_day) WHERE round(z_score, 11) >= 3"""
