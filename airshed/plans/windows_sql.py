"""DuckDB SQL equivalents of the queries in the `windows` module."""

from airshed.plans.shared_sql import (
    AVERAGES,
    MEASURE_LIST,
    PLACED_READINGS_CTE,
    USABLE_MESSAGES_CTE,
    explode_windows,
    window_correlations,
    window_thresholds,
)

SLIDING_CITY_AVERAGES = f"""WITH {PLACED_READINGS_CTE}
SELECT city, window_start, window_start + 86400 AS window_end, count(*) AS reading_count, {AVERAGES}
FROM {explode_windows("placed")} GROUP BY ALL"""

CITY_CORRELATIONS = f"""SELECT city, count(*) AS window_count, {window_correlations()}
FROM ({SLIDING_CITY_AVERAGES}) GROUP BY city"""

THRESHOLD_TEMPERATURES = f"""SELECT city, {window_thresholds()}
FROM ({SLIDING_CITY_AVERAGES}) GROUP BY city"""

CITY_WINDOW_INSIGHTS = f"""
SELECT * EXCLUDE (reading_count), {window_correlations("OVER w")}, {window_thresholds("OVER w")}
FROM ({SLIDING_CITY_AVERAGES}) WINDOW w AS (PARTITION BY city)"""

RESULTS_TABLE_LOAD = f"""SELECT city,
    count(*) FILTER (length(city) <= 50) AS loaded_rows,
    count(*) FILTER (length(city) > 50) AS refused_rows,
    min(window_start) AS first_window_start, max(window_start) AS last_window_start,
    max(avg_aqi) AS max_avg_aqi
FROM ({SLIDING_CITY_AVERAGES}) GROUP BY city"""

WINDOW_AVERAGES_UPSERT = f"""WITH {PLACED_READINGS_CTE}, {USABLE_MESSAGES_CTE},
counted AS (
    SELECT city, ts, {MEASURE_LIST}, false AS is_message FROM placed
    UNION ALL
    SELECT city, ts, {MEASURE_LIST}, true FROM usable ANTI JOIN placed USING (city, ts))
SELECT city, window_start, count(*) AS reading_count, {AVERAGES},
    CASE WHEN bool_and(is_message) THEN 'inserted' WHEN bool_or(is_message) THEN 'updated'
        ELSE 'kept' END AS outcome
FROM {explode_windows("counted")} GROUP BY city, window_start"""
