"""DuckDB SQL equivalents of the queries in `limits`."""

from airshed.model import LIMITS, POLLUTANTS
from airshed.plans.shared_sql import (
    DAILY_CONCENTRATIONS_CTE,
    PLACED_READINGS_CTE,
    date_of,
    explode_windows,
    union_all_template,
)

_LIMITS_CTE = (
    f"limits(measure, threshold) AS (VALUES {', '.join(map(str, LIMITS.items()))})"
)

_WINDOW_MEANS_TEMPLATE = """SELECT city, window_start, '@' AS measure, avg(@) AS mean_value,
    count(@) AS value_count FROM windowed GROUP BY ALL"""

THRESHOLD_VIOLATIONS = f"""WITH {PLACED_READINGS_CTE}, {_LIMITS_CTE}, windowed AS {explode_windows("placed")}
SELECT city, window_start, measure, mean_value, threshold::DOUBLE AS threshold, value_count
FROM ({union_all_template(_WINDOW_MEANS_TEMPLATE, LIMITS)}) JOIN limits USING (measure)
WHERE mean_value >= threshold"""

VIOLATION_EPISODES = f"""WITH marked AS (
    SELECT *, window_start - lag(window_start)
        OVER (PARTITION BY city, measure ORDER BY window_start) IS DISTINCT FROM 3600 AS starts
    FROM ({THRESHOLD_VIOLATIONS})),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY city, measure ORDER BY window_start) AS episode
    FROM marked)
SELECT city, measure, min(window_start) AS first_window_start,
    max(window_start) AS last_window_start, count(*) AS window_count, max(mean_value) AS peak_mean
FROM numbered GROUP BY city, measure, episode"""

LIMIT_COMPLIANCE = f"""WITH {DAILY_CONCENTRATIONS_CTE}
SELECT city, rule_id, scheme, pollutant, count(*) AS days_measured,
    count(*) FILTER (mean_value >= threshold) AS days_over, max(mean_value) AS worst_mean,
    first(reading_date ORDER BY mean_value DESC, reading_date) AS worst_date
FROM daily JOIN limit_rules USING (pollutant) GROUP BY city, rule_id, scheme, pollutant"""

HIGH_AQI_DURATION = f"""WITH {PLACED_READINGS_CTE},
standing AS (
    SELECT city, ts, arg_max(aqi, reading_id) AS aqi FROM placed
    WHERE aqi IS NOT NULL GROUP BY ALL),
held AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY city ORDER BY ts), ts + 3600) AS until_ts
    FROM standing),
split AS (
    SELECT city, aqi, day, least(until_ts, (day + 1) * 86400) - greatest(ts, day * 86400) AS span
    FROM (SELECT *, unnest(generate_series(ts // 86400, (until_ts - 1) // 86400)) AS day FROM held))
SELECT city, {date_of("day * 86400")} AS reading_date, sum(span)::BIGINT AS covered_seconds,
    sum(if(aqi >= 4, span, 0))::BIGINT AS high_seconds, sum(aqi * span) / sum(span) AS weighted_aqi
FROM split GROUP BY ALL"""

MAIN_POLLUTANT_BY_LIMIT = f"""WITH {DAILY_CONCENTRATIONS_CTE}, {_LIMITS_CTE}
SELECT city, reading_date,
    first(pollutant ORDER BY mean_value / threshold DESC,
        list_position({list(POLLUTANTS)}, pollutant)) AS main_pollutant,
    max(mean_value / threshold) AS limit_ratio,
    (count(*) FILTER (mean_value >= threshold))::INT AS pollutants_over
FROM daily JOIN limits ON pollutant = measure GROUP BY city, reading_date"""

WORST_CITIES_DAILY = f"""WITH {DAILY_CONCENTRATIONS_CTE}
SELECT reading_date, pollutant,
    (row_number() OVER (PARTITION BY reading_date, pollutant ORDER BY mean_value DESC, city))::INT
        AS place,
    city, mean_value, value_count
FROM daily SEMI JOIN cities USING (city) QUALIFY place <= 10"""

OZONE_DAILY_PEAK = f"""WITH {PLACED_READINGS_CTE},
hourly AS (SELECT city, hour_start, avg(o3) AS o3 FROM placed WHERE o3 IS NOT NULL GROUP BY ALL),
spans AS (
    SELECT city, last_hour, avg(o3) AS o3
    FROM (SELECT *, hour_start + unnest(range(8)) * 3600 AS last_hour FROM hourly)
    GROUP BY ALL HAVING count(*) >= 6)
SELECT city, {date_of("last_hour")} AS reading_date, count(*)::INT AS valid_spans,
    max(o3) AS peak_o3
FROM spans GROUP BY ALL"""
