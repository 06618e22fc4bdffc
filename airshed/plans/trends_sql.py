"""DuckDB statements for the queries in `trends`."""

from airshed.model import MEASURES, POLLUTANTS
from airshed.plans.shared_sql import (
    CONCENTRATIONS_CTE,
    DAILY_CONCENTRATIONS_CTE,
    PLACED_READINGS_CTE,
    union_all_template,
)

_DAILY_MEANS_TEMPLATE = """SELECT city, '@' AS measure, reading_date, avg(@) AS mean_value
    FROM placed WHERE @ IS NOT NULL GROUP BY ALL"""

DAILY_TREND = f"""WITH {PLACED_READINGS_CTE}
SELECT *, lag(reading_date) OVER w AS previous_date,
    mean_value - lag(mean_value) OVER w AS mean_change
FROM ({union_all_template(_DAILY_MEANS_TEMPLATE, MEASURES)})
WINDOW w AS (PARTITION BY city, measure ORDER BY reading_date)"""

TREND_SLOPES = f"""WITH {DAILY_CONCENTRATIONS_CTE}
SELECT city, pollutant, count(DISTINCT a.reading_date) + 1 AS day_count,
    median((b.mean_value - a.mean_value) / (b.reading_date - a.reading_date)) AS slope_per_day,
    count(*) FILTER (b.mean_value > a.mean_value) AS rising_pairs,
    count(*) FILTER (b.mean_value < a.mean_value) AS falling_pairs
FROM daily a JOIN daily b USING (city, pollutant)
WHERE a.reading_date < b.reading_date GROUP BY city, pollutant"""

TEMPERATURE_ADJUSTED_TREND = f"""WITH {CONCENTRATIONS_CTE},
summary AS (
    SELECT city, pollutant, count(*) AS reading_count,
        min(concentration) < max(concentration) AS varies,
        corr(temperature, ts) AS r_td,
        if(varies, corr(temperature, concentration), 0) AS r_t,
        if(varies, corr(ts, concentration), 0) AS r_d,
        stddev(concentration) / stddev(temperature) AS scale_t,
        stddev(concentration) / stddev(ts) * 86400 AS scale_d,
        min(temperature) < max(temperature) AND min(ts) < max(ts) AS inputs_vary
    FROM concentrations WHERE temperature BETWEEN -90 AND 60
    GROUP BY city, pollutant HAVING count(*) >= 24),
weights AS (
    SELECT *, if(inputs_vary AND r_td * r_td <= 0.999, 1 - r_td * r_td, NULL) AS apart,
        (r_t - r_d * r_td) / apart AS beta_t, (r_d - r_t * r_td) / apart AS beta_d
    FROM summary)
SELECT city, pollutant, reading_count, beta_t * scale_t AS per_degree, beta_d * scale_d AS per_day,
    if(varies, beta_t * r_t + beta_d * r_d, NULL) AS r_squared
FROM weights"""

_HOURLY_MEANS_TEMPLATE = """SELECT city, '@' AS measure, hour_start, avg(@) AS hourly_value
    FROM placed WHERE @ IS NOT NULL GROUP BY ALL"""

HOURLY_SERIES_FILLED = f"""WITH {PLACED_READINGS_CTE},
hourly AS ({union_all_template(_HOURLY_MEANS_TEMPLATE, ("temperature", *POLLUTANTS))}),
gaps AS (
    SELECT *, lead(hour_start) OVER w AS next_hour, lead(hourly_value) OVER w AS next_value
    FROM hourly WINDOW w AS (PARTITION BY city, measure ORDER BY hour_start)
    QUALIFY next_hour - hour_start <= 4 * 3600)
SELECT *, false AS interpolated FROM hourly
UNION ALL
SELECT city, measure, missing,
    hourly_value + (next_value - hourly_value) * (missing - hour_start) / (next_hour - hour_start),
    true
FROM (SELECT *, unnest(range(hour_start + 3600, next_hour, 3600)) AS missing FROM gaps)"""

POLLUTION_SPIKES = f"""WITH {CONCENTRATIONS_CTE}
SELECT reading_id, pollutant, city, ts, concentration, avg(concentration) OVER w AS baseline_mean,
    (concentration - baseline_mean) / stddev_samp(concentration) OVER w AS z_score
FROM (SELECT DISTINCT * FROM concentrations)
WINDOW w AS (
    PARTITION BY city, pollutant ORDER BY ts RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 12 AND min(concentration) OVER w < max(concentration) OVER w
    AND round(z_score, 11) >= 4"""
