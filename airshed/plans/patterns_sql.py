"""DuckDB SQL equivalents of the queries in `patterns`."""

from itertools import combinations

from airshed.model import AIR_MEASURES, POLLUTANTS
from airshed.plans.shared_sql import (
    CONCENTRATIONS_CTE,
    PLACED_READINGS_CTE,
    STATISTICS,
    correlation,
    expand_template,
    union_all_template,
)

_AIR_AVERAGES = expand_template("avg(@) AS avg_@", AIR_MEASURES)

CITY_BATCH_STATS = (
    f"SELECT city, {STATISTICS} FROM readings WHERE city IS NOT NULL GROUP BY city"
)

PEAK_HOURS = f"""WITH {PLACED_READINGS_CTE}
SELECT city, (ts // 3600 % 24)::INT AS hour_of_day, count(*) AS reading_count, avg(aqi) AS avg_aqi,
    (rank() OVER (PARTITION BY city ORDER BY avg(aqi) DESC))::INT AS peak_rank
FROM placed WHERE aqi IS NOT NULL GROUP BY city, hour_of_day QUALIFY peak_rank <= 3"""

CITY_PROFILE = f"""WITH {PLACED_READINGS_CTE}
SELECT city, isodow(reading_date)::INT AS day_of_week, (ts // 3600 % 24)::INT AS hour_of_day,
    count(*) AS reading_count, {_AIR_AVERAGES}
FROM placed GROUP BY ALL"""

WEATHER_IMPACT = f"""
SELECT city, floor(temperature / 5)::BIGINT * 5 AS band_start, count(*) AS reading_count,
    {_AIR_AVERAGES}
FROM readings WHERE city IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL"""

LAGGED_TEMPERATURE_CORRELATION = f"""WITH {CONCENTRATIONS_CTE},
warmth AS (
    SELECT city, hour_start, avg(temperature) AS x FROM placed
    WHERE temperature IS NOT NULL GROUP BY ALL),
shifted AS (SELECT *, unnest(range(13))::INT AS lag_hours FROM warmth),
air AS (
    SELECT city, pollutant, hour_start, avg(concentration) AS y FROM concentrations GROUP BY ALL)
SELECT air.city, pollutant, lag_hours, count(*) AS pair_count,
    {correlation("x", "y")} AS correlation
FROM shifted JOIN air
    ON air.city = shifted.city AND air.hour_start = shifted.hour_start + lag_hours * 3600
GROUP BY air.city, pollutant, lag_hours"""

_VALUE_PAIRS_TEMPLATE = """SELECT city, '@' AS measure, temperature AS x, @::DOUBLE AS y FROM readings
    WHERE city IS NOT NULL AND temperature IS NOT NULL AND @ IS NOT NULL"""

_MEAN_RANK_TEMPLATE = """rank() OVER (PARTITION BY city, measure ORDER BY @)
    + (count(*) OVER (PARTITION BY city, measure, @) - 1) / 2 AS rank_@"""

RANK_CORRELATIONS = f"""WITH paired AS ({union_all_template(_VALUE_PAIRS_TEMPLATE, AIR_MEASURES)}),
ranked AS (SELECT city, measure, {expand_template(_MEAN_RANK_TEMPLATE, "xy")} FROM paired)
SELECT city, measure, count(*) AS pair_count, {correlation("rank_x", "rank_y")} AS rank_correlation
FROM ranked GROUP BY city, measure"""

POLLUTANT_CORRELATION_MATRIX = " UNION ALL ".join(
    f"""SELECT city, '{a}' AS pollutant_a, '{b}' AS pollutant_b,
        count(*) FILTER ({a} IS NOT NULL AND {b} IS NOT NULL) AS pair_count,
        {correlation(a, b)} AS correlation
    FROM readings WHERE city IS NOT NULL GROUP BY city"""
    for a, b in combinations(POLLUTANTS, 2)
)
