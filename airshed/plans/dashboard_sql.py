"""DuckDB SQL equivalents of the queries in `dashboard`."""

from airshed.model import DASHBOARD_VALUES, POLLUTANTS
from airshed.plans.shared_sql import expand_template, hour_of

_STATS_CTE = f"""stats AS (
    SELECT stat_id, city, stored_at, {expand_template("if(isnan(@), NULL, @) AS @", DASHBOARD_VALUES)}
    FROM city_stats),
chartable AS (SELECT * FROM stats WHERE city IS NOT NULL AND stored_at IS NOT NULL)"""

_NUMBERED_POINTS = """SELECT city,
    row_number() OVER (PARTITION BY city ORDER BY stored_at, stat_id) AS point_no,
    stat_id, stored_at, temperature_mean"""

_IS_NEWEST = (
    "row_number() OVER (PARTITION BY city ORDER BY stored_at DESC, stat_id DESC) = 1"
)

DASHBOARD_REFRESH = f"""WITH {_STATS_CTE}
SELECT city, lat, lon, stored_at, aqi_mean, count(temperature_mean) OVER w AS series_points,
    {expand_template("avg(@_mean) OVER w AS @_mean", POLLUTANTS)}
FROM chartable LEFT JOIN cities USING (city) WINDOW w AS (PARTITION BY city) QUALIFY {_IS_NEWEST}"""

STATS_HISTORY = f"""
SELECT row_number() OVER (ORDER BY stored_at DESC NULLS FIRST, stat_id DESC) AS row_no,
    stat_id, city, stored_at, {expand_template("@", DASHBOARD_VALUES)}
FROM city_stats"""

TEMPERATURE_SERIES = f"WITH {_STATS_CTE} {_NUMBERED_POINTS} FROM chartable"

TEMPERATURE_SERIES_THINNED = f"""WITH {_STATS_CTE},
kept AS (
    SELECT * FROM chartable WHERE temperature_mean IS NOT NULL
    WINDOW w AS (PARTITION BY city, {hour_of("stored_at")})
    QUALIFY 1 IN (
        row_number() OVER (w ORDER BY stored_at, stat_id),
        row_number() OVER (w ORDER BY stored_at DESC, stat_id DESC),
        row_number() OVER (w ORDER BY temperature_mean, stored_at, stat_id),
        row_number() OVER (w ORDER BY temperature_mean DESC, stored_at, stat_id)))
{_NUMBERED_POINTS} FROM kept"""

LATEST_PER_CITY = f"""WITH {_STATS_CTE}
SELECT city, * EXCLUDE (city),
    (epoch_us(max(stored_at) OVER ()) - epoch_us(stored_at)) // 1000000 AS age_seconds
FROM chartable QUALIFY {_IS_NEWEST}"""

CITY_GEO_LOOKUP = f"""WITH {_STATS_CTE}
SELECT stat_id, city, stored_at, aqi_mean, lat, lon FROM stats LEFT JOIN cities USING (city)"""

POLLUTANT_PANEL = f"""WITH {_STATS_CTE},
bars AS (
    SELECT city, places.*, CASE pollutant {expand_template("WHEN '@' THEN @_mean", POLLUTANTS, " ")} END AS v
    FROM stats, (VALUES ('co', 1, 1), ('no2', 1, 2), ('o3', 1, 3),
        ('so2', 2, 1), ('pm2_5', 2, 2), ('pm10', 2, 3)) places(pollutant, panel_row, panel_col)
    WHERE city IS NOT NULL)
SELECT city, pollutant, panel_row, panel_col, count(v) AS value_count, avg(v) AS mean_value
FROM bars GROUP BY ALL"""

STATS_RETENTION = f"""WITH {_STATS_CTE},
tiers AS (
    SELECT *, {hour_of("stored_at")} AS hour_start,
        {_IS_NEWEST} OR hour_start >= max(hour_start) OVER () - 86400 AS stays
    FROM chartable)
SELECT max(stat_id) AS stat_id, city,
    if(stays, max(stored_at), to_timestamp(hour_start)) AS stored_at,
    if(stays, 'raw', 'hourly') AS tier, count(*) AS row_count,
    {expand_template("avg(@) AS @", DASHBOARD_VALUES)},
    {expand_template("count(@_mean) AS @_count", ("aqi", "temperature", *POLLUTANTS))}
FROM tiers GROUP BY city, stays, hour_start, if(stays, stat_id, NULL)"""
