"""DuckDB statements for the queries in `spatial`."""

from airshed.plans.shared_sql import PLACED_READINGS_CTE, distance_km

_SITES = f"""{PLACED_READINGS_CTE},
sites AS (
    SELECT city, reading_date, lat, lon, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10
    FROM placed JOIN cities USING (city) GROUP BY ALL),
reporting AS (SELECT * FROM sites WHERE pm2_5 IS NOT NULL)"""

NEIGHBOUR_COMPARISON = f"""WITH {_SITES},
nearest AS (
    SELECT a.city, a.reading_date, a.pm2_5 AS avg_pm2_5, b.pm2_5 AS other
    FROM reporting a LEFT JOIN reporting b
        ON a.reading_date = b.reading_date AND a.city <> b.city AND {distance_km("a", "b")} <= 100
    QUALIFY row_number() OVER (
        PARTITION BY a.city, a.reading_date ORDER BY {distance_km("a", "b")}, b.city) <= 3)
SELECT city, reading_date, avg_pm2_5, count(other)::INT AS neighbour_count,
    avg(other) AS neighbour_pm2_5, avg_pm2_5 - avg(other) AS local_excess
FROM nearest GROUP BY city, reading_date, avg_pm2_5"""

MAP_SURFACE = f"""WITH {_SITES},
grid AS (
    SELECT i::INT AS lat_index, j::INT AS lon_index, i / 4 AS lat, j / 4 AS lon
    FROM range(-360, 361) a(i), range(-720, 720) b(j)),
reach AS (
    SELECT city, lat_index, lon_index, {distance_km("c", "g")} AS km
    FROM cities c JOIN grid g ON g.lat BETWEEN c.lat - 0.5 AND c.lat + 0.5 WHERE km <= 50)
SELECT reading_date, lat_index, lon_index, count(*) AS city_count,
    weighted_avg(pm2_5, pow(greatest(km, 1), -2)) AS pm2_5_estimate
FROM reporting JOIN reach USING (city) GROUP BY ALL"""

REGIONAL_POLLUTION_EVENTS = f"""WITH RECURSIVE {_SITES},
polluted AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY reading_date, city) AS id FROM sites WHERE pm10 >= 50),
links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there FROM polluted a JOIN polluted b
        ON b.reading_date BETWEEN a.reading_date - 1 AND a.reading_date + 1
        AND {distance_km("a", "b")} <= 50),
reached AS (
    SELECT id, id AS here FROM polluted
    UNION
    SELECT id, there FROM reached JOIN links USING (here)),
grouped AS (SELECT id, min(here) AS first_id, count(*) AS event_size FROM reached GROUP BY id)
SELECT p.city, p.reading_date, f.reading_date AS event_date, f.city AS event_city, event_size
FROM polluted p JOIN grouped USING (id) JOIN polluted f ON f.id = first_id"""
