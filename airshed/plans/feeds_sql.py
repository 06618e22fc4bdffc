"""DuckDB SQL equivalents of the queries in `feeds`."""

from airshed.model import POLLUTANTS
from airshed.plans.shared_sql import (
    AVERAGES,
    MEASURE_LIST,
    air_values,
    correlation,
    distance_km,
    expand_template,
    hour_of,
    explode_windows,
    json_object,
    json_value,
    argmax_pollutant,
    seconds,
    union_all_template,
    window_correlations,
    window_thresholds,
)

_FAILURE_CASES = """WHEN http_status IS NULL THEN 'timeout'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN doc IS NULL THEN 'bad_body'"""

_RESPONSES_CTE = f"""air AS (
    SELECT *, {air_values("doc", "list[0]")},
        CASE {_FAILURE_CASES} WHEN json_array_length(doc, '$.list') > 0 THEN 'ok' ELSE 'empty_list' END
            AS outcome
    FROM (SELECT DISTINCT *, {json_object("body_text")} AS doc FROM air_responses)),
weather AS (
    SELECT *, CASE {_FAILURE_CASES} ELSE 'ok' END AS outcome,
        {json_value("doc", "main.temp", "DOUBLE")} AS temperature,
        {json_value("doc", "weather[0].main", "VARCHAR")} AS sky,
        {json_value("doc", "main.pressure", "DOUBLE")} AS pressure,
        {json_value("doc", "main.humidity", "DOUBLE")} AS humidity,
        {json_value("doc", "wind.speed", "DOUBLE")} AS speed,
        {json_value("doc", "wind.deg", "DOUBLE")} AS deg
    FROM (SELECT DISTINCT *, {json_object("body_text")} AS doc FROM weather_responses))"""

_POLLS_CTE = f"""{_RESPONSES_CTE},
polls AS (
    SELECT poll_id, city, {seconds("weather.fetched_at")} AS ts, {MEASURE_LIST},
        sky, pressure, humidity, speed, deg,
        abs(epoch_us(weather.fetched_at) - epoch_us(air.fetched_at)) AS micros_apart
    FROM air JOIN weather USING (poll_id, city)
    WHERE air.outcome = 'ok' AND weather.outcome = 'ok')"""

COMBINE_FEEDS = f"WITH {_POLLS_CTE} SELECT poll_id, city, ts, {MEASURE_LIST} FROM polls"

STREAM_COMBINE_FEEDS = f"{COMBINE_FEEDS} WHERE micros_apart <= 120000000"

STREAM_FEEDS_TO_RESULTS = f"""WITH published AS ({STREAM_COMBINE_FEEDS}),
windows AS (SELECT city, window_start, {AVERAGES} FROM {explode_windows("published")} GROUP BY ALL)
FROM (SELECT city, count(*) AS stats_rows, count(*) FILTER (aqi >= 4) AS high_aqi_rows
    FROM published GROUP BY city)
JOIN (SELECT city, count(*) AS result_rows, {window_correlations()}, {window_thresholds()}
    FROM windows GROUP BY city) USING (city)"""

FEEDS_TO_DASHBOARD = f"""WITH {_POLLS_CTE}
SELECT city, lat, lon, count(*) OVER (PARTITION BY city) AS messages,
    ts AS latest_ts, aqi AS latest_aqi, temperature AS latest_temperature,
    {argmax_pollutant("@")} AS main_pollutant,
    {expand_template("avg(@) OVER (PARTITION BY city) AS @_mean", POLLUTANTS)}
FROM polls LEFT JOIN cities USING (city)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC, poll_id DESC) = 1"""

FAILED_POLLS = f"""WITH {_RESPONSES_CTE}
SELECT poll_id, city, air.http_status AS air_status, weather.http_status AS weather_status,
    coalesce(air.outcome, 'missing') AS air_outcome,
    coalesce(weather.outcome, 'missing') AS weather_outcome
FROM air FULL JOIN weather USING (poll_id, city)
WHERE air_outcome <> 'ok' OR weather_outcome <> 'ok'"""

FEED_HEALTH = f"""WITH responses AS (
    SELECT 'air' AS feed, * FROM air_responses UNION SELECT 'weather', * FROM weather_responses)
SELECT feed, {hour_of("fetched_at")} AS hour_start, count(*) AS response_count,
    count(*) FILTER (http_status = 200) AS ok_count,
    count(*) FILTER (http_status = 429) AS throttled_count,
    count(*) FILTER (http_status IS NULL) AS timeout_count,
    count(*) FILTER (http_status NOT IN (200, 429)) AS error_count,
    count(DISTINCT city) - count(DISTINCT city) FILTER (http_status = 200) AS cities_down
FROM responses GROUP BY ALL"""

RECOVER_FAILED_WEATHER = f"""WITH {_RESPONSES_CTE},
donors AS (SELECT * FROM weather WHERE outcome = 'ok' AND temperature IS NOT NULL),
in_need AS (SELECT * FROM air ANTI JOIN donors USING (poll_id, city) WHERE outcome = 'ok')
SELECT a.poll_id, a.city, a.aqi, d.poll_id AS donor_poll_id, d.temperature
FROM in_need a LEFT JOIN donors d ON a.city = d.city
    AND epoch_us(a.fetched_at) - epoch_us(d.fetched_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY a.poll_id ORDER BY d.fetched_at DESC, d.poll_id DESC) = 1"""

WEATHER_CONDITION_IMPACT = f"""WITH {_POLLS_CTE}
SELECT city, coalesce(sky, 'unknown') AS sky, count(*) AS poll_count, {AVERAGES}
FROM polls GROUP BY ALL"""

WIND_SECTOR_POLLUTION = f"""WITH {_POLLS_CTE}
SELECT city,
    CASE WHEN speed < 0.5 THEN 'calm' WHEN speed IS NULL OR deg IS NULL THEN 'unknown'
    ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW']
        [1 + floor((deg % 360 + 382.5) / 45)::INT % 8] END AS sector,
    count(*) AS poll_count, {expand_template("avg(@) AS avg_@", POLLUTANTS)}
FROM polls GROUP BY ALL"""

WEATHER_CORRELATIONS = f"""WITH {_POLLS_CTE},
by_pollutant AS ({union_all_template("SELECT *, '@' AS pollutant, @ AS y FROM polls", POLLUTANTS)})
SELECT city, weather_factor, pollutant, count(x + y) AS pair_count,
    {correlation("x", "y")} AS correlation
FROM by_pollutant UNPIVOT INCLUDE NULLS (
    x FOR weather_factor IN (temperature, pressure, humidity, speed AS wind_speed))
GROUP BY city, weather_factor, pollutant"""

FEED_LOCATIONS = f"""WITH {_RESPONSES_CTE},
places AS (
    SELECT city, count(*) AS polls_there,
        {expand_template(json_value("doc", "coord.@", "DOUBLE") + " AS feed_@", ("lat", "lon"))}
    FROM air WHERE http_status = 200 AND abs(feed_lat) <= 90 AND abs(feed_lon) <= 180 GROUP BY ALL),
feed AS (
    SELECT city, (sum(polls_there) OVER (PARTITION BY city))::BIGINT AS poll_count, polls_there,
        feed_lat AS lat, feed_lon AS lon
    FROM places QUALIFY row_number() OVER (
        PARTITION BY city ORDER BY polls_there DESC, feed_lat DESC, feed_lon DESC) = 1)
SELECT city, poll_count, polls_there, feed.lat AS feed_lat, feed.lon AS feed_lon,
    if(cities.lat IS NULL, NULL, {distance_km("feed", "cities")}) AS offset_km,
    CASE WHEN offset_km IS NULL THEN 'unlisted' WHEN offset_km > 10 THEN 'displaced'
        ELSE 'agrees' END AS verdict
FROM feed LEFT JOIN cities USING (city)"""
