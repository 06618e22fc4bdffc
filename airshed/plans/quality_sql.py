"""DuckDB SQL equivalents of the queries in `quality`."""

from airshed.model import LIMITS, MEASURES, PLAUSIBLE_RANGES, POLLUTANTS
from airshed.plans.shared_sql import (
    PLACED_READINGS_CTE,
    USABLE_MESSAGES_CTE,
    date_of,
    expand_template,
    seconds,
)

READING_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT city, '{measure}' AS measure, count(*) - count({measure}) AS null_count,
        count(*) FILTER ({measure} < {low}) AS low_count,
        count(*) FILTER ({measure} > '{high}'::DOUBLE) AS high_count,
        count({measure}) - low_count - high_count AS valid_count,
        avg({measure}) FILTER ({measure} BETWEEN {low} AND '{high}'::DOUBLE) AS valid_mean
    FROM readings WHERE city IS NOT NULL GROUP BY city"""
    for measure, (low, high) in PLAUSIBLE_RANGES.items()
)

HARMONISED_READINGS = """WITH judged AS (
    SELECT *, temperature - 273.15 BETWEEN -90 AND 60 AS kelvin,
        if(ts IS NULL, avg(high) OVER ever, avg(high) OVER day) > 0.5
            AND city IS NOT NULL AND aqi BETWEEN 0 AND 500 AS wide,
        if(ts IS NULL, avg(low) OVER ever, avg(low) OVER day) > 0.5
            AND city IS NOT NULL AND co < 20 AS milligrams
    FROM (SELECT *, (aqi > 5)::INT AS high, if(co > 0, co < 20, NULL)::INT AS low FROM readings)
    WINDOW ever AS (PARTITION BY city), day AS (PARTITION BY city, ts // 86400))
SELECT reading_id, city, ts, if(kelvin, temperature - 273.15, temperature) AS temperature,
    if(wide, least(greatest(ceil(aqi / 50), 1), 5), aqi)::INT AS aqi,
    if(milligrams, co * 1000, co) AS co, no2, o3, so2, pm2_5, pm10,
    concat_ws(',', if(kelvin, 'temperature', NULL), if(wide, 'aqi', NULL),
        if(milligrams, 'co', NULL)) AS converted
FROM judged"""

CITY_COVERAGE = f"""WITH {PLACED_READINGS_CTE},
calendar AS (SELECT DISTINCT {date_of("ts")} AS reading_date FROM readings WHERE ts IS NOT NULL)
SELECT city, reading_date, count(DISTINCT ts) AS poll_count,
    count(DISTINCT hour_start)::INT AS hours_covered
FROM (SELECT city, reading_date FROM cities, calendar) LEFT JOIN placed USING (city, reading_date)
GROUP BY ALL"""

CITY_NAME_RESOLUTION = """WITH spellings AS (
    SELECT city AS raw_city, count(*) AS reading_count FROM readings
    WHERE city IS NOT NULL GROUP BY ALL),
matched AS (
    SELECT raw_city, reading_count,
        CASE WHEN bool_or(city = raw_city) THEN 'exact' WHEN count(city) = 1 THEN 'loose'
            WHEN count(city) > 1 THEN 'ambiguous' ELSE 'unknown' END AS match_kind,
        CASE match_kind WHEN 'exact' THEN raw_city WHEN 'loose' THEN min(city) END AS chosen
    FROM spellings LEFT JOIN cities
        ON trim(lower(strip_accents(raw_city)), ' ') = trim(lower(strip_accents(city)), ' ')
    GROUP BY raw_city, reading_count)
SELECT raw_city, reading_count, match_kind, city, lat, lon
FROM matched LEFT JOIN cities ON city = chosen"""

REPORTING_GAPS = f"""WITH {PLACED_READINGS_CTE},
steps AS (
    SELECT city, ts, lead(ts) OVER (PARTITION BY city ORDER BY ts) AS next_ts,
        max(ts) OVER () AS newest_ts
    FROM (SELECT DISTINCT city, ts FROM placed))
SELECT city, ts AS gap_start, coalesce(next_ts, newest_ts) AS gap_end,
    gap_end - gap_start AS gap_seconds, next_ts IS NULL AS ongoing
FROM steps WHERE gap_seconds > 7200"""

STUCK_FEED_RUNS = f"""WITH {PLACED_READINGS_CTE},
standing AS (
    SELECT DISTINCT ON (city, ts) * FROM placed
    WHERE coalesce({expand_template("@", POLLUTANTS)}) IS NOT NULL ORDER BY reading_id DESC),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY ts)
        - row_number() OVER (PARTITION BY city, {expand_template("@", POLLUTANTS)} ORDER BY ts) AS run
    FROM standing)
SELECT city, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS reading_count
FROM numbered GROUP BY city, run, {expand_template("@", POLLUTANTS)} HAVING count(*) >= 6"""

STATS_DELIVERY_AUDIT = f"""WITH {PLACED_READINGS_CTE},
kept AS (
    SELECT city, {date_of(seconds("stored_at"))} AS audit_date, count(*) AS n FROM city_stats
    WHERE city IS NOT NULL AND stored_at IS NOT NULL GROUP BY ALL),
polled AS (
    SELECT city, reading_date AS audit_date, count(DISTINCT ts) AS n FROM placed
    WHERE reading_date IN (SELECT audit_date FROM kept) GROUP BY ALL)
SELECT city, audit_date, coalesce(polled.n, 0) AS archived_polls,
    coalesce(kept.n, 0) AS stored_rows, stored_rows - archived_polls AS surplus
FROM kept FULL JOIN polled USING (city, audit_date) WHERE surplus <> 0"""

VALIDATED_DAILY_REPORT = f"""WITH standing AS (
    SELECT DISTINCT ON (n.city, ts) n.city, ts, {expand_template("@", POLLUTANTS)}
    FROM readings r JOIN ({CITY_NAME_RESOLUTION}) n ON r.city = n.raw_city
    WHERE n.city IS NOT NULL AND ts IS NOT NULL ORDER BY reading_id DESC),
moving AS (
    SELECT city, ts, {expand_template("if(@ >= 0, @, NULL) AS @", POLLUTANTS)}
    FROM standing s WINDOW w AS (PARTITION BY city ORDER BY ts)
    QUALIFY lag(ts) OVER w IS NULL
        OR {expand_template("s.@ IS DISTINCT FROM lag(s.@) OVER w", POLLUTANTS, " OR ")}),
converted AS (
    SELECT * REPLACE (
        if(avg((co < 25)::INT) FILTER (co > 0) OVER (PARTITION BY city) > 0.5, co * 1000, co) AS co)
    FROM moving),
hours AS (
    SELECT city, {date_of("ts")} AS reading_date, ts // 3600, pollutant, count(*) AS n, avg(x) AS x
    FROM (UNPIVOT converted ON {expand_template("@", POLLUTANTS)} INTO NAME pollutant VALUE x) GROUP BY ALL)
SELECT city, reading_date, pollutant, sum(n)::BIGINT AS value_count, count(*)::INT AS hours_covered,
    avg(x) AS daily_mean,
    CASE WHEN hours_covered < 18 THEN 'incomplete'
        WHEN daily_mean >= (MAP {LIMITS})[pollutant] THEN 'over' ELSE 'within' END AS verdict
FROM hours GROUP BY city, reading_date, pollutant"""

LIVE_DISTRIBUTION_DRIFT = f"""WITH {PLACED_READINGS_CTE}, {USABLE_MESSAGES_CTE},
sides AS (
    SELECT city, false AS live, {expand_template("@::DOUBLE AS @", MEASURES)} FROM placed
    UNION ALL SELECT city, true, {expand_template("@", MEASURES)} FROM usable),
shares AS (
    SELECT *,
        sum(1 - live::INT) OVER up_to / nullif(sum(1 - live::INT) OVER whole, 0) AS archive_share,
        sum(live::INT) OVER up_to / nullif(sum(live::INT) OVER whole, 0) AS live_share
    FROM (UNPIVOT sides ON {expand_template("@", MEASURES)} INTO NAME measure VALUE x)
    WINDOW whole AS (PARTITION BY city, measure), up_to AS (PARTITION BY city, measure ORDER BY x))
SELECT city, measure,
    count(*) FILTER (NOT live) AS archive_count, count(*) FILTER (live) AS live_count,
    min(x) FILTER (archive_share >= 0.5) AS archive_median,
    min(x) FILTER (live_share >= 0.5) AS live_median,
    max(abs(archive_share - live_share)) AS drift
FROM shares GROUP BY ALL"""
