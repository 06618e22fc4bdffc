"""DuckDB reference SQL for the queries in `archive`."""

from airshed.model import MEASURES
from airshed.plans.shared_sql import (
    AVERAGES,
    MEASURE_LIST,
    PLACED_READINGS_CTE,
    USABLE_MESSAGES_CTE,
    expand_template,
    union_all_template,
)

ARCHIVE_MERGE = f"""WITH {PLACED_READINGS_CTE}, {USABLE_MESSAGES_CTE},
t AS (SELECT DISTINCT ON (city, ts) * FROM placed ORDER BY reading_id DESC),
s AS (SELECT DISTINCT ON (city, ts) * FROM usable ORDER BY received_at DESC, message_id DESC)
SELECT city, ts, {expand_template("if(message_id IS NULL, t.@, s.@) AS @", MEASURES)},
    CASE WHEN message_id IS NULL THEN 'kept' WHEN reading_id IS NULL THEN 'inserted'
        WHEN {expand_template("t.@ IS NOT DISTINCT FROM s.@", MEASURES, " AND ")} THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM t FULL JOIN s USING (city, ts)"""

ARCHIVE_COMPACTION = f"""WITH {PLACED_READINGS_CTE}
SELECT reading_id, city, ts, {MEASURE_LIST}, count(*) OVER same_reading AS copies,
    count(DISTINCT ({MEASURE_LIST})) OVER same_reading AS versions
FROM placed WINDOW same_reading AS (PARTITION BY city, ts)
QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY reading_id DESC) = 1"""

ARCHIVE_REPLAY = f"SELECT DISTINCT reading_id, city, ts, {MEASURE_LIST} FROM readings"

_GRAIN_ROLLUP_TEMPLATE = f"""SELECT city, '@' AS grain,
    epoch(date_trunc('@', make_timestamp(ts * 1000000)))::BIGINT AS period_start,
    count(*) AS reading_count, {AVERAGES}, max(aqi) AS max_aqi
FROM placed GROUP BY ALL"""

HISTORY_ROLLUP = f"WITH {PLACED_READINGS_CTE} {union_all_template(_GRAIN_ROLLUP_TEMPLATE, ('hour', 'day', 'week'))}"
