"""Shared DuckDB SQL fragments.

The statements favour simplicity over performance, so that they validate the Spark code
independently instead of mirroring its implementation.
"""

from collections.abc import Iterable

from airshed.model import AIR_MEASURES, LIMITS, MEASURES, POLLUTANTS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name, substituting it for every `@`, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union_all_template(template: str, names: Iterable[str]) -> str:
    """Render the query `template` for each name and combine the queries with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


def seconds(timestamp: str) -> str:
    """Convert a timestamp to whole epoch seconds."""
    return f"floor(epoch_us({timestamp}) / 1000000)::BIGINT"


def hour_of(timestamp: str) -> str:
    """Truncate a timestamp to the hour, in epoch seconds."""
    return f"floor({seconds(timestamp)} / 3600)::BIGINT * 3600"


def date_of(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT)"


def correlation(x: str, y: str, over: str = "") -> str:
    """Compute the Pearson correlation; null unless both inputs vary beyond floating-point error."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL) {over}"
    has_variance = f"max(@::DOUBLE) {pair_filter} - min(@) {pair_filter} > 1e-12 * max(abs(@::DOUBLE)) {pair_filter}"
    return f"CASE WHEN {expand_template(has_variance, (x, y), ' AND ')} THEN corr({x}, {y}) {over} END"


def argmax_pollutant(template: str) -> str:
    """Select the pollutant that maximizes the expression `template`, taking the first on ties."""
    cases = expand_template(f"WHEN {template} THEN '@'", POLLUTANTS, " ")
    return f"CASE greatest({expand_template(template, POLLUTANTS)}) {cases} END"


def json_object(text: str) -> str:
    """Select the text if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def json_value(document: str, path: str, sql_type: str) -> str:
    """Extract the value at a JSON path, or null if its type is incompatible with `sql_type`."""
    integer_types = "'BIGINT', 'UBIGINT'"
    compatible_types = {
        "VARCHAR": "'VARCHAR'",
        "DOUBLE": f"{integer_types}, 'DOUBLE'",
    }.get(sql_type, integer_types)
    return (
        f"CASE WHEN json_type({document}, '$.{path}') IN ({compatible_types}) "
        f"THEN try_cast(json_extract_string({document}, '$.{path}') AS {sql_type}) END"
    )


def air_values(document: str, path: str) -> str:
    """Extract the AQI and pollutant columns from the air-quality object at a JSON path."""
    pollutant_expr = json_value(document, f"{path}.components.@", "DOUBLE")
    aqi_expr = json_value(document, f"{path}.main.aqi", "INT")
    return f"{aqi_expr} AS aqi, {expand_template(f'{pollutant_expr} AS @', POLLUTANTS)}"


def explode_windows(source: str) -> str:
    """Explode each row of `source` into its 24 sliding windows."""
    return f"(SELECT *, (ts // 3600 - unnest(range(24))) * 3600 AS window_start FROM {source})"


def window_correlations(over: str = "") -> str:
    """Correlate the mean temperature with each of the seven air-quality measures."""
    return ", ".join(
        f"{correlation('avg_temperature', f'avg_{measure}', over)} AS temp_{measure}_corr"
        for measure in AIR_MEASURES
    )


def window_thresholds(over: str = "") -> str:
    """Build the seven threshold temperature columns."""
    return ", ".join(
        f"avg(avg_temperature) FILTER (avg_{measure} >= {limit}) {over} "
        f"AS {'moderate' if measure == 'aqi' else 'high'}_{measure}_temp_threshold"
        for measure, limit in LIMITS.items()
    )


def distance_km(a: str, b: str) -> str:
    """Compute the haversine distance between the lat/lon coordinates of two table aliases."""
    return f"""(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({a}.lat - {b}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({a}.lon - {b}.lon) / 2), 2)))))"""


MEASURE_LIST = expand_template("@", MEASURES)
AVERAGES = expand_template("avg(@) AS avg_@", MEASURES)

STATISTICS = f"""
    avg(temperature) AS temperature_mean,
    trunc(min(temperature)) AS temperature_min, trunc(max(temperature)) AS temperature_max,
    avg(aqi) AS aqi_mean, min(aqi) AS aqi_min, max(aqi) AS aqi_max,
    {expand_template("avg(@) AS @_mean", POLLUTANTS)},
    {argmax_pollutant("avg(@)")} AS main_pollutant,
    {correlation("temperature", "aqi")} AS temp_aqi_correlation,
    (count(*) FILTER (aqi >= 4))::INT AS high_aqi_hours"""

PLACED_READINGS_CTE = f"""placed AS (
    SELECT *, ts // 3600 * 3600 AS hour_start, {date_of("ts")} AS reading_date
    FROM readings WHERE city IS NOT NULL AND ts IS NOT NULL)"""

CONCENTRATIONS_CTE = f"""{PLACED_READINGS_CTE},
concentrations AS (
    UNPIVOT placed ON {expand_template("@", POLLUTANTS)} INTO NAME pollutant VALUE concentration)"""

DAILY_CONCENTRATIONS_CTE = f"""{CONCENTRATIONS_CTE},
daily AS (
    SELECT city, pollutant, reading_date, avg(concentration) AS mean_value, count(*) AS value_count
    FROM concentrations GROUP BY ALL)"""

DECODED_MESSAGES_CTE = f"""texts AS (SELECT *, try(decode(payload)) AS text FROM topic_messages),
objects AS (SELECT *, {json_object("text")} AS doc FROM texts),
decoded AS (
    SELECT message_id, received_at, payload, doc,
        {json_value("doc", "city", "VARCHAR")} AS city,
        {json_value("doc", "timestamp", "BIGINT")} AS ts,
        {json_value("doc", "temperature", "DOUBLE")} AS temperature,
        {air_values("doc", "air_quality")}
    FROM objects)"""

USABLE_MESSAGES_CTE = f"""{DECODED_MESSAGES_CTE},
usable AS (
    SELECT * EXCLUDE (payload, doc) FROM decoded WHERE city IS NOT NULL AND ts IS NOT NULL)"""
