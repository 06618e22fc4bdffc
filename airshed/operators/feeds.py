"""Parse raw air and weather feed responses into polls and combined messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from airshed.functions.clock import HOUR, period_start
from airshed.functions.geo import distance_km
from airshed.functions.strict_json import (
    first_object,
    is_json_object,
    numbers,
    string_field,
    with_json_object,
)
from airshed.operators.lookup import fits_broadcast
from airshed.operators.messages import air_measure_paths, air_quality_schema
from airshed.operators.ordering import with_sorted_slices, with_preceding_max

HTTP_OK = 200
HTTP_THROTTLED = 429
POLL_KEY = ["poll_id", "city"]

# Keep array elements as raw JSON so a malformed later element cannot invalidate the first.
_RAW_LIST = ArrayType(StringType())

AIR_BODY_SCHEMA = StructType().add("list", _RAW_LIST)
WEATHER_BODY_SCHEMA = (
    StructType()
    .add("weather", _RAW_LIST)
    .add("main", numbers("temp", "pressure", "humidity"))
    .add("wind", numbers("speed", "deg"))
)
LOCATION_SCHEMA = StructType().add("coord", numbers("lat", "lon"))

# Weather response fields other than temperature. These are not included in messages.
WEATHER_DETAILS = ("sky", "pressure", "humidity", "wind_speed", "wind_degrees")


def parse_air_responses(responses: DataFrame) -> DataFrame:
    """Parse and classify air responses. `air_quality` is the raw JSON of the first list element."""
    outcome = (
        _failure_reason().when(F.size("body.list") > 0, "ok").otherwise("empty_list")
    )
    return with_json_object(
        responses, "body", _body_text_if_ok(), AIR_BODY_SCHEMA
    ).select(
        *_response_columns("air", outcome),
        _first_array_object("list").alias("air_quality"),
    )


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """Parse and classify weather responses, extracting temperature and `WEATHER_DETAILS`."""
    return with_json_object(
        responses, "body", _body_text_if_ok(), WEATHER_BODY_SCHEMA
    ).select(
        *_response_columns("weather", _failure_reason().otherwise("ok")),
        F.col("body.main.temp").alias("temperature"),
        string_field(_first_array_object("weather"), "main").alias("sky"),
        "body.main.pressure",
        "body.main.humidity",
        F.col("body.wind.speed").alias("wind_speed"),
        F.col("body.wind.deg").alias("wind_degrees"),
    )


def join_feed_responses(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Full outer join the feeds to one row per poll, without bodies. Missing responses are null."""
    parsed_air = parse_air_responses(air).drop("air_body")
    parsed_weather = parse_weather_responses(weather).drop(
        "weather_body", *WEATHER_DETAILS
    )
    return _deduplicate_responses(parsed_air).join(
        _deduplicate_responses(parsed_weather), POLL_KEY, "full"
    )


def with_bodies(polls: DataFrame, air: DataFrame, weather: DataFrame) -> DataFrame:
    """Join both bodies to stored polls. Broadcast small key sets so only matches are shuffled."""
    poll_keys = polls.select(POLL_KEY)
    filter_keys = F.broadcast(poll_keys) if fits_broadcast(poll_keys) else poll_keys
    for feed, responses in (("air", air), ("weather", weather)):
        bodies = responses.select(*POLL_KEY, F.col("body_text").alias(f"{feed}_body"))
        polls = polls.join(
            _deduplicate_responses(bodies.join(filter_keys, POLL_KEY, "left_semi")),
            POLL_KEY,
            "left",
        )
    return polls


def get_poll_measurements(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Return successful polls with their weather details, AQI and pollutant concentrations."""
    valid_air = _with_air_measures(
        _filter_ok_responses(parse_air_responses(air), "air")
    )
    return _deduplicate_responses(valid_air).join(
        _deduplicate_responses(
            _filter_ok_responses(parse_weather_responses(weather), "weather")
        ),
        POLL_KEY,
    )


def build_poll_messages(polls: DataFrame) -> DataFrame:
    """Build one message per successful poll, keyed by poll_id.

    The air feed entry is passed through unchanged, including fields not yet in any consumer schema.
    """
    base_fields = F.struct(
        "city", F.unix_seconds("weather_fetched_at").alias("timestamp"), "temperature"
    )
    air_quality_json = F.when(
        is_json_object("air_quality"), F.col("air_quality")
    ).otherwise("null")
    json_prefix = F.btrim(
        F.to_json(base_fields, {"ignoreNullFields": "false"}), F.lit("}")
    )
    payload = F.concat(
        json_prefix, F.lit(',"air_quality":'), air_quality_json, F.lit("}")
    )
    return polls.filter(_is_successful_poll()).select(
        F.col("poll_id").alias("key"), payload.cast("binary").alias("payload")
    )


def failed_polls(polls: DataFrame) -> DataFrame:
    """Return polls that produce no message, with each feed's fetch time, status and outcome."""
    detail_columns = [
        f"{feed}_{field}"
        for field in ("fetched_at", "status", "outcome")
        for feed in ("air", "weather")
    ]
    with_outcomes = polls.fillna("missing", ["air_outcome", "weather_outcome"])
    return with_outcomes.filter(~_is_successful_poll()).select(
        *POLL_KEY, *detail_columns
    )


def forward_fill_temperatures(
    air: DataFrame, weather: DataFrame, max_age_seconds: int = HOUR
) -> DataFrame:
    """Forward-fill missing temperatures for valid air responses, up to `max_age_seconds`.

    This as-of join unions both feeds into one timeline and uses each city's last known temperature.
    """
    valid_weather = _filter_ok_responses(
        parse_weather_responses(weather), "weather"
    ).filter(F.isnotnull("temperature"))
    valid_air = _with_air_measures(
        _filter_ok_responses(parse_air_responses(air), "air")
    )
    polls = (
        valid_air.select(*POLL_KEY, "air_fetched_at", "aqi")
        .unionByName(
            valid_weather.select(*POLL_KEY, "weather_fetched_at", "temperature"),
            allowMissingColumns=True,
        )
        .groupBy(*POLL_KEY)
        .agg(
            F.coalesce(F.max("weather_fetched_at"), F.max("air_fetched_at")).alias(
                "at"
            ),
            F.max("aqi").alias("aqi"),
            F.max("temperature").alias("temperature"),
        )
        .withColumn("in_need", F.isnull("temperature"))
    )
    fill_candidate = F.when(~F.col("in_need"), F.struct("at", "poll_id", "temperature"))
    timeline = with_sorted_slices(polls, "city", "at", "in_need", "poll_id")
    age_micros = F.unix_micros("at") - F.unix_micros("donor.at")
    fill_source = F.when(age_micros <= max_age_seconds * 1_000_000, F.col("donor"))
    return (
        with_preceding_max(timeline, "donor", fill_candidate, per=["city"])
        .filter("in_need")
        .select(
            *POLL_KEY,
            "aqi",
            fill_source["poll_id"].alias("donor_poll_id"),
            fill_source["temperature"].alias("temperature"),
        )
    )


def feed_health(air: DataFrame, weather: DataFrame) -> DataFrame:
    """Count responses by status category, and cities with no OK response, per feed and hour."""
    status = F.col("http_status")
    count_conditions = {
        "response_count": F.lit(True),
        "ok_count": status == HTTP_OK,
        "throttled_count": status == HTTP_THROTTLED,
        "timeout_count": status.isNull(),
        "error_count": ~status.isin(HTTP_OK, HTTP_THROTTLED),
    }
    hour_start = period_start(F.unix_seconds("fetched_at"), HOUR).alias("hour_start")
    return (
        air.withColumn("feed", F.lit("air"))
        .unionByName(weather.withColumn("feed", F.lit("weather")))
        .select("feed", *POLL_KEY, hour_start, status)
        .distinct()
        .groupBy("feed", "hour_start", "city")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .groupBy("feed", "hour_start")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            F.count_if(F.col("ok_count") == 0).alias("cities_down"),
        )
    )


def feed_locations(
    responses: DataFrame, cities: DataFrame, max_km: float = 10.0
) -> DataFrame:
    """Validate each city's most frequent feed coordinates against the city reference table.

    `verdict` is 'unlisted' if the city has no reference coordinates (the feed's can fill the gap),
    'displaced' if the polled location is more than `max_km` from them, and 'agrees' otherwise.
    """
    has_valid_coords = (F.abs("feed_lat") <= 90) & (F.abs("feed_lon") <= 180)
    most_frequent = F.max(F.struct("polls_there", "feed_lat", "feed_lon"))
    offset_km = distance_km("feed_lat", "feed_lon", "lat", "lon")
    verdict = F.when(F.isnull("lat"), "unlisted").when(offset_km > max_km, "displaced")
    return (
        with_json_object(responses, "body", _body_text_if_ok(), LOCATION_SCHEMA)
        .select(*POLL_KEY, "body.coord.*")
        .withColumnsRenamed({"lat": "feed_lat", "lon": "feed_lon"})
        .filter(has_valid_coords)
        .distinct()
        .groupBy("city", "feed_lat", "feed_lon")
        .agg(F.count("*").alias("polls_there"))
        .groupBy("city")
        .agg(F.sum("polls_there").alias("poll_count"), most_frequent.alias("commonest"))
        .select("city", "poll_count", "commonest.*")
        .join(cities, "city", "left")
        .withColumns({"offset_km": offset_km, "verdict": verdict.otherwise("agrees")})
        .drop("lat", "lon")
    )


def _body_text_if_ok() -> Column:
    """Return the body for HTTP 200 responses and null otherwise, to skip parsing error pages."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body_text"))


def _first_array_object(field: str) -> Column:
    return first_object(F.col("body_text"), field, F.col("body")[field])


def _failure_reason() -> Column:
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "http_error")
        .when(F.isnull("body"), "bad_body")
    )


def _response_columns(feed: str, outcome: Column) -> list[Column | str]:
    return [
        *POLL_KEY,
        F.col("fetched_at").alias(f"{feed}_fetched_at"),
        F.col("http_status").alias(f"{feed}_status"),
        outcome.alias(f"{feed}_outcome"),
        F.col("body_text").alias(f"{feed}_body"),
    ]


def _with_air_measures(responses: DataFrame) -> DataFrame:
    parsed = with_json_object(
        responses, "entry", F.col("air_quality"), air_quality_schema()
    )
    return parsed.select(*responses.columns, *air_measure_paths("entry"))


def _filter_ok_responses(responses: DataFrame, feed: str) -> DataFrame:
    return responses.filter(F.col(f"{feed}_outcome") == "ok")


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by poll key, starting map-side. A join on the same key reuses the shuffle."""
    return responses.dropDuplicates(POLL_KEY)


def _is_successful_poll() -> Column:
    return (F.col("air_outcome") == "ok") & (F.col("weather_outcome") == "ok")
