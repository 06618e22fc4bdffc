"""Queries over the raw responses from the air and weather feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.jobs import dashboard, end_to_end, producer
from airshed.model import POLLUTANTS
from airshed.operators import correlations, feeds, patterns
from airshed.operators.messages import flatten_messages
from airshed.session import create_scratch_dir
from airshed.sources.inputs import AIR_RESPONSES, CITIES, WEATHER_RESPONSES
from airshed.sources.store import Store
from airshed.sources.topics import FolderTopic
from airshed.streaming import live_system
from airshed.streaming.producer import start_producer

_FEEDS = (AIR_RESPONSES, WEATHER_RESPONSES)


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per successful poll, and read the messages back.

    A poll succeeds if both feeds returned HTTP 200 with a valid JSON object and the air feed's list
    is non-empty. The message timestamp comes from the weather response. Failed polls are logged
    with their response bodies.
    """
    topic = FolderTopic(create_scratch_dir(spark))
    producer.publish_polls(
        *_load_responses(spark, data_dir), topic, Store.scratch(spark)
    )
    return flatten_messages(topic.read(spark), "poll_id")


def stream_combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish messages from a stream-stream join of the feeds, and read them back.

    Like `combine_feeds`, except that the two responses must be fetched at most one poll interval
    (120 seconds) apart. Either may arrive late. Each unpublished poll is logged once, as failed or
    pending.
    """
    topic = FolderTopic(create_scratch_dir(spark))
    air, weather = (feed.stream(spark, feed.path_in(data_dir)) for feed in _FEEDS)
    start_producer(
        air, weather, topic, Store.scratch(spark), every_seconds=None
    ).awaitTermination()
    return flatten_messages(topic.read(spark), "poll_id")


def stream_feeds_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live producer, stream processor and statistics consumer, and summarise by city.

    Each row has a city's counts of statistics rows, high-AQI rows and windows, plus its
    correlations and threshold temperatures over those windows.
    """
    store = Store.scratch(spark)
    topic = FolderTopic(create_scratch_dir(spark))
    air, weather = (feed.stream(spark, feed.path_in(data_dir)) for feed in _FEEDS)
    live_system.run_live_system(air, weather, topic, store, every_seconds=None)
    return live_system.build_city_overview(store)


def feeds_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, consumer and dashboard jobs in sequence, and return the city overview.

    Each row has a city's coordinates, its message count, the values from its latest message and the
    pollutant means over all its messages.
    """
    store = Store.scratch(spark)
    topic = FolderTopic(create_scratch_dir(spark))
    cities = CITIES.load(spark, data_dir)
    end_to_end.feeds_to_dashboard(
        *_load_responses(spark, data_dir), cities, topic, store
    )
    return dashboard.build_overview(store).select(
        "city",
        "lat",
        "lon",
        F.col("row_count").alias("messages"),
        F.unix_seconds("stored_at").alias("latest_ts"),
        F.col("aqi_mean").cast("int").alias("latest_aqi"),
        F.col("temperature_mean").alias("latest_temperature"),
        "main_pollutant",
        *[f"{pollutant}_mean" for pollutant in POLLUTANTS],
    )


def failed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that produced no message, with each feed's status and outcome.

    Outcomes are checked in this order: missing, timeout, http_error, bad_body, empty_list (air
    only), ok. A missing or wrongly typed measure does not fail the poll.
    """
    failures = feeds.failed_polls(
        feeds.join_feed_responses(*_load_responses(spark, data_dir))
    )
    return failures.select(
        "poll_id",
        "city",
        "air_status",
        "weather_status",
        "air_outcome",
        "weather_outcome",
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count throttled requests, errors and timeouts per feed and hour.

    Responses are deduplicated first. cities_down counts the cities that were polled during the hour
    but received no HTTP 200 response.
    """
    return feeds.feed_health(*_load_responses(spark, data_dir))


def recover_failed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return air readings that lack a temperature, forward-filled per city for up to one hour.

    The producer drops these polls even though their pollution values are valid. If no valid weather
    response is recent enough, donor_poll_id and temperature are null.
    """
    return feeds.forward_fill_temperatures(*_load_responses(spark, data_dir))


def weather_condition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean air quality per city and sky condition.

    Messages do not include the sky condition, so this reads the successful polls. Responses without
    a condition are grouped under 'unknown'.
    """
    return patterns.means_by_sky_condition(
        feeds.get_poll_measurements(*_load_responses(spark, data_dir))
    )


def wind_sector_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pollutant means per city and wind sector.

    The eight compass sectors point upwind, toward the pollution sources. Wind below 0.5 m/s is
    classified as 'calm' because its direction is not meaningful.
    """
    return patterns.means_by_wind_sector(
        feeds.get_poll_measurements(*_load_responses(spark, data_dir))
    )


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's pollutants with temperature, pressure, humidity and wind speed.

    Returns exactly 24 rows per city with successful polls. Each is a Pearson correlation over the
    polls where both values are non-null.
    """
    return correlations.weather_correlations(
        feeds.get_poll_measurements(*_load_responses(spark, data_dir))
    )


def feed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's air feed coordinates, validated against the cities table where listed.

    Returns one row per city whose responses include coordinates. poll_count is the number of those
    responses, and polls_there is the number that reported the most frequent location.
    """
    return feeds.feed_locations(
        AIR_RESPONSES.load(spark, data_dir), CITIES.load(spark, data_dir)
    )


def _load_responses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [feed.load(spark, data_dir) for feed in _FEEDS]
