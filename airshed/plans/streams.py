"""Queries that run a streaming consumer to the end of the topic and return its stored output."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.model import MEASURES
from airshed.operators.statistics import STATISTIC_TYPES, with_int_count
from airshed.sources.inputs import CITIES, LIMIT_RULES, READINGS, TOPIC_MESSAGES
from airshed.sources.store import Store
from airshed.sources.topics import FolderTopic, Topic
from airshed.streaming import (
    all_consumers,
    archive,
    monitoring,
    sessions,
    statistics,
    windows,
)
from airshed.streaming.replay import Replay, replay_day_by_day
from airshed.streaming.runner import await_queries
from airshed.streaming.window_results import live_results, start_window_results


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every valid message, partitioned by event date.

    Late messages are partitioned by poll date rather than arrival date, and duplicates are
    retained. Invalid messages are quarantined.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    archive.start_archive(topic, store).awaitTermination()
    return store.read(archive.RAW_READINGS).drop("reading_id")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by city and event time, keeping the first to arrive.

    Later messages are duplicates, even if their values differ or they arrive days later. Ties on
    arrival time are broken by the lowest message_id.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    archive.start_deduplication(topic, store).awaitTermination()
    return store.read(archive.CLEAN_READINGS).drop("reading_id", "reading_date")


def stream_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one statistics row per valid message.

    The mean, min and max equal the message's own values, and correlation is undefined for a single
    reading. The stored rows also include the processing time.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    statistics.start_message_statistics(topic, store).awaitTermination()
    stats_df = with_int_count(store.read(statistics.MESSAGE_STATISTICS))
    return stats_df.select(
        F.col("stat_id").alias("message_id"), "city", *STATISTIC_TYPES
    )


def stream_start_at_latest(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 3, 5)
) -> DataFrame:
    """Start the statistics consumer at the latest offset, resume it, and backfill the backlog.

    The consumer subscribes at the beginning of `start_date`, is down for the next day, and then
    catches up. loaded_by marks each row as live, resumed or backfill; together the three runs
    store every valid message exactly once.
    """
    replay = Replay(TOPIC_MESSAGES.load(spark, data_dir))
    store = Store.scratch(spark)
    start_query = partial(
        statistics.start_message_statistics, replay.topic, store, 0, from_newest=True
    )
    replay.release_through(start_date - timedelta(1))
    replay.feed(start_query(), start_date)
    replay.release_through(start_date + timedelta(1))
    replay.feed(start_query(), date.max)
    statistics.backfill_statistics(replay.topic, store)
    stats_df = store.read(statistics.MESSAGE_STATISTICS).withColumnRenamed(
        "stat_id", "message_id"
    )
    return stats_df.select(
        "message_id", "city", "ts", "loaded_by", *[f"{m}_mean" for m in MEASURES]
    )


def stream_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate statistics by city and arrival hour.

    The metrics match `city_batch_stats`. An hour's row is updated as more of its messages are
    consumed.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    statistics.start_hourly_statistics(topic, store).awaitTermination()
    return with_int_count(store.read(statistics.HOURLY_STATISTICS)).drop("arrival_date")


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city, with its coordinates.

    Readings are ordered by event time, so a late message never overwrites more recent values.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    cities = CITIES.load(spark, data_dir)
    statistics.start_current_conditions(topic, cities, store).awaitTermination()
    return store.read(statistics.CURRENT_CONDITIONS)


def stream_sliding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each city's 24-hour sliding averages using the state store.

    Duplicates and late messages are included, as in `sliding_city_averages`.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    windows.start_sliding_averages(topic, store).awaitTermination()
    return store.read(windows.SLIDING_AVERAGES).drop("window_date")


def stream_window_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sliding averages with each city's correlations and threshold temperatures.

    The table always equals `city_window_insights` over all messages consumed so far, regardless of
    late arrivals or micro-batch boundaries.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    start_window_results(topic, store).awaitTermination()
    return live_results(store)


def stream_window_version_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in daily micro-batches and return the window version log.

    Averages include earlier batches, but correlations and threshold temperatures cover only the
    windows updated by the batch. The log is append-only.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    start_query = partial(windows.start_version_log, store=store, every_seconds=0)
    replay_day_by_day(topic.read(spark), start_query)
    return store.read(windows.WINDOW_VERSIONS).drop("message_count")


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour averages finalized by a two-hour watermark.

    Intended for downstream readers that cannot handle updates. Messages that arrive over two hours
    late, or before their event time, go to a side table and are excluded from all windows.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    await_queries(*windows.start_closed_windows(topic, store))
    return store.read(windows.CLOSED_WINDOWS).drop("window_date")


def stream_all_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive, statistics and window consumers together, and reconcile their tables.

    The tables are consistent when a city's stats_rows equals its archive_rows, and window_messages
    is 24 times that count.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    all_consumers.start_all_consumers(topic, store).awaitTermination()
    return all_consumers.reconcile(store)


def stream_aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's AQI alert state transitions.

    An AQI of 4 or more raises an alert and a lower one clears it. Messages are ignored unless their
    event time is later than that of all previous messages for the city.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    monitoring.start_alerts(topic, store).awaitTermination()
    return store.read(monitoring.ALERTS).drop("reading_date")


def stream_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's breaches of the user-defined daily limits.

    A row exists while the running daily mean is at or above the threshold, and is deleted if later
    messages bring the mean below it.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    rules = LIMIT_RULES.load(spark, data_dir)
    monitoring.start_limit_breaches(topic, rules, store).awaitTermination()
    return store.read(monitoring.LIMIT_BREACHES)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's messages and flag cities that have stopped reporting.

    An inactivity gap of over two hours ends a session. A late message can fill the gap and merge
    two sessions.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    sessions.start_reporting_sessions(topic, store).awaitTermination()
    return store.read(sessions.REPORTING_SESSIONS).drop("last_batch", "end_date")


def stream_unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in the stream against historical baselines by city and hour of day.

    An outlier has a z-score of 3 or more. A baseline requires at least ten archived values with
    non-zero variance, and is never updated by the stream.
    """
    topic, store = _create_topic_and_store(spark, data_dir)
    monitoring.store_baselines(READINGS.load(spark, data_dir), store)
    monitoring.start_unusual_values(topic, store).awaitTermination()
    return store.read(monitoring.UNUSUAL_VALUES)


def _create_topic_and_store(spark: SparkSession, data_dir: str) -> tuple[Topic, Store]:
    return FolderTopic(TOPIC_MESSAGES.path_in(data_dir)), Store.scratch(spark)
