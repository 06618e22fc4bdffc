"""The archive, statistics and window consumers combined in one streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.model import LIMITS
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.archive import RAW_READINGS, archive_writer
from airshed.streaming.runner import start_consumer
from airshed.streaming.statistics import MESSAGE_STATISTICS, statistics_writer
from airshed.streaming.window_results import (
    LIVE_WINDOWS,
    make_results_writer,
    window_writer,
)


def start_all_consumers(
    topic: Topic,
    store: Store,
    every_seconds: int | None = None,
    limits: dict[str, float] = LIMITS,
) -> StreamingQuery:
    """Start one query that decodes each message once and writes all three consumers' tables.

    The writers share a checkpoint, so a batch interrupted between writes is completed on replay.
    """
    name = "all_consumers"
    store.claim(name, RAW_READINGS, MESSAGE_STATISTICS, LIVE_WINDOWS)
    writers = [
        factory(store, name)
        for factory in (archive_writer, statistics_writer, window_writer)
    ]
    writers.append(make_results_writer(store, limits))
    return start_consumer(name, topic, writers, store, every_seconds)


def reconcile(store: Store) -> DataFrame:
    """Return per-city counts from each table, with 0 where a city is missing from a table."""
    archive_counts = (
        store.read(RAW_READINGS).groupBy("city").agg(F.count("*").alias("archive_rows"))
    )
    stats_counts = (
        store.read(MESSAGE_STATISTICS)
        .groupBy("city")
        .agg(
            F.count("*").alias("stats_rows"),
            F.sum("high_aqi_hours").alias("high_aqi_rows"),
        )
    )
    window_counts = (
        store.read(LIVE_WINDOWS)
        .groupBy("city")
        .agg(
            F.count("*").alias("window_rows"),
            F.sum("reading_count").alias("window_messages"),
        )
    )
    return (
        archive_counts.join(stats_counts, "city", "full")
        .join(window_counts, "city", "full")
        .fillna(0)
    )
