"""The end-to-end pipeline in one application: producer, stream processor, statistics consumer."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.model import LIMITS, POLL_SECONDS
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.producer import start_producer
from airshed.streaming.runner import await_queries
from airshed.streaming.statistics import MESSAGE_STATISTICS, start_message_statistics
from airshed.streaming.window_results import (
    LIVE_INSIGHTS,
    LIVE_WINDOWS,
    start_window_results,
)


def run_live_system(
    air_df: DataFrame,
    weather_df: DataFrame,
    topic: Topic,
    store: Store,
    every_seconds: int | None = POLL_SECONDS,
    limits: dict[str, float] = LIMITS,
) -> None:
    """Run the three streaming queries concurrently until one fails.

    If `every_seconds` is None, stop once all available data has been processed.

    The queries communicate only through the topic and use the same separate checkpoints as when
    run standalone, so any of them can be stopped and resumed in its own application.
    """
    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        consumers = [
            stop_on_exit(start_window_results(topic, store, 0, limits)),
            stop_on_exit(start_message_statistics(topic, store, 0)),
        ]
        producer = stop_on_exit(
            start_producer(air_df, weather_df, topic, store, every_seconds)
        )
        if every_seconds is not None:
            await_queries(producer, *consumers)
            return
        producer.awaitTermination()
        for consumer in consumers:
            consumer.processAllAvailable()


def build_city_overview(store: Store) -> DataFrame:
    """Return both consumers' row counts, correlations and threshold temperatures per city."""
    stats_counts = (
        store.read(MESSAGE_STATISTICS)
        .groupBy("city")
        .agg(
            F.count("*").alias("stats_rows"),
            F.sum("high_aqi_hours").alias("high_aqi_rows"),
        )
    )
    window_counts = (
        store.read(LIVE_WINDOWS).groupBy("city").agg(F.count("*").alias("result_rows"))
    )
    return stats_counts.join(window_counts, "city", "full").join(
        store.read(LIVE_INSIGHTS), "city", "full"
    )
