"""End-to-end pipeline: producer, statistics consumer and dashboard refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.jobs import dashboard, producer
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming import statistics


def feeds_to_dashboard(
    air: DataFrame, weather: DataFrame, cities: DataFrame, topic: Topic, store: Store
) -> None:
    """Process landed feed responses into the serving tables.

    Every stage skips or overwrites existing output, so an interrupted run is safe to retry.
    """
    producer.publish_polls(air, weather, topic, store)
    statistics.start_message_statistics(topic, store).awaitTermination()
    # A backlog is written all at once, so the charts use poll time instead of write time.
    stats = store.read(statistics.MESSAGE_STATISTICS)
    dashboard.refresh(
        stats.withColumn("stored_at", F.timestamp_seconds("ts")), cities, store
    )
