"""Queries that run the archive maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import archive
from airshed.model import READING_COLUMNS
from airshed.operators.messages import flatten_messages
from airshed.session import create_scratch_dir
from airshed.sources.inputs import READINGS, TOPIC_MESSAGES
from airshed.sources.store import Store
from airshed.sources.topics import FolderTopic


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages into the archive, keeping one current reading per city and timestamp.

    The archived row with the highest reading_id is kept unless a message replaces it; if several
    messages match, the latest arrival is used. outcome records whether a row was kept, inserted,
    updated or matched but unchanged.
    """
    store = Store.scratch(spark)
    archive.load_current_readings(READINGS.load(spark, data_dir), store)
    archive.merge_messages(TOPIC_MESSAGES.load(spark, data_dir), store)
    return store.read(archive.CURRENT_READINGS).select(*READING_COLUMNS, "outcome")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive by removing duplicate rows and superseded versions.

    The row with the highest reading_id is kept per city and timestamp. copies counts the original
    rows for that key, and versions counts their distinct sets of values.
    """
    store = Store.scratch(spark)
    archive.compact_archive(READINGS.load(spark, data_dir), store)
    return store.read(archive.COMPACTED_READINGS).drop("reading_date")


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as JSON messages and read them back as a consumer would.

    This lets a new or fixed consumer backfill history. Each reading_id is published once and
    round-trips unchanged, including null values.
    """
    topic = FolderTopic(create_scratch_dir(spark))
    archive.replay_archive(READINGS.load(spark, data_dir), topic)
    return flatten_messages(topic.read(spark), "reading_id")


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly, daily and weekly rollups for each city.

    Returns one row per city, grain and period; weeks start on Monday. Readings are weighted equally
    at every grain, so a daily mean is not the mean of the hourly means.
    """
    store = Store.scratch(spark)
    archive.roll_up_history(READINGS.load(spark, data_dir), store)
    return store.read(archive.HISTORY).drop("week_date")
