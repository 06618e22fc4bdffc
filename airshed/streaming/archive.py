"""Consumers that archive raw and deduplicated readings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.model import ARRIVAL_ORDER, READING_KEY
from airshed.operators.dates import with_reading_date
from airshed.operators.ordering import first_per_key
from airshed.sources.inputs import READINGS
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.runner import BatchWriter, start_consumer

# These tables include every `READINGS` column, so batch jobs can use them as their input archive.
RAW_READINGS = TableSpec(
    "raw_readings",
    {"message_id": "bigint", "reading_date": "date", **READINGS.columns},
    key=("message_id",),
    date_column="reading_date",
)

CLEAN_READINGS = replace(RAW_READINGS, name="clean_readings", key=READING_KEY)


def start_archive(
    topic: Topic, store: Store, every_seconds: int | None = None
) -> StreamingQuery:
    """Archive each valid message as a flattened reading, partitioned by event date."""
    name = "archive"
    return start_consumer(
        name, topic, [archive_writer(store, name)], store, every_seconds
    )


def archive_writer(store: Store, consumer: str) -> BatchWriter:
    """Return a batch writer that appends readings to `RAW_READINGS`."""
    table = store.table(RAW_READINGS, consumer)
    return lambda readings, batch_id: table.append_batch(
        _to_archive_rows(readings), batch_id
    )


def start_deduplication(
    topic: Topic, store: Store, every_seconds: int | None = None
) -> StreamingQuery:
    """Deduplicate messages by city and timestamp, keeping the first to arrive.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state. Instead, each
    batch is checked against the keys in the clean table, reading only the matching date partitions.
    """
    table = store.table(CLEAN_READINGS)

    def write_batch(readings: DataFrame, batch_id: str) -> None:
        table.append_new(
            _to_archive_rows(first_per_key(readings, READING_KEY, ARRIVAL_ORDER))
        )

    return start_consumer("deduplication", topic, [write_batch], store, every_seconds)


def _to_archive_rows(readings: DataFrame) -> DataFrame:
    return with_reading_date(readings).withColumn("reading_id", F.col("message_id"))
