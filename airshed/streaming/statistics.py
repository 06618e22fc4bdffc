"""Streaming consumers that maintain statistics and current conditions for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import utc_date
from airshed.model import ARRIVAL_ORDER, READING_TYPES
from airshed.operators.messages import decode_valid_readings
from airshed.operators.ordering import last_per_key
from airshed.operators.serving import with_coordinates
from airshed.operators.statistics import (
    STATISTIC_TYPES,
    city_statistics,
    reading_statistics,
)
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.runner import (
    BatchWriter,
    consume_stored_messages,
    start_consumer,
    start_stream,
)

_CONSUMER = "statistics"
_FIRST_POSITION_KEY = f"first_position_of_{_CONSUMER}"

MESSAGE_STATISTICS = TableSpec(
    "air_quality_stats",
    {
        "stat_id": "bigint",
        "city": "string",
        "ts": "bigint",
        "stored_at": "timestamp",
        **STATISTIC_TYPES,
        "loaded_by": "string",
        "arrival_date": "date",
    },
    key=("stat_id",),
    date_column="arrival_date",
    served=True,
)

HOURLY_STATISTICS = TableSpec(
    "hourly_statistics",
    {
        "city": "string",
        "hour_start": "bigint",
        **STATISTIC_TYPES,
        "arrival_date": "date",
    },
    key=("city", "hour_start"),
    date_column="arrival_date",
    served=True,
)

CURRENT_CONDITIONS = TableSpec(
    "current_conditions",
    {"message_id": "bigint", **READING_TYPES, "lat": "double", "lon": "double"},
    key=("city",),
    served=True,
)


def start_message_statistics(
    topic: Topic,
    store: Store,
    every_seconds: int | None = None,
    from_newest: bool = False,
) -> StreamingQuery:
    """Write one statistics row per valid message.

    With `from_newest`, a new consumer starts at the current end of the topic. That position is
    persisted immediately, so a restart resumes from it even if nothing has been consumed yet.
    """
    writer = statistics_writer(store, _CONSUMER)
    if from_newest and not store.has_run(_CONSUMER):
        store.settle(_FIRST_POSITION_KEY, lambda: topic.end(store.spark))
    if start_position := store.settled(_FIRST_POSITION_KEY):
        topic = topic.after(start_position)
    return start_consumer(_CONSUMER, topic, [writer], store, every_seconds)


def backfill_statistics(topic: Topic, store: Store) -> None:
    """Backfill statistics for exactly the messages that the consumer skipped on its first start."""
    if start_position := store.settled(_FIRST_POSITION_KEY):
        writer = statistics_writer(store, _CONSUMER, loaded_by="backfill")
        backlog = topic.before(start_position).read(store.spark)
        consume_stored_messages(_CONSUMER, backlog, [writer], store, batch="backfill")


def statistics_writer(
    store: Store, consumer: str, loaded_by: str | None = None
) -> BatchWriter:
    """Return a batch writer that appends to `MESSAGE_STATISTICS`.

    Rows are keyed by message ID, which is stable across replays. `loaded_by` defaults to 'live' on
    the consumer's first run and 'resumed' on later runs.
    """
    table = store.table(MESSAGE_STATISTICS, consumer)
    metadata_columns = {
        "stat_id": F.col("message_id"),
        "stored_at": F.current_timestamp(),
        "loaded_by": F.lit(
            loaded_by or ("resumed" if store.has_run(consumer) else "live")
        ),
        "arrival_date": utc_date(F.unix_seconds("received_at")),
    }

    def write_batch(readings: DataFrame, batch_id: str) -> None:
        table.append_batch(
            reading_statistics(readings).withColumns(metadata_columns), batch_id
        )

    return write_batch


def start_hourly_statistics(
    topic: Topic,
    store: Store,
    every_seconds: int | None = None,
    late_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert one row of statistics per city and arrival hour.

    By default, all messages are aggregated regardless of order. With `late_seconds`, a watermark
    evicts an hour's state that long after the hour ends, and later messages for it are dropped.
    """
    table = store.table(HOURLY_STATISTICS)
    readings = decode_valid_readings(topic.stream(store.spark))
    if late_seconds is not None:
        readings = readings.withWatermark("received_at", f"{late_seconds} seconds")
    hourly_stats = (
        city_statistics(
            readings.withColumn("hour", F.window("received_at", "1 hour")), "hour"
        )
        .withColumn("hour_start", F.unix_seconds("hour.start"))
        .withColumn("arrival_date", utc_date("hour_start"))
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(batch_df)

    return start_stream(
        "hourly_statistics", hourly_stats, write_batch, store, every_seconds, "update"
    )


def start_current_conditions(
    topic: Topic, cities: DataFrame, store: Store, every_seconds: int | None = None
) -> StreamingQuery:
    """Upsert each city's latest reading with its coordinates. Older readings never overwrite it."""
    table = store.table(CURRENT_CONDITIONS)
    readings = decode_valid_readings(topic.stream(store.spark))
    latest_readings = last_per_key(readings, ["city"], ["ts", *ARRIVAL_ORDER])

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(with_coordinates(batch_df, cities))

    return start_stream(
        "current_conditions",
        latest_readings,
        write_batch,
        store,
        every_seconds,
        "update",
    )
