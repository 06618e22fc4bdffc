"""Sliding averages backed by Spark's state store, output as upserts, versions or final windows."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import HOUR, utc_date
from airshed.model import LIMITS, WINDOW_HOURS, WINDOW_KEY
from airshed.operators import totals, windows
from airshed.operators.dates import with_window_date
from airshed.operators.messages import range_partition_by_city, decode_valid_readings
from airshed.operators.ordering import last_per_key
from airshed.operators.partitioning import repartition_by_key
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.runner import UNTIMELY_READINGS, start_stream, with_event_time

ALLOWED_LATENESS_SECONDS = 2 * HOUR

SLIDING_AVERAGES = TableSpec(
    "sliding_averages",
    {
        "city": "string",
        "window_start": "bigint",
        "message_count": "bigint",
        **dict.fromkeys(windows.AVERAGE_COLUMNS, "double"),
        "window_date": "date",
    },
    key=WINDOW_KEY,
    date_column="window_date",
    served=True,
)

CLOSED_WINDOWS = replace(SLIDING_AVERAGES, name="closed_windows")

WINDOW_VERSIONS = TableSpec(
    "window_versions",
    {
        "batch_date": "date",
        "city": "string",
        "window_start": "bigint",
        "message_count": "bigint",
        **dict.fromkeys(windows.INSIGHT_COLUMNS, "double"),
    },
    key=(*WINDOW_KEY, "message_count"),
    date_column="batch_date",
    served=True,
)


def start_sliding_averages(
    topic: Topic,
    store: Store,
    every_seconds: int | None = None,
    late_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert one row of averages per city and window."""
    table = store.table(SLIDING_AVERAGES)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(with_window_date(batch_df))

    updates = window_updates(
        decode_valid_readings(topic.stream(store.spark)), late_seconds
    )
    return start_stream(
        "sliding_averages", updates, write_batch, store, every_seconds, "update"
    )


def start_version_log(
    topic: Topic,
    store: Store,
    every_seconds: int | None = None,
    late_seconds: int | None = None,
    limits: dict[str, float] = LIMITS,
) -> StreamingQuery:
    """Append a new version of every window that a batch updates, preserving earlier versions.

    Correlations and threshold temperatures cover only the city's windows in that batch. Messages
    are partitioned by city before being expanded into sliding windows; otherwise, every task would
    shuffle a partial aggregate for every window.
    """
    table = store.table(WINDOW_VERSIONS)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Repartition first, or Spark would shuffle after adding the intermediate insight columns.
        by_city = repartition_by_key(batch_df, "city")
        table.append_batch(windows.with_city_insights(by_city, limits), batch_id)

    messages = range_partition_by_city(topic.stream(store.spark))
    updates = window_updates(decode_valid_readings(messages), late_seconds)
    return start_stream(
        "version_log", updates, write_batch, store, every_seconds, "update"
    )


def newest_versions(store: Store) -> DataFrame:
    """Return the latest version of each window, which is the one with the highest message count."""
    return last_per_key(store.read(WINDOW_VERSIONS), WINDOW_KEY, ["message_count"])


def window_updates(readings: DataFrame, late_seconds: int | None) -> DataFrame:
    """Compute running averages and the latest arrival date per city and window.

    By default, all messages are aggregated and state is retained indefinitely. With `late_seconds`,
    a watermark evicts a window's state that long after the window ends, and later messages for it
    are dropped.
    """
    return (
        with_event_time(readings, late_seconds)
        .groupBy("city", _sliding_window("event_time"))
        .agg(
            utc_date(F.unix_seconds(F.max("received_at"))).alias("batch_date"),
            F.count("*").alias("message_count"),
            *totals.average_aggregates(),
        )
        .withColumn("window_start", F.unix_seconds("window.start"))
        .drop("window")
    )


def start_closed_windows(
    topic: Topic,
    store: Store,
    every_seconds: int | None = None,
    late_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> list[StreamingQuery]:
    """Append each window once it is final, and route early and late messages to a side table.

    A message is on time if it arrives 0 to `late_seconds` after its timestamp. Filtering on arrival
    time makes the result independent of batch boundaries and prevents clock skew from advancing the
    watermark. Messages are pre-aggregated by hour, so only finalized hours are expanded into
    sliding windows.
    """
    closed_table = store.table(CLOSED_WINDOWS)
    side_table = store.table(UNTIMELY_READINGS)
    readings = decode_valid_readings(topic.stream(store.spark))
    is_on_time = (F.unix_seconds("received_at") - F.col("ts")).between(0, late_seconds)
    closed_windows = (
        with_event_time(readings.filter(is_on_time), late_seconds)
        .groupBy("city", F.window("event_time", "1 hour"))
        .agg(*totals.total_aggregates())
        .groupBy("city", _sliding_window("window"))
        .agg(*totals.sum_aggregates(totals.total_types()))
        .select(
            "city",
            F.unix_seconds("window.start").alias("window_start"),
            F.col("reading_count").alias("message_count"),
            *totals.means_from_totals(),
        )
    )
    outputs = {
        "closed_windows": (with_window_date(closed_windows), closed_table),
        "untimely_readings": (readings.filter(~is_on_time), side_table),
    }
    return [
        start_stream(name, stream_df, table.append_batch, store, every_seconds)
        for name, (stream_df, table) in outputs.items()
    ]


def _sliding_window(time_column: str) -> Column:
    return F.window(time_column, f"{WINDOW_HOURS} hours", "1 hour")
