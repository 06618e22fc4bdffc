"""Helpers for starting streaming queries that write micro-batches to a store.

Spark replays the last micro-batch after a restart. Every write in a batch handler is idempotent,
which together with checkpointing gives exactly-once processing.
"""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.jobs.quarantine import REJECTED_MESSAGES, select_rejected_messages
from airshed.model import READING_TYPES
from airshed.operators.messages import (
    select_accepted_readings,
    decode,
    decode_valid_readings,
)
from airshed.session import (
    SHUFFLE_PARTITIONS_KEY,
    cached,
    get_shuffle_partition_count,
    setting,
)
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic

# Takes a micro-batch and its batch ID, which is stable across replays.
BatchWriter = Callable[[DataFrame, str], None]

UNTIMELY_READINGS = TableSpec(
    "untimely_readings",
    {"message_id": "bigint", "received_at": "timestamp", **READING_TYPES},
    key=("message_id",),
)

log = logging.getLogger(__name__)

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Starting a stream temporarily overrides a shared session config, which is not thread-safe.
_STREAM_START_LOCK = threading.Lock()


def start_stream(
    name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    store: Store,
    every_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval `every_seconds`. If None, process available data and stop."""

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        spark = batch.sparkSession
        start_time = time.monotonic()
        # Batch numbers reset with a new checkpoint, so the query ID keeps batch IDs unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful streams disable AQE, but the writes need it to handle skew.
        with setting(spark, _AQE_ENABLED_KEY, store.spark.conf.get(_AQE_ENABLED_KEY)):
            write_batch(batch, f"{query_id}-{batch_number}")
        log.info(
            "%s: batch %d stored in %.1f s",
            name,
            batch_number,
            time.monotonic() - start_time,
        )

    available_now = every_seconds is None
    trigger = (
        {"availableNow": True}
        if available_now
        else {"processingTime": f"{every_seconds} seconds"}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", store.checkpoint_path(name))
        .trigger(**trigger)
    )
    with _STREAM_START_LOCK, setting(
        store.spark,
        SHUFFLE_PARTITIONS_KEY,
        str(get_shuffle_partition_count(store.spark)),
    ):
        return writer.start()


def start_consumer(
    name: str,
    topic: Topic,
    writers: Sequence[BatchWriter],
    store: Store,
    every_seconds: int | None,
) -> StreamingQuery:
    """Decode each batch once, quarantine invalid messages, and pass valid readings to every writer.

    The observed metric `messages` reports received and quarantined counts in the query progress.
    """
    observed = _decode_batch(topic.stream(store.spark)).observe(
        "messages",
        F.count("*").alias("received"),
        F.count("reason").alias("quarantined"),
    )
    return start_stream(
        name, observed, _make_routing_writer(name, writers, store), store, every_seconds
    )


def consume_stored_messages(
    name: str,
    messages: DataFrame,
    writers: Sequence[BatchWriter],
    store: Store,
    batch: str,
) -> None:
    """Process stored messages as one batch of the named consumer. Idempotent for a given `batch`."""
    _make_routing_writer(name, writers, store)(_decode_batch(messages), batch)


def with_event_time(readings: DataFrame, late_seconds: int | None) -> DataFrame:
    """Add the poll timestamp as `event_time`, with a watermark unless `late_seconds` is None.

    With a watermark, messages timestamped more than `late_seconds` after their arrival are dropped
    too. Otherwise, one message from a clock that is years ahead would make all subsequent messages
    late. The observed metric `clocks` counts these messages, and `start_early_readings` stores them.
    """
    events = readings.withColumn("event_time", F.timestamp_seconds("ts"))
    if late_seconds is None:
        return events
    observed = events.observe(
        "clocks", F.count_if(_is_early(late_seconds)).alias("too_early")
    )
    valid_events = observed.filter(~_is_early(late_seconds))
    return valid_events.withWatermark("event_time", f"{late_seconds} seconds")


def start_early_readings(
    consumer: str,
    topic: Topic,
    store: Store,
    every_seconds: int | None,
    late_seconds: int,
) -> StreamingQuery:
    """Store the future-dated readings dropped by a consumer with the same `late_seconds`."""
    spec = get_early_readings_spec(consumer)
    early_readings = decode_valid_readings(topic.stream(store.spark)).filter(
        _is_early(late_seconds)
    )
    return start_stream(
        spec.name, early_readings, store.table(spec).append_batch, store, every_seconds
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, or on Ctrl-C, stop the others too."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def get_quarantine_spec(consumer: str) -> TableSpec:
    """Return the table spec for messages rejected by `consumer`."""
    return replace(REJECTED_MESSAGES, name=f"{consumer}_quarantine")


def get_early_readings_spec(consumer: str) -> TableSpec:
    """Return the spec of the table that `start_early_readings` writes for `consumer`."""
    return replace(UNTIMELY_READINGS, name=f"{consumer}_early_readings")


def _is_early(late_seconds: int) -> Column:
    return F.col("ts") > F.unix_seconds("received_at") + late_seconds


def _decode_batch(messages: DataFrame) -> DataFrame:
    """Decode messages, retaining the raw payload only for rows that will be quarantined."""
    return decode(messages).withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )


def _make_routing_writer(
    name: str, writers: Sequence[BatchWriter], store: Store
) -> BatchWriter:
    quarantine = store.table(get_quarantine_spec(name))

    def write_batch(decoded: DataFrame, batch: str) -> None:
        with cached(decoded):
            quarantine.append_batch(select_rejected_messages(decoded), batch)
            for writer in writers:
                writer(select_accepted_readings(decoded), batch)

    return write_batch
