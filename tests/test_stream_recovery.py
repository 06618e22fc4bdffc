"""Tests that multi-batch streams produce exact results despite a crash after every write."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from airshed.model import ARRIVAL_ORDER
from airshed.operators.messages import flatten_messages
from airshed.operators.statistics import with_int_count
from airshed.plans import feeds_sql, messages_sql, streams_sql
from airshed.sources import inputs
from airshed.sources.store import Store
from airshed.sources.topics import FolderTopic
from airshed.streaming import (
    all_consumers,
    archive,
    monitoring,
    sessions,
    statistics,
    windows,
)
from airshed.streaming.producer import LIVE_FAILED_POLLS, start_producer
from airshed.streaming.runner import get_quarantine_spec, await_queries
from airshed.streaming.window_results import live_results, start_window_results
from tests.comparison import assert_stored_matches_sql, assert_matches_sql
from tests.rows import write_landing_file
from tests.sessions import FEW_STATE_PARTITIONS_CONF, create_isolated_session
from tests.side_by_side import run_concurrently


@dataclass
class ConsumerCase:
    start: Callable
    result: Callable[[Store], DataFrame]
    sql: str
    needs_order: bool = False


def table(spec):
    return lambda store: store.read(spec)


def make_statistics_reader(spec):
    def read(store):
        return with_int_count(store.read(spec)).withColumnRenamed(
            "stat_id", "message_id"
        )

    return read


def make_starter(start_query):
    return lambda topic, store, data_dir: start_query(topic, store)


def make_starter_with_static_input(start_query, static_input):
    return lambda topic, store, data_dir: start_query(
        topic, static_input.load(store.spark, data_dir), store
    )


def with_baselines(topic, store, data_dir):
    if store.table(monitoring.BASELINES).is_empty():
        monitoring.store_baselines(inputs.READINGS.load(store.spark, data_dir), store)
    return monitoring.start_unusual_values(topic, store)


CONSUMERS = {
    "archive": ConsumerCase(
        make_starter(archive.start_archive),
        table(archive.RAW_READINGS),
        streams_sql.RAW_ARCHIVE,
    ),
    "deduplication": ConsumerCase(
        make_starter(archive.start_deduplication),
        table(archive.CLEAN_READINGS),
        streams_sql.STREAM_DEDUPLICATE,
        needs_order=True,
    ),
    "statistics": ConsumerCase(
        make_starter(statistics.start_message_statistics),
        make_statistics_reader(statistics.MESSAGE_STATISTICS),
        streams_sql.STREAM_MESSAGE_STATS,
    ),
    "hourly_statistics": ConsumerCase(
        make_starter(statistics.start_hourly_statistics),
        make_statistics_reader(statistics.HOURLY_STATISTICS),
        streams_sql.STREAM_CITY_STATS,
    ),
    "current_conditions": ConsumerCase(
        make_starter_with_static_input(
            statistics.start_current_conditions, inputs.CITIES
        ),
        table(statistics.CURRENT_CONDITIONS),
        streams_sql.STREAM_LATEST_CONDITIONS,
    ),
    "sliding_averages": ConsumerCase(
        make_starter(windows.start_sliding_averages),
        table(windows.SLIDING_AVERAGES),
        streams_sql.STREAM_SLIDING_AVERAGES,
    ),
    "window_results": ConsumerCase(
        make_starter(start_window_results),
        live_results,
        streams_sql.STREAM_WINDOW_RESULTS,
    ),
    "closed_windows": ConsumerCase(
        make_starter(windows.start_closed_windows),
        table(windows.CLOSED_WINDOWS),
        streams_sql.STREAM_CLOSED_WINDOWS,
        needs_order=True,
    ),
    "all_consumers": ConsumerCase(
        make_starter(all_consumers.start_all_consumers),
        all_consumers.reconcile,
        streams_sql.STREAM_ALL_CONSUMERS,
    ),
    "version_log": ConsumerCase(
        make_starter(windows.start_version_log),
        windows.newest_versions,
        streams_sql.STREAM_SLIDING_AVERAGES,
    ),
    "alerts": ConsumerCase(
        make_starter(monitoring.start_alerts),
        table(monitoring.ALERTS),
        streams_sql.STREAM_AQI_ALERTS,
        needs_order=True,
    ),
    "limit_breaches": ConsumerCase(
        make_starter_with_static_input(
            monitoring.start_limit_breaches, inputs.LIMIT_RULES
        ),
        table(monitoring.LIMIT_BREACHES),
        streams_sql.STREAM_LIMIT_BREACHES,
    ),
    "reporting_sessions": ConsumerCase(
        make_starter(sessions.start_reporting_sessions),
        table(sessions.REPORTING_SESSIONS),
        streams_sql.STREAM_REPORTING_SESSIONS,
    ),
    "unusual_values": ConsumerCase(
        with_baselines,
        table(monitoring.UNUSUAL_VALUES),
        streams_sql.STREAM_UNUSUAL_READINGS,
    ),
}

QUARANTINING_CONSUMERS = (
    "archive",
    "deduplication",
    "statistics",
    "window_results",
    "all_consumers",
)


def split_table(arrow_table: pa.Table, num_batches: int = 3) -> list[pa.Table]:
    return [
        arrow_table.take(indices)
        for indices in np.array_split(np.arange(len(arrow_table)), num_batches)
    ]


@pytest.fixture(scope="module")
def session(spark):
    return create_isolated_session(spark, FEW_STATE_PARTITIONS_CONF)


@pytest.fixture(scope="module")
def store_after_crashes(request, session, crashes, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("consumers")

    def run_consumer(name: str) -> Store:
        consumer = CONSUMERS[name]
        landing_dir = root / f"topic_of_{name}"
        topic = FolderTopic(str(landing_dir))
        store = Store(session, str(root / name / "store"))
        messages = pq.read_table(inputs.TOPIC_MESSAGES.path_in(awkward_dir))
        if consumer.needs_order:
            messages = messages.sort_by(
                [(column, "ascending") for column in ARRIVAL_ORDER]
            )

        def process_available():
            queries = consumer.start(topic, store, awkward_dir)
            await_queries(*queries if isinstance(queries, list) else [queries])

        *crash_batches, final_batch = split_table(messages)
        for batch in crash_batches:
            write_landing_file(batch, landing_dir)
            crashes.run_through(process_available, store.root.path)
        write_landing_file(final_batch, landing_dir)
        process_available()
        return store

    return run_concurrently(request, run_consumer)


@pytest.mark.parametrize("name", CONSUMERS)
def test_consumer_recovers_from_crashes(store_after_crashes, awkward_dir, name):
    consumer = CONSUMERS[name]
    store = store_after_crashes[name].result()
    assert_stored_matches_sql(consumer.result(store), consumer.sql, awkward_dir)
    if name in QUARANTINING_CONSUMERS:
        quarantine_sql = f"""SELECT message_id, reason, payload
            FROM ({messages_sql.REJECTED_READINGS}) JOIN topic_messages USING (message_id)"""
        assert_stored_matches_sql(
            store.read(get_quarantine_spec(name)), quarantine_sql, awkward_dir
        )


def test_producer_handles_crashes_and_late_arriving_data(
    session, crashes, awkward_dir, tmp_path
):
    feeds = (inputs.AIR_RESPONSES, inputs.WEATHER_RESPONSES)
    topic = FolderTopic(f"{tmp_path}/out")
    store = Store(session, f"{tmp_path}/store")
    rng = np.random.default_rng(1)

    def sort_by_simulated_arrival(responses: pa.Table) -> pa.Table:
        delay_micros = rng.choice([0, 0, 0, 6 * 3600], len(responses)) * 1_000_000
        return responses.take(
            np.argsort(responses["fetched_at"].cast("int64").to_numpy() + delay_micros)
        )

    def process_available():
        air_df, weather_df = (
            feed.stream(session, str(tmp_path / feed.name)) for feed in feeds
        )
        await_queries(
            start_producer(air_df, weather_df, topic, store, every_seconds=None)
        )

    batches_by_feed = [
        split_table(sort_by_simulated_arrival(pq.read_table(f.path_in(awkward_dir))))
        for f in feeds
    ]
    for batch_index, batches in enumerate(zip(*batches_by_feed)):
        for feed, batch in zip(feeds, batches):
            write_landing_file(batch, tmp_path / feed.name)
        if batch_index == 1:
            crashes.run_through(process_available)
        else:
            process_available()

    published_df = flatten_messages(topic.read(session), "poll_id")
    assert_matches_sql(published_df, feeds_sql.STREAM_COMBINE_FEEDS, awkward_dir)
    failed_polls_df = store.read(LIVE_FAILED_POLLS)
    assert_stored_matches_sql(
        failed_polls_df.filter("verdict <> 'too_far_apart'"),
        feeds_sql.FAILED_POLLS,
        awkward_dir,
    )
    all_polls_df = published_df.select("poll_id", "city").union(
        failed_polls_df.select("poll_id", "city")
    )
    all_polls_sql = " UNION ".join(
        f"SELECT poll_id, city FROM {feed.name}" for feed in feeds
    )
    assert_matches_sql(all_polls_df, all_polls_sql, awkward_dir)
