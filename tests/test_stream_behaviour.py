"""Tests for streaming output tables across micro-batches."""

import pytest

from airshed import cli
from airshed.functions.clock import DAY, HOUR
from airshed.model import LIMITS
from airshed.operators.messages import flatten_messages, decode_valid_readings
from airshed.operators.windows import sliding_averages, with_city_insights
from airshed.session import SHUFFLE_PARTITIONS_KEY
from airshed.sources import inputs
from airshed.sources.store import Store
from airshed.sources.topics import FolderTopic
from airshed.streaming import archive, monitoring, sessions, statistics, windows
from airshed.streaming.all_consumers import start_all_consumers
from airshed.streaming.live_system import build_city_overview, run_live_system
from airshed.streaming.producer import LIVE_FAILED_POLLS, start_producer
from airshed.streaming.runner import (
    get_early_readings_spec,
    get_quarantine_spec,
    await_queries,
)
from airshed.streaming.window_results import live_results, start_window_results
from tests.comparison import assert_tables_equal
from tests.rows import (
    START_TS,
    create_arrow_table,
    create_input_df,
    write_landing_file,
    message,
    response,
    collect_sorted_tuples,
)
from tests.sessions import FEW_STATE_PARTITIONS_CONF
from tests.work import list_data_files, collect_job_metrics


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure(FEW_STATE_PARTITIONS_CONF)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def send(tmp_path):
    return lambda *rows: write_landing_file(
        create_arrow_table(inputs.TOPIC_MESSAGES, list(rows)), tmp_path / "topic"
    )


def test_consumer_reads_topic_created_after_startup(topic, store, send):
    query = statistics.start_message_statistics(topic, store, every_seconds=0)
    try:
        for message_id in (1, 2):
            send(message(message_id, "A", START_TS + message_id, temperature=-3.7))
            query.processAllAvailable()
    finally:
        query.stop()
    stats_df = store.read(statistics.MESSAGE_STATISTICS)
    assert collect_sorted_tuples(stats_df, "stat_id", "temperature_min") == [
        (1, -3.0),
        (2, -3.0),
    ]
    assert stats_df.select("stored_at").dropna().distinct().count() == 2


def test_archive_partitions_late_messages_by_event_date(topic, store, send):
    send(message(1, "A", START_TS - 1, delay=200_000), message(2, "A", START_TS))
    await_queries(archive.start_archive(topic, store))
    partitions = (store.root / archive.RAW_READINGS.name).names()
    assert partitions == ["reading_date=2023-12-31", "reading_date=2024-01-01"]


def test_state_has_one_partition_per_core_unless_configured(spark, topic, store, send):
    def count_state_partitions(start_query):
        query = start_query(topic, store)
        await_queries(query)
        return query.lastProgress.stateOperators[0].numShufflePartitions

    send(message(1, "A", START_TS))
    assert count_state_partitions(statistics.start_hourly_statistics) == 2
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert (
        count_state_partitions(windows.start_sliding_averages)
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None


def test_observed_metrics_count_each_message_once(topic, store, send):
    send(
        message(1, "A", START_TS), message(2, "A", START_TS), message(3, None, START_TS)
    )
    query = archive.start_archive(topic, store)
    await_queries(query)
    metrics = query.lastProgress.observedMetrics["messages"]
    assert metrics.asDict() == {"received": 3, "quarantined": 1}


@pytest.mark.parametrize(("late_seconds", "counted"), [(None, 2), (2 * HOUR, 1)])
def test_late_message_is_dropped_only_with_watermark(
    topic, store, send, late_seconds, counted
):
    for message_id, ts in enumerate(
        [START_TS + 10, START_TS + 80 * HOUR, START_TS + 5]
    ):
        send(message(message_id, "A", ts, aqi=1))
        await_queries(
            windows.start_sliding_averages(topic, store, late_seconds=late_seconds)
        )
    first_day_df = store.read(windows.SLIDING_AVERAGES).filter(
        f"window_start <= {START_TS}"
    )
    assert collect_sorted_tuples(first_day_df, "message_count") == [(counted,)] * 24


def test_far_future_timestamp_is_quarantined_without_advancing_watermark(
    topic, store, send
):
    options = [
        f"--topic={topic.path}",
        f"--store={store.root.path}",
        "--late-seconds=7200",
    ]
    for message_id, clock_skew in enumerate([10**9, 0, 0]):
        send(
            message(message_id, "A", START_TS + clock_skew, delay=1 - clock_skew, aqi=1)
        )
        cli.main(["sliding-averages", "--once", *options])
    assert (
        collect_sorted_tuples(store.read(windows.SLIDING_AVERAGES), "message_count")
        == [(2,)] * 24
    )
    assert collect_sorted_tuples(
        store.read(get_early_readings_spec("sliding_averages")), "message_id"
    ) == [(0,)]


def test_version_log_limits_shuffle_volume_and_splits_skewed_city(
    spark, configure, topic, store, send
):
    configure({SHUFFLE_PARTITIONS_KEY: "8"})
    cities = [*map(str, range(20)), *["crowded"] * 100]
    polls = [(city, START_TS + hour * HOUR) for city in cities for hour in range(24)]
    messages = [
        message(message_id, *poll, aqi=1) for message_id, poll in enumerate(polls)
    ]
    for file_index in range(8):
        send(*messages[file_index::8])
    metrics = collect_job_metrics(
        spark, lambda: await_queries(windows.start_version_log(topic, store))
    )
    assert metrics.rows_written == 21 * 47
    assert metrics.rows_shuffled < len(messages) + 3 * metrics.rows_written
    assert metrics.most_rows_shuffled_to_a_task < len(messages) / 4


@pytest.mark.parametrize("late_seconds", [None, 2 * HOUR])
def test_version_log_counts_duplicate_ids_and_skips_malformed_messages(
    topic, store, send, late_seconds
):
    # Synthetic payloads, intentionally malformed.
    malformed_payloads = [
        None,
        b"",
        b"\xff\xfe",
        b'{"city": "A", "timest',
        b"[" * 5000,
        rb'{"city": "\ud800"}',
    ]
    valid_messages = [message(1, "A", START_TS, aqi=1)] * 2 + [message(2, "", START_TS)]
    send(
        *valid_messages,
        *[
            message(3, "A", START_TS) | {"payload": payload}
            for payload in malformed_payloads
        ],
    )
    await_queries(windows.start_version_log(topic, store, late_seconds=late_seconds))
    for city in (None, "A"):
        send(message(1, city, START_TS, aqi=4))
        await_queries(
            windows.start_version_log(topic, store, late_seconds=late_seconds)
        )
    versions = collect_sorted_tuples(
        store.read(windows.WINDOW_VERSIONS), "city", "message_count", "avg_aqi"
    )
    assert versions == [("", 1, None)] * 24 + [("A", 2, 1)] * 24 + [("A", 3, 2)] * 24


def test_window_closes_exactly_at_allowed_lateness_and_evicts_state(topic, store, send):
    def send_and_get_counts(message_id, ts):
        send(message(message_id, "A", ts, aqi=1))
        queries = windows.start_closed_windows(topic, store)
        await_queries(*queries)
        state_row_count = sum(
            state.numRowsTotal for state in queries[0].lastProgress.stateOperators
        )
        return store.read(windows.CLOSED_WINDOWS).count(), state_row_count

    send(
        message(8, "A", START_TS, delay=7201),
        message(9, "A", START_TS + 999 * HOUR, delay=-1),
    )
    assert send_and_get_counts(1, START_TS)[0] == 0
    assert send_and_get_counts(2, START_TS + 3 * HOUR - 1)[0] == 0
    assert send_and_get_counts(3, START_TS + 3 * HOUR)[0] == 1
    assert send_and_get_counts(4, START_TS + 100 * HOUR) == (27, 1)
    assert collect_sorted_tuples(
        store.read(windows.UNTIMELY_READINGS), "message_id"
    ) == [(8,), (9,)]


def test_later_message_retracts_the_only_breach_for_a_date(spark, topic, store, send):
    rule = {"rule_id": 1, "scheme": "own", "pollutant": "o3", "threshold": 100.0}
    rules_df = create_input_df(spark, inputs.LIMIT_RULES, [rule])
    for message_id, (o3, expected) in enumerate(
        [(120, [(120.0,)]), (20, []), (190, [(110.0,)])]
    ):
        send(message(message_id, "A", START_TS + message_id, o3=o3))
        await_queries(monitoring.start_limit_breaches(topic, rules_df, store))
        assert (
            collect_sorted_tuples(store.read(monitoring.LIMIT_BREACHES), "mean_value")
            == expected
        )


def test_late_message_merges_two_sessions(topic, store, send):
    def send_and_get_sessions(*messages):
        send(*messages)
        await_queries(sessions.start_reporting_sessions(topic, store))
        sessions_df = store.read(sessions.REPORTING_SESSIONS)
        return collect_sorted_tuples(
            sessions_df, "city", "message_count", "session_state"
        )

    initial_sessions = send_and_get_sessions(
        message(1, "A", START_TS), message(2, "A", START_TS + 4 * HOUR)
    )
    assert initial_sessions == [("A", 1, "active"), ("A", 1, "ended")]
    assert send_and_get_sessions(message(3, "A", START_TS + 2 * HOUR)) == [
        ("A", 3, "active")
    ]
    final_sessions = send_and_get_sessions(message(4, "B", START_TS + 6 * HOUR + 1))
    assert final_sessions == [("A", 3, "silent"), ("B", 1, "active")]


def test_alert_stays_open_across_restarts_and_ignores_late_messages(topic, store, send):
    batches = [(100, 5, 1), (200, 4, 1), (150, 1, 100), (400, 2, 1)]
    for message_id, (offset_seconds, aqi, delay) in enumerate(batches):
        send(message(message_id, "A", START_TS + offset_seconds, delay, aqi=aqi))
        await_queries(monitoring.start_alerts(topic, store))
    alerts = collect_sorted_tuples(
        store.read(monitoring.ALERTS), "message_id", "alert", "raised_seconds"
    )
    assert alerts == [(0, "raised", None), (3, "cleared", 300)]


def test_producer_joins_responses_of_any_age(spark, topic, store, tmp_path):
    rows = [
        response(n, "A", ts, {"list": [{}]})
        for n, ts in enumerate([-(10**9), 0, START_TS])
    ]
    write_landing_file(
        create_arrow_table(inputs.AIR_RESPONSES, rows), tmp_path / "feed"
    )
    air_df, weather_df = (
        inputs.AIR_RESPONSES.stream(spark, str(tmp_path / "feed")) for _ in range(2)
    )
    await_queries(start_producer(air_df, weather_df, topic, store, every_seconds=None))
    assert collect_sorted_tuples(topic.read(spark), "message_id") == [(0,), (1,), (2,)]


@pytest.fixture
def land_responses(spark, tmp_path):
    """Return a function that writes a landing file per feed and returns both feeds as streams."""
    feeds = (inputs.AIR_RESPONSES, inputs.WEATHER_RESPONSES)

    def write_and_get_streams(air_rows, weather_rows):
        for feed, rows in zip(feeds, (air_rows, weather_rows)):
            write_landing_file(create_arrow_table(feed, rows), tmp_path / feed.name)
        return [feed.stream(spark, str(tmp_path / feed.name)) for feed in feeds]

    return write_and_get_streams


def build_valid_response(poll_id, ts):
    return response(
        poll_id, "A", ts, {"list": [{"main": {"aqi": 4}}], "main": {"temp": 9.5}}
    )


def test_every_poll_is_published_failed_or_pending_exactly_once(
    topic, store, land_responses
):
    def run_producer(air_rows, weather_rows):
        await_queries(
            start_producer(
                *land_responses(air_rows, weather_rows),
                topic,
                store,
                every_seconds=None,
            )
        )
        published_df = flatten_messages(topic.read(store.spark))
        failed_polls_df = store.read(LIVE_FAILED_POLLS)
        return (
            collect_sorted_tuples(published_df, "message_id", "aqi", "temperature"),
            collect_sorted_tuples(
                failed_polls_df, "poll_id", "verdict", "air_outcome", "weather_outcome"
            ),
        )

    ts = START_TS - 1
    air_rows = [build_valid_response(poll_id, ts) for poll_id in (1, 2, 4, 5)]
    weather_rows = [
        build_valid_response(1, ts + 120),
        build_valid_response(2, ts + 121),
    ]
    weather_rows.append(response(3, "A", ts, "slow down", 429))
    too_far_apart = (2, "too_far_apart", "ok", "ok")
    assert run_producer(air_rows, weather_rows) == (
        [(1, 4, 9.5)],
        [
            too_far_apart,
            (3, "bad_response", "missing", "http_error"),
            (4, "pending", "ok", "missing"),
            (5, "pending", "ok", "missing"),
        ],
    )

    throttled = (3, "bad_response", "ok", "http_error")
    duplicates_and_matches = (
        [*air_rows, build_valid_response(3, ts)],
        [build_valid_response(4, ts + 2)],
    )
    published = [(1, 4, 9.5), (4, 4, 9.5)]
    pending = (5, "pending", "ok", "missing")
    assert run_producer(*duplicates_and_matches) == (
        published,
        [too_far_apart, throttled, pending],
    )

    timed_out = (5, "no_partner", "ok", "missing")
    new_pending = (6, "pending", "missing", "ok")
    after_timeout = run_producer([], [build_valid_response(6, ts + 5 * DAY)])
    assert after_timeout == (
        published,
        [too_far_apart, throttled, timed_out, new_pending],
    )
    after_late_match = run_producer([], [build_valid_response(5, ts)])
    assert after_late_match == (
        [*published, (5, 4, 9.5)],
        [too_far_apart, throttled, new_pending],
    )


def test_live_system_components_can_run_standalone(topic, store, land_responses):
    def land_poll(poll_id):
        return land_responses(
            *[[build_valid_response(poll_id, START_TS + poll_id * HOUR)]] * 2
        )

    run_live_system(*land_poll(1), topic, store, every_seconds=None)
    await_queries(start_producer(*land_poll(2), topic, store, every_seconds=None))
    await_queries(statistics.start_message_statistics(topic, store))
    run_live_system(*land_poll(3), topic, store, every_seconds=None)
    assert collect_sorted_tuples(
        build_city_overview(store), "stats_rows", "high_aqi_rows", "result_rows"
    ) == [(3, 3, 26)]
    assert not store.spark.streams.active


def test_from_newest_persists_start_position_and_backfill_stops_there(
    topic, store, send
):
    def run_and_get_stats(job):
        job()
        return collect_sorted_tuples(
            store.read(statistics.MESSAGE_STATISTICS), "stat_id", "loaded_by"
        )

    def consume():
        await_queries(
            statistics.start_message_statistics(topic, store, from_newest=True)
        )

    def backfill():
        statistics.backfill_statistics(topic, store)

    send(message(5, "A", START_TS + DAY), message(6, None, START_TS))
    assert run_and_get_stats(consume) == []
    send(message(1, "A", START_TS))
    assert run_and_get_stats(consume) == [(1, "resumed")]
    send(message(2, "A", START_TS))
    assert (
        run_and_get_stats(backfill)
        == run_and_get_stats(backfill)
        == [(1, "resumed"), (5, "backfill")]
    )
    assert run_and_get_stats(consume) == [
        (1, "resumed"),
        (2, "resumed"),
        (5, "backfill"),
    ]
    assert collect_sorted_tuples(
        store.read(get_quarantine_spec("statistics")), "message_id"
    ) == [(6,)]


def test_rows_written_per_poll_round_do_not_grow_with_history(spark, tmp_path):
    def build_poll_round(hour):
        ts = START_TS + hour * HOUR
        values = [
            {"temperature": (hour * n) % 17, "o3": 80 + hour % (n + 40)}
            for n in range(5)
        ]
        return [message(hour * 5 + n, f"city {n}", ts, **values[n]) for n in range(5)]

    def measure_rows_written(days):
        topic_dir = tmp_path / f"topic_{days}"
        topic = FolderTopic(str(topic_dir))
        store = Store(spark, str(tmp_path / f"store_{days}"))
        history = [row for hour in range(days * 24) for row in build_poll_round(hour)]
        write_landing_file(
            create_arrow_table(inputs.TOPIC_MESSAGES, history), topic_dir
        )
        await_queries(start_window_results(topic, store))
        files_before = list_data_files(store, "*/window_date=2024-01-01")
        write_landing_file(
            create_arrow_table(inputs.TOPIC_MESSAGES, build_poll_round(days * 24)),
            topic_dir,
        )
        metrics = collect_job_metrics(
            spark, lambda: await_queries(start_window_results(topic, store))
        )
        assert (
            files_before
            and list_data_files(store, "*/window_date=2024-01-01") == files_before
        )
        averages_df = sliding_averages(decode_valid_readings(topic.read(spark))).drop(
            "reading_count"
        )
        assert_tables_equal(
            live_results(store).toArrow(), with_city_insights(averages_df).toArrow()
        )
        return metrics.rows_written

    # Per city: 25 windows and 2 partial aggregates on the two affected dates, and 1 insights row.
    assert measure_rows_written(3) == measure_rows_written(30) == 5 * (25 + 2 + 1)


def test_rejects_second_writer_and_changed_limits(topic, store, send):
    send(message(1, "A", START_TS, temperature=7, o3=150))
    await_queries(start_all_consumers(topic, store))
    assert (
        collect_sorted_tuples(live_results(store), "high_o3_temp_threshold")
        == [(7.0,)] * 24
    )
    for start_query in (
        start_window_results,
        archive.start_archive,
        statistics.start_message_statistics,
    ):
        with pytest.raises(ValueError, match="is kept by all_consumers"):
            start_query(topic, store)
    with pytest.raises(ValueError, match="o3=100.0"):
        start_all_consumers(topic, store, limits=LIMITS | {"o3": 120})
