"""Test that batch jobs write exact results across crashes, reruns and incremental loads."""

import json

import pytest
from pyspark.sql import functions as F

from airshed.functions.clock import DAY
from airshed.jobs import archive, dashboard, end_to_end, producer, quarantine, results
from airshed.operators.archive import compact
from airshed.operators.messages import flatten_messages
from airshed.plans import (
    archive_sql,
    dashboard_sql,
    feeds_sql,
    messages_sql,
    windows_sql,
)
from airshed.sources import inputs
from airshed.sources.topics import FolderTopic
from tests.comparison import assert_stored_matches_sql, assert_tables_equal
from tests.rows import (
    START_TS,
    create_input_df,
    message,
    create_readings_df,
    response,
    collect_sorted_tuples,
)
from tests.work import list_data_files, collect_job_metrics


@pytest.fixture
def readings(spark, awkward_dir):
    return inputs.READINGS.load(spark, awkward_dir)


@pytest.fixture
def messages(spark, awkward_dir):
    return inputs.TOPIC_MESSAGES.load(spark, awkward_dir)


@pytest.fixture
def responses(spark, awkward_dir):
    return [
        table.load(spark, awkward_dir)
        for table in (inputs.AIR_RESPONSES, inputs.WEATHER_RESPONSES)
    ]


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def overlapping_deliveries(messages_df):
    return [
        messages_df.filter("message_id >= 300"),
        messages_df.filter("message_id < 600"),
    ]


def list_table_files(store, table, pattern):
    return list_data_files(store, f"{table.name}/{pattern}")


def test_every_poll_is_published_once_or_logged(
    crashes, responses, topic, store, awkward_dir
):
    crashes.run_through(lambda: producer.publish_polls(*responses, topic, store))
    published_df = flatten_messages(topic.read(store.spark), "poll_id")
    assert_stored_matches_sql(published_df, feeds_sql.COMBINE_FEEDS, awkward_dir)
    assert_stored_matches_sql(
        store.read(producer.FAILED_POLLS), feeds_sql.FAILED_POLLS, awkward_dir
    )


def test_late_response_removes_poll_from_failure_log(spark, topic, store):
    entry = {"main": {"aqi": 2}, "components": {"nh3": 1.5}, "dt": 7}
    air_df = create_input_df(
        spark,
        inputs.AIR_RESPONSES,
        [response(1, "A}", START_TS - 1, {"list": [entry]})],
    )
    body = '{"main": {"temp": 20.5}}'
    weather_df = create_input_df(
        spark, inputs.WEATHER_RESPONSES, [response(1, "A}", START_TS + 0.9, body)]
    )

    producer.publish_polls(air_df.limit(0), weather_df, topic, store)
    failed_polls = collect_sorted_tuples(
        store.read(producer.FAILED_POLLS), "air_outcome", "air_body", "weather_body"
    )
    assert failed_polls == [("missing", None, body)]

    producer.publish_polls(air_df, weather_df, topic, store)
    assert store.read(producer.FAILED_POLLS).isEmpty()
    [(payload,)] = collect_sorted_tuples(topic.read(spark), "payload")
    expected = {
        "city": "A}",
        "timestamp": START_TS,
        "temperature": 20.5,
        "air_quality": entry,
    }
    assert json.loads(payload) == expected


def test_quarantine_deduplicates_redelivered_messages(messages, store, awkward_dir):
    for batch_df in overlapping_deliveries(messages):
        quarantine.quarantine_messages(batch_df, store)
    expected_sql = f"SELECT message_id, reason FROM ({messages_sql.REJECTED_READINGS})"
    assert_stored_matches_sql(
        store.read(quarantine.REJECTED_MESSAGES), expected_sql, awkward_dir
    )


def test_merge_order_does_not_affect_measures(
    crashes, readings, messages, store, awkward_dir
):
    for batch_df in overlapping_deliveries(messages):
        archive.load_current_readings(readings, store)
        crashes.run_through(lambda: archive.merge_messages(batch_df, store))
    expected_sql = f"SELECT * EXCLUDE (outcome) FROM ({archive_sql.ARCHIVE_MERGE})"
    assert_stored_matches_sql(
        store.read(archive.CURRENT_READINGS), expected_sql, awkward_dir
    )


def test_updates_apply_each_message_exactly_once(
    crashes, readings, messages, store, awkward_dir
):
    results.load_window_averages(readings, store)
    first_batch_df, second_batch_df = overlapping_deliveries(messages)
    crashes.run_through(lambda: results.apply_messages(readings, first_batch_df, store))
    results.apply_messages(readings, second_batch_df, store)
    averages_df = store.read(results.WINDOW_AVERAGES)
    assert_stored_matches_sql(
        averages_df, windows_sql.WINDOW_AVERAGES_UPSERT, awkward_dir
    )


def test_update_of_new_dates_scans_messages_and_previous_day_once(
    spark, store, tmp_path
):
    path = str(tmp_path / "readings")
    previous_day_rows = [
        {"city": "A", "ts": START_TS - 1 - second} for second in range(500)
    ]
    create_readings_df(spark, previous_day_rows).write.parquet(path)
    readings_df = inputs.READINGS.read(spark, path)
    messages_df = create_input_df(
        spark,
        inputs.TOPIC_MESSAGES,
        [message(n, "A", START_TS + n) for n in range(500)],
    )
    metrics = collect_job_metrics(
        spark, lambda: results.apply_messages(readings_df, messages_df, store)
    )
    assert metrics.rows_read < 600
    assert store.read(results.APPLIED_MESSAGES).count() == 500
    actual = collect_sorted_tuples(
        store.read(results.WINDOW_AVERAGES), "reading_count", "outcome"
    )
    assert actual == [(500, "inserted")] + [(1000, "updated")] * 23


def test_update_is_idempotent_with_duplicates_and_null_keys(spark, store):
    duplicate_rows = [{"reading_id": 1, "city": "A", "ts": START_TS, "aqi": 1}] * 2
    readings_df = create_readings_df(
        spark,
        [*duplicate_rows, {"city": "A", "aqi": 9}, {"ts": START_TS + 1, "aqi": 9}],
    )
    message_rows = [message(1, "A", START_TS + 1, aqi=4)] * 2 + [
        message(2, "A", START_TS, aqi=9)
    ]
    message_rows += [message(3, None, START_TS, aqi=9), message(4, "", START_TS)]
    results.load_window_averages(readings_df, store)
    for batch in (message_rows, message_rows, []):
        results.apply_messages(
            readings_df, create_input_df(spark, inputs.TOPIC_MESSAGES, batch), store
        )
        averages_df = store.read(results.WINDOW_AVERAGES)
        actual = collect_sorted_tuples(
            averages_df, "city", "reading_count", "avg_aqi", "outcome"
        )
        assert (
            actual == [("", 1, None, "inserted")] * 24 + [("A", 4, 2.5, "updated")] * 24
        )


def test_merge_and_update_rewrite_only_affected_partitions(spark, store):
    readings_df = create_readings_df(
        spark, [{"city": "A", "ts": START_TS + d * DAY} for d in (0, 5)]
    )
    messages_df = create_input_df(
        spark, inputs.TOPIC_MESSAGES, [message(1, "A", START_TS + 5 * DAY + 1, aqi=2)]
    )
    tables = (archive.CURRENT_READINGS, results.WINDOW_AVERAGES)
    archive.load_current_readings(readings_df, store)
    results.load_window_averages(readings_df, store)
    unaffected, affected = (
        [list_table_files(store, t, f"*-01-0{day}") for t in tables] for day in (1, 6)
    )

    archive.merge_messages(messages_df, store)
    results.apply_messages(readings_df, messages_df, store)

    for table, unaffected_files, affected_files in zip(tables, unaffected, affected):
        assert (
            unaffected_files
            and list_table_files(store, table, "*-01-01") == unaffected_files
        )
        assert list_table_files(store, table, "*-01-06") != affected_files


def test_compaction_accounts_for_every_row_and_is_idempotent(
    crashes, readings, store, awkward_dir
):
    crashes.run_through(lambda: archive.compact_archive(readings, store))
    compacted_df = store.read(archive.COMPACTED_READINGS)
    assert_stored_matches_sql(compacted_df, archive_sql.ARCHIVE_COMPACTION, awkward_dir)
    unkeyed_count = store.read(archive.UNKEYED_READINGS).count()
    assert (
        compacted_df.agg(F.sum("copies")).first()[0] + unkeyed_count == readings.count()
    )
    compacted_once, compacted_twice = (
        df.select(*readings.columns).toArrow()
        for df in (compacted_df, compact(compacted_df))
    )
    assert_tables_equal(compacted_twice, compacted_once)


def test_replay_round_trips_exactly_without_duplicates(spark, topic):
    rows = [
        {
            "city": ' "É\\\n😀',
            "ts": START_TS,
            "temperature": 0.1 + 0.2,
            "aqi": -(2**31),
        },
        {
            "co": 5e-324,
            "no2": 1.7976931348623157e308,
            "o3": 1e21,
            "so2": 2e-3,
            "pm10": 7.0,
        },
        {},
    ]
    readings_df = create_readings_df(spark, rows)
    for _ in range(2):
        archive.replay_archive(readings_df.union(readings_df), topic)
    assert collect_sorted_tuples(
        flatten_messages(topic.read(spark))
    ) == collect_sorted_tuples(readings_df)


def test_rollup_overwrites_existing_periods(crashes, readings, store, awkward_dir):
    archive.roll_up_history(readings.filter("reading_id < 500"), store)
    crashes.run_through(lambda: archive.roll_up_history(readings, store))
    assert_stored_matches_sql(
        store.read(archive.HISTORY), archive_sql.HISTORY_ROLLUP, awkward_dir
    )


def test_loaded_and_rejected_results_keep_all_columns(readings, store, awkward_dir):
    for _ in range(2):
        results.load_results(readings, store)
    for table, comparison_op in (
        (results.RESULTS, "<="),
        (results.REJECTED_RESULTS, ">"),
    ):
        expected_sql = f"FROM ({windows_sql.CITY_WINDOW_INSIGHTS}) WHERE length(city) {comparison_op} 50"
        assert_stored_matches_sql(store.read(table), expected_sql, awkward_dir)


def test_incremental_load_writes_only_affected_partitions_once(spark, store):
    history = [{"city": "A", "ts": START_TS + day * DAY, "aqi": 1} for day in range(30)]
    results.load_results(create_readings_df(spark, history), store)
    new_reading_df = create_readings_df(
        spark, [{"city": "B", "ts": START_TS + 9 * DAY - 1, "aqi": 2}]
    )
    assert (
        collect_job_metrics(
            spark, lambda: results.load_results(new_reading_df, store)
        ).rows_written
        == 2 * 24
    )
    assert store.read(results.RESULTS).count() == 31 * 24


def test_second_refresh_scans_twice_and_writes_each_row_once(spark, store, sample_dir):
    stats_df, cities_df = (
        table.load(spark, sample_dir) for table in (inputs.CITY_STATS, inputs.CITIES)
    )
    dashboard.refresh(stats_df, cities_df, store)
    metrics = collect_job_metrics(
        spark, lambda: dashboard.refresh(stats_df, cities_df, store)
    )
    serving_tables = (
        dashboard.CITY_MAP,
        dashboard.TEMPERATURE_SERIES,
        dashboard.POLLUTANT_PANEL,
    )
    assert metrics.rows_written == sum(
        store.read(table).count() for table in serving_tables
    )
    assert metrics.rows_read < 2.1 * stats_df.count()


def test_refresh_overwrites_serving_tables(spark, store, awkward_dir):
    stats_df, cities_df = (
        table.load(spark, awkward_dir) for table in (inputs.CITY_STATS, inputs.CITIES)
    )
    dashboard.refresh(
        stats_df.withColumn("city", F.lit("Gone since")), cities_df, store
    )
    dashboard.refresh(stats_df, cities_df, store)
    assert_stored_matches_sql(
        dashboard.build_overview(store), dashboard_sql.DASHBOARD_REFRESH, awkward_dir
    )


def test_pipeline_recovers_from_crash_at_any_stage(
    crashes, spark, responses, topic, store, awkward_dir
):
    cities_df = inputs.CITIES.load(spark, awkward_dir)
    crashes.run_through(
        lambda: end_to_end.feeds_to_dashboard(*responses, cities_df, topic, store)
    )
    expected_sql = f"SELECT city, messages AS row_count, o3_mean FROM ({feeds_sql.FEEDS_TO_DASHBOARD})"
    assert_stored_matches_sql(
        dashboard.build_overview(store), expected_sql, awkward_dir
    )
