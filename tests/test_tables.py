"""Tests for tables backed by Parquet and by an embedded database."""

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from airshed.jobs import results
from airshed.operators.statistics import with_int_count
from airshed.plans import streams_sql, windows_sql
from airshed.session import create_local_dataframe
from airshed.sources import inputs
from airshed.sources.jdbc_table import Database
from airshed.sources.layout import TableSpec
from airshed.sources.parquet_table import ParquetTable
from airshed.sources.store import Store
from airshed.sources.topics import FolderTopic
from airshed.streaming import statistics, window_results
from airshed.streaming.runner import await_queries
from tests.comparison import assert_stored_matches_sql
from tests.crashes import Crash
from tests.rows import (
    START_TS,
    create_arrow_table,
    write_landing_file,
    message,
    collect_sorted_tuples,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)

LEVELS = TableSpec(
    "levels",
    {"city": "string", "slot": "bigint", "level": "double", "day": "date"},
    key=("city", "slot"),
    date_column="day",
    served=True,
    max_lengths={"city": 3},
)

A = ("A", 1, 1.0, MONDAY)
B = ("B", 2, None, MONDAY)
C = ("Ü", 90, 3.0, TUESDAY)
REVISED_A = ("A", 1, 9.0, MONDAY)


@pytest.fixture
def levels(spark):
    return lambda *rows: create_local_dataframe(spark, rows, LEVELS.ddl)


@pytest.fixture
def database_store(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    return Store(spark, str(tmp_path / "store"), database)


@pytest.fixture(params=["store", "database_store"])
def any_store(request):
    return request.getfixturevalue(request.param)


def test_table_is_created_empty_with_schema_and_preserved_on_reopen(any_store, levels):
    table = any_store.table(LEVELS)
    assert table.read().dtypes == list(LEVELS.columns.items())
    assert table.read().isEmpty()
    table.upsert(levels(A))
    assert collect_sorted_tuples(any_store.table(LEVELS).read()) == [A]


def test_upsert_replaces_by_key(any_store, levels):
    table = any_store.table(LEVELS)
    for rows in ([A, B], [REVISED_A, C], [REVISED_A, C], []):
        table.upsert(levels(*rows))
    assert collect_sorted_tuples(table.read()) == [REVISED_A, B, C]


def test_append_new_skips_existing_keys(any_store, levels):
    table = any_store.table(LEVELS)
    for rows in ([A], [REVISED_A, B, C], []):
        table.append_new(levels(*rows))
    assert collect_sorted_tuples(table.read()) == [A, B, C]


def test_append_batch_is_idempotent(any_store, levels):
    table = any_store.table(LEVELS)
    for rows, batch_id in (([A], "first"), ([B, C], "second"), ([B, C], "second")):
        table.append_batch(levels(*rows), batch_id)
    assert collect_sorted_tuples(table.read()) == [A, B, C]


def test_upsert_rejects_schema_mismatch(any_store, levels):
    mismatched_df = levels(A).selectExpr("city", "int(slot)", "day")
    with pytest.raises(
        ValueError, match="slot should be bigint but is int; level .* absent"
    ):
        any_store.table(LEVELS).upsert(mismatched_df)


def test_length_limits_count_characters(levels):
    df = levels(*[(city, 1, 1.0, MONDAY) for city in ("😀😀😀", "four", None)])
    assert collect_sorted_tuples(
        df.select("city", LEVELS.refusal().alias("reason"))
    ) == [
        (None, "city is null"),
        ("four", "city is over 3 characters long"),
        ("😀😀😀", None),
    ]


@pytest.mark.parametrize("layout", [LEVELS, replace(LEVELS, date_column=None)])
def test_replace_supports_self_overwrite_and_empty_input(store, levels, layout):
    table = store.table(layout)
    table.replace(levels(A, B, C))
    table.replace(table.read().filter("slot = 1"))
    assert collect_sorted_tuples(table.read()) == [A]
    table.replace(levels())
    assert table.read().isEmpty()
    assert (store.root / "_staging" / layout.name).names() == []


def test_upsert_rewrites_only_affected_buckets(store, levels):
    def list_files():
        return set(Path(store.root.path, LEVELS.name).glob("*/*.parquet"))

    table = store.table(replace(LEVELS, date_column=None, buckets=64))
    table.upsert(levels(A, B, C))
    files_before = list_files()
    table.upsert(levels(REVISED_A))
    assert collect_sorted_tuples(table.read()) == [REVISED_A, B, C]
    assert (len(files_before), len(files_before & list_files())) == (3, 2)


@pytest.mark.parametrize(
    "stop", ["while writing", "between two partitions", "before emptying"]
)
def test_interrupted_replace_is_completed_or_discarded_by_next_writer(
    store, levels, stop
):
    table_dir = f"{store.root.path}/levels"
    original_swap_in = ParquetTable._swap_in

    def crash_during_swap(table, writer):
        if stop == "before emptying":
            original_swap_in(table, writer)
        elif stop == "while writing":
            writer.parquet(f"{table_dir}/.spark-staging-1/_temporary/0")
        else:
            writer.parquet(f"{table_dir}/.spark-staging-1")
            Path(table_dir, f"day={MONDAY}").rename(Path(store.root.path, "lost"))
        raise Crash

    store.table(LEVELS).upsert(levels(A, B, C))
    with patch.object(ParquetTable, "_swap_in", crash_during_swap), pytest.raises(
        Crash
    ):
        store.table(LEVELS).replace(levels(REVISED_A, B))
    expected = [A, B, C] if stop == "while writing" else [REVISED_A, B]
    assert collect_sorted_tuples(store.table(LEVELS).read()) == expected

    store.table(LEVELS).upsert(levels(A, C))
    assert collect_sorted_tuples(store.table(LEVELS).read()) == [A, B, C]


def test_files_from_interrupted_append_are_never_committed(store, levels):
    spec = replace(LEVELS, date_column=None)
    table = store.table(spec)
    committed_task_dir = "_temporary/0/task_202401010000_0001_m_000000"
    levels(A).write.parquet(f"{store.root.path}/levels/{committed_task_dir}")
    table.append_new(levels(A))
    assert collect_sorted_tuples(table.read()) == [A]


def test_rejects_unmanaged_directories_and_incompatible_table_specs(store):
    Path(store.root.path, "foreign").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        store.table(replace(LEVELS, name="foreign"))
    store.table(LEVELS)
    with pytest.raises(ValueError, match="other columns"):
        store.table(replace(LEVELS, columns={"city": "string"}))
    with pytest.raises(ValueError, match="partitions"):
        store.table(replace(LEVELS, date_column=None, buckets=4))


def test_database_deduplicates_rows_from_retried_task(database_store, levels):
    database_store.table(LEVELS).upsert(levels(A, B, A))
    assert collect_sorted_tuples(database_store.read(LEVELS)) == [A, B]


def test_failed_database_upsert_rolls_back(database_store, levels):
    table = database_store.table(LEVELS)
    table.upsert(levels(A))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.upsert(levels(A, REVISED_A))
    assert collect_sorted_tuples(table.read()) == [A]


def test_results_and_statistics_are_written_to_database(
    spark, database_store, tiny_dir
):
    # Unlike PostgreSQL, Derby ignores trailing spaces when comparing keys.
    unpadded_filter = "city NOT LIKE '% '"
    results.load_results(
        inputs.READINGS.load(spark, tiny_dir).filter(unpadded_filter), database_store
    )
    expected_sql = f"FROM ({windows_sql.CITY_WINDOW_INSIGHTS}) WHERE length(city) <= 50 AND {unpadded_filter}"
    assert_stored_matches_sql(
        database_store.read(results.RESULTS), expected_sql, tiny_dir
    )

    topic = FolderTopic(inputs.TOPIC_MESSAGES.path_in(tiny_dir))
    await_queries(statistics.start_message_statistics(topic, database_store))
    stats_df = with_int_count(database_store.read(statistics.MESSAGE_STATISTICS))
    renamed_df = stats_df.withColumnRenamed("stat_id", "message_id")
    assert_stored_matches_sql(renamed_df, streams_sql.STREAM_MESSAGE_STATS, tiny_dir)


def test_live_results_are_written_to_database(database_store, tmp_path):
    for message_id, temperature in enumerate((10, 20)):
        messages = [message(message_id, "A", START_TS, temperature=temperature, o3=100)]
        write_landing_file(
            create_arrow_table(inputs.TOPIC_MESSAGES, messages), tmp_path / "topic"
        )
        topic = FolderTopic(str(tmp_path / "topic"))
        await_queries(window_results.start_window_results(topic, database_store))
    specs = (window_results.LIVE_AVERAGES, window_results.LIVE_INSIGHTS)
    averages_df, insights_df = map(database_store.read, specs)
    assert collect_sorted_tuples(averages_df, "avg_temperature") == [(15.0,)] * 24
    assert collect_sorted_tuples(insights_df, "high_o3_temp_threshold") == [(15.0,)]


def test_rejects_text_that_database_would_truncate(spark, database_store):
    spec = TableSpec(
        "notes", {"note_id": "bigint", "note": "string"}, ("note_id",), served=True
    )
    table = database_store.table(spec)
    table.upsert(create_local_dataframe(spark, [(1, "x" * 32_000)], spec.ddl))
    with pytest.raises(PySparkException, match="would cut note"):
        table.upsert(create_local_dataframe(spark, [(1, "😀" * 16_001)], spec.ddl))
    assert collect_sorted_tuples(table.read()) == [(1, "x" * 32_000)]
