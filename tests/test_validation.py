"""Tests for the validation of archived readings and its shuffle volume."""

import pytest

from airshed.functions.clock import DAY
from airshed.jobs.validation import VALIDATED_READINGS, publish_daily_report
from airshed.operators.validation import validate_readings
from airshed.sources.inputs import CITIES
from tests.rows import (
    START_TS,
    create_input_df,
    create_readings_df,
    collect_sorted_tuples,
)
from tests.work import collect_job_metrics


def at(offset_seconds: int, city: str | None = "A", **values) -> dict:
    return {"city": city, "ts": START_TS + offset_seconds, **values}


@pytest.fixture
def cities(spark):
    return create_input_df(
        spark, CITIES, [{"city": city, "lat": 0, "lon": 0} for city in "AB"]
    )


def test_report_shuffles_archive_once_to_validate_and_once_to_write(
    spark, cities, store
):
    rows = [at(n * 120, city, o3=n) for city in "AB" for n in range(2500)]
    readings_df = create_readings_df(spark, rows)
    metrics = collect_job_metrics(
        spark, lambda: publish_daily_report(readings_df, cities, store)
    )
    assert store.read(VALIDATED_READINGS).count() == len(rows)
    assert metrics.rows_shuffled < 2.2 * len(rows) and metrics.rows_written < 2.2 * len(
        rows
    )


@pytest.mark.parametrize("max_day_rows", [0, 3, 100])
def test_rejection_reasons_are_independent_of_skew_threshold(
    spark, cities, max_day_rows
):
    cases = [
        (at(0), 1, None),
        (at(1), 1, "stuck"),
        (at(2, co=1), 2, "superseded"),
        (at(2, " a", co=2), 3, None),
        (at(3, co=1), 1, None),
        (at(DAY - 1, co=7), 1, "superseded"),
        (at(DAY - 1, co=1), 2, "stuck"),
        (at(DAY, co=8), 1, "superseded"),
        (at(DAY, co=1), 1, "stuck"),
        (at(4 * DAY, co=1), 2, "stuck"),
        (at(5 * DAY, co=8), 1, None),
        (at(5 * DAY + 1, "B", co=8), 1, None),
        (at(0, "C"), 2, "unknown_city"),
        (at(0, None), 1, "unknown_city"),
        ({"city": "A"}, 2, "no_time"),
    ]
    rows = [
        row | {"reading_id": n}
        for n, (row, copies, _) in enumerate(cases)
        for _ in range(copies)
    ]
    validated_df = validate_readings(
        create_readings_df(spark, rows), cities, max_day_rows
    )
    expected = [(n, copies, reason) for n, (_, copies, reason) in enumerate(cases)]
    assert (
        collect_sorted_tuples(validated_df, "reading_id", "copies", "reason")
        == expected
    )


def test_versions_and_duplicates_of_one_timestamp_do_not_cause_skew(
    spark, as_if_large, cities
):
    rows = [at(0, o3=n) for n in range(8000)] + [at(0, reading_id=8000, o3=1)] * 8000
    readings_df = create_readings_df(spark, rows)
    actual = []

    def count_reasons():
        actual.extend(
            collect_sorted_tuples(
                validate_readings(readings_df, cities)
                .groupBy("copies", "reason")
                .count()
            )
        )

    assert collect_job_metrics(spark, count_reasons).most_rows_shuffled_to_a_task < 2000
    assert actual == [(1, "superseded", 8000), (8000, None, 1)]
