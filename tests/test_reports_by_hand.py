"""Report boundary cases on small inputs, checked against manually calculated results."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from airshed.cli import get_builtin_queries
from airshed.functions.clock import DAY, HOUR
from airshed.jobs import retention, validation
from airshed.sources.inputs import (
    AIR_RESPONSES,
    CITIES,
    CITY_STATS,
    LIMIT_RULES,
    READINGS,
    TOPIC_MESSAGES,
    WEATHER_RESPONSES,
)
from tests.rows import (
    START_TS,
    create_arrow_table,
    create_input_df,
    message,
    epoch_to_datetime,
    create_readings_df,
    response,
    collect_sorted_tuples,
)
from tests.work import list_data_files

MONDAY, TUESDAY, THURSDAY = (date(2024, 1, day) for day in (1, 2, 4))


def at(offset_seconds: int, city: str = "A", **values) -> dict:
    return {"city": city, "ts": START_TS + offset_seconds, **values}


def stat(stat_id: int, offset_seconds: float, city: str = "A", **values) -> dict:
    return {
        "stat_id": stat_id,
        "city": city,
        "stored_at": epoch_to_datetime(START_TS + offset_seconds),
        **values,
    }


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given inputs and collects selected columns."""

    def run_query(
        query_name: str, columns: str, readings=(), extra_inputs=()
    ) -> list[tuple]:
        readings_with_ids = [{"reading_id": i, **row} for i, row in enumerate(readings)]
        for table, rows in ((READINGS, readings_with_ids), *extra_inputs):
            pq.write_table(
                create_arrow_table(table, rows), table.path_in(str(tmp_path))
            )
        return collect_sorted_tuples(
            get_builtin_queries()[query_name](spark, str(tmp_path)), *columns.split()
        )

    return run_query


def test_window_includes_its_start_but_not_its_end(report):
    actual = report(
        "sliding_city_averages", "window_start avg_o3", [at(0, o3=1), at(DAY, o3=3)]
    )
    assert actual == [
        (START_TS + hour * HOUR, 1 if hour <= 0 else 3) for hour in range(-23, 25)
    ]


def test_threshold_temperature_counts_windows_exactly_at_the_limit(report):
    levels = [(10, 80), (30, 79.99), (14, 500)]
    rows = [
        at(n * 2 * DAY, temperature=t, so2=so2, aqi=5)
        for n, (t, so2) in enumerate(levels)
    ]
    columns = "high_so2_temp_threshold moderate_aqi_temp_threshold"
    assert report("threshold_temperatures", columns, rows) == [(12, None)]


def test_correlation_weights_windows_equally_regardless_of_reading_count(report):
    rows = [
        at(n * 2 * DAY, temperature=n, o3=o3, co=7) for n, o3 in enumerate([0, 2, 1])
    ]
    columns = "window_count temp_o3_corr temp_co_corr"
    assert report("city_correlations", columns, rows + rows[:1] * 9) == [
        (72, approx(0.5), None)
    ]


def test_statistics_truncate_toward_zero_and_break_ties_by_pollutant_order(report):
    rows = [
        at(0, temperature=-3.7, aqi=4, o3=5, pm10=9),
        at(0, temperature=2.9, aqi=3, pm10=1),
    ]
    columns = "temperature_min temperature_max main_pollutant temp_aqi_correlation high_aqi_hours"
    assert report("city_batch_stats", columns, rows) == [(-3, 2, "o3", approx(-1), 1)]


def test_tied_peak_hours_share_their_rank(report):
    rows = [at(hour * HOUR, aqi=aqi) for hour, aqi in enumerate([5, 5, 3, 3, 2])]
    assert report("peak_hours", "hour_of_day peak_rank", rows) == [
        (0, 1),
        (1, 1),
        (2, 3),
        (3, 3),
    ]


def test_week_ends_on_sunday_night(report):
    rows = [at(-1), at(0), at(7 * DAY)]
    actual = report("city_profile", "day_of_week hour_of_day reading_count", rows)
    assert actual == [(1, 0, 2), (7, 23, 1)]


def test_temperature_bands_round_down(report):
    rows = [at(0, temperature=value) for value in (-5, -0.5, 0, 4.99, 5)]
    assert report("weather_impact", "band_start reading_count", rows) == [
        (-5, 2),
        (0, 2),
        (5, 1),
    ]


def test_empty_window_ends_violation_episode(report):
    rows = [
        at(0, pm10=50),
        at(24 * HOUR, pm10=70),
        at(49 * HOUR, pm10=60),
        at(9 * DAY, pm10=49.9),
    ]
    assert report("violation_episodes", "window_count peak_mean", rows) == [
        (24, 60),
        (48, 70),
    ]
    assert len(report("threshold_violations", "measure", rows)) == 72


def test_reading_duration_is_capped_at_one_hour_and_split_at_midnight(report):
    rows = [at(-600, aqi=1), at(-600, aqi=4), at(1200, aqi=2)]
    assert report(
        "high_aqi_duration", "covered_seconds high_seconds weighted_aqi", rows
    ) == [
        (600, 600, 4),
        (4800, 1200, 2.5),
    ]


def test_compliance_breaks_worst_day_ties_by_earliest_date(report):
    rows = [at(day * DAY, o3=level) for day, level in enumerate([99, 100, 100])]
    rules = [{"rule_id": 1, "scheme": "own", "pollutant": "o3", "threshold": 100}]
    columns = "days_measured days_over worst_date"
    assert report("limit_compliance", columns, rows, [(LIMIT_RULES, rules)]) == [
        (3, 2, TUESDAY)
    ]


def test_main_pollutant_is_ranked_by_limit_ratio(report):
    columns = "main_pollutant limit_ratio pollutants_over"
    actual = report(
        "main_pollutant_by_limit", columns, [at(0, co=9400, no2=140, pm10=100, o3=99)]
    )
    assert actual == [("no2", 2, 3)]


def test_ozone_window_requires_six_hours_and_is_dated_by_its_last_hour(report):
    rows = [at(-hour * HOUR, o3=10 * hour) for hour in range(1, 7)]
    actual = report("ozone_daily_peak", "reading_date valid_spans peak_o3", rows)
    assert actual == [(date(2023, 12, 31), 1, 35), (MONDAY, 2, 35)]


def test_daily_change_skips_missing_days(report):
    rows = [at(0, co=10), at(DAY - 1, co=20), at(DAY), at(3 * DAY, co=12)]
    actual = report("daily_trend", "reading_date previous_date mean_change", rows)
    assert actual == [(MONDAY, None, None), (THURSDAY, MONDAY, -3)]


def test_gaps_of_up_to_three_hours_are_interpolated(report):
    rows = [at(0, co=0), at(4 * HOUR, co=8), at(9 * HOUR, co=50)]
    actual = report("hourly_series_filled", "hourly_value interpolated", rows)
    assert actual == [
        (0, False),
        (2, True),
        (4, True),
        (6, True),
        (8, False),
        (50, False),
    ]


def test_only_gaps_over_two_hours_are_reported(report):
    rows = [at(0), at(7200), at(14_401), at(7200, "B"), at(7201, "C")]
    actual = report("reporting_gaps", "city gap_seconds ongoing", rows)
    assert actual == [("A", 7201, False), ("B", 7201, True)]


def test_wind_direction_on_sector_boundary_rounds_clockwise(report):
    winds = [(0.49, 90), (0.5, 22.5), (3, 337.5), (3, -90), (3, None)]
    bodies = [
        {"list": [{}], "wind": {"speed": speed, "deg": deg}} for speed, deg in winds
    ]
    rows = [
        response(poll_id, str(poll_id), START_TS, body)
        for poll_id, body in enumerate(bodies)
    ]
    feeds = [(AIR_RESPONSES, rows), (WEATHER_RESPONSES, rows)]
    actual = report("wind_sector_pollution", "city sector", extra_inputs=feeds)
    assert [sector for _, sector in actual] == ["calm", "NE", "N", "W", "unknown"]


def test_latest_row_does_not_forward_fill_missing_values(report):
    rows = [
        stat(1, 0.1, co_mean=5),
        stat(2, 0.1, co_mean=float("nan")),
        stat(0, 2, "B", co_mean=1),
    ]
    actual = report(
        "latest_per_city",
        "stat_id co_mean age_seconds",
        extra_inputs=[(CITY_STATS, rows)],
    )
    assert actual == [(0, 1, 0), (2, None, 1)]


def test_drift_is_max_distance_between_empirical_cdfs(report):
    archive = [at(0, o3=value) for value in (1, 2, 3, 4)] + [at(0, co=9)]
    live = [
        message(i, "A", START_TS, o3=value) for i, value in enumerate((2, 4, 4, 4, 9))
    ]
    columns = "measure archive_count live_count archive_median live_median drift"
    actual = report(
        "live_distribution_drift", columns, archive, [(TOPIC_MESSAGES, live)]
    )
    assert actual == [
        ("co", 1, 0, 9, None, None),
        ("o3", 4, 5, 2, 4, approx(3 / 4 - 1 / 5)),
    ]


def test_drift_includes_duplicates_and_empty_city_but_excludes_null_city_or_time(
    report,
):
    archive = [at(0, aqi=1) | {"reading_id": 7}] * 2 + [at(0, aqi=5), at(0, "B")]
    archive += [
        at(0, None, aqi=3),
        {"city": "A", "aqi": 3},
        at(0, "", temperature=-0.0),
    ]
    live = [message(1, "A", START_TS, aqi=5, pm10=2)] * 2 + [
        message(2, "", START_TS, temperature=0)
    ]
    live += [
        message(3, None, START_TS, aqi=3),
        message(4, "A", START_TS) | {"payload": None},
    ]
    columns = "city measure archive_count live_count archive_median live_median drift"
    assert report(
        "live_distribution_drift", columns, archive, [(TOPIC_MESSAGES, live)]
    ) == [
        ("", "temperature", 1, 1, 0, 0, 0),
        ("A", "aqi", 3, 2, 1, 5, approx(2 / 3)),
        ("A", "pm10", 0, 2, None, 2, None),
    ]


def test_daily_report_records_every_rejection_reason(spark, store):
    rows = [at(hour * HOUR, "Fès", co=9 + hour % 2, o3=hour - 1) for hour in range(18)]
    rows += [
        at(0, " fes", co=9, o3=-2),
        at(3 * DAY, "Fès", co=10, o3=16),
        at(0),
        {"city": "Fès"},
    ]
    rows += [rows[5] | {"reading_id": 5}] * 2
    cities_df = create_input_df(spark, CITIES, [{"city": "Fès", "lat": 0, "lon": 0}])
    for _ in range(2):
        validation.publish_daily_report(
            create_readings_df(spark, rows), cities_df, store
        )
    assert collect_sorted_tuples(store.read(validation.DAILY_REPORT)) == [
        ("Fès", MONDAY, "co", 18, 18, 9500, "over"),
        ("Fès", MONDAY, "o3", 17, 17, 8, "incomplete"),
    ]
    assert collect_sorted_tuples(
        store.read(validation.INVALID_READINGS), "reading_id", "reason", "copies"
    ) == [
        (0, "superseded", 1),
        (5, "repeated", 2),
        (18, "negative_o3", 1),
        (19, "stuck", 1),
        (20, "unknown_city", 1),
        (21, "no_time", 1),
    ]


def test_downsampling_preserves_cutoff_hour_and_latest_rows_and_is_idempotent(
    spark, crashes, store
):
    rows = [
        stat(1, -9, co_mean=1),
        stat(3, -8, co_mean=4),
        stat(2, -1),
        stat(4, 0, co_mean=7),
    ]
    rows += [
        stat(5, DAY + HOUR - 1),
        stat(6, -5 * DAY, "Silent"),
        {"stat_id": 7, "city": "A"},
    ]

    def load_and_downsample():
        retention.load_statistics(create_input_df(spark, CITY_STATS, rows), store)
        retention.downsample_old_rows(store)

    crashes.run_through(load_and_downsample, store.root.path)
    columns = ("stat_id", "tier", "row_count", "co_mean", "co_count")
    assert collect_sorted_tuples(store.read(retention.RETAINED_STATS), *columns) == [
        (3, "hourly", 3, 2.5, 2),
        (4, "raw", 1, 7, 1),
        (5, "raw", 1, None, 0),
        (6, "raw", 1, None, 0),
    ]
    assert collect_sorted_tuples(store.read(retention.UNKEYED_STATS), "stat_id") == [
        (7,)
    ]
    files_before = list_data_files(store, "*/*")
    retention.downsample_old_rows(store)
    assert list_data_files(store, "*/*") == files_before
