"""Test operators on synthetic edge-case inputs."""

import math
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, HOUR
from airshed.functions.stats import correlation_from_moments, pair_moments
from airshed.operators import (
    anomalies,
    correlations,
    feeds,
    graph,
    ordering,
    quality,
    ranks,
    regional_events,
    trends,
    units,
    windows,
)
from airshed.operators.statistics import with_int_count
from airshed.plans import patterns_sql, spatial, spatial_sql, trends_sql
from airshed.session import create_local_dataframe
from airshed.sources.inputs import AIR_RESPONSES, CITIES, READINGS
from tests.comparison import assert_matches_sql
from tests.rows import (
    START_TS,
    create_arrow_table,
    create_input_df,
    create_readings_df,
    response,
    collect_sorted_tuples,
)
from tests.work import collect_job_metrics


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0)], None),
        ([(1.0, 2.0), (1.0, 3.0)], None),
        ([(0.1, float(n)) for n in range(7)], None),
        ([(None, 1.0), (None, 2.0)], None),
        ([(1.0, 2.0), (2.0, None), (1.0, 5.0)], None),
        ([(1.0, 2.0), (2.0, 4.5), (3.0, 1.0), (None, 9.0)], -0.27735009811261),
        ([(1e9 + n, 0.1 * n) for n in range(5)], 1.0),
    ],
)
def test_correlation_is_null_where_undefined(spark, pairs, expected):
    df = create_local_dataframe(spark, pairs, "x double, y double").repartition(3)
    actual = (
        df.agg(pair_moments("x", "y").alias("m"))
        .select(correlation_from_moments("m"))
        .first()[0]
    )
    assert actual == pytest.approx(expected)


def test_constant_temperature_has_null_correlation_despite_rounding_error(spark):
    rows = [
        {"city": "A", "ts": START_TS + n * n * 50, "temperature": 0.1, "o3": float(n)}
        for n in range(80)
    ]
    readings = create_readings_df(spark, rows)
    averages_df = windows.sliding_averages(readings)
    assert averages_df.select("avg_temperature").distinct().count() > 1
    assert windows.city_correlations(averages_df).first().temp_o3_corr is None
    assert correlations.lagged_correlations(readings).dropna().isEmpty()


def test_custom_thresholds_support_one_to_five_aqi_scale(spark):
    readings = create_readings_df(
        spark, [{"city": "A", "ts": START_TS, "temperature": 8.0, "aqi": 4}]
    )
    thresholds_df = windows.threshold_temperatures(
        windows.sliding_averages(readings), {"aqi": 3}
    )
    assert thresholds_df.first().asDict() == {
        "city": "A",
        "moderate_aqi_temp_threshold": 8.0,
    }


@pytest.mark.parametrize("per", [[], ["city"]])
def test_sorted_slices_split_hot_key_and_match_single_window(spark, as_if_large, per):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 7)) AS city",
        "if(id % 2 = 0, 0, id % 11) AS at",
    )
    value = F.when(F.col("id") % 5 > 0, F.hash("id").cast("bigint"))
    sliced_df = ordering.with_sorted_slices(df, *per, "at", "id")
    assert (
        sliced_df.groupBy(ordering.SLICE).count().agg(F.max("count")).first()[0] < 600
    )

    window = Window.partitionBy(*per).orderBy("at", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id", F.row_number().over(window), F.max(value).over(preceding_window)
    )
    actual_df = ordering.with_preceding_max(
        ordering.with_row_number(sliced_df, "n", per), "m", value, per
    )
    assert collect_sorted_tuples(actual_df, "id", "n", "m") == collect_sorted_tuples(
        expected_df.toDF("id", "n", "m")
    )


@pytest.mark.parametrize("max_rows", [0, 200])
@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        pytest.param(anomalies.spikes, trends_sql.POLLUTION_SPIKES, id="spikes"),
        pytest.param(
            ranks.rank_correlations, patterns_sql.RANK_CORRELATIONS, id="ranks"
        ),
    ],
)
def test_skew_handling_matches_reference_sql(
    spark, as_if_large, awkward_dir, operator, sql, max_rows
):
    actual_df = operator(READINGS.load(spark, awkward_dir), max_rows=max_rows)
    assert_matches_sql(actual_df, sql, awkward_dir)


@pytest.mark.parametrize("max_rows", [0, 1000])
def test_spike_baseline_covers_preceding_24_hours_and_excludes_current_timestamp(
    spark, max_rows
):
    def get_spikes_at(ts):
        baseline = [
            {"city": "A", "ts": START_TS + 50 + n, "o3": 10.0 + n % 2}
            for n in range(12)
        ]
        peaks = [{"city": "A", "ts": ts, "o3": value} for value in (11.0, 90.0, 900.0)]
        spikes_df = anomalies.spikes(
            create_readings_df(spark, baseline + peaks), max_rows=max_rows
        )
        return collect_sorted_tuples(spikes_df, "concentration")

    assert get_spikes_at(START_TS + 50 + DAY) == [(90.0,), (900.0,)]
    assert get_spikes_at(START_TS + 51 + DAY) == []


def test_spike_z_score_is_numerically_stable_for_near_constant_baseline(spark):
    values = [1e12] + [9287.37] * 300 + [9287.38] + [9287.37] * 20 + [9287.41]
    rows = [
        {"city": "A", "ts": START_TS + 600 * n, "co": value}
        for n, value in enumerate(values)
    ]
    [spike] = anomalies.spikes(create_readings_df(spark, rows)).collect()
    baseline = np.array(values[-145:-1])
    expected = (values[-1] - baseline.mean()) / baseline.std(ddof=1)
    assert spike.z_score == pytest.approx(expected, rel=1e-8)


def test_unit_conversion_uses_daily_majority_and_preserves_invalid_values(spark):
    def build_day_rows(day_offset, *readings):
        base_row = {"city": "A", "ts": START_TS + day_offset * DAY}
        return [
            base_row | dict(zip(("temperature", "aqi", "co"), values))
            for values in readings
        ]

    nonstandard_unit_rows = build_day_rows(
        0, (293.15, 3, 0.25), (20, 51, 1.5), (20, 201, 0.5), (999, 501, 300)
    )
    standard_unit_rows = build_day_rows(1, (20, 3, 250), (20, 2, 300), (20, 99, 0.5))
    harmonised_df = units.harmonise_units(
        create_readings_df(spark, nonstandard_unit_rows + standard_unit_rows)
    )
    assert collect_sorted_tuples(
        harmonised_df, "reading_id", "temperature", "aqi", "co", "converted"
    ) == [
        (0, 20, 1, 250, "temperature,aqi,co"),
        (1, 20, 2, 1500, "aqi,co"),
        (2, 20, 5, 500, "aqi,co"),
        (3, 999, 501, 300, ""),
        (4, 20, 3, 250, ""),
        (5, 20, 2, 300, ""),
        (6, 20, 99, 0.5, ""),
    ]


def test_unit_conversion_uses_city_majority_for_null_timestamps(spark):
    timestamped_rows = [
        {"city": "A", "ts": START_TS + n * DAY, "aqi": 80, "co": 0.3} for n in range(2)
    ]
    null_ts_rows = [{"city": city, "aqi": 3, "co": 0.25} for city in ("A", "B")]
    standard_unit_rows = [{"city": "B", "ts": START_TS, "aqi": 2, "co": 300.0}] * 2
    harmonised_df = units.harmonise_units(
        create_readings_df(spark, timestamped_rows + null_ts_rows + standard_unit_rows)
    ).where("ts IS NULL")
    assert collect_sorted_tuples(harmonised_df, "city", "aqi", "co") == [
        ("A", 1, 250),
        ("B", 3, 0.25),
    ]


def test_int_count_raises_on_32_bit_overflow(spark):
    counts_df = create_local_dataframe(
        spark, [(2**31 - 1,), (2**31,)], "high_aqi_hours bigint"
    )
    assert collect_sorted_tuples(with_int_count(counts_df.limit(1))) == [(2**31 - 1,)]
    with pytest.raises(PySparkException, match="does not fit in an int"):
        with_int_count(counts_df).collect()


def test_feed_locations_include_unlisted_cities_and_flag_swapped_coordinates(spark):
    reported_coords = [
        ("Right", 10, 20),
        ("Swapped", 20, 10),
        ("New", 1, 2),
        ("New", 1, 2),
    ]
    reported_coords += [("New", 3, 4), ("New", 91, 0), ("New", "1", 2)]
    rows = [
        response(i, city, START_TS, {"coord": {"lat": lat, "lon": lon}})
        for i, (city, lat, lon) in enumerate(reported_coords)
    ]
    cities_df = create_input_df(
        spark, CITIES, [{"city": c, "lat": 10, "lon": 20} for c in ("Right", "Swapped")]
    )
    locations_df = feeds.feed_locations(
        create_input_df(spark, AIR_RESPONSES, rows + rows[4:] * 3), cities_df
    )
    assert collect_sorted_tuples(locations_df.drop("offset_km")) == [
        ("New", 3, 2, 1, 2, "unlisted"),
        ("Right", 1, 1, 10, 20, "agrees"),
        ("Swapped", 1, 1, 20, 10, "displaced"),
    ]


def test_stuck_run_spans_days_and_ends_when_value_changes(spark):
    co_by_city = {"A": [1, 1, 1, 1, 1, 1, 1, 1, 1], "B": [1, 1, 1, 1, 2, 1, 1, 1, 1]}
    rows = [
        {"city": city, "ts": START_TS + n // 3 * 5 * DAY + n, "co": float(value)}
        for city, series in co_by_city.items()
        for n, value in enumerate(series)
    ]
    runs_df = quality.find_stuck_runs(create_readings_df(spark, rows))
    assert collect_sorted_tuples(runs_df) == [
        ("A", START_TS, START_TS + 10 * DAY + 8, 9)
    ]


@pytest.mark.parametrize("budget", [1, 50, 10**6])
@pytest.mark.parametrize("length", [2, 3, 40, 43])
def test_median_slope_is_exact_within_any_memory_budget(length, budget):
    rng = np.random.default_rng(length)
    days = np.cumsum(rng.integers(1, 4, length))
    means = rng.integers(0, 6, length) + days / 8
    slopes = np.array(
        [(b - a) / (j - i) for (i, a), (j, b) in combinations(zip(days, means), 2)]
    )
    expected = (np.median(slopes), (slopes > 0).sum(), (slopes < 0).sum())
    assert trends.theil_sen(days, means, budget) == expected


def test_trend_is_null_when_time_and_temperature_are_collinear(spark):
    rows = [
        {
            "city": city,
            "ts": START_TS + n * HOUR,
            "temperature": t,
            "o3": 2.0 * t + n,
            "co": 0.1,
        }
        for n in range(30)
        for city, t in (("in step", n / 2), ("apart", n % 5))
    ]
    trend_df = trends.temperature_adjusted_trend(create_readings_df(spark, rows))
    assert collect_sorted_tuples(trend_df.drop("reading_count")) == [
        ("apart", "co", pytest.approx(0), pytest.approx(0), None),
        ("apart", "o3", pytest.approx(2), pytest.approx(24), pytest.approx(1)),
        ("in step", "co", None, None, None),
        ("in step", "o3", None, None, None),
    ]


def assert_components(spark, edges, expected_components, links_per_task):
    edges = create_local_dataframe(spark, edges, "a bigint, b bigint")
    components_pdf = graph.connected_components(edges, links_per_task).toPandas()
    members = components_pdf.groupby("component")["node"].apply(sorted)
    assert sorted(members) == sorted(
        sorted(component) for component in expected_components
    )
    assert all(component_id in nodes for component_id, nodes in members.items())


@pytest.mark.parametrize("links_per_task", [200, 2000])
def test_components_of_long_permuted_chains_and_a_star_graph(
    spark, as_if_large, links_per_task
):
    *chains, star = np.split(
        np.random.default_rng(0).permutation(1500), [600, 602, 1000]
    )
    edges = [pair for chain in chains for pair in pairwise(chain)]
    edges += [(star[0], leaf) for leaf in star]
    assert_components(spark, edges, [*chains, star], links_per_task)


def test_chains_with_one_edge_per_task_converge_in_few_iterations(spark):
    chains = np.arange(41 * 30).reshape(41, 30).T
    edges = [pair for chain in chains for pair in pairwise(chain)]
    with patch.object(
        graph, "connected_components", wraps=graph.connected_components
    ) as spy:
        assert_components(spark, edges, chains, links_per_task=30)
    assert spy.call_count <= 10


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write spatially skewed cities and their readings, and return the directory.

    Cities share one location, cluster around it, or scatter across the antimeridian and a pole.
    """
    rng = np.random.default_rng(2)
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    coords = [(45.0, 179.99)] * 100
    coords += list(rng.normal((45, 179.99), 0.02, (400, 2)))
    coords += list(rng.normal((45, 179.99), 1.6, (250, 2)))
    coords += list(rng.uniform((-90, -180), (-88, 180), (40, 2)))
    cities = [
        {"city": f"city {n}", "lat": lat, "lon": math.remainder(lon, 360)}
        for n, (lat, lon) in enumerate(coords)
    ]
    readings = [
        {"reading_id": 0, "city": city["city"], "ts": START_TS + day * DAY}
        | dict.fromkeys(("pm2_5", "pm10"), rng.uniform(0, 100))
        for city in cities
        for day in (0, 1, 3)
        if rng.random() < 0.7
    ]
    for table, rows in ((CITIES, cities), (READINGS, readings)):
        pq.write_table(create_arrow_table(table, rows), table.path_in(data_dir))
    return data_dir


@pytest.mark.parametrize(
    "name", ["neighbour_comparison", "map_surface", "regional_pollution_events"]
)
def test_spatial_queries_match_sql_in_dense_regions(
    spark, as_if_large, crowded_dir, name
):
    actual_df = getattr(spatial, name)(spark, crowded_dir)
    assert_matches_sql(actual_df, getattr(spatial_sql, name.upper()), crowded_dir)


def create_two_strip_events_df(spark, cities_per_strip, bridge_km=0.0):
    """Return sorted (event_city, event_size) tuples for two diagonal strips of cities.

    The strips are 40 km long and 50.2 km apart. `bridge_km` moves one city toward the other strip.
    """
    along_km = f"(id div 2) * 40 / {cities_per_strip}"
    across_km = f"(id % 2 * 50.2 + if(id = {cities_per_strip}, {bridge_km}, 0))"
    degrees_per_km = 1 / (111.195 * math.sqrt(2))
    cities_df = spark.range(2 * cities_per_strip).selectExpr(
        "string(id) AS city",
        f"({along_km} + {across_km}) * {degrees_per_km}D AS lat",
        f"({along_km} - {across_km}) * {degrees_per_km}D AS lon",
    )
    readings = cities_df.selectExpr("city", f"{START_TS}L AS ts", "60D AS pm10")
    events_df = regional_events.regional_events(readings, cities_df)
    return collect_sorted_tuples(
        events_df.select("event_city", "event_size").distinct()
    )


def test_cost_scales_linearly_for_dense_strips_just_beyond_distance_threshold(spark):
    def count_compared_pairs(cities_per_strip):
        original_fn = regional_events._linked_by_places
        with patch.object(
            regional_events, "_linked_by_places", wraps=original_fn
        ) as spy:
            events = create_two_strip_events_df(spark, cities_per_strip)
        assert events == [("0", cities_per_strip), ("1", cities_per_strip)]
        rows_per_call = (call.args[0].collect() for call in spy.call_args_list)
        pair_counts = [row.place_pairs for rows in rows_per_call for row in rows]
        assert max(pair_counts, default=0) <= 256
        return sum(pair_counts)

    costs = []
    for size in (4000, 16_000):
        rows_shuffled = collect_job_metrics(
            spark, lambda: costs.append(count_compared_pairs(size))
        ).rows_shuffled
        costs[-1] += rows_shuffled
    assert costs[1] < 5 * costs[0]


def test_single_pair_within_distance_threshold_merges_two_dense_strips(spark):
    assert create_two_strip_events_df(spark, 4000, bridge_km=0.21) == [("0", 8000)]
