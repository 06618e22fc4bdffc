"""Test sketch estimates and samples against exact results."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from airshed.model import LIMITS, POLLUTANTS
from airshed.operators import limits, serving, statistics
from airshed.sources.inputs import CITY_STATS, READINGS
from tests.rows import START_TS, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentiles_are_close(readings_df):
    estimates = statistics.pollutant_percentiles(readings_df.repartition(7)).toPandas()
    groups = (
        readings_df.toPandas()
        .melt("city", POLLUTANTS)
        .dropna()
        .groupby(["city", "variable"])
    )
    assert len(estimates) == groups.ngroups
    for row in estimates.itertuples():
        values = groups.get_group((row.city, row.pollutant))["value"]
        assert row.value_count == len(values)
        assert values.min() <= row.p50 <= row.p90 <= row.p98 <= values.max()
        for name, quantile in statistics.PERCENTILES.items():
            assert (values < getattr(row, name)).sum() <= (quantile + 0.002) * len(
                values
            ) + 1
            assert (values <= getattr(row, name)).sum() >= (quantile - 0.002) * len(
                values
            ) - 1


def test_percentiles_are_within_rank_error(spark, data_dir):
    assert_percentiles_are_close(READINGS.load(spark, data_dir))


def test_percentiles_are_within_rank_error_beyond_sketch_capacity(spark):
    value_exprs = [
        f"exp(randn({seed})) AS {name}" for seed, name in enumerate(POLLUTANTS)
    ]
    assert_percentiles_are_close(
        spark.range(400_000).selectExpr("string(id % 2) AS city", *value_exprs)
    )


def assert_city_counts_are_close(readings_df):
    readings_pdf = readings_df.toPandas().dropna(subset=["city", "ts"])
    dates = pd.to_datetime(readings_pdf["ts"], unit="s").dt.date
    estimates = limits.cities_over_limit(readings_df).collect()
    assert len(estimates) == dates.nunique() * len(POLLUTANTS)
    for day, pollutant, cities_day, cities_week in estimates:
        over_limit = readings_pdf[pollutant] >= LIMITS[pollutant]
        for estimate, lookback_days in ((cities_day, 0), (cities_week, 6)):
            exact = readings_pdf["city"][
                over_limit & dates.between(day - timedelta(lookback_days), day)
            ].nunique()
            assert abs(estimate - exact) <= 0.03 * exact


def test_cities_over_limit_is_within_tolerance(spark, data_dir):
    assert_city_counts_are_close(READINGS.load(spark, data_dir))


def test_cities_over_limit_is_within_tolerance_at_high_cardinality(spark):
    value_exprs = [f"double(id % 100) AS {name}" for name in POLLUTANTS]
    key_exprs = ["string(id % 50021) AS city", f"{START_TS} + id % 3 * 4 * 86400 AS ts"]
    assert_city_counts_are_close(
        spark.range(90_000).selectExpr(*key_exprs, *value_exprs)
    )


def test_sample_is_uniform_weighted_and_independent_of_row_order(spark, data_dir):
    stats_df = CITY_STATS.load(spark, data_dir)
    sample_df = serving.weighted_sample(stats_df)
    assert collect_sorted_tuples(sample_df) == collect_sorted_tuples(
        serving.weighted_sample(stats_df.repartition(5, "stored_at"))
    )
    assert sample_df.where("isnan(aqi_mean) OR isnan(temperature_mean)").isEmpty()

    stats_pdf = stats_df.toPandas().dropna(subset="city")
    stats_pdf["size"] = stats_pdf.groupby("city")["stat_id"].transform("size")
    stats_pdf["position"] = (
        stats_pdf.groupby("city")["stat_id"].rank() - 0.5
    ) / stats_pdf["size"]
    sample_pdf = sample_df.toPandas().merge(stats_pdf).sort_values("stat_id")
    assert set(sample_pdf["city"]) == set(stats_pdf["city"])
    for _, city_sample in sample_pdf.groupby("city"):
        population_size = city_sample["size"].iloc[0]
        assert list(city_sample["sample_no"]) == list(
            range(1, min(population_size, 50) + 1)
        )
        assert np.allclose(city_sample["weight"], population_size / len(city_sample))
    positions = sample_pdf["position"][sample_pdf["size"] > 50]
    assert abs(positions.mean() - 0.5) <= 1.5 / math.sqrt(len(positions))
