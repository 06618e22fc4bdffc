"""Test models against brute-force results, synthetic ground truth and held-out days."""

from datetime import date
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, HOUR
from airshed.learning import apportionment, pollutant_mix, similarity
from airshed.learning.level_shifts import detect_level_shifts
from airshed.model import POLLUTANTS
from airshed.operators.units import harmonise_units
from airshed.sources.inputs import READINGS
from tests.rows import START_TS, create_readings_df, collect_sorted_tuples
from tests.work import collect_job_metrics

COLUMNS = list(POLLUTANTS)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings(spark, data_dir):
    return READINGS.load(spark, data_dir)


@pytest.fixture
def sample(spark, sample_dir):
    return READINGS.load(spark, sample_dir)


@pytest.fixture
def faulty_sample(sample):
    """Return the sample with a few extreme outliers injected before the last week."""
    before_last_week = F.col("ts") < sample.agg(F.max("ts")).first()[0] - 7 * DAY
    outlier = F.when(before_last_week & (F.col("reading_id") % 3000 == 0), 1e9)
    return sample.withColumn("pm2_5", F.coalesce(outlier, "pm2_5"))


class TestSimilarity:
    @staticmethod
    def recall(neighbours_df, vectors: pd.DataFrame, k=5):
        """Return recall@k against brute force, also checking each row's rank and distance."""
        hits = []
        groups = neighbours_df.toPandas().sort_values("place").groupby("city")
        assert groups.ngroups == (len(vectors) if len(vectors) > 1 else 0)
        for city, rows in groups:
            exact_distances = ((vectors.drop(city) - vectors.loc[city]) ** 2).sum(
                axis=1
            ) ** 0.5
            assert list(rows["place"]) == list(
                range(1, min(k, len(exact_distances)) + 1)
            )
            assert rows["similar_city"].is_unique
            assert np.allclose(rows["distance"], exact_distances[rows["similar_city"]])
            sort_keys = list(zip(rows["distance"], rows["similar_city"]))
            assert sort_keys == sorted(sort_keys)
            hits += list(rows["distance"] <= exact_distances.nsmallest(k).max() + 1e-9)
        return np.mean(hits) if hits else 1.0

    def test_daily_cycles_against_brute_force(self, readings):
        readings_pdf = readings.dropna(subset=["city", "ts"]).toPandas()
        cycles = readings_pdf.pivot_table(
            "no2", "city", readings_pdf["ts"] // HOUR % 24
        ).dropna()
        assert self.recall(similarity.find_similar_cities(readings), cycles) == 1

    @pytest.mark.parametrize(
        ("size", "reach", "wanted"), [(24, 1, 1), (24, 0.5, 0.97), (2, 0.5, 0.95)]
    )
    def test_search_across_cells(self, spark, as_if_large, size, reach, wanted):
        vectors = np.random.default_rng(0).normal(size=(1800, size))
        vectors[:600] = vectors[0]
        vectors = pd.DataFrame(
            vectors, index=[f"city {n}" for n in range(len(vectors))]
        )
        points_pdf = pd.DataFrame(
            {"city": vectors.index, "vector": vectors.to_numpy().tolist()}
        )
        neighbours_df = similarity.find_nearest_neighbours(
            spark.createDataFrame(points_pdf), 5, reach, cell_size=40
        )
        assert self.recall(neighbours_df, vectors) >= wanted

    @pytest.mark.parametrize("cell_size", [25, 1000])
    def test_exact_search_over_many_blocks_does_not_replicate_cities_per_cell(
        self, spark, as_if_large, monkeypatch, cell_size
    ):
        """High-dimensional vectors prevent cell pruning, and integer values produce many ties."""
        monkeypatch.setattr(similarity, "_PACK_SIZE", 400, raising=False)
        vectors = (
            np.random.default_rng(1).integers(-3, 4, size=(2000, 40)).astype(float)
        )
        names = [f"city {n:04}" for n in range(len(vectors))]
        points_df = spark.createDataFrame(
            pd.DataFrame({"city": names, "vector": vectors.tolist()})
        )
        neighbours = []

        def run_search():
            neighbours_df = similarity.find_nearest_neighbours(
                points_df, 3, reach=1, cell_size=cell_size
            )
            neighbours.extend(
                neighbours_df.select("city", "place", "similar_city").collect()
            )

        assert (
            collect_job_metrics(spark, run_search).bytes_shuffled < 8 * vectors.nbytes
        )
        rankings = (
            ((vectors - query) ** 2).sum(axis=1).argsort(kind="stable")
            for query in vectors
        )
        assert sorted(map(tuple, neighbours)) == [
            (name, rank, names[ranking[rank]])
            for name, ranking in zip(names, rankings)
            for rank in (1, 2, 3)
        ]


class TestPollutantMix:
    @pytest.mark.parametrize("copies", [1, 4])
    def test_clusters_converge_with_sequential_ids_and_low_inertia(
        self, readings, copies
    ):
        readings = reduce(DataFrame.union, [readings] * copies)
        clusters_pdf = (
            pollutant_mix.cluster_cities(readings)
            .toPandas()
            .set_index("city")
            .sort_index()
        )
        readings_pdf = readings.toPandas()
        valid_by_city = readings_pdf[(readings_pdf[COLUMNS] >= 0).all(axis=1)].groupby(
            "city"
        )
        points = np.log1p(valid_by_city[COLUMNS].mean()[valid_by_city.size() >= 24])
        assert (
            clusters_pdf["reading_count"].to_dict()
            == valid_by_city.size()[points.index].to_dict()
        )
        assert (
            list(clusters_pdf["cluster_id"].unique())
            == [0, 1, 2, 3][: len(points.drop_duplicates())]
        )
        centroids = points.groupby(clusters_pdf["cluster_id"]).mean().to_numpy()
        distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
        assert np.allclose(
            clusters_pdf["distance"],
            distances[range(len(clusters_pdf)), clusters_pdf["cluster_id"]],
        )
        assert np.allclose(clusters_pdf["distance"], distances.min(axis=1))
        assert (clusters_pdf["distance"] ** 2).sum() <= 0.7 * points.var(
            ddof=0
        ).sum() * len(points)

    @pytest.mark.parametrize("kinds", [1, 3, 4])
    def test_one_cluster_per_distinct_point_when_there_are_few(self, spark, kinds):
        rows = [
            {"city": f"city {n}", **dict.fromkeys(POLLUTANTS, float(min(n, kinds - 1)))}
            for n in range(9)
        ]
        clusters_df = pollutant_mix.cluster_cities(create_readings_df(spark, rows * 24))
        expected = [(f"city {n}", min(n, kinds - 1)) for n in range(9)]
        assert collect_sorted_tuples(clusters_df, "city", "cluster_id") == expected

    def test_components_are_the_leading_eigenvectors(self, readings):
        components_pdf = pollutant_mix.principal_components(readings).toPandas()
        corr_matrix = readings.toPandas()[COLUMNS].dropna().corr().to_numpy()
        eigenvectors = components_pdf.pivot(
            index="pollutant", columns="component", values="loading"
        )
        eigenvectors = eigenvectors.loc[COLUMNS].to_numpy()
        eigenvalues = (
            components_pdf.groupby("component")["variance_share"].first().to_numpy() * 6
        )
        assert np.allclose(eigenvalues, np.linalg.eigvalsh(corr_matrix)[::-1][:3])
        assert np.allclose(corr_matrix @ eigenvectors, eigenvectors * eigenvalues)
        assert np.allclose(eigenvectors.T @ eigenvectors, np.eye(3))
        assert (eigenvectors.max(axis=0) == np.abs(eigenvectors).max(axis=0)).all()

    def test_no_components_if_a_pollutant_is_constant(self, sample):
        assert pollutant_mix.principal_components(
            sample.withColumn("o3", F.lit(0.1))
        ).isEmpty()


class TestApportionment:
    PROFILES = {
        "traffic": [150, 30, 0, 0, 6, 2],
        "industry": [300, 0, 0, 20, 1, 0],
        "dust": [0, 0, 0, 0, 8, 45],
        "photochemical": [0, 0, 60, 0, 0, 0],
    }

    def test_recovers_synthetic_sources_even_in_a_city_without_so2(self, spark):
        rng = np.random.default_rng(3)
        profiles = np.array(list(self.PROFILES.values()))
        rows, expected_shares = [], {}
        for dominant_source, city in enumerate(self.PROFILES):
            strengths = rng.gamma(0.6, 1 + 4 * np.eye(4)[dominant_source], (600, 4))
            rows += [
                {"city": city, **dict(zip(POLLUTANTS, row))}
                for row in strengths @ profiles
            ]
            contributions = strengths.mean(axis=0)[:, None] * profiles
            expected_shares[city] = pd.DataFrame(
                contributions / contributions.sum(axis=0), list(self.PROFILES), COLUMNS
            )
        rows = [
            row | {"so2": None} if row["city"] == "industry" else row for row in rows
        ]
        result_rows = apportionment.apportion(create_readings_df(spark, rows)).collect()
        assert len(result_rows) == 4 * 4 * 6
        for row in result_rows:
            if (row.city, row.pollutant) == ("industry", "so2"):
                assert (row.contribution, row.value_count) == (None, 0)
            else:
                assert (
                    abs(
                        row.share
                        - expected_shares[row.city].loc[row.source, row.pollutant]
                    )
                    < 0.1
                )

    def test_contributions_sum_to_pollutant_means(self, readings):
        result_pdf = apportionment.apportion(readings).toPandas()
        readings_pdf = harmonise_units(readings).dropna(subset="city").toPandas()
        values = readings_pdf.dropna(how="all", subset=COLUMNS).set_index("city")[
            COLUMNS
        ]
        means = values[values >= 0].groupby("city").mean()
        totals = (
            result_pdf.groupby(["city", "pollutant"])["contribution"]
            .sum(min_count=1)
            .unstack()
        )
        assert (
            not (result_pdf["contribution"] < 0).any() and result_pdf["converged"].all()
        )
        assert np.allclose(totals[COLUMNS], means, equal_nan=True)
        assert (
            result_pdf[["value_count", "masked_count"]].sum().sum()
            == 4 * values.count().sum()
        )

    def test_fit_reports_non_convergence_at_iteration_limit(self, sample):
        fits = (
            apportionment.source_profiles(sample, tolerance=t, max_passes=2)
            for t in (1, 0)
        )
        assert [
            collect_sorted_tuples(fit, "passes", "converged")[0] for fit in fits
        ] == [(1, True), (2, False)]

    def test_each_source_has_the_highest_weight_for_its_marker(self, sample):
        profiles_pdf = apportionment.source_profiles(sample).toPandas()
        weights = profiles_pdf.pivot(
            index="source", columns="pollutant", values="weight"
        )
        assert np.allclose(weights.sum(axis=1), 1)
        for source, marker in apportionment.SOURCE_MARKERS.items():
            assert weights[marker].idxmax() == source

    def test_profiles_are_robust_to_outliers(self, sample, faulty_sample):
        clean_df, faulty_df = (
            apportionment.source_profiles(df) for df in (sample, faulty_sample)
        )
        assert np.allclose(
            clean_df.toPandas()["weight"], faulty_df.toPandas()["weight"], atol=0.02
        )


class TestLevelShifts:
    def test_detects_only_persistent_local_shifts(self, spark):
        rng = np.random.default_rng(5)
        hours = np.arange(60 * 24)

        def in_day_range(start_day, end_day=60):
            return (hours >= start_day * 24) & (hours < end_day * 24)

        injected_shifts = {
            0: 0.7 * in_day_range(10.25),
            1: -0.6 * in_day_range(30.5),
            8: 0.8 * in_day_range(15, 40.75),
            9: 1.2 * in_day_range(20, 23),
        }
        rows = []
        for region in range(3):
            weather_effect, temperatures = (
                np.repeat(rng.normal(0, std, 60), 24) for std in (0.3, 4)
            )
            weather_effect += 0.8 * in_day_range(25) * (region == 2)
            for city_id in range(region * 8, region * 8 + 8):
                log_level = (
                    3
                    + weather_effect
                    + 0.5 * np.sin(hours * np.pi / 12)
                    + injected_shifts.get(city_id, 0)
                )
                log_level += np.repeat(rng.normal(0, 0.05, 60), 24)
                log_level += rng.normal(0, 0.1, len(hours))
                rows += [
                    {
                        "city": f"city {city_id}",
                        "ts": START_TS + int(hour) * HOUR,
                        "temperature": t,
                    }
                    | {"so2": value, "pm10": unshifted}
                    for hour, t, value, unshifted in zip(
                        hours, temperatures, *np.exp([log_level, weather_effect])
                    )
                ]
        shifts = (
            detect_level_shifts(create_readings_df(spark, rows))
            .orderBy("city", "shift_ts")
            .collect()
        )
        expected = [(0, 10.25, 0.7), (1, 30.5, -0.6), (8, 15, 0.8), (8, 40.75, -0.8)]
        assert [shift[:2] for shift in shifts] == [
            (f"city {n}", "so2") for n, _, _ in expected
        ]
        for shift, (_, day, step) in zip(shifts, expected):
            assert abs(shift.shift_ts - START_TS - day * DAY) <= 2 * HOUR
            assert shift.change_factor == pytest.approx(np.exp(step), rel=0.15)
            assert shift.direction == ("rise" if step > 0 else "fall")

    def test_detects_most_threefold_shifts_and_ignores_transient_episodes(
        self, spark, large_dir
    ):
        """Inject 32 persistent shifts and 32 transient episodes per pollutant.

        Use cities with good data coverage that are not already near the detection threshold.
        """
        readings = READINGS.load(spark, large_dir)
        hour_count = F.count_distinct(F.floor(F.col("ts") / HOUR)).alias("hours")
        coverage_df = readings.dropna().groupBy("city").agg(hour_count)
        stable_cities_df = coverage_df.join(
            detect_level_shifts(readings, large_factor=1.8), "city", "left_anti"
        )
        cities = [
            row.city
            for row in stable_cities_df.orderBy(F.desc("hours"), "city").take(6 * 32)
        ]
        onset_ts = int(readings.agg(F.median("ts")).first()[0])
        city_groups = {
            p: (cities[n::6], cities[n + 3 :: 6])
            for n, p in enumerate(["so2", "no2", "o3"])
        }
        for pollutant, (shift_cities, episode_cities) in city_groups.items():
            in_episode = F.col("city").isin(episode_cities) & (
                F.col("ts") < onset_ts + 3 * DAY
            )
            is_elevated = (F.col("ts") >= onset_ts) & (
                F.col("city").isin(shift_cities) | in_episode
            )
            factor = F.when(is_elevated, 3).otherwise(1)
            readings = readings.withColumn(pollutant, factor * F.col(pollutant))

        shifts_df = detect_level_shifts(readings).where(
            F.abs(F.col("shift_ts") - onset_ts) <= 4 * DAY
        )
        detected = set(collect_sorted_tuples(shifts_df, "city", "pollutant"))
        for pollutant, (shift_cities, episode_cities) in city_groups.items():
            assert (
                sum((city, pollutant) in detected for city in shift_cities) >= 28
            ), pollutant
            assert not any(
                (city, pollutant) in detected for city in episode_cities
            ), pollutant

    def test_hourly_rows_are_not_reshuffled_for_daily_aggregation_or_shift_timing(
        self, spark, configure
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        rows = [
            {
                "city": f"city {n}",
                "ts": START_TS + hour * HOUR,
                "so2": 9 if n or hour < 245 else 27,
            }
            for n in range(8)
            for hour in range(20 * 24)
        ]
        readings = create_readings_df(spark, rows)
        shifts = []
        metrics = collect_job_metrics(
            spark, lambda: shifts.extend(detect_level_shifts(readings).collect())
        )
        assert [shift[:4] for shift in shifts] == [
            ("city 0", "so2", START_TS + 245 * HOUR, "rise")
        ]
        assert metrics.rows_shuffled < 3 * len(rows)

    def test_short_and_dirty_series_give_no_shifts(self, spark, awkward_dir):
        assert detect_level_shifts(READINGS.load(spark, awkward_dir)).isEmpty()
