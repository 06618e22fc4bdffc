"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.model import MEASURES
from airshed.operators.drift import distribution_drift
from airshed.operators.lookup import skew_aware_join
from airshed.operators.messages import decode_valid_readings
from airshed.operators.partitioning import split_skewed_groups, deduplicate_locally
from airshed.operators.spatial import compare_with_neighbours
from airshed.operators.topic_profile import field_inventory
from airshed.plans import (
    dashboard,
    feeds,
    limits,
    patterns,
    quality,
    spatial,
    trends,
    windows,
)
from airshed.sources.inputs import TOPIC_MESSAGES
from tests.rows import collect_sorted_tuples
from tests.sessions import LARGE_DATA_CONF
from tests.work import collect_job_metrics


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (windows.city_window_insights, 2),
        (windows.city_correlations, 2),
        (limits.violation_episodes, 2),
        (limits.high_aqi_duration, 2),
        (limits.ozone_daily_peak, 2),
        (patterns.lagged_temperature_correlation, 2),
        (patterns.city_batch_stats, 1),
        (patterns.pollutant_correlation_matrix, 1),
        (trends.temperature_adjusted_trend, 1),
        (trends.hourly_series_filled, 2),
        (feeds.failed_polls, 2),
    ],
)
def test_shuffle_count_and_partial_aggregation_before_first_shuffle(
    spark, tiny_dir, query, shuffles
):
    stages = get_physical_plan(query(spark, tiny_dir)).split(
        "Exchange hashpartitioning"
    )
    assert len(stages) == shuffles + 1
    assert "partial_" in stages[-1]


@pytest.mark.parametrize(
    "query",
    [
        dashboard.stats_history,
        dashboard.latest_per_city,
        quality.city_coverage,
        quality.reporting_gaps,
        spatial.neighbour_comparison,
        spatial.map_surface,
        feeds.recover_failed_weather,
    ],
)
def test_no_cartesian_product_or_single_partition_window(spark, tiny_dir, query):
    plan = get_physical_plan(query(spark, tiny_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoop|Sort .*\n.*Exchange SinglePartition", plan
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, configure, tiny_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(patterns.peak_hours(spark, tiny_dir))
    assert "ReadSchema: struct<city:string,ts:bigint,aqi:int>" in plan
    assert "PushedFilters: [IsNotNull(city), IsNotNull(ts), IsNotNull(aqi)]" in plan
    assert "GreaterThanOrEqual(ts," in get_physical_plan(
        quality.stats_delivery_audit(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "query", [limits.worst_cities_daily, dashboard.dashboard_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, tiny_dir))
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, tiny_dir):
    readings = decode_valid_readings(TOPIC_MESSAGES.load(spark, tiny_dir)).filter(
        "aqi > 3"
    )
    assert not re.search(r"Filter .*from_json", get_physical_plan(readings))


def test_field_inventory_runs_python_udf_only_after_aggregation(spark, tiny_dir):
    plan = get_physical_plan(field_inventory(TOPIC_MESSAGES.load(spark, tiny_dir)))
    post_shuffle, _, pre_shuffle = plan.rpartition("Exchange hashpartitioning")
    assert (
        "EvalPython" in post_shuffle
        and "Scan" in pre_shuffle
        and "Python" not in pre_shuffle
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_keys_stay_distributed_when_lookup_table_is_too_large_to_broadcast(
    spark, as_if_large, how
):
    city_expr = "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN NULL ELSE string(id % 1500) END AS city"
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(city_expr, "id")
    cities_df = spark.range(1000).selectExpr("string(id) AS city", "id / 100 AS lat")
    joined_df = skew_aware_join(df, cities_df, ["city"], how, busy_share=0.2)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(cities_df, "city", how)
    )
    assert get_max_partition_rows(joined_df) < 4000


def test_lookup_shuffles_rows_only_once_with_precomputed_key_counts(spark, as_if_large):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    key_counts_df = spark.range(3).selectExpr(
        "id AS key", "if(id = 0, 10000, 1) AS count"
    )

    def build_joined_df() -> DataFrame:
        return skew_aware_join(
            df, key_counts_df, ["key"], busy_share=0.2, sizes=key_counts_df
        )

    assert collect_sorted_tuples(build_joined_df()) == collect_sorted_tuples(
        df.join(key_counts_df, "key")
    )
    metrics = collect_job_metrics(spark, lambda: build_joined_df().collect())
    assert (
        metrics.rows_shuffled < 20_100 and metrics.most_rows_shuffled_to_a_task < 3000
    )


def test_neighbour_search_from_remote_city_into_dense_cluster_avoids_skew(
    spark, configure
):
    configure(LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "64"})
    cluster_df = spark.range(10_000).selectExpr(
        "string(id) AS city",
        "10 + id % 100 / 2e3 AS lat",
        "10 + (id div 100) / 2e3 AS lon",
    )
    cities_df = cluster_df.union(spark.sql("SELECT 'remote', 9.5d, 10d"))
    readings = cities_df.selectExpr("city", "0L AS ts", "double(length(city)) AS pm2_5")
    comparison_df = compare_with_neighbours(readings, cities_df)
    # The remote city's nearest neighbours are cities 0, 100 and 200.
    assert comparison_df.filter(
        "city = 'remote'"
    ).first().neighbour_pm2_5 == pytest.approx(7 / 3)
    # The smaller-radius searches are already materialised, so this measures only the widest search.
    assert (
        collect_job_metrics(spark, comparison_df.collect).most_rows_shuffled_to_a_task
        < 1000
    )


def test_drift_distributes_value_counts_for_splits_and_skewed_cities(spark, configure):
    configure(
        LARGE_DATA_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    )
    readings = spark.range(0, 24_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 100)) AS city",
        "id AS ts",
        *[f"id / 7 AS {name}" for name in MEASURES],
    )
    metrics = collect_job_metrics(
        spark, lambda: distribution_drift(readings, readings.limit(1)).collect()
    )
    # Each input split has 64,000 distinct values, as does the skewed city.
    assert metrics.most_rows_shuffled_by_a_task < 40_000
    assert metrics.most_rows_shuffled_to_a_task < 40_000


@pytest.fixture
def one_third_in_one_city(spark):
    df = spark.range(0, 30_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 'hot', string(id)) AS city")


def test_split_skewed_groups_keeps_hot_key_distributed(
    as_if_large, one_third_in_one_city
):
    non_skewed_df, skewed_df = split_skewed_groups(one_third_in_one_city, max_rows=100)
    assert (non_skewed_df.count(), skewed_df.count()) == (20_000, 10_000)
    assert get_max_partition_rows(skewed_df) == 10_000 / 8


def test_deduplicates_within_partitions_without_shuffle(one_third_in_one_city):
    deduplicated_df = deduplicate_locally(one_third_in_one_city, ["city"])
    assert deduplicated_df.count() == 20_000 + 8
    assert "Exchange" not in get_physical_plan(deduplicated_df)
