"""Spearman rank correlation between temperature and each other measure."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import unpivot_columns
from airshed.functions.stats import clamp
from airshed.model import AIR_MEASURES, SKEWED_CITY_ROWS, MEASURES
from airshed.operators.lookup import skew_aware_join
from airshed.operators.ordering import with_sorted_slices, with_preceding_sums
from airshed.operators.partitioning import split_skewed_groups, repartition_by_key
from airshed.operators.totals import named
from airshed.session import written

_RESULT_SCHEMA = (
    "city string, measure string, pair_count bigint, rank_correlation double"
)


def rank_correlations(
    readings: DataFrame, max_rows: int = SKEWED_CITY_ROWS
) -> DataFrame:
    """Compute the correlation with temperature for each city and measure with paired readings.

    A city with up to `max_rows` readings is ranked in one task after a single shuffle. Larger
    cities are ranked across all tasks, which takes more shuffles but gives the same result.
    """
    valid_df = (
        named(readings).filter(F.isnotnull("temperature")).select("city", *MEASURES)
    )
    regular_df, skewed_df = split_skewed_groups(valid_df, max_rows)
    correlations = (
        repartition_by_key(regular_df, "city")
        .groupBy("city")
        .applyInArrow(_spearman_local, _RESULT_SCHEMA)
        .filter(F.col("pair_count") > 0)
    )
    return (
        correlations
        if skewed_df is None
        else correlations.unionByName(_spearman_distributed(skewed_df))
    )


def _spearman_local(readings: pa.Table) -> pa.Table:
    temperatures = readings["temperature"].to_numpy()
    pair_counts, correlations = [], []
    for name in AIR_MEASURES:
        values = readings[name].to_numpy()
        has_value = ~np.isnan(values)
        x = _centred_ranks(temperatures[has_value])
        y = _centred_ranks(values[has_value])
        denominator = np.sqrt((x * x).sum() * (y * y).sum())
        pair_counts.append(len(x))
        correlations.append(
            np.clip((x * y).sum() / denominator, -1, 1) if denominator else None
        )
    return pa.table(
        {
            "city": pa.repeat(readings["city"][0], len(AIR_MEASURES)),
            "measure": AIR_MEASURES,
            "pair_count": pair_counts,
            "rank_correlation": pa.array(correlations, pa.float64()),
        }
    )


def _centred_ranks(values: np.ndarray) -> np.ndarray:
    _, inverse_indices, tie_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return (np.cumsum(tie_counts) - (tie_counts + len(values)) / 2)[inverse_indices]


def _spearman_distributed(df: DataFrame) -> DataFrame:
    """Compute correlations from cumulative counts of distinct values, without sorting readings.

    Temperatures are ranked first. Their ranks are then summed per distinct value of each measure.
    """
    ranked_pairs = unpivot_columns(
        "measure",
        AIR_MEASURES,
        value=lambda name: F.col(name).cast("double"),
        rank=lambda name: F.col(f"rank_{name}"),
    )
    value_stats = (
        skew_aware_join(df, written(_temperature_ranks(df)), ["city", "temperature"])
        .select("city", ranked_pairs)
        .filter(F.isnotnull("value"))
        .groupBy("city", "measure", "value")
        .agg(
            F.count("*").alias("ties"),
            F.sum("rank").alias("rank_sum"),
            F.sum(F.col("rank") * F.col("rank")).alias("rank_squares"),
            F.min("rank").alias("lowest_rank"),
        )
    )
    sliced_df = with_sorted_slices(value_stats, "city", "measure", "value")
    tie_count = F.col("ties")
    pair_count = F.sum("ties")
    value_rank = _mean_rank(F.col("below"), tie_count)
    mean_rank = (pair_count + 1) / 2

    def covariance(products: Column | str) -> Column:
        return F.sum(products) / pair_count - F.pow(mean_rank, 2)

    denominator = F.sqrt(
        covariance("rank_squares") * covariance(tie_count * F.pow(value_rank, 2))
    )
    correlation = F.try_divide(covariance(F.col("rank_sum") * value_rank), denominator)
    both_vary = (F.count("*") > 1) & (F.min("lowest_rank") < mean_rank)
    return (
        with_preceding_sums(sliced_df, {"below": tie_count}, per=["city", "measure"])
        .groupBy("city", "measure")
        .agg(
            pair_count.alias("pair_count"),
            F.when(both_vary, clamp(correlation, -1.0, 1.0)).alias("rank_correlation"),
        )
    )


def _temperature_ranks(df: DataFrame) -> DataFrame:
    """Rank each city's temperatures per measure, among readings where that measure is not null."""
    counts = df.groupBy("city", "temperature").agg(
        *[F.count(m).alias(m) for m in AIR_MEASURES]
    )
    count_exprs = {f"below_{name}": F.col(name) for name in AIR_MEASURES}
    ranks = [
        _mean_rank(F.col(f"below_{m}"), F.col(m)).alias(f"rank_{m}")
        for m in AIR_MEASURES
    ]
    sliced_df = with_sorted_slices(counts, "city", "temperature")
    return with_preceding_sums(sliced_df, count_exprs, per=["city"]).select(
        "city", "temperature", *ranks
    )


def _mean_rank(preceding_count: Column, tie_count: Column) -> Column:
    return preceding_count + (tie_count + 1) / 2
