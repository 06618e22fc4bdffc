"""Detect readings far above their city's baseline."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, hour_of_day, period_start
from airshed.functions.columns import unpivot_columns
from airshed.functions.moments import trailing_moments
from airshed.functions.stats import ROUNDING_TOLERANCE, varies
from airshed.model import SKEWED_CITY_ROWS, POLLUTANTS
from airshed.operators.lookup import skew_aware_join
from airshed.operators.partitioning import split_skewed_groups, repartition_by_key
from airshed.operators.totals import placed
from airshed.session import written

_ANOMALY_COLUMNS = (
    "pollutant",
    "city",
    "ts",
    "concentration",
    "baseline_mean",
    "z_score",
)
_PER_SECOND_AGGREGATES = {
    "count_": F.count,
    "mean_": F.avg,
    "variance_": F.var_pop,
    "peak_": F.max,
}
_SPIKE_SCHEMA = (
    "city string, ts bigint, pollutant string, "
    "concentration double, baseline_mean double, deviation double"
)


def hourly_baselines(readings: DataFrame, min_values: int = 10) -> DataFrame:
    """Compute each pollutant's mean and standard deviation per city and hour of day.

    The standard deviation is null if there are fewer than `min_values` values or all are equal.
    """

    def stddev_or_null(name: str) -> Column:
        return F.when((F.count(name) >= min_values) & varies(name), F.stddev_samp(name))

    return (
        placed(readings)
        .groupBy("city", hour_of_day("ts").alias("hour_of_day"))
        .agg(
            *[F.avg(name).alias(f"mean_{name}") for name in POLLUTANTS],
            *[stddev_or_null(name).alias(f"deviation_{name}") for name in POLLUTANTS],
        )
    )


def unusual_values(
    readings: DataFrame, baselines: DataFrame, min_z: float = 3.0
) -> DataFrame:
    """Return concentrations at least `min_z` standard deviations above their hourly baseline."""
    per_pollutant = unpivot_columns(
        "pollutant",
        POLLUTANTS,
        concentration=F.col,
        baseline_mean=lambda name: F.col(f"mean_{name}"),
        deviation=lambda name: F.col(f"deviation_{name}"),
    )
    with_hour = readings.withColumn("hour_of_day", hour_of_day("ts"))
    joined = skew_aware_join(with_hour, baselines, ["city", "hour_of_day"])
    candidates = joined.select("message_id", "city", "ts", per_pollutant)
    return _filter_by_z_score(candidates, min_z).select("message_id", *_ANOMALY_COLUMNS)


def spikes(
    readings: DataFrame,
    min_z: float = 4.0,
    min_values: int = 12,
    max_rows: int = SKEWED_CITY_ROWS,
) -> DataFrame:
    """Return concentrations with a z-score of at least `min_z` against the city's prior 24 hours.

    A sliding window frame would re-aggregate a full day for every reading, so tasks scan sorted
    arrays instead. A city with up to `max_rows` readings needs one task and a single shuffle.
    A skewed city is pre-aggregated to one row per second and then processed by day.
    """
    valid_readings = placed(readings).select("reading_id", "city", "ts", *POLLUTANTS)
    non_skewed, skewed = split_skewed_groups(valid_readings, max_rows)
    find_spikes = partial(
        _find_spikes_with_baselines, min_z=min_z, min_values=min_values
    )
    candidates = _detect_spikes_by_city(non_skewed, find_spikes)
    if skewed is not None:
        candidates = candidates.unionByName(_detect_spikes_by_day(skewed, find_spikes))
    return _filter_by_z_score(candidates, min_z).select("reading_id", *_ANOMALY_COLUMNS)


def _filter_by_z_score(candidates: DataFrame, min_z: float) -> DataFrame:
    """Add z_score and keep rows at or above `min_z`, allowing for floating-point rounding."""
    z_score = F.try_divide(F.col("concentration") - F.col("baseline_mean"), "deviation")
    return candidates.withColumn("z_score", z_score).filter(
        F.col("z_score") >= min_z - ROUNDING_TOLERANCE
    )


def _detect_spikes_by_city(
    df: DataFrame, find_spikes: Callable[..., pa.Table]
) -> DataFrame:
    def find_city_spikes(readings: pa.Table) -> pa.Table:
        _, unique_indices = np.unique(
            readings["reading_id"].to_numpy(), return_index=True
        )
        readings = readings.take(unique_indices).sort_by("ts")
        values = _to_pollutant_matrix(readings)
        moments = np.array(
            [~np.isnan(values), np.nan_to_num(values), np.zeros_like(values)]
        )
        return find_spikes(
            readings.select(["reading_id", "city", "ts"]), moments, values
        )

    city_groups = repartition_by_key(df, "city").groupBy("city")
    return city_groups.applyInArrow(
        find_city_spikes, f"reading_id bigint, {_SPIKE_SCHEMA}"
    )


def _detect_spikes_by_day(
    df: DataFrame, find_spikes: Callable[..., pa.Table]
) -> DataFrame:
    """Detect spikes in per-second peaks, then join only those seconds back to the readings."""

    def find_day_spikes(key: tuple[pa.Scalar, ...], per_second: pa.Table) -> pa.Table:
        per_second = per_second.sort_by("ts")
        counts, means, variances, peaks = (
            _to_pollutant_matrix(per_second, prefix)
            for prefix in _PER_SECOND_AGGREGATES
        )
        moments = np.where(counts > 0, [counts, means, counts * variances], 0)
        detected = find_spikes(per_second.select(["city", "ts"]), moments, peaks)
        return detected.filter(detected["ts"].to_numpy() >= key[1].as_py())

    day_start = period_start("ts", DAY)
    spike_seconds = written(
        df.distinct()
        .groupBy("city", "ts")
        .agg(
            *[
                agg_fn(p).alias(prefix + p)
                for prefix, agg_fn in _PER_SECOND_AGGREGATES.items()
                for p in POLLUTANTS
            ]
        )
        .withColumn("day_start", F.explode(F.array(day_start, day_start + DAY)))
        .groupBy("city", "day_start")
        .applyInArrow(find_day_spikes, _SPIKE_SCHEMA)
    )
    concentration = F.coalesce(
        *[F.when(F.col("pollutant") == p, F.col(p)) for p in POLLUTANTS]
    )
    candidates = skew_aware_join(df, spike_seconds, ["city", "ts"]).withColumn(
        "concentration", concentration
    )
    return candidates.drop(*POLLUTANTS).distinct()


def _to_pollutant_matrix(table: pa.Table, prefix: str = "") -> np.ndarray:
    """Return a matrix with one column per pollutant and nulls converted to NaN."""
    return np.column_stack([table[prefix + name].to_numpy() for name in POLLUTANTS])


def _find_spikes_with_baselines(
    keys: pa.Table,
    moments: np.ndarray,
    peaks: np.ndarray,
    min_z: float,
    min_values: int,
) -> pa.Table:
    """Return each spike in `peaks` with its baseline. Expects one city's rows, sorted by time."""
    count, mean, sum_squares = trailing_moments(keys["ts"].to_numpy(), moments, DAY)
    stddev = np.sqrt(np.maximum(sum_squares, 0) / np.maximum(count - 1, 1))
    has_baseline = (count >= min_values) & (stddev > np.abs(mean) * ROUNDING_TOLERANCE)
    row_idx, col_idx = np.nonzero(
        has_baseline & (peaks - mean >= (min_z - ROUNDING_TOLERANCE) * stddev)
    )
    return pa.table(
        {
            **{name: keys[name].take(row_idx) for name in keys.column_names},
            "pollutant": pa.array(POLLUTANTS).take(col_idx),
            "concentration": peaks[row_idx, col_idx],
            "baseline_mean": mean[row_idx, col_idx],
            "deviation": stddev[row_idx, col_idx],
        }
    )
