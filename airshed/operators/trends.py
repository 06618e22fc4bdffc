"""Time series and trend analysis of each city's measures."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, HOUR
from airshed.functions.columns import unpivot_columns
from airshed.functions.stats import clamp, varies
from airshed.model import MEASURES, PLAUSIBLE_RANGES, POLLUTANTS
from airshed.operators.partitioning import repartition_by_key
from airshed.operators.totals import daily_series, hourly_means, placed

# Above this squared correlation, time and temperature are too collinear to separate their effects.
MAX_COLLINEARITY = 0.999

_MAX_SLOPES_IN_MEMORY = 4_000_000
_SLOPE_SUMMARY_SCHEMA = (
    "slope_per_day double, rising_pairs bigint, falling_pairs bigint"
)


def daily_changes(readings: DataFrame) -> DataFrame:
    """Compute daily means per city and measure, and the change since the previous date with data."""
    series_window = Window.partitionBy("city", "measure").orderBy("reading_date")
    return daily_series(readings, "measure", MEASURES).select(
        "city",
        "measure",
        "reading_date",
        "mean_value",
        F.lag("reading_date").over(series_window).alias("previous_date"),
        (F.col("mean_value") - F.lag("mean_value").over(series_window)).alias(
            "mean_change"
        ),
    )


def interpolate_hourly_series(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Compute hourly means per city and measure, filling short gaps by linear interpolation."""
    measures = ["temperature", *POLLUTANTS]
    city_window = Window.partitionBy("city").orderBy("hour_start")
    preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_previous_observation(name: str) -> Column:
        point = F.when(
            F.isnotnull(name), F.struct("hour_start", F.col(name).alias("mean"))
        )
        return F.last(point, ignorenulls=True).over(preceding_window)

    per_measure = unpivot_columns(
        "measure", measures, mean=F.col, last=lambda name: F.col(f"last_{name}")
    )
    span_hours = ((F.col("hour_start") - F.col("last.hour_start")) / HOUR).cast("int")
    hours_to_fill = F.when(span_hours <= max_gap_hours + 1, span_hours - 1).otherwise(0)
    mean = F.col("mean")
    hours_back = F.col("hours_back")
    return (
        repartition_by_key(hourly_means(readings, measures), "city")
        .withColumns(
            {f"last_{name}": get_previous_observation(name) for name in measures}
        )
        .select("city", "hour_start", per_measure)
        .where(mean.isNotNull())
        .withColumn("hours_back", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "city",
            "measure",
            (F.col("hour_start") - hours_back * HOUR).alias("hour_start"),
            (
                mean
                - F.zeroifnull((mean - F.col("last.mean")) * hours_back / span_hours)
            ).alias("hourly_value"),
            (hours_back > 0).alias("interpolated"),
        )
    )


def temperature_adjusted_trend(
    readings: DataFrame, min_readings: int = 24
) -> DataFrame:
    """Fit a least-squares regression of each pollutant on temperature and time in days, per city.

    With two predictors, the fit needs only six variances and covariances, aggregated in one pass.
    """
    day = F.col("ts") / DAY
    moments = (
        placed(readings)
        .where(F.col("temperature").between(*PLAUSIBLE_RANGES["temperature"]))
        .unpivot(["city", "ts", "temperature"], list(POLLUTANTS), "pollutant", "value")
        .where(F.isnotnull("value"))
        .groupBy("city", "pollutant")
        .agg(
            F.count("*").alias("reading_count"),
            F.var_pop("temperature").alias("tt"),
            F.var_pop(day).alias("dd"),
            F.var_pop("value").alias("vv"),
            F.covar_pop("temperature", day).alias("td"),
            F.covar_pop("temperature", "value").alias("tv"),
            F.covar_pop(day, "value").alias("dv"),
            (varies("temperature") & varies("ts")).alias("inputs_vary"),
            varies("value").alias("value_varies"),
        )
        .where(F.col("reading_count") >= min_readings)
    )
    var_t, var_d, var_v, cov_td, cov_tv, cov_dv = map(
        F.col, ("tt", "dd", "vv", "td", "tv", "dv")
    )
    is_identifiable = F.col("inputs_vary") & (
        cov_td * cov_td <= var_t * var_d * MAX_COLLINEARITY
    )
    determinant = F.when(is_identifiable, var_t * var_d - cov_td * cov_td)
    per_degree = F.try_divide(cov_tv * var_d - cov_dv * cov_td, determinant)
    per_day = F.try_divide(cov_dv * var_t - cov_tv * cov_td, determinant)
    r_squared = clamp(
        F.try_divide(per_degree * cov_tv + per_day * cov_dv, var_v), 0.0, 1.0
    )
    return moments.select(
        "city",
        "pollutant",
        "reading_count",
        per_degree.alias("per_degree"),
        per_day.alias("per_day"),
        F.when(F.col("value_varies"), r_squared).alias("r_squared"),
    )


def robust_slopes(readings: DataFrame) -> DataFrame:
    """Compute the Theil-Sen slope of the daily means per city and pollutant.

    Each series is passed to the UDF as one array, so pairs of days are never materialised as rows.
    """
    point = F.struct(F.unix_date("reading_date").alias("day"), "mean_value")
    summary = F.pandas_udf(_summarise_slopes, _SLOPE_SUMMARY_SCHEMA)(
        "series.day", "series.mean_value"
    )
    return (
        daily_series(readings, "pollutant", POLLUTANTS)
        .repartition("city")
        .groupBy("city", "pollutant")
        .agg(
            F.count("*").alias("day_count"),
            F.sort_array(F.collect_list(point)).alias("series"),
        )
        .where(F.col("day_count") >= 2)
        .withColumn("summary", summary)
        .select("city", "pollutant", "day_count", "summary.*")
    )


def theil_sen(
    days: np.ndarray, means: np.ndarray, max_slopes: int = _MAX_SLOPES_IN_MEMORY
) -> tuple[float, int, int]:
    """Return the exact median pairwise slope and the counts of positive and negative slopes.

    Only about `max_slopes` slopes are held in memory at a time, regardless of series length.
    """
    pair_count = len(days) * (len(days) - 1) // 2
    if pair_count <= max_slopes:
        slopes = np.concatenate(list(_slope_blocks(days, means, max_slopes)))
        return (
            float(np.median(slopes)),
            int((slopes > 0).sum()),
            int((slopes < 0).sum()),
        )
    negative_count, zero_count = _count_below_and_at(days, means, 0.0, max_slopes)
    middle_slopes = [
        _quickselect_slope(days, means, rank, max_slopes)
        for rank in {(pair_count - 1) // 2, pair_count // 2}
    ]
    return (
        float(np.mean(middle_slopes)),
        pair_count - negative_count - zero_count,
        negative_count,
    )


def _summarise_slopes(days: pd.Series, means: pd.Series) -> pd.DataFrame:
    summaries = [theil_sen(*series) for series in zip(days, means)]
    return pd.DataFrame(
        summaries, columns=["slope_per_day", "rising_pairs", "falling_pairs"]
    )


def _slope_blocks(
    days: np.ndarray, means: np.ndarray, max_slopes: int
) -> Iterator[np.ndarray]:
    block_rows = max(1, max_slopes // len(days))
    for start in range(0, len(days), block_rows):
        day_deltas = days[start:] - days[start : start + block_rows, None]
        mean_deltas = means[start:] - means[start : start + block_rows, None]
        yield mean_deltas[day_deltas > 0] / day_deltas[day_deltas > 0]


def _count_below_and_at(
    days: np.ndarray, means: np.ndarray, slope: float, max_slopes: int
) -> tuple[int, int]:
    counts = [
        ((b < slope).sum(), (b == slope).sum())
        for b in _slope_blocks(days, means, max_slopes)
    ]
    below_count, equal_count = np.sum(counts, axis=0)
    return int(below_count), int(equal_count)


def _quickselect_slope(
    days: np.ndarray, means: np.ndarray, rank: int, max_slopes: int
) -> float:
    """Find the slope at `rank` by blockwise quickselect, narrowing an open interval on each pass."""
    low, high = -np.inf, np.inf
    while True:
        candidates = (
            b[(b > low) & (b < high)] for b in _slope_blocks(days, means, max_slopes)
        )
        medians = sorted(
            np.partition(b, len(b) // 2)[len(b) // 2] for b in candidates if len(b)
        )
        pivot = medians[len(medians) // 2]
        below_count, equal_count = _count_below_and_at(days, means, pivot, max_slopes)
        if rank < below_count:
            high = pivot
        elif rank >= below_count + equal_count:
            low = pivot
        else:
            return float(pivot)
