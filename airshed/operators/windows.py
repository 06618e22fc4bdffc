"""Sliding 24-hour averages, with per-city temperature-pollution correlations and thresholds."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airshed.functions.clock import HOUR
from airshed.functions.stats import (
    MERGEABLE_MOMENTS,
    aggregate_over,
    correlation_from_moments,
    mergeable_moments,
    pair_moments,
    pooled_moments,
)
from airshed.model import AIR_MEASURES, LIMITS, MEASURES, WINDOW_HOURS
from airshed.operators.totals import hourly_totals, means_from_totals, sliding_totals

AVERAGE_COLUMNS = tuple(f"avg_{name}" for name in MEASURES)
CORRELATION_COLUMNS = {name: f"temp_{name}_corr" for name in AIR_MEASURES}
THRESHOLD_COLUMNS = {
    name: f"{'moderate' if name == 'aqi' else 'high'}_{name}_temp_threshold"
    for name in LIMITS
}

# The partial aggregate type of each metric computed across a city's windows.
PARTIAL_INSIGHT_TYPES = {
    **dict.fromkeys(CORRELATION_COLUMNS.values(), MERGEABLE_MOMENTS),
    **dict.fromkeys(THRESHOLD_COLUMNS.values(), "struct<total:double,n:bigint>"),
}
INSIGHT_COLUMNS = (*AVERAGE_COLUMNS, *PARTIAL_INSIGHT_TYPES)


def sliding_averages(readings: DataFrame) -> DataFrame:
    """Compute the reading count and each measure's mean per city and non-empty 24-hour window."""
    return window_averages(sliding_totals(hourly_totals(readings)))


def window_averages(window_totals: DataFrame) -> DataFrame:
    """Convert 24-hour window totals to window bounds, reading count and means."""
    window_end = (F.col("window_start") + WINDOW_HOURS * HOUR).alias("window_end")
    return window_totals.select(
        "city", "window_start", window_end, "reading_count", *means_from_totals()
    )


def city_correlations(windows: DataFrame) -> DataFrame:
    """Correlate mean temperature with every other measure's mean across each city's windows."""
    moments = windows.groupBy("city").agg(
        F.count("*").alias("window_count"), *_moments()
    )
    return _moments_to_correlations(moments)


def threshold_temperatures(
    windows: DataFrame, limits: dict[str, float] = LIMITS
) -> DataFrame:
    """Compute the mean temperature of the windows that reach each measure's limit, per city."""
    return windows.groupBy("city").agg(*_threshold_temperatures(limits))


def with_city_insights(
    windows: DataFrame, limits: dict[str, float] = LIMITS
) -> DataFrame:
    """Add the city's correlations and threshold temperatures to each of its windows.

    Window functions scan the input once, whereas joining two aggregates would scan it three times.
    """
    city_window = Window.partitionBy("city")
    moments = windows.select(
        "*", *_moments(city_window), *_threshold_temperatures(limits, city_window)
    )
    return _moments_to_correlations(moments)


def compute_partial_insights(
    windows: DataFrame, period_column: str, limits: dict[str, float] = LIMITS
) -> DataFrame:
    """Compute partial aggregates for correlations and threshold temperatures per city and period."""
    exceedance_temperatures = {
        THRESHOLD_COLUMNS[name]: _temperature_if_limit_reached(name, limits)
        for name in limits
    }
    return windows.groupBy("city", period_column).agg(
        *[
            mergeable_moments("avg_temperature", f"avg_{name}").alias(column)
            for name, column in CORRELATION_COLUMNS.items()
        ],
        *[
            F.struct(F.sum(value).alias("total"), F.count(value).alias("n")).alias(
                column
            )
            for column, value in exceedance_temperatures.items()
        ],
    )


def merge_partial_insights(partial_insights: DataFrame) -> DataFrame:
    """Merge `compute_partial_insights` rows into per-city correlations and threshold temperatures."""
    moments = partial_insights.groupBy("city").agg(
        *[
            pooled_moments(column).alias(column)
            for column in CORRELATION_COLUMNS.values()
        ],
        *[
            F.try_divide(F.sum(f"{column}.total"), F.sum(f"{column}.n")).alias(column)
            for column in THRESHOLD_COLUMNS.values()
        ],
    )
    return _moments_to_correlations(moments)


def _temperature_if_limit_reached(measure: str, limits: dict[str, float]) -> Column:
    return F.when(F.col(f"avg_{measure}") >= limits[measure], F.col("avg_temperature"))


def _moments(window_spec: WindowSpec | None = None) -> list[Column]:
    return [
        pair_moments("avg_temperature", f"avg_{name}", window_spec).alias(column)
        for name, column in CORRELATION_COLUMNS.items()
    ]


def _moments_to_correlations(moments: DataFrame) -> DataFrame:
    columns = CORRELATION_COLUMNS.values()
    return moments.withColumns(
        {name: correlation_from_moments(name) for name in columns}
    )


def _threshold_temperatures(
    limits: dict[str, float], window_spec: WindowSpec | None = None
) -> list[Column]:
    means = {
        name: F.avg(_temperature_if_limit_reached(name, limits)) for name in limits
    }
    return [
        aggregate_over(means[name], window_spec).alias(THRESHOLD_COLUMNS[name])
        for name in limits
    ]
