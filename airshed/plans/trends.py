"""Time series and trend queries."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import anomalies, trends
from airshed.sources.inputs import READINGS


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily means and their change since the previous day with data.

    Returns one row per city, measure and date with non-null values. previous_date is the date used
    for the comparison.
    """
    return trends.daily_changes(READINGS.load(spark, data_dir))


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollutant's trend with the outlier-robust Theil-Sen estimator.

    slope_per_day is the median pairwise slope of the city's daily means. The counts of rising and
    falling pairs show how consistent the trend is.
    """
    return trends.robust_slopes(READINGS.load(spark, data_dir))


def temperature_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollutant's trend over time, controlling for temperature.

    A cold spell can look like a trend, so the regression uses both time and temperature. It
    requires at least 24 readings. Estimates are null if the predictors are collinear or constant.
    """
    return trends.temperature_adjusted_trend(READINGS.load(spark, data_dir))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to hourly series, filling gaps of up to three hours.

    Missing hours are linearly interpolated and flagged as interpolated. Longer gaps produce no
    rows.
    """
    return trends.interpolate_hourly_series(READINGS.load(spark, data_dir))


def pollution_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against each city's trailing 24-hour baseline.

    Returns one row per reading and pollutant with a z-score of 4 or more against at least twelve
    earlier values. Duplicate readings are counted once.
    """
    return anomalies.spikes(READINGS.load(spark, data_dir))
