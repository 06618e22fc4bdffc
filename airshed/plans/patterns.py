"""Queries on each city's pollution levels and how they vary with time and temperature."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import correlations, patterns, ranks, statistics
from airshed.sources.inputs import READINGS


def city_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's means, extremes, main pollutant and count of high-AQI readings.

    Applies the statistics consumer's aggregations to the whole archive. Temperature extremes are
    truncated to whole degrees, and high_aqi_hours counts readings despite its name.
    """
    return statistics.with_int_count(
        statistics.city_statistics(READINGS.load(spark, data_dir))
    )


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 98th percentiles per city and pollutant.

    Air quality standards are often defined by high percentiles. value_count is exact, and
    implausible values are included.
    """
    return statistics.pollutant_percentiles(READINGS.load(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's three most polluted hours of the day.

    UTC hours are ranked by mean AQI across all dates. Ties share a rank, so a city can have more
    than three rows.
    """
    return patterns.peak_hours(READINGS.load(spark, data_dir))


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution per city, day of week and hour.

    This reveals rush-hour and weekend patterns. Days and hours are in UTC, Monday is day 1, and
    readings are aggregated across all weeks.
    """
    return patterns.weekly_profile(READINGS.load(spark, data_dir))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution per city and five-degree temperature band.

    band_start is the band's lower bound, so -0.5 degrees Celsius falls in band -5.
    """
    return patterns.means_by_temperature_band(READINGS.load(spark, data_dir))


def lagged_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pollutant with temperature lagged by 0 to 12 hours.

    The lag with the strongest correlation indicates the pollutant's response time. Hourly means are
    joined on timestamp, so a missing hour produces no pair.
    """
    return correlations.lagged_correlations(READINGS.load(spark, data_dir))


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation between temperature and each measure, per city.

    Rank correlation is robust to outliers and incorrect units. Only readings where both values are
    non-null are used, and ties get their average rank.
    """
    return ranks.rank_correlations(READINGS.load(spark, data_dir))


def pollutant_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between pollutants, per city.

    A high correlation suggests a common source. Returns exactly 15 rows per city, one per pair.
    """
    return correlations.pollutant_pairs(READINGS.load(spark, data_dir))
