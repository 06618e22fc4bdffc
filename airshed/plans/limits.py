"""Queries on pollution limits."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import limits
from airshed.sources.inputs import CITIES, LIMIT_RULES, READINGS


def threshold_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 24-hour windows in which a city's mean meets or exceeds a limit.

    Returns one row per city, window and measure. A mean may be based on a single value, so check
    value_count before acting on it.
    """
    return limits.find_violations(READINGS.load(spark, data_dir))


def violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive violating windows into episodes, with their length and peak mean.

    One polluted day violates the limit in dozens of overlapping windows; this reports it once per
    city and measure. A window with no values ends an episode.
    """
    return limits.merge_into_episodes(threshold_violations(spark, data_dir))


def limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's violations of the user-defined daily limits.

    Returns one row per city and rule, including the worst day (the earliest on ties). A mean equal
    to the threshold is a violation. Rules for anything other than the six pollutants are ignored.
    """
    return limits.summarise_compliance(
        READINGS.load(spark, data_dir), LIMIT_RULES.load(spark, data_dir)
    )


def high_aqi_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent at an AQI of 4 or higher, per city and day.

    Counting readings would bias the result toward frequently polled cities. Instead, each reading
    is carried forward until the next one, for at most an hour.
    """
    return limits.poor_air_duration(READINGS.load(spark, data_dir))


def main_pollutant_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pollutant with the highest mean-to-limit ratio per city and day.

    Ranking by raw concentration would nearly always select CO, which is harmless at levels that
    would be severe for the other pollutants.
    """
    return limits.main_pollutant_by_limit(READINGS.load(spark, data_dir))


def worst_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted cities per day and pollutant.

    Cities are ranked by daily mean, with ties broken by name. Names missing from the cities table
    are excluded so that misspellings cannot enter the ranking.
    """
    return limits.worst_cities(
        READINGS.load(spark, data_dir), CITIES.load(spark, data_dir)
    )


def ozone_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily maximum of the 8-hour rolling ozone average.

    Ozone peaks in the afternoon, which a 24-hour average hides. A window requires at least six
    hours with data and is assigned to the date on which it ends.
    """
    return limits.ozone_daily_peak(READINGS.load(spark, data_dir))


def approx_cities_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cities at or above each limit, per day and trailing week.

    A city counts if any single value reaches the limit. The relative error is usually within 1%.
    """
    return limits.cities_over_limit(READINGS.load(spark, data_dir))
