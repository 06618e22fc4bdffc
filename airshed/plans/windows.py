"""Queries over 24-hour sliding windows of archived readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.jobs import results
from airshed.operators import windows
from airshed.sources.inputs import READINGS, TOPIC_MESSAGES
from airshed.sources.store import Store


def sliding_city_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all measures per city over 24-hour windows that slide hourly.

    Every reading with a city and a timestamp contributes to 24 windows, including duplicates and
    implausible values. Partial windows are retained; reading_count indicates their coverage.
    """
    return windows.sliding_averages(READINGS.load(spark, data_dir))


def city_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's 24-hour mean temperature with AQI and each pollutant.

    Windows are weighted equally, regardless of reading count. A correlation is null unless both
    means vary.
    """
    return windows.city_correlations(sliding_city_averages(spark, data_dir))


def threshold_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean temperature over the windows that reach a pollution limit.

    Each column averages the temperature of the windows whose mean is at or above the measure's
    limit in `model.LIMITS`, and is null if there are none.
    """
    return windows.threshold_temperatures(sliding_city_averages(spark, data_dir))


def city_window_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sliding averages with each city's correlations and threshold temperatures.

    Returns one row per city and window. The metrics from `city_correlations` and
    `threshold_temperatures` are repeated on every row for the city.
    """
    return windows.with_city_insights(
        sliding_city_averages(spark, data_dir).drop("reading_count")
    )


def results_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the results table and report loaded and rejected row counts per city.

    The table stores `city_window_insights` for city names of up to 50 characters. Rows with longer
    names are rejected, since truncation could merge two cities.
    """
    store = Store.scratch(spark)
    results.load_results(READINGS.load(spark, data_dir), store)
    return (
        store.read(results.RESULTS)
        .unionByName(store.read(results.REJECTED_RESULTS), allowMissingColumns=True)
        .groupBy("city")
        .agg(
            F.count_if(F.isnull("reason")).alias("loaded_rows"),
            F.count("reason").alias("refused_rows"),
            F.min("window_start").alias("first_window_start"),
            F.max("window_start").alias("last_window_start"),
            F.max("avg_aqi").alias("max_avg_aqi"),
        )
    )


def window_averages_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's sliding averages, then upsert the windows affected by messages.

    Messages whose city and timestamp are already in the archive are skipped. outcome is "kept" for
    windows with only archived readings, "inserted" for those with only messages, and "updated"
    otherwise.
    """
    store = Store.scratch(spark)
    readings = READINGS.load(spark, data_dir)
    results.load_window_averages(readings, store)
    results.apply_messages(readings, TOPIC_MESSAGES.load(spark, data_dir), store)
    return store.read(results.WINDOW_AVERAGES).drop("window_date")
