"""Per-city pollution patterns by time and weather conditions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import day_of_week, hour_of_day
from airshed.model import AIR_MEASURES, POLLUTANTS
from airshed.operators.totals import average_aggregates, named, placed

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_WIND_THRESHOLD = 0.5


def peak_hours(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each city's hours of the day with the highest mean AQI. Ties share a rank."""
    rank_window = Window.partitionBy("city").orderBy(F.desc("avg_aqi"))
    return (
        placed(readings)
        .filter(F.isnotnull("aqi"))
        .groupBy("city", hour_of_day("ts").alias("hour_of_day"))
        .agg(F.count("*").alias("reading_count"), *average_aggregates(["aqi"]))
        .withColumn("peak_rank", F.rank().over(rank_window))
        .filter(F.col("peak_rank") <= top_n)
    )


def weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute mean pollution per city, day of week and hour, across all weeks."""
    time_cols = (
        day_of_week("ts").alias("day_of_week"),
        hour_of_day("ts").alias("hour_of_day"),
    )
    return (
        placed(readings)
        .groupBy("city", *time_cols)
        .agg(F.count("*").alias("reading_count"), *average_aggregates(AIR_MEASURES))
    )


def means_by_temperature_band(readings: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute mean pollution per city and temperature band of `band_width` degrees."""
    floored = F.floor("temperature")
    band_start = F.try_subtract(floored, F.pmod(floored, F.lit(band_width))).alias(
        "band_start"
    )
    return (
        named(readings)
        .filter(F.isnotnull("temperature"))
        .groupBy("city", band_start)
        .agg(F.count("*").alias("reading_count"), *average_aggregates(AIR_MEASURES))
    )


def means_by_sky_condition(polls: DataFrame) -> DataFrame:
    """Compute mean temperature and pollution per city and sky condition."""
    sky = F.coalesce("sky", F.lit("unknown")).alias("sky")
    return polls.groupBy("city", sky).agg(
        F.count("*").alias("poll_count"), *average_aggregates()
    )


def means_by_wind_sector(polls: DataFrame) -> DataFrame:
    """Compute mean pollution per city and wind sector (the direction the wind blows from)."""
    sector = wind_sector(F.col("wind_speed"), F.col("wind_degrees")).alias("sector")
    return polls.groupBy("city", sector).agg(
        F.count("*").alias("poll_count"), *average_aggregates(POLLUTANTS)
    )


def wind_sector(speed: Column, degrees: Column) -> Column:
    """Classify wind as 'calm', 'unknown' or the nearest compass point, rounding ties clockwise."""
    index = F.floor(F.pmod(degrees, F.lit(360)) / (360 / len(COMPASS_POINTS)) + 0.5)
    return (
        F.when(speed < CALM_WIND_THRESHOLD, "calm")
        .when(speed.isNull() | degrees.isNull(), "unknown")
        .otherwise(
            F.get(
                F.lit(list(COMPASS_POINTS)), (index % len(COMPASS_POINTS)).cast("int")
            )
        )
    )
