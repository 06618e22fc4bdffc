"""Descriptive statistics of a city's readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.columns import unpivot_columns
from airshed.functions.stats import (
    correlation_from_moments,
    name_of_greatest,
    pair_moments,
    truncate_toward_zero,
)
from airshed.model import MEASURES, POLLUTANTS, POOR_AQI
from airshed.operators.totals import named

STATISTIC_TYPES = {
    "temperature_mean": "double",
    "temperature_min": "double",
    "temperature_max": "double",
    "aqi_mean": "double",
    "aqi_min": "int",
    "aqi_max": "int",
    **{f"{name}_mean": "double" for name in POLLUTANTS},
    "main_pollutant": "string",
    "temp_aqi_correlation": "double",
    "high_aqi_hours": "bigint",
}

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def main_pollutant() -> Column:
    """Return the name of the pollutant with the highest `_mean` column."""
    return name_of_greatest({name: F.col(f"{name}_mean") for name in POLLUTANTS})


def city_statistics(readings: DataFrame, *period_columns: str) -> DataFrame:
    """Aggregate statistics by city and `period_columns`. Supports batch and streaming input.

    Minimum and maximum temperatures are truncated toward zero to whole degrees. Despite its name,
    high_aqi_hours counts readings with poor AQI, not hours.
    """
    return (
        named(readings)
        .groupBy("city", *period_columns)
        .agg(
            *[F.avg(name).alias(f"{name}_mean") for name in MEASURES],
            truncate_toward_zero(F.min("temperature")).alias("temperature_min"),
            truncate_toward_zero(F.max("temperature")).alias("temperature_max"),
            F.min("aqi").alias("aqi_min"),
            F.max("aqi").alias("aqi_max"),
            pair_moments("temperature", "aqi").alias("moments"),
            F.count_if(F.col("aqi") >= POOR_AQI).alias("high_aqi_hours"),
        )
        .withColumn("main_pollutant", main_pollutant())
        .withColumn("temp_aqi_correlation", correlation_from_moments("moments"))
        .select("city", *period_columns, *STATISTIC_TYPES)
    )


def reading_statistics(readings: DataFrame) -> DataFrame:
    """Replace each reading's measures with single-row `city_statistics` columns, without a shuffle."""
    truncated_temperature = truncate_toward_zero(F.col("temperature"))
    statistics = {
        **{f"{name}_mean": F.col(name).cast("double") for name in MEASURES},
        **dict.fromkeys(("temperature_min", "temperature_max"), truncated_temperature),
        **dict.fromkeys(("aqi_min", "aqi_max"), F.col("aqi")),
        "temp_aqi_correlation": F.lit(None).cast("double"),
        "high_aqi_hours": F.when(F.col("aqi") >= POOR_AQI, 1)
        .otherwise(0)
        .cast("bigint"),
    }
    passthrough_columns = [name for name in readings.columns if name not in MEASURES]
    statistics_df = readings.withColumns(statistics).withColumn(
        "main_pollutant", main_pollutant()
    )
    return statistics_df.select(*passthrough_columns, *STATISTIC_TYPES)


def with_int_count(statistics: DataFrame) -> DataFrame:
    """Cast high_aqi_hours to int for consumers that need 32 bits. Overflow raises an error."""
    overflow_error = F.raise_error(
        "high_aqi_hours does not fit in an int; read it as a bigint"
    )
    int_count = F.coalesce(F.col("high_aqi_hours").try_cast("int"), overflow_error)
    return statistics.withColumn("high_aqi_hours", int_count)


def pollutant_percentiles(readings: DataFrame, sketch_size: int = 4000) -> DataFrame:
    """Estimate percentiles per city and pollutant using KLL sketches built before the shuffle.

    Results are exact for up to `sketch_size` values. Above that, the default size gives a rank
    error below 0.1% with 99% confidence.
    """
    per_pollutant = unpivot_columns(
        "pollutant",
        POLLUTANTS,
        value_count=lambda name: F.col(f"count_{name}"),
        sketch=F.col,
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(PERCENTILES.values()))
    )
    return (
        named(readings)
        .groupBy("city")
        .agg(
            *[F.count(name).alias(f"count_{name}") for name in POLLUTANTS],
            *[
                F.kll_sketch_agg_double(name, sketch_size).alias(name)
                for name in POLLUTANTS
            ],
        )
        .select("city", per_pollutant)
        .filter(F.col("value_count") > 0)
        .withColumn("estimates", estimates)
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("sketch", "estimates")
    )
