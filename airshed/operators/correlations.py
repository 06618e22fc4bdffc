"""Per-city correlations among pollutants and weather factors."""

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import HOUR
from airshed.functions.columns import unpivot_columns
from airshed.functions.stats import correlation_from_moments, pair_moments
from airshed.model import POLLUTANTS
from airshed.operators.partitioning import repartition_by_key
from airshed.operators.totals import hourly_means, named

WEATHER_FACTORS = ("temperature", "pressure", "humidity", "wind_speed")


def pollutant_pairs(readings: DataFrame) -> DataFrame:
    """Correlate each pair of pollutants per city, using readings where both are non-null."""
    pairs = combinations(POLLUTANTS, 2)
    return _correlate_columns(
        named(readings), pairs, labels=("pollutant_a", "pollutant_b")
    )


def weather_correlations(polls: DataFrame) -> DataFrame:
    """Correlate each of the `WEATHER_FACTORS` with each pollutant per city."""
    pairs = product(WEATHER_FACTORS, POLLUTANTS)
    return _correlate_columns(polls, pairs, labels=("weather_factor", "pollutant"))


def lagged_correlations(readings: DataFrame, max_lag_hours: int = 12) -> DataFrame:
    """Correlate hourly pollutant means with lagged temperature per city, pollutant and lag."""
    lookback_window = (
        Window.partitionBy("city")
        .orderBy("hour_start")
        .rangeBetween(-max_lag_hours * HOUR, 0)
    )
    hourly_temperature = F.struct(
        F.col("hour_start").alias("earlier_hour"), "temperature"
    )
    lagged_temperatures = F.collect_list(
        F.when(F.isnotnull("temperature"), hourly_temperature)
    ).over(lookback_window)
    lag_hours = ((F.col("hour_start") - F.col("earlier_hour")) / HOUR).cast("int")
    per_pollutant = unpivot_columns(
        "pollutant",
        POLLUTANTS,
        pair_count=lambda name: F.col(f"count_{name}"),
        moments=F.col,
    )
    return (
        repartition_by_key(hourly_means(readings, ["temperature", *POLLUTANTS]), "city")
        .withColumn("before", lagged_temperatures)
        .select("city", "hour_start", *POLLUTANTS, F.inline("before"))
        .groupBy("city", lag_hours.alias("lag_hours"))
        .agg(
            *[F.count(name).alias(f"count_{name}") for name in POLLUTANTS],
            *[pair_moments("temperature", name).alias(name) for name in POLLUTANTS],
        )
        .select("city", "lag_hours", per_pollutant)
        .filter(F.col("pair_count") > 0)
        .withColumn("correlation", correlation_from_moments("moments"))
        .select("city", "pollutant", "lag_hours", "pair_count", "correlation")
    )


def _correlate_columns(
    df: DataFrame, pairs: Iterable[tuple[str, str]], labels: tuple[str, str]
) -> DataFrame:
    """Correlate each column pair per city, storing the pair's names in the `labels` columns."""
    left_columns, right_columns = zip(*pairs)
    indexed_pairs = unpivot_columns(
        "pair",
        range(len(left_columns)),
        a=lambda index: F.col(left_columns[index]),
        b=lambda index: F.col(right_columns[index]),
    )
    return (
        df.select("city", indexed_pairs)
        .groupBy("city", "pair")
        .agg(
            F.get(F.lit(list(left_columns)), "pair").alias(labels[0]),
            F.get(F.lit(list(right_columns)), "pair").alias(labels[1]),
            F.regr_count("a", "b").alias("pair_count"),
            pair_moments("a", "b").alias("moments"),
        )
        .withColumn("correlation", correlation_from_moments("moments"))
        .drop("pair", "moments")
    )
