"""Sums and counts per city and period, from which longer periods and their means follow.

Reducing readings to hours or days comes first in most analyses. It happens largely before the
shuffle, and leaves even the busiest city only as many rows as the calendar has, so the later steps
can safely work city by city.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import HOUR, period_start, utc_date
from airshed.functions.columns import unpivot_columns
from airshed.model import MEASURES, WINDOW_HOURS
from airshed.operators.partitioning import repartition_by_key


def placed(readings: DataFrame) -> DataFrame:
    """The readings that have both a city and a time."""
    return readings.filter(F.isnotnull("city") & F.isnotnull("ts"))


def named(rows: DataFrame) -> DataFrame:
    """The rows that have a city."""
    return rows.filter(F.isnotnull("city"))


def total_types(measures: Sequence[str] = MEASURES) -> dict[str, str]:
    """Names and types of the columns that hold totals."""
    return {
        "reading_count": "bigint",
        **{f"sum_{name}": "double" for name in measures},
        **{f"count_{name}": "bigint" for name in measures},
    }


def hourly_totals(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Totals per city and clock hour."""
    hour_start = period_start("ts", HOUR).alias("hour_start")
    return placed(readings).groupBy("city", hour_start).agg(*total_aggregates(measures))


def total_aggregates(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Aggregates from readings to the columns of `total_types`."""
    return [
        F.count("*").alias("reading_count"),
        *[F.expr(f"sum(double({name})) AS sum_{name}") for name in measures],
        *[F.expr(f"count({name}) AS count_{name}") for name in measures],
    ]


def sum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Aggregates that add up columns under their own names."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def sliding_totals(hourly: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """Add up hourly rows into windows of `hours` that start every hour.

    Every column but city and hour_start is summed. The fan-out comes after the shuffle, and the
    result stays partitioned by city for whatever follows. Sorting keeps the windows that are being
    added to in the processor's cache, and adds up each one's hours in a fixed order.
    """
    offsets = F.sequence(F.lit(0), F.lit((hours - 1) * HOUR), F.lit(HOUR))
    return (
        repartition_by_key(hourly, "city")
        .sortWithinPartitions("city", "hour_start")
        .withColumn("offset", F.explode(offsets))
        .groupBy("city", (F.col("hour_start") - F.col("offset")).alias("window_start"))
        .agg(
            *sum_aggregates(
                [name for name in hourly.columns if name not in ("city", "hour_start")]
            )
        )
    )


def mean_from_totals(measure: str) -> Column:
    """The mean of a measure's values, null without any."""
    return F.try_divide(f"sum_{measure}", f"count_{measure}")


def means_from_totals(measures: Sequence[str] = MEASURES) -> list[Column]:
    """The `avg_` columns of a row of totals."""
    return [mean_from_totals(name).alias(f"avg_{name}") for name in measures]


def average_aggregates(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Aggregates from readings straight to `avg_` columns."""
    return [F.avg(name).alias(f"avg_{name}") for name in measures]


def unpivot_means(label: str, measures: Sequence[str]) -> Column:
    """A row of totals as one row per measure, with its mean_value and value_count."""
    return unpivot_columns(
        label,
        measures,
        mean_value=mean_from_totals,
        value_count=lambda m: F.col(f"count_{m}"),
    )


def hourly_means(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per city and clock hour, each measure's mean under the measure's own name."""
    return _means_by_period(
        period_start("ts", HOUR).alias("hour_start"), readings, measures
    )


def daily_means(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per city and UTC date, each measure's mean under the measure's own name."""
    return _means_by_period(utc_date("ts").alias("reading_date"), readings, measures)


def daily_series(readings: DataFrame, label: str, measures: Sequence[str]) -> DataFrame:
    """One row per city, UTC date and measure with values: mean_value and value_count."""
    return (
        placed(readings)
        .groupBy("city", utc_date("ts").alias("reading_date"))
        .agg(*total_aggregates(measures))
        .select("city", "reading_date", unpivot_means(label, measures))
        .filter(F.col("value_count") > 0)
    )


def _means_by_period(
    period: Column, readings: DataFrame, measures: Sequence[str]
) -> DataFrame:
    means = [F.avg(name).alias(name) for name in measures]
    return placed(readings).groupBy("city", period).agg(*means)
