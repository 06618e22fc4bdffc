"""Deduplicate, upsert and roll up archived readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, HOUR, period_start, week_start
from airshed.functions.columns import unpivot_columns
from airshed.model import ARRIVAL_ORDER, MEASURES, READING_COLUMNS, READING_KEY
from airshed.operators.partitioning import repartition_by_key
from airshed.operators.totals import (
    means_from_totals,
    placed,
    sum_aggregates,
    total_types,
    total_aggregates,
)


def get_latest_versions(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the measures of the latest version (highest reading_id) per city and timestamp."""
    latest_values = [F.max_by(name, "reading_id").alias(name) for name in measures]
    return placed(readings).groupBy(*READING_KEY).agg(*latest_values)


def compact(readings: DataFrame) -> DataFrame:
    """Deduplicate to each reading's latest version, with its id, row count and version count."""
    return (
        placed(readings)
        .groupBy(*READING_COLUMNS)
        .agg(F.max("reading_id").alias("last_id"), F.count("*").alias("copies"))
        .groupBy(*READING_KEY)
        .agg(
            F.max("last_id").alias("reading_id"),
            *[F.max_by(name, "last_id").alias(name) for name in MEASURES],
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("reading_id", *READING_COLUMNS, "copies", "versions")
    )


def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming readings (at most one per city and timestamp) and record each row's outcome.

    Each row stores the arrival order of its source message and is only overwritten by a later one,
    so merges are idempotent and can run in any order.
    """
    version = F.struct(
        F.struct(*ARRIVAL_ORDER).alias("arrival"), F.struct(*MEASURES).alias("measures")
    )
    old, new = F.col("old"), F.col("new")
    should_upsert = old.isNull() | (new["arrival"] > old["arrival"])
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(should_upsert & old["measures"].eqNullSafe(new["measures"]), "unchanged")
        .when(should_upsert, "updated")
        .otherwise(F.col("outcome"))
    )
    return (
        existing.select(*READING_KEY, version.alias("old"), "outcome")
        .join(
            incoming.select(*READING_KEY, version.alias("new")),
            list(READING_KEY),
            "full",
        )
        .withColumns(
            {"standing": F.when(should_upsert, new).otherwise(old), "outcome": outcome}
        )
        .select(*READING_KEY, "standing.measures.*", "standing.arrival.*", "outcome")
    )


def rollup(readings: DataFrame) -> DataFrame:
    """Compute hourly, daily and weekly summaries per city in one pass over hourly totals."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": period_start("hour_start", DAY),
        "week": week_start("hour_start"),
    }
    hourly = (
        placed(readings)
        .groupBy("city", period_start("ts", HOUR).alias("hour_start"))
        .agg(*total_aggregates(), F.max("aqi").alias("max_aqi"))
    )
    return (
        repartition_by_key(hourly, "city")
        .select(
            "*", unpivot_columns("grain", period_starts, period_start=period_starts.get)
        )
        .groupBy("city", "grain", "period_start")
        .agg(*sum_aggregates(total_types()), F.max("max_aqi").alias("max_aqi"))
        .select(
            "city",
            "grain",
            "period_start",
            "reading_count",
            *means_from_totals(),
            "max_aqi",
        )
    )
