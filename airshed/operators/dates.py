"""UTC date partition columns and date filters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, date_start, utc_date


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add the date partition column for reading tables."""
    return readings.withColumn("reading_date", utc_date("ts"))


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add the date partition column for window tables."""
    return windows.withColumn("window_date", utc_date("window_start"))


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates. One value per day keeps the result small."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def filter_by_dates(readings: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter readings to `dates`. The timestamp range predicate lets the scan skip row groups."""
    if not dates:
        return readings.limit(0)
    min_ts = date_start(F.lit(min(dates)))
    max_ts = date_start(F.lit(max(dates))) + DAY - 1
    return readings.filter(
        F.col("ts").between(min_ts, max_ts) & utc_date("ts").isin(list(dates))
    )
