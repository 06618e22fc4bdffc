"""Sessionization of readings into periods of uninterrupted reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import period_start
from airshed.model import OUTAGE_SECONDS


def reporting_spans(readings: DataFrame, max_gap: int = OUTAGE_SECONDS) -> DataFrame:
    """Return the first timestamp, last timestamp and message count per city and time bucket.

    Buckets are `max_gap` seconds wide, so none can contain a longer gap.
    """
    return (
        readings.groupBy("city", period_start("ts", max_gap).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("message_count"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, max_gap: int = OUTAGE_SECONDS) -> DataFrame:
    """Merge each city's spans that overlap or are at most `max_gap` seconds apart."""
    city_window = Window.partitionBy("city").orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("first_ts") - prev_max_ts > max_gap)
        .withColumn("session", F.count_if("after_gap").over(city_window))
        .groupBy("city", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("message_count").alias("message_count"),
        )
        .drop("session")
    )


def with_session_state(
    sessions: DataFrame, as_of_ts: int, max_gap: int = OUTAGE_SECONDS
) -> DataFrame:
    """Label each city's latest session 'active' or 'silent' at `as_of_ts`, and the rest 'ended'."""
    has_later_session = F.col("last_ts") < F.max("last_ts").over(
        Window.partitionBy("city")
    )
    is_timed_out = F.col("last_ts") < as_of_ts - max_gap
    state = (
        F.when(has_later_session, "ended")
        .when(is_timed_out, "silent")
        .otherwise("active")
    )
    return sessions.withColumn("session_state", state)
