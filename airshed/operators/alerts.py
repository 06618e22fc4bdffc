"""Per-city air quality alert transitions, evaluated in message arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.model import ARRIVAL_ORDER, POOR_AQI
from airshed.operators.ordering import POSITION, with_sorted_slices, with_preceding_max


def build_alert_timeline(readings: DataFrame, state: DataFrame) -> DataFrame:
    """Order new readings by arrival, preceded by seed rows that represent the prior state.

    `state` holds each city's `last_ts` and, if an alert is open, its `raised_ts`. Seed rows have
    a null arrival time, so they sort first.
    """
    seed_rows = state.select(
        "city",
        F.explode(F.array_compact(F.array("raised_ts", "last_ts"))).alias("ts"),
        F.isnotnull("raised_ts").alias("poor"),
    )
    new_readings = readings.filter(F.isnotnull("aqi")).select(
        "city", *ARRIVAL_ORDER, "ts", "aqi", (F.col("aqi") >= POOR_AQI).alias("poor")
    )
    combined = new_readings.unionByName(seed_rows, allowMissingColumns=True)
    return with_sorted_slices(combined, "city", *ARRIVAL_ORDER, "ts")


def find_alert_transitions(timeline: DataFrame) -> DataFrame:
    """Return the readings that raise or clear an alert, with the duration of cleared alerts.

    A reading is accepted only if its timestamp exceeds all preceding ones, so duplicate and late
    messages are ignored. The last accepted reading is therefore the earliest arrival with the
    maximum timestamp so far.
    """
    ranked_reading = F.struct("ts", (-F.col(POSITION)).alias("earliness"), "poor")
    is_newer = F.isnull("previous") | (F.col("ts") > F.col("previous.ts"))
    has_changed = F.col("poor") != F.coalesce("previous.poor", F.lit(False))
    transitions = with_preceding_max(
        timeline, "previous", ranked_reading, per=["city"]
    ).filter(is_newer & has_changed)
    return (
        with_preceding_max(transitions, "turned_ts", F.col("ts"), per=["city"])
        .filter(F.isnotnull("message_id"))
        .select(
            "message_id",
            "city",
            "ts",
            "aqi",
            F.when(F.col("poor"), "raised").otherwise("cleared").alias("alert"),
            F.when(~F.col("poor"), F.col("ts") - F.col("turned_ts")).alias(
                "raised_seconds"
            ),
        )
    )


def update_alert_state(
    timeline: DataFrame, transitions: DataFrame, state: DataFrame
) -> DataFrame:
    """Apply `transitions` and return each city's `last_ts` and any open alert's `raised_ts`."""
    raised_ts = F.when(F.col("alert") == "raised", F.col("ts")).alias("raised_ts")
    latest_transitions = transitions.groupBy("city").agg(
        F.max(F.struct("ts", raised_ts)).alias("turn")
    )
    open_since = F.when(F.isnull("turn"), F.col("raised_ts")).otherwise(
        F.col("turn.raised_ts")
    )
    return (
        timeline.groupBy("city")
        .agg(F.max("ts").alias("last_ts"))
        .join(latest_transitions, "city", "left")
        .join(state.select("city", "raised_ts"), "city", "left")
        .select("city", "last_ts", open_since.alias("raised_ts"))
    )
