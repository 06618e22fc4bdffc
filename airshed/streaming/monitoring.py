"""Monitoring consumers for air quality alerts, limit breaches and anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import utc_date
from airshed.model import POLLUTANTS
from airshed.operators import alerts, anomalies, limits, totals
from airshed.operators.dates import with_reading_date
from airshed.operators.messages import decode_valid_readings
from airshed.session import cached
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.runner import start_stream, with_event_time

ALERTS = TableSpec(
    "alerts",
    {
        "message_id": "bigint",
        "city": "string",
        "ts": "bigint",
        "aqi": "int",
        "alert": "string",
        "raised_seconds": "bigint",
        "reading_date": "date",
    },
    key=("message_id",),
    date_column="reading_date",
    served=True,
)

ALERT_STATE = TableSpec(
    "alert_standing",
    {"city": "string", "last_ts": "bigint", "raised_ts": "bigint"},
    key=("city",),
)

LIMIT_BREACHES = TableSpec(
    "limit_breaches",
    {
        "city": "string",
        "reading_date": "date",
        "rule_id": "bigint",
        "pollutant": "string",
        "mean_value": "double",
        "value_count": "bigint",
    },
    key=("city", "reading_date", "rule_id"),
    date_column="reading_date",
)

BASELINES = TableSpec(
    "baselines",
    {
        "city": "string",
        "hour_of_day": "int",
        **{
            f"{stat}_{name}": "double"
            for stat in ("mean", "deviation")
            for name in POLLUTANTS
        },
    },
    key=("city", "hour_of_day"),
)

UNUSUAL_VALUES = TableSpec(
    "unusual_values",
    {
        "message_id": "bigint",
        "pollutant": "string",
        "city": "string",
        "ts": "bigint",
        "concentration": "double",
        "baseline_mean": "double",
        "z_score": "double",
    },
    key=("message_id", "pollutant"),
    served=True,
)


def start_alerts(
    topic: Topic, store: Store, every_seconds: int | None = None
) -> StreamingQuery:
    """Record an alert when a city's air quality becomes poor, and another when it recovers.

    A stateful operator would process all of a city's messages in one task, so per-city state is
    stored in a table instead. It is written after the alerts, so a replay can recompute them.
    """
    alerts_table = store.table(ALERTS)
    state_table = store.table(ALERT_STATE)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        state_df = state_table.read()
        timeline = alerts.build_alert_timeline(batch_df, state_df)
        with cached(alerts.find_alert_transitions(timeline)) as transitions:
            alerts_table.append_new(with_reading_date(transitions))
            state_table.replace(
                alerts.update_alert_state(timeline, transitions, state_df)
            )

    readings = decode_valid_readings(topic.stream(store.spark), pollutants=())
    return start_stream("alerts", readings, write_batch, store, every_seconds)


def start_limit_breaches(
    topic: Topic,
    rules: DataFrame,
    store: Store,
    every_seconds: int | None = None,
    late_seconds: int | None = None,
) -> StreamingQuery:
    """Maintain each city's daily limit breaches, deleting those that later messages invalidate.

    By default no late data is dropped. With `late_seconds`, a watermark evicts each day's state
    that long after the day ends, and later messages for that day are ignored.
    """
    table = store.table(LIMIT_BREACHES)
    readings = decode_valid_readings(topic.stream(store.spark))
    daily_totals = (
        with_event_time(readings, late_seconds)
        .groupBy("city", F.window("event_time", "24 hours"))
        .agg(*totals.total_aggregates(POLLUTANTS))
        .withColumn("reading_date", utc_date(F.unix_seconds("window.start")))
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        keys = ["city", "reading_date"]
        with cached(batch_df):
            # Count to force the full read that commits state; a join with no rules would skip it.
            if batch_df.count():
                daily_means = batch_df.select(
                    *keys, totals.unpivot_means("pollutant", POLLUTANTS)
                )
                table.upsert(
                    limits.find_breaches(daily_means, rules),
                    scope=batch_df.select(*keys),
                )

    return start_stream(
        "limit_breaches", daily_totals, write_batch, store, every_seconds, "update"
    )


def store_baselines(readings: DataFrame, store: Store) -> None:
    """Compute and save baselines per city and hour of day from archived readings."""
    store.table(BASELINES).replace(anomalies.hourly_baselines(readings))


def start_unusual_values(
    topic: Topic, store: Store, every_seconds: int | None = None
) -> StreamingQuery:
    """Record incoming values far above the baselines saved by `store_baselines`."""
    table = store.table(UNUSUAL_VALUES)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            table.append_batch(
                anomalies.unusual_values(batch_df, store.read(BASELINES)), batch_id
            )

    readings = decode_valid_readings(topic.stream(store.spark))
    return start_stream("unusual_values", readings, write_batch, store, every_seconds)
