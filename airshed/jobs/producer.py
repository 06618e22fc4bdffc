"""Batch producer that publishes one message per successful poll in the landed feed responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import utc_date
from airshed.operators import feeds
from airshed.session import cached
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic

FAILED_POLLS = TableSpec(
    "failed_polls",
    {
        "poll_id": "bigint",
        "city": "string",
        "air_fetched_at": "timestamp",
        "weather_fetched_at": "timestamp",
        "air_status": "int",
        "weather_status": "int",
        "air_outcome": "string",
        "weather_outcome": "string",
        "air_body": "string",
        "weather_body": "string",
        "poll_date": "date",
    },
    key=("poll_id", "city"),
    date_column="poll_date",
)


def publish_polls(
    air: DataFrame, weather: DataFrame, topic: Topic, store: Store
) -> None:
    """Publish successful polls not already in the topic, and record failures in `FAILED_POLLS`.

    A poll that failed because of a missing response is removed from that table once it succeeds.
    """
    with cached(feeds.join_feed_responses(air, weather)) as polls:
        topic.publish_new(feeds.build_poll_messages(polls))
        dates = F.array_distinct(F.array_compact(F.array(*_response_dates())))
        processed_keys = polls.select(
            *feeds.POLL_KEY, F.explode(dates).alias("poll_date")
        )
        failures = feeds.with_bodies(feeds.failed_polls(polls), air, weather)
        store.table(FAILED_POLLS).upsert(with_poll_date(failures), scope=processed_keys)


def with_poll_date(polls: DataFrame) -> DataFrame:
    """Add the `poll_date` partition column."""
    return polls.withColumn("poll_date", F.coalesce(*_response_dates()))


def _response_dates() -> list[Column]:
    return [
        utc_date(F.unix_seconds(f"{feed}_fetched_at")) for feed in ("air", "weather")
    ]
