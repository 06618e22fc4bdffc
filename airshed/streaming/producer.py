"""Streaming producer that joins the live air quality and weather feeds.

Unmatched responses are stored in the failed polls table rather than in stream-stream join state, so
they can be queried and are never evicted by a watermark. At any time, each poll is either published
or in that table, exactly once, no matter how late its responses arrive.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import HOUR
from airshed.jobs.producer import FAILED_POLLS, with_poll_date
from airshed.model import POLL_SECONDS
from airshed.operators import feeds
from airshed.operators.dates import collect_distinct_dates
from airshed.session import cached
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.runner import start_stream

LANDING_DELAY_SECONDS = 6 * HOUR

LIVE_FAILED_POLLS = replace(
    FAILED_POLLS,
    name="live_failed_polls",
    columns={
        **FAILED_POLLS.columns,
        "verdict": "string",
        "air_quality": "string",
        "temperature": "double",
    },
)

PUBLISHED_POLLS = TableSpec(
    "published_polls",
    {"poll_id": "bigint", "city": "string", "poll_date": "date"},
    key=("poll_id", "city"),
    date_column="poll_date",
)

_OUTCOMES = ["air_outcome", "weather_outcome"]


def start_producer(
    air_responses: DataFrame,
    weather_responses: DataFrame,
    topic: Topic,
    store: Store,
    every_seconds: int | None = POLL_SECONDS,
    landing_delay_seconds: int = LANDING_DELAY_SECONDS,
) -> StreamingQuery:
    """Publish a message once both responses for a poll have arrived, and log all other polls.

    A logged poll's `verdict` is `bad_response` as soon as either response fails, or `too_far_apart`
    if two valid responses were fetched more than a poll interval apart. A poll with one valid
    response is `pending`, then `no_partner` once the feeds advance by `landing_delay_seconds`.
    Matching responses and duplicates are looked up within one day of the response's date.
    """
    failed_table, published_table = store.table(LIVE_FAILED_POLLS), store.table(
        PUBLISHED_POLLS
    )
    may_be_replay = True

    def process_polls(incoming: DataFrame, dates: list[date]) -> None:
        logged = failed_table.read(dates)
        cutoff_micros = (
            _get_latest_timestamp_micros(incoming, logged)
            - landing_delay_seconds * 1_000_000
        )
        is_overdue = F.unix_micros(_last_fetched_at()) < cutoff_micros
        to_reevaluate = _get_polls_to_reevaluate(logged, incoming, is_overdue)
        previous = to_reevaluate.replace("missing", None, _OUTCOMES).select(
            incoming.columns
        )
        published = published_table.read(dates).join(
            incoming, feeds.POLL_KEY, "left_semi"
        )
        unpublished = _aggregate_by_poll(previous.union(incoming)).join(
            published, feeds.POLL_KEY, "left_anti"
        )
        # Only the first batch after startup can be a replay, so only it deduplicates against the topic.
        publish = topic.publish_new if may_be_replay else topic.publish
        with cached(
            with_poll_date(unpublished).withColumn(
                "verdict", _unpublished_reason(is_overdue)
            )
        ) as polls:
            complete = polls.filter("verdict IS NULL")
            incomplete = polls.dropna(subset="verdict")
            publish(feeds.build_poll_messages(complete))
            published_table.append_new(complete)
            scope = to_reevaluate.unionByName(polls).select(*PUBLISHED_POLLS.columns)
            failed_table.upsert(incomplete.fillna("missing", _OUTCOMES), scope)

    def write_batch(responses: DataFrame, batch_id: str) -> None:
        nonlocal may_be_replay
        with cached(with_poll_date(_aggregate_by_poll(responses))) as incoming:
            if incoming_dates := collect_distinct_dates(incoming, "poll_date"):
                process_polls(
                    incoming, _dates_to_search(incoming_dates, failed_table.dates())
                )
        may_be_replay = False

    temperatures = feeds.parse_weather_responses(weather_responses).drop(
        *feeds.WEATHER_DETAILS
    )
    responses = feeds.parse_air_responses(air_responses).unionByName(
        temperatures, allowMissingColumns=True
    )
    return start_stream("producer", responses, write_batch, store, every_seconds)


def _aggregate_by_poll(responses: DataFrame) -> DataFrame:
    """Merge rows from one or both feeds into one row per poll. Assumes duplicates are identical."""
    value_columns = [name for name in responses.columns if name not in feeds.POLL_KEY]
    return responses.groupBy(feeds.POLL_KEY).agg(
        *[F.max(name).alias(name) for name in value_columns]
    )


def _dates_to_search(
    incoming_dates: list[date], logged_dates: list[date]
) -> list[date]:
    """Return the partition dates within one day of any incoming date.

    Also include the last two logged dates before the latest incoming date, as they may still
    contain pending polls.
    """
    nearby_dates = {
        day + timedelta(offset) for day in incoming_dates for offset in (-1, 0, 1)
    }
    return sorted(
        nearby_dates.union(
            [day for day in logged_dates if day < max(incoming_dates)][-2:]
        )
    )


def _get_polls_to_reevaluate(
    logged: DataFrame, incoming: DataFrame, is_overdue: Column
) -> DataFrame:
    """Return the logged polls that have a new response or are pending and overdue."""
    overdue = logged.filter((F.col("verdict") == "pending") & is_overdue)
    affected_keys = incoming.select(feeds.POLL_KEY).union(
        overdue.select(feeds.POLL_KEY)
    )
    return logged.join(affected_keys, feeds.POLL_KEY, "left_semi")


def _get_latest_timestamp_micros(incoming: DataFrame, logged: DataFrame) -> int:
    timestamps = incoming.select(_last_fetched_at().alias("time")).union(
        logged.select(_last_fetched_at())
    )
    return timestamps.agg(F.max(F.unix_micros("time"))).first()[0]


def _last_fetched_at() -> Column:
    return F.greatest("air_fetched_at", "weather_fetched_at")


def _unpublished_reason(is_overdue: Column) -> Column:
    """Return the reason a poll cannot be published, or null if it is ready to publish."""
    gap_micros = F.abs(
        F.unix_micros("air_fetched_at") - F.unix_micros("weather_fetched_at")
    )
    return (
        F.when(
            (F.col("air_outcome") != "ok") | (F.col("weather_outcome") != "ok"),
            "bad_response",
        )
        .when(gap_micros > POLL_SECONDS * 1_000_000, "too_far_apart")
        .when(
            gap_micros.isNull(), F.when(is_overdue, "no_partner").otherwise("pending")
        )
    )
