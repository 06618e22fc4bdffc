"""Replay stored messages into a topic one date at a time to test a consumer."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import utc_date
from airshed.session import create_scratch_dir
from airshed.sources.files import Location
from airshed.sources.topics import FolderTopic, Topic


class Replay:
    """Stages messages and releases them to a temporary `topic` one UTC arrival date at a time.

    A date is released by renaming its partition directory, so it can span any number of files.
    """

    def __init__(self, messages: DataFrame):
        scratch_dir = Location(
            messages.sparkSession, create_scratch_dir(messages.sparkSession)
        )
        self._held = scratch_dir / "held"
        self._released = scratch_dir / "released"
        dated_messages = messages.withColumn(
            "arrival", utc_date(F.unix_seconds("received_at"))
        )
        dated_messages.write.partitionBy("arrival").parquet(self._held.path)
        self._released.make_folder()
        self.topic = FolderTopic(self._released.path)

    def held_dates(self) -> list[date]:
        """Return the unreleased dates in ascending order."""
        return [
            date.fromisoformat(name.removeprefix("arrival="))
            for name in self._held.names()
        ]

    def release_through(self, end_date: date) -> None:
        """Release all messages that arrived on or before `end_date` to the topic."""
        for partition in (
            f"arrival={day}" for day in self.held_dates() if day <= end_date
        ):
            (self._held / partition).move_to(self._released / partition)

    def feed(self, query: StreamingQuery, *dates: date) -> None:
        """Release and process messages through each date in turn, then stop the running query."""
        try:
            for day in dates:
                self.release_through(day)
                query.processAllAvailable()
        finally:
            query.stop()


def replay_day_by_day(
    messages: DataFrame, start_query: Callable[[Topic], StreamingQuery]
) -> None:
    """Replay exactly one micro-batch per date. `start_query` must leave the query running."""
    replay = Replay(messages)
    replay.feed(start_query(replay.topic), *replay.held_dates())
