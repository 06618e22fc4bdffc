"""Archive maintenance: merging, compacting, replaying and summarising readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import utc_date, week_start
from airshed.model import ARRIVAL_ORDER, READING_KEY, READING_TYPES
from airshed.operators import archive
from airshed.operators.dates import collect_distinct_dates, with_reading_date
from airshed.operators.messages import encode, decode_valid_readings
from airshed.operators.ordering import last_per_key
from airshed.operators.windows import AVERAGE_COLUMNS
from airshed.session import cached
from airshed.sources.inputs import READINGS
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store
from airshed.sources.topics import Topic

CURRENT_READINGS = TableSpec(
    "current_readings",
    {
        **READING_TYPES,
        "outcome": "string",
        "received_at": "timestamp",
        "message_id": "bigint",
        "reading_date": "date",
    },
    key=("city", "ts"),
    date_column="reading_date",
)

COMPACTED_READINGS = TableSpec(
    "compacted_readings",
    {
        **READINGS.columns,
        "copies": "bigint",
        "versions": "bigint",
        "reading_date": "date",
    },
    key=("city", "ts"),
    date_column="reading_date",
)

UNKEYED_READINGS = TableSpec("unplaced_readings", READINGS.columns, key=("reading_id",))

HISTORY = TableSpec(
    "history",
    {
        "city": "string",
        "grain": "string",
        "period_start": "bigint",
        "reading_count": "bigint",
        **dict.fromkeys(AVERAGE_COLUMNS, "double"),
        "max_aqi": "int",
        "week_date": "date",
    },
    key=("city", "grain", "period_start"),
    date_column="week_date",
)


def load_current_readings(readings: DataFrame, store: Store) -> None:
    """Insert each reading's latest version into `CURRENT_READINGS`, skipping existing keys."""
    merge_defaults = {
        "outcome": F.lit("kept"),
        "received_at": F.lit(None).cast("timestamp"),
        "message_id": F.lit(None).cast("bigint"),
    }
    latest = with_reading_date(archive.get_latest_versions(readings)).withColumns(
        merge_defaults
    )
    store.table(CURRENT_READINGS).append_new(latest)


def merge_messages(messages: DataFrame, store: Store) -> None:
    """Merge the latest message per city and timestamp, rewriting only affected date partitions."""
    table = store.table(CURRENT_READINGS)
    latest = last_per_key(decode_valid_readings(messages), READING_KEY, ARRIVAL_ORDER)
    with cached(latest):
        dates = collect_distinct_dates(with_reading_date(latest), "reading_date")
        table.replace(
            with_reading_date(archive.merge(table.read(dates), latest)), dates
        )


def compact_archive(readings: DataFrame, store: Store) -> None:
    """Drop duplicates and old versions, storing rows with a null city or timestamp separately."""
    store.table(UNKEYED_READINGS).replace(
        readings.filter(F.isnull("city") | F.isnull("ts"))
    )
    store.table(COMPACTED_READINGS).replace(
        with_reading_date(archive.compact(readings))
    )


def replay_archive(readings: DataFrame, topic: Topic) -> None:
    """Publish each archived reading once, keyed by its id, for consumers to reprocess."""
    topic.publish_new(encode(readings.distinct(), key="reading_id"))


def roll_up_history(readings: DataFrame, store: Store) -> None:
    """Upsert rollups of `readings` into `HISTORY`. The input should cover whole weeks."""
    week_date = utc_date(week_start("period_start"))
    store.table(HISTORY).upsert(
        archive.rollup(readings).withColumn("week_date", week_date)
    )
