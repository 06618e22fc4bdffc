"""Streaming consumer that sessionizes readings and flags cities that have stopped reporting.

Spark emits session windows only after they close, or all at once in complete mode. This consumer
uses the output table as its state instead: each batch's spans are merged into it, so a late message
can still merge two sessions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.clock import utc_date
from airshed.model import OUTAGE_SECONDS
from airshed.operators import sessions
from airshed.operators.messages import decode_valid_readings
from airshed.session import cached
from airshed.sources.layout import TableSpec
from airshed.sources.parquet_table import ParquetTable
from airshed.sources.store import Store
from airshed.sources.topics import Topic
from airshed.streaming.runner import start_stream

# Sentinel end date for each city's latest session, whose state can change in any batch.
OPEN_SESSION_END_DATE = date.max

REPORTING_SESSIONS = TableSpec(
    "reporting_sessions",
    {
        "city": "string",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "message_count": "bigint",
        "session_state": "string",
        "last_batch": "string",
        "end_date": "date",
    },
    key=("city", "first_ts"),
    date_column="end_date",
)


def start_reporting_sessions(
    topic: Topic, store: Store, every_seconds: int | None = None
) -> StreamingQuery:
    """Maintain the sessions table. Each batch skips partitions too old for its readings to affect."""
    table = store.table(REPORTING_SESSIONS)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(sessions.reporting_spans(batch_df)) as spans:
            min_end_date = spans.agg(
                utc_date(F.min("first_ts") - OUTAGE_SECONDS)
            ).first()[0]
            if min_end_date is not None:
                existing = table.read(
                    [day for day in table.dates() if day >= min_end_date]
                )
                _merge_sessions(
                    table,
                    existing,
                    _filter_unprocessed_spans(spans, existing, batch_id),
                    batch_id,
                )

    readings = decode_valid_readings(topic.stream(store.spark), pollutants=())
    return start_stream(
        "reporting_sessions", readings, write_batch, store, every_seconds
    )


def _filter_unprocessed_spans(
    spans: DataFrame, existing: DataFrame, batch_id: str
) -> DataFrame:
    """Drop spans within sessions already updated by this batch, making replays idempotent."""
    processed = existing.filter(F.col("last_batch") == batch_id)
    in_session = (spans.city == processed.city) & spans.first_ts.between(
        processed.first_ts, processed.last_ts
    )
    return spans.join(processed, in_session, "left_anti")


def _merge_sessions(
    table: ParquetTable, existing: DataFrame, spans: DataFrame, batch_id: str
) -> None:
    before = existing.drop("last_batch")
    end_date = F.when(F.col("session_state") == "ended", utc_date("last_ts")).otherwise(
        OPEN_SESSION_END_DATE
    )
    with cached(
        sessions.merge_spans(spans.unionByName(before.select(*spans.columns)))
    ) as merged:
        latest_ts = merged.agg(F.max("last_ts")).first()[0]
        after = sessions.with_session_state(merged, latest_ts).withColumn(
            "end_date", end_date
        )
        updates = after.exceptAll(before)
        stale = before.exceptAll(after)
        scope = updates.unionByName(stale).select(*table.layout.key, "end_date")
        table.upsert(updates.withColumn("last_batch", F.lit(batch_id)), scope)
