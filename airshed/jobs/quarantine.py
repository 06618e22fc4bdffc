"""Quarantine invalid messages in a dead-letter table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import utc_date
from airshed.operators.messages import decode, rejected
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store

REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    {
        "message_id": "bigint",
        "received_at": "timestamp",
        "reason": "string",
        "payload": "binary",
        "received_date": "date",
    },
    key=("message_id",),
    date_column="received_date",
)


def quarantine_messages(messages: DataFrame, store: Store) -> None:
    """Store each invalid message once, with its rejection reason and raw payload."""
    store.table(REJECTED_MESSAGES).append_new(
        select_rejected_messages(decode(messages, pollutants=()))
    )


def select_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages in `decoded`, using the `REJECTED_MESSAGES` schema."""
    return rejected(decoded).withColumn(
        "received_date", utc_date(F.unix_seconds("received_at"))
    )
