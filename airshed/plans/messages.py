"""Queries that decode and profile the messages on the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.jobs.quarantine import REJECTED_MESSAGES, quarantine_messages
from airshed.operators import topic_profile
from airshed.operators.messages import decode, flatten_messages, decode_valid_readings
from airshed.sources.inputs import TOPIC_MESSAGES
from airshed.sources.store import Store


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a flat, typed reading, with nulls for unparseable fields.

    Returns one row per message. If the payload is not a valid JSON object, all parsed fields are
    null. Otherwise only missing or wrongly typed fields, such as quoted numbers, are null.
    """
    return flatten_messages(TOPIC_MESSAGES.load(spark, data_dir))


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, and return their rejection reasons and payload sizes.

    The reasons are empty, malformed, no_city, no_timestamp and impossible_timestamp. A message is
    never rejected for invalid measures alone.
    """
    store = Store.scratch(spark)
    quarantine_messages(TOPIC_MESSAGES.load(spark, data_dir), store)
    payload_bytes = F.zeroifnull(F.length("payload")).alias("payload_bytes")
    return store.read(REJECTED_MESSAGES).select("message_id", "reason", payload_bytes)


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that would be dropped at each candidate allowed lateness.

    Use this to tune `--late-seconds`. Lateness is how far a message's event time lags the maximum
    event time seen before it arrived.
    """
    readings = decode_valid_readings(
        TOPIC_MESSAGES.load(spark, data_dir), pollutants=()
    )
    return topic_profile.lateness(readings)


def measurement_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise measurement age at poll time, per city and day.

    A measurement is stale if it is over an hour old. Far fewer distinct measurements than messages
    indicate that a city is polled more often than its feed is updated.
    """
    return topic_profile.summarise_staleness(
        decode(TOPIC_MESSAGES.load(spark, data_dir), pollutants=())
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in messages, including those not in the schema.

    Decoding ignores unknown fields and nulls wrongly typed ones, so a producer's schema change
    would otherwise go undetected. Field paths are dot-separated, and arrays are not traversed.
    """
    return topic_profile.field_inventory(TOPIC_MESSAGES.load(spark, data_dir))
