"""Convert between JSON messages and flat readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from airshed.functions.strict_json import numbers, with_json_object
from airshed.model import POLLUTANTS, READING_COLUMNS

# The years 1900 to 9998 in epoch seconds. Out-of-range timestamps, such as epoch milliseconds,
# cannot be stored as dates and would fail every job that reads them.
_VALID_EPOCH_RANGE = (-2_208_988_800, 253_370_764_799)


def message_schema(pollutants: Sequence[str] = POLLUTANTS) -> StructType:
    """Return the message schema. Undeclared fields are ignored."""
    return (
        StructType()
        .add("city", StringType())
        .add("timestamp", LongType())
        .add("temperature", DoubleType())
        .add("air_quality", air_quality_schema(pollutants))
    )


def air_quality_schema(pollutants: Sequence[str] = POLLUTANTS) -> StructType:
    """Return the schema of an air feed entry, which is also embedded in messages."""
    aqi_schema = StructType().add("aqi", IntegerType())
    schema = StructType().add("main", aqi_schema).add("dt", LongType())
    return schema.add("components", numbers(*pollutants)) if pollutants else schema


def air_measure_paths(column: str, pollutants: Sequence[str] = POLLUTANTS) -> list[str]:
    """Return the AQI and pollutant field paths in `column`, an `air_quality_schema` struct."""
    return [
        f"{column}.main.aqi",
        *[f"{column}.components.{name}" for name in pollutants],
    ]


def decode(messages: DataFrame, pollutants: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Parse each payload into flat reading columns and a rejection `reason` (null if valid).

    `ts` is the poll time and `measured_ts` is the measurement time reported by the feed. Invalid
    input never raises: a field of the wrong type is null, and a malformed payload is all nulls.
    Parsing is faster with fewer `pollutants`.
    """
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    ts = F.col("message.timestamp")
    reason = (
        F.when(F.zeroifnull(F.length("payload")) == 0, "empty")
        .when(F.isnull("message"), "malformed")
        .when(F.isnull("message.city"), "no_city")
        .when(ts.isNull(), "no_timestamp")
        .when(~ts.between(*_VALID_EPOCH_RANGE), "impossible_timestamp")
    )
    return with_json_object(
        messages, "message", payload_text, message_schema(pollutants)
    ).select(
        *messages.columns,
        "message.city",
        ts.alias("ts"),
        "message.temperature",
        *air_measure_paths("message.air_quality", pollutants),
        F.col("message.air_quality.dt").alias("measured_ts"),
        reason.alias("reason"),
    )


def select_accepted_readings(decoded: DataFrame) -> DataFrame:
    """Return readings from decoded messages that have a city and a valid timestamp."""
    return decoded.filter(F.isnull("reason")).drop("payload", "measured_ts", "reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection reason and raw payload."""
    invalid = decoded.filter(F.isnotnull("reason"))
    return invalid.select("message_id", "received_at", "reason", "payload")


def decode_valid_readings(
    messages: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Decode messages and keep the accepted ones."""
    return select_accepted_readings(decode(messages, pollutants))


def range_partition_by_city(messages: DataFrame) -> DataFrame:
    """Range-partition messages evenly by city, so only skewed cities span several partitions.

    This also works on streams. Sampling the range bounds takes a separate pass, so call this before
    the expensive decoding step. An approximate city match is enough: it only affects partitioning.
    """
    city = F.regexp_extract(
        F.col("payload").cast("string"), r'"city"\s*:\s*"([^"]*)', 1
    )
    return messages.repartitionByRange(city, "message_id")


def flatten_messages(messages: DataFrame, id_column: str = "message_id") -> DataFrame:
    """Return one flat reading per message, valid or not, with message_id aliased to `id_column`."""
    return decode(messages).select(
        F.col("message_id").alias(id_column), *READING_COLUMNS
    )


def encode(readings: DataFrame, key: str) -> DataFrame:
    """Encode flat readings as JSON messages for publishing, keyed by the `key` column."""
    air_quality = F.struct(
        F.struct("aqi").alias("main"), F.struct(*POLLUTANTS).alias("components")
    )
    message = F.struct(
        "city",
        F.col("ts").alias("timestamp"),
        "temperature",
        air_quality.alias("air_quality"),
    )
    payload = F.to_json(message).cast("binary")
    return readings.select(F.col(key).alias("key"), payload.alias("payload"))
