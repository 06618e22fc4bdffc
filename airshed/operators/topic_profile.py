"""Profiling of topic messages: lateness, staleness and payload schema."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.clock import HOUR
from airshed.functions.columns import unpivot_columns
from airshed.functions.strict_json import is_json_object
from airshed.operators.dates import with_reading_date
from airshed.operators.ordering import with_sorted_slices, with_preceding_max

CANDIDATE_WATERMARK_DELAYS = (0, 120, 600, 3600, 7200, 21600, 86400)

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Matches a key, a string value, or digits and separators. A skeleton keeps only the capture groups.
_JSON_VALUE_PATTERN = (
    rf'("{_STRING_CONTENT}")\s*+(:)|("){_STRING_CONTENT}(")|[\d\s+,-]++'
)
# Matches a skeleton token: a key with its stripped value, a string value, or a bracket.
_SKELETON_TOKEN_PATTERN = re.compile(
    rf'("{_STRING_CONTENT}"):(""(?!:)|[{{\[.eEtfn]|)|""|([{{}}\[\]])'
)

# Maps the prefix of a stripped value to its JSON type.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '""': "string",
    **dict.fromkeys("tf", "boolean"),
    "n": "null",
    "": "integer",
    **dict.fromkeys(".eE", "decimal"),
}


def lateness(
    readings: DataFrame, watermark_delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """Count the dropped messages and affected cities for each candidate watermark delay in seconds.

    A message's lag is the maximum event time among earlier arrivals minus its own event time.
    Simultaneous arrivals are ordered by event time, so they never make each other late.
    """
    sort_columns = ("received_at", "ts", "message_id")
    arrivals = with_sorted_slices(readings.select("city", *sort_columns), *sort_columns)
    lag = F.col("newest_before") - F.col("ts")
    per_delay = unpivot_columns(
        "allowed_seconds",
        watermark_delays,
        message_count=lambda _: F.zeroifnull(F.sum("messages")),
        late_count=lambda seconds: F.zeroifnull(F.sum(f"late_{seconds}")),
        late_cities=lambda seconds: F.count_if(F.col(f"late_{seconds}") > 0),
    )
    return (
        with_preceding_max(arrivals, "newest_before", F.col("ts"))
        .groupBy("city")
        .agg(
            F.count("*").alias("messages"),
            *[
                F.count_if(lag > seconds).alias(f"late_{seconds}")
                for seconds in watermark_delays
            ],
        )
        .select(per_delay)
    )


def summarise_staleness(
    decoded_messages: DataFrame, max_age_seconds: int = HOUR
) -> DataFrame:
    """Summarise the age of the air quality feed's measurements per city and poll date.

    When a station goes offline, the feed keeps returning its last measurement. These messages
    arrive on time and look valid, so only the measurement timestamp shows that they are stale.
    """
    age = F.try_subtract("ts", "measured_ts")
    return (
        with_reading_date(decoded_messages.filter(F.isnull("reason") & age.isNotNull()))
        .groupBy("city", "reading_date")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("measured_ts").alias("measurement_count"),
            F.count_if(age > max_age_seconds).alias("stale_count"),
            F.avg(age).alias("mean_age_seconds"),
            F.max(age).alias("max_age_seconds"),
        )
    )


def field_inventory(messages: DataFrame) -> DataFrame:
    """List each payload field path and JSON type with its count and first and last arrival times.

    Payloads are grouped by their skeleton, the JSON text with its values stripped. No built-in
    function traverses arbitrarily nested keys, so a Python UDF parses the few distinct skeletons.
    """
    skeleton = F.when(
        is_json_object("text"),
        F.regexp_replace("text", _JSON_VALUE_PATTERN, "$1$2$3$4"),
    )
    fields_udf = F.udf(skeleton_fields, "array<array<string>>", useArrow=True)
    return (
        messages.withColumn(
            "text", F.try_validate_utf8(F.col("payload").cast("string"))
        )
        .groupBy(skeleton.alias("skeleton"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("field", F.explode(fields_udf("skeleton")))
        .groupBy(
            F.col("field")[0].alias("field_path"), F.col("field")[1].alias("json_type")
        )
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def skeleton_fields(skeleton: str | None) -> list[list[str]]:
    """Return a JSON skeleton's distinct [path, type] pairs. Duplicate keys use the last value."""
    root: dict[str, tuple[str, dict]] = {}
    # One member dict per open object or array. Members inside arrays are not linked to the root.
    stack = [root]
    for key, value, bracket in _SKELETON_TOKEN_PATTERN.findall(skeleton or "", 1):
        children = {}
        if key:
            name = json.loads(key).encode(errors="replace").decode()
            stack[-1][name] = (_JSON_TYPES[value], children)
        if (value or bracket) in ("{", "["):
            stack.append(children)
        elif bracket:
            stack.pop()

    fields, pending = set(), [("", root)]
    while pending:
        prefix, members = pending.pop()
        for name, (json_type, children) in members.items():
            fields.add((prefix + name, json_type))
            pending.append((f"{prefix}{name}.", children))
    return [list(field) for field in fields]
