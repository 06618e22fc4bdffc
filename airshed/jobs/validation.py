"""Publish the validated daily report along with the cleaned and rejected readings."""

from pyspark.sql import DataFrame

from airshed.model import LIMITS, READING_KEY
from airshed.operators import validation
from airshed.operators.dates import with_reading_date
from airshed.sources.inputs import READINGS
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store

VALIDATED_READINGS = TableSpec(
    "validated_readings",
    {**READINGS.columns, "reading_date": "date"},
    key=READING_KEY,
    date_column="reading_date",
)

INVALID_READINGS = TableSpec(
    "invalid_readings",
    {**READINGS.columns, "reason": "string", "copies": "bigint"},
    key=("reading_id", "reason"),
)

DAILY_REPORT = TableSpec(
    "daily_report",
    {
        "city": "string",
        "reading_date": "date",
        "pollutant": "string",
        "value_count": "bigint",
        "hours_covered": "int",
        "daily_mean": "double",
        "verdict": "string",
    },
    key=("city", "reading_date", "pollutant"),
    date_column="reading_date",
    served=True,
)


def publish_daily_report(
    readings: DataFrame,
    cities: DataFrame,
    store: Store,
    limits: dict[str, float] = LIMITS,
) -> None:
    """Rebuild the invalid readings, validated readings and daily report tables from the archive."""
    validation_results = validation.validate_readings(readings, cities)
    store.table(INVALID_READINGS).replace(
        validation.build_exclusion_report(validation_results)
    )
    store.table(VALIDATED_READINGS).replace(
        with_reading_date(validation.clean_readings(validation_results))
    )
    report = validation.daily_report(store.read(VALIDATED_READINGS), limits)
    store.table(DAILY_REPORT).replace(report)
