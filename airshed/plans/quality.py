"""Data quality queries that check completeness and plausibility."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import validation
from airshed.operators import drift, quality, units
from airshed.operators.messages import decode_valid_readings
from airshed.sources.inputs import CITIES, CITY_STATS, READINGS, TOPIC_MESSAGES
from airshed.sources.store import Store


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, out-of-range and valid values per city and measure.

    The four counts sum to the city's row count. Ranges are defined in `model.PLAUSIBLE_RANGES`, and
    valid_mean excludes out-of-range values.
    """
    return quality.value_quality_report(READINGS.load(spark, data_dir))


def harmonised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert values reported in Kelvin, mg/m^3 or the 0-500 AQI scale to the standard units.

    Use this as input to other analyses when comparing cities whose collectors use different units.
    No rows are dropped, and the `converted` column lists the measures that were changed.
    """
    return units.harmonise_units(READINGS.load(spark, data_dir))


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily monitoring coverage for each city in the cities table.

    Cities and days with no readings are zero-filled; aggregating the readings alone would omit
    them. Duplicate polls are counted once.
    """
    return quality.coverage(
        READINGS.load(spark, data_dir), CITIES.load(spark, data_dir)
    )


def city_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw city name in the readings to its canonical name in the cities table.

    match_kind is exact, loose (one match ignoring case, accents and surrounding spaces), ambiguous
    (several such matches) or unknown. city is null for ambiguous and unknown names.
    """
    return quality.resolve_city_names(
        READINGS.load(spark, data_dir), CITIES.load(spark, data_dir)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than two hours, including ongoing ones.

    A gap is the interval between a city's consecutive readings. An ongoing gap is measured up to
    the latest reading across all cities.
    """
    return quality.reporting_gaps(READINGS.load(spark, data_dir))


def stuck_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city's feed kept returning the same pollutant values.

    Real measurements fluctuate, so six or more consecutive identical readings are treated as a
    fault. Only the latest version of each reading is compared.
    """
    return quality.find_stuck_runs(READINGS.load(spark, data_dir))


def stats_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the statistics table with the archive to detect lost or duplicated messages.

    Per city and date, surplus is stored rows minus archived polls. Dates with matching counts are
    omitted.
    """
    return quality.delivery_audit(
        READINGS.load(spark, data_dir), CITY_STATS.load(spark, data_dir)
    )


def validated_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pollutant means from the cleaned archive, and check them against the limits.

    City names are normalised, and CO is converted for cities that report it in milligrams.
    Superseded versions, duplicates, stuck readings and negative values are quarantined. A day needs
    at least 18 hours of data to be checked against a limit.
    """
    store = Store.scratch(spark)
    readings = READINGS.load(spark, data_dir)
    validation.publish_daily_report(readings, CITIES.load(spark, data_dir), store)
    return store.read(validation.DAILY_REPORT)


def live_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution drift between live and archived readings, per city and measure.

    drift is the Kolmogorov-Smirnov statistic: the maximum distance between the two empirical CDFs,
    from 0 to 1. High drift means that baselines and models fitted on the archive no longer apply.
    """
    live_readings = decode_valid_readings(TOPIC_MESSAGES.load(spark, data_dir))
    return drift.distribution_drift(READINGS.load(spark, data_dir), live_readings)
