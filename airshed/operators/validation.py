"""Archive validation and cleaning for official reporting, with a reason for every exclusion."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, period_start, utc_date
from airshed.functions.columns import unpivot_columns
from airshed.model import LIMITS, POLLUTANTS
from airshed.operators.lookup import skew_aware_join
from airshed.operators.partitioning import split_skewed_groups
from airshed.operators.quality import resolve_city_names
from airshed.operators.totals import hourly_totals, mean_from_totals
from airshed.session import written

MIN_HOURS = 18

# A city whose carbon monoxide is mostly below this reports it in mg/m³.
CO_MILLIGRAM_THRESHOLD = 25

# Several times the normal polling volume. Larger city-days are deduplicated before sorting.
SKEWED_DAY_ROWS = 5_000

_CITY_DAY_KEY = ["listed_city", "day_start"]


def validate_readings(
    readings: DataFrame, cities: DataFrame, max_day_rows: int = SKEWED_DAY_ROWS
) -> DataFrame:
    """Deduplicate readings and add copies, listed_city and an exclusion reason (null if valid).

    The reasons are unknown_city, no_time, superseded (by a higher id for the city and timestamp)
    and stuck (all pollutants equal those of the city's previous current reading). The result is
    materialised, so it is cheap to read more than once.
    """
    df = _with_listed_city(readings, cities).withColumn(
        "day_start", period_start("ts", DAY)
    )
    missing_key_reason = F.when(F.isnull("listed_city"), "unknown_city").when(
        F.isnull("ts"), "no_time"
    )
    intraday_df = written(
        _validate_within_days(df.filter(missing_key_reason.isNull()), max_day_rows)
    )
    parts = [
        intraday_df.filter(~F.col("opens_day")),
        written(_validate_day_boundaries(intraday_df)),
        written(
            _count_duplicates(df.filter(missing_key_reason.isNotNull())).withColumn(
                "reason", missing_key_reason
            )
        ),
    ]
    columns = [*readings.columns, "copies", "listed_city", "reason"]
    return reduce(DataFrame.union, [part.select(columns) for part in parts])


def build_exclusion_report(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected reading, per valid reading with duplicates and per negative value."""
    is_valid = F.isnull("reason")
    copies = F.col("copies")
    findings = F.array(
        "reason",
        F.when(is_valid & (copies > 1), "repeated"),
        *[
            F.when(is_valid & (F.col(name) < 0), f"negative_{name}")
            for name in POLLUTANTS
        ],
    )
    excluded_count = (
        F.when(~is_valid, copies)
        .when(F.col("finding") == "repeated", copies - 1)
        .otherwise(1)
    )
    return (
        validated_df.withColumn("finding", F.explode(F.array_compact(findings)))
        .withColumns({"copies": excluded_count, "reason": F.col("finding")})
        .drop("finding", "listed_city")
    )


def clean_readings(validated_df: DataFrame) -> DataFrame:
    """Return valid readings with canonical city names, negative pollutants nulled and co in µg/m³."""
    valid_df = validated_df.filter(F.isnull("reason")).withColumns(
        {
            "city": F.col("listed_city"),
            **{name: F.when(F.col(name) >= 0, F.col(name)) for name in POLLUTANTS},
        }
    )
    co = F.col("co")
    is_in_milligrams = 2 * F.count_if(co < CO_MILLIGRAM_THRESHOLD) > F.count("*")
    units = (
        valid_df.filter(co > 0)
        .groupBy("city")
        .agg(is_in_milligrams.alias("in_milligrams"))
    )
    return (
        skew_aware_join(
            valid_df, written(units.filter("in_milligrams")), ["city"], "left"
        )
        .withColumn("co", F.when(F.col("in_milligrams"), co * 1000).otherwise(co))
        .drop("in_milligrams", "listed_city", "copies", "reason")
    )


def daily_report(
    readings: DataFrame, limits: dict[str, float] = LIMITS, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Return the mean of hourly means and a verdict for each city, date and pollutant with values.

    Days covering fewer than `min_hours` clock hours are incomplete; others are over or within limit.
    """
    per_pollutant = unpivot_columns(
        "pollutant",
        POLLUTANTS,
        value_count=lambda name: F.sum(f"count_{name}"),
        hours_covered=lambda name: F.count(f"sum_{name}").cast("int"),
        daily_mean=lambda name: F.avg(mean_from_totals(name)),
        limit=lambda name: F.lit(float(limits[name])),
    )
    verdict = (
        F.when(F.col("hours_covered") < min_hours, "incomplete")
        .when(F.col("daily_mean") >= F.col("limit"), "over")
        .otherwise("within")
    )
    return (
        hourly_totals(readings, POLLUTANTS)
        .groupBy("city", utc_date("hour_start").alias("reading_date"))
        .agg(per_pollutant)
        .filter(F.col("value_count") > 0)
        .withColumn("verdict", verdict)
        .drop("limit")
    )


def _with_listed_city(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the canonical city name. Exact matches are omitted from the lookup to keep it small."""
    city_lookup = (
        resolve_city_names(readings, cities)
        .filter(F.col("match_kind") != "exact")
        .select("raw_city", "city", "match_kind")
        .toDF("city", "match", "match_kind")
    )
    canonical_city = F.when(F.isnull("match_kind"), F.col("city")).otherwise(
        F.col("match")
    )
    joined_df = skew_aware_join(readings, written(city_lookup), ["city"], "left")
    return joined_df.select(*readings.columns, canonical_city.alias("listed_city"))


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def _deduplicate_skewed_days(skewed_df: DataFrame) -> DataFrame:
    """Deduplicate and salt superseded versions via `aside`, leaving at most one row per second."""
    reading_key = ["listed_city", "ts"]
    latest_ids = skewed_df.groupBy(reading_key).agg(
        F.max("reading_id").alias("reading_id")
    )
    return (
        _count_duplicates(skewed_df)
        .join(
            latest_ids.withColumn("is_newest", F.lit(True)),
            [*reading_key, "reading_id"],
            "left",
        )
        .withColumn("aside", F.when(F.isnull("is_newest"), F.col("reading_id")))
        .drop("is_newest")
    )


def _validate_within_days(df: DataFrame, max_day_rows: int) -> DataFrame:
    """Add copies, reason, opens_day and closes_day using a single sort per city-day."""
    non_skewed_df, skewed_df = split_skewed_groups(df, max_day_rows, _CITY_DAY_KEY)
    counted_df = non_skewed_df.withColumns(
        {"copies": F.lit(1), "aside": F.lit(None).cast("bigint")}
    )
    if skewed_df is not None:
        counted_df = counted_df.unionByName(_deduplicate_skewed_days(skewed_df))

    tiebreakers = [
        name for name in df.columns if name not in (*_CITY_DAY_KEY, "ts", "reading_id")
    ]
    day_window = Window.partitionBy(*_CITY_DAY_KEY, "aside").orderBy(
        "ts", F.desc("reading_id"), *tiebreakers
    )
    duplicates_window = day_window.rangeBetween(Window.currentRow, Window.currentRow)
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ts = F.col("ts")
    is_current = F.col("is_current")
    values = F.struct(*POLLUTANTS)
    version_columns = {
        "copies": F.sum("copies").over(duplicates_window),
        "is_first_copy": F.rank().over(day_window) == F.row_number().over(day_window),
        "is_current": F.isnull("aside") & ~ts.eqNullSafe(F.lag(ts).over(day_window)),
        "last_ts": F.max(ts).over(full_day_window),
    }
    reason = F.when(~is_current, "superseded").when(
        values.eqNullSafe(F.col("before")), "stuck"
    )
    return (
        counted_df.withColumns(version_columns)
        .filter("is_first_copy")
        .withColumn(
            "before",
            F.last(F.when(is_current, values), ignorenulls=True).over(preceding_window),
        )
        .select(
            *df.columns,
            "copies",
            reason.alias("reason"),
            (is_current & F.isnull("before")).alias("opens_day"),
            (is_current & (ts == F.col("last_ts"))).alias("closes_day"),
        )
    )


def _validate_day_boundaries(intraday_df: DataFrame) -> DataFrame:
    """Return each day's first current reading, marked stuck if it repeats the city's previous one."""
    values = F.struct(*POLLUTANTS)
    previous_values = F.lag(values).over(
        Window.partitionBy("listed_city").orderBy("ts")
    )
    return (
        intraday_df.filter(F.col("opens_day") | F.col("closes_day"))
        .withColumn("reason", F.when(values.eqNullSafe(previous_values), "stuck"))
        .filter("opens_day")
    )
