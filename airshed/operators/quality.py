"""Data quality checks for the completeness and validity of collected readings."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, hour_of_day, period_start, utc_date
from airshed.functions.columns import unpivot_columns
from airshed.model import MEASURES, OUTAGE_SECONDS, PLAUSIBLE_RANGES, POLLUTANTS
from airshed.operators.archive import get_latest_versions
from airshed.operators.dates import collect_distinct_dates, filter_by_dates
from airshed.operators.totals import named, placed, sum_aggregates


def value_quality_report(readings: DataFrame) -> DataFrame:
    """Count null, too-low, too-high and valid values per city and measure, with the valid mean."""

    def null_if_invalid(name: str) -> Column:
        return F.when(F.col(name).between(*PLAUSIBLE_RANGES[name]), F.col(name))

    def build_metrics(name: str) -> Column:
        low, high = PLAUSIBLE_RANGES[name]
        return F.struct(
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.col(name) < low).alias("low_count"),
            F.count_if(F.col(name) > high).alias("high_count"),
            F.count(null_if_invalid(name)).alias("valid_count"),
            F.avg(null_if_invalid(name)).alias("valid_mean"),
        )

    return (
        named(readings)
        .groupBy("city")
        .agg(*[build_metrics(name).alias(name) for name in MEASURES])
        .select("city", unpivot_columns("measure", MEASURES, findings=F.col))
        .select("city", "measure", "findings.*")
    )


def coverage(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Count distinct polls and hours covered per listed city, for every date with any reading."""
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day("ts"))
    daily_counts = (
        placed(readings)
        .select("city", "ts")
        .distinct()
        .groupBy("city", utc_date("ts").alias("reading_date"))
        .agg(
            F.count("*").alias("poll_count"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours_covered"),
        )
    )
    dates = readings.select(utc_date("ts").alias("reading_date")).distinct()
    date_spine = dates.agg(F.collect_list("reading_date")).scalar()
    return (
        cities.select("city", date_spine.alias("calendar"))
        .select("city", F.explode("calendar").alias("reading_date"))
        .join(daily_counts, ["city", "reading_date"], "left")
        .fillna(0, ["poll_count", "hours_covered"])
    )


def resolve_city_names(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Match raw names to `cities` exactly, or else ignoring case, accents and surrounding spaces."""
    normalize_udf = F.pandas_udf(loose_names, "string")
    city_struct = F.struct("city", "lat", "lon")
    exact_lookup = cities.select(
        F.col("city").alias("raw_city"), city_struct.alias("exact")
    )
    normalized_lookup = (
        cities.withColumn("loose_name", normalize_udf("city"))
        .groupBy("loose_name")
        .agg(F.count("*").alias("alike_count"), F.min(city_struct).alias("alike"))
    )
    match_kind = (
        F.when(F.isnotnull("exact"), "exact")
        .when(F.col("alike_count") == 1, "loose")
        .when(F.col("alike_count") > 1, "ambiguous")
        .otherwise("unknown")
    )
    match = F.coalesce("exact", F.when(F.col("alike_count") == 1, F.col("alike")))
    return (
        named(readings)
        .groupBy(F.col("city").alias("raw_city"))
        .agg(F.count("*").alias("reading_count"))
        .join(exact_lookup, "raw_city", "left")
        .withColumn("loose_name", normalize_udf("raw_city"))
        .join(normalized_lookup, "loose_name", "left")
        .withColumns({"match_kind": match_kind, "match": match})
        .select("raw_city", "reading_count", "match_kind", "match.*")
    )


def loose_names(names: pd.Series) -> pd.Series:
    """Strip accents, lowercase and trim names in Python, as Spark has no Unicode decomposition."""

    def normalize_name(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        base_chars = (
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return "".join(base_chars).lower().strip(" ")

    return names.map(normalize_name, na_action="ignore")


def reporting_gaps(readings: DataFrame, max_gap: int = OUTAGE_SECONDS) -> DataFrame:
    """Find gaps longer than `max_gap` seconds in each city's readings.

    Includes gaps still ongoing at the latest reading across all cities. No such gap fits inside a
    time bucket of `max_gap` seconds, so only each bucket's first and last timestamps are needed.
    """
    valid_df = placed(readings)
    resumed_ts = F.lead("first_ts").over(Window.partitionBy("city").orderBy("first_ts"))
    gap_end = F.coalesce("resumed", valid_df.agg(F.max("ts")).scalar())
    return (
        valid_df.groupBy("city", period_start("ts", max_gap).alias("period"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("gap_start"))
        .withColumn("resumed", resumed_ts)
        .withColumn("gap_end", gap_end)
        .withColumn("gap_seconds", F.col("gap_end") - F.col("gap_start"))
        .where(F.col("gap_seconds") > max_gap)
        .select(
            "city",
            "gap_start",
            "gap_end",
            "gap_seconds",
            F.isnull("resumed").alias("ongoing"),
        )
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find each city's runs of consecutive readings with identical values for all six pollutants.

    Runs are first detected within each day. Only those that reach `min_readings`, plus each day's
    first and last run, are then merged across days.
    """
    pollutant_readings = readings.where(F.coalesce(*POLLUTANTS).isNotNull())
    day_window = Window.partitionBy("city", "day_start").orderBy("ts")
    daily_runs = (
        get_latest_versions(pollutant_readings, POLLUTANTS)
        .select(
            "city",
            "ts",
            period_start("ts", DAY).alias("day_start"),
            F.struct(*POLLUTANTS).alias("values"),
        )
        .withColumns(
            {
                "before": F.lag("values").over(day_window),
                "next_ts": F.lead("ts").over(day_window),
            }
        )
        .withColumn(
            "piece",
            F.count_if(~F.col("values").eqNullSafe(F.col("before"))).over(day_window),
        )
        .groupBy("city", "day_start", "piece", "values")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("reading_count"),
            F.bool_or(F.isnull("before")).alias("opens_day"),
            F.bool_or(F.isnull("next_ts")).alias("closes_day"),
        )
    )
    is_long_run = F.col("reading_count") >= min_readings
    city_window = Window.partitionBy("city").orderBy("first_ts")
    continues_run = F.col("opens_day") & F.col("values").eqNullSafe(
        F.lag("values").over(city_window)
    )
    return (
        daily_runs.where(is_long_run | F.col("opens_day") | F.col("closes_day"))
        .withColumn("starts_run", ~continues_run)
        .withColumn("run", F.count_if("starts_run").over(city_window))
        .groupBy("city", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("reading_count").alias("reading_count"),
        )
        .where(is_long_run)
        .drop("run")
    )


def delivery_audit(readings: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the cities and dates whose statistics row count differs from the archived poll count.

    Only dates present in the statistics table are audited, and only their readings are scanned.
    """
    stored_rows = (
        named(stats)
        .where(F.isnotnull("stored_at"))
        .select("city", utc_date(F.unix_seconds("stored_at")).alias("audit_date"))
        .withColumns({"archived_polls": F.lit(0), "stored_rows": F.lit(1)})
    )
    archived_polls = (
        filter_by_dates(
            placed(readings), collect_distinct_dates(stored_rows, "audit_date")
        )
        .select("city", "ts")
        .distinct()
        .select("city", utc_date("ts").alias("audit_date"))
        .withColumns({"archived_polls": F.lit(1), "stored_rows": F.lit(0)})
    )
    return (
        stored_rows.unionByName(archived_polls)
        .groupBy("city", "audit_date")
        .agg(*sum_aggregates(["archived_polls", "stored_rows"]))
        .withColumn("surplus", F.col("stored_rows") - F.col("archived_polls"))
        .where(F.col("surplus") != 0)
    )
