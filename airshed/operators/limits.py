"""Location, severity and duration of pollution limit violations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import DAY, HOUR, period_start, utc_date
from airshed.functions.columns import unpivot_columns
from airshed.functions.stats import name_of_greatest
from airshed.model import LIMITS, POLLUTANTS, POOR_AQI
from airshed.operators.archive import get_latest_versions
from airshed.operators.lookup import skew_aware_join
from airshed.operators.totals import (
    daily_means,
    daily_series,
    hourly_means,
    hourly_totals,
    mean_from_totals,
    placed,
    sliding_totals,
)

# 2^14 HyperLogLog registers keep the standard error of a distinct count below one percent.
_SKETCH_BITS = 14


def find_violations(
    readings: DataFrame, limits: dict[str, float] = LIMITS
) -> DataFrame:
    """Return each city, 24-hour window and measure whose mean is at or above the limit."""
    per_measure = unpivot_columns(
        "measure",
        limits,
        mean_value=mean_from_totals,
        threshold=lambda name: F.lit(float(limits[name])),
        value_count=lambda name: F.col(f"count_{name}"),
    )
    return (
        sliding_totals(hourly_totals(readings, list(limits)))
        .select("city", "window_start", per_measure)
        .filter(F.col("mean_value") >= F.col("threshold"))
    )


def merge_into_episodes(violating_windows: DataFrame) -> DataFrame:
    """Merge violations whose windows start one hour apart into episodes."""
    window_spec = Window.partitionBy("city", "measure").orderBy("window_start")
    # Gaps and islands: window_start - row_number * HOUR is constant across consecutive windows.
    episode_key = (
        F.col("window_start") - F.row_number().over(window_spec).cast("bigint") * HOUR
    )
    return (
        violating_windows.withColumn("episode", episode_key)
        .groupBy("city", "measure", "episode")
        .agg(
            F.min("window_start").alias("first_window_start"),
            F.max("window_start").alias("last_window_start"),
            F.count("*").alias("window_count"),
            F.max("mean_value").alias("peak_mean"),
        )
        .drop("episode")
    )


def summarise_compliance(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return days measured, days in breach and the worst day per city and daily-mean rule."""
    worst_day_sort_key = F.struct(-F.col("mean_value"), "reading_date")
    return (
        skew_aware_join(
            daily_series(readings, "pollutant", POLLUTANTS), rules, ["pollutant"]
        )
        .groupBy("city", "rule_id", "scheme", "pollutant")
        .agg(
            F.count("*").alias("days_measured"),
            F.count_if(F.col("mean_value") >= F.col("threshold")).alias("days_over"),
            F.max("mean_value").alias("worst_mean"),
            F.min(worst_day_sort_key)["reading_date"].alias("worst_date"),
        )
    )


def find_breaches(daily: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rules breached by each row of a daily pollutant series."""
    return (
        skew_aware_join(daily, rules, ["pollutant"])
        .filter(F.col("mean_value") >= F.col("threshold"))
        .select(
            "city", "reading_date", "rule_id", "pollutant", "mean_value", "value_count"
        )
    )


def main_pollutant_by_limit(
    readings: DataFrame, limits: dict[str, float] = LIMITS
) -> DataFrame:
    """Return the pollutant with the highest ratio of daily mean to limit per city and date."""
    ratios = {name: F.col(name) / limits[name] for name in POLLUTANTS}
    exceedance_count = sum(
        F.when(F.col(name) >= limits[name], 1).otherwise(0) for name in POLLUTANTS
    )
    return (
        daily_means(readings, POLLUTANTS)
        .select(
            "city",
            "reading_date",
            name_of_greatest(ratios).alias("main_pollutant"),
            F.greatest(*ratios.values()).alias("limit_ratio"),
            exceedance_count.alias("pollutants_over"),
        )
        .filter(F.isnotnull("limit_ratio"))
    )


def worst_cities(readings: DataFrame, cities: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` entries of `cities` by highest daily mean, per date and pollutant.

    Each task keeps its local top N before the shuffle, so no task ranks all cities.
    """
    rank_window = Window.partitionBy("reading_date", "pollutant").orderBy(
        F.desc("mean_value"), "city"
    )
    return (
        daily_series(readings, "pollutant", POLLUTANTS)
        .join(cities.select("city"), "city")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "reading_date", "pollutant", "place", "city", "mean_value", "value_count"
        )
    )


def ozone_daily_peak(
    readings: DataFrame, span_hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Return the peak rolling mean of hourly ozone per city and date of the window's last hour."""
    hourly_ozone = hourly_means(readings.filter(F.isnotnull("o3")), ["o3"]).withColumn(
        "hours", F.lit(1)
    )
    last_hour = F.col("window_start") + (span_hours - 1) * HOUR
    return (
        sliding_totals(hourly_ozone, span_hours)
        .filter(F.col("hours") >= min_hours)
        .groupBy("city", utc_date(last_hour).alias("reading_date"))
        .agg(
            F.count("*").cast("int").alias("valid_spans"),
            F.max(F.col("o3") / F.col("hours")).alias("peak_o3"),
        )
    )


def poor_air_duration(readings: DataFrame, max_hold_seconds: int = HOUR) -> DataFrame:
    """Compute seconds covered, seconds of poor air and time-weighted AQI per city and date.

    A reading is valid until the next one, up to `max_hold_seconds`. It is exploded to every day it
    can overlap, so each city-day is computed independently from at most one reading per second.
    """
    ts, day_start = F.col("ts"), F.col("day_start")
    overlapping_days = F.sequence(
        period_start(ts, DAY), period_start(ts + max_hold_seconds - 1, DAY), F.lit(DAY)
    )
    next_ts = F.lead("ts").over(Window.partitionBy("city", "day_start").orderBy("ts"))
    duration_seconds = F.least(
        next_ts, ts + max_hold_seconds, day_start + DAY
    ) - F.greatest(ts, day_start)
    poor_air_seconds = F.when(F.col("aqi") >= POOR_AQI, F.col("held")).otherwise(0)
    return (
        get_latest_versions(readings.filter(F.isnotnull("aqi")), ["aqi"])
        .withColumn("day_start", F.explode(overlapping_days))
        .withColumn("held", duration_seconds)
        .filter(F.col("held") > 0)
        .groupBy("city", "day_start")
        .agg(
            utc_date("day_start").alias("reading_date"),
            F.sum("held").alias("covered_seconds"),
            F.sum(poor_air_seconds).alias("high_seconds"),
            (F.sum(F.col("held") * F.col("aqi")) / F.sum("held")).alias("weighted_aqi"),
        )
        .drop("day_start")
    )


def cities_over_limit(
    readings: DataFrame, limits: dict[str, float] = LIMITS
) -> DataFrame:
    """Estimate the number of cities at or above each limit, per date and trailing 7-day window.

    Each task shuffles only one small HLL sketch per date and pollutant. Weekly counts union them.
    """

    def build_sketch(name: str) -> Column:
        violating_city_hash = F.when(F.col(name) >= limits[name], F.xxhash64("city"))
        return F.hll_sketch_agg(violating_city_hash, _SKETCH_BITS).alias(name)

    is_same_day = F.col("days_later") == 0
    return (
        placed(readings)
        .groupBy(utc_date("ts").alias("seen_on"))
        .agg(*[build_sketch(name) for name in POLLUTANTS])
        .unpivot("seen_on", list(POLLUTANTS), "pollutant", "sketch")
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("seen_on", "days_later").alias("reading_date"), "pollutant")
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "cities_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cities_week"),
        )
        .filter(F.isnotnull("cities_day"))
    )
