"""Dashboard datasets derived from the statistics table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import HOUR, period_start
from airshed.functions.columns import unpivot_columns
from airshed.functions.stats import nan_to_null
from airshed.model import DASHBOARD_VALUES, POLLUTANTS
from airshed.operators.lookup import skew_aware_join
from airshed.operators.ordering import with_sorted_slices, last_per_key, with_row_number
from airshed.operators.statistics import main_pollutant
from airshed.operators.totals import mean_from_totals, named, total_aggregates

PANEL_COLUMNS = 3

_TIME_ORDER = ("stored_at", "stat_id")
_POINT_COLUMNS = ("city", "point_no", "stat_id", "stored_at", "temperature_mean")


def filter_chartable(stats: DataFrame) -> DataFrame:
    """Keep rows that have a city and a timestamp, replacing NaN values with null."""
    return _replace_nan_with_null(named(stats).filter(F.isnotnull("stored_at")))


def history(stats: DataFrame) -> DataFrame:
    """Number all rows from newest to oldest, with null timestamps first."""
    sliced_df = with_sorted_slices(
        stats, F.desc_nulls_first("stored_at"), F.desc("stat_id")
    )
    return with_row_number(sliced_df, "row_no").select("row_no", *stats.columns)


def temperature_series(stats: DataFrame) -> DataFrame:
    """Number each city's points chronologically. Null values are kept as gaps in the chart."""
    points = filter_chartable(stats).select("city", *_TIME_ORDER, "temperature_mean")
    sliced_df = with_sorted_slices(points, "city", *_TIME_ORDER)
    return with_row_number(sliced_df, "point_no", per=["city"]).select(*_POINT_COLUMNS)


def temperature_points(stats: DataFrame) -> DataFrame:
    """Return the chart points with a non-null temperature."""
    points = filter_chartable(stats).select("city", *_TIME_ORDER, "temperature_mean")
    return points.filter(F.isnotnull("temperature_mean"))


def downsample_temperature_series(stats: DataFrame) -> DataFrame:
    """Keep the first, last, min and max point per city and hour, preserving the chart's shape."""
    point = F.struct(*_TIME_ORDER, "temperature_mean")
    temperature = F.col("temperature_mean")
    extreme_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(temperature, *_TIME_ORDER)),
        F.min_by(point, F.struct(-temperature, *_TIME_ORDER)),
    )
    point_no = F.row_number().over(Window.partitionBy("city").orderBy(*_TIME_ORDER))
    return (
        temperature_points(stats)
        .groupBy(
            "city", period_start(F.unix_seconds("stored_at"), HOUR).alias("hour_start")
        )
        .agg(F.array_distinct(extreme_points).alias("kept"))
        .select("city", F.inline("kept"))
        .withColumn("point_no", point_no.cast("bigint"))
        .select(*_POINT_COLUMNS)
    )


def latest_per_city(stats: DataFrame) -> DataFrame:
    """Return each city's latest row and its lag in whole seconds behind the latest row overall."""
    chartable_df = filter_chartable(stats)
    max_stored_at = chartable_df.agg(F.max("stored_at")).scalar()
    age_micros = F.unix_micros(max_stored_at) - F.unix_micros("stored_at")
    return last_per_key(chartable_df, ["city"], _TIME_ORDER).select(
        "city",
        "stat_id",
        "stored_at",
        *DASHBOARD_VALUES,
        F.floor(age_micros / 1_000_000).alias("age_seconds"),
    )


def with_coordinates(per_city_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Join lat and lon onto one row per city by exact name. Unmatched cities get nulls."""
    return per_city_df.join(cities, "city", "left").select(
        *per_city_df.columns, "lat", "lon"
    )


def map_markers(stats: DataFrame, cities: DataFrame) -> DataFrame:
    """Return every row's AQI and coordinates. Unmatched cities get null coordinates."""
    markers = _replace_nan_with_null(stats).select(
        "stat_id", "city", "stored_at", "aqi_mean"
    )
    return skew_aware_join(markers, cities, ["city"], "left").select(
        *markers.columns, "lat", "lon"
    )


def city_summaries(stats: DataFrame) -> DataFrame:
    """Aggregate each city's latest row and pollutant totals for the map and pollutant panel."""
    latest_row = F.max(F.struct(*_TIME_ORDER, *DASHBOARD_VALUES)).alias("newest")
    cleaned_df = _replace_nan_with_null(named(stats)).withColumns(
        {n: F.col(f"{n}_mean") for n in POLLUTANTS}
    )
    return cleaned_df.groupBy("city").agg(latest_row, *total_aggregates(POLLUTANTS))


def city_map(summaries: DataFrame, cities: DataFrame) -> DataFrame:
    """Build one marker per city with its latest row, that row's main pollutant and a row count."""
    markers = summaries.select(
        "city", F.col("reading_count").alias("row_count"), "newest.*"
    )
    return with_coordinates(
        markers.withColumn("main_pollutant", main_pollutant()), cities
    )


def pollutant_panel(summaries: DataFrame) -> DataFrame:
    """Return the mean per city and pollutant, with the pollutant's bar chart grid position."""
    positions = {
        name: divmod(index, PANEL_COLUMNS) for index, name in enumerate(POLLUTANTS)
    }
    bars = unpivot_columns(
        "pollutant",
        POLLUTANTS,
        panel_row=lambda name: F.lit(positions[name][0] + 1),
        panel_col=lambda name: F.lit(positions[name][1] + 1),
        value_count=lambda name: F.col(f"count_{name}"),
        mean_value=mean_from_totals,
    )
    return summaries.select("city", bars)


def weighted_sample(
    stats: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows per city, each weighted by the rows it represents.

    Rows with the lowest ID hashes are selected, so the sample is independent of row order and no
    task shuffles more than `sample_size` rows per city.
    """
    cleaned_df = _replace_nan_with_null(named(stats))
    city_window = Window.partitionBy("city")
    hash_rank = F.row_number().over(
        city_window.orderBy(F.xxhash64("stat_id", F.lit(seed)), "stat_id")
    )
    weight = F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    return (
        cleaned_df.withColumn("draw", hash_rank)
        .filter(F.col("draw") <= sample_size)
        .withColumn("sample_no", F.row_number().over(city_window.orderBy("stat_id")))
        .select(
            "city", "sample_no", "stat_id", "stored_at", "aqi_mean", "temperature_mean"
        )
        .join(cleaned_df.groupBy("city").agg(weight), "city")
    )


def _replace_nan_with_null(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: nan_to_null(name) for name in DASHBOARD_VALUES})
