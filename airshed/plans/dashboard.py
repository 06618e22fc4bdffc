"""Queries that serve the dashboard from the statistics table."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import dashboard, retention
from airshed.model import POLLUTANTS
from airshed.operators import serving
from airshed.sources.inputs import CITIES, CITY_STATS
from airshed.sources.store import Store


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three serving tables and return one overview row per city.

    Each row contains the city's latest AQI, coordinates, temperature series length and pollutant
    means. Statistics rows with a null city or timestamp are excluded.
    """
    store = Store.scratch(spark)
    dashboard.refresh(
        CITY_STATS.load(spark, data_dir), CITIES.load(spark, data_dir), store
    )
    mean_columns = [f"{name}_mean" for name in POLLUTANTS]
    return dashboard.build_overview(store).select(
        "city", "lat", "lon", "stored_at", "aqi_mean", "series_points", *mean_columns
    )


def stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full statistics history, numbered from newest to oldest.

    All rows and values are preserved. Null timestamps sort first and ties are broken by descending
    stat_id, so row_no can be used for pagination.
    """
    return serving.history(CITY_STATS.load(spark, data_dir))


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's full temperature time series.

    point_no is ordered by timestamp, then stat_id. Null temperatures are kept as gaps in the chart.
    """
    return serving.temperature_series(CITY_STATS.load(spark, data_dir))


def temperature_series_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's temperature series to at most four points per hour.

    Keeping each hour's first, last, minimum and maximum points preserves the shape of the chart
    at a fraction of the size.
    """
    return serving.downsample_temperature_series(CITY_STATS.load(spark, data_dir))


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest statistics row and its age.

    age_seconds is relative to the latest row across all cities, not wall-clock time, so reruns are
    deterministic. Missing values are not forward-filled from older rows.
    """
    return serving.latest_per_city(CITY_STATS.load(spark, data_dir))


def city_geo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the statistics rows to their coordinates in the cities table.

    Names must match exactly. Unmatched rows are kept with null coordinates; `city_name_resolution`
    shows which of them are spelling variants.
    """
    return serving.map_markers(
        CITY_STATS.load(spark, data_dir), CITIES.load(spark, data_dir)
    )


def pollutant_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's pollutant means with their positions in a two-by-three chart grid.

    Always returns six rows per city. NaN is treated as missing; a bar with no values has a null mean.
    """
    return serving.pollutant_panel(
        serving.city_summaries(CITY_STATS.load(spark, data_dir))
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 50 statistics rows per city.

    Charts can load this instead of the full table. weight is the number of source rows that each
    sampled row represents. Sampling is deterministic for a given table.
    """
    return serving.weighted_sample(CITY_STATS.load(spark, data_dir))


def stats_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics table with rows older than a day downsampled to hourly summaries.

    tier is raw or hourly. Each city's latest row stays raw, and every mean is stored with its value
    count, so the map and weighted means are unaffected.
    """
    store = Store.scratch(spark)
    retention.load_statistics(CITY_STATS.load(spark, data_dir), store)
    retention.downsample_old_rows(store)
    return store.read(retention.RETAINED_STATS).drop("stored_date")
