"""Geospatial queries across cities."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import spatial
from airshed.operators.regional_events import regional_events
from airshed.sources.inputs import CITIES, READINGS


def neighbour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean PM2.5 with its three nearest reporting neighbours.

    A high local_excess indicates a local rather than a regional source. It is null if there are no
    neighbours within the 100 km search radius.
    """
    return spatial.compare_with_neighbours(*_load_readings_and_cities(spark, data_dir))


def map_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean PM2.5 onto a 0.25-degree grid.

    Each grid point is the weighted mean of the cities within 50 km, and is omitted if there are
    none. Divide its indexes by four to get its coordinates in degrees.
    """
    return spatial.map_surface(*_load_readings_and_cities(spark, data_dir))


def regional_pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-PM10 days into events by spatial and temporal proximity.

    Returns one row per city and date with a mean pm10 of 50 or more. Rows within 50 km and one day
    are linked, and each connected component is an event, such as a travelling dust storm.
    """
    return regional_events(*_load_readings_and_cities(spark, data_dir))


def _load_readings_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return READINGS.load(spark, data_dir), CITIES.load(spark, data_dir)
