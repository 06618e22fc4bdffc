"""Serving tables for the dashboard's map, temperature chart and pollutant panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.model import POLLUTANTS
from airshed.operators import serving
from airshed.session import cached
from airshed.sources.layout import TableSpec
from airshed.sources.store import Store

CITY_MAP = TableSpec(
    "city_map",
    {
        "city": "string",
        "lat": "double",
        "lon": "double",
        "stored_at": "timestamp",
        "aqi_mean": "double",
        "temperature_mean": "double",
        "main_pollutant": "string",
        "row_count": "bigint",
    },
    key=("city",),
    served=True,
)

TEMPERATURE_SERIES = TableSpec(
    "temperature_series",
    {
        "city": "string",
        "stat_id": "bigint",
        "stored_at": "timestamp",
        "temperature_mean": "double",
    },
    key=("stat_id",),
    served=True,
)

POLLUTANT_PANEL = TableSpec(
    "pollutant_panel",
    {
        "city": "string",
        "pollutant": "string",
        "panel_row": "int",
        "panel_col": "int",
        "value_count": "bigint",
        "mean_value": "double",
    },
    key=("city", "pollutant"),
    served=True,
)


def refresh(stats: DataFrame, cities: DataFrame, store: Store) -> None:
    """Rebuild the three serving tables, with one scan for the series and one for the other two."""
    store.table(TEMPERATURE_SERIES).replace(serving.temperature_points(stats))
    with cached(serving.city_summaries(serving.filter_chartable(stats))) as summaries:
        store.table(CITY_MAP).replace(serving.city_map(summaries, cities))
        store.table(POLLUTANT_PANEL).replace(serving.pollutant_panel(summaries))


def build_overview(store: Store) -> DataFrame:
    """Return each city's map marker, series length and pollutant means from the serving tables."""
    counts = (
        store.read(TEMPERATURE_SERIES)
        .groupBy("city")
        .agg(F.count("*").alias("series_points"))
    )
    means = [
        F.max(F.when(F.col("pollutant") == name, F.col("mean_value"))).alias(
            f"{name}_mean"
        )
        for name in POLLUTANTS
    ]
    return (
        store.read(CITY_MAP)
        .join(counts, "city", "left")
        .fillna(0, "series_points")
        .join(store.read(POLLUTANT_PANEL).groupBy("city").agg(*means), "city")
    )
