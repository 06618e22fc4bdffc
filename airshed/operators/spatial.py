"""Nearest-neighbour comparison and spatial interpolation of pollution levels."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    grid_cell,
    haversine,
    position_km,
)
from airshed.operators.lookup import skew_aware_join
from airshed.operators.totals import daily_means
from airshed.session import checkpoint_dataframe

_DENSE_CELL_THRESHOLD = 128
_RADIUS_STEP = 4
_RADIUS_LEVELS = 16
_TOLERANCE_KM = 1e-9
_PROBE_COLUMNS = ("city", "reading_date", "lat", "lon")


def daily_sites(readings: DataFrame, cities: DataFrame, pollutant: str) -> DataFrame:
    """Return each listed city's coordinates and its daily mean of `pollutant` as `level`."""
    means = daily_means(readings.filter(F.isnotnull(pollutant)), [pollutant])
    return means.withColumnRenamed(pollutant, "level").join(cities, "city")


def compare_with_neighbours(
    readings: DataFrame, cities: DataFrame, k: int = 3, radius_km: float = 100.0
) -> DataFrame:
    """Compare each city's daily PM2.5 with the mean of its `k` nearest cities reporting that day.

    The search is exact. It starts with a radius small enough for the densest region and expands
    only for cities with fewer than `k` neighbours so far, which are sparsely distributed.
    """
    sites = checkpoint_dataframe(
        daily_sites(readings, cities, "pm2_5").withColumns(position_km())
    )
    # Among cities with identical coordinates, only the first k + 1 by name can be selected.
    location_window = Window.partitionBy("reading_date", "lat", "lon").orderBy("city")
    candidates = sites.withColumn("turn", F.row_number().over(location_window))
    candidates = candidates.filter(F.col("turn") <= k + 1)
    *inner_radii, _ = _search_radii(cities, radius_km)
    resolved, pending = [], sites
    for inner_radius_km in inner_radii:
        neighbour_stats = _with_nearest_neighbour_stats(
            pending, candidates, k, inner_radius_km, remote=bool(resolved)
        )
        neighbour_stats = checkpoint_dataframe(neighbour_stats)
        resolved.append(neighbour_stats.filter(F.col("neighbour_count") == k))
        pending = neighbour_stats.filter(F.col("neighbour_count") < k).select(
            *sites.columns
        )
    resolved.append(
        _with_nearest_neighbour_stats(
            pending, candidates, k, radius_km, remote=bool(resolved)
        )
    )
    return reduce(DataFrame.unionByName, resolved).select(
        "city",
        "reading_date",
        F.col("level").alias("avg_pm2_5"),
        "neighbour_count",
        F.col("neighbour_level").alias("neighbour_pm2_5"),
        (F.col("level") - F.col("neighbour_level")).alias("local_excess"),
    )


def map_surface(
    readings: DataFrame,
    cities: DataFrame,
    points_per_degree: int = 4,
    radius_km: float = 50.0,
) -> DataFrame:
    """Interpolate daily PM2.5 onto a grid, weighting cities in range by inverse squared distance."""
    weight = F.pow(F.greatest("distance_km", F.lit(1.0)), -2)
    estimate = F.sum(weight * F.col("pm2_5")) / F.sum(weight)
    return (
        daily_means(readings.filter(F.isnotnull("pm2_5")), ["pm2_5"])
        .join(_grid_points_near(cities, points_per_degree, radius_km), "city")
        .groupBy("reading_date", "lat_index", "lon_index")
        .agg(
            F.count("*").alias("city_count"),
            F.greatest(F.min("pm2_5"), F.least(F.max("pm2_5"), estimate)).alias(
                "pm2_5_estimate"
            ),
        )
    )


def _search_radii(cities: DataFrame, radius_km: float) -> list[float]:
    """Return ascending radii up to `radius_km`, starting at the largest with no dense grid cell."""
    radii = [radius_km / _RADIUS_STEP**level for level in range(_RADIUS_LEVELS)]
    cell_cols = grid_cell(F.col("edge"))
    finest_dense_level = (
        cities.select("lat", "lon")
        .distinct()
        .withColumns(position_km())
        .select(*AXES, F.posexplode(F.lit(radii)).alias("step", "edge"))
        .withColumns(cell_cols)
        .groupBy("step", *cell_cols)
        .count()
        .filter(F.col("count") > _DENSE_CELL_THRESHOLD)
        .agg(F.coalesce(F.max("step"), F.lit(-1)))
        .first()[0]
    )
    return sorted(radii[: finest_dense_level + 2])


def _with_nearest_neighbour_stats(
    sites: DataFrame, candidates: DataFrame, k: int, radius_km: float, remote: bool
) -> DataFrame:
    """Add the count and mean level of each site's `k` nearest candidates within `radius_km`.

    Set `remote` for sites left unresolved by a smaller radius. A cell has few such sites but may
    hold a dense cluster of candidates, so a skew-aware join is used to avoid shuffling candidates.
    """
    cell_cols = grid_cell(radius_km)
    candidate_struct = F.struct("city", "lat", "lon", "level").alias("other")
    keyed_candidates = candidates.withColumns(cell_cols).select(
        F.struct("reading_date", *cell_cols).alias("home"), candidate_struct
    )
    probes = sites
    for axis, index_col in zip(AXES, cell_cols):
        low, high = (
            F.col(axis) + sign * (radius_km + _TOLERANCE_KM) for sign in (-1, 1)
        )
        cell_range = F.sequence(F.floor(low / radius_km), F.floor(high / radius_km))
        probes = probes.withColumn(index_col, F.explode(cell_range))
    distance = distance_km("lat", "lon", "other.lat", "other.lon")
    distance_window = Window.partitionBy("city", "reading_date").orderBy(
        distance, "other.city"
    )
    probes = probes.select(
        F.struct("reading_date", *cell_cols).alias("home"), *_PROBE_COLUMNS
    )
    pairs = (
        skew_aware_join(keyed_candidates, probes, ["home"])
        if remote
        else probes.join(keyed_candidates, "home")
    )
    neighbour_stats = (
        pairs.filter((F.col("city") != F.col("other.city")) & (distance <= radius_km))
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k)
        .groupBy("city", "reading_date")
        .agg(
            F.count("*").cast("int").alias("neighbour_count"),
            F.avg("other.level").alias("neighbour_level"),
        )
    )
    return sites.join(neighbour_stats, ["city", "reading_date"], "left").fillna(
        0, "neighbour_count"
    )


def _grid_points_near(
    cities: DataFrame, points_per_degree: int, radius_km: float
) -> DataFrame:
    """Generate the grid points within `radius_km` of each city, one latitude row at a time."""
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    steps_90 = 90 * points_per_degree
    steps_180 = 180 * points_per_degree
    steps_360 = 360 * points_per_degree
    lat, lon = F.col("lat"), F.col("lon")
    point_lat = F.col("lat_index") / points_per_degree
    point_lon = F.col("lon_index") / points_per_degree
    lat_indices = F.sequence(
        F.greatest(F.floor((lat - radius_deg) * points_per_degree), F.lit(-steps_90)),
        F.least(F.ceil((lat + radius_deg) * points_per_degree), F.lit(steps_90)),
    )
    # Meridians converge, so the longitude range widens to the full 360 degrees near a pole.
    cos_lat_product = F.cos(F.radians(lat)) * F.cos(F.radians(point_lat))
    lon_haversine = F.try_divide(haversine(F.lit(radius_deg)), cos_lat_product)
    max_lon_delta = F.degrees(F.asin(F.sqrt(F.least(lon_haversine, F.lit(1.0))))) * 2
    west = F.floor((lon - max_lon_delta) * points_per_degree)
    east = F.least(
        F.ceil((lon + max_lon_delta) * points_per_degree), west + steps_360 - 1
    )
    return (
        cities.withColumn("lat_index", F.explode(lat_indices.cast("array<int>")))
        .withColumn("unwrapped", F.explode(F.sequence(west, east)))
        .withColumn(
            "lon_index",
            F.pmod(F.col("unwrapped") + steps_180, F.lit(steps_360)).cast("int")
            - steps_180,
        )
        .withColumn("distance_km", distance_km(lat, lon, point_lat, point_lon))
        .filter(F.col("distance_km") <= radius_km)
        .select("city", "lat_index", "lon_index", "distance_km")
    )
