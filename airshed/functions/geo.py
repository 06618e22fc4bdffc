"""Great-circle distances and a 3D grid with no discontinuities at the antimeridian or poles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.columns import as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def distance_km(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Return the great-circle distance between two points given in degrees."""
    lon_delta = F.abs(as_column(lon_a) - as_column(lon_b))
    hav_lon = haversine(F.least(lon_delta, 360 - lon_delta))
    hav_lat = haversine(as_column(lat_a) - as_column(lat_b))
    hav_angle = hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lon
    return F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle))) * (
        2 * EARTH_RADIUS_KM
    )


def haversine(degrees: Column) -> Column:
    """Return the squared sine of half the angle."""
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def position_km(
    lat: Column | str = "lat", lon: Column | str = "lon"
) -> dict[str, Column]:
    """Return Earth-centred coordinates. Per-axis differences never exceed great-circle distance."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM,
        "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
        "z": F.sin(lat) * EARTH_RADIUS_KM,
    }


def grid_cell(cell_size_km: Column | float) -> dict[str, Column]:
    """Return the indexes of the grid cell containing the position in columns x, y and z."""
    return {f"cell_{axis}": F.floor(F.col(axis) / cell_size_km) for axis in AXES}
