"""Spatiotemporal clustering of polluted days into regional events such as dust storms."""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    grid_cell,
    position_km,
)
from airshed.model import LIMITS
from airshed.operators.graph import connected_components, relabel
from airshed.operators.lookup import skew_aware_join
from airshed.operators.partitioning import repartition_by_key
from airshed.operators.spatial import daily_sites
from airshed.session import checkpoint_dataframe, written

# A cell's diagonal is just under the link distance, so linked cities are at most two cells apart.
_EDGE_PER_LINK_KM = 0.99 / math.sqrt(3)
_CUBES_IN_REACH = 2
_SLACK_KM = 1e-9

# Tiles are split `_TILE_CUTS` ways per axis until a tile pair has few enough point pairs to compare.
_TILE_CUTS = 4
_PAIRS_PER_TILES = 256
_SMALLEST_TILE_KM = 1e-8
_CORES = ["core_a", "core_b"]


def regional_events(
    readings: DataFrame,
    cities: DataFrame,
    pollutant: str = "pm10",
    limit: float = LIMITS["pm10"],
    link_km: float = 50.0,
) -> DataFrame:
    """Return the event and event size for each city and date at or above `limit`.

    City-dates are linked when at most one day and `link_km` apart, and each connected component
    is an event. An event is identified by its earliest date and first city by name on that date.

    Cities in the same cubic grid cell on the same date are all linked, so they form a single node
    with bounded degree regardless of density. Cell pairs that cannot be confirmed or ruled out are
    subdivided, and cities are compared pairwise only between small tiles.
    """
    cell_size_km = link_km * _EDGE_PER_LINK_KM
    base = 2 * (math.ceil(EARTH_RADIUS_KM / cell_size_km) + _CUBES_IN_REACH) + 1
    epoch_day = F.unix_date("reading_date").cast("bigint")
    members = checkpoint_dataframe(
        daily_sites(readings, cities, pollutant)
        .filter(F.col("level") >= limit)
        .withColumns(position_km())
        .withColumn(
            "node",
            _encode_node_id([epoch_day, *grid_cell(cell_size_km).values()], base),
        )
    )
    # Cores are the components of confirmed edges. Edges found by refinement then merge cores.
    candidates = _find_candidate_node_pairs(members, base, link_km)
    cores = connected_components(candidates.filter("sure"))
    core_edges = _find_edges_between_cores(
        members, _filter_unresolved_pairs(candidates, cores), cell_size_km, link_km
    )
    merged_cores = connected_components(core_edges)
    members = skew_aware_join(members, cores, ["node"], "left").select(
        "city", "reading_date", F.coalesce("component", "node").alias("core")
    )
    return skew_aware_join(
        members, _map_cores_to_events(members, merged_cores), ["core"]
    ).drop("core")


def _map_cores_to_events(members: DataFrame, merged_cores: DataFrame) -> DataFrame:
    cores = members.groupBy("core").agg(
        F.min(F.struct("reading_date", "city")).alias("first"),
        F.count("*").alias("size"),
    )
    cores = relabel(cores.withColumn("event", F.col("core")), "event", merged_cores)
    events = cores.groupBy("event").agg(
        F.min("first")["reading_date"].alias("event_date"),
        F.min("first")["city"].alias("event_city"),
        F.sum("size").alias("event_size"),
    )
    return checkpoint_dataframe(
        cores.select("core", "event").join(events, "event").drop("event")
    )


def _encode_node_id(indices: list, base: int) -> Column | int:
    """Pack the day and cell indices into one integer so that neighbours have constant offsets."""
    day, x, y, z = indices
    return ((day * base + x) * base + y) * base + z


def _find_candidate_node_pairs(
    members: DataFrame, base: int, link_km: float
) -> DataFrame:
    """Find node pairs whose bounding boxes are within `link_km`; `sure` if their samples are too."""
    deltas = range(-_CUBES_IN_REACH, _CUBES_IN_REACH + 1)
    offsets = [
        _encode_node_id(delta, base)
        for delta in product((0, 1), deltas, deltas, deltas)
    ]
    forward_offsets = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets if offset > 0)})"
    )
    boxes = members.groupBy("node").agg(_bounding_box_agg())
    neighbours = (
        boxes.toDF("a", "box_a")
        .withColumn("step", F.explode(forward_offsets))
        .withColumn("b", F.col("a") + F.col("step"))
        .join(boxes.toDF("b", "box_b"), "b")
    )
    return checkpoint_dataframe(_filter_pairs_by_distance(neighbours, link_km))


def _filter_unresolved_pairs(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    """Return the unconfirmed candidate pairs whose nodes belong to different cores."""
    pairs = candidates.filter(~F.col("sure")).withColumns(
        {"core_a": F.col("a"), "core_b": F.col("b")}
    )
    for core_col in _CORES:
        pairs = relabel(pairs, core_col, cores)
    return written(pairs.filter(F.col("core_a") != F.col("core_b")))


def _find_edges_between_cores(
    members: DataFrame, pairs: DataFrame, cell_size_km: float, link_km: float
) -> DataFrame:
    """Refine unresolved node pairs into edges (a, b) between cores with cities within `link_km`.

    Each iteration resolves small tile pairs by comparing their points. Larger pairs are subdivided,
    keeping the subtile pairs that are still within range and whose cores are not yet linked.
    """
    places = members.select(
        F.col("node").alias("tile"), "node", "lat", "lon", *AXES
    ).distinct()
    edge_dfs = []
    while True:
        is_small = (F.col("place_pairs") <= _PAIRS_PER_TILES) | (
            cell_size_km < _SMALLEST_TILE_KM
        )
        edge_dfs.append(_linked_by_places(pairs.filter(is_small), places, link_km))
        large_pairs = (
            pairs.filter(~is_small)
            .select("a", "b", *_CORES)
            .toDF("tile_a", "tile_b", *_CORES)
        )
        if large_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs).distinct().toDF("a", "b")

        cell_size_km /= _TILE_CUTS
        parent_tiles = large_pairs.select(
            F.explode(F.array("tile_a", "tile_b")).alias("tile")
        ).distinct()
        subtile = F.struct(
            "node",
            *[index.alias(name) for name, index in grid_cell(cell_size_km).items()],
        )
        places = places.join(parent_tiles, "tile", "left_semi")
        places = written(places.withColumns({"whole": F.col("tile"), "tile": subtile}))
        boxes = places.groupBy("whole", "tile").agg(_bounding_box_agg())
        left_expanded = large_pairs.join(boxes.toDF("tile_a", "a", "box_a"), "tile_a")
        subtile_pairs = left_expanded.join(boxes.toDF("tile_b", "b", "box_b"), "tile_b")
        candidates = written(_filter_pairs_by_distance(subtile_pairs, link_km, *_CORES))
        edge_dfs.append(candidates.filter("sure").select(_CORES).distinct())
        pairs = candidates.join(edge_dfs[-1], _CORES, "left_anti")


def _linked_by_places(pairs: DataFrame, places: DataFrame, link_km: float) -> DataFrame:
    """Return the core IDs of tile pairs that have a pair of points within `link_km`."""
    endpoints = [
        places.select("tile", "lat", "lon").toDF(e, f"lat_{e}", f"lon_{e}")
        for e in "ab"
    ]
    return (
        repartition_by_key(pairs, "a", "b")
        .join(endpoints[0], "a")
        .join(endpoints[1], "b")
        .filter(distance_km("lat_a", "lon_a", "lat_b", "lon_b") <= link_km)
        .select(_CORES)
    )


def _bounding_box_agg() -> Column:
    """Aggregate a group of points into its bounding box, point count and one sample point."""
    return F.struct(
        *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
        F.count("*").alias("places"),
        F.min(F.struct("lat", "lon")).alias("sample"),
    )


def _filter_pairs_by_distance(
    pairs: DataFrame, link_km: float, *extra_cols: str
) -> DataFrame:
    """Keep pairs whose bounding boxes are within `link_km`; `sure` if their samples are too."""
    a, b = F.col("box_a"), F.col("box_b")
    gaps = [
        F.greatest(
            b[f"low_{x}"] - a[f"high_{x}"], a[f"low_{x}"] - b[f"high_{x}"], F.lit(0.0)
        )
        for x in AXES
    ]
    sample_coords = [box["sample"][coord] for box in (a, b) for coord in ("lat", "lon")]
    return pairs.filter(
        F.sqrt(sum(gap * gap for gap in gaps)) <= link_km + _SLACK_KM
    ).select(
        "a",
        "b",
        *extra_cols,
        (a["places"] * b["places"]).alias("place_pairs"),
        (distance_km(*sample_coords) <= link_km).alias("sure"),
    )
