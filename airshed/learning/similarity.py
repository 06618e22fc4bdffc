"""k-nearest-neighbour search over city feature vectors.

A sample of cities serves as pivots, and each city is assigned to the Voronoi cell of its nearest
pivot (its home cell). Each query searches its home cell first. The resulting search radius
determines which other cells to probe.

With high-dimensional vectors nearly every cell is in range, so queries are never replicated to the
cells they probe. Instead, queries and cells are stored in batches of bounded size. Tasks read the
batches they compare and emit only the top matches.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.clock import hour_of_day
from airshed.operators.totals import placed
from airshed.session import checkpoint_dataframe

_MAX_PIVOTS = 65_536
_TILE_SIZE = 512

# Approximate limits per batch: the number of cities and the total number of vector elements.
_PACK_SIZE = 4096
_PACK_VALUES = 2**20

# Maximum number of tasks per query batch. Each task emits only the top matches for a city.
_TASKS_PER_PACK = 4

# Tolerance well above the relative rounding error of `_pairwise_squared_distances`.
_ROUNDING = 1e-9

# Given a pair of batches, yields a mask per candidate block of the queries that probe it.
_ProbeSelector = Callable[[tuple], Iterator[np.ndarray]]


def find_similar_cities(
    readings: DataFrame, pollutant: str = "no2", k: int = 5
) -> DataFrame:
    """Find each city's `k` closest matches by diurnal cycle, among cities covering all 24 hours."""
    diurnal_cycle = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))[
        "mean"
    ]
    profiles = (
        placed(readings)
        .where(F.isnotnull(pollutant))
        .groupBy("city", hour_of_day("ts").alias("hour_of_day"))
        .agg(F.avg(pollutant).alias("mean"))
        .groupBy("city")
        .agg(diurnal_cycle.alias("vector"))
        .where(F.size("vector") == 24)
    )
    return find_nearest_neighbours(profiles, k)


def find_nearest_neighbours(
    points: DataFrame, k: int, reach: float = 0.5, cell_size: int = 128
) -> DataFrame:
    """Return place (rank), similar_city and distance for the `k` neighbours of each (city, vector).

    Another cell is probed if its boundary is within `reach` times the distance to the k-th
    neighbour in the home cell. A `reach` of 1 makes the search exact. Neighbours rarely lie
    directly across a boundary, so the default gives high recall while probing far fewer cells.
    """
    points = checkpoint_dataframe(points.select("city", "vector"))
    num_points = points.count()
    pivots = _select_pivots(points, num_points, cell_size)
    assigned = checkpoint_dataframe(points.withColumn("cell", _nearest_cell(pivots)))
    # Ties are broken by name, so only the first k + 1 cities with identical vectors can match.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("city"))
    candidates = assigned.withColumn("turn", duplicate_rank).where(
        F.col("turn") <= k + 1
    )
    num_values = num_points * pivots.value.shape[-1]
    num_batches = math.ceil(max(num_points / _PACK_SIZE, num_values / _PACK_VALUES, 1))
    blocks = _batch_candidate_blocks(candidates, num_batches)
    unbounded = assigned.withColumns(
        dict.fromkeys(("radius", "bound"), F.lit(math.inf))
    )
    home_matches = _search_cells(
        _batch_queries(unbounded, num_batches), blocks, _select_home_cell_queries, k
    )
    home_top_k = checkpoint_dataframe(_select_top_k(home_matches, k))
    radii = home_top_k.where(F.col("place") == k).select(
        "city", F.col("distance").alias("radius")
    )
    bounded = (
        assigned.join(radii, "city", "left")
        .fillna(math.inf, "radius")
        .withColumn("bound", _distance_upper_bound(pivots, k))
    )
    cross_cell_matches = _search_cells(
        _batch_queries(bounded, num_batches),
        blocks,
        _make_probe_selector(pivots, reach),
        k,
    )
    return _select_top_k(home_top_k.drop("place").unionByName(cross_cell_matches), k)


def _select_pivots(points: DataFrame, num_points: int, cell_size: int) -> Broadcast:
    """Sample and broadcast the pivot vectors.

    A cap of a few times sqrt(num_points) balances the costs of finding a cell and searching it.
    """
    num_pivots = min(
        math.ceil(num_points / cell_size), 4 * math.isqrt(num_points), _MAX_PIVOTS
    )
    sample = points.orderBy(F.xxhash64("city"), "city").limit(num_pivots).collect()
    vectors = np.unique(np.array([row["vector"] for row in sample]), axis=0)
    return points.sparkSession.sparkContext.broadcast(vectors)


def _nearest_cell(pivots: Broadcast) -> Column:
    def assign_cells(vectors: pd.Series) -> pd.Series:
        cells = [
            _pairwise_squared_distances(batch, pivots.value).argmin(axis=1)
            for batch in _iter_vector_batches(vectors)
        ]
        return pd.Series(np.concatenate(cells))

    return F.pandas_udf(assign_cells, "int")("vector")


def _distance_upper_bound(pivots: Broadcast, k: int) -> Column:
    """Bound the distance to the k-th neighbour using the pivots, which are themselves cities."""

    def tighten_bounds(vectors: pd.Series, radii: pd.Series) -> pd.Series:
        if len(pivots.value) <= k:
            return radii
        distance_batches = (
            _pairwise_squared_distances(batch, pivots.value)
            for batch in _iter_vector_batches(vectors)
        )
        pivot_bounds = [
            np.sqrt(np.partition(batch, k)[:, k]) for batch in distance_batches
        ]
        return np.fmin(radii, np.concatenate(pivot_bounds))

    return F.pandas_udf(tighten_bounds, "double")("vector", "radius")


def _select_home_cell_queries(pair: tuple) -> Iterator[np.ndarray]:
    return (pair.homes == cell for cell in pair.cells)


def _make_probe_selector(pivots: Broadcast, reach: float) -> _ProbeSelector:
    def select_queries(pair: tuple) -> Iterator[np.ndarray]:
        query_vectors = pair.seekers_vectors.reshape(len(pair.seekers), -1)
        home_pivots = pivots.value[pair.homes]
        home_sq_distances = ((query_vectors - home_pivots) ** 2).sum(axis=1)
        for cell in pair.cells:
            pivot_sq_distances = ((query_vectors - pivots.value[cell]) ** 2).sum(axis=1)
            pivot_separation = np.maximum(
                np.linalg.norm(home_pivots - pivots.value[cell], axis=1), 1e-300
            )
            yield (
                pivot_sq_distances - home_sq_distances
                <= 2 * reach * pair.bounds * pivot_separation
            ) & (pair.homes != cell)

    return select_queries


def _batch_rows(
    df: DataFrame, key: Column, num_batches: int, num_partitions: int
) -> DataFrame:
    """Hash rows by `key` into batches, each stored as a `rows` array, and repartition by batch."""
    return (
        df.groupBy(
            F.pmod(F.xxhash64(key), F.lit(num_batches)).cast("int").alias("pack")
        )
        .agg(F.collect_list(F.struct(*df.columns)).alias("rows"))
        .repartitionById(num_partitions, "pack")
    )


def _batch_queries(queries: DataFrame, num_batches: int) -> DataFrame:
    return checkpoint_dataframe(
        _batch_rows(queries, F.col("city"), num_batches, num_batches).select(
            "pack",
            F.col("rows.city").alias("seekers"),
            F.flatten("rows.vector").alias("seekers_vectors"),
            F.col("rows.cell").alias("homes"),
            F.col("rows.radius").alias("radii"),
            F.col("rows.bound").alias("bounds"),
        )
    )


def _batch_candidate_blocks(candidates: DataFrame, num_batches: int) -> DataFrame:
    """Split each cell into blocks of about `_TILE_SIZE` rows, regardless of skew, and batch them."""
    tile_counts = candidates.groupBy("cell").agg(
        F.ceil(F.count("*") / _TILE_SIZE).alias("tiles")
    )
    # There is one count per pivot, so `_MAX_PIVOTS` bounds the broadcast size.
    blocks = (
        candidates.join(F.broadcast(tile_counts), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("city"), "tiles").alias("tile"))
        .agg(F.sort_array(F.collect_list(F.struct("city", "vector"))).alias("block"))
        .withColumns({"size": F.size("block"), "vectors": F.flatten("block.vector")})
        .select("cell", "tile", "size", "block.city", "vectors")
    )
    return checkpoint_dataframe(
        _batch_rows(
            blocks,
            F.struct("cell", "tile"),
            num_batches,
            min(num_batches, _TASKS_PER_PACK),
        ).select(
            F.flatten("rows.city").alias("candidates"),
            F.flatten("rows.vectors").alias("candidates_vectors"),
            F.col("rows.cell").alias("cells"),
            F.col("rows.size").alias("sizes"),
        )
    )


def _search_cells(
    queries: DataFrame, blocks: DataFrame, probe_selector: _ProbeSelector, k: int
) -> DataFrame:
    """Return a superset of each query's `k` nearest matches within its radius in the probed cells.

    Each task holds one query batch and streams over its partition of the candidate batches, so
    the batch pairs are never shuffled or materialised.
    """

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_batch_id, best_distances = None, None
        for pair in (pair for batch in batches for pair in batch.itertuples()):
            if pair.pack != query_batch_id:
                # Track k + 1 distances because each query also matches itself.
                query_batch_id = pair.pack
                best_distances = np.repeat(pair.radii[:, None], k + 1, axis=1)
            yield from _update_top_k(pair, probe_selector, best_distances)

    pairs = blocks.crossJoin(queries.hint("shuffle_replicate_nl"))
    matches = pairs.mapInPandas(
        search_partition, "city string, similar_city string, distance double"
    )
    return matches.where(F.col("city") != F.col("similar_city"))


def _update_top_k(
    pair: tuple, probe_selector: _ProbeSelector, best_distances: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield matches that tie or improve a query's top k, updating `best_distances` in place."""
    query_vectors = pair.seekers_vectors.reshape(len(pair.seekers), -1)
    offsets = np.cumsum(pair.sizes)[:-1]
    blocks = np.split(
        pair.candidates_vectors.reshape(len(pair.candidates), -1), offsets
    )
    for probe_mask, candidate_names, candidate_vectors in zip(
        probe_selector(pair), np.split(pair.candidates, offsets), blocks
    ):
        sq_distances = _pairwise_squared_distances(
            query_vectors[probe_mask], candidate_vectors
        )
        can_improve = (
            sq_distances.min(axis=1) - _ROUNDING * sq_distances[:, 0]
            <= best_distances[probe_mask, -1] ** 2
        )
        rows = np.flatnonzero(probe_mask)[can_improve]
        if not len(rows):
            continue
        nearest_indices = sq_distances[can_improve].argsort(axis=1, kind="stable")[
            :, : best_distances.shape[1]
        ]
        distances = np.linalg.norm(
            query_vectors[rows, None] - candidate_vectors[nearest_indices], axis=2
        )
        best_distances[rows] = np.sort(np.hstack([best_distances[rows], distances]))[
            :, : best_distances.shape[1]
        ]
        in_top_k = distances <= best_distances[rows, -1:]
        yield pd.DataFrame(
            {
                "city": np.repeat(pair.seekers[rows], in_top_k.sum(axis=1)),
                "similar_city": candidate_names[nearest_indices[in_top_k]],
                "distance": distances[in_top_k],
            }
        )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("city").orderBy("distance", "similar_city")
    )
    ranked = matches.withColumn("place", rank).where(F.col("place") <= k)
    return ranked.select("city", "place", "similar_city", "distance")


def _iter_vector_batches(vectors: pd.Series) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _TILE_SIZE // 4):
        yield np.stack(vectors.iloc[start : start + _TILE_SIZE // 4])


def _pairwise_squared_distances(vectors: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, centring first to reduce rounding error."""
    vectors = vectors - theirs[0]
    theirs = theirs - theirs[0]
    sq_distances = (
        (vectors**2).sum(axis=1)[:, None]
        + (theirs**2).sum(axis=1)
        - 2 * vectors @ theirs.T
    )
    return np.maximum(sq_distances, 0)
