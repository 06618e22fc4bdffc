"""Pollution source apportionment using non-negative matrix factorisation (NMF).

Each reading is modelled as a sum of a few latent sources, each with a fixed pollutant profile and
a varying strength. The model is fitted by alternating least squares, with both steps solved
exactly: tasks solve for the strengths of all readings and accumulate the normal equations, which
are then solved for the profiles. Missing, negative and faulty values are masked individually, so
the rest of the reading is still used.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.model import FAULT_THRESHOLDS, POLLUTANTS
from airshed.operators.totals import named
from airshed.operators.units import harmonise_units
from airshed.session import create_local_dataframe, written

# Maps each source to the marker pollutant that identifies it.
SOURCE_MARKERS = {
    "traffic": "no2",
    "industry": "so2",
    "dust": "pm10",
    "photochemical": "o3",
}

log = logging.getLogger(__name__)

_NUM_SOURCES = len(SOURCE_MARKERS)
_MARKER_INDICES = [POLLUTANTS.index(name) for name in SOURCE_MARKERS.values()]
_WARM_START_ROWS = 4000
_WARM_START_PASSES = 300
_EPSILON = 1e-9


class FitResult(NamedTuple):
    """Source profiles, unexplained share of the sum of squares, and convergence information."""

    profiles: np.ndarray
    unexplained_share: float
    passes: int
    converged: bool


def apportion(
    readings: DataFrame,
    fault_thresholds: Mapping[str, float] = FAULT_THRESHOLDS,
    tolerance: float = 1e-6,
    max_passes: int = 100,
) -> DataFrame:
    """Return each source's contribution to and share of the mean, per city and pollutant.

    A city with any pollutant value gets a row for every pollutant and source. A pollutant's
    contributions sum to the mean of its value_count valid values, and are null if there are none.
    masked_count is the number of values that were negative or above `fault_thresholds`. converged
    is true if, within `max_passes`, a full pass improved the fit by less than `tolerance` of the
    total sum of squares.
    """
    masked_readings, units, fit = _fit_source_model(
        readings, fault_thresholds, tolerance, max_passes
    )
    source_pollutant_pairs = list(product(SOURCE_MARKERS, POLLUTANTS))
    field_names = [
        f"{source}_{pollutant}" for source, pollutant in source_pollutant_pairs
    ]

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def split_by_source(values: pa.Array) -> pa.Array:
        amounts = _to_matrix(values.flatten())
        strengths = solve_source_strengths(amounts / units, fit.profiles)
        modelled = (strengths[:, :, None] + _EPSILON) * (fit.profiles + _EPSILON)
        contributions = (
            modelled * (np.nan_to_num(amounts) / modelled.sum(axis=1))[:, None]
        )
        return pa.StructArray.from_arrays(
            list(contributions.reshape(len(amounts), -1).T), field_names
        )

    results = [
        F.struct(
            F.lit(pollutant).alias("pollutant"),
            F.lit(source).alias("source"),
            F.try_divide(F.sum(f"split.{name}"), F.count(pollutant)).alias(
                "contribution"
            ),
            F.try_divide(F.sum(f"split.{name}"), F.sum(pollutant)).alias("share"),
            F.count(pollutant).alias("value_count"),
            F.count_if(f"masked_{pollutant}").alias("masked_count"),
        )
        for name, (source, pollutant) in zip(field_names, source_pollutant_pairs)
    ]
    return (
        masked_readings.withColumn("split", split_by_source(F.struct(*POLLUTANTS)))
        .groupBy("city")
        .agg(F.array(*results).alias("results"))
        .select("city", F.inline("results"), F.lit(fit.converged).alias("converged"))
    )


def source_profiles(
    readings: DataFrame,
    fault_thresholds: Mapping[str, float] = FAULT_THRESHOLDS,
    tolerance: float = 1e-6,
    max_passes: int = 100,
) -> DataFrame:
    """Return the weight and unit-strength concentration (µg/m³) per source and pollutant.

    Weights express each pollutant relative to its network mean and sum to 1 per source. Every row
    also includes the fit diagnostics: unexplained_share, passes over all readings, and converged.
    """
    masked_readings, units, (profiles, *diagnostics) = _fit_source_model(
        readings, fault_thresholds, tolerance, max_passes
    )
    profile_rows = [
        (source, pollutant, weight, weight * unit, *diagnostics)
        for source, profile in zip(SOURCE_MARKERS, profiles)
        for pollutant, weight, unit in zip(POLLUTANTS, profile, units)
    ]
    schema = """source string, pollutant string, weight double, concentration double,
        unexplained_share double, passes int, converged boolean"""
    return create_local_dataframe(
        readings.sparkSession, [] if masked_readings.isEmpty() else profile_rows, schema
    )


def solve_source_strengths(amounts: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Return the non-negative source strengths that best reconstruct each row, ignoring NaNs."""
    observed = ~np.isnan(amounts)
    bitmasks = observed @ (1 << np.arange(observed.shape[1]))
    strengths = np.zeros((len(amounts), len(profiles)))
    for index in np.unique(bitmasks, return_index=True)[1]:
        in_group = bitmasks == bitmasks[index]
        masked_profiles = profiles * observed[index]
        strengths[in_group] = _solve_nnls(
            masked_profiles @ masked_profiles.T,
            np.nan_to_num(amounts[in_group]) @ masked_profiles.T,
        )
    return strengths


def _solve_nnls(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for each row of `targets` by enumerating active sets."""
    active = np.array(list(product((0, 1), repeat=len(gram))))
    gram_masks = active[:, :, None] * active[:, None, :]
    inverses = (
        np.linalg.inv(gram * gram_masks + _EPSILON * np.eye(len(gram))) * gram_masks
    )
    solutions = inverses @ targets.T
    gain = np.where(
        (solutions >= 0).all(axis=1), (solutions * targets.T).sum(axis=1), -1
    )
    return solutions[gain.argmax(axis=0), :, np.arange(len(targets))]


def _compute_cross_products(amounts: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Return the cross-product matrix of source strengths and observed values for each pollutant.

    Each reading is normalised by its mean so that a few high readings do not dominate the profiles.
    """
    compositions = amounts / (np.nanmean(amounts, axis=1, keepdims=True) + _EPSILON)
    strengths = solve_source_strengths(compositions, profiles)
    augmented = (
        np.column_stack([strengths, column])[~np.isnan(column)]
        for column in compositions.T
    )
    return np.array([matrix.T @ matrix for matrix in augmented])


def _residual_ratio(cross_products: np.ndarray, profiles: np.ndarray) -> float:
    coefficients = np.vstack([profiles, -np.ones(len(POLLUTANTS))]).T
    squared_error = np.einsum("pi,pij,pj", coefficients, cross_products, coefficients)
    return max(0.0, float(squared_error / (cross_products[:, -1, -1].sum() + _EPSILON)))


def _run_alternating_least_squares(
    cross_products_fn: Callable[[np.ndarray], np.ndarray],
    profiles: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> FitResult:
    for passes in range(1, max_passes + 1):
        cross_products = cross_products_fn(profiles)
        updated_profiles = np.vstack(
            [_solve_nnls(p[:-1, :-1], p[-1:, :-1]) for p in cross_products]
        ).T
        unexplained_share = _residual_ratio(cross_products, updated_profiles)
        converged = (
            _residual_ratio(cross_products, profiles) - unexplained_share <= tolerance
        )
        # Keep the previous profile for any source with zero strength in all readings.
        profiles = np.where(
            updated_profiles.any(axis=1, keepdims=True), updated_profiles, profiles
        )
        profiles /= profiles.sum(axis=1, keepdims=True)
        if converged:
            break
    return FitResult(profiles, unexplained_share, passes, converged)


def _fit_source_model(
    readings: DataFrame,
    fault_thresholds: Mapping[str, float],
    tolerance: float,
    max_passes: int,
) -> tuple[DataFrame, np.ndarray, FitResult]:
    """Fit the model and return the masked readings, the network means used to scale, and the fit.

    Units are harmonised first so that a city's reporting unit is not mistaken for a source.
    Warm-starting from a sample of a few thousand readings saves most passes over the full dataset.
    """
    is_valid = {
        name: F.col(name).between(0, fault_thresholds[name]) for name in POLLUTANTS
    }
    masked_readings = written(
        named(harmonise_units(readings))
        .dropna(how="all", subset=list(POLLUTANTS))
        .select(
            "city",
            *[F.when(is_valid[name], F.col(name)).alias(name) for name in POLLUTANTS],
            *[(~is_valid[name]).alias(f"masked_{name}") for name in POLLUTANTS],
        )
    )
    values = masked_readings.select(*POLLUTANTS).dropna(how="all")
    units = np.array(
        [mean or 1.0 for mean in values.agg(*map(F.avg, POLLUTANTS)).first()]
    )

    sample = values.orderBy(F.xxhash64(*POLLUTANTS)).limit(_WARM_START_ROWS).toArrow()
    sample_products_fn = partial(
        _compute_cross_products, _to_matrix(sample.columns) / units
    )
    initial_profiles = np.eye(len(POLLUTANTS))[_MARKER_INDICES] + 0.1
    warm_start = _run_alternating_least_squares(
        sample_products_fn, initial_profiles, tolerance / 10, _WARM_START_PASSES
    ).profiles
    fit = _run_alternating_least_squares(
        partial(_aggregate_cross_products, values, units),
        warm_start,
        tolerance,
        max_passes,
    )
    if not fit.converged:
        log.warning("source profiles were still improving after %d passes", fit.passes)
    source_order = max(
        permutations(range(_NUM_SOURCES)),
        key=lambda order: fit.profiles[order, _MARKER_INDICES].sum(),
    )
    return (
        masked_readings,
        units,
        fit._replace(profiles=fit.profiles[list(source_order)]),
    )


def _aggregate_cross_products(
    values: DataFrame, units: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Sum `_compute_cross_products` over all readings in one scan, shuffling 150 values per task."""
    zeros = np.zeros((len(POLLUTANTS), _NUM_SOURCES + 1, _NUM_SOURCES + 1))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_products = (
            _compute_cross_products(_to_matrix(batch.columns) / units, profiles)
            for batch in batches
        )
        total = sum(batch_products, zeros).ravel()
        yield pa.record_batch({"cell": np.arange(len(total)), "part": total})

    partial_sums = values.mapInArrow(sum_partition, "cell bigint, part double")
    cross_products = zeros.copy()
    for index, total in partial_sums.groupBy("cell").sum("part").collect():
        cross_products.flat[index] = total
    return cross_products


def _to_matrix(columns: list[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
