"""Means and variances over trailing windows, for use inside a task.

Moments are arrays of shape (3, rows, measures), whose first axis holds the count, mean and sum of
squared deviations (M2). They are only merged, never subtracted, so a large outlier cannot cause
rounding errors in windows that no longer contain it.
"""

import numpy as np


def trailing_moments(times: np.ndarray, moments: np.ndarray, length: int) -> np.ndarray:
    """Compute each row's moments over the trailing window [time - length, time).

    `times` must be sorted. Rows are split into periods of `length`, so every window is a suffix of
    one period plus a prefix of the next. One forward and one backward scan cover all windows.
    """
    period_start = times.searchsorted(times - times % length)
    window_start = times.searchsorted(times - length)
    window_end = times.searchsorted(times)
    periods = np.split(moments, np.unique(period_start)[1:], axis=1)
    prefixes = np.hstack([_cumulative_moments(period) for period in periods])
    suffixes = np.hstack(
        [_cumulative_moments(period[:, ::-1])[:, ::-1] for period in periods]
    )
    return _merge_moments(
        np.where((window_start < period_start)[:, None], suffixes[:, window_start], 0),
        np.where((period_start < window_end)[:, None], prefixes[:, window_end - 1], 0),
    )


def _cumulative_moments(moments: np.ndarray) -> np.ndarray:
    """Compute cumulative moments, centring on the first value for numerical stability."""
    counts, means, m2 = moments
    origin = means[(counts > 0).argmax(axis=0), np.arange(counts.shape[1])]
    deltas = means - origin
    count, total, sum_squares = np.cumsum(
        [counts, counts * deltas, m2 + counts * deltas**2], 1
    )
    shift = total / np.maximum(count, 1)
    return np.array(
        [count, (origin + shift) * (count > 0), sum_squares - total * shift]
    )


def _merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the moments of two groups using the formula of Chan, Golub and LeVeque."""
    (count_a, mean_a, m2_a), (count_b, mean_b, m2_b) = a, b
    count, delta = count_a + count_b, mean_b - mean_a
    shift = delta * (count_b / np.maximum(count, 1))
    return np.array([count, mean_a + shift, m2_a + m2_b + count_a * shift * delta])
