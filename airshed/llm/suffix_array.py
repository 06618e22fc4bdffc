"""Multi-pattern search for short patterns using a suffix array."""

import numpy as np

from airshed.llm import ragged


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` symbols, using prefix doubling.

    Symbols are positive, with 0 reserved as a separator. The end of the input is zero-padded.
    """
    keys, prefix_len = symbols.astype(np.int64), 1
    while prefix_len < depth:
        if keys.max(initial=0) >= 2**31:
            keys = np.unique(np.append(keys, 0), return_inverse=True)[1][:-1]
        next_keys = np.zeros_like(keys)
        next_keys[: max(0, len(keys) - prefix_len)] = keys[prefix_len:]
        keys = keys * (keys.max(initial=0) + 1) + next_keys
        prefix_len = 2 * prefix_len
    return np.argsort(keys)


def occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern index and position of every match. Patterns are zero-padded rows.

    Suffixes that start with a pattern form a contiguous range of the suffix array. The ranges of
    all patterns are narrowed together, with two binary searches per symbol.
    """
    depth = patterns.shape[1]
    suffixes = build_suffix_array(symbols, depth)
    padded = np.append(symbols, np.zeros(depth, symbols.dtype))
    low = np.zeros(len(patterns), np.int64)
    high = np.full(len(patterns), len(symbols))

    def lower_bound(targets: np.ndarray, offset: int, active: np.ndarray) -> np.ndarray:
        start, stop = low[active], high[active]
        while (unresolved := start < stop).any():
            mid = (start + stop) // 2
            is_less = padded[suffixes.take(mid, mode="clip") + offset] < targets
            start = np.where(unresolved & is_less, mid + 1, start)
            stop = np.where(is_less, stop, mid)
        return start

    for offset in range(depth):
        active = np.flatnonzero((patterns[:, offset] > 0) & (low < high))
        targets = patterns[active, offset]
        low[active] = lower_bound(targets, offset, active)
        high[active] = lower_bound(targets + 1, offset, active)
    return (
        np.repeat(np.arange(len(patterns)), high - low),
        suffixes[ragged.concat_ranges(low, high - low)],
    )
