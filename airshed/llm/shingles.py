"""Word shingles (n-grams): fixed-width windows of consecutive words.

A text shorter than the window yields one shingle of all its words; a text with no words has none.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd

from airshed.llm import ragged
from airshed.llm.texts import Spans, splitmix64_mix


def shingle_hashes(words: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes, comparable across batches, and per-text offsets."""
    return _fold_shingles(
        words.hashes(),
        words.offsets,
        width,
        lambda acc, word: splitmix64_mix(acc) + word,
    )


def shingle_ids(
    word_ids: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-free shingle ids and per-text offsets for the given word ids."""
    return _fold_shingles(word_ids + 1, word_offsets, width, _factorize_pairs)


def in_repeated_shingle(
    word_ids: np.ndarray, word_offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of words covered by a shingle that occurs more than once in the same text."""
    ids, offsets = shingle_ids(word_ids, word_offsets, width)
    per_text_ids = _factorize_pairs(ragged.parent_indices(offsets), ids)
    starts = ragged.concat_ranges(word_offsets[:-1], np.diff(offsets))
    repeated_starts = starts[np.bincount(per_text_ids)[per_text_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    for step in range(width):
        is_covered[repeated_starts + step] = True
    return is_covered


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return pd.factorize(first << 32 | second)[0]


def _fold_shingles(
    words: np.ndarray,
    offsets: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Fold each shingle's words with `combine`, zero-padding texts so short ones fill a shingle."""
    n_words = np.diff(offsets)
    padded_offsets = ragged.lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(padded_offsets[-1], words.dtype)
    padded[ragged.concat_ranges(padded_offsets[:-1], n_words)] = words
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = ragged.concat_ranges(padded_offsets[:-1], counts)
    shingles = padded[starts]
    for step in range(1, width):
        shingles = combine(shingles, padded[step:][starts])
    return shingles, ragged.lengths_to_offsets(counts)
