"""MinHash signatures, LSH banding, and a sequential Bayesian test for pruning candidate pairs.

The test follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm import ragged
from airshed.llm.shingles import shingle_hashes, shingle_ids
from airshed.llm.texts import Spans, Texts, splitmix64_mix

HASHES_PER_ROUND = 32

_SHINGLES_PER_STEP = 8192
_BYTE_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each text is represented by its set of `shingle_words`-word shingles, with ASCII letters
    lower-cased. Two sets are similar if their Jaccard similarity is at least `percent`. The combined
    probability that such a pair shares no band or is wrongly pruned is at most `miss_probability`
    at the threshold, and falls steeply above it. Raising `hashes_per_band` gives fewer false
    positive candidates in a large corpus, but requires more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    hashes_per_band: int = 6

    @property
    def bands(self) -> int:
        """The minimum number of bands that uses at most half of the miss probability budget."""
        p_band_mismatch = 1 - (self.percent / 100) ** self.hashes_per_band
        return (
            math.ceil(math.log(self.miss_probability / 2, p_band_mismatch))
            if p_band_mismatch
            else 1
        )

    @property
    def looks(self) -> int:
        """The number of signature comparison rounds, each covering `HASHES_PER_ROUND` hashes."""
        return math.ceil(self.bands * self.hashes_per_band / HASHES_PER_ROUND)

    def is_met(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's Jaccard similarity meets the threshold."""
        return 100 * intersection_sizes >= self.percent * union_sizes

    def exact_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact, unhashed shingle sets as batch-local ids and offsets."""
        words = _lower_case_words(texts)
        return ragged.distinct(
            *shingle_ids(words.numbers(), words.offsets, self.shingle_words)
        )

    def sketch(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's shingle set size, bucket per band, and signature (one byte per hash)."""
        shingles = shingle_hashes(_lower_case_words(texts), self.shingle_words)
        hashes, offsets = ragged.distinct(*shingles)
        minhashes = _compute_minhashes(
            splitmix64_mix(hashes).astype(np.uint32) | 1, offsets, self.looks
        )
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), (len(texts), 1))
        for start in range(0, self.bands * self.hashes_per_band, self.bands):
            buckets = splitmix64_mix(buckets) + minhashes[:, start : start + self.bands]
        signatures = splitmix64_mix(minhashes.astype(np.uint64)).astype(np.uint8)
        return np.diff(offsets), buckets.view(np.int64), signatures

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative byte matches a pair needs to pass each round.

        Under a uniform prior, m matches in n give the match probability a Beta(m + 1, n - m + 1)
        posterior. The probability that it is at least p equals that of at most m successes in n + 1
        trials at p. A pair is pruned once this falls below the round's share of the miss probability.
        """
        p = 1 - (1 - self.percent / 100) * (1 - _BYTE_COLLISION_PROBABILITY)

        def compute_posteriors(n: int) -> np.ndarray:
            binomial_pmf = np.ones(1)
            for _ in range(n + 1):
                binomial_pmf = np.convolve(binomial_pmf, [1 - p, p])
            return np.cumsum(binomial_pmf)

        # A true pair's probability of at most m matches is up to 1 / (1 - p) times that posterior.
        threshold = self.miss_probability / 2 / self.looks * (1 - p)
        hash_counts = HASHES_PER_ROUND * np.arange(1, self.looks + 1)
        return [
            min(n, int(np.searchsorted(compute_posteriors(n), threshold, "right")))
            for n in hash_counts
        ]


def filter_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass every round. Pruned pairs are skipped in later rounds."""
    matches = np.zeros(len(left), np.int64)
    for batch, threshold in zip(np.hsplit(signatures, len(min_matches)), min_matches):
        matches += np.count_nonzero(batch[left] == batch[right], axis=1)
        is_candidate = matches >= threshold
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def _lower_case_words(texts: Texts) -> Spans:
    return Texts.of(pc.ascii_lower(texts.to_arrow().view(pa.large_string()))).words()


def _compute_minhashes(
    values: np.ndarray, offsets: np.ndarray, n_rounds: int
) -> np.ndarray:
    """Return each list's minimum under each permutation (multiplication by an odd number)."""
    n_hashes = n_rounds * HASHES_PER_ROUND
    factors = (
        splitmix64_mix(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    minhashes = np.full((len(offsets) - 1, n_hashes), 2**32 - 1, np.uint32)
    row_indices = ragged.parent_indices(offsets)
    for start in range(0, len(values), _SHINGLES_PER_STEP):
        chunk = slice(start, start + _SHINGLES_PER_STEP)
        starts = ragged.run_offsets(row_indices[chunk])[:-1]
        chunk_minima = [
            np.minimum.reduceat(np.outer(round_factors, values[chunk]), starts, axis=1)
            for round_factors in factors.reshape(n_rounds, -1)
        ]
        rows = row_indices[chunk][starts]
        minhashes[rows] = np.minimum(minhashes[rows], np.vstack(chunk_minima).T)
    return minhashes
