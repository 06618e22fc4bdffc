"""Near-duplicate verification in tiles: small groups of documents compared within one task.

A tile stores documents rather than pairs. Each `LEFT` document is compared with each `RIGHT` one,
and `BOTH` documents are compared with each other. Pairs are prefiltered by signature, so a text is
only shuffled to tiles where it has a likely match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm import ragged
from airshed.llm.minhash import SimilarityConfig, filter_candidate_pairs
from airshed.llm.selection import broadcast_if_small
from airshed.llm.tasks import CHUNK_BYTES, Columns, map_groups
from airshed.llm.texts import Texts
from airshed.operators.lookup import fits_broadcast
from airshed.session import written

LEFT, BOTH, RIGHT = range(3)

_PAIRS_PER_STEP = 2**15
_CANDIDATES_PER_ROW = 10


def verified_links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all similar pairs in the tiles.

    The `same` column flags identical shingle sets. `tiles` has the columns `tile`, `side`,
    `doc_id`, `component` (the document's known connected component) and `band`. `candidates`
    provides the sketches and texts. A pair is skipped if it is already connected, or if it shares
    a bucket in an earlier band than its tile's, since it is compared there.
    """
    sketches = candidates.select("doc_id", "n_shingles", "buckets", "signature")
    min_matches = similarity.least_matches()
    prefiltered = map_groups(
        broadcast_if_small(written(tiles)).join(sketches, "doc_id"),
        ["tile", "side", "doc_id"],
        lambda batch, offsets: _filter_candidate_pairs(
            batch, offsets, similarity, min_matches
        ),
        "tile bigint, place int, doc_id bigint, component bigint, partners array<int>",
    )
    likely_matches = written(prefiltered)
    if fits_broadcast(
        likely_matches, weight=1 + F.size("partners") / _CANDIDATES_PER_ROW
    ):
        likely_matches = F.broadcast(likely_matches)
    return map_groups(
        likely_matches.join(candidates.select("doc_id", "text"), "doc_id"),
        ["tile", "place"],
        lambda batch, offsets: _verify_candidate_pairs(batch, offsets, similarity),
        "a bigint, b bigint, same boolean",
    )


def _filter_candidate_pairs(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    similarity: SimilarityConfig,
    min_matches: list[int],
) -> Iterator[Columns]:
    """Yield documents that pass the prefilter, with the tile positions of their later matches."""
    side, band, component, size = (
        batch[name].to_numpy() for name in ("side", "band", "component", "n_shingles")
    )
    buckets = batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
    signatures = Texts.of(batch["signature"]).data.reshape(len(batch), -1)
    tile = ragged.parent_indices(offsets)
    left_end = (offsets[:-1] + ragged.segment_sums(side == LEFT, offsets))[tile]
    first_candidate = np.maximum(left_end, np.arange(len(batch)) + 1)
    pair_counts = np.where(side == RIGHT, 0, offsets[tile + 1] - first_candidate)
    pair_offsets = ragged.lengths_to_offsets(pair_counts)

    def prefilter_pairs(start: int, stop: int) -> np.ndarray:
        a = np.repeat(np.arange(start, stop), pair_counts[start:stop])
        b = ragged.concat_ranges(first_candidate[start:stop], pair_counts[start:stop])
        passes_size_filter = similarity.is_met(
            np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        )
        is_eligible = passes_size_filter & (component[a] != component[b])
        a, b = filter_candidate_pairs(
            signatures, a[is_eligible], b[is_eligible], min_matches
        )
        is_first_collision = (buckets[a] == buckets[b]).argmax(axis=1) >= band[a]
        return np.stack([a, b])[:, is_first_collision]

    for tile_start, tile_stop in ragged.iter_chunk_ranges(
        pair_offsets[offsets], _PAIRS_PER_STEP
    ):
        row_start, row_stop = offsets[tile_start], offsets[tile_stop]
        ranges = ragged.iter_chunk_ranges(
            pair_offsets[row_start : row_stop + 1], _PAIRS_PER_STEP
        )
        pairs = np.hstack(
            [
                prefilter_pairs(row_start + start, row_start + stop)
                for start, stop in ranges
            ]
        )
        row_idx, inverse = np.unique(pairs.ravel(), return_inverse=True)
        a, b = inverse.reshape(2, -1)
        position = ragged.concat_ranges(0, np.diff(ragged.run_offsets(tile[row_idx])))
        adjacency = pa.ListArray.from_arrays(
            np.searchsorted(a, np.arange(len(row_idx) + 1)), position[b]
        )
        ids = batch.select(["tile", "doc_id"]).take(row_idx)
        yield ids["tile"], position, ids["doc_id"], component[row_idx], adjacency


def _verify_candidate_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for start, stop in ragged.iter_chunk_ranges(
        Texts.of(batch["text"]).offsets[offsets], CHUNK_BYTES
    ):
        if edges := list(
            _find_spanning_edges(batch[offsets[start] : offsets[stop]], similarity)
        ):
            yield [np.concatenate(column) for column in zip(*edges)]


def _find_spanning_edges(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Compare exact shingle sets and yield one edge per document and matching component."""
    shingles, offsets = similarity.exact_sets(Texts.of(batch["text"]))
    size = np.diff(offsets)
    doc_id = batch["doc_id"].to_numpy()
    tile_offset = np.arange(len(batch)) - batch["place"].to_numpy()
    # Track components per tile so that results do not depend on how tiles are batched.
    component = (
        tile_offset << 32
        | np.unique(batch["component"].to_numpy(), return_inverse=True)[1]
    )
    is_in_set = np.zeros(shingles.max() + 1, bool)
    for a in np.flatnonzero(batch["partners"].value_lengths().to_numpy()):
        b = tile_offset[a] + batch["partners"][a].values.to_numpy()
        b = b[component[b] != component[a]]
        if not len(b):
            continue
        doc_shingles = shingles[offsets[a] : offsets[a + 1]]
        is_in_set[doc_shingles] = True
        hits = is_in_set[shingles[ragged.concat_ranges(offsets[b], size[b])]]
        is_in_set[doc_shingles] = False
        intersection = ragged.segment_sums(hits, ragged.lengths_to_offsets(size[b]))
        union = size[a] + size[b] - intersection
        match_idx = np.flatnonzero(similarity.is_met(intersection, union))
        matched_components, first_idx = np.unique(
            component[b[match_idx]], return_index=True
        )
        component[np.isin(component, matched_components)] = component[a]
        edge_idx = match_idx[first_idx]
        yield np.full(len(edge_idx), doc_id[a]), doc_id[b[edge_idx]], (
            intersection == union
        )[edge_idx]
