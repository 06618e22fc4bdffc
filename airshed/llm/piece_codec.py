"""Vectorised SentencePiece encoding and decoding for batches of texts."""

import re
import sys

import numpy as np
import pyarrow as pa

from airshed.llm import ragged
from airshed.llm.merge_order import MergeOrder
from airshed.llm.piece_model import PieceModel
from airshed.llm.suffix_array import occurrences
from airshed.llm.texts import Texts, is_code_point_start, code_points

_UNKNOWN_PENALTY = 10.0
_LATTICE_BYTES = 2**18


class PieceCodec:
    """A codec that matches the `sentencepiece` library but delegates only normalisation to it."""

    def __init__(self, model: PieceModel):
        self._library = model.library
        self._byte_ids = model.byte_ids
        self._unknown = model.library.unk_id()
        self._merges = MergeOrder(model.pieces, model.scores) if model.is_bpe else None
        pieces = model.pieces
        if self._merges:
            pieces = {
                piece: i for piece, i in pieces.items() if self._merges.is_reachable[i]
            }
        self._pattern_ids = np.array(list(pieces.values()))
        self._scores = model.scores.copy()
        self._scores[self._unknown] = (
            model.scores[self._pattern_ids].min() - _UNKNOWN_PENALTY
        )
        lengths = np.array([len(piece) for piece in pieces])
        self._lengths = np.ones(len(model.scores), np.int64)
        self._lengths[self._pattern_ids] = lengths

        vocab = Texts.of(pa.array(list(pieces)))
        alphabet, symbols = np.unique(code_points(vocab.data), return_inverse=True)
        self._unknown_symbol = len(alphabet) + 1
        self._symbols = np.full(sys.maxunicode + 1, self._unknown_symbol, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet)) + 1
        self._patterns = np.zeros((len(pieces), lengths.max()), np.int32)
        self._patterns[np.arange(lengths.max()) < lengths[:, None]] = symbols + 1

        self._joinable = np.tile(~is_code_point_start(np.arange(256)), 256)
        self._joinable[np.delete(_byte_pairs(vocab.data), vocab.offsets[1:-1] - 1)] = (
            True
        )

        self._spellings = pa.array(
            model.spellings + model.opening_spellings, pa.large_binary()
        )
        surfaces = model.opening_spellings if model.squeezes_blanks else model.spellings
        self._opens_text = np.array([bool(surface) for surface in surfaces])

    def encode(self, texts: Texts) -> pa.Array:
        """Encode each text as a list of piece ids.

        Texts are first split at every character boundary that no piece can span, giving roughly
        word-sized segments. Segments are deduplicated within the batch, so each is indexed once.
        """
        normalised = list(map(self._library.normalize, texts.to_arrow().to_pylist()))
        texts = Texts.of(pa.array(normalised, pa.large_binary()))
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_byte_pairs(texts.data)]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        unique_segments = segments.dictionary
        ranges = ragged.iter_chunk_ranges(
            Texts.of(unique_segments).offsets, _LATTICE_BYTES
        )
        encoded = [
            self._segment(Texts.of(unique_segments[start:stop]))
            for start, stop in ranges
        ]
        ids_lookup = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        ids_by_segment = ids_lookup.take(segments.indices)
        ids = ids_by_segment.values.to_numpy()
        offsets = ids_by_segment.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.offsets)
        ]
        if self._byte_ids is None:
            ids, offsets = self._one_unknown_per_run(ids, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list, treating null lists as empty and null or invalid ids as unknown."""
        vocab_size = len(self._scores)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        positions, stops = offsets[:-1], offsets[1:]
        while (is_pending := positions < stops).any():
            positions = positions[is_pending]
            stops = stops[is_pending]
            starts_text = self._opens_text[ids[positions]]
            ids[positions] += vocab_size
            positions = np.where(starts_text, stops, positions + 1)
        surfaces = Texts.of(self._spellings.take(ids))
        return _decode_utf8(Texts(surfaces.data, surfaces.offsets[offsets]).to_arrow())

    def _segment(self, segments: Texts) -> pa.Array:
        """Match all pieces with a suffix array and return each segment's best lattice path."""
        char_starts = np.flatnonzero(is_code_point_start(segments.data))
        stops = np.searchsorted(char_starts, segments.offsets[1:])
        symbols = np.insert(self._symbols[code_points(segments.data)], stops, 0)
        sizes = np.diff(stops, prepend=0)
        depth = ragged.concat_ranges(0, sizes + 1)

        patterns, starts = occurrences(symbols, self._patterns)
        unk_starts = np.flatnonzero(symbols == self._unknown_symbol)
        pieces = np.append(
            self._pattern_ids[patterns], np.full(len(unk_starts), self._unknown)
        )
        last_piece = self._relax(np.append(starts, unk_starts), pieces, depth)

        is_end = np.zeros(len(symbols), bool)
        ends = np.flatnonzero(symbols == 0)
        while len(ends):
            is_end[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[depth[ends] > 0]
        ids = last_piece[is_end]
        offsets = ragged.lengths_to_offsets(
            ragged.segment_sums(is_end, ragged.lengths_to_offsets(sizes + 1))
        )
        if self._byte_ids is not None:
            char_offsets = ragged.lengths_to_offsets(self._lengths[ids])
            byte_offsets = np.append(char_starts, len(segments.data))[char_offsets]
            ids, offsets = self._unknowns_as_bytes(
                ids, offsets, Texts(segments.data, byte_offsets)
            )
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def _relax(
        self, starts: np.ndarray, pieces: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Return the last piece on the best path from the segment start to each position.

        Edges are sorted by their end position within the segment, so each iteration relaxes the
        same position across all segments.
        """
        stops = starts + self._lengths[pieces]
        end_depth = depth[stops].astype(np.min_scalar_type(depth.max()))
        order = np.argsort(end_depth, kind="stable")
        last_piece = np.full(len(depth), self._unknown)
        best = np.where(depth > 0, -np.inf, 0.0)
        for edges in np.split(order, ragged.run_offsets(end_depth[order])[1:-1]):
            start = starts[edges]
            stop = stops[edges]
            piece = pieces[edges]
            if self._merges:
                selected = self._merges.can_follow(last_piece[start], piece)
            else:
                path_scores = best[start] + self._scores[piece]
                ranked = np.lexsort((start, -path_scores, stop))
                selected = ranked[ragged.run_offsets(stop[ranked])[:-1]]
                best[stop[selected]] = path_scores[selected]
            last_piece[stop[selected]] = piece[selected]
        return last_piece

    def _unknowns_as_bytes(
        self, ids: np.ndarray, offsets: np.ndarray, surfaces: Texts
    ) -> tuple[np.ndarray, np.ndarray]:
        is_unknown = ids == self._unknown
        counts = np.where(is_unknown, np.diff(surfaces.offsets), 1)
        ids = np.repeat(ids, counts)
        ids[ids == self._unknown] = self._byte_ids[
            surfaces.take(np.flatnonzero(is_unknown)).data
        ]
        return ids, ragged.lengths_to_offsets(counts)[offsets]

    def _one_unknown_per_run(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], ragged.lengths_to_offsets(keep_mask)[offsets]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _decode_utf8(raw_texts: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return raw_texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in raw_texts.to_pylist()
        )
        sanitized = [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped]
        return pa.array(sanitized, pa.large_string())
