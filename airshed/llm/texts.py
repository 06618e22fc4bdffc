"""Batches of texts stored in a contiguous byte buffer for vectorised NumPy operations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airshed.llm import ragged

WHITESPACE = " \t\n\x0b\x0c\r"

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy view as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at the given indices."""
        return Texts.of(self.to_arrow().take(indices))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return ragged.segment_sums(mask, self.offsets)

    def words(self) -> "Spans":
        """Split the texts into word spans on `WHITESPACE`."""
        return self.runs_of(~is_whitespace(self.data))

    def runs_of(self, mask: np.ndarray) -> "Spans":
        """Return contiguous runs of bytes selected by `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(
            self.data, starts, stops - starts, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty byte ranges. Spans `offsets[i]:offsets[i + 1]` belong to text i."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def to_arrow(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected spans as an Arrow binary array."""
        starts = self.starts[selection]
        bounds = np.zeros(2 * len(starts) + 1, np.int64)
        bounds[1::2], bounds[2::2] = starts, starts + self.lengths[selection]
        return Texts(self.data, bounds).to_arrow().take(np.arange(1, len(bounds), 2))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the spans. Two spans share a code if and only if they are equal."""
        return self.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, deterministic across batches and processes."""
        blocks = uint64_windows(self.data)
        hashes = splitmix64_mix(blocks[self.starts] & low_byte_masks(self.lengths))
        long_idx = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_idx] - 1) // 8
        byte_offsets = 8 * ragged.concat_ranges(1, tail_counts)
        tail = blocks[np.repeat(self.starts[long_idx], tail_counts) + byte_offsets]
        tail &= low_byte_masks(
            np.repeat(self.lengths[long_idx], tail_counts) - byte_offsets
        )
        tail = splitmix64_mix(tail + byte_offsets.view(np.uint64) * _GOLDEN_RATIO_64)
        hashes[long_idx] += ragged.segment_sums(
            tail, ragged.lengths_to_offsets(tail_counts), np.uint64
        )
        return hashes + self.lengths.view(np.uint64) * _GOLDEN_RATIO_64


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the `WHITESPACE` bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return sliding 8-byte windows as little-endian uint64 values, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def low_byte_masks(num_bytes: np.ndarray) -> np.ndarray:
    """Return bitmasks for the lowest `num_bytes` bytes, with counts clipped to [0, 8]."""
    return _LOW_BYTE_MASKS.take(num_bytes, mode="clip")


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to uint64 values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
