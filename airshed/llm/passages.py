"""Represent a document as a bag of passages, each with a quantized feature vector."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd

from airshed.llm import ragged
from airshed.llm.shingles import in_repeated_shingle
from airshed.llm.texts import WHITESPACE, Texts

PASSAGE_WORDS = 64

_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 128
_REPEAT_WIDTH = 3

# Character classes let a model generalise from one character to others in the same class.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    WHITESPACE,
    ".,;:?",
    "#$%&*+<=>@^_|~!",
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHAR_CLASSES] for byte in range(256)], np.float32
)

NUM_FEATURES = 256 + len(_CHAR_CLASSES) + _WORD_LENGTH_BINS + _WORD_BUCKETS + 2 + 2


def extract_passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `NUM_FEATURES` bytes per passage, and the offsets of each text's passages.

    Each text is split evenly into passages of up to `PASSAGE_WORDS` words; a text without words has
    a single passage. Features are relative frequencies, scaled to 255, of each byte and character
    class (square-rooted, so that rare ones register), of each word length and word hash bucket, and
    of words that do or do not repeat the previous word or fall within a repeated shingle.
    """
    words = texts.words()
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    offsets = ragged.lengths_to_offsets(n_passages)
    text_index = ragged.parent_indices(offsets)
    passage_index = ragged.concat_ranges(0, n_passages)
    first_word = (
        words.offsets[text_index]
        + passage_index * n_words[text_index] // n_passages[text_index]
    )
    word_offsets = np.append(first_word, len(words))
    first_byte = texts.offsets[text_index]
    first_byte[passage_index > 0] = words.starts[first_word[passage_index > 0]]

    hashes = words.hashes()
    sizes = np.diff(word_offsets)
    repeats_previous = np.zeros(len(words) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.offsets] = False
    in_repeated_phrase = in_repeated_shingle(
        pd.factorize(hashes)[0], words.offsets, _REPEAT_WIDTH
    )
    length_bins = np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1
    byte_frequencies = _normalised_histograms(
        texts.data, np.append(first_byte, len(texts.data)), 256
    )
    features = np.column_stack(
        [
            np.sqrt(byte_frequencies),
            np.sqrt(byte_frequencies @ _CHAR_CLASS_MATRIX),
            _normalised_histograms(length_bins, word_offsets, _WORD_LENGTH_BINS),
            _normalised_histograms(
                (hashes % _WORD_BUCKETS).view(np.int64), word_offsets, _WORD_BUCKETS
            ),
            _normalised_histograms(repeats_previous[:-1], word_offsets, 2),
            _normalised_histograms(in_repeated_phrase, word_offsets, 2),
        ]
    )
    return (255 * features + 0.5).astype(np.uint8), offsets


def _normalised_histograms(
    values: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_indices += values
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        -1, n_bins
    )
    return counts.astype(np.float32) / np.maximum(sizes, 1).astype(np.float32)[:, None]
